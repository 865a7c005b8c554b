"""Tests for the modelling queries on the sample tables, using small tree ensembles."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from stayline import cli
from stayline.models.learners import BoostedTrees, Logistic
from stayline.models.search import Search
from stayline.plans import experiments, explanations
from stayline.plans.control import Warehouse
from stayline.queries import features_sql, modelling
from stayline.schemas import MODEL_FEATURES
from stayline.sources.store import Store
from tests.support import assert_same_rows, connect_duckdb

SMALL_LEARNER = BoostedTrees(n_estimators=2, max_depth=2, min_leaf_rows=3)
STUMP_LEARNER = replace(SMALL_LEARNER, n_estimators=1, max_depth=1)
SMALL_SEARCH = Search(
    {
        "n_estimators": (1, 2),
        "max_depth": (1,),
        "min_leaf_rows": (3,),
        "learning_rate": (0.5,),
    },
    trials=2,
)
FAST_EXPERIMENT_OPTIONS = {
    "learners": {"boosted_trees": STUMP_LEARNER},
    "folds": 2,
    "compare": False,
    "unseen_share": 0.2,
}


@pytest.fixture(scope="module", autouse=True)
def one_training_table(spark, tables):
    """Build the wide feature table and training set once, since every query starts with these two steps."""
    with pytest.MonkeyPatch.context() as patch:
        wide_df = Store.scratch(spark, "wide").write(
            "wide", modelling.wide_features(spark, tables)
        )
        patch.setattr(modelling, "wide_features", lambda *_: wide_df)
        training_set = modelling.history_training_set(spark, tables)
        patch.setattr(modelling, "history_training_set", lambda *_: training_set)
        yield


@pytest.fixture(scope="module")
def members(tables):
    return (
        connect_duckdb(tables).sql(features_sql.MERGED_HISTORY).df().set_index("msno")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def collect_as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_persistent_warehouse_accumulates_model_versions(
    spark, tables, members, warehouse
):
    scores_pdf = collect_as_pandas(
        modelling.train_plain_model(spark, tables, warehouse.location, SMALL_LEARNER)
    )
    assert dict(zip(scores_pdf.msno, scores_pdf.is_churn)) == members.is_churn.to_dict()
    run_log_pdf = collect_as_pandas(
        modelling.model_run_log(spark, tables, warehouse.location, SMALL_LEARNER)
    )
    assert run_log_pdf.groupby("model_version").size().to_dict() == {
        1: 11,
        2: 11,
        3: 11,
    }
    accuracy = scores_pdf[scores_pdf.split == "test"].eval("churn == is_churn").mean()
    assert list(
        run_log_pdf.value[run_log_pdf.name == "test_accuracy"]
    ) == pytest.approx([accuracy] * 3)


def test_every_labelled_upload_is_scored_once(spark, tables):
    labelled_rows = (
        connect_duckdb(tables)
        .sql("SELECT row_id, is_churn FROM unseen_uploads WHERE is_churn IN (0, 1)")
        .fetchall()
    )
    trainer_scores_df = modelling.trainer_job(
        spark, tables, learner=STUMP_LEARNER
    ).where("abs(prob_churn + prob_not_churn - 1) < 1e-9")
    cv_scores_df = modelling.cross_validation(
        spark, tables, learner=STUMP_LEARNER, folds=2
    ).where("prob_churn BETWEEN 0 AND 1")
    for scores_df in (trainer_scores_df, cv_scores_df):
        assert_same_rows(scores_df.select("row_id", "is_churn"), labelled_rows)


@pytest.mark.parametrize(
    "query", [modelling.hyperparameter_search, modelling.bayesian_search]
)
def test_search_registers_best_trial(spark, tables, warehouse, query):
    trials_pdf = collect_as_pandas(
        query(spark, tables, warehouse.location, SMALL_SEARCH).orderBy("trial")
    )
    assert list(trials_pdf.fold_f1.map(len)) == [5, 5] and list(
        trials_pdf.index[trials_pdf.is_best]
    ) == [trials_pdf.mean_f1.idxmax()]
    assert (
        warehouse.models.load().classifier.model.getNumTrees
        == trials_pdf.n_estimators[trials_pdf.mean_f1.idxmax()]
    )


def test_tuning_selects_best_candidate(spark, tables):
    candidates_pdf = collect_as_pandas(
        modelling.tune_and_keep_better(
            spark, tables, learner=STUMP_LEARNER, search=SMALL_SEARCH
        ).orderBy("candidate")
    )
    assert list(candidates_pdf) == [
        "candidate",
        "settings",
        "train_f1",
        "valid_f1",
        "kept",
    ]
    assert BoostedTrees(**json.loads(candidates_pdf.settings[0])) == STUMP_LEARNER
    assert list(candidates_pdf.candidate[candidates_pdf.kept]) == [
        candidates_pdf.valid_f1.idxmax()
    ]


def test_comparison_and_learning_curve_cover_all_members(spark, tables, members):
    comparison_pdf = collect_as_pandas(
        modelling.compare_models(
            spark, tables, {"trees": STUMP_LEARNER, "line": Logistic(max_iterations=1)}
        )
    )
    assert (
        list(comparison_pdf.eval("tp + fn").groupby(comparison_pdf.learner).sum())
        == [members.is_churn.sum()] * 2
    )
    curve_pdf = collect_as_pandas(
        modelling.learning_curve(spark, tables, STUMP_LEARNER).orderBy("train_percent")
    )
    assert curve_pdf.train_rows.is_monotonic_increasing and curve_pdf.eval(
        "train_rows + test_rows"
    ).iloc[-1] == len(members)


def test_importance_methods_agree_on_unused_features(spark, tables):
    top_features_pdf = collect_as_pandas(
        modelling.feature_importance_top10(spark, tables, learner=SMALL_LEARNER)
    )
    permutation_pdf = collect_as_pandas(
        modelling.permutation_importance(spark, tables, SMALL_LEARNER)
    )
    morris_pdf = collect_as_pandas(
        modelling.morris_sensitivity(spark, tables, SMALL_LEARNER)
    )
    assert len(top_features_pdf) == 10 and set(permutation_pdf.feature) == set(
        morris_pdf.feature
    ) == set(MODEL_FEATURES)
    influential_features = {
        *permutation_pdf.query("baseline_auc != shuffled_auc").feature,
        *morris_pdf.query("mu_star > 0").feature,
    }
    assert (
        set()
        < influential_features
        <= set(top_features_pdf.feature[top_features_pdf.importance > 0])
    )


def test_shapley_dependence_bins_contributions_by_unscaled_value(
    spark, tables, members, warehouse
):
    shapley_pdf = collect_as_pandas(
        modelling.shapley_contributions(spark, tables, learner=SMALL_LEARNER)
    )
    features_pdf = members[list(MODEL_FEATURES)].astype(float)
    shapley_pdf["value"] = [
        features_pdf.at[key] for key in zip(shapley_pdf.msno, shapley_pdf.feature)
    ]
    min_values, max_values = (
        shapley_pdf.groupby("feature").value.transform(agg_func)
        for agg_func in ("min", "max")
    )
    bin_indices = (
        np.floor(20 * (shapley_pdf.value - min_values) / (max_values - min_values))
        .fillna(0)
        .clip(upper=19)
    )
    shapley_pdf["bin"] = bin_indices.mask(shapley_pdf.value.isna(), -1)
    grouped = shapley_pdf.astype({"bin": int}).groupby(["feature", "bin"])
    expected = np.column_stack(
        [grouped.size(), grouped[["value", "contribution"]].agg(["min", "mean", "max"])]
    )

    dependence_df = modelling.shapley_dependence(
        spark, tables, warehouse.location, SMALL_LEARNER
    )
    binned_pdf = (
        collect_as_pandas(dependence_df).set_index(["feature", "bin"]).sort_index()
    )
    assert list(binned_pdf.index) == list(
        grouped.size().index
    ) and binned_pdf.values == pytest.approx(expected, nan_ok=True)
    assert_same_rows(
        explanations.read_dependence(warehouse, "bd"),
        dependence_df.where("feature = 'bd'"),
    )
    with pytest.raises(ValueError, match="no feature 'age'"):
        explanations.read_dependence(warehouse, "age")


def test_member_reasons_and_base_value_sum_to_score(spark, tables, warehouse, capsys):
    reasons_df = modelling.member_reasons(
        spark, tables, warehouse.location, learner=SMALL_LEARNER
    )
    new_period_pdf = (
        connect_duckdb(tables)
        .sql(features_sql.MERGED_NEW_PERIOD)
        .df()
        .set_index("msno")
    )
    features_pdf = new_period_pdf[list(MODEL_FEATURES)].astype(float)
    reasons_by_member = collect_as_pandas(reasons_df.orderBy("position")).groupby(
        "msno"
    )
    assert set(reasons_by_member.groups) == set(features_pdf.index)
    for member_id, member_pdf in reasons_by_member:
        sort_keys = list(zip(-member_pdf.contribution.abs(), member_pdf.feature))
        assert list(member_pdf.position) == list(range(1, 28)) and sort_keys == sorted(
            sort_keys
        )
        assert list(member_pdf.feature_value) == pytest.approx(
            list(features_pdf.loc[member_id, member_pdf.feature]), nan_ok=True
        )
        assert list(member_pdf.running_score) == pytest.approx(
            list(member_pdf.base_value + member_pdf.contribution.cumsum())
        )
        assert 1 / (1 + np.exp(-member_pdf.running_score.iloc[-1])) == pytest.approx(
            member_pdf.prob_churn.iloc[0]
        )
    assert_same_rows(
        explanations.read_member_reasons(warehouse, "blank").drop("model_version"),
        reasons_df.where("msno = 'blank'"),
    )
    cli.main(["reasons", "--store", warehouse.location, "blank"])
    assert capsys.readouterr().out.count("|blank|") == 27


def test_unseen_set_metrics_match_experiment_scores(spark, tables):
    baseline = replace(experiments.BASELINE, **FAST_EXPERIMENT_OPTIONS)
    engineered = replace(
        experiments.ENGINEERED, **FAST_EXPERIMENT_OPTIONS, search=SMALL_SEARCH
    )
    baseline_pdf = collect_as_pandas(
        modelling.baseline_experiment_job(spark, tables, experiment=baseline)
    )
    engineered_pdf = collect_as_pandas(
        modelling.engineered_experiment_job(spark, tables, experiment=engineered)
    )
    scores_by_model = {
        "baseline": baseline_pdf,
        **{
            name: engineered_pdf.eval(f"prob_churn = prob_{name}")
            for name in ("default", "tuned")
        },
    }

    metric_rows = modelling.unseen_set_metrics(
        spark, tables, None, baseline, engineered
    ).collect()
    assert {row[:2] for row in metric_rows} == {
        (model, split) for model in scores_by_model for split in ("test", "unseen")
    }
    for row in metric_rows:
        split_pdf = scores_by_model[row.model].query("split == @row.split")
        expected_counts = np.bincount(
            2 * split_pdf.is_churn + (split_pdf.prob_churn > 0.5), minlength=4
        )
        assert [row.member_count, row.tn, row.fp, row.fn, row.tp] == [
            len(split_pdf),
            *expected_counts,
        ]
        pairwise_diffs = np.subtract.outer(
            *(
                split_pdf.prob_churn[split_pdf.is_churn == label].values
                for label in (1, 0)
            )
        )
        assert row.auc == (
            pytest.approx((np.sign(pairwise_diffs).mean() + 1) / 2)
            if pairwise_diffs.size
            else None
        )


def test_adaptive_tuning_evaluates_only_selected_candidate_on_test_set(
    spark, tables, warehouse
):
    search = replace(
        SMALL_SEARCH,
        space={**SMALL_SEARCH.space, "learning_rate": (0.2, 0.5, 0.9)},
        trials=5,
        adaptive=True,
    )
    experiment = replace(experiments.ADAPTIVE, **FAST_EXPERIMENT_OPTIONS, search=search)
    candidates_pdf = collect_as_pandas(
        modelling.adaptive_tuning_job(
            spark, tables, warehouse.location, experiment
        ).orderBy("candidate")
    )
    assert (
        list(candidates_pdf.chosen_by) == ["default", *["random"] * 4, "adaptive"]
        and candidates_pdf.settings.is_unique
    )
    assert (
        list(candidates_pdf.index[candidates_pdf.kept])
        == list(candidates_pdf.index[candidates_pdf.test_auc.notna()])
        == [candidates_pdf.valid_f1.idxmax()]
    )
    logged_values = dict(warehouse.models.runs().select("name", "value").collect())
    assert [
        logged_values[f"candidate_{number}_f1"] for number in candidates_pdf.candidate
    ] == list(candidates_pdf.valid_f1)
