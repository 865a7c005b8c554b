"""Tests for small models trained on synthetic members whose churn depends on two of four features."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stayline.models import importance, search, validation
from stayline.models.learners import BoostedTrees, ExtraTrees, Logistic, RandomForest
from stayline.models.preparation import Preparation, FeatureSpec
from stayline.models.rebalancing import oversample_with_smote, by_weights
from stayline.models.registry import ModelRegistry
from stayline.models.shapley import shapley_contributions
from stayline.plans import experiments, training
from stayline.sources.tables import read_table
from tests.support import assert_same_rows, column, create_df

FEATURE_NAMES = ["strong", "weak", "noise", "constant"]
SMALL_LEARNER = BoostedTrees(n_estimators=3, max_depth=3)
STUMP_LEARNER = BoostedTrees(n_estimators=2, max_depth=1)


@pytest.fixture(scope="module")
def members(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(600, 3))
    churn = 3 * values[:, 0] + values[:, 1] + rng.normal(size=600) / 2 > 2
    rows = (
        (
            f"member {index}",
            int(churn[index]),
            strong,
            None if index % 10 == 0 else weak,
            noise,
            1.0,
            "ab"[index % 2],
        )
        for index, (strong, weak, noise) in enumerate(values)
    )
    schema = {
        "msno": "string",
        "is_churn": "bigint",
        **dict.fromkeys(FEATURE_NAMES, "double"),
        "kind": "string",
    }
    return create_df(spark, rows, schema).coalesce(2)


@pytest.fixture(scope="module")
def data(members):
    return training.TrainingSet.from_summaries(members, FeatureSpec(FEATURE_NAMES))


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    return ModelRegistry(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def trained(data, registry):
    return training.train_plain(data, registry, SMALL_LEARNER)


@pytest.fixture(scope="module")
def folds(data):
    return validation.Folds.deal(data.examples, "msno", count=2)


def test_preparation_save_load_round_trip(members, store):
    input_df = members.selectExpr("*", "2 * strong AS copy", "'2017-03-06' AS seen")
    preparation = FeatureSpec(
        [*FEATURE_NAMES, "copy"], ["seen"], ["kind"], correlation_limit=0.9
    ).fit(input_df)
    preparation.save(store)
    assert Preparation.load(store) == preparation
    assert preparation.features == [
        *FEATURE_NAMES,
        "seen_day",
        "seen_month",
        "seen_year",
        "seen_weekday",
        "kind_is_1",
    ]
    [row] = preparation.with_features(
        input_df.drop("copy").filter("msno = 'member 0'")
    ).collect()
    assert (
        row.seen == "2017-03-06"
        and row.features[1] == 0
        and row.features[3:] == [0, 6, 3, 2017, 0, 0]
    )
    with pytest.raises(ValueError, match="lacks the columns weak"):
        preparation.transform(input_df.drop("weak"))
    with pytest.raises(ValueError, match="unknown scaling method"):
        FeatureSpec(FEATURE_NAMES, scaling="minmax")


def test_registered_model_scores_match_fitted_model(members, trained, registry):
    reloaded_scores_df = registry.load(trained.model.version).score(members)
    assert_same_rows(
        reloaded_scores_df.select("msno", "prob_churn"),
        trained.scores().select("msno", "prob_churn"),
    )
    test_rows = trained.scores().filter("split = 'test'").collect()
    accuracy = sum(row.churn == row.is_churn for row in test_rows) / len(test_rows)
    logged_values = dict(
        registry.runs()
        .filter(f"run_id = '{trained.run.run_id}'")
        .select("name", "value")
        .collect()
    )
    assert (
        accuracy > 0.85
        and logged_values["test_accuracy"] == pytest.approx(accuracy)
        and logged_values["n_estimators"] == 3
    )


def test_model_is_independent_of_test_labels_and_row_order(members, trained):
    with_split_df = members.join(
        trained.data.examples.select("msno", "split"), "msno"
    ).repartition(3)
    flipped_df = with_split_df.selectExpr(
        "msno", "IF(split = 'test', 1 - is_churn, is_churn) AS is_churn", *FEATURE_NAMES
    )
    training_set = training.TrainingSet.from_summaries(
        flipped_df, FeatureSpec(FEATURE_NAMES)
    )
    scores_df = SMALL_LEARNER.fit(training_set.part("train")).score(
        training_set.examples
    )
    assert_same_rows(
        scores_df.select("msno", "prob_churn"),
        trained.scores().select("msno", "prob_churn"),
    )


def test_model_is_independent_of_cluster_parallelism(spark, members, monkeypatch):
    def fit_and_score(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        training_set = training.TrainingSet.from_summaries(
            replicated_df.repartition(num_cores), FeatureSpec(FEATURE_NAMES)
        )
        assert training_set.partitions == 3
        classifier = replace(STUMP_LEARNER, max_depth=3, subsample=0.5).fit(
            training_set.examples
        )
        return classifier.score(training_set.examples.filter("msno LIKE '%/0'"))

    replicated_df = members.selectExpr("*", "explode(sequence(0, 119)) AS copy")
    replicated_df = replicated_df.selectExpr(
        "msno || '/' || copy AS msno", "is_churn", *FEATURE_NAMES
    )
    assert_same_rows(
        *(fit_and_score(num_cores).select("msno", "prob_churn") for num_cores in (2, 4))
    )


def test_extra_trees_sample_thresholds_per_group(data):
    groups = (
        ExtraTrees(n_estimators=5, max_depth=1, trees_per_draw=2)
        .fit(data.examples)
        .members
    )
    assert (
        len({group.inputs for group in groups}) == 3
        and sum(group.model.getNumTrees for group in groups) == 5
    )


@pytest.mark.parametrize("learner", [RandomForest(2, 1), Logistic(max_iterations=1)])
def test_scoring_works_after_session_uses_observation(spark, data, learner):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        learner.fit(data.examples)
        .score(data.examples)
        .filter("prob_churn BETWEEN 0 AND 1")
        .count()
        == 600
    )


def test_failed_run_is_logged_without_registering_model(trained, registry):
    versions = registry.versions()
    with pytest.raises(InterruptedError), registry.run("doomed") as run:
        run.fitted = trained.run.fitted
        raise InterruptedError
    assert registry.versions() == versions
    assert_same_rows(
        registry.runs().filter("run_name = 'doomed'").select("status", "model_version"),
        [("failed", None)],
    )
    with pytest.raises(LookupError):
        registry.load(len(versions) + 1)


def test_truncated_ensemble_matches_fit_with_fewer_trees(trained, data):
    actual_df = trained.model.classifier.first_trees(2).score(data.examples)
    expected_df = (
        replace(SMALL_LEARNER, n_estimators=2)
        .fit(data.part("train"))
        .score(data.examples)
    )
    assert_same_rows(
        actual_df.select("msno", "prob_churn"), expected_df.select("msno", "prob_churn")
    )


def test_shapley_values_match_brute_force_over_feature_permutations(
    spark, members, trained
):
    model = trained.model
    nodes = {(node.tree, node.node): node for node in model.nodes(spark).collect()}
    weights = model.classifier.model.treeWeights

    def compute_expected_output(node, features, coalition):
        if node.feature < 0:
            return node.output
        left = nodes[node.tree, node.lower]
        right = nodes[node.tree, node.upper]
        if node.feature in coalition:
            return compute_expected_output(
                left if features[node.feature] <= node.threshold else right,
                features,
                coalition,
            )
        return (
            sum(
                child.training_rows
                * compute_expected_output(child, features, coalition)
                for child in (left, right)
            )
            / node.training_rows
        )

    def evaluate_coalition(features, coalition):
        return sum(
            2 * weight * compute_expected_output(nodes[tree, 0], features, coalition)
            for tree, weight in enumerate(weights)
        )

    prepared_df = model.preparation.transform(members, ["msno"])
    contributions = {
        (row.msno, row.feature): row
        for row in shapley_contributions(model, prepared_df, "msno").collect()
    }
    assert (
        len(contributions) == 600 * len(FEATURE_NAMES)
        and contributions["member 0", "weak"].feature_value is None
    )
    permutations = list(itertools.permutations(range(len(FEATURE_NAMES))))
    for member in model.classifier.score(trained.data.examples).take(25):
        for feature_index, name in enumerate(FEATURE_NAMES):
            coalitions = [
                permutation[: permutation.index(feature_index)]
                for permutation in permutations
            ]
            marginal_gains = [
                evaluate_coalition(member.features, (*coalition, feature_index))
                - evaluate_coalition(member.features, coalition)
                for coalition in coalitions
            ]
            log_odds = math.log(member.prob_churn / (1 - member.prob_churn))
            assert contributions[member.msno, name][3:] == pytest.approx(
                (
                    np.mean(marginal_gains),
                    evaluate_coalition(member.features, ()),
                    log_odds,
                )
            )


def test_importance_methods_identify_strongest_feature(spark, trained, data):
    classifier = trained.model.classifier
    split_importances = {
        row.feature: row
        for row in importance.split_importance(spark, trained.model).collect()
    }
    assert split_importances["constant"].split_count == 0 and sum(
        row.importance for row in split_importances.values()
    ) == pytest.approx(1)

    permutation_rows = importance.permutation_importance(
        classifier, data.part("test"), "msno", FEATURE_NAMES
    ).collect()
    metric_drops = {
        row.feature: (row.f1_drop, row.baseline_auc - row.shuffled_auc)
        for row in permutation_rows
    }
    assert metric_drops["constant"] == (0, 0) and min(metric_drops["strong"]) > 0.25

    morris_df = importance.morris_sensitivity(
        classifier, data.examples, "msno", FEATURE_NAMES
    )
    effects = {row.feature: row for row in morris_df.collect()}
    assert (
        effects["strong"].mu
        > effects["weak"].mu_star
        > effects["constant"].mu_star
        == 0
    )


def test_comparison_covers_every_example_once_per_learner(data):
    learners = {
        "a": STUMP_LEARNER,
        "b": RandomForest(10, 3),
        "c": ExtraTrees(10, 3),
        "d": Logistic(max_iterations=5),
    }
    comparison_rows = validation.compare_learners(
        validation.Folds.deal(data.examples, "msno", 2, by_weights), learners
    ).collect()
    churn_count = sum(column(data.examples, "is_churn"))
    for name in learners:
        learner_rows = [row for row in comparison_rows if row.learner == name]
        assert (
            sum(row.tp + row.fn for row in learner_rows) == churn_count
            and sum(row.tn + row.fp for row in learner_rows) == 600 - churn_count
        )
        assert min(row.auc for row in learner_rows) > 0.8
    accuracies = [
        sum(row.accuracy for row in comparison_rows if row.learner_rank == rank)
        for rank in (1, 2, 3, 4)
    ]
    assert accuracies == sorted(accuracies, reverse=True)


def test_cross_validation_scores_are_out_of_fold(data, store):
    scores_df = training.cross_validate(data, store, folds=2, learner=STUMP_LEARNER)
    examples_df = data.examples.join(scores_df.select("msno", "fold"), "msno")
    expected_df = STUMP_LEARNER.fit(examples_df.filter("fold = 1")).score(
        examples_df.filter("fold = 0")
    )
    assert_same_rows(
        scores_df.filter("fold = 0").select("msno", "prob_churn"),
        expected_df.select("msno", "prob_churn"),
    )
    assert sum(column(store.read("confusion_matrix"), "row_count")) == 600


def test_tuning_keeps_default_model_on_tie(data, registry):
    tied_search = search.Search(
        {"n_estimators": (2,), "max_depth": (1,), "random_state": (7,)}, trials=1
    )
    run = experiments.tune_and_register_best(data, registry, STUMP_LEARNER, tied_search)
    default, challenger = sorted(
        run.tables.read(experiments.CANDIDATES_TABLE).collect()
    )
    assert (
        default.valid_f1 == challenger.valid_f1 > 0.7
        and default.kept
        and not challenger.kept
    )
    assert run.params[
        "random_state"
    ] == STUMP_LEARNER.random_state and run.model.version == max(registry.versions())


def test_train_from_summaries(spark, tables, registry):
    uploads_df = read_table(spark, tables, "unseen_uploads")
    result = training.train_from_summaries(
        uploads_df, "row_id", registry, STUMP_LEARNER
    )
    labelled_df = uploads_df.filter("is_churn IN (0, 1)").select("row_id", "is_churn")
    assert_same_rows(
        result.scores()
        .filter("prob_churn BETWEEN 0 AND 1")
        .select("row_id", "is_churn"),
        labelled_df,
    )
    assert (
        "total_transactions"
        in result.run.tables.read_document("dropped_columns")["correlated"]
    )
    assert not {"row_id", "upload_id", "msno", "is_churn"} & set(
        result.model.preparation.inputs
    )


def test_search_scores_match_separate_fits(folds):
    candidates = [
        replace(STUMP_LEARNER, n_estimators=num_trees, learning_rate=0.9)
        for num_trees in (1, 4)
    ]
    for trial in search.evaluate(folds, candidates):
        counts = sorted(
            validation.confusion_counts(
                validation.out_of_fold(folds, trial.learner), ["fold"]
            ).collect()
        )
        assert trial.fold_f1 == pytest.approx(
            [2 * row.tp / (2 * row.tp + row.fp + row.fn) for row in counts]
        )


def test_sampled_candidates_are_unique_and_cover_search_space():
    candidates = search.sample_candidates(search.WEEKLY_SPACE, 32)
    assert len(set(candidates)) == 32
    assert all(
        {getattr(candidate, name) for candidate in candidates} == set(values)
        for name, values in search.WEEKLY_SPACE.items()
    )


def test_challengers_are_sampled_independently(monkeypatch):
    monkeypatch.setattr(
        search,
        "evaluate",
        lambda _, candidates: [
            search.Trial(candidate, [0], []) for candidate in candidates
        ],
    )
    assert (
        len(
            {
                replace(trial.learner, n_estimators=0)
                for trial in search.CHALLENGE.run(None)
            }
        )
        == 10
    )


def test_trial_with_fewer_trees_reuses_cached_fit(folds):
    larger_learner = replace(STUMP_LEARNER, learning_rate=0.7)
    for learner in (larger_learner, replace(larger_learner, n_estimators=1)):
        search.evaluate(folds, [learner])
    assert [cached for cached in folds.fitted(0) if cached.learning_rate == 0.7] == [
        larger_learner
    ]


@pytest.mark.parametrize("best_depth", [1, 5])
def test_adaptive_search_converges_on_best_hyperparameters(monkeypatch, best_depth):
    def fake_evaluate(_, candidates):
        batch_sizes.append(len(candidates))
        return [
            search.Trial(
                candidate,
                [10 * candidate.learning_rate - abs(candidate.max_depth - best_depth)],
                [],
            )
            for candidate in candidates
        ]

    batch_sizes = []
    monkeypatch.setattr(search, "evaluate", fake_evaluate)
    trials = search.Search(adaptive=True).run(None)
    assert batch_sizes == [4, *[1] * 28]
    best_learner = search.select_best_trial(trials).learner
    assert len({trial.learner for trial in trials}) == 32 and (
        best_learner.max_depth,
        best_learner.learning_rate,
    ) == (best_depth, 0.1)
    assert sum(trial.learner.max_depth == best_depth for trial in trials) >= 16


def test_learning_curve_reaches_full_training_split(data):
    half_point, full_point = sorted(
        validation.learning_curve(
            data.examples, "msno", STUMP_LEARNER, (50, 100)
        ).collect()
    )
    assert half_point.test_rows == full_point.test_rows == 600 - full_point.train_rows
    assert (
        half_point.train_rows == pytest.approx(full_point.train_rows / 2, abs=45)
        and full_point.test_auc > 0.8
    )


def test_class_weights_and_smote_balance_classes(data):
    weight_totals = dict(
        by_weights(data.examples).groupBy("is_churn").sum("weight").collect()
    )
    class_counts = dict(
        oversample_with_smote(data.examples).groupBy("is_churn").count().collect()
    )
    assert (
        weight_totals == pytest.approx({0: 300, 1: 300})
        and class_counts[0] == class_counts[1]
    )


def test_experiment_fits_on_training_split_and_selects_best_model(members, registry):
    underfit_learner = replace(STUMP_LEARNER, min_leaf_rows=1000)
    experiment = replace(
        experiments.ENGINEERED,
        learners={"boosted_trees": underfit_learner},
        search=search.Search({"n_estimators": (1, 2), "max_depth": (2,)}, trials=2),
        folds=2,
    )
    run = experiments.run_experiment(
        members.selectExpr("*", "-strong AS mirror"), registry, experiment
    )
    scores_df = run.tables.read(experiments.SCORES_TABLE)
    [(train_mean,)] = (
        members.join(scores_df.filter("split = 'train'"), "msno", "left_semi")
        .selectExpr("avg(strong)")
        .collect()
    )
    assert run.model.preparation.scales["strong"].mean == pytest.approx(train_mean)
    assert run.model.preparation.dropped == ["mirror"] and run.params["max_depth"] == 2
    assert (
        set(column(scores_df, "split")) == {"train", "test", "unseen"}
        and scores_df.count() == 600
    )
    report_tables = (
        "comparison",
        "roc_curve",
        "precision_recall_curve",
        "confusion_matrix",
        "feature_importance",
    )
    assert all(map(run.tables.exists, report_tables))
