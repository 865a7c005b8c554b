"""Check that training avoids unnecessary computation, using synthetic member data."""

import pytest

from stayline.models import search
from stayline.models.learners import BoostedTrees, Classifier
from stayline.models.registry import ModelRegistry
from stayline.models.validation import Folds
from stayline.plans import experiments, training

STUMP_LEARNER = BoostedTrees(n_estimators=1, max_depth=1)
UNTUNED_EXPERIMENT = experiments.Experiment(
    "untuned", learners={"boosted_trees": STUMP_LEARNER}, compare=False
)


@pytest.fixture
def members(spark):
    columns = (
        "string(id) AS msno",
        "double(id % 10) AS visits",
        "bigint(id % 10 < 3 OR id % 7 = 0) AS is_churn",
    )
    return spark.range(0, 200, 1, 2).selectExpr(*columns)


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "models"))


@pytest.fixture
def scored(monkeypatch):
    """Record the DataFrames passed to `Classifier.score`."""
    scored_dfs, original_score = [], Classifier.score

    def record_and_score(self, df, into="prob_churn"):
        scored_dfs.append(df)
        return original_score(self, df, into)

    monkeypatch.setattr(Classifier, "score", record_and_score)
    return scored_dfs


def test_untuned_experiment_scores_members_once(members, registry, scored):
    scores = experiments.run_experiment(
        members, registry, UNTUNED_EXPERIMENT
    ).tables.read(experiments.SCORES_TABLE)
    assert (
        len(scored) == 1 and scores.filter("prob_default = prob_tuned").count() == 200
    )


def test_skips_fold_assignment_without_model_comparison_or_tuning(
    members, registry, monkeypatch
):
    fold_calls = []
    monkeypatch.setattr(Folds, "deal", lambda *args: fold_calls.append(args))
    run = experiments.run_experiment(members, registry, UNTUNED_EXPERIMENT)
    assert not fold_calls and run.tables.read(experiments.QUALITY_TABLE).count() == 4


def test_weekly_tuning_trial_scores_each_member_once(members, registry, scored):
    training_set = training.TrainingSet.from_summaries(
        members, UNTUNED_EXPERIMENT.recipe(members)
    )
    single_trial_search = search.Search(
        {"n_estimators": (1,), "max_depth": (1,)}, trials=1
    )
    [trial] = (
        training.train_tuned(training_set, registry, single_trial_search)
        .run.tables.read(training.TRIALS_TABLE)
        .collect()
    )
    assert sum(df.count() for df in scored) == 200
    [expected] = single_trial_search.run(
        Folds.deal(training_set.part("train"), training_set.key)
    )
    assert trial.fold_f1 == expected.fold_f1 and len(expected.training_f1) == 5
