"""Test that forests trained on large synthetic datasets match Spark's trainer while using fewer passes."""

import uuid

import pytest
from pyspark.ml.classification import RandomForestClassifier

from stayline.models import forests, spark_trees
from stayline.models.learners import ExtraTrees, RandomForest
from stayline.models.rebalancing import by_weights, unchanged
from stayline.models.validation import Folds, out_of_fold
from stayline.runtime import materialize

# Includes a duplicated and a negated feature (which cause tied splits), a constant, and rare high and low outliers.
FEATURES = "a, b, a, -a, floor(4 * c), 1D, exp(9 * b), double(id % 9001 = 0), double(id % 7001 > 0), randn(5)"


@pytest.fixture(scope="module")
def examples(spark):
    """Return a dataset with five partitions, including one empty and one single-class partition."""
    df = spark.range(0, 40_000, 1, 5).filter("id DIV 8000 != 1")
    df = df.selectExpr(
        "id", "rand(10) AS a", "rand(20) AS b", "rand(30) AS c", "rand(40) AS noise"
    )
    label_expr = "bigint(id < 32000 AND a * b + c / 4 + noise / 2 > 0.9) AS is_churn"
    return materialize(
        df.selectExpr("id", f"array({FEATURES}) AS features", label_expr)
    )


def scores(model, examples) -> list[float]:
    return (
        model.score(examples.filter("id % 10 = 0"))
        .select("prob_churn")
        .toArrow()["prob_churn"]
        .to_pylist()
    )


def count_spark_jobs(spark, action) -> int:
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


@pytest.mark.parametrize(
    ("learner", "rebalance"),
    [
        (RandomForest(40, 8), by_weights),
        (RandomForest(3, 5, random_state=7), unchanged),
        (ExtraTrees(20, 8), by_weights),
        (ExtraTrees(3, 4, trees_per_draw=2), unchanged),
    ],
)
def test_large_datasets_bypass_spark_trainer_and_match_its_scores(
    examples, learner, rebalance, monkeypatch
):
    train_dfs = [rebalance(examples.filter(f"id % 5 != {fold}")) for fold in range(2)]
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *_: pytest.fail("a large set went to Spark's trainer"),
        )
        models = learner.fit_each(train_dfs)
    monkeypatch.setattr(forests, "FEWEST_EXAMPLES", 10**9)
    for model, expected in zip(models, learner.fit_each(train_dfs), strict=True):
        assert scores(model, examples) == scores(expected, examples)


@pytest.mark.parametrize("learner", [RandomForest(1, 6), ExtraTrees(1, 6)])
def test_scores_match_spark_trainer_with_single_row_partitions(
    spark, examples, learner, monkeypatch
):
    small_df = spark.range(0, 8, 1, 8).selectExpr(
        "id", "array_repeat(id / 8, 10) AS features", "id % 2 AS is_churn"
    )
    skewed_df = materialize(examples.union(small_df))
    actual = scores(learner.fit(skewed_df), examples)
    monkeypatch.setattr(forests, "FEWEST_EXAMPLES", 10**9)
    assert actual == scores(learner.fit(skewed_df), examples)


@pytest.mark.parametrize(
    "learner", [RandomForest(12, 8), ExtraTrees(7, 6, trees_per_draw=3)]
)
def test_out_of_fold_scores_match_without_building_spark_models(
    examples, learner, monkeypatch
):
    folds_df = examples.selectExpr("*", "id % 3 AS fold")
    folds = Folds(
        folds_df, [by_weights(folds_df.filter(f"fold != {fold}")) for fold in range(3)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            spark_trees,
            "assembled_forest",
            lambda *_: pytest.fail("validation built a Spark model"),
        )
        actual = out_of_fold(folds, learner).select("id", "prob_churn").collect()
    scored_dfs = (
        folds.fit_without(fold, learner).score(folds_df.filter(f"fold = {fold}"))
        for fold in folds.numbers
    )
    assert sorted(actual) == sorted(
        row for df in scored_dfs for row in df.select("id", "prob_churn").collect()
    )


def test_bootstrap_sampling_does_not_materialize_all_partition_rows(spark):
    estimator = RandomForest()._estimator()
    small_sample, large_sample = (
        spark_trees.draw_bootstrap_sample(spark, estimator, [size]).take(50)
        for size in (10, 2_000_000)
    )
    assert len(small_sample) == 50 and large_sample == small_sample


def test_each_extra_trees_group_adds_only_one_sampling_job(spark, examples):
    small_forest_jobs, large_forest_jobs = (
        count_spark_jobs(
            spark, lambda: ExtraTrees(num_trees, 4).fit(examples.select("*"))
        )
        for num_trees in (10, 40)
    )
    assert large_forest_jobs - small_forest_jobs == 3


def test_all_negative_labels_produce_zero_scores(examples):
    for learner in (RandomForest(2, 2), ExtraTrees(2, 2)):
        assert set(scores(learner.fit(examples.filter("is_churn = 0")), examples)) == {
            0
        }


def test_custom_weights_invalid_labels_and_deep_trees_fall_back_to_spark(examples):
    estimator = RandomForest()._estimator()
    assert forests.suits(estimator, by_weights(examples))
    assert not forests.suits(
        estimator, examples.selectExpr("*", "1 + id % 3 AS weight")
    )
    assert not forests.suits(
        estimator, examples.selectExpr("features", "nullif(is_churn, 1) AS is_churn")
    )
    assert not forests.suits(RandomForest(max_depth=20)._estimator(), examples)
