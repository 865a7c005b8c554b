"""Test gradient boosting on synthetic datasets large enough for models to share training passes."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassificationModel

from stayline.models import boosting, histograms, search, spark_trees, validation
from stayline.models.learners import (
    BoostedTrees,
    Classifier,
    Learner,
    checkpoint_examples,
)
from stayline.models.rebalancing import by_weights, unchanged

SMALL_LEARNER = BoostedTrees(n_estimators=2, max_depth=2)
SUBSAMPLED_LEARNER = BoostedTrees(
    n_estimators=7, max_depth=3, max_bin=510, colsample=0.6, subsample=0.7
)


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(0, 45_000, 1, 2).selectExpr(
        "id", "array(randn(1), randn(2), rint(4 * rand(3)), 1D) AS features"
    )
    churn_expr = "features[0] * features[2] + features[1] + 6 * randn(4) > 2"
    return checkpoint_examples(
        df.selectExpr("*", f"bigint({churn_expr}) AS is_churn"), "id"
    )


@pytest.fixture
def folds(examples):
    return validation.Folds.deal(examples, "id", count=2)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of models trained in each pass over the data."""
    model_counts = []
    original_add_up = boosting._add_up

    def spy_add_up(blocks, requests):
        model_counts.append(len(requests))
        return original_add_up(blocks, requests)

    monkeypatch.setattr(boosting, "_add_up", spy_add_up)
    return model_counts


def max_score_difference(model_a, model_b, df) -> float:
    return (
        model_b.score(model_a.score(df, "one"), "other")
        .selectExpr("max(abs(one - other))")
        .first()[0]
    )


@pytest.mark.parametrize(
    ("learner", "rebalance"),
    [
        (SMALL_LEARNER, unchanged),
        (SUBSAMPLED_LEARNER, by_weights),
        (replace(SMALL_LEARNER, min_leaf_rows=30_000), unchanged),
    ],
)
def test_saved_model_matches_spark_trainer(
    examples, passes, tmp_path, monkeypatch, learner, rebalance
):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 5)
    train_df = rebalance(examples.filter("id % 5 > 0"))
    learner.fit(train_df).model.save(str(tmp_path / "trees"))
    saved = Classifier(GBTClassificationModel.load(str(tmp_path / "trees")))
    expected = Learner.fit(learner, train_df)
    assert passes and max_score_difference(saved, expected, examples) < 1e-9
    assert list(saved.model.featureImportances) == pytest.approx(
        list(expected.model.featureImportances)
    )


def test_single_class_produces_trees_without_splits(examples):
    non_churn_df = examples.selectExpr("features", "0 AS is_churn")
    fitted = SMALL_LEARNER.fit(non_churn_df)
    assert (
        fitted.model.totalNumNodes == 2
        and max_score_difference(
            fitted, Learner.fit(SMALL_LEARNER, non_churn_df), non_churn_df
        )
        < 1e-9
    )


def test_executor_side_aggregation_produces_same_model(examples, monkeypatch):
    baseline = SMALL_LEARNER.fit(examples)
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", range(1000, 2000))
    monkeypatch.setattr(boosting, "_MOST_TASKS_TO_DRIVER", 1)
    assert max_score_difference(baseline, SMALL_LEARNER.fit(examples), examples) == 0


def test_large_partition_is_binned_into_multiple_blocks(monkeypatch):
    monkeypatch.setattr(histograms, "_BYTES_PER_BLOCK", 50)
    batch = pa.record_batch({"features": [[0.5], [0.6]], "sign": [1, -1]})
    blocks = histograms.bin_batches([batch] * 3, [np.array([0.5])])
    assert [block["bins"].tolist() for block in blocks] == [[[0, 1, 0, 1]], [[0, 1]]]


def test_trial_uses_one_pass_per_level_and_equivalent_trial_is_cached(folds, passes):
    [first] = search.evaluate(folds, [replace(SMALL_LEARNER, colsample=0.64)])
    [second] = search.evaluate(folds, [replace(SMALL_LEARNER, colsample=0.66)])
    assert (
        passes == [2] * 4
        and second.fold_f1 == first.fold_f1
        and second.learner.colsample == 0.66
    )
    assert not first.learner.grows_like(
        replace(SMALL_LEARNER, colsample=0.5), folds.feature_count
    )


def test_search_reuses_fold_fits_from_learner_comparison(folds, passes):
    validation.compare_learners(folds, {"boosted_trees": SMALL_LEARNER})
    search.evaluate(folds, [SMALL_LEARNER])
    assert passes == [2] * 4


def test_folds_share_passes_without_data_leakage(folds, passes):
    scored_df = validation.out_of_fold(folds, SMALL_LEARNER).select("id", "prob_churn")
    assert passes == [2] * 4 and scored_df.count() == 45_000
    for fold in folds.numbers:
        expected_df = Learner.fit(SMALL_LEARNER, folds.training[fold]).score(
            folds.examples.filter(f"fold = {fold}"), "alone"
        )
        assert (
            expected_df.join(scored_df, "id")
            .selectExpr("max(abs(alone - prob_churn))")
            .first()[0]
            < 1e-9
        )


def test_concurrent_trials_compute_thresholds_once_per_fold_and_bin_count(
    folds, monkeypatch
):
    requested_bins = []
    original_candidate_thresholds = spark_trees.candidate_thresholds

    def spy_candidate_thresholds(estimator, inputs):
        requested_bins.append(estimator.getMaxBins())
        return original_candidate_thresholds(estimator, inputs)

    monkeypatch.setattr(spark_trees, "candidate_thresholds", spy_candidate_thresholds)
    stump = BoostedTrees(n_estimators=1, max_depth=1)
    search.evaluate(
        folds,
        [
            replace(stump, min_leaf_rows=rows, max_bin=bins)
            for rows in (5, 9)
            for bins in (15, 63)
        ],
    )
    assert sorted(requested_bins) == [15, 15, 63, 63]


def test_different_hyperparameters_share_passes_and_match_independent_fits(
    folds, passes
):
    learners = [
        SMALL_LEARNER,
        SUBSAMPLED_LEARNER,
        replace(SUBSAMPLED_LEARNER, n_estimators=3, max_depth=1),
        replace(SMALL_LEARNER, subsample=0.8),
    ]
    search.evaluate(folds, learners)
    assert (
        len(passes) == SUBSAMPLED_LEARNER.n_estimators * SUBSAMPLED_LEARNER.max_depth
        and passes[0] == 8
    )
    for learner in learners:
        expected = Learner.fit(learner, folds.training[1])
        assert (
            max_score_difference(
                folds.fit_without(1, learner), expected, folds.examples
            )
            < 1e-9
        )


@pytest.mark.parametrize("judge_training", [True, False])
def test_search_matches_spark_f1_without_building_spark_models(
    folds, monkeypatch, judge_training
):
    candidates = [
        SMALL_LEARNER,
        replace(SMALL_LEARNER, learning_rate=0.9),
        replace(SMALL_LEARNER, learning_rate=0.9, n_estimators=1),
    ]
    with monkeypatch.context() as patch:
        patch.delattr(spark_trees, "assembled")
        trials = search.evaluate(
            validation.Folds(folds.examples, folds.training, judge_training), candidates
        )
    monkeypatch.setattr(boosting, "FEWEST_EXAMPLES", 10**9)
    assert trials == search.evaluate(
        validation.Folds(folds.examples, folds.training, judge_training), candidates
    )


def test_feature_bundling_preserves_per_feature_histograms():
    rng = np.random.default_rng(0)
    bin_counts = [63, 2, 63, 1, 5, 300]
    features = np.array(
        [rng.integers(num_bins, size=60_000) for num_bins in bin_counts]
    )
    signs = rng.choice([-1, 1], 60_000)
    batch = pa.record_batch({"features": features.T.tolist(), "sign": signs})
    [block] = histograms.bin_batches(
        [batch], [np.arange(num_bins - 1) for num_bins in bin_counts]
    )
    request = histograms.HistogramRequest(
        0, [], {histograms.ROOT: (0, 40)}, [2, 3], 2.0**-30
    )
    [(_, node_histograms)] = histograms.summed(
        [(block, {0: np.zeros(60_000)})], {0: request}
    )
    for actual, mask in zip(
        node_histograms, (features[0] <= 40, features[0] > 40), strict=True
    ):
        expected = [
            [np.bincount(feature[mask], weights[mask], 300) for feature in features]
            for weights in (signs**2, signs)
        ]
        assert np.array_equal(actual, expected)
    assert len(histograms._bundle_features(bin_counts, 5000)) == 2


def test_small_partitions_are_coalesced_into_one_block(examples, monkeypatch):
    layouts, original_add_up = [], boosting._add_up

    def spy_add_up(blocks, requests):
        layouts.append(
            blocks.map(lambda block_state: len(block_state[0]["sign"])).glom().collect()
        )
        return original_add_up(blocks, requests)

    monkeypatch.setattr(boosting, "_add_up", spy_add_up)
    BoostedTrees(n_estimators=1, max_depth=1).fit(examples.union(examples))
    assert layouts == [[[90_000]]]


def test_blocks_are_merged_per_model_within_row_limit(monkeypatch):
    monkeypatch.setattr(histograms, "_ROWS_PER_MERGED_BLOCK", 2)
    [block] = histograms.bin_batches(
        [pa.record_batch({"features": [[0.5]], "sign": [1]})], [np.array([0.5])]
    )
    block_states = [
        (block, {model: np.array([margin])})
        for margin, model in enumerate([0, 1, 0, 0])
    ]
    actual = [
        {model: values.tolist() for model, values in margins.items()}
        for _, margins in histograms.merged(block_states)
    ]
    assert actual == [{0: [0, 2]}, {1: [1]}, {0: [3]}]
