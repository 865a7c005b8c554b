"""A faster trainer for Spark's ``GBTClassifier`` on large training sets.

Split thresholds, row samples and feature subsets match Spark's, and the result is a Spark model. Execution differs:
examples are cached as binned blocks, one Spark job grows a tree level for all estimators and datasets, and only the
smaller of two siblings is aggregated, since the other's histogram can be derived by subtraction from the parent's.

Ties in gain go to the first split, whereas in Spark they are decided by floating-point rounding.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, product
from threading import Lock
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row

from stayline.functions.sql import literal, alias_expressions
from stayline.models import spark_trees
from stayline.models.histograms import (
    DRAWN,
    ROOT,
    BlockState,
    HistogramRequest,
    BoostingStep,
    bin_batches,
    merged,
    renewed,
    summed,
)
from stayline.runtime import concurrent_map, get_shared_dir
from stayline.schemas import LABEL

# Below this size, task startup dominates each pass, and Spark's JVM trainer has less of that overhead.
FEWEST_EXAMPLES = 20_000

# A level's histograms must fit in driver memory. Spark's trainer splits larger levels across multiple passes.
_MOST_CELLS_PER_LEVEL = 2**19
_MOST_ESTIMATORS = 12

_ROWS_PER_TASK = range(150_000, 4_000_000)
_MOST_TASKS_TO_DRIVER = 48
_TREES_PER_CACHE = 5
_TREES_PER_CHECKPOINT = 50


@dataclass(frozen=True)
class _DatasetProfile:
    """Training set statistics and split thresholds, keyed by bin count and seed, reused across tuning trials."""

    rows: int
    weight: float
    features: int
    _thresholds: dict[tuple[int, int], list[np.ndarray]] = field(default_factory=dict)
    _lock: Lock = field(default_factory=Lock)

    def thresholds(
        self, estimator: GBTClassifier, input_df: DataFrame
    ) -> list[np.ndarray]:
        """Return cached split thresholds. Computing them takes two scans, so concurrent trials wait for the first."""
        cache_key = estimator.getMaxBins(), estimator.getSeed()
        with self._lock:
            if cache_key not in self._thresholds:
                self._thresholds[cache_key] = spark_trees.candidate_thresholds(
                    estimator.copy(), input_df
                )
            return self._thresholds[cache_key]


_PROFILES: WeakKeyDictionary[DataFrame, _DatasetProfile] = WeakKeyDictionary()


def suits(estimator: GBTClassifier, examples: DataFrame) -> bool:
    """Return whether the dataset is large enough to benefit from ``fit_each`` and a tree level fits on the driver."""
    profile = _get_profile(examples)
    num_cells = (
        2 ** estimator.getMaxDepth() // 2 * profile.features * estimator.getMaxBins()
    )
    return profile.rows >= FEWEST_EXAMPLES and 0 < num_cells <= _MOST_CELLS_PER_LEVEL


def fit_each(
    estimators: Sequence[GBTClassifier],
    datasets: Sequence[DataFrame],
    input_dfs: Sequence[DataFrame],
) -> list[list["Fit"]]:
    """Fit every estimator on every dataset and return the fits indexed by estimator, then dataset.

    ``input_dfs`` are the same datasets with the estimators' input columns.
    """
    get_shared_dir(datasets[0].sparkSession)
    return [
        fits
        for batch in batched(estimators, _MOST_ESTIMATORS)
        for fits in _fit_batch(batch, datasets, input_dfs)
    ]


def _fit_batch(
    estimators: Sequence[GBTClassifier],
    datasets: Sequence[DataFrame],
    input_dfs: Sequence[DataFrame],
) -> list[list["Fit"]]:
    pairs = list(product(estimators, range(len(datasets))))
    ids_by_binning: dict[tuple[int, int, int], list[int]] = {}
    for model_id, (estimator, dataset_idx) in enumerate(pairs):
        ids_by_binning.setdefault(
            (dataset_idx, estimator.getMaxBins(), estimator.getSeed()), []
        ).append(model_id)

    def init_group(model_ids: Sequence[int]) -> tuple[dict[int, Fit], RDD]:
        dataset_idx = pairs[model_ids[0]][1]
        group_fits = {
            model_id: Fit(
                pairs[model_id][0], datasets[dataset_idx], input_dfs[dataset_idx]
            )
            for model_id in model_ids
        }
        return group_fits, _build_blocks(group_fits, datasets[dataset_idx])

    groups = concurrent_map(
        datasets[0].sparkSession, init_group, ids_by_binning.values()
    )
    fits = {
        model_id: fit
        for group_fits, _ in groups
        for model_id, fit in group_fits.items()
    }
    _run_boosting(fits, _rebalance_blocks(groups))
    return [
        [fits[model_id] for model_id in model_ids]
        for model_ids in batched(range(len(pairs)), len(datasets))
    ]


def _run_boosting(fits: dict[int, "Fit"], blocks: RDD) -> None:
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        for iteration in range(
            max(fit.estimator.getMaxIter() for fit in fits.values())
        ):
            fits = {
                model_id: fit
                for model_id, fit in fits.items()
                if iteration < fit.estimator.getMaxIter()
            }
            num_applied = iteration - iteration % _TREES_PER_CACHE
            if iteration and iteration == num_applied:
                steps = {
                    model_id: fit.steps[-_TREES_PER_CACHE:]
                    for model_id, fit in fits.items()
                }
                blocks = blocks.flatMap(
                    partial(
                        renewed,
                        steps=steps,
                        samples={fit.sample for fit in fits.values()},
                    )
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if iteration % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            trees = {
                model_id: _Tree(fit.estimator, iteration, fit.profile.features)
                for model_id, fit in fits.items()
            }
            while requests := {
                model_id: HistogramRequest(
                    iteration,
                    fit.steps[num_applied:],
                    tree.splits,
                    tree.wanted(),
                    fit.unit,
                    fit.sample,
                )
                for model_id, fit in fits.items()
                if (tree := trees[model_id]).open
            }:
                for model_id, histograms in _add_up(blocks, requests).items():
                    trees[model_id].grow(
                        dict(zip(requests[model_id].nodes, histograms))
                    )
            for model_id, fit in fits.items():
                fit.add(trees[model_id])
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


class _Tree:
    """A regression tree grown level by level. ``open`` lists the nodes to split next, in Spark's order."""

    def __init__(self, estimator: GBTClassifier, iteration: int, features: int):
        self.weight = estimator.getStepSize() if iteration else 1.0
        self.open = [ROOT]
        self.splits: dict[int, tuple[int, int]] = {}
        self._is_first = iteration == 0
        self._first_leaf = 2 ** estimator.getMaxDepth()
        self._fewest_rows = estimator.getMinInstancesPerNode()
        self._sums: dict[int, list[float]] = {}
        self._gains: dict[int, float] = {}
        self._parents: dict[int, np.ndarray] = {}
        strategy = estimator.getFeatureSubsetStrategy()
        subset_size = (
            features if strategy == "all" else math.ceil(float(strategy) * features)
        )
        seed = estimator.getSeed() + iteration
        self._draws = iter(
            spark_trees.feature_draws(seed, self._first_leaf - 1, features, subset_size)
        )

    def wanted(self) -> list[int]:
        """Return the nodes to aggregate histograms for: the root, or the smaller of each open node and its sibling."""
        if not self.splits:
            return [ROOT]
        return sorted(
            {
                min(node & ~1, node | 1, key=lambda sibling: self._sums[sibling][0])
                for node in self.open
            }
        )

    def grow(self, histograms: dict[int, np.ndarray]) -> None:
        """Split the open nodes, given the histograms of the nodes returned by ``wanted``."""
        cumulative = {
            node: histogram.cumsum(axis=2) for node, histogram in histograms.items()
        }
        for node in self.open:
            if node not in cumulative:
                cumulative[node] = self._parents[node // 2] - cumulative[node ^ 1]
            self._split(node, cumulative[node])
        children = [
            child
            for node in self.open
            if node in self.splits
            for child in (2 * node, 2 * node + 1)
        ]
        self.open = [
            child
            for child in reversed(children)
            if child < self._first_leaf and not self._is_pure(child)
        ]
        self._parents = cumulative

    def step(self) -> BoostingStep:
        return self.splits, {
            node: self.weight * self._mean(node)
            for node in self._sums
            if node not in self.splits
        }

    def nodes(self, thresholds: Sequence[np.ndarray]) -> list[dict]:
        """Return the nodes in preorder, in Spark's persistence format.

        Impurities are NaN because gains are computed without tracking squared residuals.
        """
        ids = {node: idx for idx, node in enumerate(sorted(self._sums, key=bin))}

        def serialize_node(node: int) -> dict:
            feature, last_bin = self.splits.get(node, (-1, None))
            threshold = [thresholds[feature][last_bin]] if node in self.splits else []
            return {
                "id": ids[node],
                "prediction": self._mean(node),
                "impurity": math.nan,
                "impurityStats": [*self._sums[node][-2:], math.nan],
                "rawCount": int(self._sums[node][0]),
                "gain": self._gains.get(node, -1.0),
                "leftChild": ids.get(2 * node, -1),
                "rightChild": ids.get(2 * node + 1, -1),
                "split": {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": threshold,
                    "numCategories": -1,
                },
            }

        return list(map(serialize_node, ids))

    def _split(self, node: int, cumulative: np.ndarray) -> None:
        """Apply the split with the largest variance reduction, given the node's cumulative histogram."""
        feature_subset = next(self._draws)
        total = cumulative[:, :1, -1:]
        left = cumulative[:, feature_subset]
        right = total - left
        self._sums[node] = total.ravel().tolist()
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[-2]
                * right[-2]
                * ((left[-1] / left[-2] - right[-1] / right[-2]) / total[-2]) ** 2
            )
        gains[np.isnan(gains) | (np.minimum(left[0], right[0]) < self._fewest_rows)] = 0
        subset_idx, last_bin = divmod(int(gains.argmax()), gains.shape[1])
        if gains[subset_idx, last_bin] > 0:
            self.splits[node], self._gains[node] = (
                feature_subset[subset_idx],
                last_bin,
            ), gains[subset_idx, last_bin]
            self._sums[2 * node] = left[:, subset_idx, last_bin].tolist()
            self._sums[2 * node + 1] = right[:, subset_idx, last_bin].tolist()

    def _mean(self, node: int) -> float:
        weight, residual_sum = self._sums[node][-2:]
        return residual_sum / weight if weight else 0.0

    def _is_pure(self, node: int) -> bool:
        return self._is_first and abs(self._mean(node)) == 1


class Fit:
    """Training state for one estimator on one dataset: its split thresholds and the trees grown so far."""

    def __init__(
        self, estimator: GBTClassifier, examples: DataFrame, input_df: DataFrame
    ):
        self.estimator = estimator
        self.profile = _get_profile(examples)
        self.thresholds = self.profile.thresholds(estimator, input_df)
        rate = estimator.getSubsamplingRate()
        self.sample = (
            f"{DRAWN} {rate} by {estimator.getSeed()}".replace(".", "_")
            if rate < 1
            else None
        )
        # Residuals are at most 4 in magnitude, so sums quantized to this unit fit a double's 53-bit significand.
        self.unit = 2.0 ** (math.frexp(4 * self.profile.weight)[1] - 53)
        self.steps: list[BoostingStep] = []
        self.trees: list[list[dict]] = []
        self.weights: list[float] = []

    def add(self, tree: _Tree) -> None:
        self.steps.append(tree.step())
        self.trees.append(tree.nodes(self.thresholds))
        self.weights.append(tree.weight)

    def steps_by_value(self) -> list[BoostingStep]:
        """Return the boosting steps with bin indices replaced by thresholds, for scoring unbinned examples."""
        return [
            (
                {
                    node: (feature, float(self.thresholds[feature][bin_idx]))
                    for node, (feature, bin_idx) in splits.items()
                },
                outputs,
            )
            for splits, outputs in self.steps
        ]

    def model(self) -> GBTClassificationModel:
        return spark_trees.assembled(
            self.estimator, self.trees, self.weights, self.profile.features
        )


def _get_profile(examples: DataFrame) -> _DatasetProfile:
    if examples not in _PROFILES:
        weight = "weight" if "weight" in examples.columns else "1"
        [stats] = (
            examples.selectExpr(
                "count(*)", f"sum(double({weight}))", "max(size(features))"
            )
            .fillna(0)
            .collect()
        )
        _PROFILES.setdefault(examples, _DatasetProfile(*stats))
    return _PROFILES[examples]


def _build_blocks(fits: dict[int, Fit], examples: DataFrame) -> RDD:
    """Bin the examples once for fits that share thresholds, and initialize each block's margins for every fit."""
    model_ids = list(fits)
    thresholds = next(iter(fits.values())).thresholds
    columns = {
        "features": "cast(features AS array<double>)",
        "sign": f"tinyint(2 * {LABEL} - 1)",
    }
    if "weight" in examples.columns:
        columns["weight"] = "double(weight)"
    # Among fits that share a sample column, the one with the most iterations comes last so its masks cover them all.
    for fit in sorted(fits.values(), key=lambda fit: fit.estimator.getMaxIter()):
        if fit.sample:
            rate = literal(fit.estimator.getSubsamplingRate())
            seeds = (
                fit.estimator.getSeed() + iteration + 1
                for iteration in range(fit.estimator.getMaxIter())
            )
            columns[fit.sample] = (
                f"array({', '.join(f'rand({seed}) < {rate}' for seed in seeds)})"
            )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bin_batches(batches, thresholds):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def deserialize_block(row: Row) -> BlockState:
        block = pickle.loads(row.block)
        return block, dict.fromkeys(model_ids, np.zeros(len(block["sign"])))

    return (
        examples.selectExpr(*alias_expressions(columns))
        .mapInArrow(serialize_blocks, "block binary")
        .rdd.map(deserialize_block)
    )


def _rebalance_blocks(groups: Sequence[tuple[dict[int, Fit], RDD]]) -> RDD:
    """Union all blocks and repartition them into full waves of evenly loaded tasks.

    Each partition holds blocks from only a few datasets, so its task returns only a few histograms.
    """
    sc = groups[0][1].context
    num_rows = sum(fit.profile.rows for fits, _ in groups for fit in fits.values())
    num_cores = sc.defaultParallelism
    costs = []
    for fits, blocks in groups:
        group_cost = sum(
            fit.profile.rows * (1 + fit.estimator.getMaxDepth())
            for fit in fits.values()
        )
        costs += [group_cost / blocks.getNumPartitions()] * blocks.getNumPartitions()
    num_waves = math.ceil(num_rows / (num_cores * _ROWS_PER_TASK.stop))
    num_tasks = min(
        num_waves * num_cores, math.ceil(num_rows / _ROWS_PER_TASK.start), len(costs)
    )
    target_partitions = (
        ((np.cumsum(costs) - np.divide(costs, 2)) * num_tasks // sum(costs))
        .astype(int)
        .tolist()
    )

    def key_by_target(source_partition: int, blocks: Iterator) -> Iterator:
        return ((target_partitions[source_partition], block) for block in blocks)

    all_blocks = sc.union([blocks for _, blocks in groups])
    return (
        all_blocks.mapPartitionsWithIndex(key_by_target)
        .partitionBy(num_tasks, int)
        .values()
        .mapPartitions(merged)
    )


def _add_up(
    blocks: RDD, requests: dict[int, HistogramRequest]
) -> dict[int, np.ndarray]:
    histograms_rdd = blocks.mapPartitions(partial(summed, requests=requests))
    if blocks.getNumPartitions() > _MOST_TASKS_TO_DRIVER:
        histograms_rdd = histograms_rdd.reduceByKey(np.add, len(requests), int)
    totals = {}
    for model_id, histograms in histograms_rdd.collect():
        totals[model_id] = totals.get(model_id, 0) + histograms
    return totals
