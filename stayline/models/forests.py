"""A faster trainer for Spark's ``RandomForestClassifier`` on large training sets.

Split thresholds, bootstrap samples and feature subsets match Spark's, and the result is a Spark model. Execution
differs: each partition is binned and cached once, and one Spark job grows a level of all trees on a dataset. Its
first stage builds per-partition histograms, and its second merges them by tree and returns only the best splits.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import count, islice
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.models import spark_trees
from stayline.models.forest_levels import (
    SplitRequest,
    DenseTree,
    Splits,
    binned,
    by_class,
    chosen,
    gini,
    sampled,
    summed,
    make_forest_predictor,
)
from stayline.models.histograms import ROOT
from stayline.operators.frames import aggregate
from stayline.runtime import concurrent_map
from stayline.schemas import LABEL

# Below this size, task startup dominates each pass, and Spark's JVM trainer has less of that overhead.
FEWEST_EXAMPLES = 20_000

# A task holds its partition in memory. Each example takes a byte per feature and tree, plus a bit per test and open node.
_MOST_BYTES_PER_TASK = 2**28
_MOST_LEVELS = 10

_BYTES_PER_BIN = 16
_PARTITIONS_PER_MERGING_TASK = 4


class _DatasetProfile(NamedTuple):
    """Dataset statistics. ``weights`` is None unless labels are binary and each class has one positive, finite weight."""

    rows: int
    largest_partition: int
    features: int
    weight: float
    weights: tuple[float, float] | None


class _ColumnLayout(NamedTuple):
    """The candidate ID, first test index and number of tests for each column that a forest samples from."""

    offers: np.ndarray
    first_tests: np.ndarray
    choices: np.ndarray


_PROFILES: WeakKeyDictionary[DataFrame, _DatasetProfile] = WeakKeyDictionary()


def suits(
    estimator: RandomForestClassifier,
    examples: DataFrame,
    columns: int = 1,
    forests: int = 1,
) -> bool:
    """Return whether the dataset is large enough, is unweighted or class-weighted, and a tree level fits in one pass.

    ``forests`` is the number of forests trained together, and ``columns`` is the number each derives per feature.
    """
    profile = _get_profile(examples)
    num_trees = estimator.getNumTrees()
    max_depth = estimator.getMaxDepth()
    max_bins = estimator.getMaxBins()
    if (
        profile.rows < FEWEST_EXAMPLES
        or not profile.weights
        or not 0 < max_depth <= _MOST_LEVELS
    ):
        return False
    level_bytes = (
        num_trees
        * 2 ** (max_depth - 1)
        * _feature_subset_size(estimator, profile.features * columns)
        * max_bins
        * _BYTES_PER_BIN
    )
    bits_per_row = forests * profile.features * columns * (max_bins - 1) + 2**max_depth
    task_bytes = profile.largest_partition * (
        profile.features + num_trees + bits_per_row / 8
    )
    return (
        0 < level_bytes <= estimator.getMaxMemoryInMB() * 2**20
        and task_bytes <= _MOST_BYTES_PER_TASK
    )


def fit_bagged(
    estimator: RandomForestClassifier,
    datasets: Sequence[DataFrame],
    input_dfs: Sequence[DataFrame],
) -> list["Fit"]:
    """Fit a bootstrapped forest per dataset. ``input_dfs`` are the same datasets with the estimator's input columns."""
    spark = datasets[0].sparkSession
    thresholds = concurrent_map(
        spark,
        lambda rows: spark_trees.candidate_thresholds(estimator.copy(), rows),
        input_dfs,
    )
    with ExitStack() as stack:
        binned_rdds = [
            stack.enter_context(_cached(_bin_examples(*pair)))
            for pair in zip(datasets, thresholds)
        ]
        # Bootstrap counts depend only on the partition and row offset, so datasets can share them.
        max_sizes: dict[int, list[int]] = {}
        for sizes in concurrent_map(spark, _partition_sizes, binned_rdds):
            max_sizes[len(sizes)] = list(
                map(max, sizes, max_sizes.get(len(sizes), sizes))
            )
        bootstrap_rdds = {
            key: stack.enter_context(
                _cached(_draw_bootstrap_counts(spark, estimator, row_counts))
            )
            for key, row_counts in max_sizes.items()
        }
        concurrent_map(spark, RDD.count, bootstrap_rdds.values())
        test_counts = [
            np.array(list(map(len, dataset_thresholds)))
            for dataset_thresholds in thresholds
        ]
        forests = [
            _Forest(
                estimator,
                _ColumnLayout(np.arange(len(counts)), counts.cumsum() - counts, counts),
            )
            for counts in test_counts
        ]

        def fit_dataset(idx: int) -> Fit:
            weights = _get_profile(datasets[idx]).weights
            pairs = (
                binned_rdds[idx]
                .glom()
                .zip(bootstrap_rdds[binned_rdds[idx].getNumPartitions()].glom())
            )
            blocks = pairs.flatMap(
                lambda pair: [
                    by_class(rows, weights, copies) for rows, copies in zip(*pair)
                ]
            )
            return _grow_forests([forests[idx]], blocks, thresholds[idx])[0]

        return concurrent_map(spark, fit_dataset, range(len(datasets)))


def fit_on_binary_features(
    estimators: Sequence[RandomForestClassifier], cuts: np.ndarray, examples: DataFrame
) -> list["Fit"]:
    """Fit forests without bootstrapping on binary columns that indicate whether a feature exceeds each cut point.

    ``cuts`` is indexed by forest and feature. The models use the cut points as thresholds, so they score raw features.
    """
    thresholds = [np.unique(feature_cuts) for feature_cuts in cuts.swapaxes(0, 1)]
    last_bins = np.stack(
        [
            edges.searchsorted(feature_cuts)
            for edges, feature_cuts in zip(thresholds, cuts.swapaxes(0, 1))
        ],
        axis=1,
    )
    tests = last_bins + np.cumsum([0, *map(len, thresholds)])[:-1, None]
    with _cached(_bin_examples(examples, thresholds)) as bins:
        forests = [
            _Forest(
                estimator,
                _ColumnLayout(test_ids.ravel(), test_ids.ravel(), usable.ravel()),
            )
            for estimator, test_ids, usable in zip(
                estimators,
                tests,
                _usable_cut_mask(estimators, last_bins, examples, bins),
            )
        ]
        return _grow_forests(
            forests,
            bins.map(partial(by_class, weights=_get_profile(examples).weights)),
            thresholds,
        )


def mean_probability(fits: Sequence["Fit"]) -> Column:
    """Return the forests' mean churn probability, computed from ``features`` with a vectorized Arrow UDF."""
    dense_forests = [
        [tree.routes(fit.thresholds) for tree in fit.trees] for fit in fits
    ]
    return F.arrow_udf(
        make_forest_predictor(dense_forests, len(fits[0].thresholds)), "double"
    )(F.expr("cast(features AS array<double>)"))


class Fit(NamedTuple):
    """An estimator's fitted trees and the per-feature thresholds that their test indices refer to."""

    estimator: RandomForestClassifier
    trees: Sequence["_Tree"]
    thresholds: Sequence[np.ndarray]

    def model(self) -> RandomForestClassificationModel:
        tests = [
            (feature, cut)
            for feature, cuts in enumerate(self.thresholds)
            for cut in cuts.tolist()
        ]
        trees = [tree.nodes(tests) for tree in self.trees]
        return spark_trees.assembled_forest(self.estimator, trees, len(self.thresholds))


class _Tree:
    """A classification tree grown level by level. ``open`` lists the nodes to split next, in Spark's order."""

    def __init__(self, columns: _ColumnLayout, max_depth: int):
        self.open = np.array([ROOT])
        self._columns = columns
        self._first_leaf = 2**max_depth
        self._path: list[tuple[np.ndarray, np.ndarray]] = []
        self._open_sums: np.ndarray | None = None
        self._first_tests = np.zeros(columns.offers.max() + 1, np.int32)
        self._first_tests[columns.offers] = columns.first_tests
        self._sums = np.ones((2, 2 * self._first_leaf))
        self._gains = np.zeros(2 * self._first_leaf)
        self._tests = np.zeros(2 * self._first_leaf, np.int32)

    def request(self, feature_subsets: Iterator[list[int]]) -> SplitRequest:
        """Build a split request, assigning the next feature subset to each open node."""
        subsets = np.array(list(islice(feature_subsets, len(self.open))))
        candidates, num_splits = (
            values[subsets].astype(np.int32)
            for values in (self._columns.offers, self._columns.choices)
        )
        return SplitRequest(self._path.copy(), candidates, num_splits, self._open_sums)

    def grow(self, splits: Splits) -> None:
        """Apply the splits with positive gain, and open their impure children unless they are at maximum depth."""
        candidates, last_bins, gains, node_sums, child_sums = splits
        children = (2 * self.open[:, None] + [0, 1]).ravel()
        sums = child_sums.reshape(2, -1)
        self._sums[:, self.open], self._gains[self.open] = node_sums, gains
        self._tests[self.open] = self._first_tests[candidates] + last_bins
        child_idx = np.flatnonzero(np.repeat(gains > 0, 2))
        self._sums[:, children[child_idx]] = sums[:, child_idx]
        is_impure = abs(gini(sums[:, child_idx])) >= np.finfo(float).eps
        open_idx = child_idx[is_impure & (children[child_idx] < self._first_leaf)][::-1]
        self.open, self._open_sums = children[open_idx], sums[:, open_idx]
        self._path.append(
            (open_idx // 2, 2 * self._tests[self.open // 2] + self.open % 2)
        )

    def nodes(self, tests: Sequence[tuple[int, float]]) -> list[dict]:
        """Return the nodes in preorder, in Spark's persistence format. Row counts are not tracked."""
        predictions, internal_nodes = self._pruned()
        all_nodes = [
            ROOT,
            *(2 * node + side for node in internal_nodes for side in (0, 1)),
        ]
        ids = dict(zip(sorted(all_nodes, key=bin), count()))
        impurities = gini(self._sums)

        def serialize_node(node: int) -> dict:
            feature, *threshold = (
                tests[self._tests[node]] if node in internal_nodes else [-1]
            )
            return {
                "id": ids[node],
                "prediction": predictions[node],
                "impurity": impurities[node],
                "impurityStats": self._sums[:, node].tolist(),
                "rawCount": -1,
                "gain": self._gains[node] if node in internal_nodes else -1.0,
                "leftChild": ids.get(2 * node, -1),
                "rightChild": ids.get(2 * node + 1, -1),
                "split": {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": threshold,
                    "numCategories": -1,
                },
            }

        return list(map(serialize_node, ids))

    def routes(self, thresholds: Sequence[np.ndarray]) -> DenseTree:
        """Convert the tree to dense arrays, propagating each leaf's class weights down to the last level."""
        (_, internal_nodes), leaves = self._pruned(), list(range(2 * self._first_leaf))
        for node in range(ROOT, self._first_leaf):
            if node not in internal_nodes:
                leaves[2 * node] = leaves[2 * node + 1] = leaves[node]
        sums = self._sums[:, leaves[self._first_leaf :]]
        tests = self._tests[: self._first_leaf]
        features = np.repeat(np.arange(len(thresholds)), list(map(len, thresholds)))
        return DenseTree(
            features[tests],
            np.concatenate(thresholds)[tests],
            (sums / (sums[0] + sums[1])).T.copy(),
        )

    def _pruned(self) -> tuple[list[int], set[int]]:
        """Return each node's predicted class and the internal nodes left after merging same-class sibling leaves."""
        predictions = self._sums.argmax(axis=0).tolist()
        internal_nodes = set()
        for node in np.flatnonzero(self._gains > 0)[::-1].tolist():
            if (
                internal_nodes & {2 * node, 2 * node + 1}
                or predictions[2 * node] != predictions[2 * node + 1]
            ):
                internal_nodes.add(node)
            else:
                predictions[node] = predictions[2 * node]
        return predictions, internal_nodes


class _Forest:
    """An estimator's trees, which share a single sequence of random feature subsets."""

    def __init__(self, estimator: RandomForestClassifier, columns: _ColumnLayout):
        num_trees = estimator.getNumTrees()
        max_depth = estimator.getMaxDepth()
        num_cols = len(columns.offers)
        self.estimator = estimator
        self.trees = [_Tree(columns, max_depth) for _ in range(num_trees)]
        self._turns = range(num_trees)
        max_splits = num_trees * (2**max_depth - 1)
        self._draws = iter(
            spark_trees.feature_draws(
                estimator.getSeed(),
                max_splits,
                num_cols,
                _feature_subset_size(estimator, num_cols),
            )
        )

    def next_level(self) -> list[tuple[_Tree, SplitRequest]]:
        """Return each tree that still has open nodes, paired with its split request."""
        active_ids = [
            tree_id
            for tree_id in reversed(self._turns)
            if len(self.trees[tree_id].open)
        ]
        self._turns = spark_trees.tree_order(frozenset(active_ids))
        return [
            (self.trees[tree_id], self.trees[tree_id].request(self._draws))
            for tree_id in active_ids
        ]


def _grow_forests(
    forests: Sequence[_Forest], blocks: RDD, thresholds: Sequence[np.ndarray]
) -> list[Fit]:
    num_reducers = math.ceil(blocks.getNumPartitions() / _PARTITIONS_PER_MERGING_TASK)
    trees = [tree for forest in forests for tree in forest.trees]
    tree_ids = dict(zip(trees, count()))
    with _cached(blocks):
        while requests := {
            tree_ids[tree]: request
            for forest in forests
            for tree, request in forest.next_level()
        }:
            histograms = blocks.mapPartitionsWithIndex(
                partial(summed, requests=requests, tests=list(map(len, thresholds)))
            )
            by_tree = histograms.repartitionAndSortWithinPartitions(
                min(num_reducers, len(requests)), lambda key: key[0]
            )
            for tree_id, splits in by_tree.mapPartitions(
                partial(chosen, requests=requests)
            ).collect():
                trees[tree_id].grow(splits)
    return [Fit(forest.estimator, forest.trees, thresholds) for forest in forests]


def _usable_cut_mask(
    estimators: Sequence[RandomForestClassifier],
    last_bins: np.ndarray,
    examples: DataFrame,
    bins: RDD,
) -> np.ndarray:
    """Return whether Spark would find a threshold in each binary column, indexed by forest, feature and cut point.

    Spark finds one if some sampled rows exceed the cut point and weigh less than the expected total sample weight.
    """
    spark = examples.sparkSession
    profile = _get_profile(examples)
    sizes = _partition_sizes(bins)
    fractions, sample_dfs = zip(
        *(
            spark_trees.draw_threshold_sample(spark, estimator.getSeed(), sizes)
            for estimator in estimators
        )
    )
    samples = concurrent_map(
        spark,
        lambda rows: np.array([col.to_numpy() for col in rows.toArrow().columns]),
        sample_dfs,
    )
    counts = bins.mapPartitionsWithIndex(
        partial(sampled, samples=samples, last_bins=last_bins)
    ).treeReduce(np.add)
    remaining_weight = fractions[0] * profile.weight - np.tensordot(
        profile.weights, counts, 1
    )
    return counts.any(axis=0) & (
        remaining_weight > 100 * np.finfo(float).eps * counts.sum(axis=0)
    )


def _feature_subset_size(estimator: RandomForestClassifier, columns: int) -> int:
    return columns if estimator.getNumTrees() == 1 else math.ceil(math.sqrt(columns))


def _weight(examples: DataFrame) -> str:
    return "double(weight)" if "weight" in examples.columns else "1D"


def _get_profile(examples: DataFrame) -> _DatasetProfile:
    if examples not in _PROFILES:
        df = examples.selectExpr(
            LABEL,
            "spark_partition_id() AS part",
            "features",
            f"{_weight(examples)} AS weight",
        )
        size_aggs = {"rows": "count(*)", "features": "max(size(features))"}
        partition_stats = aggregate(
            df,
            [LABEL, "part"],
            {**size_aggs, "low": "min(nvl(weight, 0))", "high": "max(weight)"},
        )
        size_aggs = {
            "rows": "sum(rows)",
            "largest": "max(rows)",
            "features": "greatest(max(features), 0)",
        }
        class_stats = aggregate(
            partition_stats,
            [LABEL],
            {**size_aggs, "low": "min(low)", "high": "max(high)"},
        ).collect()
        weights = {row[LABEL]: row.low for row in class_stats}
        has_class_weights = all(
            row[LABEL] in (0, 1) and 0 < row.low == row.high < math.inf
            for row in class_stats
        )
        _PROFILES[examples] = _DatasetProfile(
            sum(row.rows for row in class_stats),
            sum(row.largest for row in class_stats),
            max((row.features for row in class_stats), default=0),
            sum(row.rows * row.low for row in class_stats),
            (weights.get(0, 1.0), weights.get(1, 1.0)) if has_class_weights else None,
        )
    return _PROFILES[examples]


def _bin_examples(examples: DataFrame, thresholds: Sequence[np.ndarray]) -> RDD:
    df = examples.selectExpr(
        "cast(features AS array<double>) AS features", f"tinyint({LABEL}) AS label"
    )
    return _map_arrow_partitions(df, partial(binned, thresholds=thresholds))


def _partition_sizes(bins: RDD) -> list[int]:
    return bins.values().map(len).glom().map(sum).collect()


def _draw_bootstrap_counts(
    spark: SparkSession, estimator: RandomForestClassifier, sizes: Sequence[int]
) -> RDD:
    """Return bootstrap sample counts by tree and example, for partitions of the given sizes."""
    num_trees = estimator.getNumTrees()

    def count_samples(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        counts = np.zeros(sizes[TaskContext.get().partitionId()] * num_trees, np.uint8)
        for indices in (batch["place"].to_numpy() for batch in batches if len(batch)):
            counts[indices.min() : indices.max() + 1] += np.bincount(
                indices - indices.min()
            ).astype(np.uint8)
        return [np.ascontiguousarray(counts.reshape(-1, num_trees).T)]

    return _map_arrow_partitions(
        spark_trees.draw_bootstrap_sample(spark, estimator, sizes), count_samples
    )


def _map_arrow_partitions(
    rows: DataFrame, func: Callable[[Iterable[pa.RecordBatch]], list]
) -> RDD:
    def serialize_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for item in func(batches):
            yield pa.record_batch({"item": [pickle.dumps(item)]})

    return rows.mapInArrow(serialize_results, "item binary").rdd.map(
        lambda row: pickle.loads(row.item)
    )


@contextmanager
def _cached(items: RDD) -> Iterator[RDD]:
    try:
        yield items.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        items.unpersist()
