"""Executor-side code for one forest level: aggregate class weights by node and bin, then select each node's split.

A *test* checks whether a feature exceeds one of its thresholds. Tests are indexed in feature order, and test ``t``
has the *outcomes* ``2t`` (false) and ``2t + 1`` (true). Sets of examples are stored as bitsets of 64-bit words.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A (tree ID, partition ID) key, and weights indexed by class, node, candidate column and bin.
Histogram = tuple[tuple[int, int], np.ndarray]

# A partition's bins, indexed by feature and example, and its labels.
BinnedData = tuple[np.ndarray, np.ndarray]

# A partition's examples of one class: their bins, the class weight and optional bootstrap counts by tree and example.
Block = tuple[np.ndarray, float, np.ndarray | None]

# The best split of each open node: the selected candidate, its last bin on the left, the gain, and the class weight
# totals of the node and of its two children, both indexed by class and node.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Inverting the bitset of a test's true outcome gives the bitset of its false outcome.
_XOR_MASKS = np.array([[2**64 - 1], [0]], np.uint64)

# Sized so that a chunk stays in the CPU cache between operations.
_WORDS_PER_CHUNK = 2**15


class SplitRequest(NamedTuple):
    """A request to split a tree's open nodes.

    For each level, ``path`` holds every node's parent and the test outcome that leads to the node. ``offered`` holds
    each node's candidates: features when bootstrapping, otherwise individual tests. ``choices`` is the number of
    possible splits per candidate. ``sums`` holds the weight totals by class and node, or None for the root.
    """

    path: Sequence[tuple[np.ndarray, np.ndarray]]
    offered: np.ndarray
    choices: np.ndarray
    sums: np.ndarray | None


class DenseTree(NamedTuple):
    """A fitted tree padded to full depth. Node ``n`` routes to ``2n`` if its feature is at most its threshold.

    ``shares`` holds the two class probabilities of each node in the last level.
    """

    features: np.ndarray
    cuts: np.ndarray
    shares: np.ndarray


def binned(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> list[BinnedData]:
    """Bin all batches of ``features`` and ``label`` into a single item, or return an empty list if there are no rows."""
    dtype = np.min_scalar_type(max(map(len, thresholds)))
    chunks = []
    for batch in filter(len, batches):
        values = (
            batch["features"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), len(thresholds))
        )
        if not np.isfinite(values).all():
            raise ValueError("features must be finite numbers")
        bins = np.array(
            [cuts.searchsorted(column) for cuts, column in zip(thresholds, values.T)],
            dtype,
        )
        chunks.append((bins, np.array(batch["label"])))
    return (
        [tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*chunks))]
        if chunks
        else []
    )


def by_class(
    rows: BinnedData, weights: Sequence[float], copies: np.ndarray | None = None
) -> list[Block]:
    """Split the rows into one block per class, preserving row order."""
    bins, labels = rows
    indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    return [
        (
            bins.take(indices, axis=1),
            weight,
            None if copies is None else copies.take(indices, axis=1),
        )
        for indices, weight in zip(indices_by_class, weights)
    ]


def sampled(
    partition: int,
    items: Iterable[BinnedData],
    samples: Sequence[np.ndarray],
    last_bins: np.ndarray,
) -> Iterator[np.ndarray]:
    """Count the sampled rows above each threshold, indexed by class, forest, feature and threshold.

    ``samples`` identifies each forest's sampled rows by partition ID and offset within the partition.
    """
    for bins, labels in items:
        counts = np.zeros((2, *last_bins.shape), int)
        for forest_idx, (partition_ids, offsets) in enumerate(samples):
            rows = offsets[partition_ids == partition]
            is_above = bins[:, rows].T[..., None] > last_bins[forest_idx]
            counts[:, forest_idx] = [
                is_above[labels[rows] == label].sum(axis=0) for label in (0, 1)
            ]
        yield counts


def summed(
    partition: int,
    items: Iterable[Sequence[Block]],
    requests: Mapping[int, SplitRequest],
    tests: Sequence[int],
) -> Iterator[Histogram]:
    """Yield this partition's histogram for each requested tree. ``tests`` is the number of tests per feature."""
    for blocks in items:
        builders = [_HistogramBuilder(block, tests) for block in blocks]
        for tree_id, request in requests.items():
            yield (tree_id, partition), np.array(
                [builder.sums(tree_id, request) for builder in builders]
            )


def chosen(
    histograms: Iterable[Histogram], requests: Mapping[int, SplitRequest]
) -> Iterator[tuple[int, Splits]]:
    """Merge each tree's histograms and yield its best splits.

    The histograms arrive sorted by key, so floating-point rounding is the same on any cluster.
    """
    for tree_id, group in groupby(histograms, key=lambda histogram: histogram[0][0]):
        yield tree_id, _select_best_splits(
            sum(sums for _, sums in group), requests[tree_id]
        )


def gini(class_weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of weight totals whose first axis is the class."""
    probs = class_weights / (class_weights[0] + class_weights[1])
    return 1 - probs[0] * probs[0] - probs[1] * probs[1]


def make_forest_predictor(
    forests: Sequence[Sequence[DenseTree]], num_features: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps a batch of feature arrays to churn probabilities averaged over the forests."""

    def predict(batch: pa.Array) -> pa.Array:
        values = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), num_features)
        )
        return pa.array(
            sum(_predict_probability(trees, values) for trees in forests) / len(forests)
        )

    return predict


def _predict_probability(trees: Sequence[DenseTree], values: np.ndarray) -> np.ndarray:
    row_offsets = np.arange(len(values)) * values.shape[1]
    votes = np.zeros((len(values), 2))
    for features, thresholds, leaf_probs in trees:
        node = np.ones(len(values), np.intp)
        for _ in range(len(leaf_probs).bit_length() - 1):
            goes_left = values.take(
                row_offsets + features.take(node)
            ) <= thresholds.take(node)
            node += node
            node += ~goes_left
        votes += leaf_probs.take(node - len(leaf_probs), axis=0)
    return votes[:, 1] / (votes[:, 0] + votes[:, 1])


def _select_best_splits(histogram: np.ndarray, request: SplitRequest) -> Splits:
    cumulative = histogram.cumsum(axis=3)
    nodes = np.arange(len(request.offered))
    num_bins = cumulative.shape[3]
    left, right = (
        side.reshape(2, len(nodes), -1)
        for side in (cumulative, cumulative[..., -1:] - cumulative)
    )
    is_valid = (np.arange(num_bins) < request.choices[..., None]).reshape(
        len(nodes), -1
    )
    sums = (
        (left + right)[:, nodes, is_valid.argmax(axis=1)]
        if request.sums is None
        else request.sums
    )
    w_left = left.sum(axis=0)
    w_right = right.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            gini(sums)[:, None]
            - w_left / (w_left + w_right) * gini(left)
            - w_right / (w_left + w_right) * gini(right)
        )
    gains[~is_valid | (w_left == 0) | (w_right == 0)] = 0
    best = gains.argmax(axis=1)
    child_sums = np.stack([left[:, nodes, best], right[:, nodes, best]], axis=2)
    return (
        request.offered[nodes, best // num_bins],
        best % num_bins,
        gains[nodes, best],
        sums,
        child_sums,
    )


class _HistogramBuilder:
    """Builds a block's histograms from one bitset per test, computed once and shared by all trees in a pass."""

    def __init__(self, block: Block, tests: Sequence[int]):
        self._bins, self._weight, self._copies = block
        self._size = self._bins.shape[1]
        self._width = max(tests) + 1
        bitsets = np.zeros((1 + sum(tests), self._size // 64 + 1), np.uint64)
        masks = (
            values > last_bin
            for values, num_tests in zip(self._bins, tests)
            for last_bin in range(num_tests)
        )
        for bitset, values in zip(
            bitsets.view(np.uint8), chain([np.ones(self._size, bool)], masks)
        ):
            bitset[: (self._size + 7) // 8] = np.packbits(values)
        self._everyone = bitsets[:1]
        self._above = bitsets[1:]
        # Accumulate sequentially to match Spark's trainer. Multiplying would round differently and change tie-breaking.
        self._weight_of = np.append(0.0, np.full(self._size, self._weight).cumsum())

    def sums(self, tree_id: int, request: SplitRequest) -> np.ndarray:
        """Return the weight totals indexed by node, candidate column and bin."""
        node_bitsets = self._everyone
        for parents, outcomes in request.path:
            matches = self._above[outcomes // 2]
            matches ^= _XOR_MASKS[outcomes % 2]
            matches &= node_bitsets[parents]
            node_bitsets = matches
        if self._copies is None:
            return self._by_answer(node_bitsets, request.offered)
        return self._by_bin(node_bitsets, request.offered, self._copies[tree_id])

    def _by_answer(
        self, node_bitsets: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        num_above = np.empty_like(candidates)
        step = 1 + _WORDS_PER_CHUNK // (candidates.shape[1] * node_bitsets.shape[1])
        for start in range(0, len(node_bitsets), step):
            matches = self._above.take(candidates[start : start + step], axis=0)
            matches &= node_bitsets[start : start + step, None]
            num_above[start : start + step] = _popcount(matches)
        return self._weight_of[
            np.stack([_popcount(node_bitsets)[:, None] - num_above, num_above], axis=2)
        ]

    def _by_bin(
        self, node_bitsets: np.ndarray, candidates: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        node_ids = np.arange(1, len(node_bitsets) + 1)
        row_nodes = np.zeros(self._size, np.min_scalar_type(len(node_bitsets)))
        for bit in reversed(range(len(node_bitsets).bit_length())):
            bit_plane = np.bitwise_or.reduce(node_bitsets[(node_ids >> bit) % 2 == 1])
            row_nodes += row_nodes + np.unpackbits(
                bit_plane.view(np.uint8), count=self._size
            )
        rows = np.flatnonzero((row_nodes > 0) & (copies > 0))
        node = row_nodes.take(rows).astype(np.intp) - 1
        row_weights = copies.take(rows) * self._weight
        node_offsets = node * self._width
        histogram = np.empty((*candidates.shape, self._width))
        for idx, feature_offsets in enumerate(
            candidates.T.astype(np.intp) * self._size
        ):
            cells = feature_offsets.take(node, mode="wrap")
            cells += rows
            np.add(node_offsets, self._bins.take(cells, mode="wrap"), out=cells)
            histogram[:, idx] = np.bincount(
                cells, row_weights, len(node_bitsets) * self._width
            ).reshape(-1, self._width)
        return histogram


def _popcount(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=-1, dtype=np.uint32)
