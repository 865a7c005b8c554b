"""Executor-side boosting functions that aggregate residuals of binned examples by node, feature and bin."""

import gc
import math
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = 1

# Name prefix for row sample masks. A mask has one flag per example and tree.
DRAWN = "drawn"

# Named arrays with examples along the last axis, plus ``widths``, the number of bins per feature.
Block = dict[str, np.ndarray]

# A block and its examples' margins for each model trained on it.
BlockState = tuple[Block, Mapping[int, np.ndarray]]

# Maps node n to its split feature and the last bin routed to child 2n rather than 2n + 1. Parents come first.
Splits = Mapping[int, tuple[int, int]]

# A completed tree's splits and each leaf's contribution to the margin.
BoostingStep = tuple[Splits, Mapping[int, float]]

TALLIES = {
    "model": "bigint",
    "length": "bigint",
    "held_out": "boolean",
    "hits": "bigint",
    "flagged": "bigint",
    "churners": "bigint",
}

_BYTES_PER_BLOCK = 2**25
_ROWS_PER_MERGED_BLOCK = 200_000
_MOST_TRACKED_OBJECTS = 20_000

# A joint histogram is only faster while it fits in the CPU cache and has far fewer cells than there are rows.
_MOST_JOINT_CELLS = 2**15
_ROWS_PER_JOINT_CELL = 6


class HistogramRequest(NamedTuple):
    """A request for histograms of the current tree's ``nodes``, after applying pending ``steps`` to the margins.

    Terms are rounded to multiples of ``unit``, which makes their sums exact regardless of summation order.
    """

    tree: int
    steps: Sequence[BoostingStep]
    splits: Splits
    nodes: Sequence[int]
    unit: float
    sample: str | None = None


def bin_batches(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[Block]:
    """Bin rows with ``features``, ``sign`` and optional ``weight`` and sample masks into blocks of bounded size."""
    return (_build_block(table, thresholds) for table in _coalesce_batches(batches))


def merged(blocks: Iterable[BlockState]) -> Iterator[BlockState]:
    """Merge blocks that belong to the same models, since every pass builds a set of histograms per block."""
    buffers: dict[tuple[int, ...], list[BlockState]] = {}
    for block, margins in blocks:
        buffer = buffers.setdefault(tuple(margins), [])
        buffer.append((block, margins))
        if (
            sum(len(buffered["sign"]) for buffered, _ in buffer)
            >= _ROWS_PER_MERGED_BLOCK
        ):
            yield _concat_blocks(buffers.pop(tuple(margins)))
    yield from map(_concat_blocks, buffers.values())


def update_margins(
    margin: np.ndarray, bins: np.ndarray, steps: Sequence[BoostingStep]
) -> np.ndarray:
    """Return the margins with the leaf outputs of the trees in ``steps`` added."""
    for splits, outputs in steps:
        leaf_masks = _assign_to_leaves(bins, splits)
        leaf_indices = np.zeros(len(margin), np.min_scalar_type(len(leaf_masks)))
        for index, mask in enumerate(leaf_masks.values()):
            leaf_indices += mask.view(np.uint8) * leaf_indices.dtype.type(index)
        margin = margin + np.array([outputs[leaf] for leaf in leaf_masks]).take(
            leaf_indices
        )
    return margin


def renewed(
    progress: BlockState,
    steps: Mapping[int, Sequence[BoostingStep]],
    samples: Collection[str],
) -> list[BlockState]:
    """Apply ``steps`` to the margins of active models and drop data that only finished models needed."""
    block, previous = progress
    margins = {
        model: update_margins(previous[model], block["bins"], steps[model])
        for model in previous
        if model in steps
    }
    pruned_block = {
        name: values
        for name, values in block.items()
        if name in samples or not name.startswith(DRAWN)
    }
    return [(pruned_block, margins)] if margins else []


def summed(
    blocks: Iterable[BlockState], requests: Mapping[int, HistogramRequest]
) -> Iterable[tuple[int, np.ndarray]]:
    """Sum histograms across blocks for each model that has a request."""
    # Workers run garbage collection after every task, and scanning the imported libraries takes longer than a pass.
    if len(gc.get_objects()) > _MOST_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
    totals = {}
    for block, margins in blocks:
        for model in margins.keys() & requests.keys():
            totals[model] = totals.get(model, 0) + _compute_histograms(
                block, margins[model], requests[model]
            )
    return totals.items()


def tallied(
    batches: Iterable[pa.RecordBatch],
    models: Sequence[tuple[int, Sequence[BoostingStep], Collection[int]]],
    everywhere: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield ``TALLIES`` rows for models given as (held-out fold, steps over unbinned features, tree counts).

    Each model is evaluated on its held-out fold, or on all rows if ``everywhere`` is set. ``flagged`` counts
    predicted positives and ``hits`` counts true positives.
    """
    for table in _coalesce_batches(batches):
        features, folds = (
            np.ascontiguousarray(_column_to_matrix(table, "features")),
            table["fold"].to_numpy(),
        )
        churned, count_rows = table["churned"].to_numpy(), []
        for fold, model_indices in groupby(
            range(len(models)), key=lambda model: models[model][0]
        ):
            eval_features, labels, in_fold = (
                column if everywhere else column.compress(folds == fold, axis=-1)
                for column in (features, churned, folds == fold)
            )
            for model in model_indices:
                (_, steps, tree_counts), margin = models[model], np.zeros(len(in_fold))
                for start, num_trees in pairwise([0, *sorted(tree_counts)]):
                    margin = update_margins(
                        margin, eval_features, steps[start:num_trees]
                    )
                    masks = (margin > 0) & labels, margin > 0, labels
                    for held_out, subset in ((True, in_fold), (False, ~in_fold)):
                        count_rows.append(
                            (
                                model,
                                num_trees,
                                held_out,
                                *(np.count_nonzero(mask & subset) for mask in masks),
                            )
                        )
        yield pa.record_batch(dict(zip(TALLIES, map(list, zip(*count_rows)))))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _column_to_matrix(rows: pa.Table, name: str) -> np.ndarray:
    return (
        rows[name]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), -1)
        .T
    )


def _build_block(rows: pa.Table, thresholds: Sequence[np.ndarray]) -> Block:
    widths = [1 + len(edges) for edges in thresholds]
    bins = [
        edges.searchsorted(values)
        for edges, values in zip(
            thresholds, _column_to_matrix(rows, "features"), strict=True
        )
    ]
    block = {
        "bins": np.array(bins, np.min_scalar_type(max(widths))),
        "widths": np.array(widths),
        "sign": rows["sign"].to_numpy(),
    }
    if "weight" in rows.column_names:
        block["weight"] = rows["weight"].to_numpy()
    for name in rows.column_names:
        if name.startswith(DRAWN):
            block[name] = np.ascontiguousarray(
                np.packbits(_column_to_matrix(rows, name), axis=0, bitorder="little")
            )
    return block


def _concat_blocks(alike: Sequence[BlockState]) -> BlockState:
    block, margins = (
        {
            name: np.concatenate([part[name] for part in parts], axis=-1)
            for name in parts[0]
        }
        for parts in zip(*alike)
    )
    return {**block, "widths": alike[0][0]["widths"]}, margins


def _assign_to_leaves(bins: np.ndarray, splits: Splits) -> dict[int, np.ndarray]:
    """Return a boolean mask of the examples in each leaf."""
    leaf_masks = {ROOT: np.ones(bins.shape[1], bool)}
    for node, (feature, last_bin) in splits.items():
        parent_mask = leaf_masks.pop(node)
        leaf_masks[2 * node] = parent_mask & (bins[feature] <= last_bin)
        leaf_masks[2 * node + 1] = parent_mask ^ leaf_masks[2 * node]
    return leaf_masks


def _compute_histograms(
    block: Block, margin: np.ndarray, request: HistogramRequest
) -> np.ndarray:
    """Compute histograms indexed by node, statistic, feature and bin.

    The statistics are the row count, the sum of weights (if weighted) and the sum of weighted residuals.
    """
    bins = block["bins"]
    sign = block["sign"]
    weight = block.get("weight")
    unit = request.unit
    sampled = (
        request.sample
        and (block[request.sample][request.tree // 8] & (1 << request.tree % 8)) > 0
    )
    if request.splits:
        leaf_masks = _assign_to_leaves(bins, request.splits)
        node_rows = [
            np.flatnonzero(
                leaf_masks[node] & sampled if request.sample else leaf_masks[node]
            )
            for node in request.nodes
        ]
        row_indices = np.concatenate(node_rows)
        num_groups = len(node_rows)
        group_ids = np.repeat(
            np.arange(num_groups, dtype=np.min_scalar_type(num_groups)),
            list(map(len, node_rows)),
        )
        bins = _columns(bins, row_indices)
        sign = sign.take(row_indices)
        margin = margin.take(row_indices)
        weight = None if weight is None else weight.take(row_indices)
    elif request.sample:
        # Aggregating the few unsampled rows into a separate group is cheaper than filtering them out.
        group_ids = (~sampled).view(np.uint8)
        num_groups = 2
    else:
        group_ids = np.zeros(len(sign), np.uint8)
        num_groups = 1

    # The first tree fits the signed labels directly; later trees fit the negative gradient of the log loss.
    if request.tree:
        residual = update_margins(margin, bins, request.steps) * (2 * sign)
        np.exp(residual, out=residual)
        residual += 1
        np.divide(4 * sign, residual, out=residual)
    else:
        residual = sign.astype(float)
    scaled_weight = 1 / unit if weight is None else np.rint(weight / unit)
    residual *= scaled_weight

    # Pack weights and residuals into the real and imaginary parts to sum both in a single pass.
    terms = np.empty(len(sign), complex)
    terms.real = scaled_weight * unit
    np.multiply(np.rint(residual, out=residual), unit, out=terms.imag)
    return _sums_by_bin(
        terms, group_ids, num_groups, bins, block["widths"].tolist(), weight is not None
    )[: len(request.nodes)]


def _columns(bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
    selected = np.empty((len(bins), len(rows)), bins.dtype)
    for source, target in zip(bins, selected):
        source.take(rows, out=target, mode="wrap")
    return selected


def _sums_by_bin(
    terms: np.ndarray,
    group_ids: np.ndarray,
    num_groups: int,
    bins: np.ndarray,
    widths: Sequence[int],
    with_counts: bool,
) -> np.ndarray:
    """Build a joint histogram in one pass per feature bundle, then marginalise it to get each feature's sums."""
    histograms = np.zeros((num_groups, 2 + with_counts, len(bins), max(widths)))
    for bundle in _bundle_features(
        widths, min(_MOST_JOINT_CELLS, len(terms) // _ROWS_PER_JOINT_CELL) // num_groups
    ):
        num_cells = num_groups * math.prod(widths[feature] for feature in bundle)
        cell_indices = group_ids.astype(
            np.promote_types(bins.dtype, np.min_scalar_type(num_cells))
        )
        for feature in bundle:
            cell_indices *= widths[feature]
            cell_indices += bins[feature]
        cell_indices = cell_indices.astype(np.intp)
        sums = np.zeros(num_cells, complex)
        np.add.at(sums, cell_indices, terms)
        counts = [np.bincount(cell_indices, minlength=num_cells)] if with_counts else []
        joint = np.array([*counts, sums.real, sums.imag])
        for feature in bundle:
            joint = joint.reshape(len(joint), num_groups, widths[feature], -1)
            histograms[:, :, feature, : widths[feature]] = joint.sum(axis=3).swapaxes(
                0, 1
            )
            joint = joint.sum(axis=2)
    return histograms


def _bundle_features(widths: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily pack features into bundles of at most ``max_cells`` bin combinations. A single feature may exceed this."""
    bundles, sizes = [], []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for index, size in enumerate(sizes):
            if size * widths[feature] <= max_cells:
                bundles[index].insert(0, feature)
                sizes[index] *= widths[feature]
                break
        else:
            bundles.append([feature])
            sizes.append(widths[feature])
    return bundles
