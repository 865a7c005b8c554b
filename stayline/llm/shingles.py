"""Build, sketch and intersect sets of hashed word shingles within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    chunk_ranges,
    texts_to_bytes,
)

SLICE_BYTES = 1 << 19
SKETCH_TOKENS = 128
SKETCH_TYPE = np.dtype("<u2")

_CACHED_VALUES = 1 << 15
_MATRIX_CELLS = 1 << 22
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class HashSets(NamedTuple):
    """Sets of 64-bit hashes, stored as a flat array with offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> HashSets:
    """Hash each text's distinct shingles of ``shingle_size`` lowercased words. A shorter text is a single shingle."""
    word_hashes, word_offsets = _hash_words(pc.utf8_lower(texts))
    lengths = np.diff(word_offsets)
    padding = shingle_size - 1
    starts = word_offsets[:-1] + padding * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + padding * len(lengths), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes
    shingles = padded[: len(padded) - padding]
    for step in range(1, shingle_size):
        shingles = (
            _splitmix64_finalize(shingles) + padded[step : len(padded) - padding + step]
        )
    counts = np.maximum(lengths - padding, lengths > 0)
    sets = [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    return HashSets(
        np.concatenate(sets), lengths_to_offsets(np.array(list(map(len, sets))))
    )


def compute_set_digests(sets: HashSets) -> np.ndarray:
    """Return an order-independent 64-bit digest of each set."""
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(_splitmix64_finalize(sets.values))]
    )
    return _splitmix64_finalize(np.diff(prefix_sums[sets.bounds])).view(np.int64)


def sketches(sets: HashSets) -> np.ndarray:
    """Return one MinHash signature row per set. The fraction of matching positions estimates Jaccard similarity."""
    multipliers = (
        _splitmix64_finalize(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)) | 1
    )
    signatures = np.zeros((SKETCH_TOKENS, len(sets.sizes)), SKETCH_TYPE)
    non_empty = np.flatnonzero(sets.sizes)
    for start, stop in chunk_ranges(sets.sizes[non_empty], _CACHED_VALUES):
        chunk = non_empty[start:stop]
        values = sets.values[sets.bounds[chunk[0]] : sets.bounds[chunk[-1] + 1]]
        starts, permuted = sets.bounds[chunk] - sets.bounds[chunk[0]], np.empty_like(
            values
        )
        signatures[:, chunk] = np.array(
            [
                np.minimum.reduceat(np.multiply(values, m, permuted), starts)
                for m in multipliers
            ]
        )
    return np.ascontiguousarray(signatures.T)


def count_intersections(sets: HashSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful.

    Frequent values are counted by matrix multiplication, and rare values pair by pair.
    """
    n_sets = len(sets.sizes)
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = np.repeat(np.arange(n_sets), sets.sizes)[order]
    value_ids = np.cumsum(_first_occurrence_mask(values)) - 1
    freqs = np.bincount(value_ids)[value_ids]
    intersections = np.zeros((n_sets, n_sets), np.int32)

    threshold = max(n_sets // 32, 1)
    rare_indices = np.flatnonzero((freqs > 1) & (freqs <= threshold))
    for step in range(1, threshold):
        rare_indices = rare_indices[rare_indices + step < len(value_ids)]
        rare_indices = rare_indices[
            value_ids[rare_indices] == value_ids[rare_indices + step]
        ]
        np.add.at(
            intersections, (set_ids[rare_indices], set_ids[rare_indices + step]), 1
        )
    intersections = intersections + intersections.T

    set_ids = set_ids[freqs > threshold]
    value_ids = np.cumsum(_first_occurrence_mask(value_ids[freqs > threshold])) - 1
    block_width = _MATRIX_CELLS // n_sets
    for start in range(0, value_ids.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(value_ids, [start, start + block_width]))
        incidence = np.zeros((n_sets, value_ids[block][-1] - start + 1), np.float32)
        incidence[set_ids[block], value_ids[block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and hash each word in 8-byte chunks. Return the hashes and per-text offsets."""
    data, offsets = texts_to_bytes(texts)
    pad_positions = np.append(offsets, np.repeat(offsets[-1], 7))
    data = np.insert(data, pad_positions, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    starts, stops = (np.flatnonzero(np.diff(_IS_SPACE[data])) + 1).reshape(-1, 2).T
    n_chunks = (stops - starts + 7) >> 3
    remaining = (
        np.repeat(stops - starts, n_chunks) - 8 * concat_ranges(0 * n_chunks, n_chunks)
    ).astype(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        np.repeat(stops, n_chunks) - remaining.view(np.int64)
    ]
    hashes = _splitmix64_finalize(
        (chunks << 8 * (8 - np.minimum(remaining, 8))) ^ _splitmix64_finalize(remaining)
    )
    return np.add.reduceat(hashes, lengths_to_offsets(n_chunks)[:-1]), np.searchsorted(
        starts, offsets
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_first_occurrence_mask(values)]


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first
