"""Texts as flat numpy arrays, for the work done inside tasks. A null text is treated as empty throughout.

Sequences of unequal length lie end to end in one array, and ``bounds[i]:bounds[i + 1]`` is the i-th of them.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


class TextParts(NamedTuple):
    """The words or lines of some texts, in order: the text that each is in, and its place in ``distinct``."""

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of ``text``, which bounds a task's memory."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 64, size
        ):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def chunk_ranges(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose lengths add up to less than ``size``, not counting the first of each."""
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
    return pairwise([*starts.tolist(), len(lengths)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its length, end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts, and their bounds."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``to_bytes``, without a copy."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def split_words(texts: pa.Array) -> TextParts:
    """The runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    return _parts(lists, pc.not_equal(lists.flatten(), ""))


def split_lines(texts: pa.Array) -> TextParts:
    """The lines that hold a word, untrimmed."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    return _parts(lists, pc.not_equal(pc.ascii_ltrim_whitespace(lists.flatten()), ""))


def _parts(lists: pa.Array, wanted: pa.Array) -> TextParts:
    coded = lists.flatten().filter(wanted).dictionary_encode()
    return TextParts(
        pc.list_parent_indices(lists).filter(wanted).to_numpy(),
        coded.indices.to_numpy(),
        coded.dictionary,
    )
