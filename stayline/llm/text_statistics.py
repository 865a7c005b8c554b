"""Per-document text statistics used by the quality rules."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from stayline.llm.arrays import (
    TextParts,
    slice_batches,
    split_lines,
    split_words,
    texts_to_bytes,
)
from stayline.llm.tables import map_text_batches

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)
SYMBOLS = "#*$%&|<>"

_SLICE_BYTES = 1 << 20
_CLASSES = _OTHER, _UNCOUNTED, _CAPITAL, _MARK, _SYMBOL = range(5)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS[0x80:0xC0] = _UNCOUNTED  # UTF-8 continuation bytes.
_BYTE_CLASS[list(string.whitespace.encode())] = _UNCOUNTED
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASS[list((string.digits + string.punctuation).encode())] = _MARK
_BYTE_CLASS[list(SYMBOLS.encode())] = _SYMBOL


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``COUNT_COLUMNS``, which are all 0 for null or empty text.

    * ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points
    * ``n_symbols``, ``n_capitals``, ``n_marks``: ``SYMBOLS``, A to Z, and digits or other ASCII punctuation
    * ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text
    """
    df = df.drop(*COUNT_COLUMNS)
    passthrough_schema = df.drop("text").schema

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    **_compute_counts(batch["text"]),
                }
            )

    return map_text_batches(
        df,
        add_counts,
        StructType(
            [
                *passthrough_schema,
                *(StructField(name, LongType()) for name in COUNT_COLUMNS),
            ]
        ),
    )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    data, offsets = texts_to_bytes(texts)
    bin_ids = (
        np.repeat(np.arange(len(texts)) * len(_CLASSES), np.diff(offsets))
        + _BYTE_CLASS[data]
    )
    class_counts = np.bincount(bin_ids, minlength=len(texts) * len(_CLASSES)).reshape(
        len(texts), -1
    )
    words = split_words(texts)
    lines = split_lines(texts)
    _, first_indices = np.unique(
        lines.owner * len(lines.distinct) + lines.code, return_index=True
    )
    return {
        "n_words": count_per_text(words.owner),
        "word_chars": np.diff(offsets) - class_counts[:, _UNCOUNTED],
        "n_symbols": class_counts[:, _SYMBOL],
        "n_dup_lines": count_per_text(np.delete(lines.owner, first_indices)),
        "n_repeat_words": count_per_text(words.owner[_repeated_trigram_mask(words)]),
        "n_lines": count_per_text(lines.owner),
        "n_capitals": class_counts[:, _CAPITAL],
        "n_marks": class_counts[:, _MARK],
    }


def _repeated_trigram_mask(words: TextParts) -> np.ndarray:
    def factorize(values: np.ndarray) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

    text_ids = words.owner
    word_ids = words.code
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = factorize(
        (text_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigrams = factorize(bigrams * vocab_size + word_ids[starts + 2])
    mask = np.zeros(len(word_ids), bool)
    mask[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return mask
