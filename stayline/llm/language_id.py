"""Compression-based language identification: predict the language whose model gives the shortest code length.

The models use byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat,
1990). They are frozen after training, so a text's code length does not depend on what else is scored.

An n-gram is packed into an integer, with the predicted byte in the lowest bits and its context above it.
Texts are left-padded with the byte 0xFF, which never occurs in UTF-8.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.arrays import SLICE_BYTES, slice_batches, texts_to_bytes
from stayline.llm.tables import join_lookup_table, map_text_batches, save

UNDETERMINED = "und"

_LONGEST_ORDER = 6


class ContextLevel(NamedTuple):
    """The sorted nodes at one depth of a context tree.

    ``totals`` is the sum of each context's n-gram counts and its escape count. ``excluded`` is the total
    count, in the next shorter context, of the bytes seen after this one. They are excluded after an escape.
    """

    ngrams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, stored as a list of levels starting from the empty context."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (row) under each language model (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, bounds in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, rank = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = rank[encoded.indices.to_numpy()]
            non_empty = np.flatnonzero(np.diff(bounds))
            for column, tree in enumerate(self.trees.values()):
                bits[non_empty, column] += np.add.reduceat(
                    _compute_code_lengths(tree, unique_ngrams)[indices],
                    bounds[non_empty],
                )
        return bits


def fit_language_models(
    docs: DataFrame, order: int = 4, max_nodes: int = 1 << 22
) -> LanguageModels:
    """Fit a PPM model per ``lang`` by counting the bytes that follow each context of up to ``order`` bytes.

    The trees are serialized to every task, so their size is capped. Each level of each language gets an equal
    share ``k`` of ``max_nodes``, and keeps the n-grams that make up at least ``1 / k`` of that language's bytes.
    Rarer n-grams add to their context's escape count and back off to a shorter context.

    Rows with a null language, or a null or empty text, are ignored. Duplicate rows are counted each time.
    """
    if not 0 <= order <= _LONGEST_ORDER:
        raise ValueError(f"the order must be from 0 to {_LONGEST_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, _ in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "ngram": unique_ngrams,
                            "count": counts,
                        }
                    )

    total_count = F.sum("count").alias("count")
    labelled_docs = docs.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_text_batches(
        labelled_docs, count_ngrams, "lang string, ngram bigint, count bigint"
    )
    ngram_counts = save(
        partial_counts.groupBy("lang", "ngram").agg(total_count), "byte-ngrams"
    )
    lang_sizes = save(
        ngram_counts.groupBy("lang").agg(F.sum("count").alias("bytes")),
        "language-sizes",
    )
    nodes_per_level = max_nodes // (max(lang_sizes.count(), 1) * (order + 1))
    nodes = (
        ngram_counts.selectExpr("*", f"explode(sequence(0, {order})) AS depth")
        .groupBy(
            "lang",
            "depth",
            F.expr("ngram & (shiftleft(256L, 8 * depth) - 1)").alias("ngram"),
        )
        .agg(total_count)
        .withColumn(
            "visits",
            F.sum("count").over(
                Window.partitionBy("lang", "depth", F.shiftright("ngram", 8))
            ),
        )
    )
    frequent_nodes = join_lookup_table(nodes, lang_sizes, "lang").filter(
        F.col("count").cast("double") * nodes_per_level >= F.col("bytes")
    )
    table = frequent_nodes.drop("bytes").toArrow().sort_by("ngram")
    languages = sorted(table["lang"].unique().to_pylist())
    return LanguageModels(
        order,
        {
            lang: _build_context_tree(table.filter(pc.field("lang") == lang))
            for lang in languages
        },
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row, based only on its full text.

    ``score`` is the posterior probability of the predicted language under a uniform prior. Ties go to the
    language that sorts first. A text that is null or has no letters gets ``und``, a score of 0 and null
    ``bits_per_byte``, as does every text if ``models`` is empty. Duplicate rows are preserved.
    """
    labels = pa.array([*models.trees, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            byte_lengths = pc.binary_length(batch["text"]).to_numpy()
            bits = np.column_stack(
                [
                    models.code_lengths(batch["text"]),
                    np.full(len(batch), np.finfo(float).max),
                ]
            )
            min_bits = bits.min(axis=1)
            is_unknown = (byte_lengths == 0) | (not models.trees)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(
                        np.where(is_unknown, len(labels) - 1, bits.argmin(axis=1))
                    ),
                    "score": np.where(
                        is_unknown,
                        0.0,
                        1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                    ),
                    "bits_per_byte": pa.array(
                        min_bits / np.maximum(byte_lengths, 1), mask=is_unknown
                    ),
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", r"if(text RLIKE '\\p{L}', text, '') AS text"
    )
    return map_text_batches(
        texts,
        predict_batches,
        "doc_id bigint, lang_pred string, score double, bits_per_byte double",
    )


def _ngram_mask(depth: int) -> int:
    return (256 << 8 * depth) - 1


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte in chunks of bounded size, with the text offsets within each chunk."""
    data, bounds = texts_to_bytes(texts)
    byte_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 1)), strides=1)
    for chunk in (
        np.array_split(byte_windows, 1 + len(data) // (SLICE_BYTES * 5 // 4))
        if len(data)
        else ()
    ):
        ngrams = chunk.astype(np.int64)
        for context_len in range(order):
            positions = bounds[:-1][np.diff(bounds) > context_len] + context_len
            ngrams[
                positions[(positions >= 0) & (positions < len(ngrams))]
            ] |= ~_ngram_mask(context_len)
        ngrams &= _ngram_mask(order)
        yield ngrams, bounds.clip(0, len(ngrams))
        bounds = bounds - len(ngrams)


def _build_context_tree(nodes: pa.Table) -> list[ContextLevel]:
    """Build one language's tree. An n-gram's suffix is at least as frequent, so it is always present too."""
    tree: list[ContextLevel] = []
    for depth in range(pc.max(nodes["depth"]).as_py() + 1):
        level = nodes.filter(pc.field("depth") == depth)
        ngrams, counts, visits = (
            level[name].to_numpy() for name in ("ngram", "count", "visits")
        )
        contexts, starts, n_successors = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        totals = visits[starts] + n_successors
        suffix_counts = (
            tree[-1].counts[
                np.searchsorted(tree[-1].ngrams, ngrams & _ngram_mask(depth - 1))
            ]
            if tree
            else 0 * counts
        )
        escapes = totals - np.add.reduceat(counts, starts)
        tree.append(
            ContextLevel(
                ngrams,
                counts,
                contexts,
                escapes,
                totals,
                np.add.reduceat(suffix_counts, starts),
            )
        )
    return tree


def _compute_code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte, escaping to shorter contexts until one contains it."""
    probs = np.ones(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded = np.zeros(len(ngrams), np.int64)
    for depth, level in reversed(list(enumerate(tree))):
        context_idx, has_context = _search_sorted(
            level.contexts, (ngrams[pending] & _ngram_mask(depth)) >> 8
        )
        active = pending[has_context]
        context_idx = context_idx[has_context]
        node_idx, has_ngram = _search_sorted(
            level.ngrams, ngrams[active] & _ngram_mask(depth)
        )
        counts = np.where(has_ngram, level.counts[node_idx], level.escapes[context_idx])
        probs[active] *= counts / (level.totals[context_idx] - excluded[active])
        excluded[active] = level.excluded[context_idx]
        pending = np.delete(pending, np.flatnonzero(has_context)[has_ngram])
    probs[pending] /= 256 - len(tree[0].ngrams)
    return -np.log2(probs)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets
