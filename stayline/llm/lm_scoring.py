"""Document likelihood scoring with a subword language model and a word-count baseline.

A text is tokenized into its words, with ASCII letters lowercased, followed by one end token.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import (
    TextParts,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from stayline.llm.lattice import END, LatticeBuilder
from stayline.llm.tables import map_text_batches, save
from stayline.operators.joins import salted_join

END_TOKEN = ""

_MAX_COMMON_WORD_LENGTH = 48


@dataclass(frozen=True)
class LanguageModel:
    """``words`` is the saved table of every training ``word`` and its ``count``; other fields have a fixed size."""

    words: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int
    pieces: list[bytes]
    log_weights: np.ndarray


def fit_language_model(
    docs: DataFrame, vocabulary: Mapping[bytes, float], passes: int = 2
) -> LanguageModel:
    """Count the tokens in ``docs`` and re-estimate the ``vocabulary`` weights by expectation-maximization.

    The set of pieces is fixed. Each of the ``passes`` sets their weights from their expected counts in the
    training words, with the vocabulary's probabilities as a prior worth one pseudo-count per piece. With no
    passes, or no documents, those probabilities are used unchanged. Duplicate rows are counted each time.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _words(batch)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.code)}
            )
            yield pa.record_batch(
                {
                    "word": pa.array([END_TOKEN], words.distinct.type),
                    "count": [len(batch)],
                }
            )

    partial_counts = map_text_batches(
        docs.select("text"), count_words, "word string, count bigint"
    )
    word_counts = save(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
        bulky=True,
    )
    end_token_count = F.when(F.col("word") == END_TOKEN, F.col("count"))
    totals = word_counts.agg(
        F.sum("count"), F.count("*"), F.sum(end_token_count)
    ).first()
    n_tokens, n_distinct, n_texts = (total or 0 for total in totals)

    pieces = list(vocabulary)
    prior = np.array(list(vocabulary.values()))
    lattice_builder = LatticeBuilder(pieces)
    log_weights = np.log(prior)
    for _ in range(passes):
        expected_counts = _compute_expected_counts(
            word_counts.filter(F.col("word") != END_TOKEN), lattice_builder, log_weights
        ) + prior * len(pieces)
        expected_counts[pieces.index(END)] += n_texts
        log_weights = np.log(expected_counts / expected_counts.sum())
    return LanguageModel(
        word_counts, n_tokens, n_distinct, n_texts, pieces, log_weights
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, max_common_words: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row's full text.

    ``score`` is the text's log10 probability, marginalized over all subword segmentations. ``base_score`` is
    its log10 probability from word counts with add-one smoothing, and ``n_known`` counts its tokens seen in
    training. A null or empty text is scored as just the end token. Duplicate rows yield identical output rows.

    Short words with a training frequency of at least ``1 / max_common_words`` are looked up locally in each
    task; there are at most ``max_common_words`` of them. All others are joined with the word count table.
    This avoids shuffling the most frequent words, and the scores are exact for any ``max_common_words``.
    """
    is_common = F.col("count") >= -(-model.n_tokens // max_common_words)
    common_table = model.words.filter(
        is_common & (F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    ).toArrow()
    common_words = common_table["word"].combine_chunks()
    common_counts = np.append(common_table["count"].to_numpy(), 0)
    lattice_builder = LatticeBuilder(model.pieces)
    log_weights = model.log_weights
    n_texts = model.n_texts
    end_log_prob = log_weights[model.pieces.index(END)]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_idx, word_idx, unique_words = _words(batch)
            counts = common_counts[
                pc.index_in(unique_words, common_words).fill_null(-1).to_numpy()
            ]
            rare_idx = np.flatnonzero((counts == 0)[word_idx])
            n_words, n_rare = (
                np.bincount(indices, minlength=len(batch))
                for indices in (doc_idx, doc_idx[rare_idx])
            )
            log_probs = np.bincount(
                doc_idx,
                lattice_builder.log_likelihoods(unique_words, log_weights)[word_idx],
                len(batch),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_words + 1,
                    "n_known": n_words - n_rare + (n_texts > 0),
                    "log_counts": np.bincount(
                        doc_idx, np.log10(counts + 1)[word_idx], len(batch)
                    )
                    + math.log10(n_texts + 1),
                    "score": (log_probs + end_log_prob) / math.log(10),
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare),
                        unique_words.take(word_idx[rare_idx]),
                    ),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, rare array<string>"
    scored = map_text_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), score_batches, schema
    )
    scored = save(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored", bulky=True
    )
    rare_word_stats = (
        salted_join(
            scored.selectExpr("row", "explode(rare) AS word"),
            model.words,
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
        )
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
        (
            F.col("log_counts")
            + F.zeroifnull("log_found")
            - F.col("n_tokens") * log_total
        ).alias("base_score"),
        "score",
    )


def _words(batch: pa.RecordBatch) -> TextParts:
    return split_words(pc.ascii_lower(batch["text"]))


def _compute_expected_counts(
    word_counts: DataFrame, lattice_builder: LatticeBuilder, log_weights: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count over all words. Only one value per piece is collected to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(len(log_weights))
        for batch in batches:
            expected_counts += lattice_builder.expected_uses(
                batch["word"], batch["count"].to_numpy(), log_weights
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "piece bigint, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_weights)
    )
