"""Detect benchmark contamination in documents using only Spark's built-in functions.

A window is a span of a document with the same word count as a benchmark item. Windows and items are compared as
sets of word shingles, in four steps:

1. Prefilter the corpus, discarding most of it with no false negatives. A window can only match if it contains one
   of an item's highest-weighted shingles and most of its own weight comes from shingles in the benchmark.
2. Compute SimHash fingerprints for the remaining windows and the items.
3. Use a multi-index join to pair windows and items of equal size whose fingerprints are within a Hamming radius.
4. Verify each candidate pair with the exact weighted Jaccard similarity.

A shingle has weight 1, or less if it occurs in several items, which down-weights benchmark boilerplate.
The weight is encoded in the token: a shingle hash whose low bits store the bit length of that item count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.sieve import build_bloom_filter, apply_bloom_filter
from stayline.llm.simhash import fingerprint, hamming_join, min_hamming_radius
from stayline.llm.tables import (
    KEY,
    join_to_documents,
    join_lookup_table,
    save,
    exclude_documents,
)
from stayline.operators.frames import aggregate

_WORDS_EXPR = r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}\\p{M}]+', 0) AS words"
_SHINGLE_HASH_EXPR = "xxhash64(shingle) & -32L"
_TOKEN_EXPR = "shingle | nvl(commonness, 0)"
_WEIGHT_EXPR = "1 / greatest(token & 31, 1)"
_EPSILON = 1e-9

# Use square roots of the weights so that the cosine similarity SimHash estimates is a fraction of shared weight.
_FINGERPRINT_EXPR = fingerprint(
    f"transform(tokens, token -> struct(xxhash64(token) AS hash, sqrt({_WEIGHT_EXPR}) AS vote))"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a window to an item: at least ``similarity`` over shingles of ``shingle_words`` words.

    The Hamming radius is chosen so that a window exactly at the threshold is missed with probability
    ``miss_chance``. More similar windows are missed less often, and exact copies are never missed.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 5e-4

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and self.shingle_words >= 1
            and 0 <= self.miss_chance < 1
        ):
            raise ValueError(
                "similarity and miss_chance must be shares, and a shingle needs a word"
            )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (item_id, text) found anywhere in the document's text.

    ``first_word`` (zero-based), ``n_words``, ``similarity`` and ``hamming`` describe the most similar window,
    with ties broken by earliest position. Words are runs of letters and digits, so matching ignores case,
    punctuation and whitespace. A document shorter than an item is compared in full.

    Documents and items whose text is null or shorter than a shingle never match. Duplicate rows count
    once, and null IDs are preserved.
    """
    columns = (
        "key.doc_id",
        "item.item_id",
        "first_word",
        "n_words",
        "similarity",
        "hamming",
    )
    return _find_matches(docs, benchmark, config).select(*columns)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag, the number of matched items and the closest match for each row of ``docs``.

    Ties are broken by lowest ``item_id``. Nulls, short texts and duplicates match as in ``find_benchmark_passages``.
    """
    closest_match_expr = "min_by(struct(item.item_id, first_word, n_words, similarity), struct(-similarity, item))"
    match_summary = aggregate(
        _find_matches(docs, benchmark, config),
        ["key"],
        {"n_items": "count(*)", "closest": closest_match_expr},
    )
    report_exprs = ("n_items IS NOT NULL AS contaminated", "nvl(n_items, 0) AS n_items")
    return (
        docs.selectExpr(KEY)
        .join(match_summary, "key", "left")
        .selectExpr("key.doc_id AS doc_id", *report_exprs, "closest.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_passages``, preserving all columns."""
    return exclude_documents(docs, _find_matches(docs, benchmark, config))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    vocabulary, items = _index_benchmark_items(benchmark, config)
    texts = docs.selectExpr(KEY, "text")
    ranges = _find_candidate_ranges(
        texts, _select_anchor_shingles(items, config), config
    )
    windows = save(
        _build_candidate_windows(texts, ranges, vocabulary, config), "suspect-windows"
    )
    radius = min_hamming_radius(config.similarity, config.miss_chance)
    candidates = hamming_join(
        windows, items.select("item", "size", "fingerprint"), "size", radius
    )

    similarity_expr = f"{_weight_of('array_intersect(tokens, wanted)')} / {_weight_of('array_union(tokens, wanted)')}"
    verified = (
        join_lookup_table(
            candidates, items.selectExpr("item", "tokens AS wanted"), "item"
        )
        .selectExpr(
            "key",
            "item",
            "first_word",
            "n_words",
            "hamming",
            f"round({similarity_expr}, 12) AS similarity",
        )
        .filter(F.col("similarity") >= config.similarity)
    )
    best_window_expr = "min_by(struct(first_word, n_words, similarity, hamming), struct(-similarity, first_word))"
    return aggregate(verified, ["key", "item"], {"best": best_window_expr}).select(
        "key", "item", "best.*"
    )


def _index_benchmark_items(
    benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Build the shingle vocabulary (``commonness``) and item index (``size`` in shingles, ``tokens``, ``fingerprint``)."""
    keyed_items = benchmark.selectExpr(
        "struct(item_id, xxhash64(text) AS digest) AS item", "text"
    ).distinct()
    shingles = save(
        _explode_shingles(keyed_items.selectExpr("item", _WORDS_EXPR), config),
        "item-shingles",
    )
    frequency_agg = {"commonness": "length(bin(count(DISTINCT item.digest)))"}
    vocabulary = save(
        aggregate(shingles, ["shingle"], frequency_agg), "benchmark-lexicon"
    )
    item_aggs = {
        "size": "max(n_shingles)",
        "tokens": f"sort_array(collect_set({_TOKEN_EXPR}))",
    }
    items = aggregate(
        join_lookup_table(shingles, vocabulary, "shingle"), ["item"], item_aggs
    )
    return vocabulary, save(
        items.selectExpr("*", f"{_FINGERPRINT_EXPR} AS fingerprint"), "benchmark-items"
    )


def _select_anchor_shingles(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return enough of each item's highest-weighted shingles that every match contains one, with the item's size."""
    cumulative_weight_expr = "sum(weight) OVER (PARTITION BY item ORDER BY weight, token ROWS UNBOUNDED PRECEDING)"
    anchors = (
        items.selectExpr("item", "size", "explode(tokens) AS token")
        .selectExpr("*", f"{_WEIGHT_EXPR} AS weight")
        .selectExpr(
            "token & -32L AS shingle",
            "size",
            f"{cumulative_weight_expr} / sum(weight) OVER (PARTITION BY item) AS share",
        )
        .filter(F.col("share") >= config.similarity - _EPSILON)
    )
    return save(anchors.drop("share").distinct(), "benchmark-anchors")


def _find_candidate_ranges(
    texts: DataFrame, anchors: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return, per document, the ranges of start positions for windows that contain an anchor shingle.

    This is the only step that tokenizes every text, and non-anchor shingles are filtered out during the scan.
    Each range has fewer start positions than twice its window width in shingles, regardless of text length.
    """
    shingles = _explode_shingles(texts.selectExpr("key", _WORDS_EXPR), config)
    filtered_shingles = apply_bloom_filter(
        shingles, build_bloom_filter(anchors, "shingle"), "shingle"
    )
    tiles = (
        join_lookup_table(
            save(filtered_shingles, "sifted-shingles"), anchors, "shingle"
        )
        .groupBy("key", "size", "n_shingles", F.expr("position DIV size").alias("tile"))
        .agg(F.min("position").alias("earliest"), F.max("position").alias("latest"))
        .selectExpr("*", "least(size, n_shingles) AS width")
    )
    previous_end_expr = "lag(latest) OVER (PARTITION BY key, size ORDER BY tile)"
    ranges = tiles.repartition("key").selectExpr(
        "key",
        "size",
        "width",
        f"greatest(earliest - width + 1, {previous_end_expr} + 1, 0) AS first",
        "least(latest, n_shingles - width) AS last",
    )
    ranges_agg = {"stretches": "collect_list(struct(size, width, first, last))"}
    return save(
        aggregate(ranges.filter("first <= last"), ["key"], ranges_agg),
        "suspect-stretches",
    )


def _build_candidate_windows(
    texts: DataFrame, ranges: DataFrame, vocabulary: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the windows in ``ranges`` that consist mostly of benchmark shingles, with tokens and fingerprints."""
    extra_words = config.shingle_words - 1
    slice_expr = f"slice(words, stretch.first + 1, stretch.last - stretch.first + stretch.width + {extra_words})"
    passages = (
        join_to_documents(texts, ranges)
        .selectExpr("key", "stretches", _WORDS_EXPR)
        .selectExpr(
            "key",
            f"inline(transform(stretches, stretch -> named_struct('stretch', stretch, 'words', {slice_expr})))",
        )
    )
    shingles = _explode_shingles(save(passages, "suspect-passages"), config)
    sorted_tokens_agg = {
        "passage": f"sort_array(collect_set(struct(position, {_TOKEN_EXPR} AS token))).token"
    }
    sliding_windows_expr = """transform(
        sequence(stretch.first, stretch.last),
        start -> named_struct(
            'first_word', start,
            'tokens', sort_array(array_distinct(slice(passage, start - stretch.first + 1, stretch.width)))))"""
    benchmark_weight_expr = _weight_of("filter(tokens, token -> token & 31 > 0)")
    return (
        aggregate(
            join_lookup_table(shingles, vocabulary, "shingle", "left"),
            ["key", "stretch"],
            sorted_tokens_agg,
        )
        .selectExpr(
            "key",
            "stretch.size AS size",
            f"stretch.width + {extra_words} AS n_words",
            f"inline({sliding_windows_expr})",
        )
        .filter(
            F.expr(f"{benchmark_weight_expr} / {_weight_of('tokens')}")
            >= config.similarity - _EPSILON
        )
        .selectExpr("*", f"{_FINGERPRINT_EXPR} AS fingerprint")
    )


def _explode_shingles(df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode the ``words`` array into one row per ``shingle`` hash, with its ``position`` and total ``n_shingles``."""
    other_columns = df.drop("words").columns
    shifted_slices = ", ".join(
        f"slice(words, {offset + 1}, n_shingles)"
        for offset in range(config.shingle_words)
    )
    return (
        df.selectExpr(
            "*", f"greatest(size(words) - {config.shingle_words - 1}, 0) AS n_shingles"
        )
        .selectExpr(
            *other_columns,
            "n_shingles",
            f"posexplode(arrays_zip({shifted_slices})) AS (position, shingle)",
        )
        .withColumn("shingle", F.expr(_SHINGLE_HASH_EXPR))
    )


def _weight_of(tokens_expr: str) -> str:
    return f"aggregate({tokens_expr}, 0D, (total, token) -> total + {_WEIGHT_EXPR})"
