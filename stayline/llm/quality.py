"""Rejecting documents whose statistics lie far from those of their language and source."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.mcd import (
    chi_square_quantile,
    consistency_factor,
    minimum_covariance_determinant,
    whitening,
)
from stayline.llm.tables import KEY, join_lookup_table, save, exclude_documents
from stayline.llm.text_statistics import text_statistics

# Maps each statistic, transformed to be roughly normal, to its minimum standard deviation. Without that
# floor, a source whose documents have no symbols would reject any document that has one.
FEATURES = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_marks / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.20,
    "asin(sqrt(n_repeat_words / n_words))": 0.20,
}

_FEATURE_INDICES = range(len(FEATURES))
_FEATURE_VECTOR_EXPR = f"array({', '.join(f'{feature} / {floor}D' for feature, floor in FEATURES.items())})"
_REFIT_QUANTILE = 0.975

# A cohort is a (language, source) pair, a language, or the whole corpus.
_COHORTS_EXPR = (
    "explode(array(origin, slice(origin, 1, 1), slice(origin, 1, 0))) AS cohort"
)
_COHORT_LEVEL_EXPR = "array('corpus', 'language', 'language and source')[size(cohort)]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and settings for fitting the cohort models.

    ``min_words`` and ``max_repeat_percent`` are the base rules. ``tail`` is the fraction of a normally
    distributed cohort that would be rejected. ``support`` is the fraction of a cohort assumed to be
    inliers. A cohort needs ``min_cohort`` distinct texts, and is fitted in blocks of about ``block_rows``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-4
    support: float = 0.55
    min_cohort: int = 100
    block_rows: int = 600

    def __post_init__(self):
        if not (
            0.5 <= self.support < 1
            and 0 < self.tail < 1
            and min(self.min_words, self.block_rows) > 0
        ):
            raise ValueError(
                "support must be from 0.5 to below 1, tail between 0 and 1, and the counts positive"
            )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate each row of ``docs`` (doc_id, text, lang, source) using base rules and robust Mahalanobis distance.

    Returns ``doc_id``, five counts from ``text_statistics``, ``base_failed``, ``kept``, ``distance`` and
    ``judged_by``. A document is compared with its (language, source) cohort; small cohorts fall back to
    the language, then to the corpus. If even the corpus is too small, ``distance`` is null and only the
    base rules apply. The distance cutoff is inclusive.

    Null and empty texts fail the base rules. A null language or source is treated as a distinct value. Duplicate
    texts and rows each get an output row but count once in the estimates, so they cannot bias the models.
    Length is not a feature, so a very long text is evaluated like any other.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _evaluate_rules(docs, rules).select(
        "key.doc_id", *count_columns, "base_failed", "kept", "distance", "judged_by"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns."""
    return exclude_documents(docs, _evaluate_rules(docs, rules).where("NOT kept"))


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    statistics = save(
        text_statistics(
            docs.selectExpr(
                KEY, "array(string(lang), string(source)) AS origin", "text"
            )
        )
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn("vector", F.expr(f"if(base_failed, NULL, {_FEATURE_VECTOR_EXPR})")),
        "text-statistics",
    )
    vectors = (
        statistics.where("NOT base_failed")
        .select("origin", "key.digest", "vector")
        .distinct()
    )
    vectors = save(vectors, "quality-vectors")
    cohort_vectors = vectors.selectExpr(_COHORTS_EXPR, "digest", "vector")
    models = _refit_on_inliers(
        cohort_vectors, _fit_robust_models(cohort_vectors, rules)
    )

    candidate_models = join_lookup_table(
        vectors.select("origin").distinct().selectExpr("origin", _COHORTS_EXPR),
        models,
        "cohort",
    )
    model = F.struct(
        "centre", "whitening", F.expr(_COHORT_LEVEL_EXPR).alias("judged_by")
    )
    selected_models = candidate_models.groupBy("origin").agg(
        F.max_by(model, F.size("cohort")).alias("model")
    )
    cutoff = chi_square_quantile(1 - rules.tail, len(FEATURES)) ** 0.5
    return (
        join_lookup_table(
            statistics,
            save(selected_models.select("origin", "model.*"), "quality-judges"),
            "origin",
            "left",
        )
        .withColumn("distance", F.sqrt(_squared_distance()))
        .withColumn("judged_by", F.when(~F.col("base_failed"), F.col("judged_by")))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.zeroifnull("distance") <= cutoff)
        )
    )


def _fit_robust_models(cohort_vectors: DataFrame, rules: QualityRules) -> DataFrame:
    """Hash-partition each cohort into blocks, fit an MCD estimate per block, and average them per cohort."""

    def fit_block(block: pa.Table) -> pa.Table:
        points = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        fit = minimum_covariance_determinant(
            points[np.lexsort(points.T)], rules.support
        )
        return pa.table(
            {
                "cohort": block["cohort"][:1],
                "centre": [fit.centre],
                "scatter": [fit.scatter.ravel()],
            }
        )

    cohort_sizes = save(
        cohort_vectors.groupBy("cohort")
        .count()
        .where(F.col("count") >= rules.min_cohort),
        "quality-cohorts",
    )
    block_fits = (
        join_lookup_table(cohort_vectors, cohort_sizes, "cohort")
        .withColumn(
            "block", F.pmod("digest", F.ceil(F.col("count") / rules.block_rows))
        )
        .groupBy("cohort", "block")
        .applyInArrow(
            fit_block,
            "cohort array<string>, centre array<double>, scatter array<double>",
        )
    )
    centre_exprs = [f"avg(centre[{axis}])" for axis in _FEATURE_INDICES]
    return _build_cohort_models(
        block_fits,
        centre_exprs,
        [f"avg(scatter[{i}])" for i in range(len(FEATURES) ** 2)],
    )


def _refit_on_inliers(cohort_vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Re-estimate each cohort's mean and covariance from the vectors that are inliers under its robust model."""
    cutoff = chi_square_quantile(_REFIT_QUANTILE, len(FEATURES))
    factor = consistency_factor(_REFIT_QUANTILE, len(FEATURES))
    index_pairs = (
        sorted((row, column)) for row in _FEATURE_INDICES for column in _FEATURE_INDICES
    )
    return _build_cohort_models(
        join_lookup_table(cohort_vectors, models, "cohort").where(
            _squared_distance() <= cutoff
        ),
        [f"avg(vector[{axis}])" for axis in _FEATURE_INDICES],
        [
            f"{factor}D * covar_pop(vector[{row}], vector[{column}])"
            for row, column in index_pairs
        ],
    )


def _build_cohort_models(
    df: DataFrame, centre_exprs: list[str], scatter_exprs: list[str]
) -> DataFrame:
    """Compute each cohort's centre and whitening matrix from per-element aggregates for its centre and scatter."""

    @F.pandas_udf("array<double>")
    def compute_whitening(scatters: pd.Series) -> pd.Series:
        return scatters.map(
            lambda flat_scatter: whitening(
                flat_scatter.reshape(len(FEATURES), -1)
            ).ravel()
        )

    models = df.groupBy("cohort").agg(
        F.expr(f"array({', '.join(centre_exprs)}) AS centre"),
        F.expr(f"array({', '.join(scatter_exprs)}) AS scatter"),
    )
    return save(
        models.select(
            "cohort", "centre", compute_whitening("scatter").alias("whitening")
        ),
        "quality-models",
    )


def _squared_distance() -> Column:
    def build_whitened_expr(row: int) -> str:
        offset = row * len(FEATURES)
        return " + ".join(
            f"whitening[{offset + axis}] * (vector[{axis}] - centre[{axis}])"
            for axis in range(row + 1)
        )

    return F.expr(
        " + ".join(f"pow({build_whitened_expr(row)}, 2)" for row in _FEATURE_INDICES)
    )
