"""Pairwise-complete Pearson correlation of a wide table, in one scan.

Each pair of columns uses the rows in which both are present. One SQL aggregate per pair would require
hundreds of aggregates; instead each task computes per-pair moments from its Arrow batches with a few
matrix products, and Spark merges those moments by pair.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stayline.functions.sql import literal, quote
from stayline.operators.frames import aggregate, require_columns

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, square_a double, square_b double, product double"


class _Moments(NamedTuple):
    """Square matrices whose entry [i, j] describes column i over the rows where column j is also present."""

    count: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    product: np.ndarray


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for each column pair, where ``column_a`` precedes ``column_b``.

    Null, NaN and infinite values are treated as missing. The correlation is null if either column is constant.
    """
    require_columns(df, columns)
    values_df = df.selectExpr(
        *(f"double({quote(name)}) AS c{index}" for index, name in enumerate(columns))
    )
    zero_count_pairs_df = df.sparkSession.range(
        1, len(columns), numPartitions=1
    ).selectExpr("explode(sequence(0, int(id) - 1)) AS a", "int(id) AS b", "0L AS n")
    partials_df = values_df.mapInArrow(
        _compute_partition_moments, _MOMENTS_SCHEMA
    ).unionByName(zero_count_pairs_df, allowMissingColumns=True)
    # Center the partition means on one of them so that a constant column's variance stays exactly zero.
    shifted_df = partials_df.selectExpr(
        "*",
        *(
            f"mean_{side} - max_by(mean_{side}, n) OVER (PARTITION BY a, b) AS shift_{side}"
            for side in "ab"
        ),
    )

    def build_pooled_moment_expr(moment_column: str, x: str, y: str) -> str:
        return f"sum({moment_column}) + sum(n * {x} * {y}) - try_divide(sum(n * {x}) * sum(n * {y}), sum(n))"

    merged_df = aggregate(
        shifted_df,
        ["a", "b"],
        {
            "pair_count": "sum(n)",
            "square_a": build_pooled_moment_expr("square_a", "shift_a", "shift_a"),
            "square_b": build_pooled_moment_expr("square_b", "shift_b", "shift_b"),
            "product": build_pooled_moment_expr("product", "shift_a", "shift_b"),
        },
    )
    names_expr = literal(list(columns))
    correlation_expr = (
        "greatest(-1D, least(1D, try_divide(product, sqrt(square_a) * sqrt(square_b))))"
    )
    return merged_df.selectExpr(
        f"{names_expr}[a] AS column_a",
        f"{names_expr}[b] AS column_b",
        "pair_count",
        f"IF(square_a > 0 AND square_b > 0, {correlation_expr}, NULL) AS correlation",
    )


def max_preceding_correlation(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's maximum absolute correlation with a preceding column, or None if there is none."""
    max_correlations_df = aggregate(
        correlations(df, columns), ["column_b"], {"strength": "max(abs(correlation))"}
    )
    return dict.fromkeys(columns) | dict(max_correlations_df.collect())


def exceeds_threshold(correlation: float | None, threshold: float) -> bool:
    """Return whether the correlation is defined and greater than the threshold."""
    return correlation is not None and correlation > threshold


def find_redundant_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    """Return the columns highly correlated with a preceding column, even if that column is itself redundant."""
    max_correlations = max_preceding_correlation(df, columns)
    return [
        name
        for name, correlation in max_correlations.items()
        if exceeds_threshold(correlation, threshold)
    ]


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_batch_moments(
            np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        for batch in batches
        if batch.num_rows
    )
    first = next(batch_moments, None)
    if first is None:
        return
    count, mean, sum_squares, sum_products = reduce(
        _merge_moments, batch_moments, first
    )
    a, b = np.nonzero(np.triu(count, k=1))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": count[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "square_a": sum_squares[a, b],
            "square_b": sum_squares[b, a],
            "product": sum_products[a, b],
        }
    )


def _compute_batch_moments(values: np.ndarray) -> _Moments:
    is_finite = np.isfinite(values)
    first_finite = values[is_finite.argmax(axis=0), np.arange(values.shape[1])]
    origin = np.where(is_finite.any(axis=0), first_finite, 0.0)
    shifted = np.where(is_finite, values - origin, 0.0)
    mask = is_finite.astype(float)
    count = mask.T @ mask
    total = shifted.T @ mask
    raw_sum_squares = (shifted**2).T @ mask
    offset = total / np.maximum(count, 1)
    sum_products = shifted.T @ shifted - offset * total.T
    moments = _Moments(
        count, origin[:, None] + offset, raw_sum_squares - offset * total, sum_products
    )

    # Recompute pairs whose values lie so far from the origin that catastrophic cancellation corrupts the variance.
    for i, j in zip(*np.nonzero(moments.square < 1e-6 * raw_sum_squares)):
        pair = values[is_finite[:, i] & is_finite[:, j]][:, [i, j]]
        pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        scatter_matrix = (pair - pair_mean).T @ (pair - pair_mean)
        moments.mean[[i, j], [j, i]] = pair_mean
        moments.square[[i, j], [j, i]] = scatter_matrix.diagonal()
        moments.product[[i, j], [j, i]] = scatter_matrix[0, 1]
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    count = left.count + right.count
    right_weight = right.count / np.maximum(count, 1)
    delta = right.mean - left.mean
    return _Moments(
        count,
        np.where(left.count > 0, left.mean + delta * right_weight, right.mean),
        left.square + right.square + left.count * right_weight * delta * delta,
        left.product + right.product + left.count * right_weight * delta * delta.T,
    )
