"""Joint histograms of all pairs of numeric columns."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.functions.sql import literal
from stayline.operators.frames import NUMERIC_TYPES, aggregate, get_columns_of_type
from stayline.operators.profiling import build_bin_expr, compute_value_ranges
from stayline.sources.tables import create_inline_table

_ROWS_PER_CHUNK = 4096
_SCHEMA = {
    **dict.fromkeys(("column_a", "column_b"), "string"),
    **dict.fromkeys(("bin_a", "bin_b"), "int"),
    **dict.fromkeys(("lower_a", "lower_b"), "double"),
    "row_count": "bigint",
}


def compute_joint_histograms(
    df: DataFrame,
    bins: int = 10,
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute an equal-width 2D histogram for each column pair, over the rows in which both values are finite.

    Empty cells are omitted. Pass ``ranges`` to skip the min/max scan. Instead of exploding each row per pair,
    its bins are one-hot encoded, and multiplying that matrix by its transpose counts all cells at once.
    """
    numeric_columns = get_columns_of_type(df, NUMERIC_TYPES)
    if ranges is None:
        ranges = compute_value_ranges(df, numeric_columns) if numeric_columns else {}
    columns = [name for name in numeric_columns if name in ranges]
    if len(columns) < 2:
        return create_inline_table(df.sparkSession, [], _SCHEMA)
    total_bins = len(columns) * bins

    def count_bin_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((total_bins, total_bins), np.int64)
        for batch in batches:
            bin_indices = batch["marked"].flatten().to_numpy().reshape(-1, len(columns))
            for chunk in np.array_split(
                bin_indices, 1 + len(bin_indices) // _ROWS_PER_CHUNK
            ):
                one_hot = np.zeros((len(chunk), total_bins + 1), np.float32)
                np.put_along_axis(one_hot, chunk, 1, axis=1)
                counts += (one_hot.T @ one_hot)[:total_bins, :total_bins].astype(
                    np.int64
                )
        a, b = np.nonzero(np.triu(counts, 1))
        yield pa.record_batch({"a": a, "b": b, "row_count": counts[a, b]})

    def build_axis_exprs(side: str) -> list[str]:
        min_expr, max_expr = (
            f"{literal([ranges[name][bound] for name in columns])}[{side} DIV {bins}]"
            for bound in (0, 1)
        )
        return [
            f"{literal(columns)}[{side} DIV {bins}] AS column_{side}",
            f"int({side} % {bins}) AS bin_{side}",
            f"{min_expr} + ({side} % {bins}) * ({max_expr} - {min_expr}) / {bins} AS lower_{side}",
        ]

    bin_index_exprs = (
        f"nvl({index * bins} + {build_bin_expr(name, *ranges[name], bins)}, {total_bins})"
        for index, name in enumerate(columns)
    )
    partials_df = df.selectExpr(
        f"array({', '.join(bin_index_exprs)}) AS marked"
    ).mapInArrow(count_bin_pairs, "a long, b long, row_count long")
    counts_df = aggregate(partials_df, ["a", "b"], {"row_count": "sum(row_count)"})
    return counts_df.selectExpr(
        *build_axis_exprs("a"), *build_axis_exprs("b"), "row_count"
    ).select(*_SCHEMA)
