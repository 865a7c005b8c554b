"""Table profiling: shape, missing values, moments, frequencies and histograms.

Each report covers all its columns in the same scans. Numeric statistics skip null, NaN and infinity.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.dates import format_year_month
from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import literal, quote
from stayline.operators.calendar import date_column_expr
from stayline.operators.cleaning import nan_to_null
from stayline.operators.frames import (
    FLOATING_TYPES,
    INTEGER_TYPES,
    NUMERIC_TYPES,
    SKETCH_SALT,
    aggregate,
    compute_column_statistics,
    get_column_type,
    get_columns_of_type,
    require_columns,
    union_all,
    unpivot,
    with_columns,
)
from stayline.operators.ordering import with_position
from stayline.operators.quantiles import compute_distributions
from stayline.sources.tables import create_inline_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MOMENTS = {
    "value_count": "count({})",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "max": "max({})",
}

# A sketch of 2**14 hashes is exact up to that many keys, with about 0.8 percent error beyond that.
_HLL_PRECISION_BITS = 14


def build_finite_value_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column name to a SQL expression that replaces non-finite values with null."""
    require_columns(df, columns)
    return {name: finite_or_null(quote(name)) for name in columns}


def overview(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the counts of rows, columns, distinct keys, null-key rows and duplicate rows."""
    distinct_rows = aggregate(df, df.columns, {"_copies": "count(*)"})
    key_counts = aggregate(
        distinct_rows, [key], {"_rows": "sum(_copies)", "_distinct": "count(*)"}
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"count({quote(key)}) AS member_count",
        f"coalesce(sum(_rows) FILTER (WHERE {quote(key)} IS NULL), 0) AS keyless_rows",
        "coalesce(sum(_rows - _distinct), 0) AS repeated_rows",
    )


def preview(df: DataFrame, rows: int = 5) -> dict:
    """Return the column types and the first few rows."""
    return {"types": dict(df.dtypes), "rows": [row.asDict() for row in df.take(rows)]}


def missing_shares(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Return the count and fraction of null or NaN values in each column."""
    counts = compute_column_statistics(
        df,
        {name: f"{nan_to_null(df, name)} IS NULL" for name in df.columns},
        {"row_count": "count({})", "missing_count": "count_if({})"},
    )
    return counts.selectExpr(
        "*",
        f"bround(try_divide(missing_count, row_count), {decimals}) AS missing_share",
    )


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, decimals: int = 2
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per numeric column, rounded to ``decimals``."""
    columns = get_columns_of_type(df, NUMERIC_TYPES) if columns is None else columns
    stats_df = describe_values(df, build_finite_value_exprs(df, columns))
    float_columns = get_columns_of_type(stats_df, FLOATING_TYPES)
    return with_columns(
        stats_df, {name: f"bround({name}, {decimals})" for name in float_columns}
    )


def describe_values(
    df: DataFrame, value_exprs: Mapping[str, str], tolerance: float = 0.0
) -> DataFrame:
    """Return unrounded ``describe`` statistics for named expressions, with a rank ``tolerance`` for the quartiles."""
    rows = (
        (
            name,
            stats.size,
            stats.mean,
            stats.std,
            stats.low,
            *stats.quantiles,
            stats.high,
        )
        for name, stats in compute_distributions(
            df, value_exprs, list(QUARTILES.values()), tolerance
        ).items()
    )
    stats_schema = dict.fromkeys(("mean", "std", "min", *QUARTILES, "max"), "double")
    return create_inline_table(
        df.sparkSession,
        rows,
        {"column_name": "string", "value_count": "bigint", **stats_schema},
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's kind and its non-missing, missing and distinct counts.

    Numeric columns also get zero and negative counts, mean, standard deviation, min and max.
    """
    numeric_columns = get_columns_of_type(df, NUMERIC_TYPES)
    unpivoted_df = unpivot(
        df,
        (_build_typed_value_exprs(df, name, finite_only=True) for name in df.columns),
    )
    number_expr = "coalesce(double(whole), fraction)"
    value_expr = "IF(coalesce(whole, fraction) IS NULL AND text IS NULL, NULL, struct(whole, fraction, text))"
    stats_df = aggregate(
        unpivoted_df.selectExpr(
            "place", f"{number_expr} AS number", f"{value_expr} AS value"
        ),
        ["place"],
        {
            **{name: template.format("number") for name, template in MOMENTS.items()},
            "value_count": "count(value)",
            "missing_count": "count(*) - count(value)",
            "distinct_count": "count(DISTINCT value)",
            "zero_count": "count_if(number = 0)",
            "negative_count": "count_if(number < 0)",
        },
    )
    kinds_expr = literal(
        ["numeric" if name in numeric_columns else "text" for name in df.columns]
    )
    columns_df = df.sparkSession.sql(
        f"SELECT posexplode({kinds_expr}) AS (place, kind)"
    )
    return columns_df.join(stats_df, "place", "left").selectExpr(
        f"{literal(df.columns)}[place] AS column_name",
        "kind",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("value_count", "missing_count", "distinct_count")
        ),
        *(
            f"IF(kind = 'numeric', coalesce({name}, 0), NULL) AS {name}"
            for name in ("zero_count", "negative_count")
        ),
        "mean",
        "std",
        "min",
        "max",
    )


def compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null value of each column. Values go in ``whole``, ``fraction`` or ``text`` by type."""
    unpivoted_df = unpivot(df, (_build_typed_value_exprs(df, name) for name in columns))
    non_null_df = unpivoted_df.filter(
        "whole IS NOT NULL OR fraction IS NOT NULL OR text IS NOT NULL"
    )
    counts = aggregate(
        non_null_df, ["place", "whole", "fraction", "text"], {"row_count": "count(*)"}
    )
    value_expr = "coalesce(string(whole), string(fraction), text)"
    return counts.selectExpr(
        "*", f"{literal(df.columns)}[place] AS column_name", f"{value_expr} AS value"
    )


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct non-null value, with its 1-based ``position`` in numeric or code point order."""
    for name in columns:
        if get_column_type(df, name) not in (*NUMERIC_TYPES, "string"):
            raise ValueError(f"column {name} is neither numeric nor text")
    ranked = with_position(
        compute_value_counts(df, columns),
        "before",
        ["whole", "fraction", "text"],
        by=["column_name"],
    )
    return ranked.selectExpr(
        "column_name", "value", "int(before + 1) AS position", "row_count"
    )


def top_values(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each column's most frequent values and their share of all rows, breaking ties by ascending value."""
    ranked = get_top_values(compute_value_counts(df, columns), top_n)
    return ranked.withColumn(
        "share", F.try_divide("row_count", df.selectExpr("count(*)").scalar())
    )


def get_top_values(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent values per column from the output of ``compute_value_counts``.

    Spark applies the rank limit within each partition before it shuffles, so a column with billions
    of distinct values sends only ``top_n`` rows per partition to its final task.
    """
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, whole, fraction, text) AS position"
    return counts.selectExpr("column_name", rank_expr, "value", "row_count").filter(
        f"position <= {int(top_n)}"
    )


def compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's finite min and max, omitting columns with no finite values."""
    bounds = compute_column_statistics(
        df, build_finite_value_exprs(df, columns), {"low": "min({})", "high": "max({})"}
    )
    return {
        name: (low, high) for name, low, high in bounds.collect() if low is not None
    }


def build_bin_expr(column: str, low: float, high: float, num_bins: int) -> str:
    """Build a SQL expression for the column's equal-width bin index, or null for non-finite values."""
    value_expr = finite_or_null(quote(column))
    bin_expr = f"floor({num_bins} * ({value_expr} - {literal(low)}) / {literal(high - low or 1.0)})"
    return f"IF({value_expr} IS NULL, NULL, int(least({bin_expr}, {num_bins - 1})))"


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int = 50) -> DataFrame:
    """Compute equal-width histograms over each column's range, including empty bins. Constant columns get one bin."""
    ranges = compute_value_ranges(df, columns)
    bin_exprs = (
        {
            "column_name": literal(name),
            "bin": build_bin_expr(name, *ranges.get(name, (0.0, 0.0)), num_bins),
        }
        for name in columns
    )
    counts = aggregate(
        unpivot(df, bin_exprs), ["column_name", "bin"], {"row_count": "count(*)"}
    )
    bins_df = create_inline_table(
        df.sparkSession,
        [(name, *bounds) for name, bounds in ranges.items()],
        {"column_name": "string", "low": "double", "high": "double"},
    ).selectExpr("*", f"explode(sequence(0, IF(low = high, 0, {num_bins - 1}))) AS bin")
    return bins_df.join(counts, ["column_name", "bin"], "left").selectExpr(
        "column_name",
        "bin",
        f"low + bin * (high - low) / {num_bins} AS lower_edge",
        f"low + (bin + 1) * (high - low) / {num_bins} AS upper_edge",
        "coalesce(row_count, 0) AS row_count",
    )


def compute_monthly_counts(
    df: DataFrame, key: str, date_column: str | None
) -> DataFrame:
    """Count rows and exact distinct keys per month. Rows without a valid date are grouped under 'none'."""
    month_expr = (
        format_year_month(date_column_expr(df, date_column)) if date_column else "NULL"
    )
    return aggregate(
        df.selectExpr(f"coalesce({month_expr}, 'none') AS month", quote(key)),
        ["month"],
        {"row_count": "count(*)", "member_count": f"count(DISTINCT {quote(key)})"},
    )


def estimate_monthly_counts(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Count rows and estimate distinct keys per month, and for the whole table as month 'all'.

    Only theta sketches are shuffled, and the overall estimate comes from the union of the monthly ones. A
    sketch retains the smallest key hashes, so neither duplicates nor row order affect an estimate.
    """
    monthly_sketches = aggregate(
        df.selectExpr(
            f"trunc({date_column_expr(df, date_column)}, 'month') AS first_day",
            quote(key),
            f"{SKETCH_SALT} AS lane",
        ),
        ["first_day", "lane"],
        {
            "row_count": "count(*)",
            "sketch": f"theta_sketch_agg({quote(key)}, {_HLL_PRECISION_BITS})",
        },
    )
    rollup_sketches = monthly_sketches.selectExpr(
        f"explode(array({format_year_month('first_day')}, 'all')) AS month",
        "row_count",
        "sketch",
    )
    return aggregate(
        union_all(
            [
                rollup_sketches.filter("month IS NOT NULL"),
                df.sparkSession.sql("SELECT 'all' AS month, 0L AS row_count"),
            ]
        ),
        ["month"],
        {
            "row_count": "sum(row_count)",
            "member_estimate": f"theta_sketch_estimate(theta_union_agg(sketch, {_HLL_PRECISION_BITS}))",
        },
    )


def _build_typed_value_exprs(
    df: DataFrame, column: str, finite_only: bool = False
) -> dict[str, str]:
    """Map a column to the output field for its type, so columns of all types can share one aggregation."""
    dtype = get_column_type(df, column)
    typed_exprs = {
        "whole": "bigint(NULL)",
        "fraction": "double(NULL)",
        "text": "string(NULL)",
    }
    if dtype in INTEGER_TYPES:
        typed_exprs["whole"] = f"bigint({quote(column)})"
    elif dtype in FLOATING_TYPES:
        typed_exprs["fraction"] = (
            finite_or_null(quote(column))
            if finite_only
            else f"double({nan_to_null(df, column)})"
        )
    else:
        typed_exprs["text"] = f"string({quote(column)})"
    return {"place": str(df.columns.index(column)), **typed_exprs}
