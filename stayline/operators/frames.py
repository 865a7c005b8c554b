"""Helpers for transforming DataFrames with SQL expressions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import literal, alias_expressions, quote
from stayline.runtime import concurrent_map

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")
NUMERIC_TYPES = (*INTEGER_TYPES, *FLOATING_TYPES)

# Adding this salt to the grouping keys merges sketches in two stages, so no task receives one from every input split.
SKETCH_SALT = "pmod(spark_partition_id() DIV 16, 256)"

_MAX_WIDE_AGG_COLUMNS = 14


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ValueError if any of the columns is missing, without triggering a Spark job."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"the table lacks the columns {', '.join(missing_columns)}")


def get_column_type(df: DataFrame, column: str) -> str:
    """Return the column's SQL type."""
    require_columns(df, [column])
    return df.schema[column].dataType.simpleString()


def get_columns_of_type(
    df: DataFrame, types: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the columns that have one of the given SQL types, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in types and name not in exclude]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns in place and add new ones at the end, in one projection."""
    return df.selectExpr(
        *alias_expressions(
            {**{name: quote(name) for name in df.columns}, **expressions}
        )
    )


def aggregate(
    df: DataFrame, by: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per group, or to a single row if ``by`` is empty."""
    return df.groupBy(*map(quote, by)).agg(*map(F.expr, alias_expressions(expressions)))


def unpivot(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into several, each defined by a mapping of output column to expression."""
    row_exprs = list(row_exprs)
    stack_args = ", ".join(
        expression for row in row_exprs for expression in row.values()
    )
    return df.selectExpr(
        *map(quote, keep),
        f"stack({len(row_exprs)}, {stack_args}) AS ({', '.join(map(quote, row_exprs[0]))})",
    )


def compute_column_statistics(
    df: DataFrame,
    values: Mapping[str, str],
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same statistics for many columns in one aggregation, with a row per group and ``column_name``.

    ``values`` maps names to expressions of the same type. ``statistics`` maps output names to aggregates that
    ignore nulls, with ``{}`` or ``{0}`` as the value placeholder. A small number of columns is aggregated in
    wide format, which is fastest per row. A larger number would be too wide for whole-stage code
    generation, so the columns are unpivoted to long format first.
    """
    compute_statistics = (
        _compute_statistics_wide
        if len(values) <= _MAX_WIDE_AGG_COLUMNS
        else _compute_statistics_long
    )
    return compute_statistics(df, values, statistics, by)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_table_reports(
    tables: Mapping[str, DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a report for each table concurrently and union the results, with ``table_name`` as the first column."""

    def build_table_report(name: str) -> DataFrame:
        return build_report(tables[name]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )

    return union_all(
        concurrent_map(
            next(iter(tables.values())).sparkSession, build_table_report, tables
        )
    )


def _compute_statistics_wide(
    df: DataFrame,
    values: Mapping[str, str],
    statistics: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    aliases = {name: f"_value{index}" for index, name in enumerate(values)}
    projected_df = df.selectExpr(
        *map(quote, by),
        *alias_expressions({aliases[name]: value for name, value in values.items()}),
    )

    def build_statistics_struct(name: str) -> str:
        agg_exprs = {
            output: template.format(aliases[name])
            for output, template in statistics.items()
        }
        return f"struct({', '.join(alias_expressions({'column_name': literal(name), **agg_exprs}))})"

    wide_df = aggregate(
        projected_df,
        by,
        {"_figures": f"array({', '.join(map(build_statistics_struct, values))})"},
    )
    return wide_df.selectExpr(*map(quote, by), "inline(_figures)")


def _compute_statistics_long(
    df: DataFrame,
    values: Mapping[str, str],
    statistics: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    long_df = df.selectExpr(
        *map(quote, by),
        f"posexplode(array({', '.join(values.values())})) AS (_place, _value)",
    )
    if not by:
        # Add a null row per column so that every column appears in the result even when the input is empty.
        long_df = union_all(
            [
                long_df,
                df.sparkSession.sql(
                    f"SELECT explode(sequence(0, {len(values) - 1})) AS _place"
                ),
            ]
        )
    agg_exprs = {
        output: template.format("_value") for output, template in statistics.items()
    }
    return aggregate(long_df, [*by, "_place"], agg_exprs).selectExpr(
        *map(quote, by),
        f"{literal(list(values))}[_place] AS column_name",
        *map(quote, statistics),
    )
