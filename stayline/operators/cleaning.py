"""Column-wise cleaning: filling, encoding, replacing, casting, arithmetic and log scaling.

A column name that the table lacks, or an unknown option, raises ``ValueError`` before any job starts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.numeric import apply_operator, natural_log
from stayline.functions.sql import literal, alias_expressions, quote, map_lookup
from stayline.operators.frames import (
    FLOATING_TYPES,
    get_column_type,
    require_columns,
    with_columns,
)

CAST_TYPES = {"str": "string", "int": "bigint", "float": "double", "float32": "float"}


def nan_to_null(df: DataFrame, column: str) -> str:
    """The column as an expression in which NaN is null."""
    floating = get_column_type(df, column) in FLOATING_TYPES
    return (
        f"IF(isnan({quote(column)}), NULL, {quote(column)})"
        if floating
        else quote(column)
    )


def compute_mode(df: DataFrame, column: str) -> DataFrame:
    """The column's most frequent ``value``, the smallest on a tie; no row if it has no values."""
    counts = (
        df.selectExpr(f"{nan_to_null(df, column)} AS value")
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    return counts.orderBy(F.desc("count"), "value").limit(1).select("value")


def fill_missing(
    df: DataFrame,
    mean: Sequence[str] = (),
    mode: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Fill nulls and NaN by the column's mean, by its most frequent value, or by a constant."""
    fillers: dict[str, Column] = {
        **{
            name: df.selectExpr(f"avg({nan_to_null(df, name)})").scalar()
            for name in mean
        },
        **{name: compute_mode(df, name).scalar() for name in mode},
        **{name: F.lit(value) for name, value in (constants or {}).items()},
    }
    return df.withColumns(
        {
            name: F.coalesce(F.expr(nan_to_null(df, name)), fill)
            for name, fill in fillers.items()
        }
    )


def encode_labels(
    df: DataFrame, column: str, codes: Mapping[object, int], strict: bool = True
) -> DataFrame:
    """Replace values by their codes. Any other value fails the job, or becomes null unless ``strict``."""
    require_columns(df, [column])
    code = map_lookup(quote(column), codes)
    if strict:
        complaint = f"concat({literal(f'unmapped value in {column}: ')}, coalesce(string({quote(column)}), 'null'))"
        code = f"coalesce({code}, raise_error({complaint}))"
    return with_columns(df, {column: code})


def replace_values(
    df: DataFrame, column: str, values: Sequence[object], replacement: object
) -> DataFrame:
    """Replace each of the values, which may include None and the infinities."""
    require_columns(df, [column])
    listed = (
        " OR ".join(f"{quote(column)} <=> {literal(value)}" for value in values)
        or "FALSE"
    )
    return with_columns(
        df, {column: f"IF({listed}, {literal(replacement)}, {quote(column)})"}
    )


def replace_where(
    df: DataFrame, column: str, condition: str, replacement: Column
) -> DataFrame:
    """Replace the column's value in the rows where a SQL condition holds."""
    require_columns(df, [column])
    return df.withColumn(
        column, F.when(F.expr(condition), replacement).otherwise(F.expr(quote(column)))
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Convert columns to 'str', 'int' (cutting off fractions), 'float' or 'float32'; null stays null.

    A value that cannot be converted fails the job, or becomes null unless ``strict``.
    """
    converted = {}
    for name, kind in types.items():
        if kind not in CAST_TYPES:
            raise ValueError(
                f"unknown type {kind!r}; use one of {', '.join(CAST_TYPES)}"
            )
        value = nan_to_null(df, name)
        converted[name] = f"try_cast({value} AS {CAST_TYPES[kind]})"
        if strict and kind != "str":
            failure = (
                f"raise_error({literal(f'{name} holds a value that is no {kind}')})"
            )
            converted[name] = (
                f"coalesce({converted[name]}, IF({value} IS NULL, NULL, {failure}))"
            )
    return with_columns(df, converted)


def with_arithmetic(
    df: DataFrame, left: str, right: str, results: Mapping[str, str]
) -> DataFrame:
    """Combine two columns; ``results`` maps each new column to its operator, one of + - * /."""
    require_columns(df, [left, right])
    return with_columns(
        df,
        {
            name: apply_operator(quote(left), sign, quote(right))
            for name, sign in results.items()
        },
    )


def log_scale(
    df: DataFrame, columns: Sequence[str], infinite_as: float | None = 0.0
) -> DataFrame:
    """Put skewed columns on a natural log scale. They come first in the result."""
    require_columns(df, columns)
    logs = {name: natural_log(quote(name), infinite_as) for name in columns}
    return df.selectExpr(
        *alias_expressions(logs),
        *(quote(name) for name in df.columns if name not in logs),
    )


def filter_by_key(df: DataFrame, key: str, value: object) -> DataFrame:
    """The rows whose key equals the value exactly. The filter reaches the scan."""
    require_columns(df, [key])
    return df.filter(f"{quote(key)} = {literal(value)}")
