"""Downcast numeric columns to the smallest types that fit their values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayline.functions.sql import quote
from stayline.operators.frames import (
    FLOATING_TYPES,
    INTEGER_TYPES,
    get_columns_of_type,
    with_columns,
)

TYPE_SIZE_BYTES = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}


class Downcast(NamedTuple):
    """The target type for one column, and its uncompressed size before and after the cast."""

    column_name: str
    stored_type: str
    min_value: int | None
    max_value: int | None
    bytes_before: int
    bytes_after: int


def plan_downcasts(df: DataFrame, floats: bool = False) -> list[Downcast]:
    """Choose a target type for each integer column from its minimum and maximum, in one scan.

    With ``floats``, doubles are also downcast to single precision, which is lossy.
    """
    integer_columns = get_columns_of_type(df, INTEGER_TYPES)
    [(row_count, *ranges)] = df.selectExpr(
        "count(*)",
        *(f"array(min({quote(name)}), max({quote(name)}))" for name in integer_columns),
    ).collect()
    column_ranges = dict(zip(integer_columns, ranges))
    downcasts = []
    for name, dtype in df.dtypes:
        if name in column_ranges or (floats and dtype in FLOATING_TYPES):
            min_value, max_value = column_ranges.get(name, (None, None))
            target_type = (
                _get_smallest_integer_type(min_value, max_value)
                if name in column_ranges
                else "float"
            )
            downcasts.append(
                Downcast(
                    name,
                    target_type,
                    min_value,
                    max_value,
                    row_count * TYPE_SIZE_BYTES[dtype],
                    row_count * TYPE_SIZE_BYTES[target_type],
                )
            )
    return downcasts


def narrow(df: DataFrame, downcasts: Sequence[Downcast] | None = None) -> DataFrame:
    """Apply the given downcasts; by default, downcast the integer columns."""
    downcasts = plan_downcasts(df) if downcasts is None else downcasts
    return with_columns(
        df,
        {
            name: f"cast({quote(name)} AS {target_type})"
            for name, target_type, *_ in downcasts
        },
    )


def downcast_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Downcast bigint columns to their types in ``reference_df``, or to wider types where the values require it."""
    reference_types = dict(reference_df.dtypes)
    candidate_columns = [
        name
        for name in get_columns_of_type(df, ["bigint"])
        if reference_types.get(name) in INTEGER_TYPES[:-1]
    ]
    if not candidate_columns:
        return df

    def resolve_target_type(downcast: Downcast) -> Downcast:
        required_type = (
            "tinyint" if downcast.min_value is None else downcast.stored_type
        )
        return downcast._replace(
            stored_type=max(
                reference_types[downcast.column_name],
                required_type,
                key=TYPE_SIZE_BYTES.get,
            )
        )

    return narrow(
        df,
        list(
            map(
                resolve_target_type,
                plan_downcasts(df.selectExpr(*map(quote, candidate_columns))),
            )
        ),
    )


def _get_smallest_integer_type(min_value: int | None, max_value: int | None) -> str:
    if min_value is None:
        return "bigint"
    return next(
        dtype
        for dtype in INTEGER_TYPES
        if max(-min_value - 1, max_value) < 2 ** (8 * TYPE_SIZE_BYTES[dtype] - 1)
    )
