"""One-hot encoding of categorical columns.

A column's categories are its distinct non-null values as strings, in code point order. The first is
dropped as the reference category and, like null and unseen values, is encoded as all zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayline.functions.sql import literal, quote
from stayline.operators.frames import require_columns, unpivot, with_columns
from stayline.operators.joins import salted_join
from stayline.operators.ordering import with_position


def build_category_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of ``column_name``, ``category`` and zero-based ``position``, for any cardinality."""
    return with_position(
        _categories(df, columns), "position", ["category"], by=["column_name"]
    )


def with_dummies(
    df: DataFrame, columns: Sequence[str], categories_df: DataFrame
) -> DataFrame:
    """Replace each column with a ``<column>_dummies`` indicator array, using stored ``build_category_table`` output."""
    require_columns(df, columns)
    cardinalities = dict(categories_df.groupBy("column_name").count().collect())
    output_columns = [
        *(name for name in df.columns if name not in columns),
        *(f"{name}_dummies" for name in columns),
    ]
    dummy_exprs = {}
    for name in columns:
        column_categories_df = categories_df.filter(f"column_name = {literal(name)}")
        position_column = quote(f"{name}_dummies")
        positions_df = column_categories_df.selectExpr(
            f"category AS {quote(name)}", f"position AS {position_column}"
        )
        df = salted_join(
            with_columns(df, {name: f"string({quote(name)})"}), positions_df, name
        )
        zeros_expr = f"array_repeat(0, {cardinalities.get(name, 1) - 1})"
        dummy_exprs[f"{name}_dummies"] = (
            f"transform({zeros_expr}, (_zero, _place) -> int({position_column} <=> _place + 1))"
        )
    return with_columns(df, dummy_exprs).selectExpr(*map(quote, output_columns))


def fit_categories(
    df: DataFrame, columns: Sequence[str], most: int
) -> dict[str, list[str]]:
    """Collect each column's categories for use as indicator columns. Raise if the total exceeds ``most``."""
    category_rows = _categories(df, columns).take(most + 1) if columns else []
    if len(category_rows) > most:
        raise ValueError(f"{', '.join(columns)} hold more than {most} categories")
    return {
        column: sorted(value for name, value in category_rows if name == column)
        for column in columns
    }


def build_indicator_exprs(column: str, categories: Sequence[str]) -> dict[str, str]:
    """Build a 0/1 indicator expression for each category except the first.

    They are named by list index, ``<column>_is_<index>``, since categories may differ only in case or whitespace.
    """
    return {
        f"{column}_is_{index}": f"int(string({quote(column)}) <=> {literal(category)})"
        for index, category in enumerate(categories[1:], start=1)
    }


def _categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    long_df = unpivot(
        df,
        (
            {"column_name": literal(name), "category": f"string({quote(name)})"}
            for name in columns
        ),
    )
    return long_df.filter("category IS NOT NULL").distinct()
