"""Sequential, per-column outlier removal using the interquartile range (IQR) rule."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import literal, quote
from stayline.operators.frames import (
    NUMERIC_TYPES,
    get_columns_of_type,
    require_columns,
)
from stayline.operators.quantiles import compute_distributions

QUARTILES = (0.25, 0.75)
IQR_MULTIPLIER = 1.5


class Fence(NamedTuple):
    """A column's quartiles and IQR limits (Tukey's fences). All fields are None if it has no values."""

    q1: float | None = None
    q3: float | None = None
    lower_limit: float | None = None
    upper_limit: float | None = None

    @classmethod
    def around(cls, q1: float | None, q3: float | None) -> "Fence":
        if q1 is None:
            return cls()
        return cls(
            q1, q3, q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
        )

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows within the limits, inclusive. Null, NaN and infinite values are dropped."""
        return df.filter(
            f"{quote(column)} BETWEEN {literal(self.lower_limit)} AND {literal(self.upper_limit)}"
        )


class OutlierStep(NamedTuple):
    """The input row count and the limits applied when filtering one column."""

    column: str
    rows_before: int
    fence: Fence


def remove_outliers(
    df: DataFrame, columns: Sequence[str] | None = None, tolerance: float = 0.0
) -> tuple[DataFrame, list[OutlierStep]]:
    """Drop outliers in ``columns`` (default: all numeric) and return the remaining rows and the steps applied.

    Quartiles are computed on the rows left by earlier steps, so column order matters. They are exact
    unless a rank ``tolerance`` is given. Each step only adds a filter: scans read the columns processed
    so far, and no input rows are shuffled.
    """
    columns = get_columns_of_type(df, NUMERIC_TYPES) if columns is None else columns
    require_columns(df, columns)
    steps = []
    for column in columns:
        stats = compute_distributions(
            df, {column: finite_or_null(quote(column))}, QUARTILES, tolerance
        )[column]
        steps.append(
            OutlierStep(
                column, stats.size + stats.missing, Fence.around(*stats.quantiles)
            )
        )
        df = steps[-1].fence.keep(df, column)
    return df, steps
