"""Date column operators: parsing, validation, date part extraction and date range filtering."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions import dates
from stayline.functions.sql import literal, quote
from stayline.operators.frames import (
    INTEGER_TYPES,
    compute_column_statistics,
    get_column_type,
    with_columns,
)


class InvalidDatesError(ValueError):
    """Raised when strict validation finds values that are not valid dates."""


@dataclass(frozen=True)
class DateWindow:
    """A date range from ``start`` to ``end``. Callers choose whether the bounds are inclusive."""

    start: dt.date
    end: dt.date

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def label(self) -> str:
        return f"{self.start}_{self.end}"

    def holds(self, df: DataFrame, column: str, inclusive: bool) -> str:
        """Build a SQL predicate that is true when the column is a valid date within the window.

        Integer columns are compared as integers, so that the scan can skip row groups by their statistics.
        """
        date_expr = date_column_expr(df, column)
        value = date_expr
        start = self.start
        end = self.end
        if get_column_type(df, column) in INTEGER_TYPES:
            value = quote(column)
            start = dates.date_to_int(start)
            end = dates.date_to_int(end)
        operator = "<=" if inclusive else "<"
        return f"({literal(start)} {operator} {value} AND {value} {operator} {literal(end)} AND {date_expr} IS NOT NULL)"


def date_column_expr(df: DataFrame, column: str) -> str:
    """Build a SQL expression that converts the column to a date based on its data type."""
    return dates.to_date_expr(quote(column), get_column_type(df, column))


def filter_by_date_window(
    df: DataFrame, column: str, window: DateWindow, inclusive: bool = True
) -> DataFrame:
    """Return the rows dated within the window. Rows with null or invalid dates are dropped."""
    return df.filter(window.holds(df, column, inclusive))


def parse_dates(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse columns as dates. Invalid values become null, or raise ``InvalidDatesError`` if ``strict``."""
    if strict:
        require_valid_dates(check_dates(df, columns))
    return with_columns(df, {name: date_column_expr(df, name) for name in columns})


def with_calendar_parts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each date column with numeric ``_day``, ``_month``, ``_year`` and ``_weekday`` columns."""
    parts = {
        part: expr
        for name in columns
        for part, expr in dates.calendar_parts(quote(name), name).items()
    }
    return with_columns(parse_dates(df, columns), parts).drop(*columns)


def with_calendar_labels(df: DataFrame, column: str) -> DataFrame:
    """Parse a date column and add ``_year``, ``_month`` and ``_day`` (weekday name) columns."""
    date_expr = quote(column)
    labels = {
        "year": f"year({date_expr})",
        "month": f"month({date_expr})",
        "day": dates.weekday_name(date_expr),
    }
    return with_columns(
        parse_dates(df, [column]),
        {f"{column}_{unit}": expr for unit, expr in labels.items()},
    )


def with_durations(
    df: DataFrame, start: str, end: str, units: Mapping[str, str]
) -> DataFrame:
    """Add the duration from ``start`` to ``end``; ``units`` maps each new column to its unit."""
    timestamp_columns = [
        name
        for name in (start, end)
        if get_column_type(df, name).startswith("timestamp")
    ]
    bounds = (
        quote(name) if name in timestamp_columns else date_column_expr(df, name)
        for name in (start, end)
    )
    with_seconds = with_columns(
        df,
        {"_seconds": dates.seconds_between(*bounds, whole_days=not timestamp_columns)},
    )
    duration_exprs = {
        name: dates.seconds_to_unit("_seconds", unit) for name, unit in units.items()
    }
    return with_columns(with_seconds, duration_exprs).drop("_seconds")


def check_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's valid, null and invalid counts, earliest and latest dates, and whether it ``passed``."""
    report = compute_column_statistics(
        df,
        {
            name: f"struct({quote(name)} IS NULL AS absent, {date_column_expr(df, name)} AS day)"
            for name in columns
        },
        {
            "valid_count": "count({}.day)",
            "null_count": "count_if({}.absent)",
            "invalid_count": "count_if({0}.day IS NULL AND NOT {0}.absent)",
            "earliest": "min({}.day)",
            "latest": "max({}.day)",
        },
    )
    return report.selectExpr("*", "invalid_count = 0 AS passed")


def require_valid_dates(report: DataFrame) -> None:
    """Raise ``InvalidDatesError`` if a ``check_dates`` report, for one or more tables, has failing columns."""
    failures = [row.asDict() for row in report.filter("NOT passed").collect()]
    if failures:
        names = (
            ".".join(filter(None, (row.get("table_name"), row["column_name"])))
            for row in failures
        )
        raise InvalidDatesError(f"invalid dates in {', '.join(names)}")
