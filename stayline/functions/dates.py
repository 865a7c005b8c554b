"""Expressions for parsing dates from integers and strings and extracting date parts. Invalid dates become null."""

import datetime as dt

from stayline.functions.text import is_full_match

SECONDS_PER_UNIT = {"days": 86400, "hours": 3600, "minutes": 60, "seconds": 1}

# Hardcoded so that weekday names are locale-independent.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_MAX_DAYS_PER_MONTH = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
_COMPACT_DATE_PATTERN = "(?!0000)[0-9]{8}"
_ISO_DATE_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def date_to_int(date: dt.date) -> int:
    """Convert a date to a yyyyMMdd integer."""
    return date.year * 10000 + date.month * 100 + date.day


def date_from_int(value: str) -> str:
    """Parse an eight-digit yyyyMMdd integer as a date.

    Uses arithmetic because string parsing on every log row would dominate the scan. The expression is kept short
    because Spark duplicates it in filters and the JVM does not JIT-compile oversized generated methods.
    """
    year = f"int({value} DIV 10000)"
    month = f"int({value} DIV 100 % 100)"
    day = f"{value} % 100"
    is_day_in_range = (
        f"{day} BETWEEN 1 AND get(array{(0, *_MAX_DAYS_PER_MONTH)}, {month})"
    )
    is_leap_day = f"{value} % 40000 = 229 AND ({value} % 1000000 != 229 OR {value} % 4000000 = 229)"
    is_valid = f"{is_day_in_range} AND ({value} % 10000 != 229 OR {is_leap_day})"
    date_expr = f"IF({is_valid}, make_date({year}, {month}, int({day})), NULL)"
    return f"IF({value} BETWEEN 10000000 AND 99999999, {date_expr}, NULL)"


def date_from_string(text: str) -> str:
    """Parse a yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or yyyyMMdd string as a date, ignoring surrounding spaces."""
    text = f"trim({text})"
    iso_text = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return (
        f"try_cast(CASE WHEN {is_full_match(text, _ISO_DATE_PATTERN)} THEN substr({text}, 1, 10) "
        f"WHEN {is_full_match(text, _COMPACT_DATE_PATTERN)} THEN {iso_text} END AS date)"
    )


def to_date_expr(value: str, sql_type: str) -> str:
    """Convert an integer, string, date or timestamp expression to a date, based on ``sql_type``."""
    if sql_type in ("tinyint", "smallint", "int", "bigint"):
        return date_from_int(value)
    if sql_type == "string":
        return date_from_string(value)
    if sql_type in ("date", "timestamp", "timestamp_ntz"):
        return f"date({value})"
    raise TypeError(f"cannot read a day from type {sql_type}")


def calendar_parts(date_expr: str, prefix: str) -> dict[str, str]:
    """Return day, month, year and weekday (Monday is 0) expressions, keyed by output column name."""
    return {
        f"{prefix}_{part}": f"{part}({date_expr})"
        for part in ("day", "month", "year", "weekday")
    }


def weekday_name(date_expr: str) -> str:
    """Return the English weekday name for a date."""
    names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return f"elt(weekday({date_expr}) + 1, {names})"


def format_year_month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substr(string({date_expr}), 1, 7)"


def seconds_between(start: str, end: str, whole_days: bool) -> str:
    """Compute the seconds between two dates (if ``whole_days``) or timestamps, assuming 24-hour days."""
    if whole_days:
        return f"(datediff({end}, {start}) * {SECONDS_PER_UNIT['days']}D)"
    return f"(timestampdiff(MICROSECOND, cast({start} AS timestamp_ntz), cast({end} AS timestamp_ntz)) / 1e6D)"


def seconds_to_unit(seconds: str, unit: str) -> str:
    """Convert seconds to fractional days, hours, minutes or seconds."""
    if unit not in SECONDS_PER_UNIT:
        raise ValueError(
            f"unknown unit {unit!r}; use one of {', '.join(SECONDS_PER_UNIT)}"
        )
    return f"({seconds} / {SECONDS_PER_UNIT[unit]})"
