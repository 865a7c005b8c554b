"""DuckDB SQL reference implementations of the ``exploration`` queries."""

from stayline import schemas
from stayline.queries.shared_sql import (
    unpivot_columns,
    correlations,
    day,
    finite,
    union,
)

_SUMMARY_COLUMNS = {
    name: dtype
    for name, dtype in schemas.UPLOADS.items()
    if name not in ("row_id", "upload_id")
}
_SUMMARY_NUMERIC_COLUMNS = [
    name for name, dtype in _SUMMARY_COLUMNS.items() if dtype != "string"
]

TABLE_OVERVIEW = union(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {len(schemas.TABLES[table])} AS column_count,
            count(DISTINCT msno) AS member_count, count(*) - count(msno) AS keyless_rows,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
        FROM {table}"""
    for table in (*schemas.HISTORY_TABLES, *schemas.NEW_PERIOD_TABLES)
)

VALUE_FREQUENCIES = union(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value,
            (row_number() OVER (ORDER BY {name}))::INT AS position, count(*) AS row_count
        FROM members_profile WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("city", "gender", "registered_via")
)

REGISTRATION_TRENDS = union(
    f"""SELECT '{unit}' AS unit, {date_func}(registered)::VARCHAR AS value, count(*) AS member_count
        FROM (SELECT {day("registration_init_time")} AS registered FROM members_profile)
        WHERE registered IS NOT NULL GROUP BY 2"""
    for unit, date_func in (("year", "year"), ("month", "month"), ("day", "dayname"))
)

_STATISTICS = {
    "mean": "avg(value)",
    "std": "stddev_samp(value)",
    "min": "min(value)",
    **{
        f"p{percentile}": f"quantile_cont(value, {percentile / 100})"
        for percentile in (25, 50, 75)
    },
    "max": "max(value)",
}
_ROUNDED_STATISTICS = ", ".join(
    f"round_even({expr}::DECIMAL(30, 9), 2)::DOUBLE AS {name}"
    for name, expr in _STATISTICS.items()
)
DESCRIBE_NUMERIC = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(value) AS value_count, {_ROUNDED_STATISTICS}
        FROM (SELECT {finite(name)} AS value FROM {table})"""
    for table in ("members_profile", "transactions_logs", "user_logs")
    for name, dtype in schemas.TABLES[table].items()
    if dtype != "string" and name not in schemas.RAW_DATE_COLUMNS
)

MISSING_SHARES = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count(*) FILTER (WHERE {name} IS NULL OR {f"isnan({name})" if dtype == "double" else "FALSE"})
                AS missing_count,
            round_even(100 * missing_count / nullif(row_count, 0), 0) / 100 AS missing_share
        FROM {table}"""
    for table in schemas.HISTORY_TABLES
    for name, dtype in schemas.TABLES[table].items()
)

PROFILE_COLUMNS = union(
    [
        f"""SELECT column_name, 'numeric' AS kind, count(value) AS value_count,
                count(*) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count,
                count(*) FILTER (WHERE value = 0) AS zero_count, count(*) FILTER (WHERE value < 0) AS negative_count,
                avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
            FROM ({unpivot_columns("unseen_uploads", _SUMMARY_NUMERIC_COLUMNS)}) GROUP BY column_name""",
        *(
            f"""SELECT '{name}', 'text', count({name}), count(*) - count({name}), count(DISTINCT {name}),
                    NULL, NULL, NULL, NULL, NULL, NULL
                FROM unseen_uploads"""
            for name, dtype in _SUMMARY_COLUMNS.items()
            if dtype == "string"
        ),
    ]
)

PROFILE_HISTOGRAMS = f"""
    WITH cell AS (SELECT * FROM ({unpivot_columns("user_logs", schemas.LISTENING_MEASURES)}) WHERE value IS NOT NULL),
    extremes AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM cell GROUP BY ALL),
    bins AS (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 50 END))::INT AS bin FROM extremes),
    placed AS (
        SELECT column_name, value,
            CASE WHEN lo = hi THEN 0 ELSE least(floor(50 * (value - lo) / (hi - lo)), 49) END::INT AS bin
        FROM cell JOIN extremes USING (column_name))
    SELECT column_name, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
        count(value) AS row_count
    FROM bins LEFT JOIN placed USING (column_name, bin) GROUP BY ALL"""

PROFILE_TOP_VALUES = union(
    f"""SELECT '{name}' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, {name}))::INT AS position,
            {name}::VARCHAR AS value, count(*) AS row_count, count(*) / (SELECT count(*) FROM user_logs) AS share
        FROM user_logs WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY 2 LIMIT 10"""
    for name in schemas.USER_LOGS
    if name != "total_secs"
)

CORRELATION_MATRIX = correlations("unseen_uploads", _SUMMARY_NUMERIC_COLUMNS, "row_id")

PROFILE_INTERACTIONS = f"""
    WITH binned AS (
        SELECT *, min(value) OVER own AS low, max(value) OVER own AS high,
            CASE WHEN low = high THEN 0 ELSE least(floor(10 * (value - low) / (high - low)), 9) END::INT AS bin,
            low + bin * (high - low) / 10 AS edge
        FROM ({unpivot_columns("unseen_uploads", _SUMMARY_NUMERIC_COLUMNS, "row_id")})
        WHERE value IS NOT NULL WINDOW own AS (PARTITION BY place))
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
        a.edge AS lower_a, b.edge AS lower_b, count(*) AS row_count
    FROM binned a JOIN binned b ON a.row_id = b.row_id AND a.place < b.place GROUP BY ALL"""
