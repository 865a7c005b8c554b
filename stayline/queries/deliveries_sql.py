"""DuckDB reference queries for ``deliveries``."""

from stayline import schemas
from stayline.queries.shared_sql import day, expand_template, finite, union

_LARGE_TABLES = ("members_profile", "transactions_logs", "user_logs")
_IS_KNOWN_MEMBER = "msno IN (SELECT msno FROM members_profile) AND msno IN (SELECT msno FROM churn_logs)"
_IN_WINDOW = "BETWEEN DATE '2017-03-02' AND DATE '2017-03-30'"
_IS_INTEGER = "regexp_full_match(@, '[+-]?[0-9]+')"
_IS_DECIMAL = (
    r"regexp_full_match(@, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

DATED_LOG_COLUMNS = f"* REPLACE ({day('date')} AS date)"
DATED_TRANSACTION_COLUMNS = f"* REPLACE ({expand_template(day('@') + ' AS @', ['transaction_date', 'membership_expire_date'])})"

ACCEPTED_LOGS = f"SELECT * FROM user_logs_new WHERE {day('date')} {_IN_WINDOW} AND {_IS_KNOWN_MEMBER}"
ACCEPTED_TRANSACTIONS = f"""
    SELECT * FROM transactions_logs_new
    WHERE {day("transaction_date")} {_IN_WINDOW} AND {day("membership_expire_date")} < DATE '2017-12-31' AND {_IS_KNOWN_MEMBER}"""

NEW_PERIOD_LOGS_EXPORT = f"SELECT {DATED_LOG_COLUMNS} FROM ({ACCEPTED_LOGS})"
NEW_PERIOD_TRANSACTIONS_EXPORT = (
    f"SELECT {DATED_TRANSACTION_COLUMNS} FROM ({ACCEPTED_TRANSACTIONS})"
)

NEW_PERIOD_WINDOW_LOGS = f"""
    SELECT * FROM (SELECT {DATED_LOG_COLUMNS} FROM user_logs_new) WHERE strftime(date, '%Y-%m') = '2017-03'"""

NEW_PERIOD_FILTER_COUNTS = f"""
    WITH delivered AS (
        SELECT 'user_logs_new' AS table_name, msno, {day("date")} AS dated, TRUE AS plausible FROM user_logs_new
        UNION ALL
        SELECT 'transactions_logs_new', msno, {day("transaction_date")},
            {day("membership_expire_date")} < DATE '2017-12-31'
        FROM transactions_logs_new),
    vetted AS (
        SELECT *, CASE
            WHEN dated IS NULL THEN 'bad_date'
            WHEN NOT dated {_IN_WINDOW} THEN 'outside_window'
            WHEN plausible IS NOT TRUE THEN 'expiry'
            WHEN msno IS NULL OR msno NOT IN (SELECT msno FROM members_profile) THEN 'no_profile'
            WHEN msno NOT IN (SELECT msno FROM churn_logs) THEN 'no_label'
            ELSE 'accepted' END AS outcome
        FROM delivered)
    SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT msno) AS member_count
    FROM vetted GROUP BY ALL"""

# Expressions that split the ``text`` line into unquoted fields and cast ``fields`` to the user log schema.
CSV_FIELDS = """
    list_transform(
        regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)"""
TYPED_FIELDS = ", ".join(
    [
        "nullif(fields[1], '') AS msno",
        expand_template(
            f"CASE WHEN {_IS_INTEGER} THEN {day('try_cast(@ AS BIGINT)')} END AS date",
            ["fields[2]"],
        ),
        *(
            expand_template(
                f"CASE WHEN {_IS_INTEGER} THEN try_cast(@ AS BIGINT) END AS {name}",
                [f"fields[{position}]"],
            )
            for position, name in enumerate(schemas.PLAY_COUNTS, start=3)
        ),
        expand_template(
            f"CASE WHEN {_IS_DECIMAL} THEN {finite('try_cast(@ AS DOUBLE)')} END AS total_secs",
            ["fields[9]"],
        ),
    ]
)

_SPLIT_LINES = f"""
    SELECT file_name, line_no, {CSV_FIELDS} AS fields, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM (SELECT *, rtrim(regexp_replace(line, '^' || chr(65279), ''), chr(13)) AS text FROM csv_lines)
    WHERE text <> ''"""

CSV_FILE_REPORT = f"""
    WITH counted AS (
        SELECT file_name, bool_or(is_header AND fields = {list(schemas.USER_LOGS)}) AS expected_header,
            count(*) FILTER (WHERE NOT is_header) AS record_count,
            count(*) FILTER (WHERE NOT is_header AND len(fields) > 9) AS long_records,
            count(*) FILTER (WHERE NOT is_header AND len(fields) < 9) AS short_records,
            min(line_no) FILTER (WHERE NOT is_header AND len(fields) > 9) AS first_long_line
        FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN ({_SPLIT_LINES}) USING (file_name) GROUP BY ALL)
    SELECT file_name,
        CASE WHEN expected_header IS NULL THEN 'empty' WHEN NOT expected_header THEN 'wrong_header'
            WHEN long_records > 0 THEN 'malformed' ELSE 'loaded' END AS status,
        record_count, long_records, short_records, first_long_line
    FROM counted"""

CSV_LOAD_FILES = f"""
    SELECT file_name, {TYPED_FIELDS} FROM ({_SPLIT_LINES})
    WHERE NOT is_header AND file_name IN (SELECT file_name FROM ({CSV_FILE_REPORT}) WHERE status = 'loaded')"""

CSV_SCHEMA_INFERENCE = f"""
    WITH field AS (
        SELECT file_name, is_header, unnest(fields) AS value, generate_subscripts(fields, 1)::INT AS position
        FROM ({_SPLIT_LINES}))
    SELECT h.file_name, h.position, h.value AS column_name,
        CASE WHEN count(r.value) = 0 THEN 'string'
            WHEN bool_and({expand_template(_IS_INTEGER, ["r.value"])} AND try_cast(r.value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and({expand_template(_IS_DECIMAL, ["r.value"])}) THEN 'double' ELSE 'string' END AS inferred_type,
        count(r.value) AS value_count
    FROM field h LEFT JOIN (SELECT * FROM field WHERE NOT is_header AND value <> '') r USING (file_name, position)
    WHERE h.is_header GROUP BY 1, 2, 3"""

DATE_VALIDATION = union(
    f"""SELECT '{table}{suffix}' AS table_name, '{column}' AS column_name, count(parsed) AS valid_count,
            count(*) - count(raw) AS null_count, count(raw) - count(parsed) AS invalid_count,
            min(parsed) AS earliest, max(parsed) AS latest, count(raw) = count(parsed) AS passed
        FROM (SELECT {column} AS raw, {day(column)} AS parsed FROM {table}{suffix})"""
    for table in _LARGE_TABLES
    for suffix in ("", "_new")
    for column in schemas.TABLES[table]
    if column in schemas.RAW_DATE_COLUMNS
)

_COLUMN_RANGES = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS kind, count(*) AS size,
            min({column if dtype == "bigint" else "NULL::BIGINT"}) AS low,
            max({column if dtype == "bigint" else "NULL::BIGINT"}) AS high
        FROM {table}"""
    for table in _LARGE_TABLES
    for column, dtype in schemas.TABLES[table].items()
    if dtype != "string"
)
NARROW_TYPES = f"""
    SELECT table_name, column_name,
        CASE WHEN kind = 'double' THEN 'float' WHEN low >= -128 AND high <= 127 THEN 'tinyint'
            WHEN low >= -32768 AND high <= 32767 THEN 'smallint'
            WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int' ELSE 'bigint' END AS stored_type,
        low AS min_value, high AS max_value, size * 8 AS bytes_before,
        size * CASE stored_type WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'bigint' THEN 8 ELSE 4 END
            AS bytes_after
    FROM ({_COLUMN_RANGES})"""
