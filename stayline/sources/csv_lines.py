"""Validate and load listening logs from untrusted CSV files.

Files are processed as a DataFrame of lines (``file_name``, ``line_no``, ``line``), so very large
files are distributed across the cluster and a malformed file never blocks the others.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline import schemas
from stayline.functions.dates import date_from_int
from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import case_when, literal, alias_expressions
from stayline.functions.text import (
    DECIMAL_PATTERN,
    split_csv_line,
    parse_double,
    is_full_match,
    parse_integer,
)
from stayline.operators.frames import aggregate, with_columns
from stayline.operators.joins import salted_join
from stayline.operators.ordering import with_position
from stayline.sources.files import HadoopFileSystem
from stayline.sources.store import Store
from stayline.sources.tables import create_inline_table

log = logging.getLogger(__name__)

LOG_TABLE = "user_logs"
REPORT_TABLE = "file_report"

# Strip the byte order mark and trailing carriage returns from a line.
_CLEAN_LINE_EXPR = (
    r"trim(TRAILING '\r' FROM IF(startswith(line, '\uFEFF'), substr(line, 2), line))"
)

_COLUMNS = tuple(schemas.USER_LOGS)
_FIELD_EXPRS = {name: f"get(fields, {index})" for index, name in enumerate(_COLUMNS)}
_CAST_EXPRS = {
    "msno": f"nullif({_FIELD_EXPRS['msno']}, '')",
    "date": parse_integer(_FIELD_EXPRS["date"]),
    **{name: parse_integer(_FIELD_EXPRS[name]) for name in schemas.PLAY_COUNTS},
    "total_secs": parse_double(_FIELD_EXPRS["total_secs"]),
}


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as numbered lines. Large files are read in splits."""
    if not paths:
        return create_inline_table(spark, [], schemas.CSV_LINES)
    lines_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS in_split",
        "value AS line",
    )
    numbered_df = with_position(
        lines_df, "position", ["split_start", "in_split"], by=["file_name"]
    )
    return numbered_df.selectExpr("file_name", "position + 1 AS line_no", "line")


def file_report(lines_df: DataFrame) -> DataFrame:
    """Report each file's load status, record count, and number of records with too many or too few fields.

    All lines are counted in one aggregation and the header is subtracted afterwards,
    which avoids joining every line to its file's header.
    """
    num_columns = len(_COLUMNS)
    fields_df = _split(lines_df)
    file_stats_df = aggregate(
        fields_df,
        ["file_name"],
        {
            "header_line": "min(line_no) FILTER (WHERE fields IS NOT NULL)",
            "first_expected": f"min(line_no) FILTER (WHERE fields = {literal(_COLUMNS)})",
            "first_long": f"min(line_no) FILTER (WHERE array_size(fields) > {num_columns})",
            "first_short": f"min(line_no) FILTER (WHERE array_size(fields) < {num_columns})",
            "lines": "count(fields)",
            "long_lines": f"count_if(array_size(fields) > {num_columns})",
            "short_lines": f"count_if(array_size(fields) < {num_columns})",
        },
    )
    long_lines_df = fields_df.filter(f"array_size(fields) > {num_columns}").select(
        "file_name", "line_no"
    )
    long_headers_df = file_stats_df.filter("first_long = header_line").select(
        "file_name", "header_line"
    )
    second_long_line_df = aggregate(
        salted_join(long_lines_df, long_headers_df, "file_name", "inner").filter(
            "line_no > header_line"
        ),
        ["file_name"],
        {"second_long": "min(line_no)"},
    )
    status_expr = case_when(
        {
            "empty": "header_line IS NULL",
            "wrong_header": "NOT first_expected <=> header_line",
            "malformed": "long_lines > 0",
        },
        otherwise="loaded",
    )
    return file_stats_df.join(second_long_line_df, "file_name", "left").selectExpr(
        "file_name",
        f"{status_expr} AS status",
        "greatest(lines - 1, 0) AS record_count",
        "long_lines - IF(first_long = header_line, 1, 0) AS long_records",
        "short_lines - IF(first_short = header_line, 1, 0) AS short_records",
        "IF(first_long = header_line, second_long, first_long) AS first_long_line",
        "header_line",
    )


def load_lines(lines_df: DataFrame, store: Store) -> DataFrame:
    """Write the file report and the parsed records from valid files, and return those records.

    A value that cannot be cast to its column's type becomes null; the rest of the record is kept.
    """
    report_df = store.write(REPORT_TABLE, file_report(lines_df))
    for status, count in (
        report_df.filter("status != 'loaded'").groupBy("status").count().collect()
    ):
        log.warning(
            "skipped %d files as %s; table %s names them", count, status, REPORT_TABLE
        )
    valid_files_df = report_df.filter("status = 'loaded'").select(
        "file_name", "header_line"
    )
    records_df = salted_join(lines_df, valid_files_df, "file_name", "inner").filter(
        f"line_no > header_line AND {_CLEAN_LINE_EXPR} != ''"
    )
    return store.write(
        LOG_TABLE, _cast_fields(_split(records_df)).select("file_name", *_COLUMNS)
    )


def load_files(spark: SparkSession, paths: Sequence[str], store: Store) -> DataFrame:
    """Load files with ``load_lines``. Missing and zero-byte files are reported in ``unread_files``."""
    skipped_files, existing_paths = {}, []
    for path in paths:
        fs = HadoopFileSystem(spark, path)
        if fs.exists(path):
            existing_paths.append(path)
            skipped_files.update(
                {
                    file_path: "empty"
                    for file_path, size, _ in fs.data_files(path)
                    if not size
                }
            )
        else:
            skipped_files[path] = "missing"
    for path, reason in skipped_files.items():
        log.warning("skipped %s as %s", path, reason)
    store.write_document("unread_files", skipped_files)
    return load_lines(read_lines(spark, existing_paths), store)


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file."""
    non_blank_df = lines_df.filter(f"{_CLEAN_LINE_EXPR} != ''")
    headers_df = aggregate(
        non_blank_df,
        ["file_name"],
        {"line_no": "min(line_no)", "line": "min_by(line, line_no)"},
    )
    records_df = salted_join(
        non_blank_df,
        headers_df.selectExpr("file_name", "line_no AS header_line"),
        "file_name",
        "inner",
    )
    values_df = _split(records_df.filter("line_no > header_line")).selectExpr(
        "file_name", "posexplode(fields) AS (place, value)"
    )
    type_rank = case_when(
        {
            1: f"{parse_integer('value')} IS NOT NULL",
            2: is_full_match("value", DECIMAL_PATTERN),
        },
        otherwise=3,
    )
    column_stats_df = aggregate(
        values_df.filter("value != ''"),
        ["file_name", "place"],
        {"breadth": f"max({type_rank})", "seen": "count(*)"},
    )
    return (
        _split(headers_df)
        .selectExpr("file_name", "posexplode(fields) AS (place, column_name)")
        .join(column_stats_df, ["file_name", "place"], "left")
        .selectExpr(
            "file_name",
            "place + 1 AS position",
            "column_name",
            "elt(coalesce(breadth, 3), 'bigint', 'double', 'string') AS inferred_type",
            "coalesce(seen, 0) AS value_count",
        )
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line independently, for streams where a file spans multiple batches.

    Each file's first line and any blank lines are skipped. ``reason`` holds the first failed check,
    or null if the line is valid.
    """
    line_expr = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    records_df = lines_df.filter(f"line_no != 1 AND {line_expr} != ''").selectExpr(
        "*", f"{split_csv_line(line_expr)} AS fields"
    )
    error_conditions = {
        "field_count": f"size(fields) != {len(_COLUMNS)}",
        "empty_msno": "msno IS NULL",
        "bad_date": "date IS NULL",
        **{
            f"bad_{name}": f"{name} IS NULL AND {_FIELD_EXPRS[name]} != ''"
            for name in schemas.LISTENING_MEASURES
        },
    }
    return _cast_fields(records_df).selectExpr(
        *schemas.CSV_LINES, *_COLUMNS, f"{case_when(error_conditions)} AS reason"
    )


def _split(lines_df: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array, which is null for blank lines."""
    return lines_df.selectExpr(
        "file_name", "line_no", f"nullif({_CLEAN_LINE_EXPR}, '') AS text"
    ).selectExpr("file_name", "line_no", f"{split_csv_line('text')} AS fields")


def _cast_fields(fields_df: DataFrame) -> DataFrame:
    typed_df = fields_df.selectExpr("*", *alias_expressions(_CAST_EXPRS))
    return with_columns(
        typed_df,
        {"date": date_from_int("date"), "total_secs": finite_or_null("total_secs")},
    )
