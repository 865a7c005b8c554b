"""Lossless reading and writing of CSV files with headers."""

import logging
import re
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import literal, alias_expressions, quote
from stayline.schemas import RAW_DATE_COLUMNS, Schema, to_ddl
from stayline.sources.files import DataFile, HadoopFileSystem

log = logging.getLogger(__name__)

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null when nullValue is the empty string. With a sentinel that appears in no file,
# an unquoted empty field is still null and a quoted one remains an empty string.
_NULL_SENTINEL = "\ufdd0null\ufdd0"

_RECORDS_PER_FILE = 2_000_000
_READ_ERROR_PATTERN = re.compile(
    r"(?:\[FAILED_READ_FILE\S*|unreadable:) (.*?)\s*SQLSTATE"
)


class SourceError(Exception):
    """Raised when a source is missing, is empty, lacks a required column or cannot be parsed."""


def find_source(spark: SparkSession, source_dir: str, *names: str) -> str:
    """Return the first existing ``<name>.csv`` file or ``<name>`` directory in ``source_dir``."""
    fs = HadoopFileSystem(spark, source_dir)
    for name in names:
        for path in (f"{source_dir}/{name}.csv", f"{source_dir}/{name}"):
            if fs.exists(path):
                return path
    raise SourceError(f"missing: {source_dir}/{names[0]}.csv")


def list_source_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list the data files at ``path``, which may be a file or a directory."""
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        raise SourceError(f"missing: {path}")
    return list(fs.data_files(path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Iterable[str] | None = None,
    multiline: bool = False,
    files: Sequence[DataFile] | None = None,
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, optionally restricted to ``files``.

    All files must share one header. Columns are matched by name: undeclared columns are dropped, and
    missing columns are filled with null unless ``required`` (by default all are). Formats written by
    Python tools are accepted: ``3.0`` for an integer, ``nan`` and ``inf``, and yyyy-MM-dd for a raw date.
    Any other schema mismatch fails the job to avoid data loss. ``multiline`` allows line breaks in
    quoted values; each file is then read by one task, so leave it off for very large files.
    """
    header = _read_header(
        spark, path, files or list_source_files(spark, path), multiline
    )
    missing_columns = [
        name
        for name in (schema if required is None else required)
        if name not in header
    ]
    if missing_columns:
        raise SourceError(
            f"unreadable: {path} lacks the columns {', '.join(missing_columns)}"
        )
    read_schema = {
        name: schema.get(name, "string").replace("bigint", "string") for name in header
    }
    column_exprs = {name: f"cast(NULL AS {dtype})" for name, dtype in schema.items()}
    for name in column_exprs.keys() & header:
        column_exprs[name] = (
            _parse_bigint_expr(name, path) if schema[name] == "bigint" else quote(name)
        )
    raw_df = _scan_csv(
        spark,
        [_escape_glob(file.path) for file in files] if files else path,
        read_schema,
        multiline,
    )
    # The generator ensures each value is cast once; Spark would inline a plain projection into every later filter.
    return raw_df.selectExpr(
        f"inline(array(struct({', '.join(alias_expressions(column_exprs))})))"
    )


@contextmanager
def naming_unreadable_files() -> Iterator[None]:
    """Re-raise a Spark file parsing failure as a ``SourceError`` that includes the file path."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        error_match = _READ_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise SourceError(f"unreadable: {error_match[1]}") from error


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header and small enough for one task to read."""
    df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(path, **DIALECT)


def export_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Export to ``<output_dir>/<name>_<epoch seconds>`` and read the result back. ``output_dir`` must exist."""
    if not HadoopFileSystem(df.sparkSession, output_dir).is_folder(output_dir):
        raise NotADirectoryError(f"the output folder {output_dir} does not exist")
    path = f"{output_dir.rstrip('/')}/{name}_{int(time.time())}"
    write_csv(df, path)
    log.info("exported %s", path)
    return _scan_csv(df.sparkSession, path, dict(df.dtypes), multiline=True)


def _scan_csv(
    spark: SparkSession, path: str | list[str], schema: Schema, multiline: bool
) -> DataFrame:
    return spark.read.csv(
        path,
        schema=to_ddl(schema),
        nullValue=_NULL_SENTINEL,
        nanValue="nan",
        positiveInf="inf",
        negativeInf="-inf",
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multiline,
        recursiveFileLookup=True,
        **DIALECT,
    )


def _parse_bigint_expr(column: str, path: str) -> str:
    quoted = quote(column)
    digits = (
        f"IF(endswith({quoted}, '.0'), left({quoted}, length({quoted}) - 2), {quoted})"
    )
    if column in RAW_DATE_COLUMNS:
        digits = f"IF(substr({quoted}, 5, 1) = '-', replace(left({quoted}, 10), '-'), {digits})"
    error_message = f"concat({literal(f'unreadable: {path} holds no whole number in {column}: ')}, {quoted})"
    return f"IF({quoted} != '', coalesce(try_cast({digits} AS bigint), raise_error({error_message})), NULL)"


def _read_header(
    spark: SparkSession, path: str, files: Sequence[DataFile], multiline: bool
) -> list[str]:
    sizes = {file.path: file.size for file in files}
    for file_path, size in sizes.items():
        if not size:
            log.warning("empty file: %s", file_path)
    if not any(sizes.values()):
        raise SourceError(f"empty: {path}")
    return spark.read.csv(
        _escape_glob(max(sizes, key=sizes.get)), multiLine=multiline, **DIALECT
    ).columns


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
