"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline import schemas

NAN, INF = math.nan, math.inf


def create_arrow_table(
    rows: Iterable[Sequence], schema: str | schemas.Schema
) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(
            schema if isinstance(schema, str) else schemas.to_ddl(schema)
        )
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_parquet(
    path: Path, rows: Iterable[Sequence], schema: str | schemas.Schema
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors rarely affect row order."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        f"{round(value, 6) + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
