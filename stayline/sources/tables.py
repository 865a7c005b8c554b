"""Read Parquet source tables with their declared schemas."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayline import schemas
from stayline.functions.sql import literal, quote


class RawTables(NamedTuple):
    """The four source tables for one period."""

    members: DataFrame
    transactions: DataFrame
    listening: DataFrame
    labels: DataFrame


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
        f"{source_dir}/{name}.parquet"
    )


def read_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by table name."""
    return {name: read_table(spark, source_dir, name) for name in names}


def read_history(spark: SparkSession, source_dir: str) -> RawTables:
    """Read the four source tables covering the history before the new period."""
    return RawTables(*read_tables(spark, source_dir, schemas.HISTORY_TABLES).values())


def read_new_period(spark: SparkSession, source_dir: str) -> RawTables:
    """Read the four source tables for the new period."""
    return RawTables(
        *read_tables(spark, source_dir, schemas.NEW_PERIOD_TABLES).values()
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: schemas.Schema
) -> DataFrame:
    """Build a small inline table of report or control rows. It needs no Python worker and is written as one file."""
    rows = list(rows)
    values = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(schema)]
    )
    columns = ", ".join(
        f"cast(col{position} AS {dtype}) AS {quote(name)}"
        for position, (name, dtype) in enumerate(schema.items(), start=1)
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} WHERE {literal(bool(rows))}"
    ).coalesce(1)
