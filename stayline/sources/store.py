"""Named Parquet tables with atomic commits, so an interrupted write leaves the table readable.

Each write goes to its own directory, ``<table>/<number>.<kind>.<batch>.<attempt>``, and is committed
only once Spark has written its ``_SUCCESS`` marker. A table consists of its latest ``full`` commit
and all subsequent ``added`` commits. Nothing is renamed, overwritten or deleted, so the same
guarantees hold on object stores. Only one job at a time may write to a table.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from stayline.functions.sql import quote
from stayline.operators.frames import INTEGER_TYPES
from stayline.runtime import new_scratch_path
from stayline.sources.files import HadoopFileSystem

MARKER = "_SUCCESS"
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
UPSERTS_PER_FOLD = 24

_SCHEMA_FILE = "_schema.json"
_PARTITION = "_partition"

# Random member keys account for most of the data size, and Snappy does not compress them.
_COMPRESSION = "zstd"


class Commit(NamedTuple):
    """Metadata for a committed write."""

    number: int
    kind: str
    batch: str
    path: str


class Store:
    """A table store rooted at ``location``, which is created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = HadoopFileSystem(spark, self.location)
        self._files.make_folder(self.location)

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, location: str | None = None
    ) -> "Store":
        """Create an empty store in the shared directory, or open a persistent one if ``location`` is given."""
        return cls(spark, location or new_scratch_path(spark, purpose))

    def exists(self, name: str) -> bool:
        return bool(self._parts(name))

    def batches(self, name: str) -> list[str]:
        """Return the IDs of the batches committed to the table, oldest first."""
        return [commit.batch for commit in self._parts(name) if commit.batch]

    def write(
        self, name: str, df: DataFrame, batch: str = "", partition: str | None = None
    ) -> DataFrame:
        """Replace the table's contents and read the result back.

        ``batch`` identifies the newly included batch. ``partition`` is a SQL expression to partition the output by.
        """
        self._save(
            _with_partition_column(df, partition),
            self._next_folder(name, self._parts(name), "full", batch),
        )
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, batch: str = "", partition: str | None = None
    ) -> bool:
        """Append rows. Idempotent when ``batch`` is given: a replayed batch writes nothing and returns False.

        The schema must match the table's, except that wider integer types are allowed and widen the table schema.
        """
        commits = self._parts(name)
        if batch and any(commit.batch == batch for commit in commits):
            return False
        if commits and not _is_schema_compatible(
            df.dtypes, stored_dtypes := self.read_parts(commits[-1:]).dtypes
        ):
            raise ValueError(
                f"table {name!r} has the columns {stored_dtypes}, but the new rows have {df.dtypes}"
            )
        self._save(
            _with_partition_column(df, partition),
            self._next_folder(name, commits, "added", batch),
        )
        return True

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], batch: str = ""
    ) -> bool:
        """Append changed rows, which supersede earlier rows with the same key in ``read_latest``.

        Only the changes are written (merge-on-read). The table is periodically compacted into a single
        commit to keep reads from slowing down.
        """
        appended = self.append(name, df, batch)
        if len(self.current_parts(name)) > UPSERTS_PER_FOLD:
            self.write(name, self.read_latest(name, keys))
        return appended

    def read(self, name: str) -> DataFrame:
        return self.read_parts(self.current_parts(name))

    def current_parts(self, name: str) -> list[Commit]:
        """Return the commits in the table's current snapshot, oldest first."""
        commits = self._parts(name)
        if not commits:
            raise LookupError(f"no finished table {name!r} in {self.location}")
        start = max(
            (index for index, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        )
        return commits[start:]

    def read_parts(self, commits: Sequence[Commit]) -> DataFrame:
        return self._reader(commits).parquet(*(commit.path for commit in commits))

    def read_partitions(self, name: str, predicate: Callable[[str], bool]) -> DataFrame:
        """Read partitions matching ``predicate`` and all unpartitioned commits. No other file is listed or opened."""
        commits, paths = self.current_parts(name), []
        for commit in commits:
            partitions = self._files.glob(f"{commit.path}/{_PARTITION}=*")
            paths += (
                [path for path in partitions if predicate(path.rpartition("=")[2])]
                if partitions
                else [commit.path]
            )
        return self._reader(commits).parquet(*paths)

    def read_batches(self, name: str, batches: Sequence[str]) -> DataFrame:
        """Read the rows written by the given batches."""
        commits_by_batch = {commit.batch: commit for commit in self._parts(name)}
        return self.read_parts([commits_by_batch[batch] for batch in batches])

    def read_latest(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the most recently committed row for each key."""
        commits = self.current_parts(name)
        df = self.read_parts(commits)
        if len(commits) == 1:
            return df
        commit_number_expr = "int(substring_index(substring_index(_metadata.file_path, '/', -2), '.', 1))"
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY _written DESC)"
        return (
            df.selectExpr("*", f"{commit_number_expr} AS _written")
            .selectExpr("*", f"{row_number_expr} AS _age")
            .filter("_age = 1")
            .drop("_written", "_age")
        )

    def write_document(self, name: str, document: dict) -> None:
        """Replace a small JSON document, such as fitted statistics or a report."""
        commit_dir = self._next_folder(name, self._parts(name), "full")
        self._files.create_text(
            f"{commit_dir}/document.json", json.dumps(document, indent=1, default=str)
        )
        self._files.create_text(f"{commit_dir}/{MARKER}", "")

    def read_document(self, name: str) -> dict:
        return json.loads(
            self._files.read_text(f"{self.current_parts(name)[-1].path}/document.json")
        )

    def _parts(self, name: str) -> list[Commit]:
        commits = []
        for marker in self._files.glob(f"{self.location}/{name}/*/{MARKER}"):
            dir_name = marker.split("/")[-2]
            number, kind, batch, _ = dir_name.split(".")
            commits.append(
                Commit(int(number), kind, batch, f"{self.location}/{name}/{dir_name}")
            )
        return sorted(commits)

    def _next_folder(
        self, name: str, commits: Sequence[Commit], kind: str, batch: str = ""
    ) -> str:
        if not re.fullmatch(r"[\w-]*", batch):
            raise ValueError(
                f"a batch name may hold only letters, digits, _ and -, unlike {batch!r}"
            )
        number = commits[-1].number + 1 if commits else 1
        return (
            f"{self.location}/{name}/{number:06d}.{kind}.{batch}.{uuid.uuid4().hex[:8]}"
        )

    def _save(self, df: DataFrame, commit_dir: str) -> None:
        # Save the schema so that reads skip the inference job and work even if the write produced no data files.
        self._files.create_text(
            f"{commit_dir}/{_SCHEMA_FILE}", df.drop(_PARTITION).schema.json()
        )
        partition_columns = [_PARTITION] if _PARTITION in df.columns else []
        writer = df.write.option(MARKER_OPTION, "true").mode("append")
        writer.parquet(
            commit_dir, partitionBy=partition_columns, compression=_COMPRESSION
        )

    def _reader(self, commits: Sequence[Commit]) -> DataFrameReader:
        reader = self.spark.read.option("recursiveFileLookup", True)
        schema_path = f"{commits[-1].path}/{_SCHEMA_FILE}"
        if not self._files.exists(schema_path):
            return reader
        return reader.schema(
            StructType.fromJson(json.loads(self._files.read_text(schema_path)))
        )


def _with_partition_column(df: DataFrame, partition: str | None) -> DataFrame:
    return df.selectExpr("*", f"{partition} AS {_PARTITION}") if partition else df


def _is_schema_compatible(
    new: Sequence[tuple[str, str]], stored: Sequence[tuple[str, str]]
) -> bool:
    """Return whether the stored data can be read with the new schema, allowing integer widening."""

    def get_compatible_fields(name: str, kind: str) -> set[tuple[str, str]]:
        compatible_types = (
            INTEGER_TYPES[INTEGER_TYPES.index(kind) :]
            if kind in INTEGER_TYPES
            else [kind]
        )
        return {(name, dtype) for dtype in compatible_types}

    return len(new) == len(stored) and all(
        field in get_compatible_fields(*old) for field, old in zip(new, stored)
    )
