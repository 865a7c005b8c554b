"""Helpers for processing text batches, materializing intermediate tables and joining them back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stayline.llm.sieve import CAPACITY, build_bloom_filter, apply_bloom_filter
from stayline.operators import joins
from stayline.runtime import new_scratch_path

BROADCAST_BYTES = 32 << 20

# Composite document key. Struct fields compare null-safely, and keys sort by id with nulls first.
KEY = "named_struct('doc_id', bigint(doc_id), 'digest', xxhash64(text)) AS key"
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

_KEY_HASH = "xxhash64(key)"
_PARTITIONS_PER_FILE = 32
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4000000"


def map_text_batches(
    rows: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on text rows, first setting a low Arrow batch byte limit if the session has none.

    With the default limit, the JVM and Python both hold several copies of batches that are tens of megabytes each.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return rows.mapInArrow(func, schema)


def save(df: DataFrame, label: str, bulky: bool = False) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, as Parquet so that downstream steps can prune columns.

    Shuffle partitions are sized for the full corpus, and most tables are much smaller. Unless ``bulky`` is set,
    the output is therefore merged into fewer partitions, but at least one per core. Input partitions are never
    split, so a retried task sends its rows to the same file.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, label)
    if not bulky:
        n_files = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_FILE
        )
        df = df.repartitionById(
            max(n_files, spark.sparkContext.defaultParallelism), F.spark_partition_id()
        )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table's estimated in-memory size is at most ``BROADCAST_BYTES``."""
    return (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Otherwise a join shuffles it."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_lookup_table(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table on a possibly skewed key: broadcast it if small, else use a salted join."""
    return (
        rows.join(F.broadcast(lookup), key, how)
        if is_broadcastable(lookup)
        else joins.salted_join(rows, lookup, key, how)
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document as ``key`` and ``doc``, a struct that nests its columns to avoid name collisions."""
    return docs.selectExpr(KEY, "struct(*) AS doc")


def join_to_documents(
    docs: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized table to documents on ``key``, shuffling as little text as possible.

    A small table is broadcast. For a larger one, a Bloom filter of its keys is broadcast instead, and documents
    that it rejects skip the shuffle. All documents are shuffled only if the table exceeds the filter's capacity.
    """
    if is_broadcastable(lookup):
        return docs.join(F.broadcast(lookup), "key", how)
    if lookup.count() > CAPACITY:
        return docs.join(lookup, "key", how)
    bloom_filter = build_bloom_filter(lookup, _KEY_HASH)
    joined = apply_bloom_filter(docs, bloom_filter, _KEY_HASH).join(lookup, "key", how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        apply_bloom_filter(docs, bloom_filter, _KEY_HASH, passing=False),
        allowMissingColumns=True,
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded``, preserving all columns."""
    return join_to_documents(
        with_document_key(docs), save(excluded.select("key"), "unwanted"), "left_anti"
    ).select("doc.*")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.lit(16),
            lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
        )
        return F.zeroifnull(array_bytes) + 8
    if isinstance(kind, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)) + 16
    return F.lit(8)
