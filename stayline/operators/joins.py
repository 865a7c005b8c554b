"""Equi-joins, and salted lookup joins for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import case_when, alias_expressions, quote, map_lookup
from stayline.operators.frames import require_columns

JOIN_TYPES = ("inner", "left", "right", "outer")

_SKEW_SAMPLE_FRACTION = 0.02
_MIN_HOT_KEY_SAMPLES = 10
_SALT_BUCKETS_PER_PARTITION = 4


def merge(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    indicator: str | None = None,
    match_null_keys: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames. Non-key columns present on both sides get the suffixes ``_x`` and ``_y``.

    ``indicator`` names an extra column that records where the key was found: left, right or both.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown merge {how!r}; use one of {', '.join(JOIN_TYPES)}")
    join_keys = [on] if isinstance(on, str) else list(on)
    require_columns(left, join_keys)
    require_columns(right, join_keys)
    common_columns = set(left.columns) & set(right.columns)

    output_exprs = {
        key: f"coalesce(x.{quote(key)}, y.{quote(key)})" for key in join_keys
    }
    if indicator:
        output_exprs[indicator] = case_when(
            {"right": "x._found IS NULL", "left": "y._found IS NULL"}, "both"
        )
    for side, df in (("x", left), ("y", right)):
        for name in df.columns:
            if name not in join_keys:
                output_exprs[f"{name}_{side}" if name in common_columns else name] = (
                    f"{side}.{quote(name)}"
                )

    equality_op = "<=>" if match_null_keys else "="
    condition = " AND ".join(
        f"x.{quote(key)} {equality_op} y.{quote(key)}" for key in join_keys
    )
    x, y = (
        df.selectExpr("*", "TRUE AS _found").alias(side)
        for side, df in (("x", left), ("y", right))
    )
    return x.join(y, F.expr(condition), how).selectExpr(
        *alias_expressions(output_exprs)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, salting hot keys to avoid task skew.

    The rows of each hot key, including the null key, are spread across salt buckets, and its ``lookup_df``
    row is replicated once per bucket. The salt is derived from the input partition ID, so it also spreads
    identical rows and is stable across task retries. There is no broadcast hint: Spark broadcasts
    ``lookup_df`` only after checking its size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    bucket_count_expr = map_lookup(f"xxhash64({quote(key)})", hot_keys, otherwise=1)
    salted_df = df.selectExpr(
        "*", f"pmod(spark_partition_id(), {bucket_count_expr}) AS _slice"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {bucket_count_expr} - 1)) AS _slice"
    )
    return salted_df.join(replicated_df, [key, "_slice"], how).drop("_slice")


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Return the salt bucket count, by key hash, for each key with more than one bucket's share of the rows.

    There are fewer hot keys than buckets. Key frequencies are estimated from a sample and affect only the
    partitioning of a join, never its result.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = dict(
        df.selectExpr(f"xxhash64({quote(key)}) AS key_hash")
        .sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .filter(f"count >= {_MIN_HOT_KEY_SAMPLES}")
        .orderBy(F.desc("count"), "key_hash")
        .take(total_buckets + 1)
    )
    sample_size = key_counts.pop(None, 0)
    bucket_counts = {
        key_hash: math.ceil(total_buckets * count / sample_size)
        for key_hash, count in key_counts.items()
    }
    return {key_hash: count for key_hash, count in bucket_counts.items() if count > 1}
