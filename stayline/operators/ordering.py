"""Row numbers and running sums over groups of any size.

A window over a whole group runs in a single task. To avoid that, rows are range-partitioned: each
partition is summed in its own task, and only the partition totals are combined to compute the offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayline.functions.chance import random_bits
from stayline.functions.sql import alias_expressions, quote
from stayline.operators.frames import aggregate
from stayline.runtime import materialize

_RANGE_KEYS = ["_group", "_range"]


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition on ``by``, then ascending ``order_by`` expressions, and tag rows with their partition ID.

    Spark samples the range bounds, so the result is checkpointed to give all later steps the same partitioning.
    """
    key_exprs = {
        f"_key{index}": expression
        for index, expression in enumerate([*map(quote, by), *order_by])
    }
    key_names = list(key_exprs)
    partitioned_df = df.selectExpr(
        "*", *alias_expressions(key_exprs)
    ).repartitionByRange(*key_names)
    tagged_df = partitioned_df.selectExpr(
        "*",
        f"struct({', '.join(['TRUE', *key_names[: len(by)]])}) AS _group",
        f"struct({', '.join(key_names[len(by) :])}) AS _order",
        "spark_partition_id() AS _range",
    )
    return materialize(tagged_df.drop(*key_names))


def with_running_sums(
    partitioned_df: DataFrame, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Add each expression's inclusive running sum as ``<name>`` and its group total as ``<name>_total``."""
    totals = aggregate(
        partitioned_df,
        _RANGE_KEYS,
        {name: f"sum({expr})" for name, expr in value_exprs.items()},
    )
    offsets = totals.selectExpr(
        *_RANGE_KEYS,
        *(
            f"sum({name}) OVER (PARTITION BY _group ORDER BY _range) - {name} AS _before_{name}"
            for name in value_exprs
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in value_exprs
        ),
    )
    window_spec = "PARTITION BY _group, _range ORDER BY _order ROWS UNBOUNDED PRECEDING"
    sums = {
        name: f"_before_{name} + sum({expr}) OVER ({window_spec})"
        for name, expr in value_exprs.items()
    }
    return (
        partitioned_df.join(offsets, _RANGE_KEYS)
        .selectExpr("*", *alias_expressions(sums))
        .drop(*(f"_before_{name}" for name in value_exprs))
    )


def with_group_sum(partitioned_df: DataFrame, name: str, value_expr: str) -> DataFrame:
    """Add the group total of ``value_expr`` to each row, joining it back by group and range partition."""
    totals = aggregate(partitioned_df, _RANGE_KEYS, {name: f"sum({value_expr})"})
    return partitioned_df.join(
        totals.selectExpr(
            *_RANGE_KEYS, f"sum({name}) OVER (PARTITION BY _group) AS {name}"
        ),
        _RANGE_KEYS,
    )


def with_position(
    df: DataFrame, name: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group, by ascending ``order_by`` expressions."""
    numbered_df = with_running_sums(
        partition_by_range(df, order_by, by), {"_rows": "1"}
    )
    return numbered_df.selectExpr(
        *map(quote, df.columns), f"_rows - 1 AS {quote(name)}"
    )


def with_shuffled_position(
    df: DataFrame, name: str, key: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add 0-based row numbers within each group, in a random order determined only by the seed and unique key."""
    return with_position(
        df, name, [random_bits(seed, "shuffle", quote(key)), quote(key)], by
    )
