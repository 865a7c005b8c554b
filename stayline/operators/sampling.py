"""Reproducible samples, hold-out splits and cross-validation folds."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from stayline.functions.chance import uniform
from stayline.functions.sql import case_when, literal, quote
from stayline.operators.frames import aggregate, require_columns, with_columns
from stayline.operators.ordering import with_position, with_shuffled_position
from stayline.runtime import materialize

_COPIES_PER_BLOCK = 100_000


def sample_rows(
    df: DataFrame, fraction: float, seed: int = 0, identity: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows (rounding half to even), uniformly and without replacement.

    ``identity`` lists expressions that uniquely identify a row, such as a key. With it, little more than
    the sample is shuffled. Without it, duplicate rows are first counted and numbered, so that the sample
    depends only on row values and not on the file layout.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, unlike {fraction}")
    columns = [quote(name) for name in df.columns]
    row_count = df.count()
    sample_size = round(Decimal(str(fraction)) * row_count)
    if sample_size == 0:
        return df.filter("FALSE")
    if not identity:
        df, identity = _number_duplicates(df), [
            f"to_json(struct({', '.join(columns)}))",
            "_copy",
        ]

    # Select the rows with the lowest random draws. By the Chernoff bound, the probability that fewer
    # than ``sample_size`` draws fall under this threshold is below e**-50.
    threshold = (sample_size + 10 * math.sqrt(sample_size) + 100) / row_count
    draws_df = df.selectExpr(*columns, f"{uniform(seed, 'sample', *identity)} AS _draw")
    ranked_df = with_position(
        materialize(draws_df.filter(f"_draw < {literal(threshold)}")),
        "_place",
        ["_draw"],
    )
    return ranked_df.filter(f"_place < {sample_size}").selectExpr(*columns)


def with_split(
    df: DataFrame,
    key: str,
    unseen: float = 0.05,
    test: float = 0.3,
    seed: int = 786,
    sample: float | None = None,
) -> DataFrame:
    """Add a ``split`` column that assigns each key to 'unseen', 'test' or 'train'.

    ``unseen`` is a fraction of all keys and ``test`` is a fraction of the remainder. The assignment
    depends only on the key and the seed, so it is stable as the table grows. If ``sample`` is given,
    that fraction of the rows is sampled first.
    """
    for name, fraction in (("unseen", unseen), ("test", test)):
        if not 0 <= fraction < 1:
            raise ValueError(
                f"the {name} fraction must be at least 0 and below 1, unlike {fraction}"
            )
    require_columns(df, [key])
    if sample is not None:
        df = sample_rows(df, sample, seed, identity=[quote(key)])
    split_conditions = {
        "unseen": f"{uniform(seed, 'unseen', quote(key))} < {literal(float(unseen))}",
        "test": f"{uniform(seed, 'test', quote(key))} < {literal(float(test))}",
    }
    return df.selectExpr(
        "*", f"{case_when(split_conditions, otherwise='train')} AS split"
    )


def with_stratified_folds(
    df: DataFrame, key: str, label: str, fold_counts: Mapping[str, int], seed: int = 42
) -> DataFrame:
    """Add a fold column for each entry of ``fold_counts``, which maps column names to the number of folds.

    Each class is shuffled and assigned round-robin, so its folds differ in size by at most one row.
    """
    if any(count < 2 for count in fold_counts.values()):
        raise ValueError("cross-validation needs at least two folds")
    shuffled_df = with_shuffled_position(df, "_turn", key, seed, by=[label])
    return with_columns(
        shuffled_df,
        {name: f"int(_turn % {count})" for name, count in fold_counts.items()},
    ).drop("_turn")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``_copy`` index to distinguish duplicate rows. Large groups are exploded in blocks across many tasks."""
    blocks = aggregate(df, df.columns, {"_copies": "count(*)"}).selectExpr(
        "*", f"explode(sequence(0, _copies - 1, {_COPIES_PER_BLOCK})) AS _start"
    )
    repartitioned_blocks = blocks.filter("_start = 0").unionByName(
        blocks.filter("_start > 0").repartition("_start")
    )
    block_end_expr = f"least(_start + {_COPIES_PER_BLOCK}, _copies) - 1"
    return repartitioned_blocks.selectExpr(
        "*", f"explode(sequence(_start, {block_end_expr})) AS _copy"
    )
