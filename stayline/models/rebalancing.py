"""Strategies for correcting class imbalance. Apply these to training rows only."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stayline.functions.sql import map_lookup
from stayline.operators.frames import union_all
from stayline.operators.oversampling import count_rows_by_class, generate_smote_rows
from stayline.runtime import materialize
from stayline.schemas import LABEL, MEMBER_KEY

Resampler = Callable[[DataFrame], DataFrame]


def unchanged(examples: DataFrame) -> DataFrame:
    """Return the examples without rebalancing."""
    return examples


def by_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes equal total weight. This runs one count and adds no rows."""
    class_counts = count_rows_by_class(examples, LABEL)
    class_weights = {
        label: sum(class_counts) / (2 * count)
        for label, count in enumerate(class_counts)
        if count
    }
    return examples.selectExpr(
        "*", f"{map_lookup(LABEL, class_weights, otherwise=1.0)} AS weight"
    )


def oversample_with_smote(examples: DataFrame, key: str = MEMBER_KEY) -> DataFrame:
    """Balance the classes by interpolating rows between minority-class neighbours, flagged as ``synthetic``.

    The neighbour search replicates each minority row about fifty times, so prefer class weights for large datasets.
    """
    synthetic_df = generate_smote_rows(examples, key, "features", LABEL).selectExpr(
        LABEL, "features", "TRUE AS synthetic"
    )
    return materialize(
        union_all([examples.selectExpr("*", "FALSE AS synthetic"), synthetic_df])
    )
