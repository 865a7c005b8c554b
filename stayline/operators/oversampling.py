"""Binary class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from pyspark.sql import DataFrame

from stayline.functions.chance import uniform
from stayline.functions.sql import quote
from stayline.operators.frames import get_column_type
from stayline.operators.neighbours import find_nearest_neighbours
from stayline.operators.ordering import with_shuffled_position
from stayline.runtime import materialize
from stayline.sources.tables import create_inline_table


def count_rows_by_class(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    [class_counts] = df.selectExpr(
        *(f"count_if({quote(label)} = {value})" for value in (0, 1))
    ).collect()
    return tuple(class_counts)


def generate_smote_rows(
    df: DataFrame,
    key: str,
    features: str,
    label: str,
    num_neighbours: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the two classes.

    Each row is interpolated, with a uniformly random ``weight``, between a ``base`` row and a ``neighbour``
    drawn from its nearest neighbours in the same class. Base rows are chosen round-robin in shuffled order.
    ``features`` must be an array of finite doubles. The result is empty if a class has fewer than two rows.
    """
    spark = df.sparkSession
    class_counts = count_rows_by_class(df, label)
    minority_count = min(class_counts)
    synthetic_count = max(class_counts) - min(class_counts)
    if minority_count < 2 or not synthetic_count:
        key_type = get_column_type(df, key)
        schema = {
            "base": key_type,
            "neighbour": key_type,
            "weight": "double",
            features: "array<double>",
        }
        return create_inline_table(
            spark, [], {**schema, label: get_column_type(df, label)}
        )

    minority_class = class_counts.index(minority_count)
    minority_df = df.filter(f"{quote(label)} = {minority_class}").selectExpr(
        f"{quote(key)} AS key", f"{quote(features)} AS point"
    )
    points = materialize(with_shuffled_position(minority_df, "id", "key", seed))
    k = min(num_neighbours, minority_count - 1)
    edges = (
        find_nearest_neighbours(points, k)
        .join(points.toDF("base", "start", "id"), "id")
        .join(points.toDF("other", "end", "neighbour"), "neighbour")
    )
    draws = (
        spark.range(synthetic_count)
        .toDF("draw")
        .selectExpr(
            f"draw % {minority_count} AS id",
            f"1 + int({k} * {uniform(seed, 'neighbour', 'draw')}) AS rank",
            f"{uniform(seed, 'weight', 'draw')} AS weight",
        )
    )
    return draws.join(edges, ["id", "rank"]).selectExpr(
        "base",
        "other AS neighbour",
        "weight",
        f"zip_with(start, `end`, (a, b) -> a + weight * (b - a)) AS {quote(features)}",
        f"cast({minority_class} AS {get_column_type(df, label)}) AS {quote(label)}",
    )
