import pytest

from stayline.operators.joins import find_hot_keys, salted_join, merge
from tests.support import assert_same_rows, column, create_df


@pytest.mark.parametrize(
    ("how", "found"),
    [
        ("inner", ["both"]),
        ("left", ["both", "left", "left"]),
        ("right", ["both", "right", "right"]),
        ("outer", ["both", "left", "left", "right", "right"]),
    ],
)
def test_merge_on_composite_key(spark, how, found):
    left_df = create_df(
        spark, [(1, "a", 10), (1, "b", 11), (None, "a", 12)], "k int, j string, v int"
    )
    right_df = create_df(
        spark,
        [(1, "a", 20, 0), (2, "a", 21, 0), (None, "a", 22, 0)],
        "k int, j string, v int, w int",
    )
    merged_df = merge(left_df, right_df, ["k", "j"], how, indicator="found")
    assert merged_df.columns == ["k", "j", "found", "v_x", "v_y", "w"]
    assert sorted(column(merged_df, "found")) == found


def test_merge_matches_null_keys_when_enabled(spark):
    df = create_df(spark, [(None, 1)], "k int, v int")
    assert_same_rows(merge(df, df, "k", match_null_keys=True), [(None, 1, 1)])


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third key 0, one third null keys) and a lookup table."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id % 1000 END AS k"
    return spark.range(60_000, numPartitions=24).selectExpr(key_expr), spark.range(
        500
    ).selectExpr("id AS k", "-id AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how, many_partitions):
    skewed_df, lookup_df = skewed
    actual_df = salted_join(skewed_df, lookup_df, "k", how)
    expected_df = skewed_df.join(lookup_df, "k", how)
    assert_same_rows(
        actual_df.groupBy(actual_df.columns).count(),
        expected_df.groupBy(expected_df.columns).count(),
    )


def test_salted_join_spreads_hot_keys_across_partitions(skewed, many_partitions):
    def get_max_partition_size(joined_df):
        return max(
            column(
                joined_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )

    skewed_df, lookup_df = skewed
    assert get_max_partition_size(skewed_df.join(lookup_df, "k", "left")) > 20_000
    assert get_max_partition_size(salted_join(skewed_df, lookup_df, "k")) < 15_000


def test_find_hot_keys_returns_all_keys_above_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    assert (
        len(find_hot_keys(session.range(600_000).selectExpr("id % 150 AS k"), "k"))
        == 150
    )
