import math
from collections import Counter

import pytest

from stayline.operators.ordering import with_position
from stayline.operators.sampling import sample_rows, with_split, with_stratified_folds
from stayline.queries import exploration, features_sql, preparation
from stayline.schemas import USER_LOGS
from stayline.sources.tables import read_table
from tests.support import assert_same_rows, column, connect_duckdb, write_parquet


@pytest.fixture(scope="module")
def members(spark):
    return spark.range(3001).selectExpr(
        "string(id) AS msno", "IF(id % 9 = 0, 1, 0) AS is_churn"
    )


def is_within_sampling_error(count: int, trials: int, probability: float) -> bool:
    return (
        abs(count - trials * probability)
        <= 4 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def test_positions_across_range_partitions_match_row_number(spark, many_partitions):
    df = spark.range(2000).selectExpr("id", "nullif(least(id % 7, 2), 1) AS kind")
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY kind ORDER BY id DESC) - 1"
    )
    assert_same_rows(with_position(df, "place", ["-id"], by=["kind"]), expected)


def test_split_has_expected_proportions_and_ignores_row_order(members):
    split_df = with_split(members, "msno")
    sizes = Counter(column(split_df, "split"))
    assert all(
        is_within_sampling_error(sizes[name], 3001, fraction)
        for name, fraction in [("unseen", 0.05), ("test", 0.285)]
    )
    assert_same_rows(with_split(members.repartition(5), "msno"), split_df)
    assert column(with_split(members, "msno", seed=1), "split") != column(
        split_df, "split"
    )
    assert with_split(members, "msno", sample=0.1).count() == 300


def test_stratified_folds_are_balanced_and_ignore_row_order(members, many_partitions):
    fold_rows = with_stratified_folds(
        members, "msno", "is_churn", {"fold": 20}
    ).collect()
    for label in (0, 1):
        sizes = Counter(row.fold for row in fold_rows if row.is_churn == label)
        assert (
            set(sizes) == set(range(20))
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    assert_same_rows(
        with_stratified_folds(members.repartition(3), "msno", "is_churn", {"fold": 20}),
        fold_rows,
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(10_020).selectExpr("IF(id % 3 = 0, -1, id) AS x")
    sample_df = sample_rows(df, 0.025, seed=3)
    value_counts = Counter(column(sample_df, "x"))
    assert value_counts.total() == 250
    assert is_within_sampling_error(value_counts.pop(-1), 250, 1 / 3) and set(
        value_counts.values()
    ) == {1}
    assert_same_rows(sample_rows(df.repartition(3), 0.025, seed=3), sample_df)


def test_log_sample_is_deterministic_subset_of_exact_size(spark, tables):
    log_counts = Counter(map(repr, read_table(spark, tables, "user_logs").collect()))
    sample = exploration.sample_logs(spark, tables, fraction=0.1).collect()
    assert len(sample) == round(log_counts.total() / 10)
    assert Counter(map(repr, sample)) <= log_counts
    assert_same_rows(exploration.sample_logs(spark, tables, fraction=0.1), sample)


def test_log_sample_is_independent_of_file_paths(spark, tmp_path):
    def write_and_sample(directory, *file_names):
        for name in file_names:
            write_parquet(
                tmp_path / directory / "user_logs.parquet" / name, rows, USER_LOGS
            )
        return sorted(
            column(
                exploration.sample_logs(
                    spark, str(tmp_path / directory), fraction=0.05
                ),
                "date",
            )
        )

    rows = [("a", i, *[None] * 7) for i in range(500)]
    sampled_dates = write_and_sample(
        "twins", "day=1/part.parquet", "day=2/part.parquet"
    )
    assert len(sampled_dates) == 50 and len(set(sampled_dates)) > 45
    assert (
        write_and_sample("renamed", "day=1/one.parquet", "day=2/other.parquet")
        == sampled_dates
    )


def test_rejects_out_of_range_fractions(members):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_rows(members, 1.5)
    with pytest.raises(ValueError, match="unseen fraction"):
        with_split(members, "msno", unseen=1)


def test_row_index_map_assigns_contiguous_indices_to_merged_members(spark, tables):
    keys = (
        connect_duckdb(tables)
        .sql(f"SELECT msno FROM ({features_sql.MERGED_HISTORY})")
        .fetchall()
    )
    expected = [(key, index) for index, (key,) in enumerate(sorted(keys))]
    assert_same_rows(preparation.row_index_map(spark, tables), expected)
