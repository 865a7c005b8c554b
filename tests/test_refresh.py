"""Tests for the data job, streaming ingestion and weekly refresh sharing one warehouse."""

import datetime as dt
from pathlib import Path

import pytest

from stayline import cli, schemas
from stayline.features.new_period import DEFAULT_WINDOW, IngestionRules
from stayline.plans import data_job, loading, refresh
from stayline.plans.feature_tables import LISTENING_STAGE, MERGED_TABLE
from stayline.plans.settings import Settings, Sources
from stayline.queries import deliveries_sql, features_sql, preparation_sql
from stayline.sources.csv_files import write_csv
from stayline.sources.store import Store
from stayline.sources.tables import read_table
from stayline.streaming.feed import Feed
from stayline.streaming.intake import append_listening
from tests.support import assert_matches_sql, assert_same_rows, create_df

FIRST_RUN = dt.date(2017, 3, 14)
SECOND_RUN = dt.date(2017, 4, 4)


def test_incremental_batch_and_streaming_loads_match_full_rebuild(
    spark, tables, sources, tmp_path, monkeypatch, capsys
):
    logs_df, payments_df = (
        read_table(spark, tables, f"{name}_new")
        for name in ("user_logs", "transactions_logs")
    )

    def write_batch(name, log_filter, payment_filter):
        write_csv(logs_df.filter(log_filter), f"{tmp_path}/{name}/user_logs_new")
        write_csv(
            payments_df.filter(payment_filter),
            f"{tmp_path}/{name}/transactions_logs_new",
        )
        return Sources(new_period=f"{tmp_path}/{name}")

    location = str(tmp_path / "warehouse")
    store = data_job.run_data_job(
        spark, sources, location, Settings(narrow=True)
    ).features
    first_batch = write_batch("first", "date < 20170310", "transaction_date < 20170310")
    refresh.run_refresh(spark, first_batch, location, run_date=FIRST_RUN)

    # Deliberately corrupt the previously loaded files so that any attempt to reread them fails.
    for name in ("user_logs", "transactions"):
        for path in Path(store.location, name).rglob("*.parquet"):
            path.write_text("made up")
    logs_df.filter("date BETWEEN 20170310 AND 20170319").write.parquet(
        landing_dir := str(tmp_path / "landing")
    )
    append_listening(
        Feed(landing_dir, store), loading.load_ingestion_rules(store)
    ).awaitTermination()

    def write_or_fail(self, name, *args, write=Store.write):
        if name == LISTENING_STAGE.table:
            raise InterruptedError
        return write(self, name, *args)

    second_batch = write_batch(
        "second", "date >= 20170320", "transaction_date >= 20170310"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", write_or_fail)
        refresh.run_refresh(spark, second_batch, location, run_date=SECOND_RUN)
    refresh.run_refresh(spark, second_batch, location, run_date=SECOND_RUN)

    rebuild_sql = features_sql.WIDE_FEATURES_WITH_NEW_PERIOD
    assert_matches_sql(store.read(MERGED_TABLE), rebuild_sql, tables)
    expected_sql = f"""
        WITH delivered AS (
            SELECT msno, date FROM ({deliveries_sql.ACCEPTED_LOGS}) WHERE date NOT BETWEEN 20170310 AND 20170319
            UNION ALL SELECT msno, transaction_date FROM ({deliveries_sql.ACCEPTED_TRANSACTIONS}))
        SELECT msno, {preparation_sql.SCALED_FEATURES}, is_churn, coalesce(added, 0) AS appended_rows,
            CASE WHEN last < 20170310 THEN DATE '{FIRST_RUN}'
                WHEN added > 0 THEN DATE '{SECOND_RUN}' END AS last_refresh
        FROM ({rebuild_sql})
        LEFT JOIN (SELECT msno, count(*) AS added, max(date) AS last FROM delivered GROUP BY msno) USING (msno)"""
    assert_matches_sql(refresh.read_refreshed_matrix(store), expected_sql, tables)

    paths_before = set(Path(store.location).rglob("*"))
    duplicate_batch = write_batch(
        "resent", "date < 20170310", "transaction_date < 20170310"
    )
    cli.main(["refresh", "--store", location, "--new", duplicate_batch.new_period])
    assert (
        capsys.readouterr().out.count("kept") == 5
        and set(Path(store.location).rglob("*")) == paths_before
    )


def test_load_summary_partition_pruning_and_type_widening_on_append(spark, tmp_path):
    lines_by_table = {
        "members_profile": ["a,1,30,male,7,20170101"],
        "churn_logs": ["a,0", "b,1"],
        "transactions_logs": [],
        "user_logs": [
            f"{key},{date},1,1,1,1,1,1,1"
            for key, date in zip("aaab", (20170228, 20170301, 20170331, 0))
        ],
    }
    for name, lines in lines_by_table.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join(schemas.TABLES[name]), *lines])
        )
    store = loading.run_load(
        spark, Sources(str(tmp_path)), str(tmp_path / "warehouse")
    ).features
    monthly_counts = [
        ("user_logs", "2017-02", 1, 1),
        ("user_logs", "2017-03", 2, 1),
        ("user_logs", "none", 1, 1),
    ]
    assert_same_rows(
        loading.build_load_summary(store),
        [("members", "2017-01", 1, 1), ("train", "none", 2, 2), *monthly_counts],
    )

    large_count_df = create_df(
        spark, [("a", 20170315, 70_000, None, 1, 1, 1, 1, 1.0)], schemas.USER_LOGS
    )
    loading.append_accepted(
        store,
        "user_logs",
        large_count_df,
        IngestionRules(store.read("members"), store.read("train")),
        "busy",
    )
    march_df = loading.read_window(store, "user_logs", DEFAULT_WINDOW)
    assert_same_rows(
        march_df.select("date", "num_25"),
        [(20170301, 1), (20170331, 1), (20170315, 70_000)],
    )
    assert {("num_25", "int"), ("num_50", "tinyint")} <= set(march_df.dtypes)
    assert (
        len(march_df.inputFiles()) == 2
        and len(store.read("user_logs").inputFiles()) == 4
    )


def test_month_partitions_use_dates_and_legacy_string_partitions_stay_readable(
    spark, tmp_path
):
    def create_logs_df(*days):
        return spark.createDataFrame(
            [("a", day) for day in days], "msno string, date bigint"
        )

    store = Store(spark, str(tmp_path))
    members_df = spark.sql("SELECT 'a' AS msno")
    store.write("user_logs", create_logs_df(20170305), partition="'2017-03'")
    loading.append_accepted(
        store,
        "user_logs",
        create_logs_df(20170320),
        IngestionRules(members_df, members_df),
        "week",
    )
    assert len(list(tmp_path.rglob("*=2017-03-01"))) == 1
    assert_same_rows(
        loading.read_window(store, "user_logs", DEFAULT_WINDOW),
        [("a", 20170305), ("a", 20170320)],
    )
