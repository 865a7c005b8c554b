"""Check that each stream matches its batch equivalent, regardless of micro-batch boundaries or replays."""

import datetime as dt
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayline import schemas
from stayline.features.new_period import DEFAULT_WINDOW, parse_raw_dates
from stayline.models.learners import BoostedTrees
from stayline.models.preparation import STANDARD_SPEC
from stayline.models.registry import ChurnModel
from stayline.plans.feature_tables import LISTENING_STAGE, TRANSACTION_STAGE
from stayline.plans.scoring import UPLOAD_PREDICTIONS_TABLE, with_prediction
from stayline.plans.training import TrainingSet, labelled
from stayline.queries import deliveries_sql, features_sql
from stayline.queries.deliveries import build_ingestion_rules
from stayline.sources.csv_lines import LOG_TABLE
from stayline.sources.tables import read_table
from stayline.streaming import intake, summaries
from stayline.streaming.feed import Feed
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
)


@pytest.fixture
def replay(store, tmp_path, monkeypatch):
    """Stream a table as two files, failing after a write but before Spark commits the batch, then restarting."""

    def run(table, start_query):
        feed = Feed(str(tmp_path / "landing"), store, files_per_batch=1)
        Path(feed.landing).mkdir()
        for part in (0, 1):
            pq.write_table(
                table.take(list(range(part, len(table), 2))),
                f"{feed.landing}/{part}.parquet",
            )
        original_append = store.append

        def append_and_fail(*args):
            original_append(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(store, "append", append_and_fail)
            start_query(feed).awaitTermination()
        start_query(feed).awaitTermination()

    return run


def test_listening_features(store, tables, replay):
    replay(
        pq.read_table(f"{tables}/user_logs.parquet"), summaries.track_listening_features
    )
    assert_matches_sql(
        summaries.read_current_snapshot(store, LISTENING_STAGE.table),
        features_sql.USER_LOG_FEATURES,
        tables,
    )


def test_stream_rejects_table_written_by_batch_job(spark, store, tmp_path):
    store.write(LISTENING_STAGE.table, spark.range(1))
    with pytest.raises(ValueError, match="not made by this stream"):
        summaries.track_listening_features(Feed(str(tmp_path), store))


def test_transaction_features(store, tables, replay):
    replay(
        pq.read_table(f"{tables}/transactions_logs.parquet"),
        summaries.track_transaction_features,
    )
    assert_matches_sql(
        summaries.read_current_snapshot(store, TRANSACTION_STAGE.table),
        features_sql.TRANSACTION_FEATURES,
        tables,
    )


def test_new_transactions_are_appended_to_history(spark, store, tables, replay):
    store.write(
        intake.TRANSACTIONS_TABLE,
        parse_raw_dates(read_table(spark, tables, "transactions_logs")),
    )
    new_transactions = pq.read_table(f"{tables}/transactions_logs_new.parquet")
    replay(
        new_transactions,
        lambda feed: intake.append_transactions(
            feed, build_ingestion_rules(spark, tables)
        ),
    )
    expected_sql = f"SELECT {deliveries_sql.DATED_TRANSACTION_COLUMNS} FROM {features_sql.ALL_TRANSACTIONS}"
    assert_matches_sql(store.read(intake.TRANSACTIONS_TABLE), expected_sql, tables)


def test_malformed_lines_are_quarantined_with_reason(store, replay):
    # Synthetic lines, deliberately malformed.
    reasons_by_line = {
        "a,20170301,1": "field_count",
        ",20170301,1,1,1,1,1,1,1": "empty_msno",
        "a,20170229,1,1,1,1,1,1,1": "bad_date",
        'a,20170301,1,"1,204",1,1,1,1,1': "bad_num_50",
        "a,20170301,1,1,1,1,1,1,1e999": "bad_total_secs",
    }
    valid_line = '" a",20170301,1,,1,1,1,1,2.5\r'
    lines = [
        ("f", line_number, line)
        for line_number, line in enumerate(
            ["header", valid_line, valid_line, "\r", *reasons_by_line], start=1
        )
    ]
    replay(create_arrow_table(lines, schemas.CSV_LINES), intake.ingest_csv_lines)
    record = (" a", dt.date(2017, 3, 1), 1, None, 1, 1, 1, 1, 2.5)
    assert_same_rows(store.read(LOG_TABLE), [("f", 2, *record), ("f", 3, *record)])
    assert_same_rows(
        store.read(intake.QUARANTINE_TABLE).select("line", "reason"),
        reasons_by_line.items(),
    )


def test_late_arriving_rows_update_daily_drift(spark, store, replay):
    def make_log_rows(*rows):
        return [("a", date, value, *[None] * 6) for date, value in rows]

    history_df = create_df(
        spark,
        make_log_rows((20170101, 0), (20170101, 2), (20170101, 4)),
        schemas.USER_LOGS,
    )
    new_rows = make_log_rows(
        (20170301, 0), (20170301, 6), (20170301, 3), (20170331, 1), (20170401, 1)
    )
    start_query = partial(
        summaries.track_daily_drift, history=history_df, window=DEFAULT_WINDOW
    )
    replay(create_arrow_table(new_rows, schemas.USER_LOGS), start_query)
    drift_df = summaries.read_current_snapshot(store, summaries.DAILY_DRIFT_TABLE)
    expected = [
        (dt.date(2017, 3, 1), 3, 2.0, 3.0, 50.0),
        (dt.date(2017, 3, 31), 1, 2.0, None, None),
    ]
    assert_same_rows(
        drift_df.filter("column_name = 'num_25'").drop("column_name"), expected
    )
    assert drift_df.count() == 14


def test_model_quality(spark, store, replay):
    responses = [
        ("1 - churn", 1),
        ("0", 1),
        ("0", 0),
        ("1", None),
        ("2 - unsure", 1),
        (None, 0),
        ("1", 1),
    ]
    rows = [
        ("a", "m", dt.datetime(2016, 12, 1, 23, 59), prediction, None, outcome)
        for prediction, outcome in responses
    ]
    replay(
        create_arrow_table(rows, schemas.MODEL_RESPONSES), summaries.track_model_quality
    )
    expected = [("m", dt.date(2016, 12, 1), 7, 2, 1, 1, 0, 1, 2, 0.75)]
    assert_same_rows(
        summaries.read_current_snapshot(store, summaries.QUALITY_TABLE), expected
    )
    state_dir = Path(
        store.location, "_checkpoints", summaries.QUALITY_TABLE, "state", "0"
    )
    assert (
        len(list(state_dir.glob("[0-9]*")))
        < int(spark.conf.get("spark.sql.shuffle.partitions"))
        == 8
    )


def test_streamed_upload_scores_match_batch_scores(spark, store, tables, replay):
    uploads = read_table(spark, tables, "unseen_uploads")
    training_set = TrainingSet.from_summaries(
        labelled(uploads), STANDARD_SPEC, "row_id"
    )
    model = ChurnModel(
        3,
        "unsaved",
        training_set.preparation,
        BoostedTrees(n_estimators=2, max_depth=2).fit(training_set.examples),
    )
    replay(
        pq.read_table(f"{tables}/unseen_uploads.parquet"),
        lambda feed: intake.score_uploads(feed, model),
    )
    assert_same_rows(
        store.read(UPLOAD_PREDICTIONS_TABLE), with_prediction(model, uploads)
    )
