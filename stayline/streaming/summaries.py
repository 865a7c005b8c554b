"""Streaming aggregations that maintain member features, daily drift and model quality.

These queries set no watermark because late-arriving rows must still be counted. Their state is a few small
rows per member or per day, so it grows with the size of the output table rather than with input volume.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayline import schemas
from stayline.features.listening import LISTENING_FEATURES
from stayline.features.transactions import TRANSACTION_FEATURES
from stayline.functions.text import parse_predicted_class
from stayline.operators import drift, metrics
from stayline.operators.calendar import (
    DateWindow,
    date_column_expr,
    filter_by_date_window,
)
from stayline.operators.frames import aggregate
from stayline.plans.feature_tables import LISTENING_STAGE, TRANSACTION_STAGE
from stayline.sources.store import Store
from stayline.streaming.feed import Feed

DRIFT_BASELINE_TABLE = "drift_baseline"
DAILY_DRIFT_TABLE = "daily_drift"
QUALITY_TABLE = "model_quality"

UPSERT_KEYS = {
    LISTENING_STAGE.table: [schemas.MEMBER_KEY],
    TRANSACTION_STAGE.table: [schemas.MEMBER_KEY],
    DAILY_DRIFT_TABLE: ["day", "column_name"],
    QUALITY_TABLE: ["model_name", "day"],
}

# Daily state stays small at any input volume, and each state partition adds a task and files per micro-batch.
_DAILY_STATE_PARTITIONS = 4


def read_current_snapshot(store: Store, table: str) -> DataFrame:
    """Return the latest row per upsert key from a table maintained by one of these streams."""
    return store.read_latest(table, UPSERT_KEYS[table])


def track_listening_features(feed: Feed) -> StreamingQuery:
    """Incrementally update each member's listening features over all ingested log rows."""
    return _upsert_stream(
        feed, LISTENING_STAGE.table, LISTENING_FEATURES.of(feed.read(schemas.USER_LOGS))
    )


def track_transaction_features(feed: Feed) -> StreamingQuery:
    """Incrementally update each member's transaction features over all ingested transactions.

    Structured Streaming does not support exact distinct counts, so the state holds partial aggregates per member,
    payment method and plan length. Features are recomputed from these for the members updated in each micro-batch.
    """
    store = feed.store
    table = TRANSACTION_STAGE.table
    summary = TRANSACTION_FEATURES
    partials_table = f"{table}_sums"

    def upsert_features(batch_id: str) -> None:
        updated_keys_df = store.read_batches(partials_table, [batch_id]).select(
            summary.key
        )
        partials_df = store.read_latest(partials_table, summary.partial_keys).join(
            updated_keys_df, summary.key, "left_semi"
        )
        store.upsert(
            table, summary.from_partials(partials_df), UPSERT_KEYS[table], batch_id
        )

    feed.require_own(table, partials_table)
    return feed.upsert(
        partials_table,
        summary.partials(feed.read(schemas.TRANSACTIONS)),
        summary.partial_keys,
        upsert_features,
    )


def track_daily_drift(
    feed: Feed, history: DataFrame, window: DateWindow
) -> StreamingQuery:
    """Compare each listening measure's daily standard deviation with a baseline computed once from `history`."""
    if not feed.store.exists(DRIFT_BASELINE_TABLE):
        feed.store.write(
            DRIFT_BASELINE_TABLE,
            drift.compute_column_metrics(history, schemas.LISTENING_MEASURES, ["std"]),
        )
    logs_df = filter_by_date_window(
        _with_daily_state_partitions(feed).read(schemas.USER_LOGS), "date", window
    )
    dated_logs_df = logs_df.selectExpr(
        "*", f"{date_column_expr(logs_df, 'date')} AS day"
    )
    daily_metrics_df = drift.compute_column_metrics(
        dated_logs_df, schemas.LISTENING_MEASURES, ["std"], by=["day"]
    )
    return _upsert_stream(
        feed,
        DAILY_DRIFT_TABLE,
        drift.compare(feed.store.read(DRIFT_BASELINE_TABLE), daily_metrics_df).drop(
            "metric"
        ),
    )


def track_model_quality(feed: Feed) -> StreamingQuery:
    """Count total, unparseable and unlabelled responses per model and day, with confusion counts for the rest."""
    responses_df = (
        _with_daily_state_partitions(feed)
        .read(schemas.MODEL_RESPONSES)
        .selectExpr(
            "model_name",
            "date(scored_at) AS day",
            "is_churn",
            f"{parse_predicted_class('prediction')} AS predicted",
        )
    )
    counts_df = aggregate(
        responses_df,
        UPSERT_KEYS[QUALITY_TABLE],
        {
            "reply_count": "count(*)",
            "unreadable": "count_if((predicted IN (0, 1)) IS NOT TRUE)",
            "unlabelled": "count_if(predicted IN (0, 1) AND (is_churn IN (0, 1)) IS NOT TRUE)",
            **metrics.build_confusion_count_exprs("is_churn", "predicted"),
        },
    )
    return _upsert_stream(
        feed,
        QUALITY_TABLE,
        counts_df.selectExpr("*", f"{metrics.ACCURACY} AS accuracy"),
    )


def _with_daily_state_partitions(feed: Feed) -> Feed:
    return replace(feed, state_partitions=_DAILY_STATE_PARTITIONS)


def _upsert_stream(feed: Feed, table: str, df: DataFrame) -> StreamingQuery:
    return feed.upsert(table, df, UPSERT_KEYS[table])
