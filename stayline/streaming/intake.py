"""Stateless, append-only streams for CSV lines, new log rows and scored uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayline import schemas
from stayline.features.new_period import IngestionRules
from stayline.models.registry import ChurnModel
from stayline.plans.loading import append_accepted
from stayline.plans.scoring import UPLOAD_PREDICTIONS_TABLE, with_prediction
from stayline.sources.csv_lines import LOG_TABLE, validate_lines
from stayline.streaming.feed import Feed

QUARANTINE_TABLE = "quarantine"
TRANSACTIONS_TABLE = "transactions"
LISTENING_TABLE = "user_logs"


def ingest_csv_lines(feed: Feed) -> StreamingQuery:
    """Append valid listening records to the log table and quarantine invalid lines with their rejection reason."""

    def write_batch(lines_df: DataFrame, batch_id: str) -> None:
        validated_df = validate_lines(lines_df).persist()
        try:
            valid_df = validated_df.filter("reason IS NULL").select(
                "file_name", "line_no", *schemas.USER_LOGS
            )
            invalid_df = validated_df.filter("reason IS NOT NULL").select(
                *schemas.CSV_LINES, "reason"
            )
            feed.store.append(LOG_TABLE, valid_df, batch_id)
            feed.store.append(QUARANTINE_TABLE, invalid_df, batch_id)
        finally:
            validated_df.unpersist()

    return feed.start("csv_lines", feed.read(schemas.CSV_LINES), write_batch)


def append_transactions(feed: Feed, rules: IngestionRules) -> StreamingQuery:
    """Append accepted transactions to the history table without rewriting it."""
    return _append_stream(feed, TRANSACTIONS_TABLE, schemas.TRANSACTIONS, rules)


def append_listening(feed: Feed, rules: IngestionRules) -> StreamingQuery:
    """Append accepted listening rows to the history table without rewriting it."""
    return _append_stream(feed, LISTENING_TABLE, schemas.USER_LOGS, rules)


def score_uploads(feed: Feed, model: ChurnModel) -> StreamingQuery:
    """Append each incoming member summary, with its score and the model version, to the prediction table."""
    return feed.start(
        "uploads",
        with_prediction(model, feed.read(schemas.UPLOADS)),
        lambda scored_df, batch_id: feed.store.append(
            UPLOAD_PREDICTIONS_TABLE, scored_df, batch_id
        ),
    )


def _append_stream(
    feed: Feed, table: str, schema: schemas.Schema, rules: IngestionRules
) -> StreamingQuery:
    """Start a query that appends accepted rows to ``table``.

    The table may have been written by a batch job in any load mode; the weekly refresh then picks up the new rows.
    """
    return feed.start(
        f"new_{table}",
        feed.read(schema),
        lambda df, batch_id: append_accepted(feed.store, table, df, rules, batch_id),
    )
