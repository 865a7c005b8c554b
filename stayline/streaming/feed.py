"""Stream files from a landing directory into a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayline.schemas import Schema, to_ddl
from stayline.sources.store import Store

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Feed:
    """A Parquet landing directory used as a streaming source, and the store used as its sink.

    Without a trigger ``interval``, such as '1 hour', a query processes the available files and then stops.
    On restart it resumes from its checkpoint, which is kept in the store alongside the tables.
    ``state_partitions`` sets the number of aggregation state partitions and defaults to the session's
    shuffle partition count. Spark fixes that number when the query first starts.
    """

    landing: str
    store: Store
    interval: str | None = None
    files_per_batch: int = 1000
    state_partitions: int | None = None

    def read(self, schema: Schema) -> DataFrame:
        """Stream the landing files in a separate session, so the partition setting does not affect other jobs."""
        shared_conf = self.store.spark.conf
        stream_session = self.store.spark.newSession()
        for key, value in shared_conf.getAll.items():
            if shared_conf.isModifiable(key):
                stream_session.conf.set(key, value)
        if self.state_partitions:
            stream_session.conf.set(_SHUFFLE_PARTITIONS_SETTING, self.state_partitions)
        reader = stream_session.readStream.schema(to_ddl(schema))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.landing
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch's new or changed rows and a batch ID.

        On restart Spark may replay the last batch with the same ID; the store commits each ID only once.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.location}/_checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, epoch_id: write_batch(batch_df, f"{name}-{epoch_id}")
            )
            .start()
        )

    def upsert(
        self,
        table: str,
        stream_df: DataFrame,
        keys: list[str],
        on_commit: Callable[[str], object] | None = None,
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, writing only the groups that each micro-batch changed.

        ``on_commit`` is called with the batch ID after each batch is committed.
        """
        self.require_own(table, table)

        def write_batch(updates_df: DataFrame, batch_id: str) -> None:
            if not self.store.upsert(table, updates_df, keys, batch_id):
                # The rows are already stored, but Spark must still evaluate the batch to commit its state.
                updates_df.write.format("noop").mode("append").save()
            if on_commit:
                on_commit(batch_id)

        return self.start(table, stream_df, write_batch)

    def require_own(self, table: str, stream_name: str) -> None:
        """Raise ``ValueError`` if the table exists but was not created by the given stream."""
        if self.store.exists(table) and f"{stream_name}-0" not in self.store.batches(
            table
        ):
            raise ValueError(
                f"table {table!r} was not made by this stream, whose sums would replace its rows"
            )
