"""Incrementally maintained token totals by source, language and tokenizer version."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.tables import broadcast_if_small, map_text_batches, save
from stayline.llm.tokenizer import Tokenizer
from stayline.operators.frames import union_all
from stayline.sources.store import Store
from stayline.sources.tables import create_inline_table

GROUP = ("source", "lang", "tokenizer_version")

_JOURNAL = "token_journal"
_TOTALS = "token_totals"
_ENTRY_SCHEMA = {
    "doc_id": "bigint",
    **dict.fromkeys(GROUP, "string"),
    "n_documents": "bigint",
    "n_tokens": "bigint",
}


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``tokenizer_version`` per row, including duplicates.

    Text is never truncated. Null or empty text has 0 tokens.
    """

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, offsets in tokenizer.encode(batches):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "string(lang) AS lang",
        "text",
    )
    counts = map_text_batches(
        texts,
        add_token_counts,
        "doc_id bigint, source string, lang string, n_tokens bigint",
    )
    return counts.withColumn("tokenizer_version", F.lit(tokenizer.version))


class TokenLedger:
    """A journal of signed per-document deltas and their aggregated totals, stored under ``location``.

    A batch is committed by a single append to the journal. Its deltas are then applied to the stored totals,
    which catch up on the next commit if the job fails between the two writes. Previously counted text is
    never reread. Concurrent commits are not supported.

    A commit only scans existing entries within its own id range, so a batch of new, higher ids skips them
    all. After ``batches_per_fold`` batches, the journal is compacted to its active entries, sorted by id,
    so its size depends on the corpus rather than on the change history.
    """

    def __init__(self, spark: SparkSession, location: str, batches_per_fold: int = 24):
        self._store = Store(spark, location)
        self._batches_per_fold = batches_per_fold
        self._nothing = create_inline_table(spark, [], _ENTRY_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes idempotently. If ``batch_id`` is already committed, skip it and return False.

        ``counts`` has the schema returned by ``count_tokens`` and is upserted by document and tokenizer
        version. An update retracts the previous entry, even if the source or language changed.
        ``deletes`` lists the ``doc_id`` values to retract across all versions.

        Deleting an unknown document is a no-op, and a document in both ``deletes`` and ``counts`` keeps its
        new count. Rows with the same id in one batch are all counted, and are later retracted together.
        Rows with a null id are counted but cannot be retracted. A null source or language forms its own
        group, and a null ``n_tokens`` is treated as 0.
        """
        is_new = batch_id not in self.batches()
        if is_new:
            self._store.append(_JOURNAL, self._entries(counts, deletes), batch_id)
        for pending_id in self._not_in_totals():
            self._store.write(_TOTALS, self._advanced([pending_id]), pending_id)
        if len(self._store.current_parts(_JOURNAL)) > self._batches_per_fold:
            self._store.write(_JOURNAL, self.documents().orderBy("doc_id", *GROUP))
        return is_new

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return self._store.batches(_JOURNAL)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by source, language and tokenizer version, omitting empty groups."""
        return self._advanced(self._not_in_totals())

    def documents(self) -> DataFrame:
        """Return the current contribution of each ``doc_id`` to the totals, omitting deleted documents."""
        journal = (
            self._store.read(_JOURNAL)
            if self._store.exists(_JOURNAL)
            else self._nothing
        )
        return _sum_entries(journal, ("doc_id", *GROUP))

    def changes(self, batch_id: str) -> DataFrame:
        """Return the signed deltas that one batch applied to the totals."""
        return _sum_entries(self._store.read_batches(_JOURNAL, [batch_id]), GROUP)

    def _entries(
        self, counts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        changes = [self._nothing.withColumn("deleted", F.lit(False))]
        if counts is not None:
            value_exprs = (
                "1 AS n_documents",
                "bigint(nvl(n_tokens, 0)) AS n_tokens",
                "FALSE AS deleted",
            )
            group_exprs = (f"string({name}) AS {name}" for name in GROUP)
            changes.append(
                counts.selectExpr(
                    "bigint(doc_id) AS doc_id", *group_exprs, *value_exprs
                )
            )
        if deletes is not None:
            changes.append(
                deletes.selectExpr("bigint(doc_id) AS doc_id", "TRUE AS deleted")
            )
        changes = save(union_all(changes), "token-changes")
        upserts = changes.filter("NOT deleted").drop("deleted")
        if not self._store.exists(_JOURNAL):
            return upserts

        changed_keys = changes.selectExpr(
            "doc_id AS touched_id", "tokenizer_version AS touched_version", "deleted"
        )
        is_changed = F.expr(
            "doc_id = touched_id AND (deleted OR tokenizer_version <=> touched_version)"
        )
        min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
        in_range = self._store.read(_JOURNAL).filter(
            F.col("doc_id").between(min_id, max_id)
        )
        to_retract = _sum_entries(
            in_range.join(broadcast_if_small(changed_keys), is_changed, "left_semi"),
            ("doc_id", *GROUP),
        )
        return upserts.unionByName(
            to_retract.withColumns(
                {name: -F.col(name) for name in ("n_documents", "n_tokens")}
            )
        )

    def _not_in_totals(self) -> list[str]:
        applied_ids = set(self._store.batches(_TOTALS))
        return [batch_id for batch_id in self.batches() if batch_id not in applied_ids]

    def _advanced(self, batch_ids: list[str]) -> DataFrame:
        totals = (
            self._store.read(_TOTALS)
            if self._store.exists(_TOTALS)
            else self._nothing.drop("doc_id")
        )
        return (
            _sum_entries(
                union_all([totals, self._store.read_batches(_JOURNAL, batch_ids)]),
                GROUP,
            )
            if batch_ids
            else totals
        )


def _sum_entries(entries: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    sums = entries.groupBy(*group_cols).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter("n_documents != 0 OR n_tokens != 0")
