"""Weekly incremental refresh that appends a batch to the data job's store and updates downstream tables.

Each step writes under a batch ID derived from its inputs and is skipped if that ID already exists. Reruns
are therefore idempotent: an interrupted run resumes, and repeating a completed run is a no-op.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stayline.features.incremental import FeatureTable
from stayline.functions.sql import literal
from stayline.operators.frames import aggregate
from stayline.plans import feature_tables as tables
from stayline.plans.control import Warehouse
from stayline.plans.loading import (
    SOURCE_BY_TABLE,
    append_accepted,
    stage_as_parquet,
    load_ingestion_rules,
)
from stayline.plans.settings import Settings, Sources
from stayline.runtime import concurrent_map
from stayline.schemas import LABEL, MEMBER_KEY
from stayline.sources.csv_files import naming_unreadable_files
from stayline.sources.store import Store

_LOG_STAGES = (tables.TRANSACTION_STAGE, tables.LISTENING_STAGE)


def run_refresh(
    spark: SparkSession,
    sources: Sources,
    location: str,
    settings: Settings = Settings(),
    run_date: dt.date | None = None,
) -> Warehouse:
    """Append the new period's accepted logs and transactions, then refresh the features and matrix.

    Batches are identified by content, not file path. Without ``sources.new_period``, the run only processes
    rows appended by a stream. The first run scans the stored logs once; later runs read only new rows.
    """
    warehouse = Warehouse(spark, location)
    store, run_date = warehouse.features, run_date or dt.datetime.now(dt.UTC).date()

    def refresh_stage(stage: tables.FeatureStage) -> str:
        if sources.new_period:
            with naming_unreadable_files():
                incoming_df = stage_as_parquet(
                    sources.read(spark, f"{SOURCE_BY_TABLE[stage.source]}_new")
                )
            _append_batch(store, stage.source, incoming_df, settings, run_date)
        return _merge_pending_writes(warehouse, stage)

    with warehouse.reporting("refresh job"):
        batch_id = "-".join(concurrent_map(spark, refresh_stage, _LOG_STAGES))
        downstream_builders = {
            tables.MERGED_TABLE: lambda: tables.merge_stored_features(
                store, store.read("train")
            ),
            tables.LABELS_TABLE: lambda: store.read(tables.MERGED_TABLE).select(
                MEMBER_KEY, LABEL
            ),
            tables.MATRIX_TABLE: lambda: tables.prepare_matrix(
                store, store.read(tables.MERGED_TABLE), settings.recipe
            ),
        }
        for table, build in downstream_builders.items():
            is_current = batch_id in store.batches(table)
            warehouse.actions[table] = "kept" if is_current else "built"
            if not is_current:
                store.write(table, build(), batch_id)
    return warehouse


def read_refreshed_matrix(store: Store) -> DataFrame:
    """Read the labelled matrix with each member's ``appended_rows`` count and latest append date (``last_refresh``)."""
    transactions_df, listening_df = (
        store.read(_get_appended_table_name(stage.source)) for stage in _LOG_STAGES
    )
    agg_exprs = {"appended_rows": "sum(row_count)", "last_refresh": "max(run_date)"}
    append_stats_df = aggregate(
        transactions_df.unionByName(listening_df), [MEMBER_KEY], agg_exprs
    )
    return (
        tables.read_labelled_matrix(store)
        .join(append_stats_df, MEMBER_KEY, "left")
        .fillna(0, "appended_rows")
    )


def _get_appended_table_name(source: str) -> str:
    return f"{source}_appended"


def _append_batch(
    store: Store,
    source: str,
    incoming_df: DataFrame,
    settings: Settings,
    run_date: dt.date,
) -> None:
    """Append a batch at most once per full load of the raw table, and record the appended row count per member."""
    [(row_count, checksum)] = incoming_df.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(28)))"
    ).collect()
    batch_id = (
        f"load{store.current_parts(source)[0].number}_{row_count}_{checksum or 0}"
    )
    append_accepted(
        store, source, incoming_df, load_ingestion_rules(store, settings), batch_id
    )
    agg_exprs = {"row_count": "count(*)", "run_date": literal(run_date)}
    store.append(
        _get_appended_table_name(source),
        aggregate(store.read_batches(source, [batch_id]), [MEMBER_KEY], agg_exprs),
        batch_id,
    )


def _merge_pending_writes(warehouse: Warehouse, stage: tables.FeatureStage) -> str:
    """Merge unprocessed raw table writes into the feature table and return the latest high-water mark."""
    store = warehouse.features
    parts = store.current_parts(stage.source)
    watermarks = [f"through{part.number}" for part in parts]
    current_watermark = store.current_parts(stage.table)[-1].batch
    pending_parts = (
        parts[watermarks.index(current_watermark) + 1 :]
        if current_watermark in watermarks
        else parts
    )
    warehouse.actions[stage.table] = "built" if pending_parts else "kept"
    if pending_parts:
        feature_table = FeatureTable(store, stage.table, stage.summary)
        feature_table.apply(
            watermarks[-1],
            store.read_parts(pending_parts),
            afresh=current_watermark not in watermarks,
        )
    return watermarks[-1]
