"""Load CSV sources into the feature store's four raw tables, partitioning the log tables by month."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayline.features.new_period import IngestionRules, get_date_columns
from stayline.operators.calendar import (
    DateWindow,
    check_dates,
    date_column_expr,
    parse_dates,
    require_valid_dates,
    filter_by_date_window,
)
from stayline.operators.frames import get_columns_of_type, union_table_reports
from stayline.operators.narrowing import narrow, downcast_like
from stayline.operators.profiling import compute_monthly_counts
from stayline.plans.control import FLAGS, FLAGS_TABLE, Warehouse
from stayline.plans.settings import Settings, Sources
from stayline.runtime import concurrent_map
from stayline.schemas import MEMBER_KEY
from stayline.sources.csv_files import SourceError, naming_unreadable_files
from stayline.sources.store import Store

log = logging.getLogger(__name__)

# Maps each raw table to the source it is loaded from.
SOURCE_BY_TABLE = {
    "members": "members_profile",
    "transactions": "transactions_logs",
    "user_logs": "user_logs",
    "train": "churn_logs",
}
_MEMBER_TABLES = ("members", "train")
_LOG_TABLES = ("transactions", "user_logs")


def run_load(
    spark: SparkSession,
    sources: Sources,
    location: str,
    settings: Settings = Settings(),
) -> Warehouse:
    """Run only the load stage, downcasting columns to compact types.

    Respects the stored process flags; a new store starts with all flags enabled.
    """
    warehouse = Warehouse(spark, location, rebuild=settings.rebuild)
    if not warehouse.control.exists(FLAGS_TABLE):
        warehouse.set_flags(FLAGS)
    load_sources(warehouse, sources, replace(settings, narrow=True))
    return warehouse


def load_sources(warehouse: Warehouse, sources: Sources, settings: Settings) -> None:
    """Load the readable sources, then raise ``SourceError`` for any that failed."""
    spark, store = warehouse.spark, warehouse.features

    def read_source(table: str) -> DataFrame:
        history_source = SOURCE_BY_TABLE[table]
        new_source = f"{SOURCE_BY_TABLE[table]}_new"
        should_append = settings.mode == "append" and table in _LOG_TABLES
        should_downcast = settings.narrow and table != "train"
        source_df = sources.read(
            spark, new_source if settings.mode == "new" else history_source
        )
        if should_downcast or (should_append and settings.strict_dates):
            source_df = stage_as_parquet(source_df)
        if should_append:
            incoming_df = stage_as_parquet(sources.read(spark, new_source))
            if settings.strict_dates:
                # Append mode stores parsed dates, so the feature stages cannot detect invalid ones later.
                require_valid_dates(
                    union_table_reports(
                        {history_source: source_df, new_source: incoming_df},
                        lambda df: check_dates(df, get_date_columns(df)),
                    )
                )
            source_df = load_ingestion_rules(store, settings).appended(
                source_df, incoming_df
            )
        return narrow(source_df) if should_downcast else source_df

    def write_table(table: str) -> None:
        source_df = read_source(table)
        store.write(
            table,
            source_df,
            partition=_month(source_df) if table in _LOG_TABLES else None,
        )

    def try_load_table(table: str) -> str | None:
        try:
            with naming_unreadable_files():
                warehouse.stage("load_data", table, lambda: write_table(table))
        except SourceError as error:
            log.error("%s was not loaded; its source is %s", table, error)
            return str(error)
        return None

    # New log rows are validated against the stored profiles and labels, so load those first.
    for tables in (
        (_MEMBER_TABLES, _LOG_TABLES)
        if settings.mode == "append"
        else (SOURCE_BY_TABLE,)
    ):
        errors = list(filter(None, concurrent_map(spark, try_load_table, tables)))
        if errors:
            raise SourceError("; ".join(errors))


def stage_as_parquet(csv_df: DataFrame) -> DataFrame:
    """Stage CSV rows as Parquet in the shared scratch directory for repeated reads."""
    return Store.scratch(csv_df.sparkSession, "parsed").write("rows", csv_df)


def load_ingestion_rules(
    store: Store, settings: Settings = Settings()
) -> IngestionRules:
    """Build the ingestion rules for new rows from the stored profiles and labels."""
    return IngestionRules(
        store.read("members"),
        store.read("train"),
        settings.window,
        settings.expiry_limit,
    )


def append_accepted(
    store: Store, table: str, df: DataFrame, rules: IngestionRules, batch_id: str
) -> bool:
    """Append accepted rows to a raw log table, matching its date and integer types. Idempotent per batch."""
    target_df = store.read(table)
    accepted_df = rules.admitted(df)
    aligned_df = downcast_like(
        parse_dates(accepted_df, get_columns_of_type(target_df, ["date"])), target_df
    )
    return store.append(table, aligned_df, batch_id, _month(aligned_df))


def read_window(store: Store, table: str, window: DateWindow) -> DataFrame:
    """Read a raw log table within an inclusive date window, scanning only the matching month partitions."""
    df = store.read_partitions(
        table,
        lambda month: f"{window.start:%Y-%m}" <= month[:7] <= f"{window.end:%Y-%m}",
    )
    return filter_by_date_window(df, get_date_columns(df)[0], window)


def build_load_summary(store: Store) -> DataFrame:
    """Count rows and members per raw table and month to reconcile a load with its sources."""
    tables = {name: store.read(name) for name in SOURCE_BY_TABLE}
    return union_table_reports(
        tables,
        lambda df: compute_monthly_counts(
            df, MEMBER_KEY, next(iter(get_date_columns(df)), None)
        ),
    )


def _month(df: DataFrame) -> str:
    """Return SQL for the first day of each row's month. The writer sorts by it, and dates sort faster than strings."""
    return f"trunc({date_column_expr(df, get_date_columns(df)[0])}, 'month')"
