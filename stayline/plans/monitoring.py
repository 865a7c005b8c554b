"""Weekly drift job that compares new raw data with the historical baseline and reruns only the required stages."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.features.new_period import get_date_columns
from stayline.functions.sql import literal
from stayline.models.preparation import CALENDAR_SPEC
from stayline.operators import drift
from stayline.operators.calendar import (
    DateWindow,
    date_column_expr,
    filter_by_date_window,
)
from stayline.operators.frames import NUMERIC_TYPES, get_columns_of_type, union_all
from stayline.plans.control import DATA_FLAGS, FLAGS, Warehouse
from stayline.plans.data_job import build_matrix, build_merged_table
from stayline.plans.settings import Settings, Sources
from stayline.plans.training import train_if_flagged, tune_if_flagged
from stayline.runtime import concurrent_map
from stayline.schemas import RAW_DATE_COLUMNS
from stayline.sources.csv_files import naming_unreadable_files
from stayline.sources.store import Store

LOG_TABLE = "drift_log"
LATEST_TABLE = "drift"

# Monitored sources, keyed by the output column for their mean change.
MONITORED_SOURCES = {
    "drift_userlog": "user_logs",
    "drift_transaction": "transactions_logs",
}

# Maps each action to (flags to enable, notification severity, notification message).
DRIFT_RESPONSES = {
    "none": ((), "low", "the model stays as it is"),
    "retrain": (
        (*DATA_FLAGS, "model_training_plain"),
        "moderate",
        "the model was retrained",
    ),
    "retune": (
        (*DATA_FLAGS, "model_training_tuned"),
        "high",
        "the model was tuned anew",
    ),
    "manual": ((), "critical", "features and model need manual work"),
}


def compute_source_metrics(
    tables: Mapping[str, DataFrame],
    metrics: Sequence[str],
    window: DateWindow | None = None,
    exclude: Sequence[str] = (),
    daily: bool = False,
) -> DataFrame:
    """Compute metrics for every numeric, non-date column, by ``source``.

    ``window`` filters rows to an inclusive date range; ``daily`` also groups by a ``day`` column.
    """
    metric_dfs = []
    for source, df in tables.items():
        columns = get_columns_of_type(
            df, NUMERIC_TYPES, exclude=[*RAW_DATE_COLUMNS, *exclude]
        )
        if window:
            df = filter_by_date_window(df, get_date_columns(df)[0], window)
        if daily:
            df = df.selectExpr(
                "*", f"{date_column_expr(df, get_date_columns(df)[0])} AS day"
            )
        source_metrics_df = drift.compute_column_metrics(
            df, columns, metrics, ["day"] if daily else []
        )
        metric_dfs.append(
            source_metrics_df.selectExpr(f"{literal(source)} AS source", "*")
        )
    return union_all(metric_dfs)


def record_changes(
    store: Store, changes_df: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Append a run's per-column changes to the drift log and return the logged rows.

    The batch ID is derived from ``run_time``, so retries with the same timestamp are idempotent.
    """
    run_time = run_time or dt.datetime.now(dt.UTC)
    batch_id = f"{run_time:%Y%m%dT%H%M%S%f}"
    store.append(
        LOG_TABLE,
        changes_df.selectExpr("*", f"{literal(run_time)} AS run_time"),
        batch_id,
    )
    return store.read_batches(LOG_TABLE, [batch_id])


def record_decision(store: Store, changes_df: DataFrame) -> DataFrame:
    """Overwrite the single-row drift table with the decision for one metric's changes."""
    return store.write(
        LATEST_TABLE,
        drift.with_drift_action(
            drift.average_changes_by_source(changes_df, MONITORED_SOURCES),
            list(MONITORED_SOURCES),
        ),
    )


def record_weekly_drift(
    store: Store,
    history: DataFrame,
    new_tables: Mapping[str, DataFrame],
    run_date: dt.date,
) -> None:
    """Log standard deviation drift for the seven days before ``run_date``, relative to the ``history`` metrics."""
    week = DateWindow(run_date - dt.timedelta(days=7), run_date - dt.timedelta(days=1))
    changes_df = drift.compare(
        history, compute_source_metrics(new_tables, ["std"], week)
    )
    record_decision(
        store,
        record_changes(store, changes_df, dt.datetime.combine(run_date, dt.time())),
    )


def compute_daily_decisions(
    baseline_tables: Mapping[str, DataFrame],
    new_tables: Mapping[str, DataFrame],
    window: DateWindow,
    metric: str = "std",
) -> DataFrame:
    """Compute a separate drift decision for each day in the window, including days without data."""
    changes_df = drift.compare(
        compute_source_metrics(baseline_tables, [metric]),
        compute_source_metrics(new_tables, [metric], window, daily=True),
    )
    days_df = changes_df.sparkSession.sql(
        f"SELECT explode(sequence({literal(window.start)}, {literal(window.end)})) AS day"
    )
    return drift.with_drift_action(
        days_df.join(
            drift.average_changes_by_source(changes_df, MONITORED_SOURCES, ["day"]),
            "day",
            "left",
        ),
        list(MONITORED_SOURCES),
    )


def run_drift_job(
    spark: SparkSession,
    sources: Sources,
    location: str,
    metric: str = "std",
    settings: Settings = Settings(recipe=CALENDAR_SPEC),
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Measure drift in ``settings.window``, set the process flags accordingly, and run the enabled stages.

    Baseline metrics are recomputed only when the historical files change. Returns one row with the drift,
    the action and the nine flags.
    """

    def compute_metrics(suffix: str, window: DateWindow | None) -> DataFrame:
        tables = concurrent_map(
            spark,
            lambda source: sources.read(spark, f"{source}{suffix}"),
            MONITORED_SOURCES.values(),
        )
        return compute_source_metrics(
            dict(zip(MONITORED_SOURCES.values(), tables)), [metric], window
        )

    warehouse = Warehouse(spark, location, rebuild=settings.rebuild)
    with warehouse.reporting("drift job"):
        warehouse.set_flags(())
        baseline_table = (
            f"history_{metric}_{sources.fingerprint(spark, MONITORED_SOURCES.values())}"
        )
        with naming_unreadable_files():
            if not warehouse.control.exists(baseline_table):
                warehouse.control.write(baseline_table, compute_metrics("", None))
            changes_df = drift.compare(
                warehouse.control.read(baseline_table),
                compute_metrics("_new", settings.window),
            )
            decision_df = record_decision(
                warehouse.control,
                record_changes(warehouse.control, changes_df, run_time),
            )

        [decision] = decision_df.collect()
        enabled_flags, severity, action_message = DRIFT_RESPONSES[decision.action]
        warehouse.set_flags(enabled_flags)
        build_merged_table(warehouse, sources, settings)
        build_matrix(warehouse, settings)
        train_if_flagged(warehouse, settings)
        tune_if_flagged(warehouse, settings)
        drift_message = (
            "could not be measured"
            if decision.drift is None
            else f"is {decision.drift:.1f} percent"
        )
        warehouse.notify(
            "drift job", f"the drift {drift_message}; {action_message}", severity
        )
    return decision_df.selectExpr(
        "*", *(f"{int(flag in enabled_flags)} AS {flag}" for flag in FLAGS)
    )


def read_monitoring_state(warehouse: Warehouse) -> DataFrame:
    """Return one row with the latest drift and action, the process flags and the registered model count."""
    flag_exprs = (f"{int(warehouse.is_raised(flag))} AS {flag}" for flag in FLAGS)
    model_count_expr = f"{len(warehouse.models.versions())} AS model_count"
    return warehouse.control.read(LATEST_TABLE).selectExpr(
        "*", *flag_exprs, model_count_expr
    )
