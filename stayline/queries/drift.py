"""Queries that measure data drift between the historical baseline and the new period."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.features.new_period import DEFAULT_WINDOW
from stayline.features.wide import wide_features
from stayline.operators import drift
from stayline.operators.calendar import DateWindow
from stayline.plans import monitoring
from stayline.schemas import MODEL_FEATURES
from stayline.sources.store import Store
from stayline.sources.tables import read_history, read_new_period, read_table

# The drift job runs on Tuesdays; Monday is 0.
RUN_WEEKDAY = 1

_FIGURES = ("old_value", "new_value", "prcnt_difference")


def drift_by_column(
    spark: SparkSession,
    folder: str,
    window: DateWindow = DEFAULT_WINDOW,
    exclude: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Return the change in each raw measure's standard deviation and mean, and append it to the drift log."""
    baseline_metrics = monitoring.compute_source_metrics(
        _read_monitored_sources(spark, folder), list(drift.METRICS), exclude=exclude
    )
    new_metrics = monitoring.compute_source_metrics(
        _read_monitored_sources(spark, folder, "_new"),
        list(drift.METRICS),
        window,
        exclude,
    )
    changes_df = monitoring.record_changes(
        Store.scratch(spark, "drift", location),
        drift.compare(baseline_metrics, new_metrics),
    )
    return changes_df.select("source", "column_name", "metric", *_FIGURES)


def drift_weekly_history(
    spark: SparkSession,
    folder: str,
    window: DateWindow = DEFAULT_WINDOW,
    location: str | None = None,
) -> DataFrame:
    """Backfill each weekly run in the window and return the drift log.

    Baseline metrics are computed once for all runs. The last run is repeated to simulate a retry after
    a lost acknowledgement. The write is idempotent, so the retry leaves the log unchanged.
    """
    store = Store.scratch(spark, "drift", location)
    new_sources = _read_monitored_sources(spark, folder, "_new")
    baseline_metrics = store.write(
        "drift_baseline",
        monitoring.compute_source_metrics(
            _read_monitored_sources(spark, folder), ["std"]
        ),
    )
    days = (
        window.start + dt.timedelta(offset)
        for offset in range((window.end - window.start).days + 1)
    )
    run_dates = [day for day in days if day.weekday() == RUN_WEEKDAY]
    for run_date in [*run_dates, *run_dates[-1:]]:
        monitoring.record_weekly_drift(store, baseline_metrics, new_sources, run_date)
    return store.read(monitoring.LOG_TABLE).selectExpr(
        "date(run_time) AS run_date", "source", "column_name", *_FIGURES
    )


def drift_daily_decisions(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the action recommended by the drift thresholds for each day in the window."""
    return monitoring.compute_daily_decisions(
        _read_monitored_sources(spark, folder),
        _read_monitored_sources(spark, folder, "_new"),
        window,
    )


def drift_of_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model feature's standard deviation and mean between the baseline and the new period."""
    baseline_metrics, new_metrics = (
        drift.compute_column_metrics(
            wide_features(period), MODEL_FEATURES, list(drift.METRICS)
        )
        for period in (read_history(spark, folder), read_new_period(spark, folder))
    )
    return drift.compare(baseline_metrics, new_metrics).selectExpr(
        "column_name AS feature", "metric", *_FIGURES
    )


def _read_monitored_sources(
    spark: SparkSession, folder: str, ending: str = ""
) -> dict[str, DataFrame]:
    return {
        source: read_table(spark, folder, f"{source}{ending}")
        for source in monitoring.MONITORED_SOURCES.values()
    }
