"""Measure data drift against a baseline and recommend an action."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayline.functions.numeric import mean_ignoring_nulls, percent_change
from stayline.functions.sql import case_when, literal, quote
from stayline.operators.frames import aggregate, compute_column_statistics, unpivot
from stayline.operators.profiling import build_finite_value_exprs

METRICS = {"std": "stddev_samp({})", "mean": "avg({})"}

# Maximum drift, in percent, for each action. Anything else requires manual intervention.
ACTION_THRESHOLDS = {"none": 10, "retrain": 20, "retune": 30}


def compute_column_metrics(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value`` and ``value_count`` per group, column and metric, using only finite values."""
    unknown_metrics = [metric for metric in metrics if metric not in METRICS]
    if unknown_metrics:
        raise ValueError(
            f"unknown drift metrics {unknown_metrics}; use {' or '.join(METRICS)}"
        )
    statistics = {
        "value_count": "count({})",
        **{metric: METRICS[metric] for metric in metrics},
    }
    return unpivot(
        compute_column_statistics(
            df, build_finite_value_exprs(df, columns), statistics, by
        ),
        ({"metric": literal(metric), "value": metric} for metric in metrics),
        keep=[*by, "column_name", "value_count"],
    )


def compare(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Join the current metrics to the baseline and compute the percent change.

    The join keys are the columns that identify a baseline metric; ``current_df`` may have extra grouping columns.
    """
    baseline_df = baseline_df.drop("value_count").withColumnRenamed(
        "value", "old_value"
    )
    join_keys = [name for name in baseline_df.columns if name != "old_value"]
    return current_df.join(baseline_df, join_keys).selectExpr(
        *(quote(name) for name in current_df.columns if name != "value"),
        "old_value",
        "value AS new_value",
        f"{percent_change('value', 'old_value')} AS prcnt_difference",
    )


def average_changes_by_source(
    changes_df: DataFrame, sources: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each source's mean percent change per group; ``sources`` maps output columns to sources.

    A source's mean is null if any of its changes is null.
    """
    mean_exprs = {}
    for name, source in sources.items():
        source_filter = f"source = {literal(source)}"
        mean_exprs[name] = (
            f"IF(bool_or({source_filter} AND prcnt_difference IS NULL), NULL, avg(IF({source_filter}, prcnt_difference, NULL)))"
        )
    return aggregate(changes_df, by, mean_exprs)


def with_drift_action(means_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``drift``, the mean of the non-null values in ``columns``, and the recommended ``action``."""
    action_expr = case_when(
        {
            name: f"drift BETWEEN 0 AND {threshold}"
            for name, threshold in ACTION_THRESHOLDS.items()
        },
        "manual",
    )
    drift_df = means_df.selectExpr(
        "*", f"{mean_ignoring_nulls(*map(quote, columns))} AS drift"
    )
    return drift_df.selectExpr("*", f"{action_expr} AS action")
