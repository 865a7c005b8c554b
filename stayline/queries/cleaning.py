"""Queries that clean, join and look up raw records."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline import schemas
from stayline.features.members import DEFAULT_GENDER
from stayline.features.new_period import parse_raw_dates
from stayline.functions.dates import SECONDS_PER_UNIT
from stayline.functions.sql import map_lookup
from stayline.operators import calendar, cleaning, outliers
from stayline.operators.frames import with_columns
from stayline.operators.grouping import summarize, summarize_all
from stayline.operators.joins import salted_join, merge
from stayline.operators.quantiles import COARSE_TOLERANCE
from stayline.sources.store import Store
from stayline.sources.tables import read_table, read_tables, create_inline_table

LISTENING_STATISTICS = {
    "date": ("count", "nunique", "min", "max"),
    "num_25": ("sum",),
    "num_100": ("sum", "std"),
    "num_unq": ("mean", "max"),
    "total_secs": ("sum", "min", "std"),
}


def text_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract day, month, year and weekday from the uploads' mixed-format date strings."""
    dates_df = read_table(spark, folder, "unseen_uploads").select(
        "row_id", *schemas.SUMMARY_DATE_COLUMNS
    )
    return calendar.with_calendar_parts(dates_df, schemas.SUMMARY_DATE_COLUMNS)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing profile values: the mean for age, the mode for categorical codes and 'others' for gender."""
    members_df = read_table(spark, folder, "members_profile")
    return cleaning.fill_missing(
        members_df,
        ["bd"],
        schemas.SUMMARY_CATEGORICAL_COLUMNS,
        {"gender": DEFAULT_GENDER},
    )


def log_skew_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Log-transform the listening measures in the user logs."""
    return cleaning.log_scale(
        read_table(spark, folder, "user_logs"), schemas.LISTENING_MEASURES
    )


def column_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each arithmetic operator to amount paid and list price, and compute membership duration in four units."""
    operations = {"added": "+", "subtracted": "-", "multiplied": "*", "divided": "/"}
    duration_columns = {f"span_{unit}": unit for unit in SECONDS_PER_UNIT}
    operands = ("actual_amount_paid", "plan_list_price")
    arithmetic_df = cleaning.with_arithmetic(
        read_table(spark, folder, "transactions_logs"), *operands, operations
    )
    durations_df = calendar.with_durations(
        arithmetic_df, "transaction_date", "membership_expire_date", duration_columns
    )
    return durations_df.select(
        schemas.MEMBER_KEY, *operands, *operations, *duration_columns
    )


def price_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's daily price, exact and truncated to an integer. Paid zero-day plans yield 0."""
    operands = ("actual_amount_paid", "payment_plan_days")
    transactions_df = read_table(spark, folder, "transactions_logs").select(
        schemas.MEMBER_KEY, *operands
    )
    raw_prices_df = cleaning.with_arithmetic(
        transactions_df, *operands, {"per_day": "/"}
    )
    prices_df = cleaning.replace_values(
        raw_prices_df, "per_day", [math.inf, -math.inf], 0.0
    )
    return cleaning.cast_columns(
        prices_df.selectExpr("*", "per_day AS whole_units"), {"whole_units": "int"}
    )


def iqr_outlier_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove outliers from the user logs by applying the IQR rule to each listening measure in sequence."""
    filtered_df, _ = outliers.remove_outliers(
        read_table(spark, folder, "user_logs"), schemas.LISTENING_MEASURES
    )
    return filtered_df


def iqr_fences_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Report each listening measure's approximate IQR fences, with row counts before and after each step."""
    logs_df = read_table(spark, folder, "user_logs")
    filtered_df, steps = outliers.remove_outliers(
        logs_df, schemas.LISTENING_MEASURES, COARSE_TOLERANCE
    )
    stored_df = Store.scratch(spark, "outliers").write("user_logs", filtered_df)
    remaining_counts = [*(step.rows_before for step in steps[1:]), stored_df.count()]
    rows = (
        (step_number, step.column, step.rows_before, *step.fence, rows_after)
        for step_number, (step, rows_after) in enumerate(
            zip(steps, remaining_counts), start=1
        )
    )
    fence_schema = dict.fromkeys(outliers.Fence._fields, "double")
    schema = {
        "step": "int",
        "column_name": "string",
        "rows_before": "bigint",
        **fence_schema,
        "rows_after": "bigint",
    }
    return create_inline_table(spark, rows, schema)


def merge_logs_with_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the user logs to member profiles and labels.

    The two per-member tables are joined first so that the logs are only joined once.
    """
    logs_df, members_df, labels_df = read_tables(
        spark, folder, ["user_logs", "members_profile", "churn_logs"]
    ).values()
    return salted_join(
        logs_df,
        members_df.join(labels_df, schemas.MEMBER_KEY, "outer"),
        schemas.MEMBER_KEY,
    )


def merge_profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the old and new profile snapshots. ``found_in`` indicates which contain each member."""
    old_df, new_df = read_tables(
        spark, folder, ["members_profile", "members_profile_new"]
    ).values()
    merged_df = merge(old_df, new_df, schemas.MEMBER_KEY, "outer", indicator="found_in")
    return with_columns(
        merged_df,
        {"found_in": map_lookup("found_in", {"left": "old", "right": "new"}, "both")},
    )


def member_listening_stats(
    spark: SparkSession,
    folder: str,
    statistics: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compute the requested statistics per member from the raw user logs."""
    logs_df = calendar.parse_dates(read_table(spark, folder, "user_logs"), ["date"])
    return summarize(logs_df, schemas.MEMBER_KEY, statistics or LISTENING_STATISTICS)


def member_payment_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-member mean of every transaction column, including both date columns."""
    return summarize_all(
        parse_raw_dates(read_table(spark, folder, "transactions_logs")),
        schemas.MEMBER_KEY,
    )


def member_lookup(
    spark: SparkSession, folder: str, member: str | None = None
) -> DataFrame:
    """Return one member's transactions, defaulting to the member with the most transactions."""
    transactions_df = read_table(spark, folder, "transactions_logs")
    if member is None:
        member = next(
            (
                row.value
                for row in cleaning.compute_mode(
                    transactions_df, schemas.MEMBER_KEY
                ).collect()
            ),
            None,
        )
    return cleaning.filter_by_key(transactions_df, schemas.MEMBER_KEY, member)
