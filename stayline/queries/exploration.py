"""Exploratory analysis and data profiling queries."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from stayline import schemas
from stayline.features.new_period import get_date_columns, parse_raw_dates
from stayline.functions.numeric import natural_log
from stayline.functions.sql import literal
from stayline.operators import profiling
from stayline.operators.calendar import with_calendar_labels
from stayline.operators.correlation import correlations
from stayline.operators.frames import (
    NUMERIC_TYPES,
    aggregate,
    get_columns_of_type,
    union_table_reports,
    unpivot,
)
from stayline.operators.interactions import compute_joint_histograms
from stayline.operators.quantiles import COARSE_TOLERANCE
from stayline.operators.sampling import sample_rows
from stayline.plans.profile_report import write_reports
from stayline.queries.deliveries import LARGE_TABLES
from stayline.queries.features import wide_features
from stayline.runtime import concurrent_map
from stayline.sources.store import Store
from stayline.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def table_overview(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return summary counts for each raw table, and log and store its column types and preview rows."""
    tables = read_tables(
        spark, folder, [*schemas.HISTORY_TABLES, *schemas.NEW_PERIOD_TABLES]
    )
    previews = dict(
        zip(tables, concurrent_map(spark, profiling.preview, tables.values()))
    )
    Store.scratch(spark, "overview", location).write_document("previews", previews)
    for name, preview in previews.items():
        log.info("%s: %s", name, preview)
    return union_table_reports(
        tables, lambda df: profiling.overview(df, schemas.MEMBER_KEY)
    )


def distinct_members_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct member counts in the listening and transaction logs, per month and overall."""
    tables = read_tables(
        spark,
        folder,
        ["user_logs", "transactions_logs", "user_logs_new", "transactions_logs_new"],
    )
    return union_table_reports(
        tables,
        lambda df: profiling.estimate_monthly_counts(
            df, schemas.MEMBER_KEY, get_date_columns(df)[0]
        ),
    )


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count members per city, gender and registration channel."""
    members = read_table(spark, folder, "members_profile")
    return profiling.compute_value_frequencies(
        members, ["city", "gender", "registered_via"]
    )


def registration_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations by year, by month of the year and by weekday."""
    date_col = "registration_init_time"
    members = read_table(spark, folder, "members_profile")
    registrations = with_calendar_labels(members, date_col).filter(
        f"{date_col} IS NOT NULL"
    )
    unit_exprs = (
        {"unit": literal(unit), "value": f"string({date_col}_{unit})"}
        for unit in ("year", "month", "day")
    )
    return aggregate(
        unpivot(registrations, unit_exprs),
        ["unit", "value"],
        {"member_count": "count(*)"},
    )


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw numeric column."""
    return union_table_reports(
        read_tables(spark, folder, LARGE_TABLES),
        lambda df: profiling.describe(
            df, get_columns_of_type(df, NUMERIC_TYPES, exclude=schemas.RAW_DATE_COLUMNS)
        ),
    )


def describe_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the listening measures before and after the log transform, using approximate quartiles."""
    logs = read_table(spark, folder, "user_logs")
    value_exprs = {}
    for name, expr in profiling.build_finite_value_exprs(
        logs, schemas.LISTENING_MEASURES
    ).items():
        value_exprs.update({f"{name} raw": expr, f"{name} log": natural_log(expr)})
    stats_df = profiling.describe_values(logs, value_exprs, COARSE_TOLERANCE).drop(
        "std"
    )
    name_exprs = (
        "split_part(column_name, ' ', 1) AS column_name",
        "split_part(column_name, ' ', 2) AS scale",
    )
    return stats_df.selectExpr(*name_exprs, *stats_df.columns[1:])


def missing_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and fraction of missing values in each column of the history tables."""
    return union_table_reports(
        read_tables(spark, folder, schemas.HISTORY_TABLES), profiling.missing_shares
    )


def profile_columns(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Profile each column of the uploaded summaries and save the result under a timestamped table name."""
    name = f"unseen_uploads_profile_{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}"
    return Store.scratch(spark, "profile", location).write(
        name, profiling.profile_columns(_read_uploaded_summaries(spark, folder))
    )


def profile_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of each listening measure."""
    return profiling.histograms(
        read_table(spark, folder, "user_logs"), schemas.LISTENING_MEASURES
    )


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values of each discrete log column, to reveal skew by account or date."""
    return profiling.top_values(
        read_table(spark, folder, "user_logs"),
        [schemas.MEMBER_KEY, "date", *schemas.PLAY_COUNTS],
    )


def profile_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 10x10 joint histogram for each pair of numeric columns in the uploaded summaries."""
    return compute_joint_histograms(_read_uploaded_summaries(spark, folder))


def profile_report(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write an HTML profile of each history table and of the merged table, and summarise their columns."""
    store = Store.scratch(spark, "profile")
    tables = {
        name: parse_raw_dates(df)
        for name, df in read_tables(spark, folder, schemas.HISTORY_TABLES).items()
    }
    tables["merged"] = store.write("merged", wide_features(spark, folder))
    return write_reports(tables, schemas.MEMBER_KEY, output_folder or store.location)


def sample_logs(
    spark: SparkSession, folder: str, fraction: float = 0.001, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample containing exactly the given fraction of log rows."""
    return sample_rows(read_table(spark, folder, "user_logs"), fraction, seed)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the absolute correlation of each pair of numeric columns in the uploaded summaries."""
    summaries = _read_uploaded_summaries(spark, folder)
    pairs = correlations(summaries, get_columns_of_type(summaries, NUMERIC_TYPES))
    return pairs.selectExpr(
        "column_a", "column_b", "pair_count", "abs(correlation) AS abs_corr"
    )


def _read_uploaded_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unseen_uploads").drop("row_id", "upload_id")
