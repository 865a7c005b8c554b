"""Queries that validate, load and filter incoming source data."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features.new_period import (
    DEFAULT_WINDOW,
    IngestionRules,
    get_date_columns,
    parse_raw_dates,
)
from stayline.operators.calendar import (
    DateWindow,
    check_dates,
    require_valid_dates,
    filter_by_date_window,
)
from stayline.operators.frames import union_table_reports
from stayline.operators.narrowing import plan_downcasts, narrow
from stayline.runtime import concurrent_map, materialize
from stayline.sources import csv_lines
from stayline.sources.csv_files import export_csv
from stayline.sources.store import Store
from stayline.sources.tables import read_table, read_tables, create_inline_table

LARGE_TABLES = ("members_profile", "transactions_logs", "user_logs")


def build_ingestion_rules(spark: SparkSession, folder: str, **rules) -> IngestionRules:
    """Build ingestion rules from the folder's profiles and labels. ``rules`` may set ``window`` and ``expiry_limit``."""
    return IngestionRules(
        read_table(spark, folder, "members_profile"),
        read_table(spark, folder, "churn_logs"),
        **rules,
    )


def export(table: DataFrame, name: str, output_folder: str | None = None) -> DataFrame:
    """Export a table as CSV to an existing folder, or to a new scratch folder on shared storage by default."""
    return export_csv(
        table,
        output_folder or Store.scratch(table.sparkSession, "export").location,
        name,
    )


def new_period_logs_export(
    spark: SparkSession, folder: str, output_folder: str | None = None, **rules
) -> DataFrame:
    """Return the new-period user logs that pass the ingestion rules and export them as CSV."""
    return _export_accepted(spark, folder, "user_logs_new", output_folder, rules)


def new_period_transactions_export(
    spark: SparkSession, folder: str, output_folder: str | None = None, **rules
) -> DataFrame:
    """Return the new-period transactions that pass the ingestion rules and export them as CSV."""
    return _export_accepted(
        spark, folder, "transactions_logs_new", output_folder, rules
    )


def new_period_window_logs(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the new-period user logs within the date window (inclusive), as used by the drift job."""
    return parse_raw_dates(
        filter_by_date_window(
            read_table(spark, folder, "user_logs_new"), "date", window
        )
    )


def new_period_filter_counts(spark: SparkSession, folder: str, **rules) -> DataFrame:
    """Count the new-period rows that are accepted and those rejected by each ingestion rule."""
    new_tables = read_tables(spark, folder, ["user_logs_new", "transactions_logs_new"])
    return union_table_reports(
        new_tables, build_ingestion_rules(spark, folder, **rules).outcomes
    )


def csv_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed user log records from all valid source CSV files."""
    return csv_lines.load_lines(
        read_table(spark, folder, "csv_lines"), Store.scratch(spark, "csv-load")
    )


def csv_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source CSV file's load status, including the reason for any failure."""
    return csv_lines.file_report(read_table(spark, folder, "csv_lines")).drop(
        "header_line"
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each source CSV file's column names and types to help detect schema drift."""
    return csv_lines.infer_schemas(read_table(spark, folder, "csv_lines"))


def date_validation(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Validate every raw date column. With ``strict``, raise an error listing any columns that fail."""
    tables = read_tables(
        spark,
        folder,
        [f"{name}{suffix}" for suffix in ("", "_new") for name in LARGE_TABLES],
    )
    report_df = union_table_reports(
        tables, lambda df: check_dates(df, get_date_columns(df))
    )
    if strict:
        report_df = materialize(report_df)
        require_valid_dates(report_df)
    return report_df


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the large raw tables downcast to their smallest numeric types and report the savings per column."""
    store = Store.scratch(spark, "narrowed")

    def downcast_and_write(name: str) -> list[tuple]:
        df = read_table(spark, folder, name)
        downcasts = plan_downcasts(df, floats=True)
        store.write(name, narrow(df, downcasts))
        return [(name, *downcast) for downcast in downcasts]

    string_fields = dict.fromkeys(
        ("table_name", "column_name", "stored_type"), "string"
    )
    numeric_fields = dict.fromkeys(
        ("min_value", "max_value", "bytes_before", "bytes_after"), "bigint"
    )
    reports = concurrent_map(spark, downcast_and_write, LARGE_TABLES)
    return create_inline_table(
        spark,
        (row for report in reports for row in report),
        string_fields | numeric_fields,
    )


def _export_accepted(
    spark: SparkSession, folder: str, table: str, output_folder: str | None, rules: dict
) -> DataFrame:
    accepted_df = build_ingestion_rules(spark, folder, **rules).accepted(
        read_table(spark, folder, table)
    )
    return export(accepted_df, table, output_folder)
