"""Queries that build per-member features and training tables."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features import segments, wide
from stayline.features.incremental import FeatureTable
from stayline.features.new_period import DEFAULT_WINDOW
from stayline.features.renewals import compute_membership_outcomes
from stayline.features.transactions import transaction_rows
from stayline.operators.frames import union_all
from stayline.plans import feature_tables
from stayline.plans.loading import SOURCE_BY_TABLE
from stayline.queries.deliveries import export, build_ingestion_rules
from stayline.runtime import concurrent_map
from stayline.sources.store import Store
from stayline.sources.tables import read_history, read_table, read_tables


def member_features(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Clean profiles: encode gender, impute invalid ages, cast codes to strings and parse the registration date."""
    return _run_stage(spark, folder, location, feature_tables.MEMBER_STAGE)


def transaction_row_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add the discount, price per day and membership duration to each transaction."""
    return transaction_rows(read_table(spark, folder, "transactions_logs"))


def transaction_features(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Aggregate each member's payments, plans, discounts and cancellations into 20 features."""
    return _run_stage(spark, folder, location, feature_tables.TRANSACTION_STAGE)


def user_log_features(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Aggregate listening logs per member: log-scale means of the seven measures, login frequency and last login."""
    return _run_stage(spark, folder, location, feature_tables.LISTENING_STAGE)


def wide_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the engineered training table as a lazily evaluated DataFrame."""
    return wide.wide_features(read_history(spark, folder))


def wide_features_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build the engineered training table and export it as CSV to an existing folder."""
    return export(wide_features(spark, folder), "engineered_table", output_folder)


def baseline_wide_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build the baseline training table of simple means and export it as CSV to an existing folder."""
    return export(
        wide.build_baseline_features(read_history(spark, folder)),
        "baseline_table",
        output_folder,
    )


def wide_features_with_new_period(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the merged feature table from historical data and the accepted new-period rows."""
    ingestion_rules = build_ingestion_rules(spark, folder)
    store = Store.scratch(spark, "features", location)

    def write_stage_features(stage: feature_tables.FeatureStage) -> None:
        source_df = read_table(spark, folder, SOURCE_BY_TABLE[stage.source])
        if stage is not feature_tables.MEMBER_STAGE:
            source_df = ingestion_rules.appended(
                source_df,
                read_table(spark, folder, f"{SOURCE_BY_TABLE[stage.source]}_new"),
            )
        store.write(stage.table, stage.derive(source_df))

    concurrent_map(spark, write_stage_features, feature_tables.FEATURE_STAGES)
    return store.write(
        feature_tables.MERGED_TABLE,
        feature_tables.merge_stored_features(store, ingestion_rules.labels),
    )


def user_log_features_upsert(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the new period into the stored listening features and return them with each member's change type."""
    return _upsert(spark, folder, location, feature_tables.LISTENING_STAGE)


def transaction_features_upsert(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the new period into the stored transaction features and return them with each member's change type."""
    return _upsert(spark, folder, location, feature_tables.TRANSACTION_STAGE)


def churn_from_renewals(spark: SparkSession, folder: str) -> DataFrame:
    """Derive churn labels from whether each membership was renewed within 30 days of expiry."""
    transactions = union_all(
        read_tables(
            spark, folder, ["transactions_logs", "transactions_logs_new"]
        ).values()
    )
    return compute_membership_outcomes(transactions, last_observed=DEFAULT_WINDOW.end)


def merge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count members, churners and log rows by presence in each source, to show what the four-way join drops."""
    return wide.merge_coverage(read_history(spark, folder))


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the churn rate by profile, payment behaviour, registration year and month of last login."""
    return segments.churn_by_segment(wide_features(spark, folder))


def _run_stage(
    spark: SparkSession,
    folder: str,
    location: str | None,
    stage: feature_tables.FeatureStage,
) -> DataFrame:
    return stage.run(
        Store.scratch(spark, "features", location),
        read_table(spark, folder, SOURCE_BY_TABLE[stage.source]),
    )


def _upsert(
    spark: SparkSession,
    folder: str,
    location: str | None,
    stage: feature_tables.FeatureStage,
) -> DataFrame:
    table = FeatureTable(
        Store.scratch(spark, "features", location), stage.table, stage.summary
    )
    source = SOURCE_BY_TABLE[stage.source]
    ingestion_rules = build_ingestion_rules(spark, folder)
    table.apply("history", read_table(spark, folder, source))
    table.apply(
        ingestion_rules.window.label,
        ingestion_rules.accepted(read_table(spark, folder, f"{source}_new")),
    )
    return table.read()
