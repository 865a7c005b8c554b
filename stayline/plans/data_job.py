"""Weekly data job that builds a feature store and a scaled training matrix from four CSV sources.

Each stage reads the previous stage's output and skips tables that are already complete, so an
interrupted job resumes where it left off. Independent stages run concurrently.
"""

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import map_lookup
from stayline.operators.frames import union_table_reports
from stayline.plans import feature_tables as tables
from stayline.plans.control import FLAGS, Warehouse
from stayline.plans.loading import load_sources
from stayline.plans.settings import Settings, Sources
from stayline.runtime import concurrent_map, run_concurrently
from stayline.schemas import LABEL, MEMBER_KEY


def run_data_job(
    spark: SparkSession,
    sources: Sources,
    location: str,
    settings: Settings = Settings(),
) -> Warehouse:
    """Enable all process flags and build any tables that are not yet complete."""
    warehouse = Warehouse(spark, location, rebuild=settings.rebuild)
    with warehouse.reporting("data job"):
        warehouse.set_flags(FLAGS)
        build_merged_table(warehouse, sources, settings)
        build_matrix(warehouse, settings)
    return warehouse


def build_merged_table(
    warehouse: Warehouse, sources: Sources, settings: Settings
) -> None:
    """Load the sources, then build and merge the three feature tables, skipping disabled stages."""
    store = warehouse.features

    def run_feature_stage(stage: tables.FeatureStage) -> None:
        strict = settings.strict_dates
        warehouse.stage(
            stage.flag,
            stage.table,
            lambda: stage.run(store, store.read(stage.source), strict),
        )

    def write_merged_table() -> None:
        store.write(
            tables.MERGED_TABLE,
            tables.merge_stored_features(store, store.read("train")),
        )

    load_sources(warehouse, sources, settings)
    concurrent_map(warehouse.spark, run_feature_stage, tables.FEATURE_STAGES)
    warehouse.stage("merge_data", tables.MERGED_TABLE, write_merged_table)


def build_matrix(warehouse: Warehouse, settings: Settings) -> None:
    """Write the scaled features, their statistics and the labels if ``data_preparation`` is enabled."""
    store = warehouse.features

    def write_features() -> None:
        store.write(
            tables.MATRIX_TABLE,
            tables.prepare_matrix(
                store, store.read(tables.MERGED_TABLE), settings.recipe
            ),
        )

    def write_labels() -> None:
        store.write(
            tables.LABELS_TABLE,
            store.read(tables.MERGED_TABLE).select(MEMBER_KEY, LABEL),
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(
            "data_preparation", tables.MATRIX_TABLE, write_features
        ),
        lambda: warehouse.stage("data_preparation", tables.LABELS_TABLE, write_labels),
    )


def build_run_summary(warehouse: Warehouse) -> DataFrame:
    """Return the action taken and the current row count for each table the run did not skip."""
    actions = {
        table: action
        for table, action in warehouse.actions.items()
        if action != "skipped"
    }
    stored_tables = dict(
        zip(actions, concurrent_map(warehouse.spark, warehouse.features.read, actions))
    )
    counts_df = union_table_reports(
        stored_tables, lambda df: df.selectExpr("count(*) AS row_count")
    )
    return counts_df.selectExpr(
        "table_name", f"{map_lookup('table_name', actions)} AS action", "row_count"
    )
