"""Batch scoring with a registered model: the weekly inference job and analyst uploads."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayline import schemas
from stayline.functions.text import parse_predicted_class
from stayline.models.learners import PREDICTED_CLASS_EXPR
from stayline.models.registry import ChurnModel
from stayline.plans.control import FLAGS, Warehouse
from stayline.plans.data_job import build_merged_table
from stayline.plans.feature_tables import MERGED_TABLE
from stayline.plans.loading import stage_as_parquet
from stayline.plans.settings import Settings, Sources
from stayline.runtime import run_concurrently, materialize
from stayline.sources.csv_files import (
    list_source_files,
    naming_unreadable_files,
    read_csv,
)
from stayline.sources.files import DataFile, fingerprint
from stayline.sources.store import Store
from stayline.sources.tables import create_inline_table

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = "predictions"
UPLOAD_PREDICTIONS_TABLE = "prediction_table"
RECEIPTS_TABLE = "scored_files"

_RECEIPT_SCHEMA = {
    "path": "string",
    "size": "bigint",
    "modified": "bigint",
    "model_version": "int",
    "batch": "string",
}


def run_inference_job(
    spark: SparkSession,
    sources: Sources,
    location: str,
    version: int | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build features from only the four new-period sources and score every member in them.

    Intermediate tables are keyed by a fingerprint of the source files, so a restart reuses them while new
    or modified files get separate tables. Features are scaled with the parameters saved with the model.
    Overwrites and returns the predictions table: key, label, scaled features, probability and class.
    """
    warehouse = Warehouse(spark, location, rebuild=settings.rebuild)
    store = warehouse.features
    with warehouse.reporting("inference job"):
        warehouse.enter_period(sources.fingerprint(spark, schemas.NEW_PERIOD_TABLES))
        warehouse.set_flags(FLAGS)
        model = warehouse.models.load(version)
        build_merged_table(warehouse, sources, replace(settings, mode="new"))
        if warehouse.is_raised("prediction"):
            store.write(
                PREDICTIONS_TABLE,
                _predict(model, warehouse.features.read(MERGED_TABLE)),
            )
    return store.read(PREDICTIONS_TABLE)


def score_uploads(
    spark: SparkSession,
    uploads: Sequence[str],
    location: str,
    version: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Score uploaded CSV files or folders of member summaries and return the full prediction table.

    Fails before writing anything if any upload is missing a feature column. Files are identified by path,
    size and modification time, and are appended once per model version. Retries are therefore idempotent,
    while modified files and new files in a previously scored folder are still picked up.
    """
    warehouse = Warehouse(spark, location)
    store = warehouse.features
    model = warehouse.models.load(version)
    files_by_path = {path: list_source_files(spark, path) for path in uploads}
    unscored_files = _find_unscored_files(
        store,
        model.version,
        {file for files in files_by_path.values() for file in files},
    )
    pending_uploads = []
    for path, files in files_by_path.items():
        new_files = [file for file in files if file in unscored_files]
        unscored_files.difference_update(new_files)
        if new_files or not files:
            upload_df = read_csv(
                spark,
                path,
                schemas.UPLOADS,
                model.preparation.inputs,
                multiline,
                new_files,
            )
            pending_uploads.append((path, new_files, upload_df))
        else:
            log.info("%s was already scored with model version %d", path, model.version)

    for path, files, upload_df in pending_uploads:
        with naming_unreadable_files():
            upload_df = stage_as_parquet(upload_df)
        scored_df = materialize(with_prediction(model, upload_df))
        row_count, prediction_count = run_concurrently(
            spark, upload_df.count, scored_df.filter("prediction IS NOT NULL").count
        )
        if prediction_count != row_count:
            raise RuntimeError(
                f"{path} has {row_count} rows but got {prediction_count} predictions"
            )
        batch_id = f"v{model.version}-{fingerprint(files)}"
        receipts_df = create_inline_table(
            spark, [(*file, model.version, batch_id) for file in files], _RECEIPT_SCHEMA
        )
        store.append(RECEIPTS_TABLE, receipts_df, batch_id)
        store.append(UPLOAD_PREDICTIONS_TABLE, scored_df, batch_id)
    return store.read(UPLOAD_PREDICTIONS_TABLE)


def with_prediction(model: ChurnModel, summaries_df: DataFrame) -> DataFrame:
    """Add ``prob_churn``, ``prediction`` and ``model_version`` columns to the member summaries."""
    return model.score(summaries_df).selectExpr(
        "*",
        f"{PREDICTED_CLASS_EXPR} AS prediction",
        f"{model.version} AS model_version",
    )


def build_predictions_view(
    predictions_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return predictions by membership number. The stored class may be numeric or embedded in response text."""
    return predictions_df.selectExpr(
        f"{schemas.MEMBER_KEY} AS membership_number",
        *keep,
        f"{parse_predicted_class('string(prediction)')} AS is_churn",
    )


def _find_unscored_files(
    store: Store, version: int, files: set[DataFile]
) -> set[DataFile]:
    """Return files not yet scored by this version. Receipts are written first, so they only count once their prediction batch exists."""
    if not files or not store.exists(RECEIPTS_TABLE):
        return set(files)
    committed_batches = set(store.batches(UPLOAD_PREDICTIONS_TABLE))
    receipts_df = store.read(RECEIPTS_TABLE).filter(f"model_version = {version}")
    matching_receipts = receipts_df.filter(
        receipts_df["path"].isin([file.path for file in files])
    ).collect()
    return files - {
        DataFile(*receipt[:3])
        for receipt in matching_receipts
        if receipt.batch in committed_batches
    }


def _predict(model: ChurnModel, merged_df: DataFrame) -> DataFrame:
    matrix_df = model.preparation.transform(
        merged_df, keep=[schemas.MEMBER_KEY, schemas.LABEL]
    )
    scored_df = model.classifier.score(
        model.preparation.assemble(matrix_df, matrix_df.columns)
    ).drop("features")
    return scored_df.selectExpr(
        "*", f"{PREDICTED_CLASS_EXPR} AS churn", f"{model.version} AS model_version"
    )
