"""Preprocessing queries for model inputs: scaling, encoding, splitting and class rebalancing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stayline.features import wide
from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import literal, quote
from stayline.models import preparation as recipes
from stayline.models.preparation import Preparation
from stayline.operators.correlation import exceeds_threshold, max_preceding_correlation
from stayline.operators.encoding import build_category_table, with_dummies
from stayline.operators.frames import union_all, unpivot
from stayline.operators.oversampling import generate_smote_rows
from stayline.operators.sampling import with_split, with_stratified_folds
from stayline.operators.scaling import fit_scaler_stats, standardise_by_group
from stayline.plans import feature_tables
from stayline.plans.training import labelled
from stayline.queries.features import wide_features
from stayline.runtime import materialize
from stayline.schemas import LABEL, MEMBER_KEY, MODEL_FEATURES
from stayline.sources.store import Store
from stayline.sources.tables import (
    read_history,
    read_new_period,
    read_table,
    create_inline_table,
)

log = logging.getLogger(__name__)


def model_matrix_with_dates(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the training matrix with calendar features, as used for retraining in the drift job."""
    store = Store.scratch(spark, "matrix", location)
    merged_df = store.write(feature_tables.MERGED_TABLE, wide_features(spark, folder))
    feature_tables.store_matrix(store, merged_df, recipes.CALENDAR_SPEC)
    return feature_tables.read_labelled_matrix(store)


def inference_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the new-period features using saved statistics fitted on historical data."""
    return _fit_and_reload_preparation(spark, folder).transform(
        wide.wide_features(read_new_period(spark, folder)), [MEMBER_KEY]
    )


def unseen_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the uploaded summaries using saved statistics fitted on historical data."""
    return _fit_and_reload_preparation(spark, folder).transform(
        read_table(spark, folder, "unseen_uploads"), ["row_id", MEMBER_KEY]
    )


def unseen_preparation_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the uploaded summaries using statistics fitted separately on each upload."""
    uploads = read_table(spark, folder, "unseen_uploads")
    return standardise_by_group(
        uploads, "upload_id", MODEL_FEATURES, keep=["row_id", "upload_id", MEMBER_KEY]
    )


def trainer_preparation(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Preprocess labelled summaries: drop correlated columns, add calendar features, scale and unpivot."""
    summaries = labelled(read_table(spark, folder, "unseen_uploads"))
    store = Store.scratch(spark, "matrix", location)
    matrix, _ = feature_tables.store_matrix(
        store, summaries, recipes.SUMMARY_SPEC, "row_id"
    )
    feature_exprs = (
        {"feature": literal(name), "value": quote(name)} for name in matrix.columns[1:]
    )
    return unpivot(matrix, feature_exprs, keep=["row_id"])


def correlated_feature_filter(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Flag features highly correlated with a preceding feature, and store the merged table without them."""
    store = Store.scratch(spark, "correlation", location)
    merged_df = store.write(feature_tables.MERGED_TABLE, wide_features(spark, folder))
    max_corrs = max_preceding_correlation(merged_df, MODEL_FEATURES)
    default_limit = recipes.DEFAULT_CORRELATION_LIMIT
    lenient_limit = recipes.LENIENT_CORRELATION_LIMIT
    store.write(
        "uncorrelated_features",
        merged_df.drop(
            *(
                name
                for name in max_corrs
                if exceeds_threshold(max_corrs[name], default_limit)
            )
        ),
    )
    rows = (
        (
            name,
            position,
            corr,
            exceeds_threshold(corr, default_limit),
            exceeds_threshold(corr, lenient_limit),
        )
        for position, (name, corr) in enumerate(max_corrs.items(), start=1)
    )
    flag_schema = {"drop_at_90": "boolean", "drop_at_95": "boolean"}
    return create_inline_table(
        spark,
        rows,
        {
            "feature": "string",
            "position": "int",
            "max_abs_corr": "double",
            **flag_schema,
        },
    )


def one_hot_drop_first(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """One-hot encode the categorical profile columns, reusing any categories already stored at ``location``."""
    columns = ["city", "gender", "registered_via"]
    store = Store.scratch(spark, "encoding", location)
    members = read_table(spark, folder, "members_profile").select(MEMBER_KEY, *columns)
    if not store.exists("categories"):
        store.write("categories", build_category_table(members, columns))
    return with_dummies(members, columns, store.read("categories"))


def row_index_map(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Assign a consecutive row index to each training member."""
    members = materialize(wide.get_merged_members(read_history(spark, folder)))
    return feature_tables.store_index(Store.scratch(spark, "index", location), members)


def holdout_split(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Split labelled members into training, test and unseen sets. ``options`` are passed to ``with_split``."""
    return with_split(read_table(spark, folder, "churn_logs"), MEMBER_KEY, **options)


def stratified_folds(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Assign labelled members to 5-fold and 20-fold splits, stratified by churn label."""
    labels = read_table(spark, folder, "churn_logs")
    return with_stratified_folds(
        labels, MEMBER_KEY, LABEL, {"fold_5": 5, "fold_20": 20}, seed
    )


def minority_oversampling(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Oversample the labelled summaries with SMOTE, store the balanced dataset and return only the synthetic rows."""
    summaries = labelled(read_table(spark, folder, "unseen_uploads"))
    scaler_stats = fit_scaler_stats(summaries, MODEL_FEATURES)
    features_sql = ", ".join(
        f"coalesce({finite_or_null(name)}, {literal(scaler_stats[name].mean or 0.0)})"
        for name in MODEL_FEATURES
    )
    original_df = summaries.selectExpr(
        "row_id", f"array({features_sql}) AS features", LABEL, "FALSE AS synthetic"
    )
    synthetic_df = generate_smote_rows(
        original_df, "row_id", "features", LABEL
    ).selectExpr("*", "TRUE AS synthetic")
    balanced_df = Store.scratch(spark, "oversampling", location).write(
        "balanced_rows", union_all([original_df, synthetic_df])
    )
    return balanced_df.filter("synthetic").selectExpr(
        "base AS base_row_id",
        "neighbour AS neighbour_row_id",
        "weight",
        "features",
        LABEL,
    )


def _fit_and_reload_preparation(spark: SparkSession, folder: str) -> Preparation:
    store = Store.scratch(spark, "preparation")
    recipes.STANDARD_SPEC.fit(wide_features(spark, folder)).save(store)
    preparation = Preparation.load(store)
    for name, mean, stddev in preparation.describe():
        log.info("%s: mean %s, deviation %s", name, mean, stddev)
    return preparation
