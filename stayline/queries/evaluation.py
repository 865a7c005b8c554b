"""Queries that evaluate model predictions against actual churn labels."""

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.text import parse_predicted_class
from stayline.operators import curves, metrics
from stayline.plans import scoring
from stayline.schemas import LABEL
from stayline.sources.tables import read_table

_BY_MODEL = ["model_name"]


def predictions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored predictions by membership number, with the class parsed from each model response."""
    return scoring.build_predictions_view(
        _read_model_replies(spark, folder), keep=["model_name", "scored_at"]
    )


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, macro averages and kappa."""
    return metrics.summary_metrics(_compute_model_confusion_counts(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with their averages."""
    return metrics.class_report(_compute_model_confusion_counts(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix as counts and percentages."""
    return metrics.confusion_matrix(_compute_model_confusion_counts(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's full ROC curve and exact AUC."""
    return curves.roc_curve(
        _read_model_replies(spark, folder), LABEL, "score", _BY_MODEL
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's full precision-recall curve and average precision."""
    return curves.precision_recall_curve(
        _read_model_replies(spark, folder), LABEL, "score", _BY_MODEL
    )


def auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002 in a single scan."""
    auc_df = curves.approximate_roc_auc(
        _read_model_replies(spark, folder), LABEL, "score", _BY_MODEL
    )
    return auc_df.withColumnsRenamed(
        {"positive_rows": "churners", "negative_rows": "non_churners"}
    )


def _read_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_replies")


def _compute_model_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    predictions_df = _read_model_replies(spark, folder).selectExpr(
        "*", f"{parse_predicted_class('prediction')} AS predicted"
    )
    return metrics.compute_confusion_counts(
        predictions_df, LABEL, "predicted", _BY_MODEL
    )
