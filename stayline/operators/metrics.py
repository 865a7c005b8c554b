"""Binary classification metrics derived from per-group confusion counts, with 1 as the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayline.functions.numeric import ratio_or_zero
from stayline.functions.sql import literal, alias_expressions, quote
from stayline.operators.frames import aggregate, unpivot

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

ROWS = "(tn + fp + fn + tp)"
ACCURACY = f"try_divide(tn + tp, {ROWS})"
KAPPA = "try_divide(2D * tp * tn - 2D * fn * fp, double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"

_SUPPORT = ("(tn + fp)", "(fn + tp)")
_CLASS_PRESENT = ("tn + fp + fn > 0", "tp + fp + fn > 0")


def build_confusion_count_exprs(label: str, prediction: str) -> dict[str, str]:
    """Build aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return {
        cell: f"count_if({label} = {actual} AND {prediction} = {predicted})"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }


def compute_confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per group, over the rows in which label and prediction are each 0 or 1."""
    label = quote(label)
    prediction = quote(prediction)
    return aggregate(
        df.filter(f"{label} IN (0, 1) AND {prediction} IN (0, 1)"),
        by,
        build_confusion_count_exprs(label, prediction),
    )


def build_class_metric_exprs(label: int) -> dict[str, str]:
    """Build one class's precision, recall and F1 expressions from the confusion counts. A zero denominator gives 0."""
    true_positives, false_positives, false_negatives = (
        ("tp", "fp", "fn") if label else ("tn", "fn", "fp")
    )
    return {
        "precision": ratio_or_zero(
            true_positives, f"{true_positives} + {false_positives}"
        ),
        "recall": ratio_or_zero(
            true_positives, f"{true_positives} + {false_negatives}"
        ),
        "f1": ratio_or_zero(f"2 * {true_positives}", f"2 * {true_positives} + fp + fn"),
    }


def build_macro_metric_exprs(only_occurring: bool) -> dict[str, str]:
    """Build macro-averaged metric expressions, over both classes or only those present in the data."""
    class_count_expr = (
        f"(int({_CLASS_PRESENT[0]}) + int({_CLASS_PRESENT[1]}))"
        if only_occurring
        else "2"
    )
    negative_metrics = build_class_metric_exprs(0)
    positive_metrics = build_class_metric_exprs(1)
    return {
        name: f"try_divide({negative_metrics[name]} + {positive_metrics[name]}, {class_count_expr})"
        for name in positive_metrics
    }


def summary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, the macro averages and Cohen's kappa, which is null if chance agreement is 1."""
    macro_metrics = {
        f"macro_{name}": expression
        for name, expression in build_macro_metric_exprs(only_occurring=True).items()
    }
    return counts_df.selectExpr(
        "*", *alias_expressions({"accuracy": ACCURACY, **macro_metrics, "kappa": KAPPA})
    )


def class_report(counts_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support for each class present, plus macro and weighted averages."""
    class_metrics = [build_class_metric_exprs(label) for label in (0, 1)]
    weighted_metrics = {
        name: ratio_or_zero(
            f"{class_metrics[0][name]} * {_SUPPORT[0]} + {class_metrics[1][name]} * {_SUPPORT[1]}",
            ROWS,
        )
        for name in class_metrics[0]
    }
    row_specs = [
        *(
            (str(label), class_metrics[label], _SUPPORT[label], _CLASS_PRESENT[label])
            for label in (0, 1)
        ),
        ("macro avg", build_macro_metric_exprs(only_occurring=True), ROWS, "TRUE"),
        ("weighted avg", weighted_metrics, ROWS, "TRUE"),
    ]
    row_exprs = (
        {"label": literal(label), **metrics, "support": support, "shown": include_expr}
        for label, metrics, support, include_expr in row_specs
    )
    return (
        unpivot(counts_df, row_exprs, keep=_get_group_columns(counts_df))
        .filter("shown")
        .drop("shown")
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Return four rows per group, with each cell's count and its percentage of the rows with that actual label."""
    row_exprs = (
        {
            "actual": str(actual),
            "predicted": str(predicted),
            "row_count": cell,
            "percent_of_actual": f"try_divide(100D * {cell}, {_SUPPORT[actual]})",
        }
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return unpivot(counts_df, row_exprs, keep=_get_group_columns(counts_df))


def _get_group_columns(counts_df: DataFrame) -> list[str]:
    return [name for name in counts_df.columns if name not in CONFUSION_CELLS]
