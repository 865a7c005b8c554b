"""ROC and precision-recall curves, and the areas under them, for evaluating classifier scores.

Only rows with a finite score and a label of 0 or 1 are included. Tied scores are aggregated first, and
cumulative counts are computed per range partition, so a group may have any number of distinct scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import literal, quote
from stayline.operators.frames import SKETCH_SALT, aggregate
from stayline.operators.ordering import (
    partition_by_range,
    with_group_sum,
    with_running_sums,
)

# Each negative forms a concordant pair with every higher-scoring positive; ties count as half.
_CONCORDANT_PAIRS = "negatives * (tp - positives / 2)"
_AUC_EXPR = (
    f"try_divide(sum({_CONCORDANT_PAIRS}), double(sum(positives)) * sum(negatives))"
)

_POINTS_PER_SKETCH = 1000
_SKETCH_ACCURACY = 4000


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the true and false positives at or above each distinct score, their rates, and the group's AUC."""
    return with_group_sum(
        _thresholds(df, label, score, by), "pairs_won", _CONCORDANT_PAIRS
    ).selectExpr(
        *map(quote, by),
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "try_divide(pairs_won, double(tp_total) * fp_total) AS auc",
    )


def compute_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc`` per group, which is null if either class is missing."""
    return aggregate(_thresholds(df, label, score, by), by, {"auc": _AUC_EXPR})


def precision_recall_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count at or above each distinct score, precision, recall, and the group's average precision."""
    points_df = with_group_sum(
        _thresholds(df, label, score, by), "precisions", "positives * (tp / (tp + fp))"
    )
    return points_df.selectExpr(
        *map(quote, by),
        "threshold",
        "tp + fp AS flagged",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, tp_total) AS recall",
        "try_divide(precisions, tp_total) AS average_precision",
    )


def approximate_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts and ``auc_estimate`` per group, in one scan that shuffles only quantile sketches.

    Each sketch approximates its scores with 1,000 evenly spaced quantiles. The error is below 0.001 in
    each class's CDF, and therefore below 0.002 in the AUC, regardless of the score distribution.
    """
    probabilities = literal(
        [(index + 0.5) / _POINTS_PER_SKETCH for index in range(_POINTS_PER_SKETCH)]
    )
    sketches_df = aggregate(
        _select_valid_scores(df, label, score, by).selectExpr(
            "*", f"{SKETCH_SALT} AS lane"
        ),
        [*by, "outcome", "lane"],
        {
            "size": "count(*)",
            "points": f"percentile_approx(threshold, {probabilities}, {_SKETCH_ACCURACY})",
        },
    )
    points_df = aggregate(
        sketches_df.selectExpr(
            *map(quote, by), "outcome", "size", "explode(points) AS threshold"
        ),
        [*by, "threshold"],
        {
            "positives": "sum(IF(outcome = 1, size, 0))",
            "negatives": "sum(IF(outcome = 0, size, 0))",
        },
    )
    partition_clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    return aggregate(
        points_df.selectExpr(
            "*",
            f"sum(positives) OVER ({partition_clause} ORDER BY threshold DESC) AS tp",
        ),
        by,
        {
            "positive_rows": f"sum(positives) DIV {_POINTS_PER_SKETCH}",
            "negative_rows": f"sum(negatives) DIV {_POINTS_PER_SKETCH}",
            "auc_estimate": _AUC_EXPR,
        },
    )


def _select_valid_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    scores_df = df.selectExpr(
        *map(quote, by),
        f"{quote(label)} AS outcome",
        f"{finite_or_null(quote(score))} AS threshold",
    )
    return scores_df.filter("outcome IN (0, 1) AND threshold IS NOT NULL")


def _thresholds(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    counts_df = aggregate(
        _select_valid_scores(df, label, score, by),
        [*by, "threshold"],
        {"positives": "count_if(outcome = 1)", "negatives": "count_if(outcome = 0)"},
    )
    return with_running_sums(
        partition_by_range(counts_df, ["-threshold"], by),
        {"tp": "positives", "fp": "negatives"},
    )
