"""Churn rates by member segment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stayline.functions.dates import format_year_month
from stayline.functions.sql import literal
from stayline.operators.frames import aggregate, unpivot
from stayline.schemas import LABEL

_CATEGORICAL_COLUMNS = (
    "city",
    "gender",
    "registered_via",
    "is_autorenew_change_flag",
    "is_cancel_change_flag",
    "is_discount_max",
)

# Segmentation dimensions of the engineered training table, mapped to their SQL expressions.
DIMENSIONS = {
    **{name: name for name in _CATEGORICAL_COLUMNS},
    "registration_year": "year(registration_init_time)",
    "last_login_month": format_year_month("last_login"),
}


def churn_by_segment(
    members: DataFrame, dimensions: Mapping[str, str] = DIMENSIONS
) -> DataFrame:
    """Compute member and churner counts, churn rate and ``lift`` over the overall rate per dimension and segment.

    Nulls are grouped into the 'none' segment. All dimensions share one scan, and only their counts are shuffled.
    """
    segment_exprs = (
        {"dimension": literal(name), "segment": f"nvl(string({expr}), 'none')"}
        for name, expr in dimensions.items()
    )
    count_aggs = {"member_count": "count(*)", "churner_count": f"count_if({LABEL} = 1)"}
    overall_rate = "sum(churner_count) OVER (PARTITION BY dimension) / sum(member_count) OVER (PARTITION BY dimension)"
    return (
        aggregate(
            unpivot(members, segment_exprs, keep=[LABEL]),
            ["dimension", "segment"],
            count_aggs,
        )
        .selectExpr("*", "churner_count / member_count AS churn_rate")
        .selectExpr("*", f"try_divide(churn_rate, {overall_rate}) AS lift")
    )
