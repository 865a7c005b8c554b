"""Per-member features derived from payment transactions."""

from pyspark.sql import DataFrame

from stayline.operators.calendar import parse_dates
from stayline.operators.grouping import AggregationSpec
from stayline.schemas import MEMBER_KEY

TRANSACTION_DATES = ("transaction_date", "membership_expire_date")
STANDARD_PLAN_DAYS = 30


def transaction_rows(transactions: DataFrame) -> DataFrame:
    """Parse transaction dates and add discount, price-per-day and membership duration columns.

    For zero-day plans, the price per day is 0 if the plan was paid for and null otherwise.
    """
    duration = "datediff(membership_expire_date, transaction_date)"
    is_paid_zero_day_plan = "payment_plan_days = 0 AND actual_amount_paid != 0"
    return parse_dates(transactions, TRANSACTION_DATES).selectExpr(
        "*",
        "try_subtract(bigint(plan_list_price), bigint(actual_amount_paid)) AS discount",
        "IF(plan_list_price > actual_amount_paid, 1, 0) AS is_discount",
        f"IF({is_paid_zero_day_plan}, 0D, try_divide(actual_amount_paid, payment_plan_days)) AS amt_per_day",
        f"{duration} AS membership_duration",
        f"IF({duration} > {STANDARD_PLAN_DAYS}, 1, 0) AS more_than_30",
    )


TRANSACTION_FEATURES = AggregationSpec(
    MEMBER_KEY,
    {
        "total_payment_channels": ("count", "payment_method_id"),
        "change_in_payment_methods": ("nunique", "payment_method_id"),
        "payment_plan_days_mean": ("mean", "payment_plan_days"),
        "change_in_plan": ("nunique", "payment_plan_days"),
        "plan_list_price_mean": ("mean", "plan_list_price"),
        "actual_amount_paid_mean": ("mean", "actual_amount_paid"),
        "is_auto_renew_mean": ("mean", "is_auto_renew"),
        "is_autorenew_change_flag": ("max", "is_auto_renew"),
        "transaction_date_min": ("min", "transaction_date"),
        "transaction_date_max": ("max", "transaction_date"),
        "total_transactions": ("count", "transaction_date"),
        "membership_expire_date_max": ("max", "membership_expire_date"),
        "is_cancel_mean": ("mean", "is_cancel"),
        "is_cancel_change_flag": ("max", "is_cancel"),
        "discount_mean": ("mean", "discount"),
        "is_discount_mean": ("mean", "is_discount"),
        "is_discount_max": ("max", "is_discount"),
        "amt_per_day_mean": ("mean", "amt_per_day"),
        "membership_duration_mean": ("mean", "membership_duration"),
        "more_than_30_sum": ("sum", "more_than_30"),
    },
    prepare=transaction_rows,
)
