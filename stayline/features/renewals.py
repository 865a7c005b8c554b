"""Churn labelling: a membership churns unless it is renewed by the end of the grace period after expiry."""

import datetime as dt

from pyspark.sql import DataFrame

from stayline.features.transactions import TRANSACTION_DATES
from stayline.functions.sql import case_when, literal
from stayline.operators.calendar import parse_dates
from stayline.operators.frames import aggregate
from stayline.schemas import MEMBER_KEY

GRACE_DAYS = 30


def compute_membership_outcomes(
    transactions: DataFrame, last_observed: dt.date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute the renewal date (first purchase with a later expiry) and churn label per member and expiry date.

    ``is_churn`` is null if there is no renewal yet and the grace period ends after ``last_observed``. Purchases are
    first aggregated to one row per member and expiry, so window partition size is bounded by the number of dates.
    """
    purchases = parse_dates(
        transactions.filter(f"{MEMBER_KEY} IS NOT NULL AND is_cancel = 0"),
        TRANSACTION_DATES,
    ).filter(
        f"transaction_date <= {literal(last_observed)} AND membership_expire_date IS NOT NULL"
    )
    memberships = aggregate(
        purchases,
        [MEMBER_KEY, "membership_expire_date"],
        {"bought": "min(transaction_date)"},
    )
    window_spec = f"PARTITION BY {MEMBER_KEY} ORDER BY membership_expire_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    deadline = f"date_add(membership_expire_date, {int(grace_days)})"
    churn_expr = case_when(
        {0: f"renewal_date <= {deadline}", 1: f"{deadline} <= {literal(last_observed)}"}
    )
    renewals = memberships.selectExpr(
        MEMBER_KEY,
        "membership_expire_date",
        f"min(bought) OVER ({window_spec}) AS renewal_date",
    )
    return renewals.selectExpr("*", f"{churn_expr} AS is_churn")
