"""Wide tables with one row per member, built from all four sources.

Logs are aggregated before joining, so every join is one-to-one on the member key and
reuses the output partitioning of the aggregations.
"""

from pyspark.sql import DataFrame

from stayline.features.listening import LISTENING_FEATURES
from stayline.features.members import build_member_features, clean_member_profiles
from stayline.features.transactions import (
    TRANSACTION_DATES,
    TRANSACTION_FEATURES,
    transaction_rows,
)
from stayline.operators.frames import aggregate, union_all
from stayline.operators.grouping import AggregationSpec
from stayline.schemas import LISTENING_MEASURES, MEMBER_KEY, PAYMENT_MEASURES
from stayline.sources.tables import RawTables

_BASELINE_PAYMENT_FEATURES = AggregationSpec(
    MEMBER_KEY,
    {
        **{name: ("mean", name) for name in PAYMENT_MEASURES},
        **{
            f"{name}_{agg_func}": (agg_func, name)
            for agg_func in ("min", "max")
            for name in TRANSACTION_DATES
        },
    },
    prepare=transaction_rows,
)


def merge_features(
    members: DataFrame, labels: DataFrame, payments: DataFrame, listening: DataFrame
) -> DataFrame:
    """Inner-join the per-member tables, dropping members missing from any of them."""
    return (
        members.join(labels, MEMBER_KEY)
        .join(payments, MEMBER_KEY)
        .join(listening, MEMBER_KEY)
    )


def wide_features(raw: RawTables) -> DataFrame:
    """Build the engineered training table: profile, label, payment and listening features, and tenure in days."""
    merged_df = merge_features(
        build_member_features(raw.members),
        raw.labels,
        TRANSACTION_FEATURES.of(raw.transactions),
        LISTENING_FEATURES.of(raw.listening),
    )
    tenure = "datediff(membership_expire_date_max, registration_init_time)"
    return merged_df.selectExpr("*", f"{tenure} AS registration_duration")


def build_baseline_features(raw: RawTables) -> DataFrame:
    """Build the baseline training table: profile, label and simple per-member aggregates."""
    return merge_features(
        clean_member_profiles(raw.members),
        raw.labels,
        _BASELINE_PAYMENT_FEATURES.of(raw.transactions),
        LISTENING_FEATURES.of(raw.listening).select(MEMBER_KEY, *LISTENING_MEASURES),
    )


def compute_member_coverage(raw: RawTables) -> DataFrame:
    """Return source presence flags, the label and row counts for each member in any source.

    Uses a union of the four sources and a single aggregation to avoid three outer joins.
    """
    combined_df = union_all(
        [
            raw.members.selectExpr(MEMBER_KEY, "TRUE AS profile"),
            raw.labels.selectExpr(MEMBER_KEY, "TRUE AS label", "is_churn"),
            raw.transactions.selectExpr(MEMBER_KEY, "TRUE AS payment"),
            raw.listening.selectExpr(MEMBER_KEY, "TRUE AS play"),
        ]
    )
    return aggregate(
        combined_df.filter(f"{MEMBER_KEY} IS NOT NULL"),
        [MEMBER_KEY],
        {
            "in_profiles": "count(profile) > 0",
            "in_labels": "count(label) > 0",
            "in_transactions": "count(payment) > 0",
            "in_logs": "count(play) > 0",
            "is_churn": "max(is_churn)",
            "transaction_rows": "count(payment)",
            "log_rows": "count(play)",
        },
    )


def get_merged_members(raw: RawTables) -> DataFrame:
    """Return the key and label of members present in all four sources."""
    in_all_sources = "in_profiles AND in_labels AND in_transactions AND in_logs"
    return (
        compute_member_coverage(raw)
        .filter(in_all_sources)
        .select(MEMBER_KEY, "is_churn")
    )


def merge_coverage(raw: RawTables) -> DataFrame:
    """Count members, churners and rows by source combination to show what the join keeps and drops."""
    return aggregate(
        compute_member_coverage(raw),
        ["in_profiles", "in_labels", "in_transactions", "in_logs"],
        {
            "member_count": "count(*)",
            "churner_count": "count_if(is_churn = 1)",
            "transaction_rows": "sum(transaction_rows)",
            "log_rows": "sum(log_rows)",
        },
    )
