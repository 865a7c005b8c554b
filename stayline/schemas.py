"""Source table schemas and the column groups used by the jobs.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

MEMBER_KEY = "msno"
LABEL = "is_churn"

MEMBERS = {
    "msno": "string",
    "city": "bigint",
    "bd": "bigint",
    "gender": "string",
    "registered_via": "bigint",
    "registration_init_time": "bigint",
}

LABELS = {"msno": "string", "is_churn": "bigint"}

TRANSACTIONS = {
    "msno": "string",
    "payment_method_id": "bigint",
    "payment_plan_days": "bigint",
    "plan_list_price": "bigint",
    "actual_amount_paid": "bigint",
    "is_auto_renew": "bigint",
    "transaction_date": "bigint",
    "membership_expire_date": "bigint",
    "is_cancel": "bigint",
}

USER_LOGS = {
    "msno": "string",
    "date": "bigint",
    "num_25": "bigint",
    "num_50": "bigint",
    "num_75": "bigint",
    "num_985": "bigint",
    "num_100": "bigint",
    "num_unq": "bigint",
    "total_secs": "double",
}

UPLOADS = {
    "row_id": "bigint",
    "upload_id": "bigint",
    "msno": "string",
    "city": "bigint",
    "bd": "double",
    "gender": "bigint",
    "registered_via": "bigint",
    "registration_init_time": "string",
    "is_churn": "bigint",
    "total_payment_channels": "bigint",
    "change_in_payment_methods": "bigint",
    "payment_plan_days_mean": "double",
    "change_in_plan": "bigint",
    "plan_list_price_mean": "double",
    "actual_amount_paid_mean": "double",
    "is_auto_renew_mean": "double",
    "is_autorenew_change_flag": "bigint",
    "transaction_date_min": "string",
    "transaction_date_max": "string",
    "total_transactions": "bigint",
    "membership_expire_date_max": "string",
    "is_cancel_mean": "double",
    "is_cancel_change_flag": "bigint",
    "discount_mean": "double",
    "is_discount_mean": "double",
    "is_discount_max": "bigint",
    "amt_per_day_mean": "double",
    "membership_duration_mean": "double",
    "more_than_30_sum": "bigint",
    "num_25": "double",
    "num_50": "double",
    "num_75": "double",
    "num_985": "double",
    "num_100": "double",
    "num_unq": "double",
    "total_secs": "double",
    "login_freq": "bigint",
    "last_login": "string",
    "registration_duration": "bigint",
}

MODEL_RESPONSES = {
    "msno": "string",
    "model_name": "string",
    "scored_at": "timestamp_ntz",
    "prediction": "string",
    "score": "double",
    "is_churn": "bigint",
}

CSV_LINES = {"file_name": "string", "line_no": "bigint", "line": "string"}

TABLES = {
    "members_profile": MEMBERS,
    "transactions_logs": TRANSACTIONS,
    "user_logs": USER_LOGS,
    "churn_logs": LABELS,
    "members_profile_new": MEMBERS,
    "transactions_logs_new": TRANSACTIONS,
    "user_logs_new": USER_LOGS,
    "churn_logs_new": LABELS,
    "unseen_uploads": UPLOADS,
    "model_replies": MODEL_RESPONSES,
    "csv_lines": CSV_LINES,
}

HISTORY_TABLES = ("members_profile", "transactions_logs", "user_logs", "churn_logs")
NEW_PERIOD_TABLES = tuple(f"{name}_new" for name in HISTORY_TABLES)

# Raw date columns stored as yyyyMMdd integers. The first one in a table is the row's event date.
RAW_DATE_COLUMNS = (
    "registration_init_time",
    "transaction_date",
    "membership_expire_date",
    "date",
)

PLAY_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")
LISTENING_MEASURES = (*PLAY_COUNTS, "total_secs")
PAYMENT_MEASURES = tuple(
    name for name in TRANSACTIONS if name not in (MEMBER_KEY, *RAW_DATE_COLUMNS)
)

# Column groups shared by computed and uploaded member summaries.
SUMMARY_CATEGORICAL_COLUMNS = ("city", "registered_via")
SUMMARY_DATE_COLUMNS = tuple(
    name for name, dtype in UPLOADS.items() if dtype == "string" and name != MEMBER_KEY
)
SUMMARY_NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in UPLOADS.items()
    if dtype != "string" and name not in ("row_id", "upload_id", LABEL)
)
MODEL_FEATURES = tuple(
    name
    for name in SUMMARY_NUMERIC_COLUMNS
    if name not in (*SUMMARY_CATEGORICAL_COLUMNS, "registration_duration")
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
