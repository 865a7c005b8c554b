"""DuckDB SQL reference implementations of the ``features`` queries."""

from stayline.queries.deliveries_sql import (
    ACCEPTED_LOGS,
    ACCEPTED_TRANSACTIONS,
    DATED_TRANSACTION_COLUMNS,
)
from stayline.queries.shared_sql import day, expand_template, log_or_zero
from stayline.schemas import (
    HISTORY_TABLES,
    LISTENING_MEASURES,
    NEW_PERIOD_TABLES,
    PAYMENT_MEASURES,
)


def build_member_features_sql(members: str) -> str:
    return f"""
        SELECT msno, city::VARCHAR AS city,
            CASE WHEN bd NOT BETWEEN 1 AND 100
                THEN (SELECT round_even(avg(bd)::DECIMAL(30, 12), 2)::DOUBLE FROM {members}) ELSE bd END AS bd,
            CASE coalesce(gender, 'others') WHEN 'male' THEN 0 WHEN 'female' THEN 1 WHEN 'others' THEN 2 END AS gender,
            registered_via::VARCHAR AS registered_via, {day("registration_init_time")} AS registration_init_time
        FROM {members}"""


def build_transaction_row_features_sql(transactions: str) -> str:
    return f"""
        SELECT *, plan_list_price - actual_amount_paid AS discount, coalesce(discount > 0, FALSE)::INT AS is_discount,
            CASE WHEN payment_plan_days <> 0 THEN actual_amount_paid / payment_plan_days
                WHEN payment_plan_days = 0 AND actual_amount_paid <> 0 THEN 0 END AS amt_per_day,
            (membership_expire_date - transaction_date)::INT AS membership_duration,
            coalesce(membership_duration > 30, FALSE)::INT AS more_than_30
        FROM (SELECT {DATED_TRANSACTION_COLUMNS} FROM {transactions})"""


def build_transaction_features_sql(transactions: str) -> str:
    return f"""
        SELECT msno, count(payment_method_id) AS total_payment_channels,
            count(DISTINCT payment_method_id) AS change_in_payment_methods,
            avg(payment_plan_days) AS payment_plan_days_mean, count(DISTINCT payment_plan_days) AS change_in_plan,
            avg(plan_list_price) AS plan_list_price_mean, avg(actual_amount_paid) AS actual_amount_paid_mean,
            avg(is_auto_renew) AS is_auto_renew_mean, max(is_auto_renew) AS is_autorenew_change_flag,
            min(transaction_date) AS transaction_date_min, max(transaction_date) AS transaction_date_max,
            count(transaction_date) AS total_transactions, max(membership_expire_date) AS membership_expire_date_max,
            avg(is_cancel) AS is_cancel_mean, max(is_cancel) AS is_cancel_change_flag, avg(discount) AS discount_mean,
            avg(is_discount) AS is_discount_mean, max(is_discount) AS is_discount_max,
            avg(amt_per_day) AS amt_per_day_mean, avg(membership_duration) AS membership_duration_mean,
            sum(more_than_30)::BIGINT AS more_than_30_sum
        FROM ({build_transaction_row_features_sql(transactions)}) WHERE msno IS NOT NULL GROUP BY msno"""


def listening(logs: str) -> str:
    return f"""
        SELECT msno, {expand_template(f"avg({log_or_zero('@')}) AS @", LISTENING_MEASURES)},
            count({day("date")}) AS login_freq, max({day("date")}) AS last_login
        FROM {logs} WHERE msno IS NOT NULL GROUP BY msno"""


def merged(members: str, transactions: str, logs: str, labels: str) -> str:
    return f"""
        SELECT * FROM ({build_member_features_sql(members)}) JOIN {labels} USING (msno)
        JOIN ({build_transaction_features_sql(transactions)}) USING (msno) JOIN ({listening(logs)}) USING (msno)"""


def _with_change_type(features_sql: str, history_table: str, accepted_sql: str) -> str:
    return f"""
        SELECT *, CASE WHEN msno NOT IN (SELECT msno FROM ({accepted_sql})) THEN 'unchanged'
            WHEN msno IN (SELECT msno FROM {history_table}) THEN 'updated' ELSE 'inserted' END AS change
        FROM ({features_sql})"""


ALL_LOGS = f"(SELECT * FROM user_logs UNION ALL {ACCEPTED_LOGS})"
ALL_TRANSACTIONS = (
    f"(SELECT * FROM transactions_logs UNION ALL {ACCEPTED_TRANSACTIONS})"
)
MERGED_HISTORY = merged(*HISTORY_TABLES)
MERGED_NEW_PERIOD = merged(*NEW_PERIOD_TABLES)

MEMBER_FEATURES = build_member_features_sql("members_profile")
TRANSACTION_ROW_FEATURES = build_transaction_row_features_sql("transactions_logs")
TRANSACTION_FEATURES = build_transaction_features_sql("transactions_logs")
USER_LOG_FEATURES = listening("user_logs")

WIDE_FEATURES_JOB = f"""
    SELECT *, (membership_expire_date_max - registration_init_time)::INT AS registration_duration
    FROM ({MERGED_HISTORY})"""
WIDE_FEATURES_WITH_NEW_PERIOD = merged(
    "members_profile", ALL_TRANSACTIONS, ALL_LOGS, "churn_logs"
)

USER_LOG_FEATURES_UPSERT = _with_change_type(
    listening(ALL_LOGS), "user_logs", ACCEPTED_LOGS
)
TRANSACTION_FEATURES_UPSERT = _with_change_type(
    build_transaction_features_sql(ALL_TRANSACTIONS),
    "transactions_logs",
    ACCEPTED_TRANSACTIONS,
)

BASELINE_WIDE_JOB = f"""
    SELECT * EXCLUDE (login_freq, last_login)
    FROM (
        SELECT msno, city::VARCHAR AS city, bd, coalesce(gender, 'others') AS gender,
            registered_via::VARCHAR AS registered_via, {day("registration_init_time")} AS registration_init_time
        FROM members_profile)
    JOIN churn_logs USING (msno)
    JOIN (
        SELECT msno, {expand_template("avg(@) AS @", PAYMENT_MEASURES)},
            min(transaction_date) AS transaction_date_min, min(membership_expire_date) AS membership_expire_date_min,
            max(transaction_date) AS transaction_date_max, max(membership_expire_date) AS membership_expire_date_max
        FROM ({TRANSACTION_ROW_FEATURES}) GROUP BY msno) USING (msno)
    JOIN ({USER_LOG_FEATURES}) USING (msno)"""

CHURN_FROM_RENEWALS = f"""
    WITH purchase AS (
        SELECT DISTINCT msno, {day("transaction_date")} AS bought, {day("membership_expire_date")} AS expiry
        FROM (SELECT * FROM transactions_logs UNION ALL SELECT * FROM transactions_logs_new)
        WHERE msno IS NOT NULL AND is_cancel = 0 AND bought <= DATE '2017-03-31' AND expiry IS NOT NULL)
    SELECT own.msno, own.expiry AS membership_expire_date, min(later.bought) AS renewal_date,
        CASE WHEN min(later.bought) <= own.expiry + 30 THEN 0 WHEN own.expiry + 30 <= DATE '2017-03-31' THEN 1 END
            AS is_churn
    FROM purchase own LEFT JOIN purchase later ON later.msno = own.msno AND later.expiry > own.expiry
    GROUP BY 1, 2"""

MERGE_COVERAGE = f"""
    SELECT p.msno IS NOT NULL AS in_profiles, c.msno IS NOT NULL AS in_labels,
        t.msno IS NOT NULL AS in_transactions, l.msno IS NOT NULL AS in_logs,
        count(*) AS member_count, count(*) FILTER (WHERE is_churn = 1) AS churner_count,
        coalesce(sum(t.size), 0)::BIGINT AS transaction_rows, coalesce(sum(l.size), 0)::BIGINT AS log_rows
    FROM ({expand_template("SELECT msno AS member FROM @ WHERE msno IS NOT NULL", HISTORY_TABLES, " UNION ")})
    LEFT JOIN members_profile p ON p.msno = member
    LEFT JOIN churn_logs c ON c.msno = member
    LEFT JOIN (SELECT msno, count(*) AS size FROM transactions_logs GROUP BY msno) t ON t.msno = member
    LEFT JOIN (SELECT msno, count(*) AS size FROM user_logs GROUP BY msno) l ON l.msno = member
    GROUP BY 1, 2, 3, 4"""

_SEGMENT_CODES = "city gender registered_via is_autorenew_change_flag is_cancel_change_flag is_discount_max".split()
CHURN_BY_SEGMENT = f"""
    WITH members AS ({MERGED_HISTORY}), segments AS (
        SELECT is_churn, unnest([{expand_template("'@'", _SEGMENT_CODES)}, 'registration_year', 'last_login_month']) AS dimension,
            unnest([{expand_template("@::VARCHAR", _SEGMENT_CODES)}, strftime(registration_init_time, '%Y'),
                strftime(last_login, '%Y-%m')]) AS value
        FROM members)
    SELECT dimension, coalesce(value, 'none') AS segment, count(*) AS member_count,
        sum(is_churn)::BIGINT AS churner_count, avg(is_churn) AS churn_rate,
        avg(is_churn) / (SELECT nullif(avg(is_churn), 0) FROM members) AS lift
    FROM segments GROUP BY 1, 2"""
