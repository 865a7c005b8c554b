"""DuckDB reference queries for ``cleaning``."""

from stayline.queries.shared_sql import day, expand_template, finite, log_or_zero
from stayline.schemas import (
    LISTENING_MEASURES,
    MEMBERS,
    RAW_DATE_COLUMNS,
    SUMMARY_DATE_COLUMNS,
    TRANSACTIONS,
)

_PARSE_TEXT_DATE = """
    CASE WHEN regexp_full_match(trim(@, ' '), '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
        THEN try_strptime(trim(@, ' '), ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS @"""
CALENDAR_PARTS = """
    day(@)::INT AS @_day, month(@)::INT AS @_month, year(@)::INT AS @_year, (isodow(@) - 1)::INT AS @_weekday"""
_FILLED_BY_MODE = """
    coalesce(@, (SELECT @ FROM members_profile WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1))
        AS @"""
_PROFILE_VALUES = [name for name in MEMBERS if name != "msno"]

TEXT_DATE_PARTS = f"""
    SELECT row_id, {expand_template(CALENDAR_PARTS, SUMMARY_DATE_COLUMNS)}
    FROM (SELECT row_id, {expand_template(_PARSE_TEXT_DATE, SUMMARY_DATE_COLUMNS)} FROM unseen_uploads)"""

FILL_MISSING = f"""
    SELECT * REPLACE ({expand_template(_FILLED_BY_MODE, ["city", "registered_via"])},
        coalesce(bd, avg(bd) OVER ()) AS bd, coalesce(gender, 'others') AS gender)
    FROM members_profile"""

LOG_SKEW_FIX = f"SELECT {expand_template(log_or_zero('@') + ' AS @', LISTENING_MEASURES)}, msno, date FROM user_logs"

COLUMN_ARITHMETIC = f"""
    SELECT msno, actual_amount_paid, plan_list_price, a + b AS added, a - b AS subtracted, a * b AS multiplied,
        CASE WHEN b <> 0 THEN a / b WHEN b = 0 AND a <> 0 THEN a * 'inf'::DOUBLE END AS divided,
        span AS span_days, span * 24 AS span_hours, span * 1440 AS span_minutes, span * 86400 AS span_seconds
    FROM (
        SELECT *, actual_amount_paid::DOUBLE AS a, plan_list_price::DOUBLE AS b,
            ({day("membership_expire_date")} - {day("transaction_date")})::DOUBLE AS span
        FROM transactions_logs)"""

PRICE_PER_DAY = """
    SELECT msno, actual_amount_paid, payment_plan_days,
        CASE WHEN payment_plan_days <> 0 THEN actual_amount_paid / payment_plan_days
            WHEN payment_plan_days = 0 AND actual_amount_paid <> 0 THEN 0 END AS per_day,
        trunc(per_day)::BIGINT AS whole_units
    FROM transactions_logs"""

_OUTLIER_STEPS = ", ".join(
    f"""step{step} AS MATERIALIZED (
        SELECT * EXCLUDE (q1, q3)
        FROM (
            SELECT *, quantile_cont({finite(name)}, 0.25) OVER () AS q1,
                quantile_cont({finite(name)}, 0.75) OVER () AS q3
            FROM step{step - 1})
        WHERE {finite(name)} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))"""
    for step, name in enumerate(LISTENING_MEASURES, start=1)
)
IQR_OUTLIER_REMOVAL = (
    f"WITH step0 AS (SELECT * FROM user_logs), {_OUTLIER_STEPS} SELECT * FROM step7"
)

MERGE_LOGS_WITH_PROFILES = """
    SELECT * FROM user_logs LEFT JOIN members_profile USING (msno) LEFT JOIN churn_logs USING (msno)"""

MERGE_PROFILE_SNAPSHOTS = f"""
    SELECT coalesce(x.msno, y.msno) AS msno,
        CASE WHEN y.msno IS NULL THEN 'old' WHEN x.msno IS NULL THEN 'new' ELSE 'both' END AS found_in,
        {expand_template("x.@ AS @_x", _PROFILE_VALUES)}, {expand_template("y.@ AS @_y", _PROFILE_VALUES)}
    FROM members_profile x FULL JOIN members_profile_new y ON x.msno = y.msno"""

MEMBER_LISTENING_STATS = f"""
    SELECT msno, count(dated) AS date_count, count(DISTINCT dated) AS date_nunique,
        min(dated) AS date_min, max(dated) AS date_max,
        coalesce(sum(num_25), 0)::BIGINT AS num_25_sum, coalesce(sum(num_100), 0)::BIGINT AS num_100_sum,
        stddev_samp(num_100) AS num_100_std, avg(num_unq) AS num_unq_mean, max(num_unq) AS num_unq_max,
        coalesce(sum(secs), 0) AS total_secs_sum, min(secs) AS total_secs_min, stddev_samp(secs) AS total_secs_std
    FROM (SELECT *, {day("date")} AS dated, {finite("total_secs")} AS secs FROM user_logs)
    WHERE msno IS NOT NULL GROUP BY msno"""

_MEAN_DATE = f"DATE '1970-01-01' + floor(avg({day('@')} - DATE '1970-01-01'))::INT AS @"
_MEANS = (
    expand_template(_MEAN_DATE if name in RAW_DATE_COLUMNS else "avg(@) AS @", [name])
    for name in TRANSACTIONS
    if name != "msno"
)
MEMBER_PAYMENT_MEANS = f"SELECT msno, {', '.join(_MEANS)} FROM transactions_logs WHERE msno IS NOT NULL GROUP BY msno"

MEMBER_LOOKUP = """
    SELECT * FROM transactions_logs
    WHERE msno = (
        SELECT msno FROM transactions_logs WHERE msno IS NOT NULL GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1)"""
