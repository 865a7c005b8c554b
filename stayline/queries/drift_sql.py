"""DuckDB reference queries for ``drift``."""

from stayline.queries.features_sql import MERGED_HISTORY, MERGED_NEW_PERIOD
from stayline.queries.shared_sql import unpivot_columns, day, expand_template, union
from stayline.schemas import LISTENING_MEASURES, MODEL_FEATURES, PAYMENT_MEASURES

_SOURCES = (
    ("user_logs", "date", LISTENING_MEASURES),
    ("transactions_logs", "transaction_date", PAYMENT_MEASURES),
)
_METRICS = (("std", "stddev_samp"), ("mean", "avg"))

OLD_VALUES, NEW_VALUES = (
    union(
        unpivot_columns(
            table + suffix, columns, f"'{table}' AS source, {day(date_column)} AS day"
        )
        for table, date_column, columns in _SOURCES
    )
    for suffix in ("", "_new")
)
BASELINE_STDDEVS = f"SELECT source, column_name, stddev_samp(value) AS old_value FROM ({OLD_VALUES}) GROUP BY ALL"
IN_MARCH = "day BETWEEN DATE '2017-03-01' AND DATE '2017-03-31'"

PERCENT_CHANGE = """
    CASE WHEN new_value = old_value THEN 0 WHEN old_value = 0 AND new_value IS NOT NULL THEN 'inf'::DOUBLE
        ELSE 100 * abs(new_value - old_value) / old_value END AS prcnt_difference"""


def verdicts(changes_sql: str, group_by: str = "") -> str:
    """Build a query for the mean percent changes and the recommended action, per group or overall."""
    mean_template = """
        CASE WHEN count(*) FILTER (WHERE source = '@') = count(prcnt_difference) FILTER (WHERE source = '@')
            THEN avg(prcnt_difference) FILTER (WHERE source = '@') END"""
    return f"""
        SELECT *, coalesce((drift_userlog + drift_transaction) / 2, drift_userlog, drift_transaction) AS drift,
            CASE WHEN drift < 0 THEN 'manual' WHEN drift <= 10 THEN 'none' WHEN drift <= 20 THEN 'retrain'
                WHEN drift <= 30 THEN 'retune' ELSE 'manual' END AS action
        FROM (
            SELECT {group_by + "," if group_by else ""} {expand_template(mean_template, ["user_logs"])} AS drift_userlog,
                {expand_template(mean_template, ["transactions_logs"])} AS drift_transaction
            FROM ({changes_sql}) GROUP BY ALL)"""


def _build_stddev_changes_sql(date_series_args: str, date_predicate: str) -> str:
    """Build a query for the change in standard deviation per ``run_date``, over new rows matching ``date_predicate``."""
    return f"""
        SELECT run_date, old.source, old.column_name, old_value, stddev_samp(value) AS new_value, {PERCENT_CHANGE}
        FROM (SELECT *, unnest(generate_series({date_series_args}))::DATE AS run_date FROM ({BASELINE_STDDEVS})) old
        LEFT JOIN ({NEW_VALUES}) new ON new.source = old.source AND new.column_name = old.column_name AND {date_predicate}
        GROUP BY 1, 2, 3, 4"""


DRIFT_BY_COLUMN = union(
    f"""SELECT source, column_name, '{metric}' AS metric, old_value, new_value, {PERCENT_CHANGE}
        FROM (SELECT source, column_name, {agg_func}(value) AS old_value FROM ({OLD_VALUES}) GROUP BY ALL)
        LEFT JOIN (
            SELECT source, column_name, {agg_func}(value) AS new_value FROM ({NEW_VALUES}) WHERE {IN_MARCH}
            GROUP BY ALL) USING (source, column_name)"""
    for metric, agg_func in _METRICS
)

DRIFT_WEEKLY_HISTORY = _build_stddev_changes_sql(
    "DATE '2017-03-07', DATE '2017-03-28', INTERVAL 7 DAY",
    "day BETWEEN run_date - 7 AND run_date - 1",
)

DRIFT_DAILY_DECISIONS = verdicts(
    _build_stddev_changes_sql(
        "DATE '2017-03-01', DATE '2017-03-31', INTERVAL 1 DAY", "day = run_date"
    ),
    "run_date AS day",
)

_FEATURE_CHANGES = union(
    f"""SELECT column_name AS feature, '{metric}' AS metric, old_value, new_value, {PERCENT_CHANGE}
        FROM (SELECT column_name, {agg_func}(value) AS old_value FROM ({unpivot_columns("old", MODEL_FEATURES)}) GROUP BY ALL)
        LEFT JOIN (
            SELECT column_name, {agg_func}(value) AS new_value FROM ({unpivot_columns("new", MODEL_FEATURES)}) GROUP BY ALL)
            USING (column_name)"""
    for metric, agg_func in _METRICS
)
DRIFT_OF_FEATURES = f"""
    WITH old AS MATERIALIZED ({MERGED_HISTORY}), new AS MATERIALIZED ({MERGED_NEW_PERIOD}) {_FEATURE_CHANGES}"""
