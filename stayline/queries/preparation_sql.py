"""DuckDB SQL equivalents of the ``preparation`` queries."""

from stayline.queries.cleaning_sql import CALENDAR_PARTS, TEXT_DATE_PARTS
from stayline.queries.features_sql import MERGED_HISTORY, MERGED_NEW_PERIOD
from stayline.queries.shared_sql import (
    unpivot_columns,
    correlations,
    expand_template,
    finite,
    standardised,
)
from stayline.schemas import (
    MODEL_FEATURES,
    SUMMARY_DATE_COLUMNS,
    SUMMARY_NUMERIC_COLUMNS,
)

_DATE_PART_COLUMNS = [
    f"{name}_{part}"
    for name in SUMMARY_DATE_COLUMNS
    for part in ("day", "month", "year", "weekday")
]
_HISTORY_SCALER_CTE = f"""
    scale AS MATERIALIZED (
        SELECT {expand_template("avg(@) AS @_centre, if(min(@) = max(@), 1, stddev_pop(@)) AS @_unit", MODEL_FEATURES)}
        FROM ({MERGED_HISTORY}))"""
_HISTORY_SCALED_FEATURES = expand_template(
    f"({finite('@')} - (SELECT @_centre FROM scale)) / (SELECT @_unit FROM scale) AS @",
    MODEL_FEATURES,
)
_CATEGORIES = "(SELECT list_sort(list_distinct(list(@::VARCHAR)))[2:] FROM members_profile) AS @_categories"
_DUMMIES = "list_transform(@_categories, lambda category: coalesce(category = @::VARCHAR, FALSE)::INT) AS @_dummies"
_CATEGORY_COLUMNS = ("city", "gender", "registered_via")

SCALED_FEATURES = expand_template(standardised("@") + " AS @", MODEL_FEATURES)

MODEL_MATRIX_WITH_DATES = f"""
    SELECT msno, {SCALED_FEATURES}, {expand_template(CALENDAR_PARTS, SUMMARY_DATE_COLUMNS)}, is_churn FROM ({MERGED_HISTORY})"""

INFERENCE_MATRIX = f"WITH {_HISTORY_SCALER_CTE} SELECT msno, {_HISTORY_SCALED_FEATURES} FROM ({MERGED_NEW_PERIOD})"

UNSEEN_PREPARATION = f"WITH {_HISTORY_SCALER_CTE} SELECT row_id, msno, {_HISTORY_SCALED_FEATURES} FROM unseen_uploads"

UNSEEN_PREPARATION_REFIT = f"""
    SELECT row_id, upload_id, msno, {expand_template(standardised("@", "PARTITION BY upload_id") + " AS @", MODEL_FEATURES)}
    FROM (SELECT row_id, upload_id, msno, {expand_template(finite("@") + " AS @", MODEL_FEATURES)} FROM unseen_uploads)"""

TRAINER_PREPARATION = f"""
    WITH used AS MATERIALIZED (
        SELECT * FROM unseen_uploads JOIN ({TEXT_DATE_PARTS}) USING (row_id) WHERE is_churn IN (0, 1))
    SELECT row_id, column_name AS feature, {standardised("value", "PARTITION BY column_name")} AS value
    FROM ({unpivot_columns("used", [*SUMMARY_NUMERIC_COLUMNS, *_DATE_PART_COLUMNS], "row_id")})
    WHERE column_name NOT IN (
        SELECT column_b FROM ({correlations("used", SUMMARY_NUMERIC_COLUMNS, "row_id")}) WHERE abs_corr > 0.9)"""

CORRELATED_FEATURE_FILTER = f"""
    WITH merged AS MATERIALIZED ({MERGED_HISTORY})
    SELECT feature, list_position({list(MODEL_FEATURES)}, feature)::INT AS position, max(abs_corr) AS max_abs_corr,
        coalesce(max(abs_corr) > 0.9, FALSE) AS drop_at_90, coalesce(max(abs_corr) > 0.95, FALSE) AS drop_at_95
    FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature)
    LEFT JOIN ({correlations("merged", MODEL_FEATURES, "msno")}) ON column_b = feature
    GROUP BY feature"""

ONE_HOT_DROP_FIRST = f"""
    SELECT msno, {expand_template(_DUMMIES, _CATEGORY_COLUMNS)}
    FROM (SELECT *, {expand_template(_CATEGORIES, _CATEGORY_COLUMNS)} FROM members_profile)"""
