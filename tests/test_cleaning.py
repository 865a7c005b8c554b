import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException

from stayline.operators import calendar, cleaning, drift, narrowing, profiling
from stayline.operators.encoding import (
    build_category_table,
    fit_categories,
    with_dummies,
)
from stayline.operators.grouping import summarize
from stayline.operators.outliers import remove_outliers
from stayline.queries.deliveries import date_validation
from tests.support import INF, NAN, assert_same_rows, column, create_df


def test_fill_missing_imputes_mean_and_mode(spark):
    rows = [
        (1.0, "b", None),
        (NAN, "a", None),
        (4.0, "b", None),
        (None, "a", None),
        (1.0, None, None),
    ]
    filled_df = cleaning.fill_missing(
        create_df(spark, rows, "x double, y string, z int"), mean=["x"], mode=["y", "z"]
    )
    assert_same_rows(
        filled_df,
        [
            (1.0, "b", None),
            (2.0, "a", None),
            (4.0, "b", None),
            (2.0, "a", None),
            (1.0, "a", None),
        ],
    )


def test_strict_encoding_and_casting_raise_descriptive_errors(spark):
    df = create_df(spark, [("7",), ("seven",)], "x string")
    with pytest.raises(SparkRuntimeException, match="unmapped value in x: seven"):
        cleaning.encode_labels(df, "x", {"7": 0}).collect()
    with pytest.raises(SparkRuntimeException, match="x holds a value that is no int"):
        cleaning.cast_columns(df, {"x": "int"}).collect()
    assert column(cleaning.cast_columns(df, {"x": "int"}, strict=False), "x") == [
        7,
        None,
    ]


def test_encodes_numeric_labels(spark):
    df = create_df(spark, [(3,), (4,), (None,)], "x bigint")
    assert column(cleaning.encode_labels(df, "x", {3: 0}, strict=False), "x") == [
        0,
        None,
        None,
    ]


def test_int_cast_truncates_and_preserves_nulls(spark):
    df = create_df(spark, [(1.9,), (-1.9,), (NAN,), (None,)], "x double")
    assert column(cleaning.cast_columns(df, {"x": "int"}), "x") == [1, -1, None, None]


def test_replace_values(spark):
    df = create_df(spark, [(INF,), (None,), (2.0,)], "x double")
    assert column(cleaning.replace_values(df, "x", [INF, None], 0.0), "x") == [
        0.0,
        0.0,
        2.0,
    ]


def test_durations_between_timestamps(spark):
    df = create_df(
        spark,
        [(dt.date(2017, 3, 25), dt.datetime(2017, 3, 26, 12))],
        "a date, b timestamp_ntz",
    )
    units = {unit: unit for unit in ("days", "hours", "minutes", "seconds")}
    assert_same_rows(
        calendar.with_durations(df, "a", "b", units).select(*units),
        [(1.5, 36.0, 2160.0, 129600.0)],
    )


def test_outlier_filters_are_applied_sequentially(spark):
    rows = [
        (1, 1.0),
        (2, 1.0),
        (3, 1.0),
        (4, 1.0),
        (3, 9.0),
        (100, 9.0),
        (None, 9.0),
        (2, NAN),
    ]
    filtered_df, steps = remove_outliers(create_df(spark, rows, "a bigint, b double"))
    assert_same_rows(filtered_df, rows[:4])
    assert [step.rows_before for step in steps] == [8, 6]


def test_downcasting_at_type_boundaries(spark):
    rows = [(-128, -129, 0, 0, None), (127, 127, 32768, 2**31, None)]
    downcast_df = narrowing.narrow(
        create_df(spark, rows, "a bigint, b bigint, c bigint, d bigint, e bigint")
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(downcast_df, rows)


def test_dummy_encoding_applies_fitted_categories_to_new_data(spark, store):
    train_df = create_df(spark, [(3, "x"), (10, "x"), (4, None)], "a int, b string")
    assert fit_categories(train_df, ["a", "b"], most=4) == {
        "a": ["10", "3", "4"],
        "b": ["x"],
    }
    categories_df = store.write(
        "categories", build_category_table(train_df, ["a", "b"])
    )
    encoded_df = with_dummies(
        create_df(spark, [(4, "x"), (99, "y")], "a int, b string"),
        ["a", "b"],
        categories_df,
    )
    assert_same_rows(encoded_df, [([0, 1], []), ([0, 0], [])])


def test_dummy_encoding_supports_high_cardinality(spark, store):
    codes_df = spark.range(1_000_000, 1_150_000).toDF("code")
    categories_df = store.write("categories", build_category_table(codes_df, ["code"]))
    encoded_df = with_dummies(
        codes_df.filter("code = 1123456"), ["code"], categories_df
    )
    assert_same_rows(
        encoded_df.selectExpr("size(code_dummies)", "array_position(code_dummies, 1)"),
        [(149_999, 123_456)],
    )


def test_single_precision_cast_rounds(spark):
    cast_df = cleaning.cast_columns(
        create_df(spark, [(16_777_217.0,), (None,)], "x double"), {"x": "float32"}
    )
    assert cast_df.dtypes == [("x", "float")] and column(cast_df, "x") == [
        16_777_216.0,
        None,
    ]


def test_drift_actions_at_threshold_boundaries(spark):
    actions = {
        0.0: "none",
        10.0: "none",
        10.01: "retrain",
        20.0: "retrain",
        20.01: "retune",
        30.0: "retune",
    }
    actions |= dict.fromkeys((30.01, -1.0, INF, None), "manual")
    means_df = create_df(
        spark, [(value, None) for value in actions], "a double, b double"
    )
    assert_same_rows(
        drift.with_drift_action(means_df, ["a", "b"]).select("drift", "action"),
        actions.items(),
    )


def test_strict_date_validation_reports_invalid_columns(spark, tables):
    with pytest.raises(calendar.InvalidDatesError, match=r"user_logs_new\.date"):
        date_validation(spark, tables, strict=True)
    parsed_df = calendar.parse_dates(
        create_df(spark, [(20170301,), (None,)], "x int"), ["x"], strict=True
    )
    assert column(parsed_df, "x") == [dt.date(2017, 3, 1), None]


@pytest.mark.parametrize(
    ("misuse", "complaint"),
    [
        (lambda df: cleaning.log_scale(df, ["absent"]), "lacks the columns absent"),
        (
            lambda df: cleaning.with_arithmetic(df, "x", "x", {"y": "%"}),
            "unknown operator",
        ),
        (lambda df: cleaning.cast_columns(df, {"x": "complex"}), "unknown type"),
        (
            lambda df: calendar.with_durations(df, "day", "day", {"y": "weeks"}),
            "unknown unit",
        ),
        (
            lambda df: summarize(df, "x", {"absent": ["sum"]}),
            "lacks the columns absent",
        ),
        (lambda df: summarize(df, "day", {"x": ["median"]}), "unknown statistics"),
        (
            lambda df: profiling.compute_value_frequencies(df, ["day"]),
            "neither numeric nor text",
        ),
        (
            lambda df: drift.compute_column_metrics(df, ["x"], ["median"]),
            "unknown drift metrics",
        ),
    ],
)
def test_invalid_arguments_raise_value_error(spark, misuse, complaint):
    with pytest.raises(ValueError, match=complaint):
        misuse(create_df(spark, [(1, None)], "x int, day date"))
