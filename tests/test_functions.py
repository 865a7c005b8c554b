import csv
import datetime as dt
import itertools
import math

import pytest

from stayline.functions import dates, numeric, text
from stayline.functions.sql import literal, quote
from tests.support import INF, NAN, assert_same_rows, column, create_df


def assert_expression_results(spark, expression, schema, cases):
    """Check a SQL expression against test cases, each given as `(*inputs, expected)`."""
    indexed_cases = [(i, *case) for i, case in enumerate(cases)]
    input_df = create_df(
        spark, (case[:-1] for case in indexed_cases), f"number int, {schema}"
    )
    assert_same_rows(
        input_df.selectExpr("number", expression),
        [(case[0], case[-1]) for case in indexed_cases],
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_date_from_int_matches_python_dates(spark, either_ansi_mode):
    def get_expected_date(year, month, day):
        try:
            return dt.date(year, month, day) if year >= 1000 else None
        except ValueError:
            return None

    parts = itertools.product(
        (-2016, 0, 999, 1900, 2000, 2016, 2017, 9999, 10000),
        range(14),
        (0, 1, *range(28, 33)),
    )
    cases = [
        (year * 10000 + month * 100 + day, get_expected_date(year, month, day))
        for year, month, day in parts
    ]
    assert_expression_results(
        spark,
        dates.date_from_int("x"),
        "x bigint",
        [*cases, (None, None), (2**63 - 1, None), (-(2**63), None)],
    )


def test_date_from_string(spark, either_ansi_mode):
    valid = ("2017-03-06", " 20170306 ", "2017-03-06 23:59:59")
    invalid = (None, "", "2017-02-30", "2017-3-6", "2017-03-06 24:00:00")
    invalid += ("2017-03-06\n", "\t20170306", "0000-01-01", "2017")
    cases = [
        *((date_str, dt.date(2017, 3, 6)) for date_str in valid),
        *((date_str, None) for date_str in invalid),
    ]
    assert_expression_results(spark, dates.date_from_string("x"), "x string", cases)


def test_natural_log(spark):
    cases = [(0.0, 0.0), (INF, 0.0), (1.0, 0.0), (math.e, 1.0), (0.5, -math.log(2))]
    assert_expression_results(
        spark,
        numeric.natural_log("x"),
        "x double",
        [*cases, *((x, None) for x in (-1.0, -INF, NAN, None))],
    )
    assert_expression_results(
        spark,
        numeric.natural_log("x", infinite_as=None),
        "x double",
        [(0.0, -INF), (INF, INF)],
    )


def test_division_by_zero(spark, either_ansi_mode):
    cases = [
        (10, 4, 2.5),
        (3, 0, INF),
        (-3, 0, -INF),
        (0, 0, None),
        (None, 0, None),
        (1, None, None),
    ]
    assert_expression_results(
        spark, numeric.apply_operator("a", "/", "b"), "a bigint, b bigint", cases
    )


def test_percent_change(spark, either_ansi_mode):
    cases = [
        (5, 5, 0.0),
        (0, 0, 0.0),
        (5, 0, INF),
        (5, 4, 25.0),
        (5, -4, -225.0),
        (None, 0, None),
        (5, None, None),
    ]
    assert_expression_results(
        spark, numeric.percent_change("new", "old"), "new double, old double", cases
    )


def test_split_csv_line_matches_standard_library(spark):
    lines = [
        "".join(fragments)
        for fragments in itertools.product(["a", '"b,""c"""', '""', ",", " "], repeat=4)
    ]
    lines = [
        line
        for line in lines
        if '""""' not in line and '"a"' not in line and '" "' not in line
    ]
    lines += ['"never closed, at all', 'mid"dle,quote']
    cases = []
    for line in lines:
        try:
            cases.append((line, next(csv.reader([line], strict="never" not in line))))
        except csv.Error:
            continue
    assert len(cases) > 200
    assert_expression_results(spark, text.split_csv_line("x"), "x string", cases)


def test_parse_predicted_class(spark):
    cases = [
        ("1 - churn", 1),
        (" 1 - churn", 1),
        ("0", 0),
        ("2 - unsure", 2),
        ("1-churn", None),
        ("", None),
    ]
    assert_expression_results(spark, text.parse_predicted_class("x"), "x string", cases)


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    values = [
        "it's",
        "a\\b",
        "${spark.app.name}",
        "é\n",
        "",
        -(2**63),
        1e-320,
        -INF,
        None,
        True,
        dt.date(1, 2, 3),
    ]
    [row] = spark.range(1).selectExpr(*map(literal, values)).collect()
    assert list(row) == values
    assert column(spark.range(1).selectExpr(f"1 AS {quote('a.`b')}"), "a.`b") == [1]
