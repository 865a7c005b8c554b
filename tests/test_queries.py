"""Check queries against their reference SQL, where available, and the physical plans of the most expensive ones."""

import importlib
import inspect
import re

import pytest

from stayline.queries import cleaning, deliveries, exploration, features
from tests.support import assert_matches_sql, physical_plan

QUERY_MODULES = (
    "cleaning",
    "deliveries",
    "drift",
    "evaluation",
    "exploration",
    "features",
    "preparation",
)


def discover_queries_with_sql():
    for module_name in QUERY_MODULES:
        query_module, sql_module = (
            importlib.import_module(f"stayline.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    result_df = query(spark, tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert_matches_sql(result_df, sql, tables)


def test_logs_are_partially_aggregated_before_single_shuffle(spark, tables):
    plan = physical_plan(features.wide_features(spark, tables))
    assert re.search(
        r"Exchange hashpartitioning\(msno#\d+, .*\n.*HashAggregate.*partial_avg\(num_25",
        plan,
    )
    assert len(re.findall(r"FileScan parquet \[msno#\d+,date#", plan)) == 1


def test_feature_joins_reuse_aggregation_partitioning(spark, tables, many_partitions):
    # One shuffle each for profiles, labels, listening and payment sums, plus two for the distinct counts.
    assert (
        physical_plan(features.wide_features(spark, tables)).count(
            "Exchange hashpartitioning"
        )
        == 6
    )


def test_date_and_key_filters_are_pushed_down(spark, tables):
    plan = physical_plan(deliveries.new_period_window_logs(spark, tables))
    assert "GreaterThanOrEqual(date,20170301)" in plan
    assert "EqualTo(msno,blank)" in physical_plan(
        cleaning.member_lookup(spark, tables, "blank")
    )


def test_top_values_are_limited_before_final_shuffle(spark, tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(exploration.profile_top_values(spark, tables)),
    )
