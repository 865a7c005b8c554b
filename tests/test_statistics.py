"""Check quantiles, correlations, curves and estimates against brute-force results."""

import itertools
import math

import numpy as np
import pytest

from stayline.operators import curves, profiling
from stayline.operators.correlation import correlations
from stayline.operators.quantiles import compute_distributions
from stayline.plans.profile_report import write_reports
from stayline.queries import (
    cleaning,
    evaluation,
    evaluation_sql,
    exploration,
    features_sql,
)
from stayline.queries.shared_sql import day
from stayline.schemas import LISTENING_MEASURES
from stayline.sources.tables import read_table
from tests.support import INF, NAN, assert_same_rows, connect_duckdb, create_df

PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)


def is_within_rank_tolerance(
    estimate: float, values: np.ndarray, p: float, tolerance: float
) -> bool:
    ranks = [
        math.floor((p - tolerance) * (len(values) - 1)),
        math.ceil((p + tolerance) * (len(values) - 1)),
    ]
    low, high = np.sort(values)[np.clip(ranks, 0, len(values) - 1)]
    return low - 1e-9 <= estimate <= high + 1e-9


@pytest.fixture(scope="module")
def shapes():
    rng = np.random.default_rng(0)
    return {
        "counts": rng.poisson(3, 4000).astype(float),
        "wide": rng.standard_cauchy(4000) ** 9,
        "crowded": 1e9 + rng.random(4000) / 1e3,
        "tiny": rng.normal(size=4000) * 1e-30,
        "spike": np.where(rng.random(4000) < 0.6, 1234.5, rng.normal(1234.5, 1, 4000)),
    }


@pytest.mark.parametrize("tolerance", [0.0, 0.01])
def test_summary_statistics_on_edge_case_distributions(spark, shapes, tolerance):
    rows = [
        *zip(*shapes.values()),
        *([invalid_value] * len(shapes) for invalid_value in (None, NAN, INF)),
    ]
    df = create_df(spark, rows, dict.fromkeys(shapes, "double"))
    stats = compute_distributions(
        df,
        profiling.build_finite_value_exprs(df, shapes) | {"none": "double(NULL)"},
        PROBABILITIES,
        tolerance,
    )
    assert stats["none"].size == 0 and set(stats["none"].quantiles) == {None}
    for name, values in shapes.items():
        assert (stats[name].size, stats[name].low, stats[name].high) == (
            4000,
            values.min(),
            values.max(),
        )
        assert stats[name].missing == 3
        assert stats[name].mean == pytest.approx(values.mean(), rel=1e-9, abs=0)
        assert all(
            is_within_rank_tolerance(estimate, values, p, tolerance)
            for estimate, p in zip(stats[name].quantiles, PROBABILITIES)
        )
        if not tolerance:
            assert stats[name].quantiles == pytest.approx(
                np.quantile(values, PROBABILITIES), rel=1e-11, abs=0
            )


def test_approximate_quartiles_and_iqr_fences(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    logs = read_table(spark, data_dir, "user_logs").toArrow().to_pandas()
    for row in exploration.describe_quartiles_approx(spark, data_dir).collect():
        values = logs[row.column_name].dropna().to_numpy()
        if row.scale == "log":
            values = np.log(np.where(values == 0, 1, values)[values >= 0])
        assert (row.value_count, row.mean) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert all(
            is_within_rank_tolerance(row[name], values, p, 0.001)
            for name, p in profiling.QUARTILES.items()
        )

    steps = sorted(cleaning.iqr_fences_approx(spark, data_dir).collect())
    assert tuple(step.column_name for step in steps) == LISTENING_MEASURES
    for step in steps:
        values = logs[step.column_name].dropna().to_numpy()
        assert step.rows_before == len(logs)
        assert is_within_rank_tolerance(
            step.q1, values, 0.25, 0.001
        ) and is_within_rank_tolerance(step.q3, values, 0.75, 0.001)
        logs = logs[logs[step.column_name].between(step.lower_limit, step.upper_limit)]
        assert step.rows_after == len(logs)


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=600)
    missing_mask = rng.random(600) < 0.3
    columns = {
        "far": 1e7 + base,
        "gappy": np.where(missing_mask, NAN, base + rng.normal(size=600)),
        "constant_beside_gappy": np.where(missing_mask, 1e9 * base, 0.1),
        "small_beside_gappy": np.where(missing_mask, 1e12, base),
        "constant": np.full(600, 0.1),
        "absent": np.full(600, INF),
    }
    df = create_df(
        spark, zip(*columns.values()), dict.fromkeys(columns, "double")
    ).repartition(3)
    actual = {row[:2]: row[2:] for row in correlations(df, list(columns)).collect()}
    for a, b in itertools.combinations(columns, 2):
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][both_finite]
        y = columns[b][both_finite]
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        assert actual[a, b] == (
            both_finite.sum(),
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8) if has_variance else None,
        )


def test_roc_auc_matches_pairwise_concordance(spark, many_partitions):
    rng = np.random.default_rng(2)
    labels = (rng.random(3000) < 0.1).astype(int)
    signal = labels + rng.normal(size=3000)
    scores = {
        "spread": signal**7,
        "crowded": 0.5 + signal / 1e12,
        "tied": np.floor(signal),
        "equal": signal * 0 + 1,
    }
    rows = [
        (name, label, score)
        for name, values in scores.items()
        for label, score in zip(labels, values)
    ]
    df = create_df(
        spark, [*rows, ("one class", 1, 0.5)], "model string, label int, score double"
    )

    def compute_pairwise_auc(values):
        return float(
            (np.sign(values[labels == 1, None] - values[labels == 0]).mean() + 1) / 2
        )

    exact_auc = {
        name: compute_pairwise_auc(values) for name, values in scores.items()
    } | {"one class": None}
    assert_same_rows(
        curves.compute_roc_auc(df, "label", "score", ["model"]), exact_auc.items()
    )
    estimates_df = curves.approximate_roc_auc(
        df.repartition(40), "label", "score", ["model"]
    )
    estimates = {row.model: row for row in estimates_df.collect()}
    assert {name: row.auc_estimate for name, row in estimates.items()} == pytest.approx(
        exact_auc, abs=0.002
    )
    assert estimates["equal"][1:] == (labels.sum(), 3000 - labels.sum(), 0.5)


def test_distinct_member_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    logs = spark.range(90_000).selectExpr(
        "string(id % 60000) AS msno", "IF(id < 70000, 20170301, 0) AS date"
    )
    estimates, estimates_with_duplicates = (
        dict(
            profiling.estimate_monthly_counts(df, "msno", "date")
            .select("month", "member_estimate")
            .collect()
        )
        for df in (logs, logs.union(logs).repartition(20))
    )
    assert estimates == estimates_with_duplicates
    assert estimates == pytest.approx({"2017-03": 60_000, "all": 60_000}, rel=0.05)


def test_auc_and_distinct_count_estimates_are_close_to_duckdb(spark, tables):
    exact_auc = dict(
        connect_duckdb(tables)
        .sql(f"SELECT model_name, auc FROM ({evaluation_sql.ROC_CURVE})")
        .fetchall()
    )
    auc_df = evaluation.auc_approx(spark, tables).select("model_name", "auc_estimate")
    assert dict(auc_df.collect()) == pytest.approx(exact_auc, abs=0.005)

    monthly_logs = connect_duckdb(tables).sql(
        f"""
        SELECT unnest([strftime({day("date")}, '%Y-%m'), 'all']) AS month, msno FROM user_logs"""
    )
    exact_counts = (
        monthly_logs.filter("month IS NOT NULL")
        .aggregate("month, count(*), count(DISTINCT msno)")
        .fetchall()
    )
    estimates_df = exploration.distinct_members_approx(spark, tables).where(
        "table_name = 'user_logs'"
    )
    assert {row.month: row[2:] for row in estimates_df.collect()} == {
        month: (row_count, pytest.approx(member_count, abs=2))
        for month, row_count, member_count in exact_counts
    }


def test_profile_report_lists_warnings_and_escapes_html(spark, tmp_path):
    # The keys contain synthetic markup to check that data cannot inject HTML into the report.
    rows = [
        (f"<script>{i}", float(i), 2.0 * i, None if i % 2 else 0) for i in range(20)
    ]
    df = create_df(spark, rows, "msno string, a double, b double, c int")
    warnings = dict(
        write_reports({"t": df}, "msno", str(tmp_path))
        .select("column_name", "warnings")
        .collect()
    )
    assert warnings == {
        "msno": "all values differ",
        "a": "",
        "b": "moves with a",
        "c": "constant; 10 of 20 missing; 10 of 20 are zero",
    }
    [html] = (path.read_text() for path in tmp_path.glob("t_*.html"))
    assert (
        "a against b" in html and "&lt;script&gt;0" in html and "<script>" not in html
    )


def test_profile_report_has_exact_statistics_and_all_column_pairs(
    spark, tables, tmp_path
):
    summary = exploration.profile_report(spark, tables, str(tmp_path))
    numeric_profiles = summary.where(
        "table_name = 'merged' AND kind = 'numeric'"
    ).collect()
    merged = connect_duckdb(tables).sql(features_sql.WIDE_FEATURES_JOB).df()
    for row in numeric_profiles:
        values = merged[row.column_name].astype(float)
        stats = [
            row[name]
            for name in (
                "value_count",
                "mean",
                "std",
                "min",
                "p25",
                "p50",
                "p75",
                "max",
            )
        ]
        assert stats == pytest.approx(list(values.describe()))
        assert (row.missing_count, row.zero_count) == (
            values.isna().sum(),
            (values == 0).sum(),
        )
    [html] = (path.read_text() for path in tmp_path.glob("merged_*.html"))
    assert (
        html.count(" against ") == math.comb(len(numeric_profiles), 2) > 400
        and len(list(tmp_path.glob("*.html"))) == 5
    )
