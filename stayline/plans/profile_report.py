"""HTML data profiling reports. Statistics are computed in Spark and only the results are collected for rendering."""

import datetime as dt
import html
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from stayline.operators import profiling
from stayline.operators.correlation import correlations
from stayline.operators.frames import NUMERIC_TYPES, get_columns_of_type
from stayline.operators.interactions import compute_joint_histograms
from stayline.operators.sampling import sample_rows
from stayline.operators.value_counts import ValueCounts
from stayline.runtime import concurrent_map, run_concurrently, materialize
from stayline.sources.files import HadoopFileSystem
from stayline.sources.tables import create_inline_table

_TOP_VALUES = 5
_EXAMPLE_COUNT = 5
_HISTOGRAM_BINS = 20
_INTERACTION_BINS = 10

# Warning thresholds for the missing fraction, zero fraction and absolute correlation.
_HIGH_MISSING_THRESHOLD = 0.05
_HIGH_ZEROS_THRESHOLD = 0.25
_HIGH_CORRELATION_THRESHOLD = 0.9

_STYLE = (
    "body{font-family:sans-serif;margin:2em}table{border-collapse:collapse;margin:1em 0}"
    "td,th{border:1px solid #ccc;padding:.2em .6em;text-align:right}"
)
_SUMMARY_SCHEMA = {
    **dict.fromkeys(("table_name", "column_name", "kind"), "string"),
    **dict.fromkeys(
        (
            "value_count",
            "missing_count",
            "distinct_count",
            "zero_count",
            "negative_count",
        ),
        "bigint",
    ),
    **dict.fromkeys(("mean", "std", "min", *profiling.QUARTILES, "max"), "double"),
    "warnings": "string",
}


@dataclass(frozen=True)
class Profile:
    """Statistics for one table. The profile's size scales with the column count, not the row count."""

    shape: Row
    columns: list[Row]
    top_values: list[Row]
    examples: list[Row]
    histograms: list[Row]
    correlations: list[Row]
    interactions: list[Row]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Profile":
        """Compute exact statistics in four scans: duplicate rows, value counts, correlations and interactions."""
        numeric_columns = get_columns_of_type(df, NUMERIC_TYPES)
        [overview], value_counts, examples, correlation_pairs = run_concurrently(
            df.sparkSession,
            lambda: profiling.overview(df, key).collect(),
            lambda: ValueCounts(df),
            lambda: df.take(_EXAMPLE_COUNT),
            lambda: (
                correlations(df, numeric_columns)
                .filter("correlation IS NOT NULL")
                .collect()
                if len(numeric_columns) > 1
                else []
            ),
        )
        stats_df = value_counts.figures().selectExpr(
            "*", f"{overview.row_count} - value_count AS missing_count"
        )
        column_stats = stats_df.select(*list(_SUMMARY_SCHEMA)[1:-1]).collect()
        ranges = {
            column.column_name: (column["min"], column["max"])
            for column in column_stats
            if column["min"] is not None
        }
        top_values, histograms, interactions = run_concurrently(
            df.sparkSession,
            value_counts.top_values(_TOP_VALUES).collect,
            value_counts.histograms(ranges, _HISTOGRAM_BINS).collect,
            compute_joint_histograms(df, _INTERACTION_BINS, ranges).collect,
        )
        correlation_pairs.sort(key=lambda pair: -abs(pair.correlation))
        return cls(
            overview,
            column_stats,
            sorted(top_values),
            examples,
            sorted(histograms),
            correlation_pairs,
            sorted(interactions),
        )

    def warnings(self, column: Row) -> list[str]:
        """Return the data quality warnings for a column."""
        row_count = self.shape.row_count
        checks = {
            "constant": column.distinct_count == 1,
            "all values differ": column.kind == "text"
            and column.distinct_count == row_count > 1,
            f"{column.missing_count} of {row_count} missing": column.missing_count
            > _HIGH_MISSING_THRESHOLD * row_count,
            f"{column.zero_count} of {row_count} are zero": (column.zero_count or 0)
            > _HIGH_ZEROS_THRESHOLD * row_count,
            f"{column.negative_count} negative": bool(column.negative_count),
        }
        correlation_warnings = [
            f"moves with {pair.column_a}"
            for pair in self.correlations
            if pair.column_b == column.column_name
            and abs(pair.correlation) > _HIGH_CORRELATION_THRESHOLD
        ]
        return [warning for warning, applies in checks.items() if applies] + sorted(
            correlation_warnings
        )


def write_reports(
    tables: Mapping[str, DataFrame],
    key: str,
    output_dir: str,
    sample_fraction: float | None = None,
) -> DataFrame:
    """Write a ``<table>_<run time>.html`` profile for each table, optionally sampling its rows.

    Returns a summary with one row per table and column.
    """
    spark = next(iter(tables.values())).sparkSession
    fs = HadoopFileSystem(spark, output_dir)
    run_time = dt.datetime.now(dt.UTC)

    def write_report(name: str) -> list[tuple]:
        df = (
            tables[name]
            if sample_fraction is None
            else materialize(sample_rows(tables[name], sample_fraction))
        )
        profile = Profile.of(df, key)
        fs.create_text(
            f"{output_dir}/{name}_{run_time:%Y%m%dT%H%M%S}.html",
            render_report(name, profile),
        )
        return [
            (name, *column, "; ".join(profile.warnings(column)))
            for column in profile.columns
        ]

    return create_inline_table(
        spark,
        (row for rows in concurrent_map(spark, write_report, tables) for row in rows),
        _SUMMARY_SCHEMA,
    )


def render_report(name: str, profile: Profile) -> str:
    """Render the profile as a self-contained HTML page."""
    warnings = [
        (column.column_name, warning)
        for column in profile.columns
        for warning in profile.warnings(column)
    ]
    if profile.shape.repeated_rows:
        warnings.append(
            ("(table)", f"{profile.shape.repeated_rows} rows repeat another")
        )
    sections = {
        "Overview": _rows([profile.shape]),
        "Warnings": _render_table(["column", "warning"], warnings),
        "Statistics": _rows(profile.columns),
        "Distributions": "".join(
            _render_distribution(profile, column.column_name)
            for column in profile.columns
        ),
        "Interactions": _render_interactions(profile.interactions),
        "Correlations": _rows(profile.correlations),
        "Examples": _rows(profile.examples),
    }
    menu = " | ".join(f'<a href="#{title}">{title}</a>' for title in sections)
    body = "".join(
        f'<h2 id="{title}">{title}</h2>{content}' for title, content in sections.items()
    )
    heading = f"Profile of {html.escape(name)}"
    return (
        f'<!doctype html><html lang="en"><head><meta charset="utf-8"><title>{heading}</title>'
        f"<style>{_STYLE}</style></head><body><h1>{heading}</h1><nav>{menu}</nav>{body}</body></html>"
    )


def _render_distribution(profile: Profile, column: str) -> str:
    tables = (
        [row for row in rows if row.column_name == column]
        for rows in (profile.top_values, profile.histograms)
    )
    return _render_collapsible(column, "".join(map(_rows, tables)))


def _render_interactions(cells: Sequence[Row]) -> str:
    grids = defaultdict(
        lambda: [[0] * _INTERACTION_BINS for _ in range(_INTERACTION_BINS)]
    )
    for cell in cells:
        grids[cell.column_a, cell.column_b][cell.bin_a][cell.bin_b] = cell.row_count
    header = ["bin", *map(str, range(_INTERACTION_BINS))]
    return "".join(
        _render_collapsible(
            f"{a} against {b}",
            _render_table(
                header, ([bin_index, *row] for bin_index, row in enumerate(grid))
            ),
        )
        for (a, b), grid in grids.items()
    )


def _render_collapsible(title: str, content: str) -> str:
    return f"<details><summary>{html.escape(title)}</summary>{content}</details>"


def _rows(rows: Sequence[Row]) -> str:
    return _render_table(list(rows[0].asDict()), rows) if rows else ""


def _render_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    def render_row(tag: str, values: Iterable) -> str:
        return (
            "<tr>"
            + "".join(
                f"<{tag}>{html.escape(_format_value(value))}</{tag}>"
                for value in values
            )
            + "</tr>"
        )

    return f"<table>{render_row('th', header)}{''.join(render_row('td', row) for row in rows)}</table>"


def _format_value(value: object) -> str:
    if isinstance(value, float):
        return f"{value:.6g}"
    return "" if value is None else str(value)
