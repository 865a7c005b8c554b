"""Per-key statistics that can be computed in batch, merged from stored partial aggregates, or maintained by a stream."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import alias_expressions, quote
from stayline.operators.frames import (
    FLOATING_TYPES,
    NUMERIC_TYPES,
    aggregate,
    get_columns_of_type,
    require_columns,
    with_columns,
)

STATISTICS = {
    "count": "count({})",
    "nunique": "count(DISTINCT {})",
    "sum": "coalesce(sum({}), 0)",
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "std": "stddev_samp({})",
}

# For each mergeable statistic: the partial aggregates it needs, and the final expression over the merged partials.
_MERGEABLE_STATISTICS = {
    "count": (["count"], "{count}"),
    "nunique": ([], "{nunique}"),
    "sum": (["sum"], "coalesce({sum}, 0)"),
    "mean": (["total", "count"], "try_divide({total}, {count})"),
    "min": (["min"], "{min}"),
    "max": (["max"], "{max}"),
}
_PARTIAL_AGGREGATES = {
    "count": "count({})",
    "sum": "sum({})",
    "total": "sum(double({}))",
    "min": "min({})",
    "max": "max({})",
}


def finite_values(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return with_columns(
        df,
        {
            name: finite_or_null(quote(name))
            for name in get_columns_of_type(df, FLOATING_TYPES)
        },
    )


@dataclass(frozen=True)
class AggregationSpec:
    """Statistics to compute per non-null ``key``.

    ``outputs`` maps each output name to its (statistic, column), and ``prepare`` derives those columns row
    by row. Every mode aggregates map-side first, so a hot key shuffles no more data than other keys.
    """

    key: str
    outputs: Mapping[str, tuple[str, str]]
    prepare: Callable[[DataFrame], DataFrame] = finite_values

    def __post_init__(self):
        unknown_statistics = {
            statistic for statistic, _ in self.outputs.values()
        } - STATISTICS.keys()
        if unknown_statistics:
            raise ValueError(
                f"unknown statistics {sorted(unknown_statistics)}; use {', '.join(STATISTICS)}"
            )

    def of(self, df: DataFrame, observed_df: DataFrame | None = None) -> DataFrame:
        """Aggregate ``df`` to one row per key.

        With multiple distinct counts, Spark expands every row along with all other aggregate inputs. These counts
        therefore run as a separate narrow aggregation, which is co-partitioned with the main one and joins without a shuffle.
        ``observed_df`` is ``df`` with an observation attached, and is used for the main scan only.
        """
        main_df = self._keyed(df if observed_df is None else observed_df)
        agg_exprs = self._results(STATISTICS)
        distinct_outputs = [
            name
            for name, (statistic, _) in self.outputs.items()
            if statistic == "nunique"
        ]
        if not 1 < len(distinct_outputs) < len(agg_exprs):
            return aggregate(main_df, [self.key], agg_exprs)
        distinct_counts_df = aggregate(
            self._keyed(df),
            [self.key],
            {name: agg_exprs.pop(name) for name in distinct_outputs},
        )
        return (
            aggregate(main_df, [self.key], agg_exprs)
            .join(distinct_counts_df, self.key)
            .select(self.key, *self.outputs)
        )

    @property
    def partial_keys(self) -> list[str]:
        """Grouping keys for partials: the key plus the distinct-count columns, so those counts stay exact when merged."""
        return [
            self.key,
            *sorted(
                {
                    column
                    for statistic, column in self.outputs.values()
                    if statistic == "nunique"
                }
            ),
        ]

    def partials(self, df: DataFrame) -> DataFrame:
        """Compute fixed-width partial aggregates (sum, count, min, max) that a store or stream can update incrementally."""
        partial_exprs = {
            name: _PARTIAL_AGGREGATES[partial].format(quote(column))
            for name, (partial, column) in self._parts().items()
        }
        return aggregate(self._keyed(df), self.partial_keys, partial_exprs)

    def fold(self, partials_df: DataFrame, extra_exprs: Mapping[str, str]) -> DataFrame:
        """Merge partial aggregates into a single set, appending the aggregates in ``extra_exprs``."""
        return aggregate(
            partials_df, self.partial_keys, {**self._merges(), **extra_exprs}
        )

    def from_partials(self, partials_df: DataFrame, folded: bool = False) -> DataFrame:
        """Finalize partial aggregates into one row per key. Set ``folded`` if they are already merged.

        One aggregation merges the sums and collects the distinct values, which the partials already contain. Merged
        partials without distinct counts already have one row per key, so they need no shuffle.
        """
        distinct_columns = {
            column
            for statistic, column in self.outputs.values()
            if statistic == "nunique"
        }
        if distinct_columns or not folded:
            distinct_count_exprs = {
                f"{column}__nunique": f"bigint(size(collect_set({quote(column)})))"
                for column in sorted(distinct_columns)
            }
            partials_df = aggregate(
                partials_df, [self.key], {**self._merges(), **distinct_count_exprs}
            )
        output_exprs = {
            name: _MERGEABLE_STATISTICS[statistic][1].format(
                **{
                    partial: quote(f"{column}__{partial}")
                    for partial in (*_PARTIAL_AGGREGATES, "nunique")
                }
            )
            for name, (statistic, column) in self.outputs.items()
        }
        return partials_df.selectExpr(quote(self.key), *alias_expressions(output_exprs))

    def _merges(self) -> dict[str, str]:
        merge_functions = {
            name: partial if partial in ("min", "max") else "sum"
            for name, (partial, _) in self._parts().items()
        }
        return {
            name: f"{function}({quote(name)})"
            for name, function in merge_functions.items()
        }

    def _parts(self) -> dict[str, tuple[str, str]]:
        if any(
            statistic not in _MERGEABLE_STATISTICS
            for statistic, _ in self.outputs.values()
        ):
            raise ValueError(
                f"only {', '.join(_MERGEABLE_STATISTICS)} can be merged from parts"
            )
        required_partials = [
            (partial, column)
            for statistic, column in self.outputs.values()
            for partial in _MERGEABLE_STATISTICS[statistic][0]
        ]
        return {
            f"{column}__{partial}": (partial, column)
            for partial, column in required_partials or [("count", self.key)]
        }

    def _keyed(self, df: DataFrame) -> DataFrame:
        df = self.prepare(df)
        require_columns(
            df, [self.key, *(column for _, column in self.outputs.values())]
        )
        return df.filter(f"{quote(self.key)} IS NOT NULL")

    def _results(self, templates: Mapping[str, str]) -> dict[str, str]:
        return {
            name: templates[statistic].format(quote(column))
            for name, (statistic, column) in self.outputs.items()
        }


def summarize(
    df: DataFrame, key: str, statistics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the listed statistics of each column per key, named ``<column>_<statistic>``.

    Null, NaN and infinite values are ignored.
    """
    outputs = {
        f"{column}_{name}": (name, column)
        for column, names in statistics.items()
        for name in names
    }
    return AggregationSpec(key, outputs).of(df)


def summarize_all(df: DataFrame, key: str, statistic: str = "mean") -> DataFrame:
    """Compute one statistic of every numeric column per key, keeping the original column names.

    The mean, minimum and maximum also apply to date columns; a mean date is rounded down to the day.
    """
    date_columns = (
        get_columns_of_type(df, ["date"], exclude=[key])
        if statistic in ("mean", "min", "max")
        else []
    )
    numeric_df = with_columns(
        df, {name: f"unix_date({quote(name)})" for name in date_columns}
    )
    outputs = {
        column: (statistic, column)
        for column in get_columns_of_type(numeric_df, NUMERIC_TYPES, exclude=[key])
    }
    date_exprs = {
        name: f"date_from_unix_date(int(floor({quote(name)})))" for name in date_columns
    }
    return with_columns(AggregationSpec(key, outputs).of(numeric_df), date_exprs)
