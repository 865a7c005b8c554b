"""Quantiles and moments without a global sort or collecting a column's values on one node.

Spark's ``percentile`` collects every distinct value in a single task, and ``percentile_approx`` collects every
partition's sketch. Instead, each scan here builds a bounded-size histogram with a count, min and max per bin.
The search ends when the bin containing the target rank has one distinct value, or few enough rows to meet the
tolerance. Otherwise, the next scan subdivides only that bin. Small integers take one scan and other values two
or three. Only bin aggregates are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayline.functions.sql import literal, alias_expressions
from stayline.operators.frames import aggregate, unpivot

# Rank error, as a fraction of the row count, that is negligible for reports and outlier limits.
COARSE_TOLERANCE = 0.0005

# The range is unknown on the first scan, so bins are narrow near zero, one unit wide up to 1,024, and
# logarithmic beyond that (32 per power of two). Fewer than 80,000 bins cover all doubles.
_INITIAL_BIN_EXPR = """
    int(sign(value)) * CASE
        WHEN abs(value) < 16 THEN int(abs(value) * 256)
        WHEN abs(value) < 1024 THEN 4096 + int(abs(value))
        ELSE 5120 + int(32 * log2(abs(value)))
    END"""
_BINS_PER_INTERVAL = 1024


class Distribution(NamedTuple):
    """Summary statistics for a column. ``std`` is the sample standard deviation."""

    quantiles: Sequence[float | None]
    missing: int = 0
    size: int = 0
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None


class _Interval(NamedTuple):
    """A column's value range from ``low`` to ``high``, with ``size`` values inside it and ``smaller`` below it."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    size: int = 0
    smaller: int = 0

    def value_at(self, rank: int) -> float:
        return self.low + (self.high - self.low) * (rank - self.smaller) / self.size


class _Bin(NamedTuple):
    low: float
    high: float
    size: int
    mean: float
    variance: float


@dataclass
class _Histogram:
    bins: list[_Bin] = field(default_factory=list)
    missing: int = 0


def compute_distributions(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    probabilities: Sequence[float],
    tolerance: float = 0.0,
) -> dict[str, Distribution]:
    """Compute the distribution of each named expression, which must evaluate to finite doubles or null.

    Quantile p is linearly interpolated at position p*(n-1) of the sorted values. ``tolerance`` is a
    guaranteed upper bound on the relative rank error. The moments are exact.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("probabilities must lie between 0 and 1")
    aliases = {name: f"value{index}" for index, name in enumerate(value_exprs)}
    df = df.selectExpr(
        *alias_expressions({aliases[name]: expr for name, expr in value_exprs.items()})
    )
    histograms = _collect_histograms(
        _assign_initial_bins(df), [_Interval(column) for column in df.columns]
    )
    stats = {
        column: _merge_bin_moments(histograms[_Interval(column)], len(probabilities))
        for column in aliases.values()
    }
    counts = {column: stats[column].size for column in stats if stats[column].size}
    positions = {
        column: [p * (count - 1) for p in probabilities]
        for column, count in counts.items()
    }
    pending = {
        (column, round_fn(position)): _Interval(column)
        for column in positions
        for position in positions[column]
        for round_fn in (math.floor, math.ceil)
    }

    values_by_rank = {}
    while pending:
        for column, rank in list(pending):
            parent_interval = pending[column, rank]
            pending[column, rank] = interval = _narrow_interval(
                parent_interval, histograms[parent_interval].bins, rank
            )
            if (
                interval.low == interval.high
                or interval.size <= tolerance * counts[column]
            ):
                values_by_rank[column, rank] = pending.pop((column, rank)).value_at(
                    rank
                )
        if pending:
            intervals = sorted(set(pending.values()))
            histograms = _collect_histograms(
                _assign_interval_bins(df, intervals), intervals
            )

    def interpolate(column: str, position: float) -> float:
        lower = values_by_rank[column, math.floor(position)]
        upper = values_by_rank[column, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    for column in positions:
        stats[column] = stats[column]._replace(
            quantiles=[interpolate(column, position) for position in positions[column]]
        )
    return {name: stats[column] for name, column in aliases.items()}


def _merge_bin_moments(histogram: _Histogram, quantile_count: int) -> Distribution:
    """Merge per-bin moments into column-level statistics, leaving the quantiles as None."""
    bins = histogram.bins
    quantiles = [None] * quantile_count
    if not bins:
        return Distribution(quantiles, histogram.missing)
    count = sum(bin_.size for bin_ in bins)
    mean = math.fsum(bin_.size / count * bin_.mean for bin_ in bins)
    sum_of_squares = sum(
        bin_.size * (bin_.variance + (bin_.mean - mean) * (bin_.mean - mean))
        for bin_ in bins
    )
    std = math.sqrt(sum_of_squares / (count - 1)) if count > 1 else None
    return Distribution(
        quantiles, histogram.missing, count, mean, std, min(bins).low, max(bins).high
    )


def _narrow_interval(interval: _Interval, bins: Sequence[_Bin], rank: int) -> _Interval:
    cumulative_count = interval.smaller
    for bin_ in sorted(bins):
        if rank < cumulative_count + bin_.size:
            return _Interval(
                interval.column, bin_.low, bin_.high, bin_.size, cumulative_count
            )
        cumulative_count += bin_.size
    raise RuntimeError("the table changed between two scans")


def _assign_initial_bins(df: DataFrame) -> DataFrame:
    """Assign a ``bin`` to every value of every column. Unpivoting first keeps the generated code small."""
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(df.columns)})) AS (stretch, value)"
    )
    return unpivoted_df.selectExpr("*", f"{_INITIAL_BIN_EXPR} AS bin")


def _assign_interval_bins(df: DataFrame, intervals: Sequence[_Interval]) -> DataFrame:
    """Filter to the values within each interval and assign them to equal-width bins."""
    predicates = (
        f"{column} BETWEEN {literal(low)} AND {literal(high)}"
        for column, low, high, *_ in intervals
    )
    interval_exprs = (
        {
            "stretch": str(index),
            "value": column,
            "low": literal(low),
            "high": literal(high),
        }
        for index, (column, low, high, *_) in enumerate(intervals)
    )
    return (
        unpivot(df.filter(" OR ".join(predicates)), interval_exprs)
        .filter("value BETWEEN low AND high")
        .selectExpr(
            "stretch",
            "value",
            f"int((value - low) / (high - low) * {_BINS_PER_INTERVAL}) AS bin",
        )
    )


def _collect_histograms(
    binned_df: DataFrame, intervals: Sequence[_Interval]
) -> dict[_Interval, _Histogram]:
    agg_exprs = ("min(value)", "max(value)", "count(*)", "avg(value)", "var_pop(value)")
    histograms = defaultdict(_Histogram)
    for interval_index, bin_index, *bin_stats in aggregate(
        binned_df, ["stretch", "bin"], dict(zip(_Bin._fields, agg_exprs))
    ).collect():
        histogram = histograms[intervals[interval_index]]
        bin_ = _Bin(*bin_stats)
        if bin_index is None:
            histogram.missing = bin_.size
        else:
            histogram.bins.append(bin_)
    return histograms
