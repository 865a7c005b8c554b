"""Z-score standardisation: subtract the column mean and divide by the population standard deviation.

Null, NaN and infinite values are excluded from both statistics and become null. A standard deviation of 0
is treated as 1, so a constant column scales to exactly 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import literal, alias_expressions, quote
from stayline.operators.frames import (
    aggregate,
    compute_column_statistics,
    require_columns,
)
from stayline.operators.joins import salted_join

# Averaging identical floats can introduce rounding error, so a constant column uses its value as the mean.
_STATISTICS = {
    "mean": "IF(min({0}) = max({0}), min({0}), avg({0}))",
    "deviation": "IF(min({0}) = max({0}), 0D, stddev_pop({0}))",
}


class ScalerStats(NamedTuple):
    """A column's fitted statistics; both None if it had no values."""

    mean: float | None
    deviation: float | None

    def standardise(self, value_expr: str) -> str:
        return f"({finite_or_null(value_expr)} - {literal(self.mean)}) / {literal(self.deviation or 1.0)}"


def fit_scaler_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute each column's mean and standard deviation in a single scan."""
    return {
        name: ScalerStats(mean, std)
        for name, mean, std in _compute_statistics(df, columns).collect()
    }


def standardise_by_group(
    df: DataFrame, group_key: str, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns followed by ``columns`` standardised within each group.

    The statistics are aggregated and joined back, since a window would process each group in a single task.
    """
    stats_expr = "struct(column_name, mean, IF(deviation = 0, 1D, deviation) AS unit)"
    stats_df = aggregate(
        _compute_statistics(df, columns, [group_key]),
        [group_key],
        {"_scales": f"sort_array(collect_list({stats_expr}))"},
    )
    sorted_columns = sorted(columns)
    values_expr = (
        f"array({', '.join(f'double({quote(name)})' for name in sorted_columns)})"
    )
    scaled_expr = f"zip_with({values_expr}, _scales, (value, scale) -> ({finite_or_null('value')} - scale.mean) / scale.unit)"
    selected_df = df.selectExpr(
        *map(quote, dict.fromkeys([group_key, *keep, *columns]))
    )
    return (
        salted_join(selected_df, stats_df, group_key)
        .selectExpr(*map(quote, keep), f"{scaled_expr} AS _scaled")
        .selectExpr(
            *map(quote, keep),
            *alias_expressions(
                {name: f"_scaled[{sorted_columns.index(name)}]" for name in columns}
            ),
        )
    )


def _compute_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of statistics per group and column, regardless of group size."""
    require_columns(df, [*by, *columns])
    finite_templates = {
        name: template.format(finite_or_null("{0}"))
        for name, template in _STATISTICS.items()
    }
    return compute_column_statistics(
        df, {name: f"double({quote(name)})" for name in columns}, finite_templates, by
    )
