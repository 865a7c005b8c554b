"""Per-column value counts, materialized once so statistics can be derived without rescanning the source."""

from pyspark.sql import DataFrame

from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import literal
from stayline.operators import profiling
from stayline.operators.frames import NUMERIC_TYPES, aggregate
from stayline.operators.ordering import partition_by_range, with_running_sums


class ValueCounts:
    """The distinct values of each column with their ``row_count``, range-partitioned by column and value.

    Null, NaN and infinite values are treated as missing.
    """

    def __init__(self, df: DataFrame):
        self._kinds = {
            name: "numeric" if dtype in NUMERIC_TYPES else "text"
            for name, dtype in df.dtypes
        }
        counts = profiling.compute_value_counts(df, df.columns).selectExpr(
            "*", f"{finite_or_null('nvl(whole, fraction)')} AS number"
        )
        non_null_counts = counts.filter("number IS NOT NULL OR text IS NOT NULL")
        self.table = partition_by_range(
            non_null_counts, ["number", "text"], by=["place"]
        )

    def figures(self) -> DataFrame:
        """Return each column's ``kind`` and counts in schema order, plus moments and exact quartiles if numeric."""
        value_exprs = {"reached": "row_count", "amount": "number * row_count"}
        cumulative_df = with_running_sums(self.table, value_exprs).selectExpr(
            "*", "amount_total / reached_total AS centre"
        )

        def build_value_at_rank_expr(rank_expr: str) -> str:
            return f"min(number) FILTER (WHERE reached > {rank_expr})"

        def build_quantile_expr(probability: float) -> str:
            rank_expr = f"{literal(probability)} * (reached_total - 1)"
            lower = build_value_at_rank_expr(f"floor({rank_expr})")
            upper = build_value_at_rank_expr(f"ceil({rank_expr})")
            return f"{lower} + ({upper} - {lower}) * max({rank_expr} % 1)"

        stats_df = aggregate(
            cumulative_df,
            ["place"],
            {
                "value_count": "sum(row_count)",
                "distinct_count": "count(*)",
                "zero_count": "sum(row_count) FILTER (WHERE number = 0)",
                "negative_count": "sum(row_count) FILTER (WHERE number < 0)",
                "mean": "max(centre)",
                "std": "sqrt(try_divide(sum(row_count * pow(number - centre, 2)), sum(row_count) - 1))",
                "min": "min(number)",
                **{
                    name: build_quantile_expr(probability)
                    for name, probability in profiling.QUARTILES.items()
                },
                "max": "max(number)",
            },
        )
        columns_df = stats_df.sparkSession.sql(
            f"SELECT posexplode({literal(list(self._kinds.values()))}) AS (place, kind)"
        )
        return (
            columns_df.join(stats_df, "place", "left")
            .orderBy("place")
            .selectExpr(
                f"{literal(list(self._kinds))}[place] AS column_name",
                "kind",
                *(
                    f"nvl({name}, 0) AS {name}"
                    for name in ("value_count", "distinct_count")
                ),
                *(
                    f"IF(kind = 'numeric', nvl({name}, 0), NULL) AS {name}"
                    for name in ("zero_count", "negative_count")
                ),
                *("mean", "std", "min", *profiling.QUARTILES, "max"),
            )
        )

    def top_values(self, top_n: int) -> DataFrame:
        return profiling.get_top_values(self.table, top_n)

    def histograms(
        self, ranges: dict[str, tuple[float, float]], num_bins: int
    ) -> DataFrame:
        """Count rows per equal-width bin over the given ranges, omitting empty bins."""
        bounds = [
            [ranges.get(name, (0.0, 0.0))[bound_index] for name in self._kinds]
            for bound_index in (0, 1)
        ]
        low, high = (f"{literal(values)}[place]" for values in bounds)
        bin_expr = f"int(least(floor(nvl(try_divide({num_bins} * (number - {low}), {high} - {low}), 0)), {num_bins - 1})) AS bin"
        agg_exprs = {
            "lower_edge": f"max({low} + bin * ({high} - {low}) / {num_bins})",
            "row_count": "sum(row_count)",
        }
        return aggregate(
            self.table.filter("number IS NOT NULL").selectExpr("*", bin_expr),
            ["column_name", "bin"],
            agg_exprs,
        )
