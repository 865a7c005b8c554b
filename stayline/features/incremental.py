"""Feature tables updated incrementally each period, without rescanning historical rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.sql import case_when
from stayline.operators.frames import aggregate
from stayline.operators.grouping import AggregationSpec
from stayline.sources.store import Store


@dataclass(frozen=True)
class FeatureTable:
    """A table of aggregated features, stored alongside the partial aggregates needed for later merges.

    Each merge compacts the partial aggregates into one snapshot, so its cost does not grow with the number of periods.
    """

    store: Store
    name: str
    summary: AggregationSpec

    def apply(self, period: str, df: DataFrame, afresh: bool = False) -> bool:
        """Merge a period's rows, or rebuild from them if ``afresh``. Return False if skipped as already applied.

        The features are written last, atomically. A failure before then leaves the previous table
        readable, and a retry starts from that table's partial aggregates.
        """
        applied_periods = self.store.batches(self.name)
        if period in applied_periods and not afresh:
            return False
        partials_df = self.summary.partials(df).selectExpr(
            "*", "FALSE AS is_old", "TRUE AS is_new"
        )
        if applied_periods and not afresh:
            previous_df = (
                self._sums()
                .drop("is_old", "is_new")
                .selectExpr("*", "TRUE AS is_old", "FALSE AS is_new")
            )
            flag_aggs = {"is_old": "bool_or(is_old)", "is_new": "bool_or(is_new)"}
            partials_df = self.summary.fold(
                previous_df.unionByName(partials_df), flag_aggs
            )
        partials_df = self.store.write(f"{self.name}_partials", partials_df, period)
        self.store.write(
            self.name, self.summary.from_partials(partials_df, folded=True), period
        )
        return True

    def read(self) -> DataFrame:
        """Read the current features. ``change`` holds each member's change type in the latest period."""
        change_expr = case_when(
            {"inserted": "NOT bool_or(is_old)", "updated": "bool_or(is_new)"},
            "unchanged",
        )
        key = self.summary.key
        return self.store.read(self.name).join(
            aggregate(self._sums(), [key], {"change": change_expr}), key
        )

    def _sums(self) -> DataFrame:
        return self.store.read_batches(
            f"{self.name}_partials", self.store.batches(self.name)[-1:]
        )
