"""Feature stages that build the per-member tables, the merged table and the training matrix from raw tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stayline.features.listening import LISTENING_FEATURES
from stayline.features.members import build_member_features, unmapped_genders
from stayline.features.new_period import get_date_columns
from stayline.features.transactions import TRANSACTION_FEATURES
from stayline.features.wide import merge_features
from stayline.functions.sql import alias_expressions
from stayline.models.preparation import FeatureSpec
from stayline.operators.calendar import (
    check_dates,
    date_column_expr,
    require_valid_dates,
)
from stayline.operators.frames import aggregate
from stayline.operators.grouping import AggregationSpec
from stayline.operators.ordering import with_position
from stayline.runtime import run_concurrently
from stayline.schemas import LABEL, MEMBER_KEY
from stayline.sources.store import Store

log = logging.getLogger(__name__)

MERGED_TABLE = "final_features_v01"
MATRIX_TABLE = "x"
LABELS_TABLE = "y"
INDEX_TABLE = "index_msno_mapping"


class FeatureStage(NamedTuple):
    """A stage's process flag, raw source table, output table and, for log tables, aggregation spec."""

    flag: str
    source: str
    table: str
    summary: AggregationSpec | None = None

    def derive(self, df: DataFrame, observed_df: DataFrame | None = None) -> DataFrame:
        return (
            self.summary.of(df, observed_df)
            if self.summary
            else build_member_features(df, observed_df)
        )

    def run(self, store: Store, df: DataFrame, strict: bool = False) -> DataFrame:
        """Write the features for ``df`` and report input values that were treated as null.

        Invalid dates are counted during the write. With ``strict``, they fail the run before anything is written.
        """
        if strict:
            require_valid_dates(
                check_dates(df, get_date_columns(df)).withColumn(
                    "table_name", F.lit(self.source)
                )
            )
        observation = Observation()
        count_exprs = {
            name: f"count_if({name} IS NOT NULL AND {date_column_expr(df, name)} IS NULL)"
            for name in get_date_columns(df)
        }
        features_df = store.write(
            self.table,
            self.derive(
                df,
                df.observe(observation, *map(F.expr, alias_expressions(count_exprs))),
            ),
        )

        # Spark prunes empty stages from the plan along with their observations, so count directly in that case.
        counts = (
            aggregate(df, [], count_exprs).first().asDict()
            if features_df.isEmpty()
            else observation.get
        )
        invalid_counts = {name: count for name, count in counts.items() if count}
        store.write_document(f"{self.source}_invalid_dates", invalid_counts)
        if invalid_counts:
            log.warning("%s holds invalid dates: %s", self.source, invalid_counts)
        if "gender" in df.columns:
            store.write("unmapped_genders", unmapped_genders(df))
        return features_df


MEMBER_STAGE = FeatureStage("process_members", "members", "members_final")
TRANSACTION_STAGE = FeatureStage(
    "process_transactions",
    "transactions",
    "transactions_features_final",
    TRANSACTION_FEATURES,
)
LISTENING_STAGE = FeatureStage(
    "process_userlogs", "user_logs", "user_logs_features_final", LISTENING_FEATURES
)
FEATURE_STAGES = (MEMBER_STAGE, TRANSACTION_STAGE, LISTENING_STAGE)


def merge_stored_features(store: Store, labels_df: DataFrame) -> DataFrame:
    """Join the three stored feature tables with the labels."""
    members_df, transactions_df, listening_df = (
        store.read(stage.table) for stage in FEATURE_STAGES
    )
    return merge_features(members_df, labels_df, transactions_df, listening_df)


def prepare_matrix(
    store: Store, merged_df: DataFrame, feature_spec: FeatureSpec, key: str = MEMBER_KEY
) -> DataFrame:
    """Fit the feature spec, save the fitted preprocessing, and return the feature matrix with its key column."""
    preparation = feature_spec.fit(merged_df)
    preparation.save(store)
    if preparation.dropped:
        log.info("dropped as correlated: %s", ", ".join(preparation.dropped))
    return preparation.transform(merged_df, keep=[key])


def store_matrix(
    store: Store, merged_df: DataFrame, feature_spec: FeatureSpec, key: str = MEMBER_KEY
) -> list[DataFrame]:
    """Write the feature matrix, fitted preprocessing and labels outside a job. Return the matrix and labels."""
    return run_concurrently(
        store.spark,
        lambda: store.write(
            MATRIX_TABLE, prepare_matrix(store, merged_df, feature_spec, key)
        ),
        lambda: store.write(LABELS_TABLE, merged_df.select(key, LABEL)),
    )


def read_labelled_matrix(store: Store, key: str = MEMBER_KEY) -> DataFrame:
    """Read the feature matrix and join it with the labels."""
    return store.read(MATRIX_TABLE).join(store.read(LABELS_TABLE), key)


def store_index(store: Store, labels_df: DataFrame) -> DataFrame:
    """Index members in key order and write the mapping and indexed labels for tools that use positional indexing.

    Raises ``RuntimeError`` if a stored label cannot be joined back to its member.
    """
    indexed_df = with_position(labels_df, "index_for_map", [MEMBER_KEY])
    mapping_df, indexed_labels_df = run_concurrently(
        store.spark,
        lambda: store.write(
            INDEX_TABLE, indexed_df.select(MEMBER_KEY, "index_for_map")
        ),
        lambda: store.write("y_by_index", indexed_df.select("index_for_map", LABEL)),
    )
    if not labels_df.join(
        mapping_df.join(indexed_labels_df, "index_for_map"),
        [MEMBER_KEY, LABEL],
        "left_anti",
    ).isEmpty():
        raise RuntimeError("labels stored by number do not trace back to their members")
    return mapping_df
