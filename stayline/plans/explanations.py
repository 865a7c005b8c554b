"""Explain a registered model's predictions with feature dependence and per-member contributions."""

from pyspark.sql import DataFrame

from stayline.functions.numeric import finite_or_null
from stayline.functions.sql import literal, map_lookup
from stayline.models.registry import ChurnModel
from stayline.models.shapley import unscaled_contributions
from stayline.operators.frames import aggregate, with_columns
from stayline.plans.control import Warehouse
from stayline.schemas import MEMBER_KEY
from stayline.sources.store import Store

CONTRIBUTIONS_TABLE = "unscaled_contributions"
DEPENDENCE_TABLE = "dependence"
REASONS_TABLE = "member_reasons"


def store_dependence(
    model: ChurnModel, features_df: DataFrame, num_bins: int = 20
) -> DataFrame:
    """Aggregate contributions by equal-width bins of each unscaled feature and save them with the model.

    Missing values go in bin -1, and empty bins are omitted.
    """
    store = Store(features_df.sparkSession, model.location)
    contributions_df = store.write(
        CONTRIBUTIONS_TABLE, unscaled_contributions(model, features_df, MEMBER_KEY)
    )
    values_df = with_columns(
        contributions_df, {"value": finite_or_null("feature_value")}
    )
    ranges = (
        aggregate(values_df, ["feature"], {"low": "min(value)", "high": "max(value)"})
        .dropna()
        .collect()
    )
    bound_exprs = {
        bound: map_lookup("feature", {row.feature: row[bound] for row in ranges}, 0.0)
        for bound in ("low", "high")
    }
    bin_expr = f"least(floor(nvl(try_divide({int(num_bins)} * (value - low), high - low), 0)), {int(num_bins) - 1})"
    binned_df = with_columns(
        with_columns(values_df, bound_exprs),
        {"bin": f"int(IF(value IS NULL, -1, {bin_expr}))"},
    )
    agg_exprs = {
        f"{column}_{name}": f"{function}({column})"
        for column in ("value", "contribution")
        for name, function in (("min", "min"), ("mean", "avg"), ("max", "max"))
    }
    return store.write(
        DEPENDENCE_TABLE,
        aggregate(
            binned_df, ["feature", "bin"], {"member_count": "count(*)", **agg_exprs}
        ),
    )


def read_dependence(
    warehouse: Warehouse, feature: str, version: int | None = None
) -> DataFrame:
    """Read the dependence bins for one feature of a registered model."""
    model = warehouse.models.load(version)
    if feature not in model.preparation.features:
        raise ValueError(f"model version {model.version} has no feature {feature!r}")
    return (
        Store(warehouse.spark, model.location)
        .read(DEPENDENCE_TABLE)
        .filter(f"feature = {literal(feature)}")
    )


def store_reasons(
    warehouse: Warehouse, features_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Overwrite the reasons table with each member's features, ranked by descending absolute contribution.

    ``running_score`` is a cumulative sum from the base value to the log-odds of the member's ``prob_churn``.
    """
    model = warehouse.models.load(version)
    window_spec = f"PARTITION BY {MEMBER_KEY} ORDER BY abs(contribution) DESC, feature"
    reasons_df = (
        unscaled_contributions(model, features_df, MEMBER_KEY)
        .join(model.score(features_df).select(MEMBER_KEY, "prob_churn"), MEMBER_KEY)
        .selectExpr(
            MEMBER_KEY,
            "feature",
            f"row_number() OVER ({window_spec}) AS position",
            "feature_value",
            "contribution",
            "base_value",
            f"base_value + sum(contribution) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS running_score",
            "prob_churn",
            f"{model.version} AS model_version",
        )
    )
    return warehouse.features.write(REASONS_TABLE, reasons_df)


def read_member_reasons(warehouse: Warehouse, member_id: str) -> DataFrame:
    """Read one member's ranked contributions. The files are sorted by member, so the scan skips most row groups."""
    return (
        warehouse.features.read(REASONS_TABLE)
        .filter(f"{MEMBER_KEY} = {literal(member_id)}")
        .orderBy("position")
    )
