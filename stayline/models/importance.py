"""Feature importance from split counts, permutation and Morris sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.chance import uniform
from stayline.functions.sql import literal, quote
from stayline.models.learners import Classifier
from stayline.models.registry import ChurnModel
from stayline.models.validation import confusion_counts
from stayline.operators.curves import compute_roc_auc
from stayline.operators.frames import aggregate
from stayline.operators.metrics import build_class_metric_exprs
from stayline.operators.ordering import with_shuffled_position
from stayline.runtime import concurrent_map, materialize
from stayline.schemas import LABEL
from stayline.sources.tables import create_inline_table


def split_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return each feature's count and share of tree splits, with ``position`` ranking the most used first."""
    counts_by_index = dict(
        model.nodes(spark).filter("feature >= 0").groupBy("feature").count().collect()
    )
    counts = {
        name: counts_by_index.get(index, 0)
        for index, name in enumerate(model.preparation.features)
    }
    total = sum(counts.values())
    rows = (
        (position, name, counts[name], counts[name] / total if total else 0.0)
        for position, name in enumerate(
            sorted(counts, key=lambda name: (-counts[name], name)), start=1
        )
    )
    schema = {
        "position": "int",
        "feature": "string",
        "split_count": "bigint",
        "importance": "double",
    }
    return create_inline_table(spark, rows, schema)


def permutation_importance(
    classifier: Classifier,
    examples: DataFrame,
    key: str,
    feature_names: Sequence[str],
    seed: int = 42,
) -> DataFrame:
    """Compute F1 and ROC AUC before and after permuting each feature's values across the examples.

    Two independent random orderings pair every example with a donor row. That single join is reused for all
    features: each example is scored once unchanged, and once per feature with the donor's value substituted.
    """
    spark = examples.sparkSession
    input_df = examples.select(key, LABEL, "features")
    base_df, donor_df = concurrent_map(
        spark,
        lambda s: with_shuffled_position(input_df, "seat", key, s),
        (seed, seed + 1),
    )
    permuted_df = (
        base_df.join(donor_df.selectExpr("seat", "features AS donated"), "seat")
        .selectExpr("*", f"explode(sequence(-1, {len(feature_names) - 1})) AS place")
        .selectExpr(
            LABEL,
            "place",
            "transform(features, (own, i) -> IF(i = place, donated[i], own)) AS features",
        )
    )
    scored_df = materialize(classifier.score(permuted_df).drop("features"))
    f1_df = confusion_counts(scored_df, ["place"]).selectExpr(
        "place", f"{build_class_metric_exprs(1)['f1']} AS f1"
    )
    metric_rows = f1_df.join(
        compute_roc_auc(scored_df, LABEL, "prob_churn", ["place"]), "place"
    ).collect()
    metrics = dict.fromkeys(range(-1, len(feature_names)), (0.0, None)) | {
        row.place: (row.f1, row.auc) for row in metric_rows
    }
    baseline_f1, baseline_auc = metrics.pop(-1)
    report_rows = (
        (
            feature_names[index],
            baseline_f1,
            shuffled_f1,
            baseline_f1 - shuffled_f1,
            baseline_auc,
            shuffled_auc,
        )
        for index, (shuffled_f1, shuffled_auc) in metrics.items()
    )
    metric_schema = dict.fromkeys(
        ("baseline_f1", "shuffled_f1", "f1_drop", "baseline_auc", "shuffled_auc"),
        "double",
    )
    return create_inline_table(
        spark, report_rows, {"feature": "string", **metric_schema}
    )


def morris_sensitivity(
    classifier: Classifier,
    examples: DataFrame,
    key: str,
    feature_names: Sequence[str],
    levels: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Screen the features by elementary effects (Morris, 1991), using a radial design around every example.

    Each feature's range, from its 1st to its 99th percentile, is divided into an even number of ``levels``.
    Holding the other features fixed, the example is scored at a random level and at the level half the grid
    above it. The effect is the change in probability per unit of range. ``mu`` and ``sigma`` are the mean and
    standard deviation of the effects, ``mu_star`` is the mean absolute effect, and ``mu_star_conf`` is its
    95 percent margin of error.
    """
    if levels < 2 or levels % 2:
        raise ValueError("the number of levels must be even")
    values_df = examples.selectExpr("posexplode(features) AS (place, value)")
    bounds_df = aggregate(
        values_df,
        ["place"],
        {"ends": "percentile_approx(value, array(0, 0.01, 0.99, 1), 1000)"},
    )
    ranges = [
        (p01, p99) if p01 < p99 else (minimum, maximum)
        for _, (minimum, p01, p99, maximum) in sorted(bounds_df.collect())
    ]
    grid = [
        [low + (high - low) * level / (levels - 1) for level in range(levels)]
        for low, high in ranges
    ]

    grid_jump = levels // 2
    steps_df = examples.selectExpr(
        quote(key),
        "features AS base",
        f"explode(sequence(0, {len(feature_names) - 1})) AS place",
    )
    steps_df = steps_df.selectExpr(
        "*",
        f"int({grid_jump} * {uniform(seed, 'level', quote(key), 'place')}) AS level",
    )
    for suffix, level_expr in (("before", "level"), ("after", f"level + {grid_jump}")):
        perturbed_expr = f"transform(base, (own, i) -> IF(i = place, {literal(grid)}[i][{level_expr}], own)) AS features"
        steps_df = classifier.score(
            steps_df.selectExpr("*", perturbed_expr), into=f"score_{suffix}"
        ).drop("features")
    effect_expr = f"(score_after - score_before) / {literal(grid_jump / (levels - 1))}"
    return aggregate(
        steps_df.selectExpr(
            f"{literal(list(feature_names))}[place] AS feature",
            f"{effect_expr} AS effect",
        ),
        ["feature"],
        {
            "mu": "avg(effect)",
            "mu_star": "avg(abs(effect))",
            "sigma": "stddev_samp(effect)",
            "mu_star_conf": "1.96D * stddev_samp(abs(effect)) / sqrt(count(*))",
            "effect_count": "count(*)",
        },
    )
