"""Exact Shapley (SHAP) values for boosted trees, on the log-odds scale.

The value of a feature subset is the model's expected output given only those features. Splits on any other
feature average both branches, weighted by training row count (Lundberg et al., 2020). A leaf's contribution
depends only on which of its few path conditions a row satisfies, so each task precomputes a lookup table
per leaf and reuses it for every row.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from stayline.functions.sql import literal, quote
from stayline.models.registry import ChurnModel

# Pickle this module by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The margin of Spark's GBT classifier is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0
_ROWS_PER_BATCH = 1000


class _PathCondition(NamedTuple):
    """Bounds on one feature along the path to a leaf, and the fraction of training rows that pass those splits."""

    feature: int = 0
    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


class _Tree(NamedTuple):
    """A tree's leaves as arrays. All but ``output`` have a column per condition, padded with always-true conditions."""

    output: np.ndarray
    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray

    def expected_output(self) -> float:
        return float(self.output @ self.share.prod(axis=1))

    def payouts(self) -> np.ndarray:
        """Compute each condition's Shapley value, indexed by leaf and by the bitmask of satisfied conditions.

        A leaf's value function is a product with one factor per condition, so the sum over feature subsets
        reduces to the integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly.
        """
        num_conditions = self.feature.shape[1]
        satisfied = (
            np.arange(2**num_conditions)[:, None] >> np.arange(num_conditions)
        ) & 1
        gain = satisfied[None] - self.share[:, None]
        integral = np.zeros_like(gain)
        for point, weight in zip(
            *np.polynomial.legendre.leggauss(num_conditions // 2 + 1)
        ):
            factors = self.share[:, None] + gain * (point + 1) / 2
            integral += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
        return self.output[:, None, None] * gain * integral


def shapley_contributions(
    model: ChurnModel, prepared: DataFrame, key: str
) -> DataFrame:
    """Return one row per preprocessed input row and feature, with the feature's value and ``contribution``.

    ``base_value`` plus a row's contributions equals its ``raw_score``, the model's log-odds of churn. If
    the input has a ``feature_value`` array column, it is reported instead of the preprocessed values.
    """
    feature_names = model.preparation.features
    nodes = defaultdict(dict)
    for node in model.nodes(prepared.sparkSession).collect():
        nodes[node.tree][node.node] = node
    weights = model.classifier.model.treeWeights
    trees = [
        _flatten_tree(nodes[tree], _LOG_ODDS_PER_MARGIN * weight)
        for tree, weight in enumerate(weights)
    ]

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shap_tables = [tree.payouts() for tree in trees]
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch[start : start + _ROWS_PER_BATCH]
                contributions, scores = _compute_shap_values(
                    trees, shap_tables, np.stack(chunk.features)
                )
                yield chunk.drop(columns="features").assign(
                    contribution=list(contributions), raw_score=scores
                )

    if "feature_value" not in prepared.columns:
        prepared = _with_feature_values(prepared, feature_names)
    assembled_df = model.preparation.assemble(prepared, keep=[key, "feature_value"])
    schema = (
        assembled_df.drop("features").schema.toDDL()
        + ", contribution array<double>, raw_score double"
    )
    return (
        assembled_df.mapInPandas(explain_batches, schema)
        .selectExpr("*", f"{literal(feature_names)} AS feature")
        .selectExpr(
            quote(key),
            "inline(arrays_zip(feature, feature_value, contribution))",
            f"{literal(sum(tree.expected_output() for tree in trees))} AS base_value",
            "raw_score",
        )
    )


def unscaled_contributions(
    model: ChurnModel, summaries: DataFrame, key: str
) -> DataFrame:
    """Compute contributions for raw member summaries, alongside each feature's unscaled value."""
    feature_names = model.preparation.features
    unscaled = _with_feature_values(
        replace(model.preparation, scaled=[]).transform(summaries, [key]), feature_names
    )
    scaler = replace(model.preparation, numbers=feature_names, dates=[], categories={})
    return shapley_contributions(
        model, scaler.transform(unscaled, [key, "feature_value"]), key
    )


def _with_feature_values(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*",
        f"array({', '.join(f'double({quote(name)})' for name in feature_names)}) AS feature_value",
    )


def _flatten_tree(nodes: dict[int, Row], weight: float) -> _Tree:
    outputs, paths = [], []
    stack: list[tuple[Row, dict[int, _PathCondition]]] = [(nodes[0], {})]
    while stack:
        node, path = stack.pop()
        if node.feature < 0:
            outputs.append(weight * node.output)
            paths.append(list(path.values()))
            continue
        condition = path.get(node.feature, _PathCondition(node.feature))
        for child, child_condition in (
            (
                nodes[node.lower],
                condition._replace(up_to=min(condition.up_to, node.threshold)),
            ),
            (
                nodes[node.upper],
                condition._replace(above=max(condition.above, node.threshold)),
            ),
        ):
            share = condition.share * child.training_rows / node.training_rows
            stack.append(
                (child, {**path, node.feature: child_condition._replace(share=share)})
            )
    num_conditions = max(1, *map(len, paths))
    feature, above, up_to, share = np.array(
        [path + [_PathCondition()] * (num_conditions - len(path)) for path in paths]
    ).T
    return _Tree(np.array(outputs), feature.T.astype(int), above.T, up_to.T, share.T)


def _compute_shap_values(
    trees: Sequence[_Tree], shap_tables: Sequence[np.ndarray], rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    contributions = np.zeros_like(rows)
    scores = np.zeros(len(rows))
    for tree, shap_table in zip(trees, shap_tables):
        values = rows[:, tree.feature]
        satisfied = (values > tree.above) & (values <= tree.up_to)
        bitmasks = satisfied @ (1 << np.arange(satisfied.shape[2]))
        leaf_contributions = shap_table[np.arange(len(tree.output)), bitmasks].reshape(
            len(rows), -1
        )
        contributions += (
            leaf_contributions @ np.eye(rows.shape[1])[tree.feature.ravel()]
        )
        scores += satisfied.all(axis=2) @ tree.output
    return contributions, scores
