"""Approximate nearest neighbours by Euclidean distance, with cost proportional to the number of points.

Several random projection trees (Dasgupta and Freund, 2008) each produce a locality-preserving ordering of the
points. Each ordering is split into buckets of bounded size, which are searched by brute force. The graph is then
refined iteratively by comparing each point's neighbours with each other (Dong, Charikar and Li, 2011).

Buckets are assigned by row position, so a large group of identical points spreads across many buckets. The
result is exact when all points fit in one bucket.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.chance import uniform
from stayline.operators.frames import aggregate
from stayline.operators.ordering import with_position
from stayline.runtime import materialize

# Pickle this module by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLED_POINTS = 50_000
_SAMPLED_PER_LEAF = 8
_EDGE_SCHEMA = "id bigint, neighbour bigint, distance double"


class _Tree(NamedTuple):
    """Random projection tree in which node n has children 2n and 2n+1.

    Each node splits at the median projection onto the line between two sampled points.
    """

    levels: int
    direction: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "_Tree":
        levels = (len(sample) // _SAMPLED_PER_LEAF).bit_length()
        rng = np.random.default_rng(seed)
        tree = cls(
            levels, np.zeros((2 << levels, sample.shape[1])), np.zeros(2 << levels)
        )
        points_by_node = {1: sample}
        for node in range(1, 2 << levels):
            points = points_by_node.pop(node)
            tree.direction[node] = np.subtract(
                *points[rng.choice(len(points), 2, replace=False)]
            )
            projections = points @ tree.direction[node]
            tree.cut[node] = np.median(projections)
            points_by_node[2 * node], points_by_node[2 * node + 1] = np.array_split(
                points[np.argsort(projections)], 2
            )
        return tree

    def locate(self, points: np.ndarray) -> dict[str, np.ndarray]:
        """Return each point's leaf and its projection onto that leaf's direction."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (
                (points * self.direction[node]).sum(axis=1) > self.cut[node]
            )
        return {"leaf": node, "along": (points * self.direction[node]).sum(axis=1)}


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    box_size: int = 2048,
    num_trees: int = 6,
    num_refinements: int = 2,
) -> DataFrame:
    """Return each point's approximate ``k`` nearest neighbours as rows of id, 1-based rank, neighbour and distance.

    ``points`` must be materialized and have at least two rows, with a unique bigint ``id`` and a ``point``
    of finite doubles. Each point is replicated once per tree and about ``4 * k`` times per refinement.
    More trees or refinements improve recall, which is needed for very large datasets that are spread
    evenly over dozens of dimensions.
    """
    num_candidates = 2 * k
    edges = _keep_nearest_edges(
        _search_leaves(points, num_candidates, box_size, num_trees),
        "id",
        "neighbour",
        num_candidates,
    )
    for _ in range(num_refinements):
        edges = materialize(edges.drop("rank"))
        edges = _keep_nearest_edges(
            edges.unionByName(_refine_neighbours(edges, points, num_candidates)),
            "id",
            "neighbour",
            num_candidates,
        )
    return edges.where(f"rank <= {int(k)}").select(
        "id", "rank", "neighbour", "distance"
    )


def _search_leaves(
    points: DataFrame, num_candidates: int, box_size: int, num_trees: int
) -> DataFrame:
    num_points = points.count()
    sample_df = points.orderBy(F.expr(uniform(0, "trees", "id"))).limit(
        min(_SAMPLED_POINTS, 64 * num_points // box_size + 2)
    )
    sample = np.stack(sample_df.select("point").toArrow()["point"].to_numpy())
    forest = [_Tree.fit(sample, seed) for seed in range(num_trees)]

    def assign_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            for tree_index, tree in enumerate(forest):
                yield batch.assign(
                    tree=tree_index, **tree.locate(np.stack(batch.point))
                )

    def search_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("id")
        return pd.DataFrame(
            _find_edges_within_radius(
                bucket.id.to_numpy(), np.stack(bucket.point), np.inf, num_candidates
            )
        )

    schema = "id bigint, point array<double>, tree bigint, leaf bigint, along double"
    projected = points.select("id", "point").mapInPandas(assign_leaves, schema)
    num_buckets = math.ceil(num_points / box_size)
    bucket = F.expr(f"cast(place AS decimal(19)) * {num_buckets} DIV {num_points}")
    ordered = with_position(projected, "place", ["leaf", "along", "id"], by=["tree"])
    return (
        ordered.select("id", "point", "tree", bucket.alias("box"))
        .groupBy("tree", "box")
        .applyInPandas(search_bucket, _EDGE_SCHEMA)
    )


def _refine_neighbours(
    edges: DataFrame, points: DataFrame, num_candidates: int
) -> DataFrame:
    """Find shorter edges by comparing each point's neighbours and nearest reverse neighbours pairwise."""

    def search_neighbourhoods(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            neighbourhoods = zip(batch.id, batch.point, batch.radius)
            results = [
                _find_edges_within_radius(
                    ids, np.stack(vectors), radii[:, None], num_candidates
                )
                for ids, vectors, radii in neighbourhoods
            ]
            yield pd.DataFrame(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    reverse_neighbours = _keep_nearest_edges(
        edges, "neighbour", "id", num_candidates
    ).selectExpr("neighbour AS centre", "id")
    candidates = edges.selectExpr("id AS centre", "neighbour AS id").unionByName(
        reverse_neighbours
    )
    radii = aggregate(
        edges,
        ["id"],
        {"radius": f"IF(count(*) < {num_candidates}, double('inf'), max(distance))"},
    )
    candidate_points = candidates.join(
        points.select("id", "point").join(radii, "id"), "id"
    )
    neighbourhoods = aggregate(
        candidate_points,
        ["centre"],
        {"circle": "sort_array(collect_set(struct(id, radius, point)))"},
    )
    return neighbourhoods.select(
        "circle.id", "circle.point", "circle.radius"
    ).mapInPandas(search_neighbourhoods, _EDGE_SCHEMA)


def _keep_nearest_edges(
    edges: DataFrame, partition_column: str, tiebreak_column: str, k: int
) -> DataFrame:
    deduplicated = aggregate(
        edges.repartition(partition_column),
        ["id", "neighbour"],
        {"distance": "min(distance)"},
    )
    rank_expr = f"row_number() OVER (PARTITION BY {partition_column} ORDER BY distance, {tiebreak_column}) AS rank"
    return deduplicated.selectExpr("*", rank_expr).where(f"rank <= {k}")


def _find_edges_within_radius(
    ids: np.ndarray, points: np.ndarray, radii: np.ndarray | float, k: int
) -> dict[str, np.ndarray]:
    """Return edges from each point to up to ``k`` nearest neighbours strictly within its radius."""
    k = min(k, len(ids) - 1)
    centred = points - points[0]
    distance_scores = (centred**2).sum(axis=1) / 2 - centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    nearest_indices = np.argpartition(distance_scores, k, axis=1)[:, :k]
    distances = np.linalg.norm(points[nearest_indices] - points[:, None], axis=2)
    rows, cols = np.nonzero(distances < radii)
    return {
        "id": ids[rows],
        "neighbour": ids[nearest_indices[rows, cols]],
        "distance": distances[rows, cols],
    }
