"""Resolve most of a large near-duplicate group by comparing each member with one pivot instead of pairwise.

The candidates are the members of large leaves. A family is a subset of them that is proven to belong to one
cluster, and each node is in at most one family. There are two kinds:

* In a *clique*, every pair of members is linked, so links can be counted directly. Take any set of ``c`` shingles
  as the pivot. Two sets that together lack ``r`` of them and add ``a`` others have an intersection of at least
  ``c - r`` and a union of at most ``c + a``. They therefore reach similarity ``s`` if
  ``r + s * a <= (1 - s) * c``, and all sets that use at most half of that budget form a clique.
* In a *star*, the pivot is a member that all the others are linked to. This does not give link counts, but it
  covers about twice the distance from the pivot.

A poor pivot makes a family smaller but never affects correctness.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import slice_batches
from stayline.llm.chosen_paths import SimilarityConfig
from stayline.llm.shingles import SLICE_BYTES, build_shingle_sets
from stayline.llm.tables import (
    KEY_TYPE,
    join_to_documents,
    broadcast_if_small,
    join_lookup_table,
    map_text_batches,
    save,
)
from stayline.operators.frames import aggregate
from stayline.schemas import to_ddl
from stayline.sources.tables import create_inline_table

FamilyStrategy = Callable[[DataFrame, SimilarityConfig], DataFrame]

_PIVOT_SAMPLE_SIZE = 9
_MEMBER_SCHEMA = {
    "key": KEY_TYPE,
    "node": "bigint",
    "copies": "bigint",
    "family": "bigint",
}
_JACCARD_EXPR = "shared / (shared + lacking + added)"


def find_families(
    members: DataFrame,
    texts: DataFrame,
    search: SimilarityConfig,
    strategy: FamilyStrategy,
) -> DataFrame:
    """Group members of large leaves with ``strategy``, returning ``key``, ``node``, ``copies`` and ``family``."""
    large_leaves = save(
        members.groupBy("leaf").count().filter(F.col("count") > search.bucket_size),
        "large-leaves",
    )
    if large_leaves.isEmpty():
        return create_inline_table(members.sparkSession, [], _MEMBER_SCHEMA)
    candidates = save(
        aggregate(
            join_lookup_table(members, large_leaves, "leaf"),
            ["key", "node", "copies"],
            {"family": "min(leaf)"},
        ),
        "crowd",
    )
    return save(
        strategy(
            save(join_to_documents(texts, candidates), "crowd-texts"), search
        ).select(*_MEMBER_SCHEMA),
        "families",
    )


def cliques(crowd: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Return the members whose distance from a majority-vote pivot is less than half of the budget."""
    distance = F.col("lacking") + search.similarity * F.col("added")
    budget = (1 - search.similarity) * (F.col("shared") + F.col("lacking"))
    return _compute_pivot_overlaps(crowd, _build_pivots(crowd, search), search).filter(
        2 * distance < budget - 1e-6
    )


def stars(crowd: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Return the members linked to their family's hub, the member most similar to a majority-vote pivot."""
    closest_node_agg = {"node": f"max_by(node, struct({_JACCARD_EXPR}, node))"}
    hubs = aggregate(
        _compute_pivot_overlaps(crowd, _build_pivots(crowd, search), search),
        ["family"],
        closest_node_agg,
    )
    hubs = crowd.join(broadcast_if_small(save(hubs.select("node"), "hubs")), "node")
    return _compute_pivot_overlaps(crowd, _build_pivots(hubs, search), search).filter(
        F.expr(_JACCARD_EXPR) >= search.similarity
    )


def count_family_links(families: DataFrame) -> DataFrame:
    """Return each member's ``links`` (the other members' document count) and ``neighbour`` (the family's minimum key)."""
    totals = aggregate(
        families, ["family"], {"documents": "sum(copies)", "neighbour": "min(key)"}
    )
    members_with_totals = join_lookup_table(
        families, save(totals, "family-sizes"), "family"
    )
    return members_with_totals.selectExpr(
        "key", "node", "documents - copies AS links", "neighbour"
    ).filter("links > 0")


def _build_pivots(candidates: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Build each family's pivot by majority vote over the shingles of a small sample of candidates.

    For templated documents, this recovers the template.
    """

    def build_majority_pivot(sample: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            sample["text"].combine_chunks(), search.shingle_words
        )
        shingles, counts = np.unique(shingle_sets.values, return_counts=True)
        return pa.table(
            {
                "family": sample["family"][:1],
                "pivot": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    row_number_expr = "row_number() OVER (PARTITION BY family ORDER BY node) AS turn"
    samples = candidates.selectExpr("family", "text", row_number_expr).filter(
        f"turn <= {_PIVOT_SAMPLE_SIZE}"
    )
    return save(
        samples.groupBy("family").applyInArrow(
            build_majority_pivot, "family bigint, pivot binary"
        ),
        "pivots",
    )


def _compute_pivot_overlaps(
    crowd: DataFrame, pivots: DataFrame, search: SimilarityConfig
) -> DataFrame:
    """Count shingles in both member and pivot (``shared``), only the pivot (``lacking``) or only the member (``added``)."""

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], search.shingle_words)
            pivot_sets = [
                np.frombuffer(pivot.as_buffer(), np.uint64) for pivot in batch["pivot"]
            ]
            pairs = zip(
                np.split(shingle_sets.values, shingle_sets.bounds[1:-1]), pivot_sets
            )
            n_shared = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            counts = {
                "shared": n_shared,
                "lacking": list(map(len, pivot_sets)) - n_shared,
                "added": shingle_sets.sizes - n_shared,
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in _MEMBER_SCHEMA}, **counts}
            )

    output_schema = (
        f"{to_ddl(_MEMBER_SCHEMA)}, shared bigint, lacking bigint, added bigint"
    )
    return map_text_batches(
        join_lookup_table(crowd, pivots, "family"), count_overlaps, output_schema
    )
