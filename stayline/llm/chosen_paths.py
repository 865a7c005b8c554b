"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash sketch. Every run samples a few sketch positions and buckets the sets by
their tokens at those positions. A bucket becomes a leaf, to be searched by brute force, if it is small or its
sets are so similar that splitting would not reduce the number of pairs. All other buckets are split recursively
into several branches, each using newly sampled tokens.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import alias_expressions
from stayline.llm.shingles import SKETCH_TOKENS, SKETCH_TYPE
from stayline.llm.tables import broadcast_if_small, join_lookup_table, save
from stayline.operators import joins
from stayline.operators.frames import aggregate, union_all

_ROOT_TOKENS = 3
_SPLIT_TOKENS = 2
_MAX_SPLITS = 12
_DENSITY_PROBES = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate search.

    Two texts are linked if the Jaccard similarity of their shingles (``shingle_words`` words each) is at least
    ``similarity``. The number of runs is chosen so that a link is found with probability ``recall`` even in
    the worst case: a pair exactly at the threshold whose buckets are split to the maximum depth. Buckets with
    at most ``bucket_size`` sets are not split.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    bucket_size: int = 512

    def __post_init__(self):
        if not (0.5 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "similarity must be from 0.5 to 1, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.bucket_size) < 1:
            raise ValueError("a shingle needs a word, and a bucket room for a set")

    @property
    def branches(self) -> int:
        """Branching factor at which even a linked pair with minimal sketch agreement is expected to collide."""
        return math.ceil((SKETCH_TOKENS / self.least_agreement) ** _SPLIT_TOKENS)

    @property
    def runs(self) -> int:
        agreement = np.linspace(0, 1, SKETCH_TOKENS + 1)
        survival_probs = np.ones_like(agreement)
        for _ in range(_MAX_SPLITS):
            survival_probs = (
                1 - (1 - agreement**_SPLIT_TOKENS * survival_probs) ** self.branches
            )
        n_runs, miss_probs = 0, self._agreement_chances()
        while miss_probs.sum() > 1 - self.recall:
            n_runs = n_runs + 1
            miss_probs = miss_probs * (1 - agreement**_ROOT_TOKENS * survival_probs)
        return n_runs

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a linked pair, using 0.1% of the false negative budget."""
        return int(
            np.searchsorted(
                self._agreement_chances().cumsum(), (1 - self.recall) / 1000
            )
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p, n = self.similarity, SKETCH_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def find_leaves(nodes: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Return ``leaf`` and ``node`` for all leaf members, given a saved table of distinct ``node`` and ``sketch``.

    A leaf's ID is its minimum node. Different runs produce largely the same buckets, which merge under that ID,
    so their members are compared once instead of once per run.
    """
    nodes = nodes.select("node", "sketch")
    paths = _split(nodes.withColumn("path", F.lit(0)), search.runs, _ROOT_TOKENS)
    leaves = []
    for _ in range(_MAX_SPLITS):
        members = _find_colliding_buckets(paths)
        leaves.append(members.filter(F.col("size") <= search.bucket_size))
        oversized = members.filter(F.col("size") > search.bucket_size)
        if oversized.isEmpty():
            break
        oversized = save(
            nodes.join(broadcast_if_small(oversized), "node"), "crowded-buckets"
        )
        oversized = join_lookup_table(
            oversized,
            save(_estimate_bucket_similarity(oversized), "bucket-densities"),
            "path",
        )
        is_dense = search.branches * F.pow("density", _SPLIT_TOKENS) >= 1
        leaves.append(oversized.filter(is_dense))
        paths = _split(oversized.filter(~is_dense), search.branches, _SPLIT_TOKENS)
    else:
        leaves.append(_find_colliding_buckets(paths))
    return save(
        union_all(df.select("leaf", "node") for df in leaves).distinct(), "leaves"
    )


def _split(members: DataFrame, n_branches: int, n_tokens: int) -> DataFrame:
    """Extend each member's ``path`` once per branch, hashing tokens at positions seeded by the path and branch."""
    position_exprs = (
        f"pmod(xxhash64(path, way, {i}), {SKETCH_TOKENS})" for i in range(n_tokens)
    )
    path_expr = f"xxhash64(path, way, {', '.join(map(_sketch_token_at, position_exprs))}) AS path"
    return members.selectExpr(
        "*", f"explode(sequence(1, {n_branches})) AS way"
    ).selectExpr("node", path_expr)


def _find_colliding_buckets(paths: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's ``size`` and ``leaf`` ID."""
    buckets = aggregate(
        paths, ["path"], {"size": "count(*)", "leaf": "min(node)"}
    ).filter("size > 1")
    return save(joins.salted_join(paths, buckets, "path", "inner"), "buckets")


def _estimate_bucket_similarity(members: DataFrame) -> DataFrame:
    """Estimate the mean similarity within each bucket without enumerating pairs.

    Equal tokens hash to the same random sign, so the squared mean sign at a sketch position estimates the
    fraction of pairs that match there.
    """
    sign_exprs = {
        f"sign{probe}": f"shiftright(xxhash64({_sketch_token_at(str(probe))}), 63) | 1"
        for probe in range(_DENSITY_PROBES)
    }
    squared_means_expr = (
        f"array({', '.join(f'pow(sum({name}) / count(*), 2)' for name in sign_exprs)})"
    )
    density_expr = f"aggregate({squared_means_expr}, 0D, (total, square) -> total + square) / {_DENSITY_PROBES}"
    return aggregate(
        members.selectExpr("path", *alias_expressions(sign_exprs)),
        ["path"],
        {"density": density_expr},
    )


def _sketch_token_at(position: str) -> str:
    return f"substring(sketch, int({position}) * {SKETCH_TYPE.itemsize} + 1, {SKETCH_TYPE.itemsize})"
