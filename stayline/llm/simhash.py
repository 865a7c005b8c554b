"""SimHash fingerprints (Charikar, 2002) and a Hamming distance join (Norouzi et al., 2012) in Spark SQL."""

import math
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.tables import join_lookup_table, save

BITS = 64

_MAX_BIT_FLIPS = 2


def fingerprint(features: str) -> str:
    """Return SQL for the SimHash of an array of structs, each with a 64-bit ``hash`` and its weight in ``vote``."""
    return f"""aggregate(
        {features},
        array_repeat(0D, {BITS}),
        (tally, feature) -> transform(
            tally, (votes, bit) -> if(getbit(feature.hash, bit) = 1Y, votes + feature.vote, votes - feature.vote)),
        tally -> aggregate(reverse(tally), 0L, (bits, votes) -> shiftleft(bits, 1) | if(votes > 0, 1L, 0L)))"""


def min_hamming_radius(similarity: float, max_miss_rate: float) -> int:
    """Return the smallest radius with a false negative rate of at most ``max_miss_rate`` at this Jaccard similarity."""
    p_flip = math.acos(2 * similarity / (1 + similarity)) / math.pi
    pmf = [
        math.comb(BITS, flips) * p_flip**flips * (1 - p_flip) ** (BITS - flips)
        for flips in range(BITS + 1)
    ]
    return next(
        radius for radius in range(BITS + 1) if sum(pmf[radius + 1 :]) <= max_miss_rate
    )


def hamming_join(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, radius: int
) -> DataFrame:
    """Join rows that match on ``join_key`` and whose ``fingerprint`` values differ in at most ``radius`` bits.

    Uses multi-index hashing: fingerprints are split into enough blocks that every matching pair has a block
    differing in at most two bits. ``build_df`` is indexed by all such variants of its blocks, and ``probe_df``
    looks up its exact blocks. Each pair is returned once, with the other columns of both sides and ``hamming``.
    """
    n_blocks = radius // (_MAX_BIT_FLIPS + 1) + 1
    blocks = [
        range(*bounds)
        for bounds in pairwise(
            BITS * block // n_blocks for block in range(n_blocks + 1)
        )
    ]
    masks = f"array({', '.join(map(_bitmask_literal, blocks))})"
    flip_masks = ", ".join(
        f"array({', '.join(_bitmask_literal(bits) for flips in range(_MAX_BIT_FLIPS + 1) for bits in combinations(block, flips))})"
        for block in blocks
    )

    def bucket_expr(bits: str) -> str:
        return f"struct({join_key}, block, ({bits}) & {masks}[block] AS bits) AS cell"

    index_df = (
        build_df.selectExpr(
            "*", f"posexplode(array({flip_masks})) AS (block, variants)"
        )
        .selectExpr("*", "explode(variants) AS flipped")
        .selectExpr(
            bucket_expr("fingerprint ^ flipped"),
            "fingerprint AS filed",
            *build_df.drop(join_key, "fingerprint").columns,
        )
    )
    probe_buckets = probe_df.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    ).selectExpr("*", bucket_expr("fingerprint"))
    block_conditions = (
        f"bit_count((fingerprint ^ filed) & {_bitmask_literal(block)}) <= {_MAX_BIT_FLIPS}"
        for block in blocks
    )
    first_matching_block = f"CASE {' '.join(f'WHEN {condition} THEN {block}' for block, condition in enumerate(block_conditions))} END"
    return (
        join_lookup_table(probe_buckets, save(index_df, "hamming-index"), "cell")
        .withColumn("hamming", F.expr("bit_count(fingerprint ^ filed)"))
        .filter(f"hamming <= {int(radius)} AND block = {first_matching_block}")
        .drop("cell", "block", "fingerprint", "filed")
    )


def _bitmask_literal(bits: range | tuple[int, ...]) -> str:
    return f"{sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)}L"
