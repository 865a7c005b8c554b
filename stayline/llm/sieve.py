"""A Bloom filter stored as a DataFrame. Each hash sets three bits in one of 2^20 slots, so it is always broadcastable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The false positive rate reaches about 50% at this many hashes.
CAPACITY = 1 << 25


def build_bloom_filter(df: DataFrame, hash_expr: str) -> DataFrame:
    """Build a Bloom filter from the 64-bit hashes that the SQL expression ``hash_expr`` produces for ``df``."""
    return df.groupBy(F.expr(_slot_index(hash_expr)).alias("slot")).agg(
        F.expr(f"bit_or({_bit_mask(hash_expr)}) AS marks")
    )


def apply_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, hash_expr: str, passing: bool = True
) -> DataFrame:
    """Keep the rows whose hash may be in the filter, or all other rows if ``passing`` is False. Does not shuffle."""
    might_contain = F.expr(
        f"slot = {_slot_index(hash_expr)} AND {_bit_mask(hash_expr)} & ~marks = 0"
    )
    return df.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_semi" if passing else "left_anti",
    )


def _slot_index(hash_expr: str) -> str:
    return f"shiftrightunsigned({hash_expr}, 44)"


def _bit_mask(hash_expr: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (8, 14, 20)
    )
    return f"({' | '.join(bits)})"
