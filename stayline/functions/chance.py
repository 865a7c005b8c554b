"""Deterministic pseudorandom values generated by hashing a seed and a row's key.

Unlike ``rand()``, the values do not depend on row order or partitioning, so a task retried
after executor loss produces the same results. Different salts give independent values.
"""

from stayline.functions.sql import literal


def random_bits(seed: int, salt: str, *key_exprs: str) -> str:
    """Generate a uniformly distributed bigint."""
    return f"xxhash64({int(seed)}L, {literal(salt)}, {', '.join(key_exprs)})"


def uniform(seed: int, salt: str, *key_exprs: str) -> str:
    """Generate a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, salt, *key_exprs)}, 11) / {2**53}D)"
