"""Deterministic pseudorandom values generated by hashing a seed, a salt and a row key.

Unlike ``rand()``, they don't depend on row order or partitioning, so they are stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_bits(seed: int, salt: str, *key: Column | str) -> Column:
    """Return 64 pseudorandom bits. Keys that differ only in a trailing bigint column never collide."""
    return xxhash64(lit(seed), lit(salt), *key)


def random_uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key), 11) / float(1 << 53)


def random_index(
    size: Column | int, seed: int, salt: str, *key: Column | str
) -> Column:
    """Return a uniformly distributed integer in [0, size)."""
    return pmod(random_bits(seed, salt, *key), size)
