"""Seeded, partition-independent pseudo-random values derived from keys.

``rand()`` and ``sample()`` depend on partitioning; these depend only on the
seed and the key columns, so a rerun or a recomputation after a lost
executor gives the same draws.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def unit_uniform(seed: int, *keys: Column | str) -> Column:
    """A value in (0, 1) that is a fixed function of ``seed`` and the keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    # keep 53 bits so the double is exact, then shift off 0
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def hash_order(seed: int, *keys: Column | str) -> Column:
    """A 64-bit sort key for seeded uniform sampling without replacement."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Box-Muller transform of two independent seeded uniforms."""
    u1 = unit_uniform(seed, F.lit("u1"), *keys)
    u2 = unit_uniform(seed, F.lit("u2"), *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
