"""Seeded, partition-independent pseudo-random values as Columns.

``rand`` and ``randn`` depend on how rows are split into partitions. These
helpers hash the row's index together with a seed instead, so a generator
gives the same rows however it is partitioned, re-run or recovered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(c: Column | str, n: int) -> Column:
    """Non-negative bucket below ``n`` that depends only on the value."""
    return F.pmod(F.xxhash64(_col(c)), F.lit(n)).cast("int")


def uniform01(seed: int, *parts: Column | str) -> Column:
    """Uniform double in [0, 1) from a hash of ``seed`` and ``parts``."""
    h = F.xxhash64(F.lit(seed), *[_col(p) for p in parts])
    # The low 53 bits of the hash as a fraction of 2^53.
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, bound: int, *parts: Column | str) -> Column:
    """Uniform integer in [0, bound) from a hash of ``seed`` and ``parts``."""
    return F.floor(uniform01(seed, *parts) * F.lit(bound)).cast("int")


def normal(seed: int, mean: float, stddev: float, *parts: Column | str) -> Column:
    """Normally distributed double (Box-Muller over two hashed uniforms)."""
    u1 = F.lit(1.0) - uniform01(seed, F.lit("u1"), *parts)  # in (0, 1]
    u2 = uniform01(seed, F.lit("u2"), *parts)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(stddev) * z
