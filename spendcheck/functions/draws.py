"""Repeatable pseudo-random draws.

Each draw is a hash of (seed, purpose, row key), so a row gets the same value whatever the
partitioning, the executor count or the order rows arrive in. ``rand(seed)`` gives no such
guarantee: its sequence depends on the partition a row lands in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A double uniform in [0, 1) determined by the seed, a purpose label and the row's key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, purpose: str, low: int, high: int, *keys) -> Column:
    """An integer uniform in [low, high], both inclusive."""
    span = high - low + 1
    return (F.floor(uniform(seed, purpose, *keys) * F.lit(span)) + F.lit(low)).cast("long")


def choice(seed: int, purpose: str, values, *keys) -> Column:
    """One of the literal values, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, uniform_int(seed, purpose, 1, len(values), *keys).cast("int"))
