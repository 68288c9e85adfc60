"""Seeded, partition-independent random draws.

A draw hashes the seed with the row's identity, so the same seed gives the
same value for a row however the data is split, and a retried task draws the
same values again. ``rand(seed)`` would not: its stream depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_BITS = 1 << 53


def seeded_hash(seed: int, *identity: Column) -> Column:
    """A 64-bit hash of the seed and the row identity; the base of every draw."""
    return F.xxhash64(F.lit(int(seed)), *identity)


def seeded_index(seed: int, n: int, *identity: Column) -> Column:
    """A uniform draw from 0 .. n-1, with replacement, per row identity."""
    return F.pmod(seeded_hash(seed, *identity), F.lit(int(n))).cast("int")


def seeded_unit(seed: int, *identity: Column) -> Column:
    """A uniform draw from [0, 1) per row identity."""
    return F.pmod(seeded_hash(seed, *identity), F.lit(_UNIT_BITS)).cast("double") / F.lit(float(_UNIT_BITS))


def seeded_choice(seed: int, vocabulary: list[str], *identity: Column) -> Column:
    """One vocabulary entry drawn uniformly, with replacement, per row identity."""
    return F.element_at(F.array(*[F.lit(v) for v in vocabulary]), seeded_index(seed, len(vocabulary), *identity) + 1)
