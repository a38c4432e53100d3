"""Seeded, partition-independent hashing.

All sampling and feature draws use ``keyed_hash``: the first 15 hex digits of
the MD5 of the parts joined by ':' read as a non-negative BIGINT (60 bits).
The same value is computed by any SQL engine that has ``md5``, which makes
samples checkable by value, and it depends only on the parts, never on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def _part(p) -> Column:
    if isinstance(p, Column):
        return p.cast("string")
    return F.lit(str(p))


def keyed_hash(*parts) -> Column:
    """60-bit hash of ``parts`` (strings, ints or columns) joined by ':'."""
    joined = F.concat_ws(":", *[_part(p) for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")
