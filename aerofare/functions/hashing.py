"""Salted key hashes for repeatable splits, folds and holdouts.

``h(salt)`` is the first eight hex digits of ``md5(salt || ':' || key)`` read as an
unsigned 32-bit integer. A row's assignment depends only on its key, never on
partitioning, row order or the other columns, and every row of one itinerary
lands on the same side. Different salts give independent assignments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salted_hash(key: Column | str, salt: str) -> Column:
    """The unsigned 32-bit prefix of the salted md5, as a bigint."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def salted_fraction(key: Column | str, salt: str) -> Column:
    """``h(salt) / 2^32``: a repeatable pseudo-uniform draw in [0, 1)."""
    return salted_hash(key, salt).cast("double") / F.lit(TWO_TO_32)


def salted_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """``h(salt) mod buckets`` as an int."""
    return F.pmod(salted_hash(key, salt), F.lit(buckets)).cast("int")
