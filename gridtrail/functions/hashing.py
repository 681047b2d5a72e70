"""Seeded, partition-independent hashing.

Every random choice in the library (splits, masks, samples, batches) is a
pure function of a row's key, so the same input gives the same result on any
cluster layout and can be repeated by other engines.  ``H(s)`` is the first
15 hex digits of ``md5(s)`` read as a non-negative 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of bits in a seeded hash value.
HASH_BITS = 60


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def seeded_hash(*parts) -> Column:
    """``H(p1:p2:...)``: parts (literals or columns) joined by ``:``, hashed.

    Returns a bigint in ``[0, 2**60)``.
    """
    text = F.concat_ws(":", *[_as_text(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def hash_sql(*parts: str) -> str:
    """The same hash as Spark SQL text; ``parts`` are SQL expressions."""
    inner = " || ':' || ".join(f"CAST({p} AS STRING)" for p in parts)
    return f"CAST(conv(substr(md5({inner}), 1, 15), 16, 10) AS BIGINT)"


def duckdb_hash_sql(*parts: str) -> str:
    """The same hash as DuckDB SQL text, for reference queries."""
    inner = " || ':' || ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"('0x' || substr(md5({inner}), 1, 15))::BIGINT"
