"""Row hashes and order-independent checksums for groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex, xxhash64

_FULL_PRECISION_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns.

    Spark's hash functions skip nulls, so ``(a, null)`` and ``(null, a)`` would collide. Each
    column's null flag is included in the hash to distinguish them.
    """
    hash_inputs = (expr for name in columns for expr in (col(name).isNull(), col(name)))
    return xxhash64(lit(seed), *hash_inputs)


def row_digest(columns: Sequence[str]) -> Column:
    """Return the 32-byte SHA-256 digest of the columns serialized as JSON."""
    return unhex(sha2(to_json(struct(*columns), _FULL_PRECISION_JSON_OPTIONS), 256))


def multiset_checksum(columns: Sequence[str], seed: int = 0) -> Column:
    """Return an aggregate checksum that ignores row order but is sensitive to duplicates."""
    return F.sum(row_hash(columns, seed).cast("decimal(28,0)"))
