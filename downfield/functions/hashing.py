"""Seeded, partitioning-independent hashes of row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the key hash: the first 15 hex digits of an MD5 digest.
HASH_BITS = 60


def key_hash(seed: int, *key_cols: str) -> Column:
    """A 60-bit non-negative integer from MD5 of `seed:key...`.

    It depends only on the seed and the key values, never on row order or
    partitioning, so any engine computing MD5 picks the same rows.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
