"""Reproducible per-key random numbers for splits and samples.

A key's number is the first eight hex digits of the MD5 of ``'{salt}:{seed}:'``
followed by the decimal key, read as an unsigned 32-bit integer and divided by
2^32, so it lies in [0, 1).  Because it depends only on the key, a split or
sample does not change with file order, partitioning or added rows, and runs
entirely inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_unit_hash(key: str | Column, salt: str = "split", seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)
