"""Keeping the newest version of each keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, version: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Built as one ``max`` of a struct led by the version column, so Spark
    combines on the map side before the shuffle: a key that holds a large
    share of all rows collapses to one partial row per input partition
    instead of landing whole on one task.  Struct order breaks ties on the
    version by the remaining columns, so the choice is deterministic.
    Select only the needed columns before calling: every column rides in the
    struct through the shuffle.
    """
    order = [key] + [c for c in (columns if columns is not None else df.columns) if c != key]
    rest = [c for c in order if c not in (key, version)]
    latest = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in rest])).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in order if c != key])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeats (NULLs compare equal)."""
    return df.dropDuplicates()
