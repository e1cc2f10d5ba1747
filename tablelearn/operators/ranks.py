"""Average ranks and Spearman correlation without a task that holds one value's rows.

Equal rows are counted first.  Ranks are then found per distinct value: the
values of a column are cut into ranges of about equal size, rows are added up
per range, and running totals inside each range give the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES = 200


def average_ranks(rows: DataFrame, column: str, weight: str) -> DataFrame:
    """(value, rank): the rank of each distinct value of ``column`` among all rows.

    Each row stands for ``weight`` equal ones; ties share the average of their ranks.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.sum(weight).alias("n"))
    cuts = counts.agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()[0]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<double>")
    counts = counts.withColumn("range", F.size(F.filter(bounds, lambda b: b < F.col("value"))))
    before, below = 0, {}
    for r in counts.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect():
        below[r["range"]] = before
        before += r["n"]
    offsets = F.array(*[F.lit(below.get(i, 0)).cast("long") for i in range(max(below, default=0) + 1)])
    up_to = F.sum("n").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    rank = F.get(offsets, F.col("range")) + up_to - (F.col("n") - 1) / 2.0
    return counts.select("value", rank.alias("rank"))


def rank_correlations(df: DataFrame, features: Sequence[str]) -> dict[tuple[str, str], float]:
    """Spearman correlation of every pair of columns (none of which may be NULL).

    A column with a single value has no correlation: NaN, with itself too.
    """
    rows = df.groupBy(*features).agg(F.count("*").alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        middle = ((rows.agg(F.sum("_n")).first()[0] or 0) + 1) / 2.0
        ranked = rows
        for i, f in enumerate(features):
            ranks = average_ranks(rows, f, "_n").select(
                F.col("value").alias(f"_v{i}"), (F.col("rank") - middle).alias(f"_r{i}")
            )
            ranked = ranked.join(ranks, F.col(f) == F.col(f"_v{i}")).drop(f, f"_v{i}")
        pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
        sums = ranked.agg(*[F.sum(F.col("_n") * F.col(f"_r{i}") * F.col(f"_r{j}")) for i, j in pairs]).first()
    finally:
        rows.unpersist()
    cov = dict(zip(pairs, sums))
    out = {}
    for i, j in pairs:
        spread = math.sqrt((cov[i, i] or 0.0) * (cov[j, j] or 0.0))
        rho = math.nan if spread == 0 else 1.0 if i == j else cov[i, j] / spread
        out[features[i], features[j]] = out[features[j], features[i]] = rho
    return out
