"""Connected components of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.sources.tables import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long) that has a link to another.

    The component is its smallest node.  Each round points the larger
    neighbours of every node, then the node and its smaller neighbours, at the
    smallest one, until all links are stars; the number of rounds grows with
    the logarithm of the longest chain.  Rounds are checkpointed.  Links with a
    null end are ignored.
    """
    ends = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars = checkpointed(ends.where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct())
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        stars = checkpointed(smaller.distinct())
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(stars: DataFrame) -> tuple:
    shares = (F.sum(F.shiftrightunsigned(F.xxhash64("u", "v", F.lit(i)), 24)) for i in range(2))
    return tuple(stars.agg(F.count("*"), *shares).first())
