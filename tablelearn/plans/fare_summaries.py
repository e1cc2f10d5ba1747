"""Fare quantiles of any month or year from small daily summaries.

Every pickup day has one summary: the number of its fares and a sketch of their
distribution, whose size is bounded however many trips the day has.  Sketches of
days merge into those of months and years, so that the trips are read once.

Summaries are only added.  When a merge changes the trips of some days, new
summaries of these days are written, and the newest of each day counts.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..sources.tables import scratch_path
from .ingest import read_trip_table
from .trips import valid_trips

PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)
# Ranks are off by about 0.2% of the fares; a sketch takes at most some 40 kB.
SKETCH_SIZE = 1600


def add_fare_summaries(trips: DataFrame, path: str, days: Sequence | None = None) -> None:
    """Write one summary for each pickup day of ``trips``, or for each of ``days``.

    Of ``days``, those without trips get an empty summary, which replaces that of
    the trips they had before.
    """
    summaries = trips.where(~F.isnan("fare")).groupBy("pickup_day").agg(
        F.count("fare").alias("trips"), F.kll_sketch_agg_double("fare", SKETCH_SIZE).alias("fares")
    )
    if days is not None:
        due = trips.sparkSession.createDataFrame([(d,) for d in days], "pickup_day date")
        summaries = due.join(summaries, "pickup_day", "left").fillna(0, "trips")
    summaries.withColumn("written", F.lit(time.time_ns())).coalesce(1).write.mode("append").parquet(path)


def refresh_fare_summaries(spark: SparkSession, table_path: str, path: str, days: Sequence) -> None:
    """Summarize the pickup days that a merge into the trip table has changed."""
    changed = read_trip_table(spark, table_path).where(F.col("pickup_day").isin(list(days)))
    add_fare_summaries(changed, path, days)


def fare_quantiles(spark: SparkSession, path: str, probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """Quantiles of the fares of every month and year, from the stored summaries alone."""
    days = latest_per_key(spark.read.parquet(path), "pickup_day", "written").where("trips > 0")
    periods = F.explode(F.array(F.date_format("pickup_day", "yyyy-MM"), F.date_format("pickup_day", "yyyy")))
    merged = (
        days.select(periods.alias("period"), "trips", "fares")
        .groupBy("period")
        .agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares").alias("fares"))
    )
    values = [F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_double("fares", F.lit(p)).alias("value")) for p in probabilities]
    return merged.select("period", "trips", F.inline(F.array(*values))).select("period", "p", "trips", "value")


def fare_quantiles_by_period(spark: SparkSession, base_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Summarize the valid trips by day, and answer every month and year from the summaries."""
    path = summaries_path or scratch_path(spark, "fare-summaries")
    add_fare_summaries(valid_trips(spark, base_dir, ["pickup_day", "fare"]), path)
    return fare_quantiles(spark, path)
