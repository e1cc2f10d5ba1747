"""Demand over time: trips under way at once, a forecast for every hour of the coming week, and lasting shifts."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timetext import minutes_between
from ..operators.segments import level_shifts
from ..sources.tables import checkpointed
from .tasks import new_run_id, record
from .trips import valid_trips

LONGEST_MINUTES = 24 * 60
LAGS = (7, 14, 21, 28)
AHEAD = 7


def trips_under_way_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the most valid trips under way at once, when this was first reached, and the average."""
    return most_under_way(valid_trips(spark, base_dir, ["pickup_ts", "dropoff_ts"]))


def most_under_way(trips: DataFrame) -> DataFrame:
    """day, most_trips, first_reached and average_trips of trips from pickup_ts to dropoff_ts.

    Trips that do not end after their start, or last more than a day, are left out.
    A trip over midnight is cut into a part for each day.  Starts and ends are first
    added up per moment, so that a day has at most one row for each of its moments,
    however many trips there are.
    """
    minutes = minutes_between("pickup_ts", "dropoff_ts")
    midnight = F.to_date("dropoff_ts").cast("timestamp_ntz")
    whole = F.struct(F.col("pickup_ts").alias("start"), F.col("dropoff_ts").alias("end"))
    cut = F.array(F.struct(F.col("pickup_ts").alias("start"), midnight.alias("end")), F.struct(midnight.alias("start"), F.col("dropoff_ts").alias("end")))
    parts = (
        trips.where((minutes > 0) & (minutes <= LONGEST_MINUTES))
        .select(F.explode(F.when(F.to_date("pickup_ts") < F.to_date("dropoff_ts"), cut).otherwise(F.array(whole))).alias("part"))
        .select(F.to_date("part.start").alias("day"), "part.*")
        .where(F.col("start") < F.col("end"))
    )
    started = F.struct(F.col("start").alias("moment"), F.lit(1).alias("change"), F.round(minutes_between("start", "end") * 60).cast("long").alias("seconds"))
    ended = F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("seconds"))
    moments = (
        parts.select("day", F.explode(F.array(started, ended)).alias("m"))
        .groupBy("day", "m.moment")
        .agg(F.sum("m.change").alias("change"), F.sum("m.seconds").alias("seconds"))
    )
    until_then = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    under_way = moments.withColumn("trips", F.sum("change").over(until_then))
    return under_way.groupBy("day").agg(
        F.max("trips").alias("most_trips"),
        F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("first_reached"),
        (F.sum("seconds") / 86400).alias("average_trips"),
    )


def demand_forecast(
    spark: SparkSession,
    base_dir: str,
    history_path: str | None = None,
    first_day: dt.date = dt.date(2016, 1, 1),
    last_day: dt.date = dt.date(2017, 12, 31),
) -> DataFrame:
    """Forecast of every hour's trips, for all days with four earlier weeks and the week to come.

    With ``history_path``, the mean absolute error over all past hours is recorded as
    a run of the task ``demand_forecast``.
    """
    result = checkpointed(forecast_hours(valid_trips(spark, base_dir, ["pickup_day", "pickup_ts"]), first_day, last_day))
    if history_path is not None:
        error = result.agg(F.avg(F.abs(F.col("forecast") - F.col("actual")))).first()[0]
        now = dt.datetime.now(dt.timezone.utc)
        record(spark, history_path, [(new_run_id(), now, "demand_forecast", "mean_of_weeks", None, "mae", None, error)])
    return result


def forecast_hours(trips: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """day, pickup_hour, forecast and actual; the forecast is the mean of the same hour in the four weeks before.

    Trips are counted per hour first; what is moved ahead, a week at a time, are the counts.
    """
    counts = (
        trips.where(F.col("pickup_day").between(first_day, last_day))
        .groupBy("pickup_day", F.hour("pickup_ts").alias("pickup_hour"))
        .agg(F.count("*").alias("trips"))
    )
    days_later = F.explode(F.array(*(F.lit(days) for days in (0, *LAGS)))).alias("days")
    known = (
        counts.select("*", days_later)
        .groupBy(F.date_add("pickup_day", F.col("days")).alias("day"), "pickup_hour")
        .agg(
            F.sum(F.when(F.col("days") > 0, F.col("trips")).otherwise(0)).alias("earlier"),
            F.sum(F.when(F.col("days") == 0, F.col("trips")).otherwise(0)).alias("now"),
        )
    )
    first, last = first_day + dt.timedelta(days=max(LAGS)), last_day + dt.timedelta(days=AHEAD)
    hours = trips.sparkSession.range((last - first).days * 24 + 24).select(
        F.date_add(F.lit(first), F.floor(F.col("id") / 24).cast("int")).alias("day"), (F.col("id") % 24).cast("int").alias("pickup_hour")
    )
    return hours.join(known, ["day", "pickup_hour"], "left").select(
        "day",
        "pickup_hour",
        (F.coalesce("earlier", F.lit(0)) / len(LAGS)).alias("forecast"),
        F.when(F.col("day") <= last_day, F.coalesce("now", F.lit(0))).cast("long").alias("actual"),
    )


def demand_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady demand: first and last day, trips per day, and the change from the period before."""
    days = valid_trips(spark, base_dir, ["pickup_day"]).groupBy("pickup_day").agg(F.count("*").alias("trips"))
    rows = steady_periods({r["pickup_day"]: r["trips"] for r in days.collect()})
    return spark.createDataFrame(rows, "first_day date, last_day date, trips_per_day double, change double")


def steady_periods(trips: dict[dt.date, int]) -> list[tuple]:
    """The periods between lasting shifts of the daily number of trips; days without trips count as 0.

    The usual difference between weekdays is taken out before shifts are looked for.
    """
    if not trips:
        return []
    first, size = min(trips), (max(trips) - min(trips)).days + 1
    counts = np.array([trips.get(first + dt.timedelta(days=i), 0) for i in range(size)], float)
    weekday = np.arange(size) % 7
    usual = np.array([np.median(counts[weekday == d]) if (weekday == d).any() else 0.0 for d in range(7)])
    bounds = [0, *level_shifts(counts - usual[weekday]), size]
    rows, before = [], None
    for start, end in zip(bounds, bounds[1:]):
        level = float(counts[start:end].mean())
        days = first + dt.timedelta(days=start), first + dt.timedelta(days=end - 1)
        rows.append((*days, level, None if before is None else level - before))
        before = level
    return rows
