"""Fare models that are refitted every month and stay in force until the next one.

All versions are kept with the day from which they are in force, so that a trip can
be priced, at any later time, as it was at its pickup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timetext import parse_date_text
from ..operators.linear import determines_weights, fit_from_moments, grouped_moments
from ..sources.tables import checkpointed, scratch_path
from .fares import M2_FEATURES
from .trips import clean_durations

MONTH_TRIPS = 30
VERSION_SCHEMA = "model_month date, in_force_from date, train_rows long, intercept double, w_distance double, w_duration double"


def fit_monthly_models(priced: DataFrame, least_trips: int = MONTH_TRIPS) -> DataFrame:
    """A model of fare on distance and duration for each ``month`` that has enough trips.

    Months whose trips do not determine the weights have none.  All months take one
    grouped pass; only their moments reach the driver.
    """
    versions = []
    for (month,), moments in grouped_moments(priced, ["month"], [*M2_FEATURES, "fare"]).items():
        if moments.n >= least_trips and determines_weights(moments):
            fit = fit_from_moments(moments, M2_FEATURES)
            next_month = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
            versions.append((month, next_month, moments.n, fit.intercept, *fit.coefficients))
    return priced.sparkSession.createDataFrame(versions, VERSION_SCHEMA)


def price_in_force(priced: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trip's fare beside the prediction of the model in force in its ``month``.

    The model of each month is looked up once among the versions.  Trips then find
    theirs by the month.  There are few months however many trips, so every task gets
    them all, and no task has to hold the trips of a range of time.
    """
    months = priced.select("month").distinct()
    latest = months.join(versions, F.col("in_force_from") <= F.col("month")).groupBy("month").agg(
        F.max(F.struct("model_month", "intercept", "w_distance", "w_duration")).alias("model")
    )
    prediction = F.col("model.intercept") + F.col("model.w_distance") * F.col("distance") + F.col("model.w_duration") * F.col("duration")
    return priced.join(F.broadcast(latest), "month", "left").select("trip_id", "fare", "model.model_month", prediction.alias("prediction"))


def fare_models_in_force(spark: SparkSession, base_dir: str, versions_path: str | None = None) -> DataFrame:
    """Fit and keep a model for every month, and price each cleaned trip with the one in force."""
    month = F.trunc(parse_date_text("pickup_date"), "month").alias("month")
    cleaned = clean_durations(spark, base_dir, ["pickup_date"]).where(F.col("duration").isNotNull())
    priced = checkpointed(cleaned.select("trip_id", month, "distance", "duration", "fare"))
    path = versions_path or scratch_path(spark, "fare-versions")
    fit_monthly_models(priced).coalesce(1).write.parquet(path)
    return price_in_force(priced, spark.read.schema(VERSION_SCHEMA).parquet(path))
