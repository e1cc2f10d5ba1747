"""Checks on the fare models and on the fares: how certain weights are, and which trips were charged wrongly."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timetext import minutes_between
from ..operators.linear import fit_least_squares_many
from ..operators.resampling import resampled_weights
from ..operators.robust import fit_huber
from ..sources.tables import checkpointed, scratch_path
from .fares import M1_FEATURES, M2_FEATURES, model_input, save_models
from .trips import valid_trips

RESAMPLES = 1000
INTERVAL = (0.025, 0.975)


def fare_weight_intervals(spark: SparkSession, base_dir: str, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Every weight of both fare models with the interval that holds 95% of its refits on resampled trips."""
    train = model_input(spark, base_dir).where("split = 'train'").drop("split").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = weight_intervals(train, resamples, seed)
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, term string, weight double, lower double, upper double")


def weight_intervals(train: DataFrame, resamples: int, seed: int) -> list[tuple]:
    """(model, term, weight, lower, upper) of both fare models."""
    inputs = {"m1": (M1_FEATURES, F.lit(True)), "m2": (M2_FEATURES, F.col("duration").isNotNull())}
    fits, rows = fit_least_squares_many(train, inputs, "fare"), []
    center = train.agg(*(F.avg(c).alias(c) for c in ("distance", "duration", "fare"))).first()
    for name, (features, _) in inputs.items():
        fit = fits[name]
        bounds = np.full((2, len(features) + 1), None)
        if fit.fitted:
            near = [center[c] for c in (*features, "fare")]
            bounds = np.quantile(resampled_weights(train, "trip_id", features, "fare", near, resamples, seed), INTERVAL, axis=0).tolist()
        rows += zip([name] * len(bounds[0]), ["intercept", *features], [fit.intercept, *fit.coefficients], *bounds)
    return rows


def fare_audit(
    spark: SparkSession, base_dir: str, limit: float = 10.0, usual_error: float = 2.0, model_path: str | None = None
) -> DataFrame:
    """Valid trips whose fare is more than ``limit`` dollars from what their distance and duration explain.

    Nothing is cleaned away before the fit; instead errors beyond ``usual_error``
    count in proportion only.  The model is kept at ``model_path`` (by default a new
    folder of the checkpoint directory).
    """
    minutes = minutes_between("pickup_ts", "dropoff_ts")
    finite = [~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("distance", "fare")]
    trips = valid_trips(spark, base_dir, ["pickup_ts", "dropoff_ts", "distance", "fare"]).where(finite[0] & finite[1])
    trips = checkpointed(trips.select("trip_id", "distance", minutes.alias("duration"), "fare"))
    model = fit_huber(trips, M2_FEATURES, "fare", usual_error, "audit")
    save_models(spark, [model], model_path or scratch_path(spark, "fare-audit"))
    expected = model.prediction() if model.fitted else F.lit(None).cast("double")
    error = F.col("fare") - F.col("expected_fare")
    return (
        trips.select("trip_id", "fare", expected.alias("expected_fare"))
        .where(F.abs(error) > limit)
        .withColumn("kind", F.when(error > 0, "over").otherwise("under"))
    )
