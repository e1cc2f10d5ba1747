"""Scoring newly delivered trips with a saved fare model.

Each micro-batch of trip files is validated like the trip ingest, priced with the
model that ``plans.fares.save_models`` kept, and merged into the score table, where
a trip keeps the score of its newest version.  Replaying a batch, or files that
arrive out of order, change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import trips as TR
from ..operators.linear import LinearModel
from ..operators.tables import merge_latest, table_exists
from ..plans.fares import load_models
from .trips import trip_file_stream

SCORE_COLUMNS = ["trip_id", "ingest_ts", "fare", "prediction", "residual"]
SCORE_SCHEMA = "trip_id long, ingest_ts timestamp, fare double, prediction double, residual double"


def scored_trips(delivered: DataFrame, model: LinearModel) -> DataFrame:
    """Prediction and residual of every valid delivered row."""
    valid = TR.with_duration(TR.with_timestamps(delivered).where(TR.rejection_reason().isNull()))
    return valid.select(
        "trip_id", "ingest_ts", "fare", F.to_date("pickup_ts").alias("pickup_day"), model.prediction().alias("prediction")
    ).withColumn("residual", F.col("fare") - F.col("prediction"))


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    if not table_exists(spark, scores_path):
        return spark.createDataFrame([], SCORE_SCHEMA)
    return spark.read.parquet(scores_path).select(*SCORE_COLUMNS)


def start_fare_scoring(
    spark: SparkSession, source_dir: str, models_path: str, scores_path: str, checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring stream; with ``available_now`` it stops once caught up."""
    model = load_models(spark, models_path)["m2"]

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_latest(
            spark, scored_trips(batch, model), scores_path, "trip_id", "ingest_ts", "pickup_day",
            SCORE_COLUMNS + ["pickup_day"],
        )

    writer = (
        trip_file_stream(spark, source_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
