"""Continuous ingest of trip files with Structured Streaming.

Delivered CSV files are read as a file stream under the declared schema.
Each micro-batch is merged into the typed trip table (newest version per
trip_id) and its invalid rows are written to the quarantine table under the
ids of the stream and the micro-batch.  Progress is kept in the query's checkpoint, so a stopped
query resumes with the next unprocessed files.  Both writes are
repeat-safe -- the merge keeps the newest version, and the quarantine
partition of a batch id is replaced, not appended -- so a micro-batch that
is replayed after a failure neither loses nor doubles anything.

Rows may arrive days late: there is no event-time cut-off, because a late
row can still be the newest version of its trip.  Optionally the job also
maintains hourly pickup windows (trip count and fare total).  A window
depends only on the current trips of its pickup day, so each micro-batch
recomputes the windows of the days it touched from the trip table and
replaces those day partitions: a corrected trip leaves its old window and
enters its new one exactly once.  The days are noted beside the windows before
the trips are merged, because a batch that is replayed after the merge finds
nothing left to merge and could not tell which windows are still due.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.tables import empty_partitions, table_exists, write_partitions
from ..plans.ingest import load_batch, read_trip_table
from ..sources.csv import delivered_rows

WINDOW_PARTITION = "window_day"


def trip_file_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return delivered_rows(reader, source_dir)


def hourly_windows(trips: DataFrame) -> DataFrame:
    """Trip count and fare total per one-hour pickup window (wall-clock)."""
    start = F.timestamp_add("HOUR", F.hour("pickup_ts"), F.to_date("pickup_ts").cast("timestamp_ntz"))
    return (
        trips.groupBy(start.alias("window_start"), F.col("pickup_day").alias(WINDOW_PARTITION))
        .agg(F.count("*").alias("trip_count"), F.sum("fare").alias("fare_total"))
        .withColumn("window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
    )


def refresh_windows(spark: SparkSession, table_path: str, windows_path: str, days: list) -> None:
    """Recompute the windows of the given pickup days from the trip table."""
    if not days:
        return
    trips = read_trip_table(spark, table_path).where(F.col("pickup_day").isin(days))
    windows = hourly_windows(trips)
    write_partitions(windows, windows_path, WINDOW_PARTITION, sized=True)
    empty_partitions(windows, windows_path, WINDOW_PARTITION, days)


def note_days(spark: SparkSession, windows_path: str, batch_id: str, days: list) -> None:
    """Keep the pickup days whose windows a batch must refresh."""
    noted = spark.createDataFrame([(d,) for d in days], "pickup_day date")
    noted.write.mode("overwrite").parquet(noted_days_path(windows_path, batch_id))


def noted_days(spark: SparkSession, windows_path: str, batch_id: str) -> list:
    path = noted_days_path(windows_path, batch_id)
    return [r[0] for r in spark.read.parquet(path).collect()] if table_exists(spark, path) else []


def noted_days_path(windows_path: str, batch_id: str) -> str:
    return f"{windows_path.rstrip('/')}-due/batch={batch_id}"


def read_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    return spark.read.parquet(windows_path).select("window_start", "window_end", "trip_count", "fare_total")


def start_trip_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    windows_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once caught up."""

    def process(batch: DataFrame, number: int) -> None:
        # Another stream, or this one with a new checkpoint, counts its batches from 0 again.
        batch_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{number}"
        if windows_path is None:
            load_batch(spark, batch, table_path, quarantine_path, batch_id)
        else:
            due = partial(note_days, spark, windows_path, batch_id)
            load_batch(spark, batch, table_path, quarantine_path, batch_id, due)
            refresh_windows(spark, table_path, windows_path, noted_days(spark, windows_path, batch_id))

    writer = (
        trip_file_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
