"""Hourly pickup windows kept by a stream that remembers where it counted each trip.

The state of a trip is its newest version, with the hour and the fare counted for it.
Trips are dealt to groups by their id, and each group keeps the states of its trips as
one packed array, so that a micro-batch calls Python once per group, not once per trip.
When a corrected version arrives, however late, the stream takes the trip out of its
old window and counts it in its new one.  Each micro-batch so hands on small changes
to the windows, which are stored under the batch they come from; a batch that is
repeated after a stop replaces its own changes.  The windows are the sums of all
changes.  Unlike the windows of ``streaming.trips``, no trip table is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.tables import table_exists, write_batch_partition
from ..operators.trips import typed_valid_rows
from .trips import trip_file_stream

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGE_SCHEMA = "hour long, trips long, fare double"


COUNTED_TRIP = np.dtype([("trip_id", "i8"), ("version", "i8"), ("hour", "i8"), ("fare", "f8")])
# A group takes about 15 ms a micro-batch however few trips it has.  Fixed for the life of a checkpoint.
TRIP_GROUPS = 1024


def count_trips(key: tuple, arrived: Iterator[pd.DataFrame], counted: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the hourly windows when versions of a group's trips arrive."""
    before = np.frombuffer(counted.get[0], COUNTED_TRIP) if counted.exists else np.empty(0, COUNTED_TRIP)
    parts = [before]
    for frame in arrived:
        part = np.empty(len(frame), COUNTED_TRIP)
        for name in COUNTED_TRIP.names:
            part[name] = frame[name]
        parts.append(part)
    trips = np.concatenate(parts)
    was_counted = np.arange(len(trips)) < len(before)
    # The last of a trip counts: its newest version; of equal ones, the one already counted.
    order = np.lexsort((trips["fare"], trips["hour"], was_counted, trips["version"], trips["trip_id"]))
    trips, was_counted = trips[order], was_counted[order]
    counts = np.append(trips["trip_id"][1:] != trips["trip_id"][:-1], True)
    counted.update((trips[counts].tobytes(),))
    enter, leave = trips[counts & ~was_counted], trips[~counts & was_counted]
    if not len(enter):
        return
    yield pd.DataFrame({
        "hour": np.concatenate([enter["hour"], leave["hour"]]),
        "trips": np.repeat([1, -1], [len(enter), len(leave)]),
        "fare": np.concatenate([enter["fare"], -leave["fare"]]),
    })


def start_hourly_windows(
    spark: SparkSession,
    source_dir: str,
    changes_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once caught up.

    Trip files may arrive in any order.  The session must keep state in RocksDB:
    set ``spark.sql.streaming.stateStore.providerClass`` to ``STATE_STORE``.
    """
    hour = F.unix_date("pickup_day").cast("long") * 24 + F.hour("pickup_ts")
    versions = typed_valid_rows(trip_file_stream(spark, source_dir, max_files_per_trigger)).select(
        "trip_id", F.unix_micros("ingest_ts").alias("version"), hour.alias("hour"), "fare"
    )
    grouped = versions.withColumn("trip_group", F.pmod(F.xxhash64("trip_id"), F.lit(TRIP_GROUPS)))
    changes = grouped.groupBy("trip_group").applyInPandasWithState(
        count_trips, CHANGE_SCHEMA, "trips binary", "append", GroupStateTimeout.NoTimeout
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("hour").agg(F.sum("trips").alias("trips"), F.sum("fare").alias("fare"))
        write_batch_partition(summed, changes_path, str(batch_id))

    writer = changes.writeStream.foreachBatch(keep).outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hourly_windows(spark: SparkSession, changes_path: str) -> DataFrame:
    """window_start, window_end, trip_count and fare_total of every hour with trips."""
    if table_exists(spark, changes_path):
        changes = spark.read.parquet(changes_path)
    else:
        changes = spark.createDataFrame([], CHANGE_SCHEMA)
    totals = changes.groupBy("hour").agg(F.sum("trips").alias("trip_count"), F.sum("fare").alias("fare_total"))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).cast("timestamp_ntz")
    start = F.timestamp_add("HOUR", F.pmod("hour", F.lit(24)).cast("int"), day)
    return totals.where("trip_count > 0").select(
        start.alias("window_start"), F.timestamp_add("HOUR", F.lit(1), start).alias("window_end"), "trip_count", "fare_total"
    )
