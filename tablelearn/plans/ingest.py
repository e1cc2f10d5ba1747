"""Loading delivered trip files into the typed trip table.

The typed table holds one row per trip_id -- its newest valid version --
with wall-clock ``pickup_ts``/``dropoff_ts`` and is partitioned by
``pickup_day``.  Rows failing validation go to a quarantine table with the
first rule they broke.  Loading files in one batch or many gives the same
table, because each load is a newest-version merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import trips as TR
from ..operators.key_index import index_keys
from ..operators.tables import MergeResult, merge_latest, stored_table, table_exists, write_batch_partition
from ..sources.csv import read_trip_csv

TABLE_KEY = "trip_id"
TABLE_VERSION = "ingest_ts"
TABLE_PARTITION = "pickup_day"


def load_batch(
    spark: SparkSession,
    delivered: DataFrame,
    table_path: str,
    quarantine_path: str,
    batch_label: str,
    before_write: Callable[[list], None] | None = None,
) -> MergeResult:
    """Record a batch's rejected rows and merge its valid ones into the typed trip table.

    Loading the same label again replaces its rejected rows.
    """
    checked = TR.checked_rows(delivered).persist()
    try:
        write_batch_partition(TR.rejected_rows(checked), quarantine_path, batch_label)
        rows = TR.valid_rows(checked)
        return merge_latest(
            spark, rows, table_path, TABLE_KEY, TABLE_VERSION, TABLE_PARTITION, TR.TYPED_COLUMNS, before_write
        )
    finally:
        checked.unpersist()


def index_trips(spark: SparkSession, table_path: str) -> None:
    """Index the trip table, so that later merges need not read all its keys."""
    index_keys(spark, table_path, TABLE_KEY, TABLE_VERSION, TABLE_PARTITION)


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    stored = stored_table(spark, table_path)
    if stored is None:
        return spark.createDataFrame(
            [],
            "trip_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_day date, "
            "distance double, fare double, tip double, ingest_ts timestamp",
        )
    return stored.select(*TR.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    if not table_exists(spark, quarantine_path):
        return spark.createDataFrame(
            [],
            "trip_id long, ingest_ts timestamp, pickup_date string, pickup_time string, "
            "dropoff_date string, dropoff_time string, reason string",
        )
    return spark.read.parquet(quarantine_path).select(*TR.QUARANTINE_COLUMNS)


def ingest_trip_files(
    spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str, batch_label: str
) -> MergeResult:
    """Read delivered CSV files, quarantine invalid rows, and merge valid ones."""
    return load_batch(spark, read_trip_csv(spark, csv_path), table_path, quarantine_path, batch_label)
