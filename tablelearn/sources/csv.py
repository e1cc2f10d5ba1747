"""Reading delivered trip CSV files under a declared schema.

The schema is never inferred: date and clock columns stay text (inference
would turn ``9:05`` into a timestamp on today's date).  Text is kept as
written, including spaces inside quoted fields; an empty field reads as
NULL; ``NaN`` reads as NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

TRIP_CSV_SCHEMA = (
    "trip_id long, pickup_date string, pickup_time string, dropoff_date string, dropoff_time string, "
    "distance double, fare double, tip double, ingest_ts timestamp"
)
TEXT_COLUMNS = ("pickup_date", "pickup_time", "dropoff_date", "dropoff_time")
# Timestamp layout of ingest_ts in the files: ISO-8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
}


# The usual text of ingest_ts.  A cast reads it several times as fast as parsing by layout.
USUAL_TIMESTAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}(Z|[+-]\d\d:\d\d)\z"


def trip_csv_options(**overrides: str) -> dict[str, str]:
    opts = dict(CSV_OPTIONS)
    opts.update(overrides)
    return opts


def read_trip_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Typed trip rows from every CSV file under ``path`` (a folder or glob)."""
    return delivered_rows(spark.read, path, **options)


def delivered_rows(reader: DataFrameReader | DataStreamReader, path: str, **options: str) -> DataFrame:
    """Typed trip rows of the CSV files under ``path``, read at once or as a stream."""
    reader = reader.options(**trip_csv_options(**options))
    if options:
        return normalize_text(reader.schema(TRIP_CSV_SCHEMA).csv(path))
    rows = reader.schema(TRIP_CSV_SCHEMA.replace("ingest_ts timestamp", "ingest_ts string")).csv(path)
    return normalize_text(rows.withColumn("ingest_ts", ingest_moment("ingest_ts")))


def ingest_moment(text: str) -> Column:
    """The moment that a text in ``TIMESTAMP_FORMAT`` names; NULL for any other text."""
    usual = F.when(F.col(text).rlike(USUAL_TIMESTAMP), F.col(text).try_cast("timestamp"))
    return F.coalesce(usual, F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def normalize_text(df: DataFrame) -> DataFrame:
    """Empty date and clock text becomes NULL; everything else is kept as written."""
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in TEXT_COLUMNS})


def write_trip_csv(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write trip rows as CSV files with a header, readable by ``read_trip_csv``."""
    out = df.repartition(files) if files else df
    out.write.mode(mode).options(**trip_csv_options(emptyValue="")).csv(path)
