"""Trip-record operators: validation, current versions, typed rows and features.

Delivered trips carry text dates and clocks and may arrive more than once:
as exact copies, or as corrected versions (same ``trip_id``, later
``ingest_ts``).  The *current* trip is the version with the greatest
``ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import timetext as tt
from .dedup import latest_per_key

TRIP_COLUMNS = [
    "trip_id", "pickup_date", "pickup_time", "dropoff_date", "dropoff_time",
    "distance", "fare", "tip", "ingest_ts",
]
TYPED_COLUMNS = ["trip_id", "pickup_ts", "dropoff_ts", "pickup_day", "distance", "fare", "tip", "ingest_ts"]
QUARANTINE_COLUMNS = ["trip_id", "ingest_ts", "pickup_date", "pickup_time", "dropoff_date", "dropoff_time", "reason"]


def current_trips(raw: DataFrame) -> DataFrame:
    """One row per trip_id: the delivered row with the greatest ingest_ts."""
    return latest_per_key(raw, "trip_id", "ingest_ts", TRIP_COLUMNS)


# Parsed forms of the four text columns.  They are computed once in their own
# projection and every derived value reads them, so the parsing expressions
# are evaluated once per row and generated code stays small.
PARSED = {
    "_pickup_day": ("pickup_date", tt.parse_date_text),
    "_pickup_secs": ("pickup_time", tt.clock_seconds),
    "_dropoff_day": ("dropoff_date", tt.parse_date_text),
    "_dropoff_secs": ("dropoff_time", tt.clock_seconds),
}


def with_parsed_times(df: DataFrame) -> DataFrame:
    return df.withColumns({name: fn(src) for name, (src, fn) in PARSED.items()})


def drop_parsed(df: DataFrame) -> DataFrame:
    return df.drop(*PARSED)


def with_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pickup_ts": tt.wall_clock_ts("pickup_date", "pickup_time"),
            "dropoff_ts": tt.wall_clock_ts("dropoff_date", "dropoff_time"),
        }
    )


def missing_measure() -> Column:
    return (
        F.col("distance").isNull() | F.isnan("distance") | F.col("fare").isNull() | F.col("tip").isNull()
    )


def rejection_reason() -> Column:
    """First failed ingest rule of a row with parsed timestamps; NULL when valid."""
    return (
        F.when(F.col("pickup_ts").isNull(), F.lit("bad_pickup"))
        .when(F.col("dropoff_ts").isNull(), F.lit("bad_dropoff"))
        .when(missing_measure(), F.lit("missing_measure"))
        .when(F.col("trip_id").isNull(), F.lit("missing_id"))
        .when(F.col("ingest_ts").isNull(), F.lit("missing_ingest_ts"))
    )


def checked_rows(raw: DataFrame) -> DataFrame:
    """Every delivered row with wall-clock timestamps; those failing validation with their raw text and first failed rule.

    A batch that is loaded keeps these rows, so that its texts are parsed once for both the table and the quarantine.
    """
    checked = with_timestamps(raw).withColumn("reason", rejection_reason())
    texts = ["pickup_date", "pickup_time", "dropoff_date", "dropoff_time"]
    return checked.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in texts})


def rejected_rows(checked: DataFrame) -> DataFrame:
    """The rows of ``checked_rows`` that failed validation."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def valid_rows(checked: DataFrame) -> DataFrame:
    """The typed rows of ``checked_rows`` that passed validation (all versions kept)."""
    return checked.where(F.col("reason").isNull()).withColumn("pickup_day", F.to_date("pickup_ts")).select(*TYPED_COLUMNS)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every delivered row failing validation, with its raw text and first failed rule."""
    return (
        with_timestamps(raw)
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def typed_valid_rows(raw: DataFrame) -> DataFrame:
    """Valid delivered rows with wall-clock timestamps (all versions kept)."""
    return (
        with_timestamps(raw)
        .where(rejection_reason().isNull())
        .withColumn("pickup_day", F.to_date("pickup_ts"))
        .select(*TYPED_COLUMNS)
    )


def trip_feature_columns(df: DataFrame) -> DataFrame:
    """Combined date-time text, duration minutes, pickup hour and its labels."""
    out = with_parsed_times(df).withColumns(
        {
            "pickup_datetime": F.concat(F.col("pickup_date"), F.lit(" "), F.col("pickup_time")),
            "dropoff_datetime": F.concat(F.col("dropoff_date"), F.lit(" "), F.col("dropoff_time")),
            "duration": tt.minutes_between_parts("_pickup_day", "_pickup_secs", "_dropoff_day", "_dropoff_secs"),
            "pickup_hour": tt.hour_of_seconds("_pickup_secs"),
        }
    ).withColumns(
        {
            "time_of_day": tt.time_of_day("pickup_hour"),
            "pickup_period": tt.twelve_hour_label("pickup_hour"),
            "next_hour_period": tt.next_hour_label("pickup_hour"),
        }
    )
    return drop_parsed(out)


def with_duration(df: DataFrame) -> DataFrame:
    """``df`` with the minutes from pickup to dropoff; NULL where a text does not parse."""
    moments = df.withColumns(
        {
            "_pickup": tt.wall_clock_ts("pickup_date", "pickup_time"),
            "_dropoff": tt.wall_clock_ts("dropoff_date", "dropoff_time"),
        }
    )
    return moments.withColumn("duration", tt.minutes_between("_pickup", "_dropoff")).drop("_pickup", "_dropoff")


def known_durations(df: DataFrame) -> DataFrame:
    """The trips whose duration is known.

    A filter would parse the texts behind the duration, and the trips that pass would parse them again.
    """
    return df.select(F.inline(F.when(F.col("duration").isNotNull(), F.array(F.struct(*df.columns)))))
