"""Trip jobs: current trips, validation, cleaning, features, profiles and demand.

Every job takes a Spark session and the folder holding ``trip_records.parquet``
and returns a DataFrame.  Thresholds (quantiles, means) are computed by
distributed aggregates and enter later stages as literals, so no job joins
row-level data to a statistics table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timetext as tt
from ..operators import cleaning, trips
from ..operators.cleaning import present
from ..operators.dedup import latest_per_key
from ..operators.quantiles import DEFAULT_PROBABILITIES, approx_quantiles, exact_quantiles, quantile_frame
from ..operators.ranks import rank_correlations
from ..operators.sampling import sample_by_key, split_label
from ..sources.tables import read_table, stored

MEASURES = ("distance", "fare", "tip")


def raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_records")


def current_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered trips reduced to the newest version of each trip_id."""
    return trips.current_trips(raw_trips(spark, base_dir))


def current_columns(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """Newest version of each trip with only ``columns`` (plus trip_id and ingest_ts).

    The columns are chosen before the shuffle that picks the newest version,
    so a job moves only what it reads.
    """
    keep = ["trip_id", "ingest_ts"] + [c for c in columns if c not in ("trip_id", "ingest_ts")]
    return latest_per_key(raw_trips(spark, base_dir).select(*keep), "trip_id", "ingest_ts")


def current_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of each trip, narrowed to its key and measures before the shuffle."""
    return current_columns(spark, base_dir, MEASURES)


def valid_trips(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """Newest valid version of each trip as the ingest types it, with trip_id, ingest_ts and ``columns``."""
    typed = trips.typed_valid_rows(raw_trips(spark, base_dir))
    return latest_per_key(typed.select("trip_id", "ingest_ts", *columns), "trip_id", "ingest_ts")


def clean_columns(
    spark: SparkSession, base_dir: str, columns: Sequence[str], derive: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Cleaned trips with only ``columns`` and the measures, or with what ``derive`` makes of them.

    ``derive`` is applied before the newest versions are stored, so that no later step computes its columns again.
    """
    cols = list(dict.fromkeys(list(columns) + list(MEASURES)))
    current = current_columns(spark, base_dir, cols)
    return cleaned(derive(current) if derive else current)


def cleaned(current: DataFrame) -> DataFrame:
    """Current trips that pass all cleaning stages.

    The newest versions are found once and stored; the thresholds and the result are read from there.
    """
    kept = stored(current, "current-trips")
    return cleaning.plan_cleaning(kept).apply(kept)


TEXT_TIMES = ("pickup_date", "pickup_time", "dropoff_date", "dropoff_time")


def clean_durations(spark: SparkSession, base_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Cleaned trips with trip_id, ``columns``, the measures and the duration, NULL where a text does not parse.

    Durations are stored with the newest versions, so that no later step parses the texts again.
    """
    kept = dict.fromkeys(["trip_id", *columns, *MEASURES, "duration"])
    return clean_columns(spark, base_dir, TEXT_TIMES, lambda current: trips.with_duration(current).select(*kept))


def clean_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current trips without negative money, fares above the 99th percentile,
    or distance, tip or fare outside 1.5 interquartile ranges."""
    return cleaned(current_trips(spark, base_dir))


def clean_trips_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after each cleaning stage and the fences that stage used.

    The deduplicated measures are kept for the threshold rounds and the
    final count, so the newest-version shuffle runs once.
    """
    cur = current_measures(spark, base_dir).select(*MEASURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan = cleaning.plan_cleaning(cur)
        return cleaning.stage_counts(cur, plan)
    finally:
        cur.unpersist()


def trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-time text, duration, pickup hour, time-of-day bucket and hour labels."""
    return trips.trip_feature_columns(current_columns(spark, base_dir, TEXT_TIMES)).select(
        "trip_id", "pickup_datetime", "dropoff_datetime", "duration", "pickup_hour",
        "time_of_day", "pickup_period", "next_hour_period",
    )


def hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned trips per pickup hour with its start and end labels, in clock order."""
    hourly = (
        clean_columns(spark, base_dir, ["pickup_time"])
        .select(tt.clock_hour("pickup_time").alias("pickup_hour"))
        .where(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_hour")
        .agg(F.count("*").alias("trip_count"))
    )
    return hourly.select(
        "pickup_hour",
        tt.twelve_hour_label("pickup_hour").alias("pickup_period"),
        tt.next_hour_label("pickup_hour").alias("next_hour_period"),
        "trip_count",
    ).orderBy("pickup_hour")


def peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest pickup hour; ties go to the earliest hour."""
    return hourly_demand(spark, base_dir).orderBy(F.desc("trip_count"), F.asc("pickup_hour")).limit(1)


def trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count and average fare, tip and distance of cleaned trips."""
    return clean_columns(spark, base_dir, []).agg(
        F.count("*").alias("total_records"),
        F.avg("fare").alias("average_fare"),
        F.avg("tip").alias("average_tip"),
        F.avg("distance").alias("average_distance"),
    )


def trips_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per ISO weekday of pickup, distinct pickup dates and trips per date."""
    days = (
        current_columns(spark, base_dir, ["pickup_date"])
        .select(tt.parse_date_text("pickup_date").alias("d"))
        .where(F.col("d").isNotNull())
    )
    # Count per date first (small), then roll dates up to weekdays.
    per_date = days.groupBy("d").agg(F.count("*").alias("n"))
    return (
        per_date.groupBy(tt.iso_weekday("d").alias("day_of_week"))
        .agg(F.sum("n").alias("trip_count"), F.count("*").alias("days"))
        .withColumn("trips_per_day", F.col("trip_count") / F.col("days"))
        .select(F.col("day_of_week").cast("int"), "trip_count", "days", "trips_per_day")
    )


def demand_by_time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned trips, average fare and tip per time-of-day bucket (NULL bucket kept)."""
    return (
        clean_columns(spark, base_dir, ["pickup_time"])
        .withColumn("time_of_day", tt.time_of_day(tt.clock_hour("pickup_time")))
        .groupBy("time_of_day")
        .agg(F.count("*").alias("trip_count"), F.avg("fare").alias("avg_fare"), F.avg("tip").alias("avg_tip"))
    )


def describe_trip_columns(spark: SparkSession, base_dir: str, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Typed count, mean, sample deviation, min and max per column (NULL/NaN left out)."""
    cur = current_columns(spark, base_dir, columns)
    aggs = []
    for c in columns:
        v = F.when(present(c), F.col(c))
        n = F.count(v)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                n.alias("count"),
                F.avg(v).alias("mean"),
                F.when(n >= 2, F.stddev_samp(v)).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    return cur.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def trip_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, unusable, negative and extreme value counts per delivered trip column."""
    raw = raw_trips(spark, base_dir)
    text_cols = {
        "pickup_date": tt.parse_date_text("pickup_date"),
        "pickup_time": tt.clock_hour("pickup_time"),
        "dropoff_date": tt.parse_date_text("dropoff_date"),
        "dropoff_time": tt.clock_hour("dropoff_time"),
    }
    extreme = {"distance": 100.0, "fare": 500.0, "tip": 200.0}
    zero = F.lit(0).cast("long")
    entries = []

    def entry(name, nulls, bad, neg, ext):
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows"),
            nulls.alias("null_count"),
            bad.alias("bad_count"),
            neg.alias("negative_count"),
            ext.alias("extreme_count"),
        )

    entries.append(entry("trip_id", F.count_if(F.col("trip_id").isNull()), F.count_if(F.col("trip_id") == 0), zero, zero))
    for c, parsed in text_cols.items():
        entries.append(
            entry(c, F.count_if(F.col(c).isNull()), F.count_if(F.col(c).isNotNull() & parsed.isNull()), zero, zero)
        )
    for c, limit in extreme.items():
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        entries.append(
            entry(
                c,
                F.count_if(F.col(c).isNull()),
                F.count_if(F.isnan(c)),
                F.count_if(ok & (F.col(c) < 0)),
                F.count_if(ok & (F.col(c) > limit)),
            )
        )
    return raw.agg(F.array(*entries).alias("s")).select(F.inline("s"))


def trip_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered row failing ingest validation, with the first failed rule."""
    return trips.quarantine_rows(raw_trips(spark, base_dir))


def trip_projection(
    spark: SparkSession,
    base_dir: str,
    mapping: Sequence[tuple[str, str]] = (("trip_id", "trip_id"), ("distance", "miles"), ("fare", "fare_amount"), ("tip", "tip_amount")),
) -> DataFrame:
    """Selected measure columns under new names, in the given order."""
    raw = raw_trips(spark, base_dir)
    unknown = [src for src, _ in mapping if src not in raw.columns]
    if unknown:
        raise ValueError(f"unknown trip columns: {unknown}")
    return raw.select(*[F.col(src).alias(dst) for src, dst in mapping])


def head_trips(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n current trips with the smallest trip_id, in trip_id order.

    The n smallest ids come from a one-column distinct and a bounded top-n;
    only the delivered rows of those n trips are then reduced to their
    newest version, so full rows of other trips are never shuffled.
    """
    raw = raw_trips(spark, base_dir)
    first_ids = raw.select("trip_id").distinct().orderBy("trip_id").limit(n)
    rows = raw.join(first_ids, "trip_id", "left_semi")
    return trips.current_trips(rows).orderBy("trip_id")


def trip_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows, distinct trips, and current trips in each split, in one shuffle."""
    per_trip = raw_trips(spark, base_dir).groupBy("trip_id").agg(F.count("*").alias("copies"))
    train = split_label("trip_id") == "train"
    return per_trip.agg(
        F.sum("copies").cast("long").alias("delivered_rows"),
        F.count("*").alias("distinct_trips"),
        F.count_if(train).alias("train_rows"),
        F.count_if(~train).alias("test_rows"),
    )


def trip_split(spark: SparkSession, base_dir: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """'train' or 'test' per trip, from a hash of its key."""
    ids = raw_trips(spark, base_dir).select("trip_id").distinct()
    return ids.withColumn("split", split_label("trip_id", weights, seed))


def trip_sample(spark: SparkSession, base_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Reproducible, nested Bernoulli sample of current trip ids."""
    ids = raw_trips(spark, base_dir).select("trip_id").distinct()
    return sample_by_key(ids, "trip_id", fraction, seed)


def trip_quantiles(
    spark: SparkSession, base_dir: str, columns: Sequence[str] = MEASURES, probabilities: Sequence[float] = DEFAULT_PROBABILITIES
) -> DataFrame:
    """Exact quantiles (data values) of current trip measures.

    The newest versions of the measures are deduplicated once and kept
    (memory, spilling to disk) for the few aggregate rounds of the search.
    """
    cur = current_columns(spark, base_dir, columns).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = exact_quantiles(cur, columns, probabilities)
    finally:
        cur.unpersist()
    return quantile_frame(spark, values, columns, probabilities)


def trip_quantiles_approx(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str] = MEASURES,
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    relative_error: float = 0.01,
) -> DataFrame:
    """Single-pass approximate quantiles with rank error at most relative_error * n."""
    cur = current_columns(spark, base_dir, columns).select(*columns)
    return quantile_frame(spark, approx_quantiles(cur, columns, probabilities, relative_error), columns, probabilities)


def trip_fill_missing(spark: SparkSession, base_dir: str, columns: Sequence[str] = MEASURES) -> DataFrame:
    """NULL/NaN measures replaced by the column mean of current trips."""
    cur = current_columns(spark, base_dir, columns)
    means = cur.agg(*[F.avg(F.when(present(c), F.col(c))).alias(c) for c in columns]).first()
    filled = F.lit(0)
    out = []
    for c in columns:
        missing = ~present(c)
        m = means[c]
        fill = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
        out.append(F.when(missing, fill).otherwise(F.col(c)).alias(c))
        filled = filled + F.when(missing & F.lit(m is not None), 1).otherwise(0)
    return cur.select("trip_id", *out, filled.cast("int").alias("filled"))


def _clean_with_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.known_durations(trips.with_duration(clean_columns(spark, base_dir, TEXT_TIMES)))


def trip_scale_features(spark: SparkSession, base_dir: str, columns: Sequence[str] = ("distance", "duration")) -> DataFrame:
    """Z-scores (sample deviation) of cleaned distance and duration."""
    df = _clean_with_duration(spark, base_dir)
    stats = df.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).first()
    outs = []
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or s is None or s == 0 or stats["n"] < 2:
            outs.append(F.lit(0.0).alias(f"{c}_z"))
        else:
            outs.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{c}_z"))
    return df.select("trip_id", *outs)


def trip_assemble_features(
    spark: SparkSession, base_dir: str, features: Sequence[str] = ("distance", "duration"), label: str = "fare"
) -> DataFrame:
    """Ordered feature array and label of cleaned trips with all features present."""
    df = clean_durations(spark, base_dir, [*features, label])
    keep = F.lit(True)
    for c in features:
        keep = keep & present(c)
    return df.where(keep).select(
        "trip_id",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).alias("label"),
    )


def trip_spearman(spark: SparkSession, base_dir: str, features: Sequence[str] = ("distance", "duration", "fare", "tip")) -> DataFrame:
    """Spearman correlation of every pair of cleaned trip measures."""
    return spearman_pairs(_clean_with_duration(spark, base_dir), features)


def spearman_pairs(trips: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature_i, feature_j, rho) of every pair of columns."""
    rho = rank_correlations(trips, features)
    return trips.sparkSession.createDataFrame(
        [(a, b, rho[a, b]) for a in features for b in features], "feature_i string, feature_j string, rho double"
    )


def trip_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often trips were delivered again: exact copies versus corrected versions.

    One row: trips, delivered_rows, redelivered_trips (trips with more than
    one delivered row), exact_copy_rows (rows repeating an earlier row of the
    same trip and ingest time), corrected_trips (trips with more than one
    ingest time) and superseded_versions (versions older than a trip's newest).
    Both levels are grouped aggregates with map-side combine.
    """
    per_version = raw_trips(spark, base_dir).groupBy("trip_id", "ingest_ts").agg(F.count("*").alias("copies"))
    per_trip = per_version.groupBy("trip_id").agg(
        F.count("*").alias("versions"), F.sum("copies").alias("rows")
    )
    return per_trip.agg(
        F.count("*").alias("trips"),
        F.sum("rows").cast("long").alias("delivered_rows"),
        F.count_if(F.col("rows") > 1).alias("redelivered_trips"),
        F.sum(F.col("rows") - F.col("versions")).cast("long").alias("exact_copy_rows"),
        F.count_if(F.col("versions") > 1).alias("corrected_trips"),
        F.sum(F.col("versions") - 1).cast("long").alias("superseded_versions"),
    )
