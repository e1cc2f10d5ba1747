"""Physical-plan properties of the main jobs, and behaviour with one hot key."""

from __future__ import annotations

import datetime as dt

import pytest

from tablelearn.operators.dedup import latest_per_key
from tablelearn.plans import fares, points, text, trips
from tablelearn.sources.csv import TRIP_CSV_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_combines_before_the_shuffle(spark, sf_small):
    plan = plan_text(trips.current_trips(spark, sf_small))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_narrow_jobs_read_few_columns(spark, sf_small):
    plan = plan_text(trips.trip_row_counts(spark, sf_small))
    assert "ReadSchema: struct<trip_id:bigint>" in plan


def test_hot_key_keeps_newest_version(spark):
    # Made-up rows: one trip id holds a third of all rows, with many versions.
    rows = [(1, i, float(i)) for i in range(3000)] + [(k, 0, float(k)) for k in range(2, 6002)]
    df = spark.createDataFrame(rows, "trip_id long, ingest_ts long, fare double").repartition(8)
    out = {r["trip_id"]: (r["ingest_ts"], r["fare"]) for r in latest_per_key(df, "trip_id", "ingest_ts").collect()}
    assert out[1] == (2999, 2999.0) and len(out) == 6001


def test_vocabulary_window_runs_on_capped_rows(spark, sf_small):
    plan = plan_text(text.text_vocabulary(spark, sf_small, 50))
    # The only window ranks the already-capped top rows.
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_newest_versions_are_found_once(spark, sf_small):
    plan = trips.clean_trips(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PushedFilters: [IsNotNull" in plan


def test_fare_models_read_durations(spark, sf_small):
    plan = fares.model_input(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "duration" in plan and "regexp_replace" not in plan


def test_assembled_features_read_stored_durations(spark, scratch):
    moment = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up trips: delivered twice, corrected later, without a dropoff, with an impossible date, without a distance.
    rows = [
        (1, "1/1/2017", "9:05", "1/1/2017", "9:20", 2.0, 8.0, 1.0, moment),
        (1, "1/1/2017", "9:05", "1/1/2017", "9:20", 2.0, 8.0, 1.0, moment),
        (2, "1/1/2017", "9:05", "1/1/2017", "9:30", 2.0, 8.0, 1.0, moment),
        (2, "1/1/2017", "9:05", "1/1/2017", "9:35", 2.0, 8.0, 1.0, moment + dt.timedelta(hours=1)),
        (3, "1/1/2017", "9:05", None, "9:20", 2.0, 8.0, 1.0, moment),
        (4, "2/30/2017", "9:05", "3/1/2017", "9:20", 2.0, 8.0, 1.0, moment),
        (5, "1/1/2017", "9:05", "1/1/2017", "9:20", None, 8.0, 1.0, moment),
    ]
    spark.createDataFrame(rows, TRIP_CSV_SCHEMA).write.parquet(f"{scratch}/assembled/trip_records.parquet")
    timed = trips.trip_assemble_features(spark, f"{scratch}/assembled")
    assert sorted(map(tuple, timed.collect())) == [(1, [2.0, 15.0], 8.0), (2, [2.0, 30.0], 8.0)]
    assert "regexp_replace" not in timed._jdf.queryExecution().optimizedPlan().toString()
    untimed = trips.trip_assemble_features(spark, f"{scratch}/assembled", ["tip", "distance"], "distance")
    assert sorted(map(tuple, untimed.collect())) == [(i, [1.0, 2.0], 2.0) for i in range(1, 5)]
