"""Date and clock parsing, durations and hour labels on invented trip rows."""

from __future__ import annotations

import datetime as dt


from tablelearn.functions import timetext as tt
from tablelearn.operators import trips as TR


def _one(spark, expr, rows, schema="x string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_date_text(spark):
    # Made-up date texts, including impossible and foreign layouts.
    rows = [("1/5/2016",), ("01/05/2016",), (" 12/31/2016 ",), ("2/30/2017",), ("13/1/2016",),
            ("2016-07-04",), ("",), ("N/A",), (None,), ("2/29/2016",)]
    got = _one(spark, tt.parse_date_text("x"), rows)
    assert got == [dt.date(2016, 1, 5), dt.date(2016, 1, 5), dt.date(2016, 12, 31), None, None,
                   None, None, None, None, dt.date(2016, 2, 29)]


def test_clock_text(spark):
    rows = [("9:05",), ("09:05",), ("09:05:17",), (" 9:05 ",), ("25:10",), ("7.30",), ("noon",),
            ("23:59:59",), ("23:59:60",), ("0:00",), (None,), ("9:5",)]
    got = _one(spark, tt.clock_seconds("x"), rows)
    assert got == [32700, 32700, 32717, 32700, None, None, None, 86399, None, 0, None, None]


def test_every_hour_label(spark):
    rows = [(h,) for h in range(24)] + [(None,)]
    df = spark.createDataFrame(rows, "h int")
    out = df.select(
        tt.twelve_hour_label("h").alias("a"), tt.next_hour_label("h").alias("b"), tt.time_of_day("h").alias("c")
    ).collect()
    starts = [r["a"] for r in out]
    ends = [r["b"] for r in out]
    buckets = [r["c"] for r in out]
    assert starts[0] == "0 AM" and starts[11] == "11 AM" and starts[12] == "12 PM" and starts[23] == "11 PM"
    assert ends[0] == "1 AM" and ends[10] == "11 AM" and ends[11] == "12 PM" and ends[12] == "1 PM"
    assert ends[22] == "11 PM" and ends[23] == "12 AM"
    assert starts[24] is None and ends[24] is None and buckets[24] is None
    expected = (["Late Night"] * 4 + ["Early Morning"] * 2 + ["Morning"] * 2 + ["Mid Morning"] * 4
                + ["Noon"] * 2 + ["Afternoon"] * 3 + ["Evening"] * 3 + ["Night"] * 4)
    assert buckets[:24] == expected


def test_duration_is_wall_clock(spark):
    # Made-up trips: a midnight crossing, a spring-forward day, dropoff before pickup, a bad date.
    rows = [
        (1, "12/31/2016", "23:50", "1/1/2017", "0:10"),
        (2, "3/13/2016", "1:50", "3/13/2016", "3:10"),
        (3, "5/1/2016", "10:00", "5/1/2016", "9:30"),
        (4, "2/30/2017", "10:00", "3/1/2017", "10:30"),
        (5, "5/1/2016", "10:00:30", "5/1/2016", "10:01"),
    ]
    df = spark.createDataFrame(rows, "trip_id long, pickup_date string, pickup_time string, dropoff_date string, dropoff_time string")
    got = {r["trip_id"]: r["duration"] for r in TR.with_duration(df).collect()}
    assert got == {1: 20.0, 2: 80.0, 3: -30.0, 4: None, 5: 0.5}


def test_wall_clock_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("3/13/2016", "2:30")], "d string, t string")
    ts = df.select(tt.wall_clock_ts("d", "t").alias("ts")).first()["ts"]
    assert ts == dt.datetime(2016, 3, 13, 2, 30)
    assert df.select(tt.wall_clock_ts("d", "t")).schema.fields[0].dataType.simpleString() == "timestamp_ntz"


def test_valid_rows_read_each_text_only_a_few_times(spark):
    columns = "trip_id long, pickup_date string, pickup_time string, dropoff_date string, dropoff_time string"
    df = spark.createDataFrame([], columns + ", distance double, fare double, tip double, ingest_ts timestamp")
    plan = TR.typed_valid_rows(df)._jdf.queryExecution().optimizedPlan().toString()
    assert 2 <= plan.count("regexp_replace") <= 4


def test_known_durations_read_each_text_once(spark):
    df = spark.createDataFrame([(1, "1/1/2017", "9:05", "1/1/2017", "9:20"), (2, "1/1/2017", "9:05", None, "9:20")], "trip_id long, pickup_date string, pickup_time string, dropoff_date string, dropoff_time string")
    known = TR.known_durations(TR.with_duration(df)).select("trip_id", "duration")
    assert [tuple(r) for r in known.collect()] == [(1, 15.0)]
    assert known._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 2


def test_iso_weekday(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 2),), (dt.date(2017, 1, 8),)], "d date")
    assert [r[0] for r in df.select(tt.iso_weekday("d")).collect()] == [1, 7]
