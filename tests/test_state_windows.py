"""Hourly windows from keyed state, after stops, late corrections and repeated files.  The trips are made up."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from tablelearn.sources.csv import write_trip_csv
from tablelearn.streaming.windows import STATE_STORE, count_trips, read_hourly_windows, start_hourly_windows

SCHEMA = (
    "trip_id long, pickup_date string, pickup_time string, dropoff_date string, dropoff_time string, "
    "distance double, fare double, tip double, ingest_ts timestamp"
)


@pytest.fixture
def rocks(spark):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, STATE_STORE)
    yield spark
    spark.conf.set(setting, before)


def versions(seed):
    choose = random.Random(seed)
    rows = {}
    for _ in range(300):
        trip, version = choose.randrange(80), choose.randrange(6)
        clock = choose.choice(["0:10", "0:59", "1:00", "23:59", "noon"])
        rows[trip, version] = (trip, f"12/{choose.randrange(30, 32)}/2016", clock, "1/1/2017", "9:00", 1.0,
                               float(choose.randrange(-5, 50)), 0.0, dt.datetime(2017, 1, 1 + version))
    return list(rows.values())


def expected(rows):
    newest, windows = {}, {}
    for row in sorted(rows, key=lambda r: r[8]):
        if row[2] != "noon":
            newest[row[0]] = row
    for row in newest.values():
        start = dt.datetime(2016, 12, int(row[1][3:5]), int(row[2].split(":")[0]))
        count, total = windows.get(start, (0, 0.0))
        windows[start] = count + 1, total + row[6]
    return windows


def test_corrected_trips_leave_their_windows(rocks, scratch):
    rows, root = versions(1), f"{scratch}/state-windows"
    random.Random(2).shuffle(rows)
    waves = [rows[:100], rows[100:200], rows[200:] + rows[:50]]
    assert read_hourly_windows(rocks, f"{root}/changes").collect() == []
    for number, wave in enumerate(waves):
        write_trip_csv(rocks.createDataFrame(wave, SCHEMA), f"{root}/landing/{number}")
        start_hourly_windows(rocks, f"{root}/landing/*", f"{root}/changes", f"{root}/checkpoint").awaitTermination()
        seen = [r for w in waves[: number + 1] for r in w]
        got = {r["window_start"]: (r["trip_count"], r["fare_total"]) for r in read_hourly_windows(rocks, f"{root}/changes").collect()}
        assert got == expected(seen)


class Kept:
    """The state of one group between two calls."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_counts_all_trips_of_a_group():
    columns, kept = ["trip_id", "version", "hour", "fare"], Kept()
    first = pd.DataFrame([(1, 1, 5, 2.0), (2, 3, 5, 4.0), (1, 2, 6, 3.0)], columns=columns)
    later = pd.DataFrame([(2, 2, 9, 9.0), (1, 2, 6, 3.0), (3, 1, 7, 1.0), (1, 4, 8, 5.0)], columns=columns)
    changes = [[tuple(r) for f in count_trips((0,), iter([rows]), kept) for r in f.itertuples(index=False)] for rows in (first, later)]
    assert sorted(changes[0]) == [(5, 1, 4.0), (6, 1, 3.0)]
    assert sorted(changes[1]) == [(6, -1, -3.0), (7, 1, 1.0), (8, 1, 5.0)]
    assert list(count_trips((0,), iter([later]), kept)) == []
