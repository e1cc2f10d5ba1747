"""Vocabulary, top terms and coherence; run history; keyed table merges; streaming restart."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tablelearn.functions import text as tx
from tablelearn.operators import tables
from tablelearn.operators import topics as T
from tablelearn.operators.tables import merge_latest


def test_tokens_lowercase_letter_runs(spark):
    df = spark.createDataFrame([("Ju baxß wané, 3x WANE.",)], "line string")
    assert df.select(tx.letter_tokens("line")).first()[0] == ["ju", "baxß", "wané", "x", "wane"]


def test_vocabulary_ranks_ties_by_term(spark):
    df = spark.createDataFrame([(1, ["b", "a", "c"]), (2, ["a", "b", "d", "d"])], "line_id long, tokens array<string>")
    v = [(r["term_index"], r["term"], r["total_count"], r["doc_count"]) for r in T.vocabulary(df, "line_id", 3).collect()]
    assert sorted(v) == [(0, "a", 2, 2), (1, "b", 2, 2), (2, "d", 2, 1)]
    cv = {r["line_id"]: (r["indices"], r["counts"]) for r in T.count_vectors(df, "line_id", T.vocabulary(df, "line_id", 3), 3).collect()}
    assert cv == {1: ([0, 1], [1.0, 1.0]), 2: ([0, 1, 2], [1.0, 1.0, 2.0])}


def test_top_terms_and_long_form(spark):
    rows = [(0, 0, 0.5), (0, 1, 0.25), (0, 2, 0.25), (0, 3, 0.0), (1, 0, 0.0), (1, 1, 0.0)]
    tt = spark.createDataFrame(rows, "topic int, term_index int, weight double")
    top = {r["topic"]: (r["term_indices"], r["term_weights"]) for r in T.top_terms(tt, 3).collect()}
    assert top == {0: ([0, 1, 2], [0.5, 0.25, 0.25])}
    long = T.topic_terms_long(T.top_terms(tt, 4)).orderBy("rank").collect()
    assert [(r["rank"], r["term_index"]) for r in long] == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_umass_coherence_brute_force(spark):
    docs = [[0, 1], [0, 2], [1, 2], [0, 1, 2], [3]]
    top = spark.createDataFrame([(0, [0, 1, 2]), (1, [4, 3])], "topic int, term_indices array<int>")
    d = spark.createDataFrame([(i, x) for i, x in enumerate(docs)], "line_id long, indices array<int>")
    got = {r["topic"]: (r["terms"], r["coherence"]) for r in T.umass_coherence(top, d).collect()}
    def df1(v):
        return sum(1 for x in docs if v in x)

    def df2(v, w):
        return sum(1 for x in docs if v in x and w in x)

    terms = [0, 1, 2]
    want = sum(math.log((df2(terms[m], terms[l]) + 1) / df1(terms[l])) for m in range(1, 3) for l in range(m))
    assert got[0][0] == 3 and math.isclose(got[0][1], want, rel_tol=1e-12)
    assert got[1] == (1, 0.0)


def test_dominant_topic_threshold_is_strict(spark):
    mix = spark.createDataFrame([(1, [0.1, 0.1]), (2, [0.2, 0.6]), (3, [0.0, 0.0]), (4, [0.5, 0.5])], "line_id long, mixture array<double>")
    got = {r["line_id"]: (r["dominant_topic"], r["share"]) for r in T.dominant_topics(mix, "line_id", 0.1).collect()}
    assert got == {2: (1, 0.6), 4: (0, 0.5)}


def _run_rows(run_id, ts, value):
    # Made-up run history rows for the tests.
    return [(run_id, ts, "regression", "linear_regression", None, "mse", None, value)]


# Made-up keyed rows: trip id, value, version and day.
SCHEMA = "trip_id long, v double, ts long, day date"


def test_merge_keeps_newest_and_is_repeat_safe(spark, scratch):
    path = os.path.join(scratch, "keyed")
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    first = spark.createDataFrame([(1, 1.0, 10, d1), (2, 2.0, 10, d1), (1, 0.5, 5, d1)], SCHEMA)
    cols = ["trip_id", "v", "ts", "day"]
    merge_latest(spark, first, path, "trip_id", "ts", "day", cols)
    # A newer version moves trip 1 to another day; an older version of trip 2 must not win.
    second = spark.createDataFrame([(1, 9.0, 20, d2), (2, 0.0, 1, d1), (3, 3.0, 15, d2)], SCHEMA)
    res = merge_latest(spark, second, path, "trip_id", "ts", "day", cols)
    again = merge_latest(spark, second, path, "trip_id", "ts", "day", cols)
    table = {r["trip_id"]: (r["v"], r["ts"], r["day"]) for r in spark.read.parquet(path).collect()}
    assert table == {1: (9.0, 20, d2), 2: (2.0, 10, d1), 3: (3.0, 15, d2)}
    assert res.written_rows == 2 and again.written_rows == 0


def test_merge_empties_a_day_that_its_only_trip_left(spark, scratch):
    path = os.path.join(scratch, "moved")
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    cols = ["trip_id", "v", "ts", "day"]
    for row in [(1, 1.0, 10, d1), (1, 9.0, 20, d2)]:
        merge_latest(spark, spark.createDataFrame([row], SCHEMA), path, "trip_id", "ts", "day", cols)
    assert [tuple(r) for r in spark.read.parquet(path).select(cols).collect()] == [(1, 9.0, 20, d2)]


def test_a_merge_stopped_between_partitions_is_finished_by_the_next(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "halfway")
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    cols = ["trip_id", "v", "ts", "day"]

    def merge(*rows):
        merge_latest(spark, spark.createDataFrame(rows, SCHEMA), path, "trip_id", "ts", "day", cols)

    def stop(df, *args, **options):
        df.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day=2020-01-01")
        raise RuntimeError("stopped with a day removed")

    merge((1, 1.0, 10, d1), (2, 2.0, 10, d1), (4, 4.0, 10, d2))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_partitions", stop)
        with pytest.raises(RuntimeError, match="day removed"):
            merge((1, 9.0, 20, d1), (4, 5.0, 20, d1))
    merge((3, 3.0, 10, d2))
    table = {r["trip_id"]: (r["v"], r["day"]) for r in spark.read.parquet(path).collect()}
    assert table == {1: (9.0, d1), 2: (2.0, d1), 3: (3.0, d2), 4: (5.0, d1)}


def test_windows_due_are_noted_before_the_merge(spark, scratch):
    from tablelearn.streaming import trips as stream

    path, days = os.path.join(scratch, "windows"), [dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    assert stream.noted_days(spark, path, 7) == []
    stream.note_days(spark, path, 7, days)
    assert sorted(stream.noted_days(spark, path, 7)) == days


def test_windows_survive_a_stop_after_the_merge(spark, scratch, monkeypatch):
    from tablelearn.plans import ingest
    from tablelearn.sources.csv import write_trip_csv
    from tablelearn.streaming import trips as stream

    root = os.path.join(scratch, "stopped")
    schema = ("trip_id long, pickup_date string, pickup_time string, dropoff_date string, dropoff_time string, "
              "distance double, fare double, tip double, ingest_ts timestamp")
    # One made-up trip.
    row = (1, "1/1/2017", "9:05", "1/1/2017", "9:20", 1.0, 5.0, 0.0, dt.datetime(2017, 1, 1, 10))
    write_trip_csv(spark.createDataFrame([row], schema), f"{root}/in")
    paths = [f"{root}/{x}" for x in ("in", "table", "bad", "progress", "windows")]
    refresh = stream.refresh_windows

    def stop(*args):
        raise RuntimeError("stopped between the two writes")

    monkeypatch.setattr(stream, "refresh_windows", stop)
    with pytest.raises(Exception, match="stopped between"):
        stream.start_trip_ingest(spark, *paths).awaitTermination()
    assert ingest.read_trip_table(spark, paths[1]).count() == 1
    monkeypatch.setattr(stream, "refresh_windows", refresh)
    stream.start_trip_ingest(spark, *paths).awaitTermination()
    assert [r["trip_count"] for r in stream.read_windows(spark, paths[4]).collect()] == [1]


def test_a_load_parses_its_rows_once(spark, scratch, monkeypatch):
    from tablelearn.plans import ingest
    from tablelearn.sources.csv import TRIP_CSV_SCHEMA, write_trip_csv

    plans = []
    monkeypatch.setattr(ingest, "write_batch_partition", lambda df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    monkeypatch.setattr(ingest, "merge_latest", lambda spark_, df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    path = os.path.join(scratch, "parsed-once")
    write_trip_csv(spark.createDataFrame([], TRIP_CSV_SCHEMA), path)
    ingest.ingest_trip_files(spark, path, f"{path}-table", f"{path}-bad", "first")
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]


def test_ingest_moments_have_the_layout_of_the_files(spark, scratch):
    from tablelearn.sources.csv import read_trip_csv

    # Made-up texts: the first three have the layout, the others do not.
    texts = ["2017-01-05T09:00:00.123456Z", "2017-01-05T11:00:00.123456+02:00", "2017-01-05T09:00:00.12Z", "2017-01-05", "2017-02-30T09:00:00.000000Z", "soon", ""]
    path = os.path.join(scratch, "moments.csv")
    with open(path, "w") as file:
        file.write("trip_id,pickup_date,pickup_time,dropoff_date,dropoff_time,distance,fare,tip,ingest_ts\n")
        file.writelines(f"{i},1/5/2017,9:05,1/5/2017,9:15,1.5,2.5,0.5,{text}\n" for i, text in enumerate(texts))
    rows = read_trip_csv(spark, path).orderBy("trip_id").select(F.unix_micros("ingest_ts").alias("micros"), "distance").collect()
    first = 1483606800123456
    assert [r["micros"] for r in rows] == [first, first, first - 3456, None, None, None, None]
    assert {r["distance"] for r in rows} == {1.5}


def test_stream_restart_neither_loses_nor_doubles(spark, scratch):
    from tablelearn.plans import ingest
    from tablelearn.sources.csv import write_trip_csv
    from tablelearn.streaming import trips as stream

    root = os.path.join(scratch, "stream")
    def ts(h):
        return dt.datetime(2017, 1, 1, h, tzinfo=dt.timezone.utc)

    schema = ("trip_id long, pickup_date string, pickup_time string, dropoff_date string, dropoff_time string, "
              "distance double, fare double, tip double, ingest_ts timestamp")
    # Made-up deliveries: trip 1 corrected later, trip 2 with a bad clock, trip 3 arriving late.
    waves = [
        [(1, "1/1/2017", "9:05", "1/1/2017", "9:20", 1.0, 10.0, 1.0, ts(10)), (2, "1/1/2017", "25:00", "1/1/2017", "9:20", 1.0, 5.0, 0.0, ts(10))],
        [(1, "1/1/2017", "9:05", "1/1/2017", "9:20", 1.0, 12.0, 2.0, ts(11)), (3, "1/1/2017", "8:10", "1/1/2017", "8:30", 2.0, 7.0, 0.0, ts(12))],
    ]
    source = os.path.join(root, "landing")
    table, quarantine, windows, ckpt = (os.path.join(root, x) for x in ("trips", "quarantine", "windows", "ckpt"))
    for i, rows in enumerate(waves):
        write_trip_csv(spark.createDataFrame(rows, schema), os.path.join(source, f"w{i}"), files=1)
        q = stream.start_trip_ingest(spark, os.path.join(source, "*"), table, quarantine, ckpt, windows)
        q.awaitTermination()
    # Restarting with nothing new changes nothing.
    stream.start_trip_ingest(spark, os.path.join(source, "*"), table, quarantine, ckpt, windows).awaitTermination()
    got = {r["trip_id"]: r["fare"] for r in ingest.read_trip_table(spark, table).collect()}
    assert got == {1: 12.0, 3: 7.0}
    assert [r["reason"] for r in ingest.read_quarantine(spark, quarantine).collect()] == ["bad_pickup"]
    win = {(r["window_start"].hour, r["trip_count"], r["fare_total"]) for r in stream.read_windows(spark, windows).collect()}
    assert win == {(9, 1, 12.0), (8, 1, 7.0)}
    assert ingest.read_trip_table(spark, table).where(F.col("trip_id") == 1).count() == 1


def test_top_terms_are_cut_before_a_topic_meets_in_one_task(spark):
    terms = spark.range(600).selectExpr("id % 2 AS topic", "id AS term_index", "cast(id AS double) AS weight")
    top = T.top_terms(terms, 3)
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
    assert {r["topic"]: r["term_indices"] for r in top.collect()} == {0: [598, 596, 594], 1: [599, 597, 595]}
