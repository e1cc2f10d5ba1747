"""Merges that find stored keys in an index, on small made-up batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablelearn.operators import tables
from tablelearn.operators.key_index import index_keys
from tablelearn.operators.tables import merge_latest, newer_rows, stored_keys

SCHEMA = "id long, version int, day string, x int"
COLUMNS = ["id", "version", "day", "x"]


def merge(spark, path, rows):
    return merge_latest(spark, spark.createDataFrame(rows, SCHEMA), path, "id", "version", "day", COLUMNS)


def batches(seed):
    choose = random.Random(seed)
    versions = {(i, v): (i, v, f"day-{choose.randrange(5)}", choose.randrange(100)) for i in range(60) for v in range(5)}
    return [[versions[choose.randrange(60), choose.randrange(5)] for _ in range(50)] for _ in range(4)]


def newest(rows):
    best = {}
    for row in rows:
        best[row[0]] = max(best.get(row[0], row), row)
    return set(best.values())


def stored(spark, path):
    return [tuple(r) for r in spark.read.parquet(path).select(*COLUMNS).collect()]


def test_indexed_merges_keep_the_newest_rows(spark, scratch):
    path, seen = f"{scratch}/indexed", []
    for number, batch in enumerate(batches(1)):
        seen += batch
        merge(spark, path, batch)
        if number == 0:
            index_keys(spark, path, "id", "version", "day")
        assert sorted(stored(spark, path)) == sorted(newest(seen))
    assert merge(spark, path, seen).written_rows == 0


@pytest.mark.parametrize("first", [True, False])
def test_a_stopped_merge_is_finished_with_its_index(spark, scratch, monkeypatch, first):
    path, (old, new, later, _) = f"{scratch}/stopped-{first}", batches(2)
    if not first:
        merge(spark, path, old)
        index_keys(spark, path, "id", "version", "day")
    whole = tables.write_partitions

    def one_day_only(df, *args, **kwargs):
        whole(df.where("day = 'day-1'"), *args, **kwargs)
        raise OSError("stopped")

    monkeypatch.setattr(tables, "write_partitions", one_day_only)
    with pytest.raises(OSError):
        merge(spark, path, new)
    monkeypatch.setattr(tables, "write_partitions", whole)
    merge(spark, path, later)
    assert sorted(stored(spark, path)) == sorted(newest((() if first else tuple(old)) + tuple(new) + tuple(later)))


def test_an_index_made_after_a_stopped_merge_is_complete(spark, scratch, monkeypatch):
    path, (old, new, later, _) = f"{scratch}/indexed-late", batches(4)
    merge(spark, path, old)

    def stop(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_partitions", stop)
        with pytest.raises(OSError):
            merge(spark, path, new)
    index_keys(spark, path, "id", "version", "day")
    merge(spark, path, later)
    seen = [*old, *new, *later]
    assert sorted(stored(spark, path)) == sorted(newest(seen))
    assert merge(spark, path, seen).written_rows == 0


def test_new_keys_are_kept_for_an_index_only(spark, scratch, monkeypatch):
    path, (first, second, third, _) = f"{scratch}/kept-keys", batches(5)
    kept, place = [], tables.scratch_path
    monkeypatch.setattr(tables, "scratch_path", lambda *args: kept.append(place(*args)) or kept[-1])
    written = [merge(spark, path, rows).written_rows for rows in (first, second)]
    index_keys(spark, path, "id", "version", "day")
    written.append(merge(spark, path, third).written_rows)
    assert [tables.table_exists(spark, f"{rows}-new") for rows in kept] == [False, False, True]
    best = [newest(first), newest(first + second), newest(first + second + third)]
    assert written == [len(best[0]), len(best[1] - best[0]), len(best[2] - best[1])]


def test_known_partitions_are_not_looked_up(spark, scratch):
    path = f"{scratch}/emptied"
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, day string").write.partitionBy("day").parquet(path)
    unread = spark.range(1).select("id", F.raise_error(F.lit("read again")).cast("string").alias("day"))
    tables.empty_partitions(unread, path, "day", ["a", "b", None], ["b"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, "b")]


def test_only_the_batch_is_shuffled(spark, scratch):
    path = f"{scratch}/planned"
    merge(spark, path, batches(3)[0])
    index_keys(spark, path, "id", "version", "day")
    batch = spark.createDataFrame(batches(3)[1], SCHEMA)
    old = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = stored_keys(spark.read.parquet(path), path, "id", "version", "day")
        plan = newer_rows(batch, keys, "id", "version", "day")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old[0])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old[1])
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange") < plan.index("Bucketed: true")
