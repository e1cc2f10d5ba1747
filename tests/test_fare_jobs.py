"""Fare summaries, audits and intervals against plain versions on small, made-up trips."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.resampling import OCCURRENCES, occurrences
from tablelearn.operators.robust import fit_huber
from tablelearn.plans import fare_checks, fare_summaries, fare_versions, fares
from tablelearn.plans.trips import valid_trips


def off_rank(values: np.ndarray, value: float, p: float) -> int:
    """How far ``value`` is from the place of the quantile ``p``."""
    wanted = math.ceil(p * len(values))
    first, last = np.searchsorted(values, value), np.searchsorted(values, value, side="right")
    assert last > first, "a quantile is one of the fares"
    return max(first + 1 - wanted, wanted - last, 0)


def check_quantiles(rows, days_and_fares):
    periods = {}
    for day, fare in days_and_fares:
        for period in (f"{day:%Y-%m}", f"{day:%Y}"):
            periods.setdefault(period, []).append(fare)
    assert {(r["period"], r["p"]) for r in rows} == {(x, p) for x in periods for p in fare_summaries.PROBABILITIES}
    for r in rows:
        fares_there = np.sort(periods[r["period"]])
        assert r["trips"] == len(fares_there)
        assert off_rank(fares_there, r["value"], r["p"]) <= max(1, 0.01 * len(fares_there))


def test_quantiles_of_every_period(spark, sf_mid):
    rows = fare_summaries.fare_quantiles_by_period(spark, sf_mid).collect()
    current = valid_trips(spark, sf_mid, ["pickup_day", "fare"]).where(~F.isnan("fare")).collect()
    check_quantiles(rows, [(r["pickup_day"], r["fare"]) for r in current])


def test_changed_days_get_new_summaries(spark, scratch):
    path, schema = f"{scratch}/summaries", "trip_id long, pickup_day date, fare double"
    days = [dt.date(2016, 12, 30) + dt.timedelta(days=i % 5) for i in range(50_000)]
    before = [(i, day, float(i % 977)) for i, day in enumerate(days)]
    fare_summaries.add_fare_summaries(spark.createDataFrame(before, schema), path)
    moved = dt.date(2017, 1, 2)  # all its trips turn out to have started a day earlier
    after = [(i, day - dt.timedelta(days=day == moved), fare) for i, day, fare in before]
    changed = [r for r in after if r[1] == dt.date(2017, 1, 1)]
    fare_summaries.add_fare_summaries(spark.createDataFrame(changed, schema), path, [moved, dt.date(2017, 1, 1)])
    check_quantiles(fare_summaries.fare_quantiles(spark, path).collect(), [r[1:] for r in after])


def test_months_that_determine_no_weights_have_no_model(spark):
    random, month = np.random.default_rng(1), dt.date(2016, 11, 1)
    rows = [(month, float(x), float(x * 3), 2.0) for x in random.uniform(1, 9, 50)]  # duration follows distance
    rows += [(dt.date(2016, 12, 1), float(x), float(y), float(3 + 2 * x + y)) for x, y in random.uniform(1, 9, (40, 2))]
    rows += [(dt.date(2017, 3, 1), 1.0, 2.0, 9.0)] * 29
    priced = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "trip_id long, month date, distance double, duration double, fare double")
    versions = fare_versions.fit_monthly_models(priced)
    (only,) = versions.collect()
    assert tuple(only)[:3] == (dt.date(2016, 12, 1), dt.date(2017, 1, 1), 40) and np.allclose(tuple(only)[3:], (3, 2, 1))
    got = fare_versions.price_in_force(priced, versions).collect()
    assert {(r["model_month"], r["prediction"] and round(r["prediction"], 6)) for r in got} == {(None, None), (dt.date(2016, 12, 1), 7.0)}


def test_monthly_models_read_stored_durations(spark, sf_small, monkeypatch):
    plans, keep = [], fare_versions.checkpointed
    monkeypatch.setattr(fare_versions, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    rows = fare_versions.fare_models_in_force(spark, sf_small).collect()
    assert rows and plans[0].count("regexp_replace") == 1  # the month


def test_trips_stay_in_place_to_be_priced(spark):
    schema = "trip_id long, month date, distance double, duration double, fare double"
    priced = spark.createDataFrame([(1, dt.date(2017, 2, 1), 2.0, 3.0, 9.0), (1, dt.date(2017, 2, 1), 2.0, 3.0, 9.0), (2, None, 2.0, 3.0, 9.0)], schema)
    versions = spark.createDataFrame([(dt.date(2016, 12, 1), dt.date(2017, 1, 1), 40, 3.0, 2.0, 1.0)], fare_versions.VERSION_SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = fare_versions.price_in_force(priced, versions)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == [(1, 9.0, dt.date(2016, 12, 1), 10.0)] * 2 + [(2, 9.0, None, None)]


def huber_gradient(x, error, limit):
    return np.abs(np.clip(error, -limit, limit) @ np.column_stack([np.ones(len(x)), x]) / len(x))


def test_wrong_fares_barely_move_the_robust_fit(spark):
    random = np.random.default_rng(2)
    x = np.column_stack([random.exponential(5, 3000), random.exponential(20, 3000)])
    x[0] = 300, 20_000  # a trip recorded as two weeks long
    fare = 2.5 + x @ [2.0, 0.3] + random.normal(size=3000)
    wrong = fare + np.where(np.arange(3000) % 10 == 0, 500, 0)
    for y in (fare, wrong):
        table = spark.createDataFrame([(*map(float, r), float(f)) for r, f in zip(x, y)], "a double, b double, y double").persist()
        fit = fit_huber(table, ["a", "b"], "y", 2.0)
        error = y - fit.intercept - x @ fit.coefficients
        assert huber_gradient((x - x.mean(axis=0)) / x.std(axis=0), error, 2.0).max() < 1e-7
        assert np.allclose([fit.intercept, *fit.coefficients], [2.5, 2.0, 0.3], atol=0.4)
    assert not fit_huber(table.limit(0), ["a", "b"], "y", 2.0).fitted


def test_audit_lists_every_trip_far_from_its_fare(spark, sf_small, scratch):
    path = f"{scratch}/audit-model"
    listed = {r["trip_id"]: r for r in fare_checks.fare_audit(spark, sf_small, model_path=path).collect()}
    model = fares.load_models(spark, path)["audit"]
    rows = valid_trips(spark, sf_small, ["pickup_ts", "dropoff_ts", "distance", "fare"]).collect()
    rows = [r for r in rows if math.isfinite(r["fare"]) and math.isfinite(r["distance"])]
    x = np.array([(r["distance"], (r["dropoff_ts"] - r["pickup_ts"]).total_seconds() / 60) for r in rows])
    error = np.array([r["fare"] for r in rows]) - model.intercept - x @ model.coefficients
    assert huber_gradient((x - x.mean(axis=0)) / x.std(axis=0), error, 2.0).max() < 1e-7
    assert {(i, r["kind"]) for i, r in listed.items()} == {
        (r["trip_id"], "over" if e > 0 else "under") for r, e in zip(rows, error) if abs(e) > 10}


def test_rows_occur_once_on_average():
    drawn = occurrences(np.random.default_rng(4).integers(1 << 63, size=4000, dtype=np.uint64), 1001)
    assert drawn.shape == (4000, 1001) and drawn.mean() == pytest.approx(1, abs=2e-3) and drawn.var() == pytest.approx(1, abs=4e-3)
    assert abs(np.corrcoef(drawn[:, :8].T) - np.eye(8)).max() < 0.08
    assert OCCURRENCES.mean() == pytest.approx(1, abs=1e-4)


def test_intervals_agree_with_refits(spark):
    random, n = np.random.default_rng(3), 500
    x = np.column_stack([random.exponential(5, n), random.exponential(20, n)])
    y = 2.5 + x @ [2.0, 0.3] + random.normal(size=n) * x[:, 0]
    rows = [(i, float(a), None if i % 9 == 0 else float(b), float(f)) for i, ((a, b), f) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, "trip_id long, distance double, duration double, fare double")
    got = fare_checks.weight_intervals(table, 1000, 42)
    assert got == fare_checks.weight_intervals(table.repartition(3), 1000, 42) or np.allclose(
        [r[2:] for r in got], [r[2:] for r in fare_checks.weight_intervals(table.repartition(3), 1000, 42)])
    full = np.arange(n) % 9 != 0
    for name, columns, keep in (("m1", [0], np.ones(n, bool)), ("m2", [0, 1], full)):
        a, b = np.column_stack([np.ones(keep.sum()), x[keep][:, columns]]), y[keep]
        draws = random.integers(len(b), size=(4000, len(b)))
        refits = np.array([np.linalg.lstsq(a[d], b[d], rcond=None)[0] for d in draws])
        bounds, weights = np.quantile(refits, [0.025, 0.975], axis=0), np.linalg.lstsq(a, b, rcond=None)[0]
        mine = np.array([r[2:] for r in got if r[0] == name])
        assert np.allclose(mine[:, 0], weights)
        assert (np.abs(mine[:, 1:].T - bounds) < 0.4 * refits.std(axis=0)).all()


def test_intervals_hold_the_fitted_weights(spark, sf_small):
    rows = fare_checks.fare_weight_intervals(spark, sf_small).collect()
    assert [(r["model"], r["term"]) for r in rows] == [
        ("m1", "intercept"), ("m1", "distance"), ("m2", "intercept"), ("m2", "distance"), ("m2", "duration")]
    assert all(r["lower"] < r["weight"] < r["upper"] for r in rows)
