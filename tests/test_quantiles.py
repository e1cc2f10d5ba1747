"""Exact quantiles against a brute-force sort, and the approximate rank bound."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tablelearn.operators.quantiles import approx_quantiles, exact_quantiles, target_position

PROBS = [0.0, 0.01, 0.07, 0.25, 0.5, 0.75, 0.99, 1.0]


def brute(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    return vals[target_position(p, len(vals)) - 1]


def test_target_position_has_no_float_drift():
    assert target_position(0.07, 100) == 7
    assert target_position(0.29, 100) == 29
    assert target_position(0.0, 5) == 1
    assert target_position(1.0, 5) == 5


def test_exact_matches_sort_with_ties_nulls_nan(spark):
    rng = random.Random(7)
    a = [float(rng.randint(0, 30)) for _ in range(3000)] + [None] * 20 + [float("nan")] * 5
    b = [rng.gauss(0, 1) for _ in range(3025)]
    # One value holds a third of all rows.
    b[:1000] = [0.5] * 1000
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    got = exact_quantiles(df, ["a", "b"], PROBS, accuracy=100)
    for p in PROBS:
        assert got[("a", p)] == brute(a, p)
        assert got[("b", p)] == brute(b, p)


def test_exact_on_empty_and_single(spark):
    df = spark.createDataFrame([(None, 3.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert got[("a", 0.5)] is None and got[("b", 0.5)] == 3.0


def test_approx_within_rank_bound(spark):
    rng = random.Random(3)
    vals = [rng.random() * 100 for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    e = 0.01
    got = approx_quantiles(df, ["x"], [0.1, 0.5, 0.9], e)
    srt = sorted(vals)
    n = len(vals)
    for p in (0.1, 0.5, 0.9):
        v = got[("x", p)]
        assert v in vals
        t = target_position(p, n)
        i = srt.index(v) + 1
        assert abs(i - t) <= e * n + 1


def test_ranks_of_constant_and_missing_measures(spark):
    from tablelearn.plans.trips import spearman_pairs

    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 9.0, 5.0), (3.0, 4.0, 5.0)], "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in spearman_pairs(df, ["a", "b", "c"]).collect()}
    assert got["a", "a"] == pytest.approx(1) and got["a", "b"] == pytest.approx(0.5)
    assert all(math.isnan(got[k]) for k in got if "c" in k)
    for few in (df.limit(1), df.limit(0)):
        assert all(math.isnan(r[2]) for r in spearman_pairs(few, ["a", "b"]).collect())


def test_quantiles_with_a_value_in_a_third_of_the_rows(spark):
    values = [0.5] * 4000 + [i / 7 for i in range(8000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probabilities = [0.0, 0.01, 0.2, 0.33, 0.34, 0.5, 0.999, 1.0]
    got = exact_quantiles(df, ["v"], probabilities, accuracy=20)
    ordered = sorted(values)
    assert [got["v", p] for p in probabilities] == [ordered[max(1, math.ceil(round(p * 12000, 6))) - 1] for p in probabilities]


def test_quantiles_of_a_column_share_its_approximation(spark, monkeypatch):
    df = spark.createDataFrame([(float(i % 7), None if i % 3 else float(i)) for i in range(500)], "a double, b double")
    asked, approximate = [], F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda v, shares, accuracy: asked.append(len(shares)) or approximate(v, shares, accuracy))
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75])
    assert asked[:2] == [6, 6]
    assert [got["a", p] for p in (0.25, 0.5, 0.75)] == [1.0, 3.0, 5.0]
    assert [got["b", p] for p in (0.25, 0.5, 0.75)] == [123.0, 249.0, 375.0]
