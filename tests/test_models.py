"""Least squares, moment merging, metrics and classifiers on invented points."""

from __future__ import annotations

import math
import random

import numpy as np
from tablelearn.operators.linear import ( fit_least_squares,
                                         )


def test_exact_line_is_recovered(spark):
    rows = [(float(x), float(t), 2.5 + 2.0 * x + 0.35 * t) for x in range(10) for t in (3, 7, 11)]
    m = fit_least_squares(spark.createDataFrame(rows, "d double, t double, y double"), ["d", "t"], "y")
    assert math.isclose(m.intercept, 2.5, abs_tol=1e-9)
    assert np.allclose(m.coefficients, [2.0, 0.35], atol=1e-9)
    assert m.train_rows == 30


def test_no_intercept_fit_matches_numpy(spark):
    rng = random.Random(1)
    rows = [(rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    m = fit_least_squares(df, ["a", "b"], "y", fit_intercept=False)
    x = np.array([[r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(m.coefficients, w, atol=1e-10) and m.intercept == 0.0


def test_saved_fare_models_price_like_fresh_ones(spark, scratch, sf_small):
    import os

    from tablelearn.plans import fares

    path = os.path.join(scratch, "fare-models")
    fresh = {r["scenario_id"]: (r["fare_m1"], r["fare_m2"]) for r in fares.fare_scenario_prices(spark, sf_small, path).collect()}
    assert os.path.isdir(path)
    reused = {r["scenario_id"]: (r["fare_m1"], r["fare_m2"]) for r in fares.fare_scenario_prices(spark, sf_small, path).collect()}
    assert fresh.keys() == reused.keys()
    for k in fresh:
        for a, b in zip(fresh[k], reused[k]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)


def test_pricing_without_a_model_is_an_error(spark):
    import pytest

    from tablelearn.operators.linear import LinearModel
    from tablelearn.plans import fares

    df = spark.createDataFrame([(1, 2.0, 3.0)], "scenario_id long, distance double, duration double")
    unfitted = LinearModel("m1", ["distance"], None, [None], 0)
    with pytest.raises(ValueError):
        fares.price_scenarios(df, unfitted, unfitted)
