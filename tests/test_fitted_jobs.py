"""Fitted models are the best ones: zero gradients, no better neighbours, centers that are means."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from tablelearn.plans import point_files, points, text


def labelled(spark, folder, job) -> tuple[np.ndarray, np.ndarray]:
    rows = job(spark, folder).collect()
    return np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])


def test_least_squares_through_the_origin(spark, sf_small):
    x, y = labelled(spark, sf_small, points.lpsa_points_parse)
    got = points.lpsa_regression_task(spark, sf_small).first()
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(got["weights"], want, atol=1e-6)
    assert got["rows"] == len(y) and got["mse"] == pytest.approx(np.mean((y - x @ want) ** 2))


def test_logistic_weights_have_no_gradient(spark, sf_mid):
    x, y = labelled(spark, sf_mid, points.dense_points_parse)
    got = points.logistic_text_task(spark, sf_mid).first()
    margin = x @ np.array(got["weights"])
    assert np.abs(x.T @ (1 / (1 + np.exp(-margin)) - y) / len(y)).max() < 1e-4
    assert got["training_error"] == pytest.approx(np.mean((margin > 0) != (y == 1)))


def test_svm_weights_have_no_better_neighbour(spark, sf_small):
    x, y = labelled(spark, sf_small, points.dense_points_parse)
    weights = np.array(points.svm_text_task(spark, sf_small).first()["weights"])

    def loss(w):
        return np.maximum(0, 1 - (2 * y - 1) * (x @ w)).mean() + 0.005 * w @ w

    # The loss is convex, so a point without better neighbours is its minimum.
    steps = np.random.default_rng(1).normal(size=(500, len(weights)))
    steps = np.vstack([steps, np.eye(len(weights)), -np.eye(len(weights))])
    assert min(loss(weights + 0.01 * s) for s in steps) > loss(weights) * (1 - 1e-4)


def test_svm_separates_few_wide_points(spark, sf_small):
    rows = points.svm_fit(spark, sf_small).collect()
    assert rows and all(r["prediction"] == r["label"] == (r["margin"] > 0) for r in rows)


def test_penalty_choice_keeps_the_best_model(spark, sf_small, scratch):
    path = f"{scratch}/penalized"
    rows = points.classifier_penalty_choice(spark, sf_small, model_path=path).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["log_loss"] == min(r["log_loss"] for r in rows)
    x, y = labelled(spark, sf_small, points.dense_points_parse)
    assert {r["rows"] for r in rows} == {len(y)}
    model = LogisticRegressionModel.load(path)
    w = model.coefficients.toArray()
    wrong = 1 / (1 + np.exp(-(x @ w + model.intercept))) - y
    assert np.abs(x.T @ wrong / len(y) + best[0]["penalty"] * w).max() < 1e-5 and abs(wrong.mean()) < 1e-5


def test_point_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([(1, "1 1:2"), (2, "x")], "line_id long, line string")
    for parse in point_files.PARSERS.values():
        parsed = parse(lines)
        for part in (parsed.rows, parsed.quarantine):
            assert "regexp_replace" not in part._jdf.queryExecution().optimizedPlan().toString()


def test_loaded_point_files_keep_bad_lines(spark, sf_small, scratch):
    features, bad = f"{scratch}/features", f"{scratch}/bad"
    first = point_files.load_point_files(spark, sf_small, features, bad).collect()
    stored = spark.read.parquet(features).count(), spark.read.parquet(bad).count()
    assert sorted(point_files.load_point_files(spark, sf_small, features, bad).collect()) == sorted(first)
    assert stored == (spark.read.parquet(features).count(), spark.read.parquet(bad).count())
    assert stored == (sum(r["good_lines"] for r in first), sum(r["bad_lines"] for r in first))
    want = {(r["line_id"], r["reason"]) for r in points.libsvm_quarantine(spark, sf_small).collect()}
    got = spark.read.parquet(bad).where("dataset = 'libsvm_points'").collect()
    assert {(r["line_id"], r["reason"]) for r in got} == want


@pytest.mark.parametrize("job", [
    points.libsvm_parse, points.dense_points_parse, points.lpsa_points_parse,
    points.cluster_points_positional_parse, points.term_counts_parse,
])
def test_parsing_jobs_write_their_bad_lines(spark, sf_small, scratch, job):
    path = f"{scratch}/{job.__name__}"
    good = {r["line_id"] for r in job(spark, sf_small, quarantine_path=path).collect()}
    bad = spark.read.parquet(path).collect()
    assert all(r["reason"] for r in bad) and good.isdisjoint(r["line_id"] for r in bad)
