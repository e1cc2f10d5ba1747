"""Calibrated probabilities and cluster trees keep what their definitions promise."""

from __future__ import annotations

import numpy as np
import pytest

from tablelearn.plans import calibration, cluster_trees, points


def closest_monotone(labels):
    """Pool neighbours that fall until none does."""
    blocks = []
    for y in labels:
        blocks.append([y, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += n
    return np.concatenate([np.full(n, total / n) for total, n in blocks])


def test_probabilities_are_the_closest_monotone_ones(spark, sf_small, scratch):
    path = f"{scratch}/calibrated"
    rows = sorted(calibration.svm_class_probabilities(spark, sf_small, model_path=path).collect(), key=lambda r: r["margin"])
    parsed = points.dense_points_parse(spark, sf_small)
    assert len(rows) == parsed.count() and len({r["margin"] for r in rows}) == len(rows)
    got = np.array([r["probability"] for r in rows])
    assert np.allclose(got, closest_monotone([r["label"] for r in rows]))
    assert got.mean() == pytest.approx(np.mean([r["label"] for r in rows]))
    again = calibration.class_probabilities(parsed, path).collect()
    weights = points.svm_text_task(spark, sf_small).first()["weights"]
    assert all(r["margin"] == pytest.approx(np.dot(weights, r["features"]), abs=1e-2) and 0 <= r["probability"] <= 1 for r in again)


def test_equal_points_are_never_split(spark):
    rows = [([1.0, 2.0],)] * 5 + [([4.0, 6.0],)] * 3
    table = spark.createDataFrame(rows, "features array<double>")
    nodes, leaves = cluster_trees.grow_tree(table, 2)
    assert [n.points for n in nodes] in ([8, 5, 3], [8, 3, 5]) and len(leaves) == 2
    assert cluster_trees.grow_tree(table.limit(0), 2) == ([], [])
