"""The choice of the number of topics, checked from the topics it returns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.linalg import Vectors

from tablelearn.operators.sampling import split_label
from tablelearn.operators.topics import fit_lda
from tablelearn.plans import points
from tablelearn.plans.topic_choice import likeliest_mixtures, topic_count_choice


def test_mixtures_have_no_better_neighbour():
    random = np.random.default_rng(1)
    topics = random.dirichlet(np.full(30, 0.2), size=4) + 1e-6
    counts = random.poisson(2.0, (20, 30)).astype(float)
    counts[3] = 0
    found = likeliest_mixtures(counts, topics)
    assert np.allclose(found[3], 0.25) and np.allclose(found.sum(axis=1), 1)
    best = (counts * np.log(found @ topics)).sum(axis=1)
    for other in random.dirichlet(np.ones(4), size=200):
        nearby = 0.9 * found + 0.1 * other
        assert ((counts * np.log(nearby @ topics)).sum(axis=1) <= best + 1e-3).all()


def test_the_best_number_of_topics_beats_a_single_one(spark, sf_mid, scratch):
    rows = topic_count_choice(spark, sf_mid, model_path=f"{scratch}/topic-choice").collect()
    assert [r["k"] for r in rows] == [5, 10, 15, 20] and sum(r["is_best"] for r in rows) == 1
    docs = points.term_counts_parse(spark, sf_mid).where("tokens > 0").withColumn("split", split_label("line_id")).collect()
    counts = {"train": [], "test": []}
    for d in docs:
        row = np.zeros(len(rows[0]["topics"][0]))
        row[d["indices"]] = d["counts"]
        counts[d["split"]].append(row)
    train, test = np.array(counts["train"]), np.array(counts["test"])
    for r in rows:
        topics = np.array(r["topics"])
        assert topics.shape[0] == r["k"] and (topics > 0).all() and np.allclose(topics.sum(axis=1), 1)
        chances = likeliest_mixtures(test[:, ::2], topics[:, ::2]) @ topics[:, 1::2]
        assert r["log_perplexity"] == pytest.approx(-(test[:, 1::2] * np.log(chances)).sum() / test[:, 1::2].sum())
        assert (r["train_docs"], r["test_docs"]) == (len(train), len(test))
    best = min(rows, key=lambda r: r["log_perplexity"])
    single = np.log((train.sum(axis=0) + 1e-9) / train.sum())[1::2]
    assert best["is_best"] and best["log_perplexity"] < -(test[:, 1::2] * single).sum() / test[:, 1::2].sum()


def test_separate_topics_are_found(spark, scratch):
    random = np.random.default_rng(5)
    rows = []
    for number in range(120):
        group = number % 3
        counts = np.bincount(random.integers(4 * group, 4 * group + 4, 30), minlength=12)
        rows.append((Vectors.sparse(12, [(int(i), float(counts[i])) for i in np.flatnonzero(counts)]),))
    documents = spark.createDataFrame([*rows, (Vectors.sparse(12, []),)], ["vec"])
    # Passes add up whole documents, so ten are enough to tell groups without common terms apart.
    fit = fit_lda(documents, 3, max_iter=10)
    weights = fit.model.topicsMatrix().toArray().T
    own = (weights / weights.sum(axis=1, keepdims=True)).reshape(3, 3, 4).sum(axis=2)
    assert sorted(own.argmax(axis=1)) == [0, 1, 2] and (own.max(axis=1) > 0.95).all()
    assert weights.sum() == pytest.approx(120 * 30 + 12, rel=1e-4)
    fit.model.save(f"{scratch}/separate-topics")
    assert np.allclose(LocalLDAModel.load(f"{scratch}/separate-topics").topicsMatrix().toArray().T, weights)
