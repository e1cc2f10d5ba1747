"""Row scores and weights of the models of LIBSVM points, and words of text topics."""

from __future__ import annotations

import math

import pytest

from tablelearn.plans import points, text


def test_scores_follow_from_the_weights(spark, sf_small):
    scores = {r["line_id"]: r for r in points.classifier_row_scores(spark, sf_small).collect()}
    weights = {(r["model"], r["feature"]): r["weight"] for r in points.point_model_weights(spark, sf_small).collect()}
    parsed = points.libsvm_parse(spark, sf_small).collect()
    assert set(scores) == {r["line_id"] for r in parsed}
    assert len(weights) == 2 * (parsed[0]["size"] + 1)
    loss, errors, train = 0.0, 0.0, 0
    for row in parsed:
        score = scores[row["line_id"]]
        total = {
            model: weights[model, None] + sum(weights[model, i] * v for i, v in zip(row["indices"], row["values"]))
            for model in ("regression", "classification")
        }
        assert score["margin"] == pytest.approx(total["classification"], rel=1e-6, abs=1e-6)
        assert score["probability"] == pytest.approx(1 / (1 + math.exp(-score["margin"])))
        assert score["prediction"] == (score["margin"] > 0)
        if score["split"] == "train":
            sign = 1 if row["label"] == 1 else -1
            loss += math.log1p(math.exp(-sign * score["margin"]))
            errors += (total["regression"] - row["label"]) ** 2
            train += 1
    # Fewer rows than features: both models can fit the training rows fully.
    assert loss / train < 0.01 and errors / train < 0.001


def test_leading_words_of_topics(spark, sf_small):
    rows = text.text_topic_terms(spark, sf_small, k=3, top_words=4).collect()
    topics = {t: sorted((r["rank"], r["weight"]) for r in rows if r["topic"] == t) for t in range(3)}
    vocabulary = {r["term"] for r in text.text_vocabulary(spark, sf_small).collect()}
    assert len(rows) == 12 and {r["term"] for r in rows} <= vocabulary
    for ranked in topics.values():
        weights = [w for _, w in ranked]
        assert weights == sorted(weights, reverse=True) and 0 < sum(weights) <= 1
