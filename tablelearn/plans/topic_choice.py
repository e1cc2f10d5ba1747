"""Choosing the number of topics by how well half of a new document foretells the other half."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import topics as T
from ..operators.sampling import split_label
from ..sources.tables import scratch_path, spread
from .topics import corpus

CHOICE_SCHEMA = "k int, train_docs long, test_docs long, log_perplexity double, is_best boolean, topics array<array<double>>"
DOCUMENTS_AT_ONCE = 1024


def likeliest_mixtures(counts: np.ndarray, topics: np.ndarray, steps: int = 300) -> np.ndarray:
    """The mixture of topics that makes each row of term counts most likely; without counts, all topics weigh the same."""
    mixtures = np.full((len(counts), len(topics)), 1 / len(topics))
    some = counts.sum(axis=1) > 0
    seen = counts[some]
    for _ in range(steps):
        share = mixtures[some] * ((seen / (mixtures[some] @ topics)) @ topics.T)
        mixtures[some] = share / share.sum(axis=1, keepdims=True)
    return mixtures


def hidden_surprise(documents: DataFrame, topics: np.ndarray) -> float | None:
    """Mean of -ln(probability) of the terms with an odd index, under mixtures found from the even ones."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surprise = tokens = 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                counts = np.zeros((part.num_rows, topics.shape[1]))
                for row, (indices, values) in enumerate(zip(part["indices"].to_pylist(), part["counts"].to_pylist())):
                    counts[row, indices] = values
                chances = likeliest_mixtures(counts[:, ::2], topics[:, ::2]) @ topics[:, 1::2]
                surprise -= (counts[:, 1::2] * np.log(chances)).sum()
                tokens += counts[:, 1::2].sum()
        yield pa.RecordBatch.from_arrays([pa.array([surprise]), pa.array([tokens])], ["surprise", "tokens"])

    measured = documents.select("indices", "counts").mapInArrow(measure, "surprise double, tokens double")
    total = measured.agg(F.sum("surprise").alias("surprise"), F.sum("tokens").alias("tokens")).first()
    return total["surprise"] / total["tokens"] if total["tokens"] else None


def topic_count_choice(
    spark: SparkSession, base_dir: str, ks: Sequence[int] = (5, 10, 15, 20), max_iter: int = 50, seed: int = 42,
    model_path: str | None = None,
) -> DataFrame:
    """Topics learned from training documents for every k, and their log perplexity on the hidden half of test documents.

    The model with the lowest is kept at ``model_path`` (by default a new folder of the
    checkpoint directory).
    """
    docs, size = corpus(spark, base_dir)
    docs = spread(docs.where("tokens > 0").withColumn("split", split_label("line_id")))
    try:
        train, test = docs.where("split = 'train'"), docs.where("split = 'test'")
        n_train, n_test = train.count(), test.count()
        if not n_train:
            return spark.createDataFrame([], CHOICE_SCHEMA)
        fits, rows = {}, []
        for k in ks:
            fits[k] = T.fit_lda(train, k, max_iter=max_iter, seed=seed).model
            weights = fits[k].topicsMatrix().toArray().T
            topics = weights / weights.sum(axis=1, keepdims=True)
            rows.append((k, n_train, n_test, hidden_surprise(test, topics), topics.tolist()))
        known = [r for r in rows if r[3] is not None]
        best = min(known or rows, key=lambda r: (r[3] or 0.0, r[0]))[0]
        fits[best].save(model_path or scratch_path(spark, "topics"))
    finally:
        docs.unpersist()
    return spark.createDataFrame([(*r[:4], r[0] == best, r[4]) for r in rows], CHOICE_SCHEMA)
