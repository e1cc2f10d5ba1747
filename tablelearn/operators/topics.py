"""Bag-of-words corpora, vocabularies, LDA topic models and topic-term tables.

Documents are rows with a key and either a token array (free text) or sparse
``indices``/``counts`` arrays (a counted corpus without term strings).  Both
become sparse ML vectors through ``CountVectorizerModel.from_vocabulary`` --
a counted document is spelled as repeated index tokens -- so no dense
document-term matrix is ever built.

The vocabulary is ranked deterministically (total count descending, then
term ascending) with a top-k aggregate, and joined back only after being
capped, so the broadcast side is bounded by the cap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.points import sparse_vectors
from .topic_fits import as_model, learn_topics

MAX_VOCABULARY = 1 << 20


def term_counts(tokens: DataFrame, key: str, tokens_col: str = "tokens") -> DataFrame:
    """(key, term, count) for every term occurring in a document."""
    return (
        tokens.select(key, F.explode(tokens_col).alias("term"))
        .groupBy(key, "term")
        .agg(F.count("*").alias("count"))
    )


def vocabulary(tokens: DataFrame, key: str, size: int, tokens_col: str = "tokens") -> DataFrame:
    """The ``size`` most frequent terms: term_index, term, total_count, doc_count.

    Ties in total count go to the smaller term in code-point order.  The top
    ``size`` rows are chosen by a bounded top-k (``orderBy().limit()``), and
    only those rows are numbered.
    """
    if size > MAX_VOCABULARY:
        raise ValueError(f"vocabulary size {size} exceeds {MAX_VOCABULARY}")
    per_term = (
        term_counts(tokens, key, tokens_col)
        .groupBy("term")
        .agg(F.sum("count").alias("total_count"), F.count("*").alias("doc_count"))
    )
    top = per_term.orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    rank = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select(
        (F.row_number().over(rank) - 1).cast("int").alias("term_index"),
        "term",
        F.col("total_count").cast("long"),
        F.col("doc_count").cast("long"),
    )


def count_vectors(tokens: DataFrame, key: str, vocab: DataFrame, size: int, tokens_col: str = "tokens") -> DataFrame:
    """(key, size, indices, counts) over a vocabulary capped at ``size``; documents
    without in-vocabulary terms keep empty arrays."""
    exploded = tokens.select(key, F.explode_outer(tokens_col).alias("term"))
    indexed = exploded.join(F.broadcast(vocab.select("term", "term_index")), "term", "left")
    per_term = indexed.groupBy(key, "term_index").agg(F.count("term").alias("cnt"))
    entries = F.array_sort(
        F.collect_list(F.when(F.col("term_index").isNotNull(), F.struct("term_index", "cnt")))
    )
    return per_term.groupBy(key).agg(entries.alias("e")).select(
        key,
        F.lit(size).cast("int").alias("size"),
        F.transform("e", lambda x: x["term_index"]).alias("indices"),
        F.transform("e", lambda x: x["cnt"].cast("double")).alias("counts"),
    )


def vectors_from_tokens(tokens: DataFrame, terms: Sequence[str], tokens_col: str = "tokens", out: str = "vec") -> DataFrame:
    """Sparse count vectors over a fixed, driver-sized term list."""
    model = CountVectorizerModel.from_vocabulary(list(terms), inputCol=tokens_col, outputCol=out)
    return model.transform(tokens)


def vectors_from_counts(docs: DataFrame, size: int, out: str = "vec") -> DataFrame:
    """Sparse count vectors of (indices, counts) documents over ``size`` terms; counts may be fractions."""
    return sparse_vectors(docs, size, "counts", out)


@dataclass
class TopicFit:
    k: int
    model: LDAModel


def fit_lda(vectors: DataFrame, k: int, max_iter: int = 10, seed: int = 42, features: str = "vec") -> TopicFit:
    """LDA by variational Bayes, every iteration over all documents (see ``topic_fits``)."""
    weights, prior = learn_topics(vectors, features, k, max_iter, seed)
    return TopicFit(k, as_model(vectors.sparkSession, weights, prior, features, seed))


def likelihood(fit: TopicFit, vectors: DataFrame, tokens: float) -> tuple[float, float]:
    """The likelihood bound of documents with ``tokens`` tokens and their log perplexity, in one pass."""
    bound = float(fit.model.logLikelihood(vectors))
    return bound, -bound / tokens if tokens else math.nan


def mixtures(fit: TopicFit, vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each document's topic mixture as an array."""
    return fit.model.transform(vectors).select(*keys, vector_to_array("topicDistribution").alias("mixture"))


def describe_topics(fit: TopicFit, n: int) -> DataFrame:
    """topic, term_indices, term_weights of a fitted model (weights over the whole vocabulary)."""
    return fit.model.describeTopics(n).select(
        F.col("topic").cast("int"), F.col("termIndices").alias("term_indices"), F.col("termWeights").alias("term_weights")
    )


def top_terms(topic_terms: DataFrame, n: int = 3) -> DataFrame:
    """From (topic, term_index, weight): the n heaviest terms of each topic with any weight.

    Ties go to the smaller term index.  The ranking is a window partitioned
    by topic; Spark keeps only n terms of a topic in each task before they
    meet, because the filter is on the row number itself.
    """
    positive = topic_terms.groupBy("topic").agg(F.sum("weight").alias("_w")).where(F.col("_w") > 0).select("topic")
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term_index"))
    ranked = (
        topic_terms.join(positive, "topic", "left_semi")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .withColumn("rank", F.col("rank") - 1)
    )
    e = F.array_sort(F.collect_list(F.struct("rank", "term_index", "weight")))
    return ranked.groupBy("topic").agg(e.alias("e")).select(
        F.col("topic").cast("int"),
        F.transform("e", lambda x: x["term_index"].cast("int")).alias("term_indices"),
        F.transform("e", lambda x: x["weight"].cast("double")).alias("term_weights"),
    )


def topic_terms_long(top: DataFrame) -> DataFrame:
    """One row per (topic, rank) of a top-terms table."""
    return top.select(
        "topic", F.posexplode(F.arrays_zip(F.col("term_indices").alias("i"), F.col("term_weights").alias("w")))
    ).select(
        "topic", F.col("pos").cast("int").alias("rank"), F.col("col.i").alias("term_index"), F.col("col.w").alias("weight")
    )


def umass_coherence(top: DataFrame, docs: DataFrame) -> DataFrame:
    """UMass coherence of each topic's ranked top terms over a corpus.

    ``docs`` holds one row per document with ``indices`` of its terms of
    nonzero count.  D(v) and D(v, w) are document frequencies; only pairs of
    a topic's own top terms are counted -- at most n (n - 1) / 2 per topic
    for n top terms, whatever the corpus size.  Each document's relevant
    terms are exploded and joined to that small pair table (broadcast), and
    the partner term is looked up in the same document's term array, so no
    pairs of documents or of a document's terms are ever formed.
    """
    ranked = top.select("topic", F.posexplode("term_indices").alias("rank", "term"))
    relevant = ranked.select("term").distinct()
    doc_terms = docs.select(F.col("indices").alias("doc_terms"), F.explode("indices").alias("term"))
    doc_terms = doc_terms.join(relevant, "term", "left_semi")
    df_single = doc_terms.groupBy("term").agg(F.count("*").alias("d"))
    # Terms that occur in no document are left out before numbering.
    kept = ranked.join(df_single, "term").withColumn(
        "m", F.row_number().over(Window.partitionBy("topic").orderBy("rank"))
    )
    pairs = kept.alias("l").join(kept.alias("r"), (F.col("l.topic") == F.col("r.topic")) & (F.col("l.m") < F.col("r.m")))
    pairs = pairs.select(
        F.col("l.topic").alias("topic"), F.col("l.term").alias("v_l"), F.col("l.d").alias("d_l"), F.col("r.term").alias("v_m")
    )
    co = (
        doc_terms.join(pairs, doc_terms["term"] == pairs["v_l"])
        .where(F.array_contains("doc_terms", F.col("v_m")))
        .groupBy("topic", "v_l", "v_m")
        .agg(F.count("*").alias("d_lm"))
    )
    scored = pairs.join(co, ["topic", "v_l", "v_m"], "left").select(
        "topic", F.log((F.coalesce("d_lm", F.lit(0)) + 1) / F.col("d_l")).alias("s")
    )
    sums = scored.groupBy("topic").agg(F.sum("s").alias("coherence"))
    counts = kept.groupBy("topic").agg(F.count("*").cast("int").alias("terms"))
    all_topics = top.select("topic").distinct()
    return (
        all_topics.join(counts, "topic", "left")
        .join(sums, "topic", "left")
        .select(
            "topic",
            F.coalesce("terms", F.lit(0)).cast("int").alias("terms"),
            F.coalesce("coherence", F.lit(0.0)).alias("coherence"),
        )
    )


def dominant_topics(mix: DataFrame, key: str = "line_id", threshold: float = 0.1) -> DataFrame:
    """Documents whose largest share is strictly above ``threshold``."""
    share = F.array_max("mixture")
    return mix.where(share > F.lit(float(threshold))).select(
        key,
        (F.array_position("mixture", share) - 1).cast("int").alias("dominant_topic"),
        share.alias("share"),
    )


def lookup(mix: DataFrame, requested: DataFrame, key: str = "line_id") -> DataFrame:
    """Mixtures of the distinct requested keys that exist (a semi join)."""
    return mix.join(requested.select(key).distinct(), key, "left_semi")
