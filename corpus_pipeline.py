"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept; ``folder`` holds the other tables.  Stages are written and read again, so
that a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import compact_windows, pairwise_quality, queries, simhash
from tablelearn.sources.tables import read_table, scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from all labels, passes."""
    model = pairwise_quality.fit_quality(docs, read_table(spark, folder, "labels").select("doc_id", "quality"))
    scored = pairwise_quality.with_quality(docs, model, queries.PASSING_SCORE, "_score")
    return scored.where(scored["_score"] >= queries.PASSING_SCORE).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs, queries.SHINGLE_WORDS, queries.DIFFERING_BITS)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    shorter = compact_windows.without_passages(docs, compact_windows.repeated_passages(docs))
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        kept = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, folder)
