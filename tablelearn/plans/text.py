"""Free-text jobs over the text-line corpus: scans, profiles, tokens,
vocabulary, count vectors and a topic model of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import topics as T
from ..sources.tables import read_table, spread
from ..sources.text import read_text_lines

DEFAULT_VOCABULARY = 1000


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def text_scan_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the text files matching a path pattern."""
    return read_text_lines(spark, pattern)


def text_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, blank lines, words, characters and the longest line per file."""
    lines = _lines(spark, base_dir)
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(tx.strip_unicode_space("line") == "").alias("blank_lines"),
        F.sum(tx.word_count("line")).cast("long").alias("words"),
        F.sum(F.length("line")).cast("long").alias("chars"),
        F.max(F.length("line")).cast("int").alias("longest_line"),
    )


def text_first_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per first character (case kept; empty lines left out)."""
    return (
        _lines(spark, base_dir)
        .select(tx.first_char("line").alias("first_char"))
        .where(F.col("first_char").isNotNull())
        .groupBy("first_char")
        .agg(F.count("*").alias("line_count"))
    )


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, file_name, tokens) for every line."""
    return _lines(spark, base_dir).select("line_id", "file_name", tx.letter_tokens("line").alias("tokens"))


def text_bag_of_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each lower-cased letter-run token per file."""
    return T.term_counts(line_tokens(spark, base_dir), "file_name")


def text_vocabulary(spark: SparkSession, base_dir: str, size: int = DEFAULT_VOCABULARY) -> DataFrame:
    """The capped vocabulary ranked by total count (lines are the documents)."""
    return T.vocabulary(line_tokens(spark, base_dir), "line_id", size)


def text_count_vectors(spark: SparkSession, base_dir: str, size: int = DEFAULT_VOCABULARY) -> DataFrame:
    """Sparse term counts of every line over the capped vocabulary."""
    tokens = line_tokens(spark, base_dir)
    # The capped vocabulary is at most ``size`` rows; it is fixed once and
    # joined to the tokens as a small broadcast table.
    vocab_rows = [tuple(r) for r in T.vocabulary(tokens, "line_id", size).collect()]
    vocab = spark.createDataFrame(vocab_rows, "term_index int, term string, total_count long, doc_count long")
    return T.count_vectors(tokens, "line_id", vocab, size)


def _text_topics(
    spark: SparkSession, base_dir: str, k: int, size: int, max_iter: int, seed: int, top_words: int
) -> tuple[T.TopicFit, DataFrame, list[tuple[int, int, str, float]]]:
    """An LDA model of the lines, their vectors, and (topic, rank, term, weight) of its leading words."""
    tokens = line_tokens(spark, base_dir)
    vocab_rows = T.vocabulary(tokens, "line_id", size).orderBy("term_index").collect()
    terms = [r["term"] for r in vocab_rows]
    vectors = spread(T.vectors_from_tokens(tokens, terms))
    fit = T.fit_lda(vectors, k, max_iter=max_iter, seed=seed)
    leading = [
        (r["topic"], rank, terms[i], w)
        for r in T.describe_topics(fit, top_words).collect()
        for rank, (i, w) in enumerate(zip(r["term_indices"], r["term_weights"]))
    ]
    vectors.unpersist()
    return fit, vectors, leading


def text_topic_terms(
    spark: SparkSession, base_dir: str, k: int = 6, size: int = DEFAULT_VOCABULARY, max_iter: int = 10,
    seed: int = 42, top_words: int = 10,
) -> DataFrame:
    """The leading words of each text topic with their weights, heaviest first (rank 0)."""
    leading = _text_topics(spark, base_dir, k, size, max_iter, seed, top_words)[2]
    return spark.createDataFrame(leading, "topic int, rank int, term string, weight double")


def text_topic_task(
    spark: SparkSession, base_dir: str, k: int = 6, size: int = DEFAULT_VOCABULARY, max_iter: int = 10,
    seed: int = 42, top_words: int = 5,
) -> DataFrame:
    """Topic mixture of every line under an LDA model of the lines, with the
    leading words of each line's dominant topic."""
    fit, vectors, leading = _text_topics(spark, base_dir, k, size, max_iter, seed, top_words)
    words: dict[int, list[str]] = {}
    for topic, _, term, _ in leading:
        words.setdefault(topic, []).append(term)
    word_map = F.create_map(
        *[x for t in sorted(words) for x in (F.lit(t), F.array(*[F.lit(w) for w in words[t]]))]
    )
    mix = T.mixtures(fit, vectors, ["line_id"])
    share = F.array_max("mixture")
    dominant = (F.array_position("mixture", share) - 1).cast("int")
    out = mix.select(
        "line_id",
        "mixture",
        F.when(share > 0, dominant).alias("dominant_topic"),
        F.when(share > 0, F.element_at(word_map, dominant)).alias("topic_words"),
    )
    return out
