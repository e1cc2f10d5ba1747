"""Frequent sequences of tokens, by prefix-projected pattern growth."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import checkpointed


def frequent_sequences(rows: DataFrame, min_share: float, max_length: int) -> DataFrame:
    """Sequences of at most ``max_length`` tokens that at least ``min_share`` of the rows hold in order.

    ``rows`` has ``tokens``; other tokens may stand between those of a sequence,
    and a row counts once however often it holds one.  Returns sequence,
    n_rows, share of the rows, and follow_share: of the rows that hold the
    sequence without its last token, the share in which that token follows (for
    a single token its share of the rows).  Null and empty ``tokens`` do not
    count as rows.  How many sequences come out depends on ``min_share`` and
    ``max_length``, not on the number of rows.
    """
    sequences = rows.where(F.size("tokens") > 0).select(F.transform("tokens", lambda x: F.array(x)).alias("sequence"))
    total = sequences.count()
    search = PrefixSpan(minSupport=min_share, maxPatternLength=max_length, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(sequences)
    found = checkpointed(found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("n_rows")))
    # Whatever is frequent has a frequent beginning, so every longer sequence finds its own.
    begins = found.select(F.col("sequence").alias("begin"), F.col("n_rows").alias("n_begin"))
    begin = F.slice("sequence", 1, F.size("sequence") - 1)
    return found.withColumn("begin", begin).join(begins, "begin", "left").select(
        "sequence",
        "n_rows",
        (F.col("n_rows") / F.lit(total)).alias("share"),
        (F.col("n_rows") / F.coalesce("n_begin", F.lit(total))).alias("follow_share"),
    )
