"""Words that often follow each other in a line, other words between them allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.sequences import frequent_sequences
from .text import line_tokens


def frequent_word_sequences(
    spark: SparkSession, base_dir: str, min_share: float = 0.01, max_words: int = 3
) -> DataFrame:
    """Sequences of up to ``max_words`` words that at least ``min_share`` of all lines with words hold in this order."""
    return frequent_sequences(line_tokens(spark, base_dir), min_share, max_words)
