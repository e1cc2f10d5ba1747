"""Reading delivered text files line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """One ``value`` row per line of every file matching ``pattern``.

    Line ends are a newline, carriage return plus newline, or a lone carriage
    return; they are not part of the value.  Blank lines are kept and the
    text is otherwise unchanged.
    """
    return spark.read.option("wholetext", "false").text(pattern)
