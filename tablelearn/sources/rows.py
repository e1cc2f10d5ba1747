"""Hypothetical trips that a caller hands over as lines of JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCENARIO_SCHEMA = "scenario_id long, distance double, duration double"


def read_supplied_rows(spark: SparkSession, path: str, schema: str = SCENARIO_SCHEMA) -> DataFrame:
    """The rows at ``path``, one JSON object a line, under a declared schema.

    Missing fields are NULL and repeated rows stay.  A line that does not fit the
    schema is an error, so that no supplied row is lost silently.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
