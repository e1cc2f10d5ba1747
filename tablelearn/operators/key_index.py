"""An index of a stored table: the newest version and the partition of every key.

The index lies beside the table, in buckets by key.  A merge that asks which of its
rows are new shuffles only its own batch to the buckets; neither the table nor the
index moves.  Entries are only added, and the newest of a key counts, so that adding
the same ones twice changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _spec_path(path: str) -> str:
    return f"{path.rstrip('/')}-keys-spec"


def _spec(spark: SparkSession, path: str):
    """The columns and number of buckets of the index; None where there is none."""
    try:
        return spark.read.parquet(_spec_path(path)).first()
    except AnalysisException:
        return None


def is_indexed(spark: SparkSession, path: str) -> bool:
    return _spec(spark, path) is not None


def _index_table(spark: SparkSession, path: str, spec) -> str:
    """The catalog name of the index, which a new session does not know yet."""
    name = "keys_" + hashlib.md5(path.rstrip("/").encode()).hexdigest()
    location = f"{path.rstrip('/')}-keys".replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({spec['columns']}) USING parquet "
        f"CLUSTERED BY (`{spec['key']}`) INTO {spec['buckets']} BUCKETS LOCATION '{location}'"
    )
    return name


def add_to_index(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Add the keys of ``rows`` to the index of the table at ``path``, if it has one."""
    if spec := _spec(spark, path):
        name = _index_table(spark, path, spec)
        entries = rows.select(*spark.table(name).columns)
        entries.repartition(spec["buckets"], spec["key"]).write.insertInto(name)


def index_keys(spark: SparkSession, path: str, key: str, version: str, partition: str, buckets: int | None = None) -> None:
    """Index the table at ``path`` once; merges keep the index up to date from then on.

    By default there are as many buckets as shuffle partitions: with fewer, Spark
    would rather shuffle the index too.
    """
    if _spec(spark, path):
        return
    stored = spark.read.parquet(path).select(key, version, partition)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spec = spark.createDataFrame([(key, columns, buckets)], "key string, columns string, buckets int")
    name = _index_table(spark, path, spec.first())
    stored.repartition(buckets, key).write.insertInto(name, overwrite=True)
    # Only a complete index has a specification.
    spec.coalesce(1).write.parquet(_spec_path(path))


def indexed_keys(spark: SparkSession, path: str) -> DataFrame | None:
    """Every key with its newest version and partition, or None for a table without index."""
    if not (spec := _spec(spark, path)):
        return None
    entries = spark.table(_index_table(spark, path, spec))
    key, version, partition = entries.columns
    newest = entries.groupBy(key).agg(F.max(F.struct(version, partition)).alias("newest"))
    return newest.select(key, f"newest.{version}", f"newest.{partition}")
