"""Keyed, versioned tables stored as Parquet partitioned by a date column.

``merge_latest`` upserts a batch so that every key keeps its newest version
(greatest version column).  It is repeat-safe: merging the same batch twice,
or an older batch after a newer one, changes nothing, because only rows that
beat the stored version are written.  Only the partitions those rows enter
or leave are rewritten, with dynamic partition overwrite.  A day that all its
rows have left is replaced by an empty one.

The rows to write are first stored whole in the shared checkpoint folder and
noted beside the table.  A merge that stops while it replaces partitions is
finished from there by the next one, so rows that were in the table before
are not lost with the partitions already removed.

A table whose keys are indexed (see ``operators.key_index``) is not read to find out
which rows of a batch are new; only the partitions to rewrite are.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..sources.tables import checkpointed, scratch_path
from .dedup import latest_per_key
from .key_index import add_to_index, indexed_keys, is_indexed


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, whose files are listed once; None where there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def table_exists(spark: SparkSession, path: str) -> bool:
    return stored_table(spark, path) is not None


@dataclass
class MergeResult:
    """What a merge wrote."""

    written_rows: int = 0
    partitions: list = field(default_factory=list)


# Target rows per written file; a partition value with more rows than this
# is written by several tasks, in proportion to its own size.
ROWS_PER_FILE = 1_000_000


def write_partitions(df: DataFrame, path: str, partition: str, sized: bool = False) -> list | None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    With ``sized``, rows are first shuffled by (partition value, salt), where
    each value gets as many salts as it needs files of about
    ``ROWS_PER_FILE`` rows.  The salt counts come from one small aggregate
    (a row per partition value), so a value holding a third of all rows is
    still written by many tasks, and a small value by one.  The values are
    returned, as they are known then.
    """
    values = None
    if sized:
        counts = df.groupBy(partition).agg(F.count("*").alias("n")).collect()
        values = [r[partition] for r in counts]
        salts = {r[partition]: -(-r["n"] // ROWS_PER_FILE) for r in counts if r["n"] > ROWS_PER_FILE}
        salt = F.lit(0)
        if salts:
            # Every row is looked up here, so only the values that need several files are listed.
            per_value = F.create_map(*[x for k, v in salts.items() for x in (F.lit(k), F.lit(v))])
            others = [F.col(c) for c in df.columns if c != partition]
            salt = F.pmod(F.xxhash64(*others), F.coalesce(F.element_at(per_value, F.col(partition)), F.lit(1)))
        df = df.repartition(F.col(partition), salt)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    return values


def empty_partitions(
    written: DataFrame, path: str, partition: str, values: list, filled: Collection | None = None
) -> None:
    """Replace those of the partitions ``values`` that ``written`` has no rows for by empty ones.

    ``filled`` are the partitions it has rows for; they are looked up where the caller does not know them.
    """
    if filled is None:
        filled = [r[0] for r in written.select(partition).distinct().collect()]
    nothing = written.drop(partition).limit(0)
    for value in set(values) - set(filled) - {None}:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={value}")


def note_merge(spark: SparkSession, path: str, rows: str, partition_type: str, values: list) -> None:
    """Note that the partitions ``values`` of the table must become those stored at ``rows``."""
    note = spark.createDataFrame([(rows, v) for v in values], f"rows string, value {partition_type}")
    note.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}-merge")


def finish_merge(spark: SparkSession, path: str, partition: str) -> None:
    """Replace the partitions that the noted merge has to replace; nothing if it is complete."""
    note = f"{path.rstrip('/')}-merge"
    due = spark.read.parquet(note).collect() if table_exists(spark, note) else []
    if not due:
        return
    merged = spark.read.parquet(due[0]["rows"])
    filled = write_partitions(merged, path, partition, sized=True)
    empty_partitions(merged, path, partition, [r["value"] for r in due], filled)
    new = stored_table(spark, due[0]["rows"] + "-new")
    # An index that was made after the merge had stopped gets all of its rows.
    add_to_index(spark, path, merged if new is None else new)
    note_merge(spark, path, "", merged.schema[partition].dataType.simpleString(), [])


def merge_latest(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    key: str,
    version: str,
    partition: str,
    columns: Sequence[str],
    before_write: Callable[[list], None] | None = None,
) -> MergeResult:
    """Upsert ``incoming`` into the table at ``path`` keeping the newest version per key.

    ``before_write`` gets the partitions that are about to change, so that a
    caller can finish what depends on them if the job stops after the write.
    """
    columns = list(columns)
    finish_merge(spark, path, partition)
    batch = latest_per_key(incoming.select(*columns), key, version, columns)
    existing = stored_table(spark, path)
    if existing is None:
        winners = batch.withColumn("_stored_part", F.lit(None).cast(batch.schema[partition].dataType))
    else:
        existing = existing.select(*columns)
        winners = newer_rows(batch, stored_keys(existing, path, key, version, partition), key, version, partition)
    winners = checkpointed(winners)
    # Every row enters its partition and leaves the one it was stored in.
    moves = winners.select(F.posexplode(F.array(partition, "_stored_part")).alias("leaves", "p"))
    touched = moves.groupBy("p").agg(F.count_if(F.col("leaves") == 0).alias("entering")).collect()
    days = [r["p"] for r in touched if r["p"] is not None]
    if not days:
        return MergeResult(0, [])
    merged = winners.select(*columns)
    if existing is not None:
        affected = existing.where(F.col(partition).isin(days))
        merged = latest_per_key(affected.unionByName(merged), key, version, columns)
    rows = scratch_path(spark, "merge")
    merged.write.parquet(rows)
    if is_indexed(spark, path):
        winners.select(key, version, partition).write.parquet(rows + "-new")
    if before_write:
        before_write(days)
    note_merge(spark, path, rows, merged.schema[partition].dataType.simpleString(), days)
    finish_merge(spark, path, partition)
    return MergeResult(sum(r["entering"] for r in touched), days)


def stored_keys(existing: DataFrame, path: str, key: str, version: str, partition: str) -> DataFrame:
    """The newest version and the partition of every stored key, from the index if there is one."""
    keys = indexed_keys(existing.sparkSession, path) or existing
    return keys.select(key, F.col(version).alias("_stored_version"), F.col(partition).alias("_stored_part"))


def newer_rows(batch: DataFrame, stored: DataFrame, key: str, version: str, partition: str) -> DataFrame:
    """Rows of the batch that beat what is stored or have new keys, and the partition they leave."""
    newer = F.col("_stored_version").isNull() | (F.col(version) > F.col("_stored_version"))
    return batch.join(stored, key, "left").where(newer)


def write_batch_partition(df: DataFrame, path: str, label: str, column: str = "batch") -> None:
    """Write ``df`` as the partition ``column=label``, replacing an earlier write of the same label.

    Every task writes the rows it holds, so that ``df`` is computed only once.
    """
    write_partitions(df.withColumn(column, F.lit(str(label))), path, column)
