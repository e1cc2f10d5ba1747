"""Loading the raw point and count files into one feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import empty_partitions, write_partitions
from ..sources import points as PT
from ..sources.tables import read_table, scratch_path

# How the lines of each table are laid out.  Parsed lines are kept, as good and bad ones are each read several times.
PARSERS = {
    "libsvm_points": lambda lines: PT.libsvm_entries(lines, keep=True),
    "cluster_points": lambda lines: PT.libsvm_entries(lines, keep=True),
    "term_counts": lambda lines: PT.libsvm_entries(lines, keep=True),
    "dense_points": lambda lines: PT.parse_dense(lines, width=16, keep=True),
    "lpsa_points": lambda lines: PT.parse_dense(lines, width=8, comma_separated=True, keep=True),
}


def _nonzero_features(rows: DataFrame) -> Column:
    """struct(indices, values) of the features other than 0, positions counted from 0."""
    if "indices" in rows.columns:
        return F.struct("indices", "values")
    entries = F.filter(
        F.transform("features", lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda e: e["v"] != 0
    )
    return F.struct(F.transform(entries, lambda e: e["i"]).alias("indices"), F.transform(entries, lambda e: e["v"]).alias("values"))


def load_point_files(spark: SparkSession, base_dir: str, features_path: str, quarantine_path: str) -> DataFrame:
    """Parse every line of the five tables and report what each file yielded.

    Good lines go to the feature table (label and non-zero features), bad ones to
    the quarantine table with the first rule they broke; both are partitioned by
    ``dataset`` and loading the same files again replaces them by the same rows.
    """
    lines, good, bad = [], [], []
    for dataset, parse in PARSERS.items():
        raw = read_table(spark, base_dir, dataset).select("file_name", "line_id", "line")
        lines.append(raw.withColumn("dataset", F.lit(dataset)))
        # The parsers hand each line's key through, so it can carry the file name.
        parsed = parse(raw.select(F.struct("file_name", "line_id").alias("line_id"), "line"))
        key = ["line_id.file_name", "line_id.line_id", F.lit(dataset).alias("dataset")]
        good.append(parsed.rows.select(*key, "label", _nonzero_features(parsed.rows).alias("features")))
        bad.append(parsed.quarantine.select(*key, "reason"))
    for tables, path in ((good, features_path), (bad, quarantine_path)):
        rows = _union(tables)
        write_partitions(rows, path, "dataset")
        empty_partitions(rows, path, "dataset", list(PARSERS))
    loaded = spark.read.parquet(features_path)
    set_aside = spark.read.parquet(quarantine_path)
    counted = _union([
        _counts(_union(lines), lines=F.lit(1), blank_lines=PT.is_blank("line").cast("int")),
        _counts(loaded, good_lines=F.lit(1), nonzero_values=F.size("features.values")),
        _counts(set_aside, bad_lines=F.lit(1)),
    ])
    totals = ["lines", "blank_lines", "good_lines", "bad_lines", "nonzero_values"]
    return counted.groupBy("dataset", "file_name").agg(*[F.sum(c).cast("long").alias(c) for c in totals])


def _counts(rows: DataFrame, **given: Column) -> DataFrame:
    names = ["lines", "blank_lines", "good_lines", "bad_lines", "nonzero_values"]
    return rows.select("dataset", "file_name", *[given.get(n, F.lit(0)).alias(n) for n in names])


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def point_files_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load into new tables of the checkpoint directory."""
    root = scratch_path(spark, "point-files")
    return load_point_files(spark, base_dir, f"{root}/features", f"{root}/quarantine")
