"""Parsing text lines of labeled and unlabeled points into typed rows.

Input is a table of raw lines keyed by ``line_id`` (one row per line of the
delivered files).  Every parser trims surrounding white space, skips lines
that are then empty, splits on runs of white space and checks every token.
A line that breaks a rule is not dropped silently: it goes to the parser's
quarantine output with its ``line_id`` and the first rule it broke.

All parsing is done with SQL array functions (``split``, ``transform``,
``forall``, ``try_cast``), so it runs inside generated code with no Python
workers, and each line is handled independently -- no shuffle.  With ``keep``,
the parsed lines are stored once; good rows, quarantined lines and the table's
width are then read from there, and no line is parsed again.

Layouts:

* LIBSVM ``label i:v i:v ...``: ``i`` a base-ten integer >= 1, strictly
  ascending; output indices are ``i - 1``; zero values are dropped.
* dense ``label x1 ... xw`` with a fixed width.
* comma-label ``y,x1 x2 ...``: every comma is a separator.
* positional ``n i:v i:v ...``: the values after the first colon, in token
  order; the indices are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_RE = f"^{NUMBER}$"
ENTRY_RE = f"^[0-9]+:{NUMBER}$"
POSITIONAL_RE = f"^[^:]*:{NUMBER}$"
# What lines are trimmed of and split at.
BLANK = r" \t\r"

QUARANTINE_SCHEMA = "line_id long, reason string"


@dataclass
class Parsed:
    """Good rows and quarantined lines of one parse (and the table width, when known)."""

    rows: DataFrame
    quarantine: DataFrame
    size: int | None = None


def _tokenize(lines: DataFrame, line_col: str, separators: str = BLANK) -> DataFrame:
    """(line_id, tok) for lines that hold more than blanks."""
    trimmed = F.regexp_replace(F.col(line_col), f"^[{separators}]+|[{separators}]+$", "")
    tok = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{separators}]+"))
    return lines.where(~is_blank(line_col)).select("line_id", tok.alias("tok"))


def is_blank(line_col: str) -> Column:
    """Whether a line is NULL or holds nothing but spaces, tabs and carriage returns."""
    return ~F.coalesce(F.col(line_col).rlike(f"[^{BLANK}]"), F.lit(False))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _split(df: DataFrame, reason: Column, good_cols: list[Column], keep: bool) -> Parsed:
    good = F.when(F.col("reason").isNull(), F.struct(*good_cols)).alias("good")
    tagged = df.withColumn("reason", reason).select("line_id", "reason", good)
    if keep:
        tagged = stored(tagged, "parsed-lines")
    return Parsed(tagged.where("reason IS NULL").select("good.*"), tagged.where("reason IS NOT NULL").select("line_id", "reason"))


def _libsvm_entries(lines: DataFrame, line_col: str, num_features: int | None) -> tuple[DataFrame, Column]:
    tok = _tokenize(lines, line_col)
    df = tok.select(
        "line_id",
        F.try_element_at("tok", F.lit(1)).alias("label_tok"),
        F.slice("tok", 2, F.greatest(F.size("tok") - 1, F.lit(0))).alias("ent"),
    ).withColumns(
        {
            "idx": F.transform("ent", lambda e: F.substring_index(e, ":", 1).try_cast("int")),
            "val": F.transform("ent", lambda e: F.substring_index(e, ":", -1).try_cast("double")),
        }
    )
    # Strictly ascending exactly when sorting the distinct indices changes nothing.
    ascending = F.array_sort(F.array_distinct("idx")) == F.col("idx")
    checks = [
        (~F.col("label_tok").rlike(NUMBER_RE), "bad_label"),
        (~F.forall("ent", lambda e: e.rlike(ENTRY_RE)), "bad_entry"),
        # A whole number that is no int is beyond any table's width.
        (F.exists("idx", lambda i: i.isNull()), "index_above_size"),
        (~F.forall("idx", lambda i: i >= 1), "index_below_one"),
        (~ascending, "not_ascending"),
    ]
    if num_features is not None:
        checks.append((~F.forall("idx", lambda i: i <= num_features), "index_above_size"))
    return df, _first_failure(checks)


def _nonzero(df: DataFrame) -> DataFrame:
    """Drop zero-valued entries; indices become 0-based."""
    pairs = F.filter(F.arrays_zip(F.col("idx").alias("i"), F.col("val").alias("v")), lambda p: p["v"] != 0)
    return df.withColumns(
        {
            "indices": F.transform(pairs, lambda p: p["i"] - 1),
            "values": F.transform(pairs, lambda p: p["v"]),
            "max_i": F.array_max("idx"),
        }
    )


def libsvm_entries(lines: DataFrame, line_col: str = "line", num_features: int | None = None, keep: bool = False) -> Parsed:
    """Good LIBSVM lines as (line_id, label, indices, values, max_i) plus quarantine.

    ``max_i`` is the line's largest 1-based index including zero-valued
    entries; the table's width is the maximum of it over good lines.
    """
    df, reason = _libsvm_entries(lines, line_col, num_features)
    good = [F.col(c) for c in ("line_id", "label", "indices", "values", "max_i")]
    return _split(_nonzero(df).withColumn("label", F.col("label_tok").try_cast("double")), reason, good, keep)


def table_width(entries: DataFrame) -> int:
    """Largest 1-based index over good lines (0 if none)."""
    return entries.agg(F.max("max_i")).first()[0] or 0


def parse_libsvm(lines: DataFrame, line_col: str = "line", num_features: int | None = None) -> Parsed:
    """(line_id, label, size, indices, values): sparse rows of a LIBSVM table.

    ``size`` is ``num_features`` when given, else the table's largest index.
    """
    parsed = libsvm_entries(lines, line_col, num_features, keep=True)
    size = num_features if num_features is not None else table_width(parsed.rows)
    rows = parsed.rows.select(
        "line_id", "label", F.lit(size).cast("int").alias("size"), "indices", "values"
    )
    return Parsed(rows, parsed.quarantine, size)


def parse_term_counts(lines: DataFrame, line_col: str = "line", num_features: int | None = None) -> Parsed:
    """Bag-of-words rows: (line_id, doc_no, size, indices, counts, tokens)."""
    parsed = libsvm_entries(lines, line_col, num_features, keep=True)
    size = num_features if num_features is not None else table_width(parsed.rows)
    rows = parsed.rows.select(
        "line_id",
        F.col("label").cast("long").alias("doc_no"),
        F.lit(size).cast("int").alias("size"),
        "indices",
        F.col("values").alias("counts"),
        F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v).alias("tokens"),
    )
    return Parsed(rows, parsed.quarantine, size)


def parse_dense(lines: DataFrame, line_col: str = "line", width: int = 16, comma_separated: bool = False, keep: bool = False) -> Parsed:
    """(line_id, label, features): ``label x1 ... x_width`` lines.

    With ``comma_separated`` every comma counts as white space, as in
    ``y,x1 x2 ...`` files.
    """
    tok = _tokenize(lines, line_col, BLANK + "," if comma_separated else BLANK)
    nums = F.transform("tok", lambda t: t.try_cast("double"))
    df = tok.withColumn("num", nums)
    reason = _first_failure(
        [
            (~F.forall("tok", lambda t: t.rlike(NUMBER_RE)), "bad_number"),
            (F.size("tok") - 1 != width, "bad_width"),
        ]
    )
    return _split(
        df,
        reason,
        [F.col("line_id"), F.try_element_at("num", F.lit(1)).alias("label"), F.slice("num", 2, width).alias("features")],
        keep,
    )


def parse_positional(lines: DataFrame, line_col: str = "line", keep: bool = False) -> Parsed:
    """(line_id, features): the values of ``i:v`` tokens after the first, by position."""
    tok = _tokenize(lines, line_col)
    rest = F.slice("tok", 2, F.greatest(F.size("tok") - 1, F.lit(0)))
    df = tok.withColumn("ent", rest)
    vals = F.transform("ent", lambda e: F.regexp_extract(e, r"^[^:]*:(.*)$", 1).try_cast("double"))
    reason = _first_failure(
        [
            (F.size("ent") == 0, "no_values"),
            (~F.forall("ent", lambda e: e.rlike(POSITIONAL_RE)), "bad_entry"),
        ]
    )
    return _split(df, reason, [F.col("line_id"), vals.alias("features")], keep)


def dense_from_sparse(size: Column | str, indices: Column | str, values: Column | str) -> Column:
    """Array of length ``size`` holding ``values`` at ``indices`` and 0.0 elsewhere.

    Indices must be strictly ascending, as the parsers guarantee.  The array is
    built in one linear sweep: before each entry, a run of zeros as long as
    the gap from the previous index, then the trailing zeros.
    """
    size = F.col(size) if isinstance(size, str) else size
    indices = F.col(indices) if isinstance(indices, str) else indices
    values = F.col(values) if isinstance(values, str) else values
    n = F.size(indices)
    previous = F.concat(F.array(F.lit(-1)), F.slice(indices, 1, F.greatest(n - 1, F.lit(0))))
    pieces = F.transform(
        F.arrays_zip(indices.alias("i"), previous.alias("p"), values.alias("v")),
        lambda e: F.concat(F.array_repeat(F.lit(0.0), e["i"] - e["p"] - 1), F.array(e["v"])),
    )
    last = F.coalesce(F.element_at(F.concat(F.array(F.lit(-1)), indices), -1), F.lit(-1))
    body = F.flatten(F.concat(pieces, F.array(F.array().cast("array<double>"))))
    return F.when(n == 0, F.array_repeat(F.lit(0.0), size)).otherwise(
        F.concat(body, F.array_repeat(F.lit(0.0), size - last - 1))
    )


def sparse_vectors(rows: DataFrame, size: int, values: str = "values", out: str = "features") -> DataFrame:
    """Add the ML vector of (``indices``, ``values``) over ``size`` positions, built in the JVM.

    The assembler stores each vector in the smaller of its two forms, so wide
    rows with few entries stay sparse.
    """
    dense = array_to_vector(dense_from_sparse(F.lit(size), "indices", values))
    return VectorAssembler(inputCols=["_dense"], outputCol=out).transform(rows.withColumn("_dense", dense)).drop("_dense")
