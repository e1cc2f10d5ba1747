"""Hard negatives for contrastive training, from exact integer scores by table lookups.

A candidate's integer components are cut into bit planes, and every eight
dimensions of a plane make one byte.  For an anchor, the sums of its components
over all 256 subsets of eight dimensions are computed once.  A score is then a
matter of looking up each byte's subset sum and adding the planes with shifts,
the sign plane counting negative; no candidate component is multiplied.

Anchors travel in blocks and meet every shard of candidates twice: first to find
each anchor's positives over all shards, then, with their scores known, to find
the negatives that score close below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.sources.tables import checkpointed

GROUP = 8
SHARD_ROWS = 8192
ANCHOR_ROWS = 256

SHARD_SCHEMA = "width int, shard int, ids binary, labels binary, planes binary"
ANCHOR_SCHEMA = "width int, anchors int, anchor_ids binary, anchor_labels binary, matrix binary"
POSITIVE_SCHEMA = "width int, anchors int, anchor_id long, positive_id long, positive_score long"
NEGATIVE_SCHEMA = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """The two's complement planes of integer rows, lowest first, as bytes (plane, group, row).

    There are as many planes as the largest component needs, and one for the sign.
    """
    n, width = matrix.shape
    padded = np.zeros((n, -(-width // GROUP) * GROUP), np.int64)
    padded[:, :width] = matrix
    # x and -x - 1 need the same bits beside the sign.
    bits = int(np.maximum(padded, -padded - 1).max(initial=0)).bit_length() + 1
    planes = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits)]
    return np.ascontiguousarray(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and every byte, each anchor's sum over the dimensions whose bit is set."""
    n, width = anchors.shape
    groups = -(-width // GROUP)
    padded = np.zeros((n, groups * GROUP), np.int64)
    padded[:, :width] = anchors
    sums = np.zeros((groups, 1 << GROUP, n), np.int64)
    for bit in range(GROUP):
        # Subsets with this highest bit are those without it, plus one component.
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + padded[:, bit::GROUP].T[:, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Integer inner products (candidate, anchor), from the highest plane down."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for place, plane in enumerate(planes[::-1]):
        part = sum(table[codes] for table, codes in zip(sums, plane))
        total = (total << 1) + part if place else -part
    return total


def ranked(score: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The allowed rows, best score first; of equal scores the earlier row."""
    rows = np.flatnonzero(allowed)
    return rows[np.argsort(-score[rows], kind="stable")]


def usable_rows(table: DataFrame, steps: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(id, label, vector, width) of rows that can take part, components as floor(steps * x)."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd)
    least = rows.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row"))
    whole = F.transform("row.vector", lambda x: F.floor(x * F.lit(float(steps))))
    return least.select("id", "row.label", whole.alias("vector"), F.size("row.vector").alias("width"))


def in_blocks(rows: DataFrame, n_blocks: int, name: str, schema: str, pack) -> DataFrame:
    """One row per block; ids are dealt to blocks by their hash."""

    def one_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        matrix = np.array(block["vector"].tolist(), np.int64)
        values = (block["width"].iloc[0], block[name].iloc[0], block["id"].to_numpy("int64").tobytes(),
                  block["label"].to_numpy("int64").tobytes(), pack(matrix).tobytes())
        return pd.DataFrame([values], columns=[x.split()[0] for x in schema.split(", ")])

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    return checkpointed(dealt.groupBy("width", name).applyInPandas(one_block, schema))


def unpacked(row: dict) -> tuple[np.ndarray, ...]:
    """(anchor ids, anchor labels, candidate ids, candidate labels, scores by anchor) of a pair of blocks."""
    anchor_ids, anchor_labels, ids, labels = (
        np.frombuffer(row[x], np.int64) for x in ("anchor_ids", "anchor_labels", "ids", "labels")
    )
    matrix = np.frombuffer(row["matrix"], np.int64).reshape(len(anchor_ids), -1)
    planes = np.frombuffer(row["planes"], np.uint8).reshape(-1, -(-row["width"] // GROUP), len(ids))
    return anchor_ids, anchor_labels, ids, labels, np.ascontiguousarray(scores(subset_sums(matrix), planes).T)


def first_rows(found: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` best rows of each key with their rank from 1; ties to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    steps: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's own positives.

    Components become floor(steps * x), a score is the integer inner product with
    the anchor.  An anchor's positives are its ``positives`` best other rows of
    the same label.  For each of them, the ``negatives`` best rows of other labels
    are returned that score at most as high, and at least ``least_percent`` of it:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Ties go to the smaller id.  A positive with a negative score
    has no such rows.

    Rows with a null id or label take no part, nor do vectors that are null, empty
    or hold null or non-finite components.  Of rows that share an id the one with
    the smallest vector counts.  Only vectors of equal width are compared; other
    columns are ignored; empty tables give an empty result.  Results are exact
    while a hundred times a score fits 64 bits.
    """
    rows = usable_rows(candidates, steps, id_col, label_col, vector_col)
    chosen = usable_rows(anchors, steps, id_col, label_col, vector_col)
    n_shards = -(-rows.count() // SHARD_ROWS) or 1
    shards = in_blocks(rows, n_shards, "shard", SHARD_SCHEMA, bit_planes)
    blocks = in_blocks(chosen, -(-chosen.count() // ANCHOR_ROWS) or 1, "anchors", ANCHOR_SCHEMA, np.asarray)

    def met(blocks: DataFrame) -> DataFrame:
        everywhere = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        return everywhere.join(shards, ["width", "shard"])

    def same_label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                own, own_label, ids, labels, score = unpacked(row)
                for i, anchor in enumerate(own):
                    best = ranked(score[i], (labels == own_label[i]) & (ids != anchor))[:positives]
                    yield pd.DataFrame({"width": row["width"], "anchors": row["anchors"], "anchor_id": anchor,
                                        "positive_id": ids[best], "positive_score": score[i, best]})

    found = met(blocks).mapInPandas(same_label, POSITIVE_SCHEMA)
    best = first_rows(found, ["width", "anchors", "anchor_id"], "positive_score", "positive_id", positives)
    # A block's anchors have at most ANCHOR_ROWS * positives of them.
    wanted = best.groupBy("width", "anchors").agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("wanted")
    )

    def other_labels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                own, own_label, ids, labels, score = unpacked(row)
                place = {anchor: i for i, anchor in enumerate(own.tolist())}
                order = {}
                for pair in row["wanted"]:
                    i, bar = place[pair["anchor_id"]], pair["positive_score"]
                    if i not in order:
                        order[i] = ranked(score[i], labels != own_label[i])
                    start = np.searchsorted(-score[i, order[i]], -bar)
                    near = order[i][start : start + negatives]
                    near = near[100 * score[i, near] >= least_percent * bar]
                    yield pd.DataFrame({"anchor_id": pair["anchor_id"], "positive_id": pair["positive_id"], "positive_score": bar,
                                        "negative_id": ids[near], "negative_score": score[i, near]})

    close = met(blocks.join(checkpointed(wanted), ["width", "anchors"])).mapInPandas(other_labels, NEGATIVE_SCHEMA)
    return first_rows(close, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
