"""Packing token pieces into sequences: best fit over a histogram of lengths.

The packing is planned on how many pieces there are of each length, not on the
pieces: at most one count per length reaches the planner, and its plan says
which ranks of a length go to which sequences.  Every piece then takes its slot
by joining the plan on its rank within its length.
"""

from __future__ import annotations

import functools
import json
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 64
PARTS = 1024
LONG_BLANK = 20_000
SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, each int, first_sequence long, first_offset long"
)
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, and its byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(0x100 + i): x for i, x in enumerate(rest)}


@functools.cache
def byte_encoder(tokenizer_json: str):
    """text -> ids under a byte-level BPE vocabulary in the tokenizers library's file format.

    The ids are those of the tokenizers library.  Merges are listed in id
    order, so the vocabulary doubles as the rank table of the faster tiktoken.
    Its pattern matching runs out of stack on very long blank runs; texts with
    such a run go to the tokenizers library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    settings = json.loads(tokenizer_json)
    letters = byte_letters()
    special = {x["content"]: x["id"] for x in settings["added_tokens"]}
    vocab = settings["model"]["vocab"].items()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab if token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_str(tokenizer_json)
    library.no_truncation()
    library.no_padding()
    long_blank = re.compile(rf"\s{{{LONG_BLANK}}}").search

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANK and long_blank(text):
            return library.encode(text, add_special_tokens=False).ids
        if any(x in text for x in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids (little-endian
    unsigned 32-bit).  Only documents longer than ``capacity`` are cut; then
    every piece but the first is full.  A null text counts as empty; repeated
    rows and null ids are kept as they are; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(settings.value)
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [], [])
            size = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    for column, value in zip(rows, (doc_id, piece, start, end - start, ids[start:end].tobytes())):
                        column.append(value)
                size += len(ids)
                if size > 4_000_000:
                    yield pieces(rows)
                    rows, size = ([], [], [], [], []), 0
            yield pieces(rows)

    def pieces(rows: tuple[list, ...]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        names = ["doc_id", "piece", "start", "length", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, types)], names)

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(cut, PIECE_SCHEMA)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over ``counts`` of pieces by length.

    Sequences with the same room left are planned together as a run of numbers.
    A slot (length, first_rank, end_rank, each, first_sequence, first_offset)
    gives ``each`` pieces to every sequence of a run, side by side.
    """
    slots = []
    runs: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, how many)
    rooms: list[int] = []
    opened = 0

    def add(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = min(room // length, left)
            used = min(n, left // each)
            slots.append((length, rank, rank + used * each, each, first, capacity - room))
            add(room - each * length, first, used)
            add(room, first + used, n - used)
            rank += used * each
            left -= used * each
    return slots


def rank_within(
    rows: DataFrame, key: str, order: list[str], name: str = "rank", part: Column | None = None
) -> DataFrame:
    """Number the rows of each ``key`` from 0, in parts, so that no task holds a whole key.

    Rows are numbered within their part, and the sizes of the parts before it
    are added.  Parts are dealt by the hash of ``order``; where the ranks must
    follow ``order``, pass a ``part`` that grows with it.
    """
    by_hash = F.pmod(F.xxhash64(*order), F.lit(SPREAD)).cast("int")
    dealt = rows.withColumn("_part", by_hash if part is None else part)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(key, "_part").agg(F.count("*").alias("_size"))
    starts = sizes.select(key, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(starts, [key, "_part"]).withColumn(
        name, F.col("_start") + F.col("_own")
    ).drop("_part", "_own", "_start")


def order_part(column: str, first: int, last: int) -> Column:
    """One of about ``PARTS`` ranges of equal width between ``first`` and ``last``, which may be any longs."""
    width = (last - first) // PARTS + 1
    begin = first // width if first >= 0 else -(-first // width)
    return (F.expr(f"`{column}` div {width}L") - F.lit(begin)).cast("int")


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give every piece its sequence_id and its offset there; offsets leave no gap.

    ``pieces`` has a ``length`` between 1 and ``capacity``; its other columns
    stay.  ``order`` names columns that tell pieces apart.  The frame is read
    several times, so pass a checkpoint or a table.  At most ``capacity``
    counts reach the planner.
    """
    counts = {x["length"]: x["n"] for x in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(plan_slots(counts, capacity), SLOT_SCHEMA)
    within = F.col("rank") - F.col("first_rank")
    ranked = rank_within(pieces, "length", order).alias("p")
    # The plan's size depends on the number of lengths, never on that of pieces.
    placed = ranked.join(
        F.broadcast(slots.alias("s")),
        (F.col("p.length") == F.col("s.length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("end_rank")),
    )
    return placed.select(
        *(F.col(f"p.`{x}`") for x in pieces.columns),
        (F.col("first_sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("each") * F.col("p.length")).alias("offset"),
    )
