"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of role order.

A whole conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  Turns can be kept, given another role or deleted, and empty ones
inserted, each at a cost.  What has been written so far is one of four states:
nothing, a system turn, a user's turn, or an assistant's.

The cheapest edits are found by divide and conquer.  Costs from the front and costs
from the back, one number for each state, meet in the middle of a conversation; the
best state there is fixed, and both halves are solved on their own.  So only the
turns themselves are held, never a table of all their costs.  Of equally cheap edits
those whose letters come first in the alphabet are taken.

Long conversations are cut into pieces.  The costs between all states of a piece are
sixteen numbers; from these the states between the pieces follow, and then every
piece is solved by itself, wherever it lies.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.sources.tables import checkpointed

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SPOKEN = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}  # whose turn it is
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
END = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # what a conversation still needs

INITIALS, FAULTS = "sua-", ("", "blank", "duplicate", "truncated")
PIECE_BITS = 12
NEVER = 1 << 60

Costs = tuple[tuple[int, int], ...]  # (cost, place in the alphabet) by state


@functools.cache
def turn_edits(kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    """(state before, state after) -> (cost, letters) of the best way past one turn.

    ``kind`` is 4 * (place of the role's initial in INITIALS) + (place in FAULTS).
    The letters end with what happens to the turn itself: Delete, Keep or Rerole.
    """
    initial, fault = INITIALS[kind // 4], FAULTS[kind % 4]
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state = before
        for inserts in range(3):
            ends = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                ends.append((SPOKEN[state], REROLE + extra, "R"))
                if state in AFTER.get(initial, {}):
                    ends.append((AFTER[initial][state], extra, "K"))
            for after, cost, letter in ends:
                way = inserts * INSERT + cost, "I" * inserts + letter
                ways[before, after] = min(way, ways.get((before, after), way))
            state = SPOKEN[state]
    return ways


def ordered(found: Sequence[tuple]) -> Costs:
    """(cost, order) by state as (cost, place among the four)."""
    places = sorted(range(4), key=lambda s: found[s][1:])
    return tuple((found[s][0], places.index(s)) for s in STATES)


def start(state: int) -> Costs:
    return tuple((0 if s == state else NEVER, s) for s in STATES)


@functools.cache
def past_turn(costs: Costs, kind: int) -> Costs:
    """Costs after one more turn, each with the place of its letters among the four."""
    ways, found = turn_edits(kind), []
    for after in STATES:
        options = [(costs[b][0] + ways[b, after][0], costs[b][1], ways[b, after][1]) for b in STATES if (b, after) in ways]
        found.append(min(options, default=(NEVER, 4, "")))
    return ordered([x if x[0] < NEVER else (NEVER, 4 + s, "") for s, x in enumerate(found)])


@functools.cache
def before_turn(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs to come when one more turn lies ahead."""
    ways = turn_edits(kind)
    return tuple(min((ways[s, a][0] + costs[a] for a in STATES if (s, a) in ways), default=NEVER) for s in STATES)


def less_least(costs: Iterable[int]) -> tuple[int, tuple[int, ...]]:
    """The smallest cost, and all without it, so that few different vectors occur."""
    costs = tuple(costs)
    least = min(costs)
    return least, tuple(x - least if x < NEVER else NEVER for x in costs)


def forward(kinds: Sequence[int], costs: Costs) -> Costs:
    total = 0
    for kind in kinds:
        least, rest = less_least(x for x, _ in past_turn(costs, kind))
        costs = tuple(zip(rest, (p for _, p in past_turn(costs, kind))))
        total += least
    return tuple((min(x + total, NEVER), p) for x, p in costs)


def backward(kinds: Sequence[int], state: int) -> tuple[int, ...]:
    total, costs = 0, tuple(0 if s == state else NEVER for s in STATES)
    for kind in reversed(kinds):
        least, costs = less_least(before_turn(costs, kind))
        total += least
    return tuple(min(x + total, NEVER) for x in costs)


def solve(kinds: Sequence[int], before: int, after: int) -> list[tuple[int, str]]:
    """(state before, letters) for every turn, on the best way between two states."""
    if len(kinds) == 1:
        return [(before, turn_edits(kinds[0])[before, after][1])]
    middle = len(kinds) // 2
    there, back = forward(kinds[:middle], start(before)), backward(kinds[middle:], after)
    crossing = min(STATES, key=lambda s: (there[s][0] + back[s], there[s][1]))
    return solve(kinds[:middle], before, crossing) + solve(kinds[middle:], crossing, after)


def piece_states(pieces: Sequence[Sequence[Costs]]) -> tuple[int, list[int]]:
    """The cost of a conversation, and the state at the start and after each of its pieces.

    ``pieces`` gives the costs of each piece from every state.
    """
    costs, parents = start(NOTHING), []
    for piece in pieces:
        found, origin = [], []
        for after in STATES:
            options = [(costs[b][0] + piece[b][after][0], costs[b][1], piece[b][after][1], b) for b in STATES]
            best = min(options)
            found.append(best if best[0] < NEVER else (NEVER, 4 + after, 0, 0))
            origin.append(best[3])
        costs = ordered(found)
        parents.append(origin)
    last = min(STATES, key=lambda s: (costs[s][0] + INSERT * len(END[s]), costs[s][1]))
    states = [last]
    for origin in reversed(parents):
        states.append(origin[states[-1]])
    return costs[last][0] + INSERT * len(END[last]), states[::-1]


def with_places(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text in order of turn, and ``place``, which grows in that order.

    All turns are sorted together, so that a long conversation spans several tasks.
    """
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    # Equal rows may be dealt to different tasks, as the number breaks their ties.
    rows = checkpointed(rows).withColumn("_number", F.monotonically_increasing_id())
    in_order = rows.repartitionByRange(*order, "_number").sortWithinPartitions(*order, "_number").drop("_number")
    return checkpointed(in_order).withColumn("place", F.monotonically_increasing_id())


def with_kinds(placed: DataFrame) -> DataFrame:
    """conv_id, turn, place and kind of every turn; the kind is that of ``turn_edits``."""
    spaced = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    hashes = F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b")
    first = placed.groupBy("conv_id", *hashes).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    narrow = placed.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), F.substring(spaced, -1, 1).alias("end"))
    initial, fault = F.lit(INITIALS.index("-")), F.lit(FAULTS.index(""))
    for i, letter in enumerate("sua"):
        initial = F.when(F.col("initial") == letter, i).otherwise(initial)
    for name, found in (
        ("truncated", ~F.col("end").isin(".", "!", "?")),
        ("duplicate", F.col("is_first").isNull()),
        ("blank", F.col("end") == ""),
    ):
        fault = F.when(found, FAULTS.index(name)).otherwise(fault)
    return narrow.join(first, "place", "left").select("conv_id", "turn", "place", (initial * 4 + fault).alias("kind"))


def each(function, result: pa.DataType, spark_type: str):
    """An Arrow function that applies ``function`` to every row's values."""

    @F.arrow_udf(spark_type)
    def rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array([function(*values) for values in zip(*(c.to_pylist() for c in columns))], result)

    return rows


def strange_pairs(initials: Sequence[int]) -> int:
    """How many neighbours are none of system and user, user and assistant, assistant and user."""
    return sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(initials, initials[1:]))


def piece_summary(kinds: list[int], _: int) -> dict:
    costs = [x for s in STATES for pair in forward(kinds, start(s)) for x in pair]
    initials = [k // 4 for k in kinds]
    return {"costs": costs, "first": initials[0], "last": initials[-1], "illegal": strange_pairs(initials)}


def conversation_summary(pieces: list[dict], _: int) -> dict:
    pairs = [list(zip(p["costs"][::2], p["costs"][1::2])) for p in pieces]
    cost, states = piece_states([[row[4 * s : 4 * s + 4] for s in STATES] for row in pairs])
    between = sum(strange_pairs([a["last"], b["first"]]) for a, b in zip(pieces, pieces[1:]))
    return {"cost": cost, "illegal": between + sum(p["illegal"] for p in pieces), "states": states}


def piece_edits(kinds: list[int], before: int, after: int, is_last: bool) -> list[dict]:
    """For every turn the letters of its edits, and what they write: k the turn as it is,
    u or a the turn with that role, U or A an empty one."""
    rows = []
    for state, letters in solve(kinds, before, after):
        written = []
        for letter in letters:
            if letter in "IR":
                state = SPOKEN[state]
                written.append("..ua"[state] if letter == "R" else "..UA"[state])
            elif letter == "K":
                written.append("k")
        rows.append({"letters": letters, "written": written})
    if is_last:
        rows[-1]["letters"] += END[after]
        rows[-1]["written"] += ["U", "A"][2 - len(END[after]) :]
    return rows


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest repair of every conversation, and the repaired turns.

    The first frame has conv_id, gaps (turn numbers missing between the first and
    last), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit, the letters
    of the edits in order: Delete, Insert, Keep, Rerole.  The second has conv_id,
    place and step, which order the turns of a conversation, role and text.

    Turns are taken by turn number, nulls first, then by role and text.  Null roles
    and texts count as one space; rows with a null conv_id and other columns are
    ignored; repeated rows are duplicates.  A conversation of faulty turns alone can
    end up without any.
    """
    placed = with_places(turns.where("conv_id IS NOT NULL"))
    kinds = checkpointed(with_kinds(placed))
    number = pa.int64()
    summary = each(
        piece_summary,
        pa.struct({"costs": pa.list_(number), "first": pa.int32(), "last": pa.int32(), "illegal": number}),
        "struct<costs: array<long>, first: int, last: int, illegal: long>",
    )
    whole = each(
        conversation_summary,
        pa.struct({"cost": number, "illegal": number, "states": pa.list_(pa.int32())}),
        "struct<cost: long, illegal: long, states: array<int>>",
    )
    edits = each(
        piece_edits,
        pa.list_(pa.struct({"letters": pa.string(), "written": pa.list_(pa.string())})),
        "array<struct<letters: string, written: array<string>>>",
    )
    # A piece holds at most 2 ^ PIECE_BITS turns, as places of one task follow each other.
    pieces = kinds.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", "kind"))).alias("turns")
    )
    pieces = checkpointed(pieces)
    costs = pieces.select("conv_id", "piece", summary("turns.kind", F.lit(0)).alias("s")).select("conv_id", F.struct("piece", "s.*").alias("s"))
    solved = costs.groupBy("conv_id").agg(F.array_sort(F.collect_list("s")).alias("pieces"))
    solved = checkpointed(solved.select("conv_id", "pieces.piece", whole("pieces", F.lit(0)).alias("whole")))
    bounds = solved.select("conv_id", "whole.states", F.posexplode("piece").alias("i", "piece")).select(
        "conv_id",
        "piece",
        F.get("states", F.col("i")).alias("before"),
        F.get("states", F.col("i") + 1).alias("after"),
        (F.col("i") == F.size("states") - 2).alias("is_last"),
    )
    edited = pieces.join(bounds, ["conv_id", "piece"]).select(
        "conv_id", "piece", "turns.place", edits("turns.kind", "before", "after", "is_last").alias("edits")
    )
    edited = checkpointed(edited)

    letters = F.struct("piece", F.array_join("edits.letters", "").alias("letters"))
    audits = edited.groupBy("conv_id").agg(F.array_sort(F.collect_list(letters)).alias("parts"))
    audits = audits.select("conv_id", F.array_join("parts.letters", "").alias("audit"))
    fault = F.col("kind") % 4
    counts = kinds.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(fault == i).alias(name) for i, name in enumerate(FAULTS) if name),
    )
    report = counts.join(solved.select("conv_id", "whole.illegal", "whole.cost"), "conv_id").join(audits, "conv_id")

    written = edited.select(F.explode(F.arrays_zip("place", "edits")).alias("e")).select(
        "e.place", F.posexplode("e.edits.written").alias("step", "way")
    )
    role = F.when(F.upper("way") == "U", "user").when(F.upper("way") == "A", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("way").isin("U", "A"), "").otherwise(F.col("text"))
    repaired = placed.join(written, "place").select("conv_id", "place", "step", role.alias("role"), text.alias("text"))
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its lines ``role:text``, joined by newlines.

    Lines pass in order, a batch at a time, so that no conversation is held whole.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(line.as_buffer())
            yield rows(done)
        if digest is not None:
            yield rows([(current, digest.hexdigest())])

    def rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
        ids, values = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.string())], ["conv_id", "sha256"])

    lines = repaired.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return in_order.select("conv_id", "line").mapInArrow(digests, "conv_id long, sha256 string")
