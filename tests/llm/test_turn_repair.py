"""Repaired conversations against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from tablelearn.llm import turn_repair
from tablelearn.llm.turn_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(turns):
    """(cost, letters, written turns) by trying edits in order of cost and alphabet."""
    faults, seen = [], set()
    for role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, i, out = heapq.heappop(queue)
        spoken = "".join(r[:1] if r[:1] in ("s", "u", "a") else "-" for r, _ in out)
        if not re.fullmatch("s?(ua)*u?", spoken):
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", spoken):
            return cost, audit, out, faults
        if (i, spoken[-1:]) in done:
            continue
        done.add((i, spoken[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", i, out + ((role, ""),)))
        if i < len(turns):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, out))
            if faults[i] not in ("b", "d"):
                extra = 3 * (faults[i] == "t")
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, out + (turns[i],)))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, out + ((role, turns[i][1]),)))


def expected(turns):
    """The whole report of one conversation."""
    ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    cost, audit, out, faults = cheapest([t[1:] for t in ordered])
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [t[1][:1] for t in ordered]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, digest


def made_up(count, seed, longest=9):
    choose = random.Random(seed)
    texts = ["Good.", "Why?", "cut off", "", " \t", "Yes!\n", "Ünd.", "x"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " "]
    return {
        c: [(choose.choice([None, *range(6)]), choose.choice(roles), choose.choice(texts)) for _ in range(choose.randint(1, longest))]
        for c in range(count)
    }


@pytest.mark.parametrize("bits", [12, 1])  # with a bit of 1, a piece holds two turns
def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "PIECE_BITS", bits)
    conversations = made_up(400, seed=bits)
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r[0]: tuple(r)[1:] for r in report.join(conversation_digests(repaired), "conv_id", "left").collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}


def test_a_long_conversation_among_odd_rows(spark):
    turns = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_001) if i != 7_000]
    rows = [(1, *t, "x") for t in turns] + [(None, 0, "user", "Lost.", "x"), (2, None, None, None, "x")]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r["conv_id"]: r for r in report.collect()}
    assert set(got) == {1, 2} and got[2]["audit"] == "D"
    assert (got[1]["gaps"], got[1]["illegal"], got[1]["cost"]) == (1, 1, 6)
    assert got[1]["audit"] == "K" * 7_000 + "I" + "K" * 13_000 + "I"
    assert repaired.where("conv_id = 1").count() == 20_002


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and conversation_digests(repaired).collect() == []
