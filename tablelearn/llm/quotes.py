"""Conversations from messages that quote each other.

Lines that start with ``>`` are quoted, one level for each mark.  All that a
message quotes at one level is looked up, by the hash of its normalised text,
among the own texts of earlier messages: first together with what that message
quotes in turn, then alone.  Only where neither is known are single lines looked
up, and those that the fewest messages hold decide, so that a signature or notice
does not.  The nearest earlier message found is the origin.  A message replies to
the origin of its shallowest quotes, that of most text if there are several.
Following replies up to a first message gives the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.packing import order_part, rank_within
from tablelearn.sources.tables import checkpointed

MARKS = r"^\s*(>[ \t]?)+"
ATTRIBUTION = r"(?i)^on .{0,200} wrote:\s*$"
LINE, TEXT, TEXT_AND_QUOTE = range(3)


def message_lines(text: str) -> Column:
    """The lines of a message as structs of quote level and content."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n")
    level = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 0), "[^>]", ""))
    return F.transform(lines, lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, MARKS, "").alias("line")))


def at_level(lines: str, level: Column) -> Column:
    """The lines of one quote level, without those that announce a deeper quote right below or after a blank line."""

    def announces(line: Column, at: Column) -> Column:
        below, next_but_one = F.get(lines, at + 1), F.get(lines, at + 2)
        deeper = (below["level"] > level) | ((F.trim(below["line"]) == "") & (next_but_one["level"] > level))
        return line["line"].rlike(ATTRIBUTION) & F.coalesce(deeper, F.lit(False))

    return F.filter(lines, lambda x, at: (x["level"] == level) & ~announces(x, at))


def own_text(lines: str) -> Column:
    """The message without quotes and the lines that announce them."""
    own = at_level(lines, F.lit(0))
    return F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(" \n\t\r"))


def normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def hashed_texts(messages: DataFrame) -> DataFrame:
    """message_id, level, kind, hash and size of each line, each level's text, and that text with the next level's."""
    line = messages.select("message_id", F.explode("lines").alias("x")).select(
        "message_id", F.col("x.level").alias("level"), normalised(F.col("x.line")).alias("text"), F.lit(LINE).alias("kind"), F.lit("").alias("next")
    )
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["level"])))
    text = lambda level: normalised(F.array_join(F.transform(at_level("lines", level), lambda x: x["line"]), " "))
    texts = messages.select("message_id", F.transform(levels, lambda x: F.struct(x.alias("level"), text(x).alias("text"))).alias("texts"))
    whole = texts.select("message_id", "texts", F.posexplode("texts").alias("at", "x")).select(
        "message_id", "x.level", "x.text", F.coalesce(F.get("texts", F.col("at") + 1)["text"], F.lit("")).alias("next")
    )
    kinds = F.explode(F.array(F.lit(TEXT), F.lit(TEXT_AND_QUOTE))).alias("kind")
    whole = whole.select("message_id", "level", "text", kinds, "next")
    shown = F.when(F.col("kind") == TEXT_AND_QUOTE, F.col("next")).otherwise("")
    return line.unionByName(whole).where("text != ''").select(
        "message_id", "level", "kind", F.xxhash64("kind", "text", shown).alias("hash"), F.length("text").alias("size")
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """message_id and parent_id of every message that quotes an earlier one.

    ``messages`` has message_id (long, in the order of sending) and lines.  The
    texts of one hash are split by ranges of message_id, so that a text found
    in very many messages is not searched by one task.
    """
    bounds = messages.agg(F.min("message_id").alias("a"), F.max("message_id").alias("b")).first()
    part = order_part("message_id", bounds["a"] or 0, bounds["b"] or 0)
    text = checkpointed(hashed_texts(messages).withColumn("part", part))
    origin = F.when(F.col("level") == 0, F.col("message_id"))
    # A message's own texts sort after its quotes, so that it is no origin of its own.
    in_part = Window.partitionBy("hash", "part").orderBy("message_id", F.col("level") == 0)
    in_part = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = text.withColumn("near", F.max(origin).over(in_part)).where("level > 0")
    last = text.groupBy("hash", "part").agg(F.max(origin).alias("last"), F.count(origin).alias("own"))
    before = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    holders = F.sum("own").over(Window.partitionBy("hash")).alias("holders")
    earlier = last.select("hash", "part", F.max("last").over(before).alias("far"), holders).where("holders > 0")
    found = near.join(earlier, ["hash", "part"]).withColumn("parent_id", F.coalesce("near", "far"))
    votes = found.where("parent_id IS NOT NULL").groupBy("message_id", "level", "kind", "parent_id").agg(
        F.min("holders").alias("holders"), F.sum(F.col("size") / F.col("holders")).alias("size")
    )
    rarest = F.when(F.col("kind") == LINE, -F.col("holders")).otherwise(0).alias("rarest")
    best = F.max(F.struct((-F.col("level")).alias("level"), "kind", rarest, "size", "parent_id"))
    return votes.groupBy("message_id").agg(best["parent_id"].alias("parent_id"))


def first_messages(links: DataFrame) -> DataFrame:
    """message_id, parent_id, conversation_id and depth of every reply.

    Each round doubles the number of replies a message looks up; messages that
    have found their first one rest.
    """
    ahead = checkpointed(
        links.select(
            "message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"), F.lit(False).alias("done")
        )
    )
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while ahead.where("NOT done").count():
        above = ahead.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        further = ahead.where("NOT done").join(above, "top", "left").select(
            "message_id",
            "parent_id",
            F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNull().alias("done"),
        )
        # Without this every round would add the partitions of the one before.
        ahead = checkpointed(further.unionByName(ahead.where("done")).coalesce(partitions))
    return ahead.drop("done").withColumnRenamed("top", "conversation_id")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, placed in its conversation.

    ``messages`` has message_id (long, in the order of sending) and text.
    Returns conversation_id (its first message), position (from 0, in the order
    of sending, so that a reply follows what it answers), message_id,
    parent_id, depth (replies above it) and text.  A message that quotes
    nothing known begins a conversation.  A null text is empty.  Rows that
    share a message_id count as one message when linking and all stay; rows
    without one stay too, outside any conversation.  Other columns are ignored.
    """
    parsed = messages.select(F.col("message_id").cast("long").alias("message_id"), message_lines("text").alias("lines"))
    known = parsed.where("message_id IS NOT NULL")
    replies = first_messages(reply_links(known))
    placed = known.select("message_id", own_text("lines").alias("text")).join(replies, "message_id", "left")
    placed = placed.select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"),
        "message_id",
        "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "text",
    )
    bounds = known.agg(F.min("message_id").alias("a"), F.max("message_id").alias("b")).first()
    part = order_part("message_id", bounds["a"] or 0, bounds["b"] or 0)
    ranked = rank_within(placed, "conversation_id", ["message_id", "text"], "position", part)
    unknown = parsed.where("message_id IS NULL").select(own_text("lines").alias("text"))
    return ranked.unionByName(unknown, allowMissingColumns=True).select(
        "conversation_id", "position", "message_id", "parent_id", "depth", "text"
    )
