"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` are quoted, one level for each ``>``.  Lines of the
first level repeat the message that is answered, those of the second level what
that message quoted itself.  The whole quoted passage and each of its lines are
normalised, hashed and joined to the first message of the same list that wrote
them, and to the first that also quoted the same passage.  The parent is the
message that agrees in the whole passage and in what it quotes, or else the one
that most of the quoted lines lead to.  Parents are
always earlier than their replies, so following them ends at the message that
began the conversation.  The result has the messages without quotes, ordered so
that each one comes after the one it answers.

Messages without quotes, or whose quotes nobody wrote before, begin a
conversation of their own.  Lines without letters or digits link only as part of
a whole passage.  Of messages that are equal in text and quotes, the first is taken.  Null
texts count as empty.  Rows that repeat a message's id are one message, the one
with the smallest text.  Messages without an id are left out.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from requestlake.llm.common import stored

QUOTE = r"^\s*>[>\s]*"


def quotation(line: Column) -> tuple[Column, Column]:
    """How many quotation marks a line begins with, and the line without them."""
    mark = F.regexp_extract(line, QUOTE, 0)
    return F.length(mark) - F.length(F.replace(mark, F.lit(">"), F.lit(""))), F.substr(line, F.length(mark) + 1)


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\p{P}]+", " "))


def _keys(level: str, below: str) -> Column:
    """The passage of a level and its lines: a key for each alone, and one for each with the passage of the level below."""
    hashes = F.transform(level, lambda x: x["h"])
    passage = F.struct(F.xxhash64(F.lit("passage"), hashes).alias("h"), F.size(level).alias("weight"), F.lit(True).alias("whole"))
    lines = F.transform(
        F.filter(level, lambda x: x["words"]), lambda x: F.struct(x["h"].alias("h"), F.lit(1).alias("weight"), F.lit(False).alias("whole"))
    )
    context = F.xxhash64(F.transform(below, lambda x: x["h"]))
    key = lambda u, h, exact: F.struct(h.alias("h"), u["weight"].alias("weight"), u["whole"].alias("whole"), F.lit(exact).alias("exact"))
    both = lambda u: F.array(key(u, u["h"], False), key(u, F.xxhash64(u["h"], context), True))
    return F.when(F.size(level) > 0, F.flatten(F.transform(F.concat(F.array(passage), lines), both)))


def parents(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id): the message that each reply answers."""
    lines = messages.select("list_id", "message_id", "sent", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    level, line = quotation(F.col("line"))
    lines = lines.select("list_id", "message_id", "sent", "at", level.alias("level"), F.trim(line).alias("line"), _normal(line).alias("n"))
    lines = lines.where("level <= 2 and line != ''").withColumn("words", F.col("n") != "")
    row = F.struct("at", "level", F.xxhash64(F.when(F.col("words"), F.col("n")).otherwise(F.col("line"))).alias("h"), "words")
    texts = lines.groupBy("list_id", "message_id", "sent").agg(F.sort_array(F.collect_list(row)).alias("lines"))
    of_level = lambda k: F.filter("lines", lambda x: x["level"] == k)
    levels = [of_level(0).alias("own"), of_level(1).alias("quoted"), of_level(2).alias("below")]
    texts = stored(texts.select("list_id", "message_id", "sent", *levels), "quotes")
    place = F.struct("sent", "message_id")
    written = texts.select("list_id", place.alias("origin"), F.explode(_keys("own", "quoted")).alias("k"))
    # Written first, so that the join with it can be split at a passage that many quote.
    origin = stored(written.groupBy("list_id", "k.h").agg(F.min("origin").alias("origin")), "origins")
    quoted = texts.select("list_id", "message_id", "sent", F.explode(_keys("quoted", "below")).alias("k"))
    quoted = quoted.select("list_id", "message_id", "sent", "k.*").join(origin, ["list_id", "h"]).where(F.col("origin") < place)
    votes = quoted.groupBy("message_id", "origin").agg(
        F.max(F.col("whole") & F.col("exact")).alias("sure"), F.sum("weight").alias("votes"),
        F.sum(F.when(F.col("exact"), F.col("weight")).otherwise(0)).alias("exact"),
    )
    best = votes.groupBy("message_id").agg(F.max(F.struct("sure", "votes", "exact", "origin")).alias("best"))
    return best.select("message_id", F.col("best.origin.message_id").alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, sent, role, text) in reply order.

    ``messages`` has list_id, message_id, sent (any order of time), role and text.
    ``conversation_id`` is the message that began it, ``depth`` the number of replies since.
    """
    row = F.struct(F.coalesce("text", F.lit("")).alias("text"), "list_id", "sent", "role")
    messages = messages.where("message_id is not null").groupBy("message_id").agg(F.min(row).alias("m"))
    messages = stored(messages.select("message_id", "m.*"), "messages")
    found = stored(parents(messages), "parents")
    # Each turn doubles how far a message sees up its line of parents; those that see the top are done.
    has_parent = found.select(F.col("message_id").alias("parent_id"), F.lit(False).alias("at_top"))
    seen = found.join(has_parent, "parent_id", "left").select(
        "message_id", F.col("parent_id").alias("above"), F.lit(1).alias("depth"), F.coalesce("at_top", F.lit(True)).alias("at_top")
    )
    seen = stored(seen, "first-parents")
    done, moving = seen.where("at_top"), seen.where("not at_top")
    while not moving.isEmpty():
        up = done.unionByName(moving).select(
            F.col("message_id").alias("above"), F.col("above").alias("further"), F.col("depth").alias("more"), "at_top"
        )
        moved = moving.drop("at_top").join(up, "above").select(
            "message_id", F.col("further").alias("above"), (F.col("depth") + F.col("more")).alias("depth"), "at_top"
        )
        moved = stored(moved, "lines-of-parents")
        done, moving = done.unionByName(moved.where("at_top")), moved.where("not at_top")
    own = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(QUOTE))
    result = messages.join(found, "message_id", "left").join(done.drop("at_top"), "message_id", "left").select(
        F.coalesce("above", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id",
        "parent_id", "sent", "role", F.trim(F.array_join(own, "\n")).alias("text"),
    )
    order = ["conversation_id", "depth", "sent", "message_id"]
    return result.repartitionByRange(*order).sortWithinPartitions(*order)
