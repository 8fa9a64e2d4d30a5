"""Document fingerprints from closed syncmers of words.

A run of five words is kept when the smallest hash among its word pairs is the
first or the last of them.  That depends on the run alone, so a passage has the
same anchors wherever it stands, and an edit changes only the anchors next to
it.  Blank words before and after the text give short texts anchors too.

A fingerprint holds the 128 smallest anchor hashes in order: all anchors of a
short text and an even sample of a long one's, drawn from the whole text.  The
likeness of two fingerprints estimates the share of anchors they have in
common (exactly, while their texts have up to 128 together).

Null texts count as empty; the fingerprint of a text without words is the
empty string, which is like itself (1) and unlike all others (0).
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W

from requestlake.llm.common import let, stored

RUN_WORDS = 5
SKETCH = 128
BUCKET_IDS = 256


def anchors(text: Column) -> Column:
    """array<struct<position, hash>>: the closed syncmers of a text, by word position."""
    blank = F.array_repeat(F.lit(0).cast("long"), RUN_WORDS - 1)
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))

        def run(p: Column) -> Column:
            def at(_: Column, i: Column) -> Column:
                inner = [F.get(p, i + j) for j in range(RUN_WORDS - 1)]
                edge = F.least(inner[0], inner[-1]) <= F.least(*inner[1:-1])
                content = F.hash(inner[0], inner[2], F.get(h, i + RUN_WORDS - 1))
                return F.when(edge, F.struct((i - (RUN_WORDS - 1)).alias("position"), content.alias("hash")))

            return F.filter(F.transform(F.slice(p, F.lit(1), F.size(p) - (RUN_WORDS - 1)), at), lambda a: a.isNotNull())

        return let(pairs, run)

    return let(hashes, lambda h: F.when(F.size(h) > 0, let(F.concat(blank, h, blank), runs)))


def sketch(text: Column) -> Column:
    """The smallest anchor hashes of a text, in order; an empty array for a text without words."""
    hashes = F.array_distinct(F.transform(anchors(text), lambda a: a["hash"]))
    return F.coalesce(F.slice(F.sort_array(hashes), 1, SKETCH), F.array().cast("array<int>"))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, from the smallest hashes of both together."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    share = let(both, lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u))
    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(share)


def _next_key(keys: DataFrame) -> DataFrame:
    """(b, next_b): each key with the one after it; the last with the first.

    Keys are ranged over partitions; only each partition's first key is looked at together.
    """
    ranged = stored(keys.repartitionByRange("b").withColumn("part", F.spark_partition_id()), "ranges")
    firsts = ranged.groupBy("part").agg(F.min("b").alias("first"))
    after = W.orderBy("part")
    firsts = firsts.select(
        "part", F.coalesce(F.lead("first").over(after), F.min("first").over(W.partitionBy())).alias("first_after")
    )
    inside = F.lead("b").over(W.partitionBy("part").orderBy("b"))
    return ranged.withColumn("inside", inside).join(F.broadcast(firsts), "part").select(
        "b", F.coalesce("inside", "first_after").alias("next_b")
    )


def _bucket() -> Column:
    """Neighbouring ids share a bucket; rows without an id have the last one."""
    return F.coalesce(F.floor(F.col("doc_id") / BUCKET_IDS), F.lit(2**62))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, sketch, next): each document with text and sketch of the one that follows by id.

    Texts move once, to buckets of neighbouring ids; only the last document of a
    bucket gets its successor from another one.  After the last document comes
    the first.  Rows with equal ids follow each other by a hash of the text; rows
    without an id come last.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _bucket().alias("b"))
    place = F.struct("doc_id", F.xxhash64("text"))
    heads = stored(rows.groupBy("b").agg(F.min_by("text", place).alias("text")), "bucket-heads")
    following = _next_key(heads.select("b")).join(heads.withColumnRenamed("b", "next_b"), "next_b")
    following = following.select("b", F.struct("text", sketch(F.col("text")).alias("sketch")).alias("other"))
    order = W.partitionBy("b").orderBy("doc_id", F.xxhash64("text"))
    rows = rows.withColumn("sketch", sketch(F.col("text"))).withColumn("next", F.lead(F.struct("text", "sketch")).over(order))
    return rows.join(following, "b", "left").select("doc_id", "text", "sketch", F.coalesce("next", "other").alias("next"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, and how alike they are.

    In the edited text, the last half of the code points is replaced by as many
    from the beginning of the next document, or all it has.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.expr("left(text, int(n_chars) - int(n_chars div 2))"), F.left("next.text", half))
    rows = with_next(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    rows = rows.withColumn("edited", edited)
    result = let(
        sketch(F.col("edited")),
        lambda e: F.struct(
            as_text(e).alias("edited_fingerprint"),
            likeness(F.col("sketch"), e).alias("near_edited"),
        ),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        result.alias("r"),
        likeness(F.col("sketch"), F.col("next.sketch")).alias("near_next"),
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "r.*", "near_next")
