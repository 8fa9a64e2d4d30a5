"""Removing every byte that a long repeated string covers, exactly.

A string of ``width`` bytes is repeated when it also starts anywhere else in
the corpus.  Sorting all suffixes would show these strings as equal groups at
that depth; most suffixes part much earlier, so they are grouped in passes over
longer and longer digits and leave as soon as they are alone:

1. Each window of ``width`` bytes is named by its anchor, the 32-byte string in
   it with the smallest hash.  Equal windows have equal anchors, and windows
   next to each other mostly share theirs.  Anchors at one place only are done.
2. All windows of an anchor together form a span.  Spans that occur again are
   repeated as a whole.
3. Where spans of one anchor differ, their windows are compared one by one, a
   single copy of each span standing for all.

Matches never cross documents, and strings are judged on the input.  Null
texts count as empty.  Rows that repeat an id and a text are copies of each
other.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from requestlake.llm.common import BitMap, stored
from requestlake.llm.hashing import Ranges, U

ANCHOR = 32
SLICE = 1 << 20  # starts that are looked at together in a very long text
BUCKET_WINDOWS = 4_000_000
SPANS_PER_ANCHOR = 10_000  # anchors with more differing spans are dealt to several buckets


def anchor_spans(data: bytes, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor hash, span hash, first window, last window) of a text, slice by slice."""
    for at in range(0, len(data) - width + 1, SLICE):
        b = np.frombuffer(data, np.uint8)[at : at + SLICE + width - 1]
        ranges = Ranges(b)
        grams = ranges.windows(ANCHOR)
        # The smallest hash of each window and its place in one number, by halves and doubles.
        least, reach, size = grams >> U(32) << U(32) | np.arange(len(grams), dtype=U), width - ANCHOR + 1, 1
        while 2 * size <= reach:
            least, size = np.minimum(least[size:], least[:-size]), 2 * size
        if size < reach:
            least = np.minimum(least[reach - size :], least[: size - reach])
        place = (least & U(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        yield grams[place[first]], ranges(first, last + width), first + at, last + at


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, text): texts under a number for their row; equal rows share it."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("doc"), text.alias("text"))


def _spans(docs: DataFrame, width: int) -> DataFrame:
    """(doc, anchor, span, first, last) of every anchor in every text."""
    names, kinds = ["doc", "anchor", "span", "first", "last"], [pa.int64()] * 3 + [pa.int32()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in names]
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                for part in anchor_spans(text.encode(), width):
                    for column, values in zip(found, (np.full(len(part[0]), doc), *part)):
                        column.append(values.astype(np.int64))
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)).cast(k) for c, k in zip(found, kinds)], names=names)

    return _keyed(docs).mapInArrow(run, "doc long, anchor long, span long, first int, last int")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the text of its rows' ``doc``; other texts do not move."""
    asked = docs.sparkSession.sparkContext.broadcast(BitMap.of(wanted, "doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([asked.value.may_hold(d) for d in batch.column("doc").to_pylist()], pa.bool_()))

    return _keyed(docs).mapInArrow(run, "doc long, text string").dropDuplicates(["doc"]).join(wanted, "doc")


def _window_hashes(asked: DataFrame, width: int) -> DataFrame:
    """(anchor, part, doc, first, offsets, hashes): the windows of each asked span, packed."""
    names = ["anchor", "part", "doc", "first", "offsets", "hashes"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc, text, spans = (batch.column(c)[k].as_py() for c in ("doc", "text", "spans"))
                data, rows = np.frombuffer(text.encode(), np.uint8), []
                for s in spans:
                    first, last = s["first"], s["last"]
                    h = Ranges(data[first : last + width]).windows(width)
                    offsets = np.arange(len(h), dtype=np.uint16 if width < 2**16 else np.uint32)
                    part = (h >> U(20)) % U(s["parts"])
                    for p in range(s["parts"]):
                        own = part == U(p)
                        rows.append((s["anchor"], p, doc, first, offsets[own].tobytes(), h[own].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return asked.mapInArrow(run, "anchor long, part int, doc long, first int, offsets binary, hashes binary")


def _repeated_windows(width: int):
    """Of the windows in a bucket, the runs of those that occur more than once."""

    def run(table: pa.Table) -> pa.Table:
        blobs = table.column("hashes").to_pylist()
        hashes = np.frombuffer(b"".join(blobs), U)
        offsets = np.frombuffer(b"".join(table.column("offsets").to_pylist()), np.uint16 if width < 2**16 else np.uint32)
        owner = np.repeat(np.arange(len(blobs)), [len(x) // 8 for x in blobs])
        order = np.argsort(hashes, kind="stable")
        same = np.r_[False, hashes[order][1:] == hashes[order][:-1], False]
        again = np.zeros(len(hashes), bool)
        again[order] = same[1:] | same[:-1]
        start = table.column("first").to_numpy()[owner[again]].astype(np.int64) + offsets[again]
        owner = owner[again]
        begin = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(owner) != 0)][: len(start)])
        end = np.r_[begin[1:], len(start)][: len(begin)] - 1
        doc = table.column("doc").to_numpy()[owner[begin]]
        return pa.table({"doc": doc, "start": start[begin], "end": start[end] + width})

    return run


def repeated_ranges(docs: DataFrame, width: int) -> DataFrame:
    """(doc, ranges): the byte ranges that repeated strings cover; they may overlap."""
    spans = stored(_spans(docs, width), "anchor-spans")
    shared = spans.groupBy("anchor").agg(F.count("*").alias("n"), F.min("span").alias("a"), F.max("span").alias("b"))
    shared = shared.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("contested"))
    place = F.struct("doc", "first", "last")
    kinds = spans.join(shared, "anchor").groupBy("anchor", "span").agg(
        F.count("*").alias("n"), F.min(place).alias("one"), F.first("contested").alias("contested")
    )
    kinds = stored(kinds, "span-kinds")
    whole = spans.join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"])
    whole = whole.select("doc", F.col("first").cast("long").alias("start"), (F.col("last") + F.lit(width)).cast("long").alias("end"))

    contested = kinds.where("contested")
    parts = contested.groupBy("anchor").agg(F.ceil(F.count("*") / SPANS_PER_ANCHOR).cast("int").alias("parts"))
    asked = contested.join(parts, "anchor").select("one.*", "anchor", "parts")
    total = asked.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
    asked = stored(asked.groupBy("doc").agg(F.collect_list(F.struct("anchor", "first", "last", "parts")).alias("spans")), "asked")
    bucket = F.pmod(F.xxhash64("anchor", "part"), F.lit(max(1, -(-total // BUCKET_WINDOWS))))
    windows = _window_hashes(_texts_of(docs, asked), width).withColumn("bucket", bucket)
    single = windows.groupBy("bucket").applyInArrow(_repeated_windows(width), "doc long, start long, end long")
    both = whole.unionByName(single)
    return both.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _cut(text: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """The text without ``ranges``, and the number of runs that this removes."""
    kept, at, runs = [], -1, 0
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if start > at:
            kept.append(text[max(at, 0) : start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[max(at, 0) :]]), runs


def drop_repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): what is left of each text, as bytes, and how many runs went."""
    ranges = stored(repeated_ranges(docs, width), "ranges")
    asked = docs.sparkSession.sparkContext.broadcast(BitMap.of(ranges, "doc"))
    hit = F.udf(lambda d: asked.value.may_hold(d), "boolean")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("doc_id", "text")).withColumn("hit", hit("doc"))
    plain = rows.where("not hit").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            done = [_cut(t, r or []) for t, r in zip(texts, batch.column("ranges").to_pylist())]
            kept, runs = zip(*done) if done else ((), ())
            columns = [pa.array(x, t) for x, t in ((map(len, texts), pa.int64()), (runs, pa.int64()), (kept, pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_spans", "kept"])

    cut = rows.where("hit").select("doc_id", "doc", "text").join(ranges, "doc", "left").select("doc_id", "text", "ranges")
    return plain.unionByName(cut.mapInArrow(run, "doc_id long, n_bytes long, n_spans long, kept binary"))
