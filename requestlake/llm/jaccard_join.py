"""Near duplicates: an exact Jaccard join on word shingles, in metric regions.

Jaccard distance is a metric, but documents that share nothing are all at
distance one of each other and of any pivot, so pivots alone cannot tell them
apart.  The join therefore works in three steps.

1. Lone sets.  Linked sets share some of their first shingles, in the order of
   hashes.  A set that shares too few leaves the join before any set is moved.
2. Coarse regions.  Shingle sets are cut into parts by hash, more parts than two
   linked sets can have differences.  Linked sets are then equal in a part at
   least, and sets that are equal in one are put in the same region.
3. Pivots.  A region that is too large for one task is split around a pivot: by
   the triangle inequality, linked documents lie in the same ring of distances
   or in neighbouring ones, so each ring is joined with copies of those of the next
   that are near enough to one of its sets.
   Rings that are still too large are split around pivots of their own, and when
   that no longer helps, in blocks whose pairs are compared.

Every document of a piece is compared exactly with the others there.  Only the
links that connect components leave a task, never all pairs.

Equal sets are one node throughout, named by a 64-bit hash.  Null, empty and
blank texts have an empty set and no links.  Rows that share an id are joined
each by their own text.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from requestlake.llm.common import BitMap, small, stored, tidy
from requestlake.llm.components import components
from requestlake.llm.hashing import Ranges, U, mix

PIECE_NODES = 2_000  # documents compared in one task
BUCKET_PARTS = 1_000_000  # part hashes sorted in one task
FLUSH_PARTS = 300_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ODD = mix(np.arange(1000, 1064, dtype=U)) | U(1)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run."""
    b = np.frombuffer(text.translate(LOWER), np.uint8)
    word = np.r_[False, ~SPACE[b], False]
    edge = np.flatnonzero(word[1:] != word[:-1])
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, U)
    h = Ranges(b)(start, end)
    if len(h) < width:
        return mix(np.sum(h * ODD[: len(h)], dtype=U, keepdims=True) + U(len(h)))
    n = len(h) - width + 1
    run = h[:n] * ODD[0]
    for j in range(1, width):
        run = run + h[j : j + n] * ODD[j]
    return np.unique(mix(run))


def node_of(s: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.sum(mix(s + U(7)), dtype=U, keepdims=True) + U(len(s)))[0].astype(np.int64))


def size_class(n: int, percent: int) -> int:
    """Sets that link are in the same class or in neighbouring ones."""
    return int(np.floor(np.log(n) / np.log(100 / percent) + 1e-9))


@lru_cache(maxsize=None)
def part_count(c: int, percent: int) -> tuple[int, int]:
    """For sets of class ``c`` and the next: the most differences of a linked pair, and the number of parts.

    There are twice as many spare parts as the smallest of these sets leaves empty on average.
    """
    growth, spare = 100 / percent, 0
    most = int((100 - percent) / (100 + percent) * (growth ** (c + 1) + growth ** (c + 2)) + 1e-6)
    for _ in range(8):
        parts = most + 1 + spare
        spare = min(most, int(2 * parts * math.exp(-(growth**c) / parts)))
    return most, most + 1 + spare


def part_hashes(s: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's parts, for its own size class and the one below.

    Two linked sets differ by ``most`` shingles at most, so of more parts one is
    equal in both.  Empty parts say nothing and are left out; a set in which they
    leave too few is cut anew with another salt, as its partner then is too,
    unless the two already share a part that is not empty.
    """
    own, out = size_class(len(s), percent), []
    for c in (own, own - 1):
        most, parts = part_count(c, percent)
        if most == 0:
            continue  # only equal sets link
        for salt in range(12):
            x = s if salt == 0 else np.sort(mix(s + U(salt)))
            cut = np.searchsorted(x, (np.arange(parts) * (2.0**64 / parts)).astype(U))
            sums = np.r_[U(0), np.cumsum(mix(x + U(3)), dtype=U)]
            size = np.diff(np.r_[cut, len(x)])
            content = sums[cut + size] - sums[cut]
            name = U(((c + 1) << 40) + (salt << 32)) + np.arange(parts, dtype=U)
            full = size > 0
            last = salt == 11
            out.append(mix(content + mix(name))[full | last])
            if full.sum() > most:
                break
    return np.concatenate(out) if out else np.zeros(0, U)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
    for batch in small(batches):
        ids = batch.column(0).to_pylist()
        yield from zip(ids, ((t or "").encode() for t in batch.column("text").to_pylist()))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, node, n_shingles) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = [shingles(t, width) for _, t in _texts([batch])]
            n = pa.array([len(s) for s in sets], pa.int64())
            nodes = pa.array([node_of(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), nodes, n], names=["doc_id", "node", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(tidy(run), "doc_id long, node long, n_shingles long")


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest node, and links of all other nodes to it."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    least = nodes[first][np.cumsum(first) - 1]
    other = nodes != least
    links = np.unique(np.stack([nodes[other], least[other]]), axis=1)
    return keys[first], nodes[first], links[0], links[1]


def first_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's ``n`` shingles, those with the smallest hashes, are compared to find sets without a partner."""
    return n - -(-n * percent // 100) + np.maximum(1, n // 5)


def linkable(docs: DataFrame, sets: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """(node): sets that may be linked to another one.

    Two linked sets of which the smaller has ``n`` shingles have at least ``max(1, n // 5)`` in common
    among the first ones of both, so a set of which fewer are shared has no partner.  Of a shingle that
    many sets have a task passes on two owners only, and counts it for the others itself.
    """
    blob = pa.binary()

    def counted(nodes: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """The distinct ``nodes`` with how often they occur, packed by bucket."""
        owner, count = np.unique(nodes, return_counts=True)
        bucket = owner % buckets
        order = np.argsort(bucket, kind="stable")
        owner, count = owner[order], count[order].astype(np.uint32)
        name, start = np.unique(bucket[order], return_index=True)
        for b, s, e in zip(name, start, np.r_[start[1:], len(owner)]):
            yield int(b), owner[s:e].tobytes(), count[s:e].tobytes()

    def packed(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        key = np.concatenate(list(parts.values()))
        node = np.repeat(np.fromiter(parts, np.int64, len(parts)), [len(p) for p in parts.values()])
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = key[1:] != key[:-1]
        ends = np.r_[True, new][: len(key)] | np.r_[new, True][: len(key)]
        inner = list(counted(node[~ends]))
        key, node = key[ends], node[ends]
        bucket = key % U(buckets)
        order = np.lexsort((node, bucket))  # runs of one node take little room when compressed
        short, node = (key[order] // U(buckets)).astype(np.uint32), node[order]
        name, start = np.unique(bucket[order], return_index=True)
        rows = [(int(b), short[s:e].tobytes(), node[s:e].tobytes(), b"", b"") for b, s, e in zip(name, start, np.r_[start[1:], len(node)])]
        rows += [(b, b"", b"", owners, counts) for b, owners, counts in inner]
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[blob] * 4))]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "nodes", "owners", "counts"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {}, 0
        for _, text in _texts(batches):
            s = shingles(text, width)
            part = s[: first_length(len(s), percent)].copy()
            parts[node_of(s)] = part
            held += len(part)
            if held >= FLUSH_PARTS:
                yield from packed(parts)
                parts, held = {}, 0
        if parts:
            yield from packed(parts)

    def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    def shared(table: pa.Table) -> pa.Table:
        key, node = joined(table, "keys", np.uint32), joined(table, "nodes", np.int64)
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        once = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])][: len(key)]
        key, node = key[once], node[once]
        same = key[1:] == key[:-1]
        rows = list(counted(node[(np.r_[False, same] | np.r_[same, False])[: len(key)]]))
        kept = table.select(["bucket", "owners", "counts"]).filter(pc.greater(pc.binary_length(table.column("owners")), 0))
        own = pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), blob, blob))], names=kept.column_names)
        return pa.concat_tables([kept.cast(own.schema), own])

    def summed(table: pa.Table) -> pa.Table:
        owner, at = np.unique(joined(table, "owners", np.int64), return_inverse=True)
        count = np.bincount(at, joined(table, "counts", np.uint32), len(owner))
        return pa.table({"node": owner, "shared": count.astype(np.int64)})

    rows = docs.select("doc_id", "text").mapInArrow(tidy(spread), "bucket long, keys binary, nodes binary, owners binary, counts binary")
    owners = rows.groupBy("bucket").applyInArrow(shared, "bucket long, owners binary, counts binary")
    found = owners.groupBy("bucket").applyInArrow(summed, "node long, shared long")
    size = sets.where("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("n"))
    # The partner may be smaller, by as much as the similarity allows.
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 5))
    return size.join(found, "node").where(F.col("shared") >= least).select("node")


def coarse_links(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """(a, b): links that connect all sets with an equal part.

    Tasks link the sets that they hold themselves and pass on one row per part
    hash, packed by bucket, so that a frequent one costs no bucket more than a row a task.
    """
    names, blob = ["bucket", "keys", "nodes", "a", "b"], pa.binary()

    def packed(keys: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        key, node, a, b = _stars(np.concatenate(keys), np.concatenate(nodes))
        bucket = (key % U(buckets)).astype(np.int64)
        order = np.lexsort((node, bucket))  # runs of one node take little room when compressed
        cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(i, key[order[s:e]].tobytes(), node[order[s:e]].tobytes(), b"", b"") for i, (s, e) in enumerate(zip(cut, cut[1:])) if e > s]
        rows.append((int(node[0]) % buckets, b"", b"", a.tobytes(), b.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[blob] * 4))], names=names)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, held = [], [], 0
        for batch in small(batches):
            for node, s in zip(batch.column("node").to_pylist(), batch.column("s")):
                k = part_hashes(s.values.to_numpy().view(U), percent)
                keys.append(k)
                nodes.append(np.full(len(k), node, np.int64))
                held += len(k)
                if held >= FLUSH_PARTS:
                    yield packed(keys, nodes)
                    keys, nodes, held = [], [], 0
        if held:
            yield packed(keys, nodes)

    def meet(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        _, _, a, b = _stars(joined("keys", U), joined("nodes", np.int64))
        a, b = np.r_[a, joined("a", np.int64)], np.r_[b, joined("b", np.int64)]
        return pa.table({"a": a, "b": b})

    rows = sets.select("node", "s").mapInArrow(tidy(spread), "bucket long, keys binary, nodes binary, a binary, b binary")
    return rows.groupBy("bucket").applyInArrow(meet, "a long, b long")


def _sets_of(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, s): the shingle sets of ``nodes``, once each.

    A map of bounded size tells tasks which sets cannot be asked for; the join removes the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BitMap.of(nodes, "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small(batches):
            out = {}
            for _, text in _texts([batch]):
                s = shingles(text, width)
                node = node_of(s)
                if len(s) and known.may_hold(node):
                    out[node] = s.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.int64()), pa.array(out.values(), pa.list_(pa.int64()))], names=["node", "s"])

    sets = docs.select("doc_id", "text").mapInArrow(tidy(run), "node long, s array<long>")
    return sets.join(nodes, "node").dropDuplicates(["node"])


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links from the sets of one piece to the smallest node of their component, each pair being compared exactly."""

    def run(table: pa.Table) -> pa.Table:
        column = table.column("s").combine_chunks()
        node, size = table.column("node").to_numpy(), np.diff(column.offsets.to_numpy())
        _, number = np.unique(column.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(node)), size)
        by_shingle = owner[np.argsort(number, kind="stable")]
        count = np.bincount(number)
        begin = np.r_[0, np.cumsum(count)]
        at, label = np.r_[0, np.cumsum(size)], np.arange(len(node))
        for i in range(len(node)):
            own = number[at[i] : at[i + 1]]
            own = own[count[own] > 1]
            if not len(own):
                continue
            n = count[own]
            skip = np.repeat(begin[own] - np.r_[0, np.cumsum(n)[:-1]], n)
            common = np.bincount(by_shingle[skip + np.arange(n.sum())], minlength=len(node))
            near = np.flatnonzero(100 * common >= percent * (size[i] + size - common))
            if (label[near] != label[i]).any():
                label[np.isin(label, label[near])] = label[i]
        least = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(least, label, node)
        linked = node != least[label]
        return pa.table({"a": node[linked], "b": least[label][linked]})

    return run


def _pieces(nodes: DataFrame, percent: int, piece: int) -> DataFrame:
    """(piece, node, s): regions in pieces of bounded size in which all linked pairs meet."""
    done = []
    for level in itertools.count():  # ends: regions that go on are at most 0.7 of the one they come from
        sizes = stored(nodes.groupBy("region").agg(F.count("*").alias("members")), "region-sizes")
        total = sizes.where(F.col("members") <= piece).agg(F.sum("members")).first()[0] or 0
        shared = F.pmod(F.xxhash64("region"), F.lit(max(1, -(-total // piece))))
        fits = nodes.join(sizes.where(F.col("members") <= piece), "region")
        done.append(fits.select(F.concat_ws("-", F.lit(level), shared).alias("piece"), "node", "s"))
        large = sizes.where(F.col("members") > piece)
        if large.isEmpty():
            break
        rest = nodes.join(large, "region")
        if level:  # splitting again must pay; otherwise blocks of the region are compared pairwise
            stuck = rest.where(F.col("members") > 0.7 * F.col("parent"))
            blocks = F.ceil(F.col("members") / (piece / 2)).cast("int")
            own = F.pmod(F.xxhash64("node"), blocks)
            stuck = stuck.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            name = F.concat_ws("-", F.lit(level), "region", F.least("own", "other"), F.greatest("own", "other"))
            done.append(stuck.select(name.alias("piece"), "node", "s"))
            rest = rest.where(F.col("members") <= 0.7 * F.col("parent"))
        # Written, so that their size is known and sets need not move to meet a few pivots.
        pivots = stored(rest.groupBy("region").agg(F.min_by("s", F.xxhash64("node", F.lit(level))).alias("pivot")), "pivots")
        common, width = F.size(F.array_intersect("s", "pivot")), (100 - percent) / 100 + 1e-9
        placed = rest.join(pivots, "region").withColumn("far", 1 - common / (F.size("s") + F.size("pivot") - common))
        placed = placed.withColumn("ring", F.floor(F.col("far") / width)).drop("pivot")
        # A copy joins the ring below only if a set there is near enough to be linked.
        below = placed.groupBy("region", (F.col("ring") + 1).alias("ring")).agg(F.max("far").alias("farthest"))
        placed = placed.join(stored(below, "ring-ends"), ["region", "ring"], "left")
        meets = F.coalesce(F.col("far") - F.col("farthest") <= width, F.lit(False))
        rings = placed.withColumn("ring", F.explode(F.when(meets, F.array("ring", F.col("ring") - 1)).otherwise(F.array("ring"))))
        nodes = stored(
            rings.select(F.xxhash64("region", "ring").alias("region"), F.col("members").alias("parent"), "node", "s"), "rings"
        )
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, piece: int = PIECE_NODES) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked at a similarity of ``percent`` or more.

    ``component_id`` is the smallest id that a document reaches by links, its own included.
    """
    sets = stored(shingle_sets(docs, width), "sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = lambda shingles: max(1, (shingles or 0) * (100 - percent) * 2 // 100 // BUCKET_PARTS)
    possible = stored(linkable(docs, sets, width, percent, buckets(total)), "linkable")
    found = stored(_sets_of(docs, possible, width), "linkable-sets")
    coarse = coarse_links(found, percent, buckets(found.agg(F.sum(F.size("s"))).first()[0]))
    regions = stored(components(coarse).withColumnRenamed("root", "region"), "regions")
    nodes = found.join(regions, "node").withColumn("parent", F.lit(0).cast("long"))
    links = _pieces(nodes, percent, piece).groupBy("piece").applyInArrow(_compare(percent), "a long, b long")
    joined = sets.join(components(links), "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    )
    least = stored(joined.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "smallest-ids")
    return joined.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
