"""A Merkle manifest of a dataset, and proofs that received rows belong to it.

Every row is a leaf: the SHA-256 of its columns.  The leaves of a group, in key
order, are folded eight at a time into that group's root, and the groups' roots
likewise into one root for the dataset.  Whoever holds that root can check any
row with the digests beside its path.

Proofs are made for whole leaf partitions (4,096 neighbouring leaves) at once.
A partition works out which nodes it cannot derive from its own leaves, counts
each of them once however many of its proofs need it, fetches them in one join,
derives all inner nodes below them itself and expands the single proofs from these.

A null column is told apart from every value.  Rows without a group form a group
of their own that comes first, and rows without a key come first in their group.
Rows with equal keys are ordered by their digests.  An empty dataset has no root
and no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W

from requestlake.llm.common import stored

FANOUT = 8
PARTITION_LEVELS = 4  # a leaf partition is a subtree of so many levels
GROUP_TREE = -1  # number of the tree that the groups' roots form; the others are numbered from 0


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (hex) of the columns: each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    field = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def folded(digests: list[str]) -> str:
    """The node above a run of nodes."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order, without sorting them in one task."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), name)
    # One row for each part, so the window and the broadcast are bounded by the number of parts.
    sizes = ranged.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", (before - F.col("first")).alias("shift"))
    return ranged.join(F.broadcast(starts), "part").withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _upper_levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels from ``nodes`` (tree, level, idx, width, digest) up to each tree's root."""
    levels = [nodes]
    while not (open_ := levels[-1].where("width > 1")).isEmpty():
        run = F.transform(F.array_sort(F.collect_list(F.struct("idx", "digest"))), lambda x: x["digest"])
        above = open_.groupBy("tree", "level", "width", F.floor(F.col("idx") / FANOUT).alias("up")).agg(F.sha2(F.array_join(run, ""), 256).alias("digest"))
        levels.append(stored(above.select(
            "tree", (F.col("level") + 1).alias("level"), F.col("up").alias("idx"), F.ceil(F.col("width") / FANOUT).alias("width"), "digest"
        ), "tree-level"))
    return levels


def _levels_within(leaves: list[str], width: int) -> list[list[str]]:
    """The levels of a leaf partition, from its leaves to its single top; ``width`` counts the leaves of the whole tree."""
    levels = [leaves]
    while width > 1 and len(levels) <= PARTITION_LEVELS:
        below = levels[-1]
        levels.append([folded(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
        width = -(-width // FANOUT)
    return levels


def _partition_top(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    tree, block, width = (table.column(c)[0].as_py() for c in ("tree", "block", "width"))
    levels = _levels_within(table.column("leaf").to_pylist(), width)
    level = len(levels) - 1
    row = {"tree": tree, "level": level, "idx": block, "width": -(-width // FANOUT**level), "digest": levels[-1][0]}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.int64()), ("level", pa.int64()), ("idx", pa.int64()), ("width", pa.int64()), ("digest", pa.string())]))


def missing_nodes(block: int, width: int, tree: int, trees: int) -> list[tuple[int, int, int]]:
    """(tree, level, idx) of the nodes that the leaf partition ``block`` needs from others, each once.

    ``width`` counts the leaves of its tree and ``trees`` the trees whose roots form the uppermost one.
    """
    out = []
    for name, at, level, n in ((tree, block, PARTITION_LEVELS, -(-width // FANOUT**PARTITION_LEVELS)), (GROUP_TREE, tree, 0, trees)):
        while n > 1:
            run = at // FANOUT * FANOUT
            out += [(name, level, i) for i in range(run, min(run + FANOUT, n)) if i != at]
            at, n, level = at // FANOUT, -(-n // FANOUT), level + 1
    return out


def _expanded(root: str, trees: int):
    """A function that makes and checks the proofs of one leaf partition from the nodes fetched for it."""

    def run(own: pa.Table, fetched: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        tree, block, width = (own.column(c)[0].as_py() for c in ("tree", "block", "width"))
        levels = _levels_within(own.column("leaf").to_pylist(), width)
        nodes = dict(zip(zip(*(fetched.column(c).to_pylist() for c in ("of_tree", "level", "idx"))), fetched.column("digest").to_pylist()))

        # What all proofs of the partition share: the runs of nodes from its top to the root, and the groups' root.
        above, node, subroot = [], levels[-1][0], None
        for name, at, level, n in ((tree, block, PARTITION_LEVELS, -(-width // FANOUT**PARTITION_LEVELS)), (GROUP_TREE, tree, 0, trees)):
            while n > 1:
                run = at // FANOUT * FANOUT
                left = [nodes[name, level, i] for i in range(run, at)]
                right = [nodes[name, level, i] for i in range(at + 1, min(run + FANOUT, n))]
                above.append((left, node, right))
                node = folded([*left, node, *right])
                at, n, level = at // FANOUT, -(-n // FANOUT), level + 1
            subroot = subroot or node
        shared = "".join(d for left, _, right in above for d in left + right)

        proofs, roots = [], []
        for i, received in enumerate(own.column("received").to_pylist()):
            siblings, at, now = [], i, received or levels[0][i]
            for below, upper in zip(levels, levels[1:]):
                run, place = below[at // FANOUT * FANOUT :][:FANOUT], at % FANOUT
                siblings += run[:place] + run[place + 1 :]
                now = upper[at // FANOUT] if now == run[place] else folded(run[:place] + [now] + run[place + 1 :])
                at //= FANOUT
            for left, known, right in above:
                if now == known:  # from here on the path is the partition's own
                    now = node
                    break
                now = folded([*left, now, *right])
            proofs.append(hashlib.sha256(("".join(siblings) + shared).encode()).hexdigest())
            roots.append(now)
        n = own.num_rows
        return pa.table({
            "key": own.column("key"), "leaf": own.column("leaf"), "subroot": pa.array([subroot] * n, pa.string()),
            "root": pa.array([root] * n, pa.string()), "proof_sha256": pa.array(proofs, pa.string()),
            "folded_root": pa.array(roots, pa.string()), "verified": pa.array([r == root for r in roots], pa.bool_()),
        })

    return run


def verified_rows(rows: DataFrame, key: str, group: str, columns: list[str], received: str | None = None) -> DataFrame:
    """Every row's leaf and proof, and whether its received copy is the one that the manifest names.

    ``received`` names a struct column that holds ``columns`` as they arrived; without it
    the rows are checked as they are.  Returns ``key``, leaf, subroot (of the row's group), root,
    proof_sha256 (of the digests beside the path, joined from the leaf up), folded_root
    (computed from the received row and those digests) and verified.
    """
    digest = row_digest([F.col(c) for c in columns])
    arrived = row_digest([F.col(f"{received}.{c}") for c in columns]) if received else F.lit(None).cast("string")
    leaves = stored(rows.select(F.col(key).cast("long").alias("key"), F.col(group).cast("string").alias("grp"), digest.alias("leaf"), arrived.alias("received")), "leaves")
    leaves = leaves.withColumn("received", F.when(F.col("received") != F.col("leaf"), F.col("received")))
    placed = _numbered(leaves, ["grp", "key", "leaf"], "ordered-leaves")

    groups = placed.groupBy("grp").agg(F.min("place").alias("start"), F.count("*").alias("width"))
    groups = stored(_numbered(stored(groups, "groups"), ["grp"], "ordered-groups").withColumnRenamed("place", "tree"), "trees")
    trees = groups.count()
    named = placed.join(groups.withColumnRenamed("grp", "of_grp"), F.col("grp").eqNullSafe(F.col("of_grp")))
    place = F.col("place") - F.col("start")
    block = F.floor(place / FANOUT**PARTITION_LEVELS).alias("block")
    leaves = named.select("tree", block, place.alias("place"), "width", "key", "leaf", "received")

    tops = leaves.drop("key", "received").groupBy("tree", "block").applyInArrow(_partition_top, "tree long, level long, idx long, width long, digest string")
    within = _upper_levels(stored(tops, "partition-tops"))
    subroots = None
    for level in within:
        ends = level.where("width = 1").select(
            F.lit(GROUP_TREE).cast("long").alias("tree"), F.lit(0).cast("long").alias("level"), F.col("tree").alias("idx"), F.lit(trees).cast("long").alias("width"), "digest"
        )
        subroots = ends if subroots is None else subroots.unionByName(ends)
    between = _upper_levels(stored(subroots, "group-roots"))
    top = between[-1].where("width = 1").first()
    nodes = None
    for level in within + between:
        nodes = level if nodes is None else nodes.unionByName(level)

    places = "array<struct<of_tree: long, level: long, idx: long>>"
    missing = F.udf(lambda *at: missing_nodes(*at), places)  # once for each leaf partition
    asked = leaves.groupBy("tree", "block").agg(F.first("width").alias("width"))
    needs = F.explode(missing("block", "width", "tree", F.lit(trees))).alias("m")
    asked = asked.select(F.col("tree").alias("by_tree"), F.col("block").alias("by_block"), needs).select("by_tree", "by_block", "m.*")
    fetched = asked.join(nodes.select(F.col("tree").alias("of_tree"), "level", "idx", "digest"), ["of_tree", "level", "idx"])
    schema = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proofs = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("by_tree", "by_block")).applyInArrow(_expanded(top and top["digest"], trees), schema)
    return proofs.withColumnRenamed("key", key)
