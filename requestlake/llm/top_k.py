"""Exact nearest vectors by integer inner product, found through score histograms.

Vectors become integers, so that scores are exact.  Queries and candidates are
dealt to blocks of bounded size and every pair of blocks is scored as one
matrix product.  The k-th best score of each query is located by counting:
a first pass counts scores in wide bins, the next ones in narrower bins inside
the bin that holds the k-th, until a bin is a single score.  A last pass
returns only the rows at or above that score, and ties go to the smaller id.
A block reports its highest bins only, as far as k scores reach: the k-th best
of all is never below the k-th best of a block.

Vectors that are null, or hold a null, infinite or NaN component, take no part;
nor do rows without an id.  Vectors of different lengths are never compared.
Repeated rows are candidates each; of rows that share a query's id, the one
with the smallest vector asks and all of them count as the query's own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W

from requestlake.llm.common import stored

CANDIDATE_ROWS, QUERY_ROWS = 16_384, 1_024
SHIFTS = (16, 12, 8, 4, 0)  # bins of 2**shift scores, each pass inside a bin of the one before


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, dim, v): floor(scale * component), without the vectors that take no part."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    v = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select(
        "vec_id", F.size("embedding").alias("dim"), v.alias("v")
    )


def _matrix(table: pa.Table, dim: int) -> np.ndarray:
    flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, dim)


def _scores(queries: pa.Table, candidates: pa.Table, dim: int) -> np.ndarray:
    """Inner products as integers; in floating point where that is exact, since it is faster."""
    q, c = _matrix(queries, dim), _matrix(candidates, dim)
    if dim and float(np.abs(q).max()) * float(np.abs(c).max()) * dim < 2**53:
        return (q.astype(float) @ c.astype(float).T).astype(np.int64)
    return q @ c.T


def _in_blocks(queries: DataFrame, candidates: DataFrame, blocks: tuple[int, int], pick: Callable, schema: str) -> DataFrame:
    """Apply ``pick(queries, candidates, scores)`` to every pair of a block of queries and one of candidates."""
    nq, nc = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    q = queries.withColumn("qb", block("query_id", nq)).withColumn("cb", every(nc))
    salt = F.xxhash64("vec_id", "v")
    c = candidates.withColumn("cb", F.pmod(salt, F.lit(nc)).cast("int")).withColumn("qb", every(nq))

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: [] for n in names}).cast(arrow)
        scores = _scores(left, right, key[0].as_py())
        own = left.column("query_id").to_numpy()[:, None] == right.column("vec_id").to_numpy()[None, :]
        return pa.table(dict(zip(names, pick(left, right, scores, ~own)))).cast(arrow)

    names = [x.split()[0] for x in schema.split(", ")]
    arrow = pa.schema([(n, pa.int64()) for n in names])
    return q.groupBy("dim", "qb", "cb").cogroup(c.groupBy("dim", "qb", "cb")).applyInArrow(run, schema)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of every row that ``is_query`` marks."""
    candidates = stored(integer_vectors(vectors, scale), "vectors")
    queries = candidates.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("dim", "v")).alias("x"))
    queries = queries.select("query_id", "x.*")
    blocks = max(1, -(-queries.count() // QUERY_ROWS)), max(1, -(-candidates.count() // CANDIDATE_ROWS))
    bounds = queries.select("*", F.lit(None).cast("long").alias("bin"), F.lit(k).cast("long").alias("need"))

    for before, shift in zip((None, *SHIFTS), SHIFTS):

        def count(left: pa.Table, right: pa.Table, scores: np.ndarray, other: np.ndarray, before=before, shift=shift):
            """(query, bin, count) of each query's highest bins, as far as the scores still needed reach."""
            if before is not None:  # only scores inside the bin that the pass before located
                other = other & (scores >> before == left.column("bin").to_numpy()[:, None])
            bins = np.where(other, scores >> shift, np.iinfo(np.int64).min)
            ids, need = left.column("query_id").to_numpy(), left.column("need").to_numpy()
            n = min(k, bins.shape[1])
            best = -np.partition(-(bins + 1), n - 1, axis=1)[:, :n] - 1 if n < bins.shape[1] else bins
            out = [[], [], []]
            for i in range(len(ids)):
                floor = np.sort(best[i])[::-1][: need[i]][-1]
                row = bins[i][(bins[i] >= floor) & other[i]]
                b, c = np.unique(row, return_counts=True)
                for column, values in zip(out, (np.full(len(b), ids[i]), b, c)):
                    column.append(values)
            return [np.concatenate(x) if x else np.zeros(0, np.int64) for x in out]

        found = _in_blocks(bounds, candidates, blocks, count, "query_id long, b long, n long")
        found = found.groupBy("query_id", "b").agg(F.sum("n").alias("n"))
        down = W.partitionBy("query_id").orderBy(F.desc("b"))
        found = found.withColumn("through", F.sum("n").over(down)).withColumn("lowest", F.min("b").over(W.partitionBy("query_id")))
        located = bounds.select("query_id", "need").join(found, "query_id").where(
            "(through >= need and through - n < need) or (b = lowest and through < need)"
        )
        located = located.select("query_id", F.col("b").alias("bin"), (F.col("need") - F.col("through") + F.col("n")).alias("need"))
        bounds = stored(queries.join(located, "query_id"), f"bounds-{shift}")

    def keep(left: pa.Table, right: pa.Table, scores: np.ndarray, other: np.ndarray):
        """Rows above the k-th score, and of those that equal it the smallest ids."""
        ids, last = right.column("vec_id").to_numpy(), left.column("bin").to_numpy()[:, None]
        order = np.argsort(ids, kind="stable")
        level = (other & (scores == last))[:, order]
        tied = np.zeros_like(level)
        tied[:, order] = level & (np.cumsum(level, axis=1) <= k)
        i, j = np.nonzero((other & (scores > last)) | tied)
        return [left.column("query_id").to_numpy()[i], ids[j], scores[i, j]]

    rows = _in_blocks(bounds, candidates, blocks, keep, "query_id long, vec_id long, score long")
    best = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
