"""Exact ranked lexical search: the best documents for every item, through two hierarchies.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII; only A to Z are lower-cased.  A document's score for an item adds up, over
the item's terms, the term's weight (rare terms weigh more) times its impact in
the document (frequent ones in short documents count more), all in integers.

Items and documents are both gathered in small groups of similar ones, and these
in larger groups.  A group keeps, for each term, the largest value that any of its
members has, so the product of two groups is never below the score of a pair of
their members.  Groups are compared from the top down, and a pair of groups is left
out with all its members when that bound is below the weakest score that still
counts for its items.  These scores come from a first search over a small part of
the documents: the k-th best there can never be above the k-th best of all.

Items are searched for in waves of bounded size, each over all documents, and only
a wave's terms and its best scores so far are sent to the tasks.  A null text has
no terms.  Documents or items without an id take no part in the ranking; repeated
documents are ranked each, and of items that share an id the one with the smallest
text asks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql import Window as W

from requestlake.llm.common import stored

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

WAVE_BYTES = 2_000_000  # text of the items that are searched for at once
ITEM_GROUP, ITEM_LEAF = 256, 8
DOC_GROUP, DOC_LEAF = 512, 16
BATCH_ROWS = 256
FIRST_PART = 32  # the first search covers one document in so many
EXACT = 2**53  # whole numbers below this are exact in floating point


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().translate(LOWER))


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term, tf): number of terms of every document, and the counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(i, BATCH_ROWS)
                n, found, tf = [], [], []
                for text in part.column("text"):
                    words = terms(text.as_py())
                    counts = sorted((number[w], c) for w, c in Counter(words).items() if w in number)
                    n.append(len(words))
                    found.append([t for t, _ in counts])
                    tf.append([c for _, c in counts])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int32()))],
                    names=["doc_id", "n", "term", "tf"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n long, term array<int>, tf array<int>")


def groups_of(keys: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in groups of ``size``, rows with similar keys together."""
    order = np.lexsort(keys.T[::-1])
    return [order[i : i + size] for i in range(0, len(order), size)]


def similarity_keys(found: list[np.ndarray], df: np.ndarray) -> np.ndarray:
    """Each row's most common and its rarest term: texts of one language, and those that share a passage, get equal ones."""
    keys = np.full((len(found), 2), -1, np.int64)
    for i, t in enumerate(found):
        if len(t):
            keys[i] = t[np.argmax(df[t])], t[np.argmin(df[t])]
    return keys


class ItemGroup:
    """Items with the weights of their terms; ``leaves`` are groups of a few similar ones."""

    def __init__(self, ids: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray | None):
        self.ids = ids
        self.terms = np.unique(np.concatenate([t for t, _ in vectors]))
        weights = np.zeros((len(ids), len(self.terms)), np.int64)
        for row, (t, w) in zip(weights, vectors):
            row[np.searchsorted(self.terms, t)] = w
        self.most = weights.max(axis=0)
        self.leaves = []
        if keys is None:
            self.weights = weights
        else:
            for g in groups_of(keys, ITEM_LEAF):
                self.leaves.append((g, ItemGroup(ids[g], [vectors[i] for i in g], None)))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, in floating point where that is exact, since it is faster."""
    if float(a.max(initial=0)) * float(b.sum(axis=0).max(initial=0)) < EXACT:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def group_hits(group: ItemGroup, ids: np.ndarray, impacts: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
    """(item numbers, doc ids, scores) of the pairs that reach ``least``, their item's weakest score that counts.

    ``impacts`` holds one row for each document and one column for each term of the group.
    """
    if not (product(impacts.max(axis=0)[None], group.most[:, None]) >= least.min()).any():
        return
    starts = np.arange(0, len(ids), DOC_LEAF)
    most = np.maximum.reduceat(impacts, starts, axis=0)
    live = product(most, group.most[:, None])[:, 0] >= least.min()
    for items, leaf in group.leaves:
        at = np.searchsorted(group.terms, leaf.terms)
        weakest = least[items].min()
        near = np.flatnonzero(live)
        near = near[product(most[near][:, at], leaf.most[:, None])[:, 0] >= weakest]
        if not len(near):
            continue
        rows = (near[:, None] * DOC_LEAF + np.arange(DOC_LEAF)).ravel()
        rows = rows[rows < len(ids)]
        scores = product(impacts[rows][:, at], leaf.weights.T)
        i, j = np.nonzero(scores >= least[items])
        yield items[j], ids[rows[i]], scores[i, j]


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best documents of every item, equal scores by smaller id."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    start = np.flatnonzero(np.r_[True, item[1:] != item[:-1]][: len(item)])
    rank = np.arange(len(item)) - np.repeat(start, np.diff(np.r_[start, len(item)]))
    return item[rank < k], doc[rank < k], score[rank < k]


def _search(vectors: DataFrame, groups: list[ItemGroup], weakest: dict[int, int], df: np.ndarray, totals: tuple[int, int], k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents at or above the items' ``weakest`` scores."""
    shared = vectors.sparkSession.sparkContext.broadcast((groups, weakest, df))
    n_docs, n_terms = totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, weakest, df = shared.value
        least = [np.array([max(1, weakest.get(i, 1)) for i in g.ids.tolist()], np.int64) for g in groups]
        held = [(np.zeros(0, np.int64),) * 3 for _ in groups]
        for batch in batches:
            ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            column = batch.column("term")
            at = column.offsets.to_numpy()
            term, tf = column.values.to_numpy(), batch.column("tf").values.to_numpy().astype(np.int64)
            found = [term[s:e] for s, e in zip(at, at[1:])]
            length = 75 + (25 * n * n_docs) // n_terms
            for docs in groups_of(similarity_keys(found, df), DOC_GROUP):
                for g, group in enumerate(groups):
                    place = np.full(len(df), -1)
                    place[group.terms] = np.arange(len(group.terms))
                    impacts = np.zeros((len(docs), len(group.terms)), np.int64)
                    for row, d in zip(impacts, docs):
                        t, c = place[found[d]], tf[at[d] : at[d + 1]]
                        row[t[t >= 0]] = ((1_000_000_000 * c) // (1000 * c + 12 * length[d]))[t >= 0]
                    hits = list(group_hits(group, ids[docs], impacts, least[g]))
                    if hits:
                        held[g] = best(*(np.concatenate(c) for c in zip(held[g], *hits)), k)
                        item, _, score = held[g]
                        full = np.bincount(item, minlength=len(group.ids)) >= k
                        worst = np.full(len(group.ids), np.iinfo(np.int64).max)
                        np.minimum.at(worst, item, score)
                        least[g] = np.where(full, np.maximum(least[g], worst), least[g])
        for group, (item, doc, score) in zip(groups, held):
            yield pa.RecordBatch.from_arrays([pa.array(group.ids[item]), pa.array(doc), pa.array(score)], names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for every item."""
    asked = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    asked = stored(asked, "items")
    waves = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // WAVE_BYTES))
    result = None
    for wave in range(waves):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(waves)) == wave).orderBy("item_id").collect()
        found = _best_of_wave(docs, [(r["item_id"], Counter(terms(r["text"]))) for r in rows], k)
        result = found if result is None else result.unionByName(found)
    return result


def _best_of_wave(docs: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    items = [(i, c) for i, c in items if c]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*(c for _, c in items))))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not items or not totals[0]:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    df = np.zeros(len(vocabulary), np.int64)
    for t, n in vectors.select(F.explode("term").alias("t")).groupBy("t").count().collect():  # at most the items' terms
        df[t] = n
    weight = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    number = [np.array([vocabulary[t] for t in c], np.int64) for _, c in items]
    rows = [(np.sort(t), (np.array(list(c.values()), np.int64) * weight[t])[np.argsort(t)]) for t, (_, c) in zip(number, items)]
    ids, keys = np.array([i for i, _ in items], np.int64), similarity_keys([t for t, _ in rows], df)
    groups = [ItemGroup(ids[g], [rows[i] for i in g], keys[g]) for g in groups_of(keys, ITEM_GROUP)]

    named = vectors.where("doc_id is not null and size(term) > 0")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0
    ranked = lambda df_: df_.withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    seen = stored(ranked(_search(named.where(first), groups, {}, df, totals, k)), "first-scores").drop("rank")
    weakest = dict(seen.groupBy("item_id").agg(F.count("*").alias("n"), F.min("score")).where(F.col("n") == k).drop("n").collect())
    rest = _search(named.where(~first), groups, weakest, df, totals, k)
    return ranked(seen.unionByName(rest)).select("item_id", "rank", "doc_id", "score")
