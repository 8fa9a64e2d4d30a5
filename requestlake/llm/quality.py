"""Quality classifier from compression: which text does a document resemble, good or bad?

Two zstandard dictionaries are built from pieces of good and of bad labelled
text.  A document is compressed piece by piece with either one, and the
difference of the two sizes, relative to the text's length, tells which
dictionary knows it better.  Pieces are short so that the dictionary matters
all through a long text, not only at its start.  A logistic curve over the
difference and the compressed size turns it into a probability.

Labels are learned from the whole texts of at most ``sample_docs`` labelled
documents; every document is scored over its whole text.

Null and empty texts get the score of a text without evidence: the share of
good documents in the sample.  Repeated rows are scored each on their own.
With labels of one kind only (or none), every score is that share (or 0.5).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import zstandard
from pyspark.sql import DataFrame

from requestlake.llm.common import small, stored

PIECE_BYTES = 1024
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of both classes and the curve that calibrates their difference."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    prior: float


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    d = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    d.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=d, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def _sizes(texts: list[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: relative size difference, relative size with either dictionary, and log length."""
    out = np.zeros((len(texts), 4))
    for k, data in enumerate(texts):
        g = b = 0
        for piece in _pieces(data):
            g += len(good.compress(piece))
            b += len(bad.compress(piece))
        n = len(data) or 1
        out[k] = ((b - g) / n, min(b, g) / n, (b - g) / (b + g or 1), np.log(n))
    return out


def _curve(x: np.ndarray) -> np.ndarray:
    """Inputs of the calibration: the measures, their squares and products."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([np.ones((len(x), 1)), x, x[:, i] * x[:, j]])


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A dictionary of labelled pieces; few or tiny ones are used as they are."""
    pieces = [p for t in texts for p in _pieces(t) if len(p) > 8]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:size] or b"\0" * 8


def calibrated(good: bytes, bad: bytes, x: np.ndarray, y: np.ndarray, prior: float, ridge: float = 1e-3) -> CompressionModel:
    """The model with a curve that leads from measures ``x`` of texts to their labels ``y``.

    ``prior`` is the share of good texts among all labelled ones; the curve is shifted to it.
    """
    if len(set(y)) < 2:
        return CompressionModel(good, bad, (), (), (), prior)
    centre, scale = x.mean(0), x.std(0) + 1e-9
    z = _curve((x - centre) / scale)
    w = np.zeros(z.shape[1])
    for _ in range(50):  # Newton's method for the regularised logistic curve
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        grad = z.T @ (p - y) / len(y) + ridge * w
        hess = (z * (p * (1 - p))[:, None]).T @ z / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    if 0 < prior < 1:
        w[0] += np.log(prior / (1 - prior)) - np.log(y.mean() / (1 - y.mean()))
    return CompressionModel(good, bad, tuple(w), tuple(centre), tuple(scale), prior)


def score_texts(model: CompressionModel, texts: list[bytes], tools: tuple | None = None) -> np.ndarray:
    if not model.weights:
        return np.full(len(texts), model.prior)
    good, bad = tools or (_compressor(model.good), _compressor(model.bad))
    x = (_sizes(texts, good, bad) - np.array(model.centre)) / np.array(model.scale)
    p = 1 / (1 + np.exp(-np.clip(_curve(np.clip(x, -6, 6)) @ np.array(model.weights), -30, 30)))
    return np.where([len(t) > 0 for t in texts], p, model.prior)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int) -> tuple[DataFrame, float]:
    """(text, quality, half) of at most ``sample_docs`` labelled documents, half of each class at most, and the share of good labels in all.

    A hash of the id picks them.  Conflicting labels of one document leave it out.
    """
    one = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
    one = one.agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    picked = None
    for label in (0, 1):
        part = one.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs // 2)
        picked = part if picked is None else picked.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "quality")), "doc_id").dropDuplicates(["doc_id"])
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).alias("half")
    share = one.agg(F.avg("quality")).first()[0]
    return stored(rows.select("text", "quality", half), "labelled-sample"), 0.5 if share is None else share


def fit(sample: DataFrame, prior: float, dictionary_bytes: int = 64 * 1024) -> CompressionModel:
    """Learn dictionaries from one half of the labelled texts and calibrate on the other.

    Tasks read the texts, whole; only dictionaries and measures leave them.
    """

    def train(table: pa.Table) -> pa.Table:
        texts = [(t or "").encode() for t in table.column("text").to_pylist()]
        return pa.table({"quality": table.column("quality")[:1], "dictionary": pa.array([_dictionary(texts, dictionary_bytes)], pa.binary())})

    learned = sample.where("half = 0").groupBy("quality").applyInArrow(train, "quality int, dictionary binary").collect()
    found = {r.quality: bytes(r.dictionary) for r in learned}
    good, bad = (found.get(label) or _dictionary([], dictionary_bytes) for label in (1, 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _compressor(good), _compressor(bad)
        for batch in small(batches):
            x = _sizes([t.encode() for t in batch.column("text").to_pylist()], *tools)
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(x.tolist(), pa.list_(pa.float64()))], names=["quality", "x"])

    rows = sample.where("half = 1 and text != ''").select("text", "quality").mapInArrow(measure, "quality int, x array<double>").collect()
    rows.sort()
    return calibrated(good, bad, np.array([r.x for r in rows]), np.array([r.quality for r in rows], dtype=float), prior)


def quality_scores(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000) -> DataFrame:
    """``docs`` with a ``score`` between 0 and 1; the higher, the likelier is a good text.

    An existing column named ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*labelled_sample(docs, labels, sample_docs)))
    docs = docs.drop("score")
    names = docs.columns
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        tools = _compressor(m.good), _compressor(m.bad)
        for batch in small(batches):
            texts = [(t or "").encode() for t in batch.column(names.index("text")).to_pylist()]
            scores = pa.array(score_texts(m, texts, tools), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*names, "score"])

    return docs.mapInArrow(score, schema)
