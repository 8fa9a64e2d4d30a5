"""Helpers shared by the corpus operators: reading tables and storing intermediate ones."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from requestlake.workspace import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def light_batches(spark: SparkSession, size: str = "8MB") -> Iterator[None]:
    """Jobs started within hand rows to Python in batches of ``size``.

    Each batch is held by the executor, in buffers of up to twice its size, and by the Python worker too.
    """
    before = spark.conf.get(BATCH_SIZE)
    spark.conf.set(BATCH_SIZE, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SIZE, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the written table, so a lost executor costs the
    step it was working on and nothing is computed twice.
    """
    path = run_dir(df.sparkSession, name)
    with light_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(df: DataFrame) -> DataFrame:
    """(doc_id, text) of a documents table, a null text read as the empty one."""
    return df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def let(value, body):
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """0 and its merger with the first one, two, ... of ``values``: sums or maxima of whole numbers from 0 on.

    Arrays grow by copying, so long ones are merged in blocks, and then the blocks.
    """
    last = lambda a: F.element_at(a, -1)
    grow = lambda items, value: F.aggregate(items, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(merge(last(a), value(x)))))
    cuts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(block))
    blocks = F.transform(cuts, lambda i: grow(F.slice(values, i + 1, block), lambda x: x))

    def joined(b: Column, before: Column) -> Column:
        moved = F.transform(b, lambda a, i: F.transform(F.slice(a, 2, block), lambda x: merge(F.get(before, i), x)))
        return F.concat(F.array(F.lit(0)), F.flatten(moved))

    return let(blocks, lambda b: let(grow(b, last), lambda before: joined(b, before)))


PART_BITS = 10


def in_parts(text: Column) -> Column:
    """A text in parts of 1,024 code points, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << PART_BITS}}}"), F.lit(0))


def cut(parts: Column, start: Column, length: Column) -> Column:
    """``length`` code points from ``start`` (0 is the first), without reading the text from its beginning."""
    first = F.shiftright(start, PART_BITS)
    some = F.slice(parts, first + 1, F.shiftright(start + length, PART_BITS) - first + 1)
    return F.substring(F.array_join(some, ""), start - F.shiftleft(first, PART_BITS) + 1, length)


def small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a worker holds few texts, and what it makes of them, at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def tidy(task: Callable) -> Callable:
    """``task``, giving the memory that it used back to the system when it ends.

    A worker lives on for later tasks, next to others and to the executor itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


class BitMap:
    """A map of bounded size (4 MB) that tells which hashed keys are surely not in a table.

    Tasks use it to leave rows out before a join; the join removes the others.
    """

    WORDS = 1 << 19

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> BitMap:
        word = F.pmod(column, F.lit(cls.WORDS)).alias("w")
        bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned({column}, 40) & 63))")
        found = keys.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
        bits = np.zeros(cls.WORDS, np.int64)
        bits[found["w"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
        return cls(bits)

    def may_hold(self, key: int) -> bool:
        return bool(int(self.bits[key % self.WORDS]) >> ((key % 2**64) >> 40 & 63) & 1)
