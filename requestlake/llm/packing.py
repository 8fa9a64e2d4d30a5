"""Packing tokenised documents into fixed-length sequences by the sum-of-squares rule.

Every document becomes its token ids and an end token.  Only documents longer
than a sequence are cut.  A piece goes where the squared counts of open
sequences per remaining gap sum up to the least: this keeps gaps of many
kinds open, so that later pieces find one that they fill exactly.

Pieces are dealt to groups of bounded size at random, longest first within a
group, and each group packs on its own.  Sequences that stay emptier than
``settled`` are opened again and their pieces packed in fewer groups, until
one group is left, so that groups cost no more than a few sequences in all.

Null texts count as empty: they are packed as the end token alone.  Repeated
rows are packed each.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from requestlake.llm.chunk_bpe import encoder
from requestlake.llm.common import small, stored, tidy

GROUP_PIECES = 5_000
END_ID = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document: where it starts, its length and its ids' CRC-32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end = encoder(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for batch in small(batches):
            rows = []
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), enc.plain(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(tidy(run), PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, placed in the given order."""
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap; full ones do not count
    where, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, n in enumerate(lengths.tolist()):
        gap, seq = capacity, -1
        if n < capacity:
            # Half the change of the sum of squares when a gap g becomes g - n, for each open g from n on.
            change = count[: capacity - n] - count[n:capacity] + 1.0
            change[0] = 0.5 - count[n]
            change[count[n:capacity] == 0] = np.inf
            best = int(np.argmin(change))
            if change[best] <= count[capacity - n] + 0.5:  # that of a new sequence
                gap = best + n
                seq = open_by_gap[gap].pop()
                count[gap] -= 1
        if seq < 0:
            seq, made = made, made + 1
        where[k], offset[k] = seq, capacity - gap
        if gap > n:
            open_by_gap[gap - n].append(seq)
            count[gap - n] += 1
    return where, offset


def _packer(names: list[str], capacity: int, level: int, least: float) -> Callable:
    """Packs one group; pieces in sequences with fewer tokens than ``least`` are marked open."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        seq, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        filled = np.bincount(seq, rows["length"].to_numpy())
        number = (level << 56) + (int(key[0]) << 24) + seq
        return rows[names].assign(sequence_id=number, offset=offset, open=filled[seq] < least)

    return run


def pack(pieces: DataFrame, capacity: int = 4096, settled: float = 0.995) -> DataFrame:
    """``pieces`` with sequence_id and offset; sequences are numbered apart, not in a row."""
    pieces = stored(pieces, "pieces")
    total, done, level = pieces.count(), [], 0
    names = [f.name for f in pieces.schema.fields]
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    while True:
        groups = max(1, -(-total // GROUP_PIECES))
        least = 0 if groups == 1 else settled * capacity

        packed = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(groups)))
        packed = packed.groupBy("group").applyInPandas(_packer(names, capacity, level, least), f"{kept}, sequence_id long, offset long, open boolean")
        packed = stored(packed, f"packed-{level}")
        done.append(packed.where("not open").drop("open"))
        if groups == 1:
            break
        pieces, before = packed.where("open").select(*names), total
        total, level = pieces.count(), level + 1
        if total > before * 3 // 4:  # nothing more to gain from other company
            done.append(packed.where("open").drop("open"))
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
