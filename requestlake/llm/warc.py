"""Web pages as WARC archives that can be read from any record.

Records are grouped into frames of about a megabyte, each compressed on its own
with Zstandard, and a file of such frames ends in a seek table in the format's
skippable frame, so that common tools read the whole file and a reader that
knows a record's place decompresses its frame alone.  The index maps every
record to its file, its frame and its place inside the decompressed frame.

Of records with equal long payloads one keeps the payload and the others refer
to it.  Tasks write files under names of their own, and only those that a
finished task reports are in the index: a task that is run again after a lost
executor leaves at worst a file that nothing names.

A null page is an empty one.  Rows that share the id of the record that keeps
the payload keep it too.  Rows without an id are archived under an id made from
their contents, and never keep a payload for others unless no row with an id has it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyspark.sql.functions as F
import zstandard
from pyspark.sql import DataFrame

from requestlake.llm.common import stored

FRAME_BYTES = 1 << 20
LEAST_SHARED = 1_000  # shorter payloads are written out each time
BATCH_ROWS = 64
MANY_COPIES = 1_000  # groups of copies above this share of all rows (1 / n) are joined by broadcast: there are n at most

# Magic numbers of the seekable format: the skippable frame that holds the seek table, and the footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "page_id long, record_id string, file string, frame long, start long, length long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    return pyarrow.fs.FileSystem.from_uri(path.replace("file:///", "/", 1).replace("file:/", "/", 1))


def _record_id(page_id: int | None, digest: str) -> str:
    name = f"page:{page_id}" if page_id is not None else f"content:{digest}"
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(name.encode()).digest()[:16], version=4)}>"


def record(page: dict, date: str) -> bytes:
    """One WARC record; revisits carry no payload."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        # Line breaks and other control characters would end the field.
        "WARC-Target-URI": None if page["url"] is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], "") if revisit else None,
        "X-Page-ID": page["page_id"],
        "X-Refers-To-Page": page["refers_to"],
        "X-Payload-Length": len(page["payload"]),
        "Content-Length": len(payload),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + payload + b"\r\n\r\n"


def parsed(data: memoryview) -> dict:
    """The page that a record holds; a response's digest is taken from its payload anew."""
    whole = bytes(data)
    head, _, rest = whole.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(field[name]) if name in field else None
    out = {"page_id": number("X-Page-ID"), "url": field.get("WARC-Target-URI"), "record_type": field["WARC-Type"], "refers_to": number("X-Refers-To-Page")}
    if out["record_type"] == "revisit":
        return out | {"payload": None, "payload_bytes": number("X-Payload-Length"), "payload_digest": field["WARC-Payload-Digest"].removeprefix("sha1:")}
    payload = rest[: number("Content-Length")]
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The last frame of a file: compressed and decompressed size of every frame before it."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    body = entries + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_starts(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, from the seek table at the end of the file."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    file.seek(size - 9 - 8 * count)
    out, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        out.append((start, packed))
        start += packed
    return out


def _with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: the page that keeps a payload, for the others that share it."""
    key = F.when(F.octet_length("payload") >= LEAST_SHARED, F.concat("digest", F.hex(F.xxhash64("payload"))))
    pages = pages.withColumn("content", key)
    groups = pages.where("content is not null").groupBy("content").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
    groups = stored(groups.where("copies > 1 and kept is not null"), "copies")
    # A few very large groups go to every task; no other holds more than a thousandth of the rows that have copies.
    total = groups.agg(F.sum("copies")).first()[0] or 0
    large = F.col("copies") * MANY_COPIES > total
    known = pages.join(F.broadcast(groups.where(large).select("content", F.col("kept").alias("at_once"))), "content", "left")
    rest = groups.where(~large).select(F.col("content").alias("shared"), "kept")
    spread = F.when(F.col("at_once").isNull(), F.col("content"))
    spread = F.coalesce(spread, F.hex(F.xxhash64("page_id", "url", "digest")))  # rows with nothing to look up go anywhere
    joined = known.withColumn("shared", spread).join(rest, "shared", "left")
    kept = F.coalesce("at_once", "kept")
    return joined.withColumn("refers_to", F.when(~kept.eqNullSafe(F.col("page_id")), kept)).drop("content", "shared", "at_once", "kept")


def write_archive(pages: DataFrame, path: str, date: dt.datetime | None = None, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``path``, one file a task; returns the index."""
    when = f"{date or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = _with_originals(pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _open(path)
        name = f"{uuid.uuid4().hex}.warc.zst"
        pack, sizes, held, rows, out = zstandard.ZstdCompressor(), [], [], [], None

        def flush() -> pa.RecordBatch:
            frame = b"".join(held)
            packed = pack.compress(frame)
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            index = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            held.clear()
            rows.clear()
            return index

        names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        length = 0
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_ROWS):
                for page in batch.slice(i, BATCH_ROWS).to_pylist():
                    if out is None:
                        fs.create_dir(folder, recursive=True)
                        out = fs.open_output_stream(f"{folder}/{name}", compression=None)
                    data = record(page, when)
                    if held and length + len(data) > frame_bytes:
                        yield flush()
                        length = 0
                    rows.append((page["page_id"], _record_id(page["page_id"], page["digest"]), f"{path}/{name}", len(sizes), length, len(data)))
                    held.append(data)
                    length += len(data)
        if out is not None:
            yield flush()
            out.write(seek_table(sizes))
            out.close()

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return stored(pages.select(*columns).mapInArrow(run, INDEX_SCHEMA), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The pages of the records that ``index`` names, which may be any part of an archive's index.

    A frame is fetched and decompressed once for neighbouring rows of the index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, name, file, starts, frame, data = zstandard.ZstdDecompressor(), None, None, [], None, b""
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_ROWS):
                pages = []
                for row in batch.slice(i, BATCH_ROWS).to_pylist():
                    if row["file"] != name:
                        if file is not None:
                            file.close()
                        fs, path = _open(row["file"])
                        name, file, frame = row["file"], fs.open_input_file(path), None
                        starts = frame_starts(file)
                    if row["frame"] != frame:
                        frame = row["frame"]
                        start, size = starts[frame]
                        file.seek(start)
                        data = memoryview(unpack.decompress(file.read(size)))
                    pages.append(parsed(data[row["start"] : row["start"] + row["length"]]))
                yield pa.RecordBatch.from_pylist(pages, schema)
        if file is not None:
            file.close()

    return index.select("file", "frame", "start", "length").mapInArrow(run, RECORD_SCHEMA)
