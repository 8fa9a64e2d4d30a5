"""BPE encoding that encodes shared text once, and exact decoding.

Texts are cut where a rolling hash over the preceding bytes says so, which
makes passages that documents share fall into the same chunks.  Each task
encodes a chunk once and keeps its ids.  Where two chunks meet, the words on
both sides are encoded again together; if the ids differ from those of the
chunks, both chunks are encoded again as one.

For tokenizers that drop white space, new chunks are put together from their
words, which are kept in the same way.  Either way the ids are those that the
tokenizer gives for the whole text.  The kept entries are bounded; a full
table starts anew, which costs time and no exactness.

Null texts count as empty and have no ids.  Repeated rows are encoded each.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from requestlake.llm.common import small, tidy
from tokenizers import Tokenizer

HASH_BYTES = 16
CHUNK_WORDS = 128  # a chunk has so many words on average
KEPT_WORDS = 1_000_000
KEPT_CHUNK_BYTES = 48_000_000
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")  # of Latin-1, in UTF-8
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def cuts(data: bytes) -> list[int]:
    """Where chunks begin: at white space after a word, chosen by a hash of the bytes before it."""
    b = np.frombuffer(data, np.uint8)
    if len(b) <= HASH_BYTES:
        return [0]
    h, factor, width = b.astype(np.uint32) + np.uint32(1), 0x9E3779B1, 1
    while width < HASH_BYTES:  # each pass doubles the bytes that a hash covers
        h = h[width:] + h[:-width] * np.uint32(factor)
        factor, width = factor * factor % 2**32, 2 * width
    space = SPACE[b]
    at = np.flatnonzero(space[HASH_BYTES:] & ~space[HASH_BYTES - 1 : -1])
    picked = (h[at] * np.uint32(0x85EBCA6B) >> np.uint32(16)) % np.uint32(CHUNK_WORDS) == 0
    return [0, *(at[picked] + HASH_BYTES).tolist()]


class ChunkEncoder:
    """Encodes texts with the tokenizer in ``path``; ids are little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.joins: set[tuple[bytes, bytes]] = set()
        self.chunk_bytes = 0
        one, two, both = self.whole([b"a", b" b", b"a \n b"])
        self.drops_space = one + two == both and self.whole([b"b"])[0] == two
        marks = [MARKS[i : i + 2] for i in range(len(MARKS))]
        self.plain_forms = self.drops_space and self.whole([b"Ab" + m for m in marks]) == self.whole([b"ab " + m for m in marks])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.word_ends = np.array([t.endswith(suffix) for t in self.tokens]) if suffix and self.drops_space else None
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def by_words(self, texts: list[bytes]) -> list[bytes]:
        """For tokenizers that drop white space: the ids of each text's words in a row.

        Each different word is looked up once for all texts.
        """
        split = pc.ascii_split_whitespace(pa.array([self._lower(t) for t in texts], pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids = pa.array(self._word_ids(words), pa.large_binary())
        lengths = pc.binary_length(ids).to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[split.offsets.to_numpy()].tolist()
        joined = memoryview(ids.take(coded.indices).buffers()[2] or b"")
        return [bytes(joined[i:j]) for i, j in zip(ends, ends[1:])]

    def _lower(self, text: bytes) -> bytes:
        """The text in lower case if case is ignored, but not where that would spell a special token."""
        lower = text.lower() if self.plain_forms else text
        return text if any(t in lower for t in self.special) else lower

    def _word_ids(self, words: np.ndarray) -> list[bytes]:
        """The ids of each word; a word with marks after it is put together from both."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        known = self.words
        new = {w for w in words if w not in known}
        marked = {}
        if self.plain_forms:
            stems = ((w, w.rstrip(MARKS)) for w in new)
            marked = {w: (stem, w[len(stem) :]) for w, stem in stems if len(stem) < len(w) and LETTERS.fullmatch(stem)}
            new = new.difference(marked).union(*marked.values()).difference(known)
        letters = [w for w in new if LETTERS.fullmatch(w)] if self.word_ends is not None else []
        known.update(zip(letters, self._in_a_row(letters)))
        others = list(new.difference(letters))
        known.update(zip(others, self.whole(others)))
        known.update({w: known[stem] + known[marks] for w, (stem, marks) in marked.items()})
        return list(map(known.__getitem__, words))

    def _in_a_row(self, words: list[bytes], together: int = 500) -> list[bytes]:
        """The ids of words of letters, encoded as texts of many words and parted where a word ends."""
        found = []
        for i in range(0, len(words), together):
            part = words[i : i + together]
            ids = np.frombuffer(self.whole([b" ".join(part)])[0], "<u4")
            ends = [0, *((np.flatnonzero(self.word_ends[ids]) + 1) * 4).tolist()]
            row = ids.tobytes()
            found += [row[a:b] for a, b in zip(ends, ends[1:])] if len(ends) == len(part) + 1 else self.whole(part)
        return found

    def plain(self, texts: list[bytes]) -> list[bytes]:
        return self.by_words(texts) if self.drops_space else self.whole(texts)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text, from shared chunks with checked joins."""
        split = []
        for t in texts:
            at = [*cuts(t), len(t)]
            split.append([t[i:j] for i, j in zip(at, at[1:])])
        if self.chunk_bytes > KEPT_CHUNK_BYTES:
            self.chunks.clear()
            self.joins.clear()
            self.chunk_bytes = 0
        new = list({c for chunks in split for c in chunks if c not in self.chunks})
        self.chunks.update(zip(new, self.plain(new)))
        self.chunk_bytes += sum(len(c) + len(self.chunks[c]) for c in new)
        self._check_joins(split)
        return [self._joined(chunks) for chunks in split]

    @staticmethod
    def _edge(left: bytes, right: bytes, words: int = 1) -> tuple[bytes, bytes]:
        """The last words of ``left`` and the first of ``right`` with the white space before them."""
        head = b" ".join(right.split(None, words)[:words])
        end = right.find(head.split(b" ")[-1]) + len(head.split(b" ")[-1]) if words == 1 and head else len(right)
        tail = left.rsplit(None, words)
        return (left[len(tail[0]) :] if len(tail) > words else left), right[:end]

    def _check_joins(self, split: list[list[bytes]]) -> None:
        """Note the joins whose words give the same ids together as apart."""
        edges = {self._edge(a, b) for chunks in split for a, b in zip(chunks, chunks[1:])} - self.joins
        edges = list(edges)
        together = self.whole([a + b for a, b in edges])
        a_ids, b_ids = self.plain([a for a, _ in edges]), self.plain([b for _, b in edges])
        self.joins.update(e for e, t, a, b in zip(edges, together, a_ids, b_ids) if t == a + b)

    def _joined(self, chunks: list[bytes]) -> bytes:
        """Chunk ids in a row; chunks whose join does not hold are encoded as one."""
        groups: list[list[bytes]] = []
        for c in chunks:
            if groups and self._edge(groups[-1][-1], c) not in self.joins:
                groups[-1].append(c)
            else:
                groups.append([c])
        return b"".join(self.chunks[g[0]] if len(g) == 1 else self.whole([b"".join(g)])[0] for g in groups)

    @property
    def tokens(self) -> list[str]:
        """The token text of every id."""
        if not hasattr(self, "_tokens"):
            n = self.tokenizer.get_vocab_size()
            self._tokens = [self.tokenizer.id_to_token(i) or "" for i in range(n)]
        return self._tokens

    def decode(self, ids: list[int]) -> str:
        if self.tokenizer.decoder is None:  # the library then puts spaces between tokens
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def encoder(path: str) -> ChunkEncoder:
    """An encoder for one task: workers live on, and what they have learned of words would stay in their memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids): every text's token ids as an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in small(batches):
            ids = enc.encode([(t or "").encode() for t in batch.column("text").to_pylist()])
            arrays = pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), arrays], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(tidy(run), "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of every text's ids and of the text that they decode to.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by a space) and
    decoded_sha256 (UTF-8).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        decimal = [str(i) for i in range(len(enc.tokens))]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in small(batches):
            counts, ids_sha, text_sha = [], [], []
            for found in enc.encode([(t or "").encode() for t in batch.column("text").to_pylist()]):
                ids = np.frombuffer(found, "<u4").tolist()
                counts.append(len(ids))
                ids_sha.append(sha(" ".join(map(decimal.__getitem__, ids))))
                text_sha.append(sha(enc.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        tidy(run), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
