"""The manifest, the lexical search and the archives against plain versions of their rules."""

import hashlib
import math
import random
import re
from collections import Counter

import pyspark.sql.functions as F
import pytest
import zstandard

from requestlake.llm import lexical, merkle, warc

H = lambda s: hashlib.sha256(s.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root over some leaves, and for each leaf the digests beside its path, joined."""
    beside, owners, level = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        above, above_owners = [], []
        for s in range(0, len(level), 8):
            run = level[s : s + 8]
            for i, mine in enumerate(owners[s : s + 8]):
                for leaf in mine:
                    beside[leaf] += "".join(run[:i] + run[i + 1 :])
            above.append(H("".join(run)))
            above_owners.append(sum(owners[s : s + 8], []))
        level, owners = above, above_owners
    return level[0], beside


def field(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


# One leaf partition, several, and groups that end at every kind of edge.
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 9, "é": 70, "b": 1}, {"a": 4097 + 700, None: 8, "c": 65}])
def test_manifest_equals_plain_trees(spark, sizes):
    rng = random.Random(3)
    rows = [(i, g, rng.choice([None, "", "Text", f"T {i}"])) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, grp string, text string")
    df = df.withColumn("copy", F.struct("id", F.lower("text").alias("text")))
    got = {r["id"]: r for r in merkle.verified_rows(df, "id", "grp", ["id", "text"], "copy").collect()}
    assert len(got) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((i, H(field(i) + field(t)), t) for i, h, t in rows if h == g) for g in groups}
    trees = {g: plain_tree([leaf for _, leaf, _ in members[g]]) for g in groups}
    root, beside = plain_tree([trees[g][0] for g in groups])
    for g, upper in zip(groups, beside):
        for (i, leaf, text), own in zip(members[g], trees[g][1]):
            r = got[i]
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf, trees[g][0], root)
            assert r["proof_sha256"] == H(own + upper)
            assert r["verified"] == (text is None or text == text.lower()) == (r["folded_root"] == root)


def test_manifest_of_odd_rows(spark, nothing, docs):
    assert merkle.verified_rows(nothing, "doc_id", "lang", ["doc_id", "text"]).count() == 0
    rows = merkle.verified_rows(docs, "doc_id", "lang", ["doc_id", "text"]).collect()
    assert len(rows) == docs.count() and all(r["verified"] for r in rows)


def test_partitions_ask_for_each_missing_node_once():
    nodes = merkle.missing_nodes(block=9, width=4096 * 20, tree=2, trees=3)
    assert len(nodes) == len(set(nodes)) == 7 + 2 + 2
    assert merkle.missing_nodes(0, 4096, 0, 1) == []


def plain_ranking(docs, items, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(d, Counter(words(t))) for d, t in docs]
    n, total = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scores = []
        for d, b in bags:
            m = 75 + (25 * sum(b.values()) * n) // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * ((10**9 * b[w]) // (1000 * b[w] + 12 * m)) for w in words(text) if b[w])
            if d is not None and s > 0:
                scores.append((-s, d))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_search_equals_all_scores(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(lexical, "ITEM_GROUP", 12)
    rng = random.Random(9)
    items = [(i, " ".join(rng.choice([t for _, t in texts if t]).split()[: rng.choice([1, 5, 40])])) for i in range(40)]
    items += [(50, ""), (51, "absent"), (52, "ÉÉ é É alders alders Alders, alder"), (53, "é" * 500)]
    odd = items + [(54, None), (None, "alder")]
    asked = spark.createDataFrame(odd, "item_id long, text string")
    for k in (3, 20):
        got = lexical.ranked_documents(docs, asked, k)
        assert sorted(map(tuple, got.collect())) == plain_ranking(texts, items, k)
    monkeypatch.setattr(lexical, "WAVE_BYTES", 3000)
    assert sorted(map(tuple, lexical.ranked_documents(docs, asked, 3).collect())) == plain_ranking(texts, items, 3)


def test_search_without_rows(spark, docs, nothing):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "alder")], "item_id long, text string")
    assert lexical.ranked_documents(docs, none).count() == 0
    assert lexical.ranked_documents(nothing, some).count() == 0


@pytest.fixture
def pages(spark):
    long, other = "<p>" + "page " * 400, "<p>ü" + "other " * 300
    rows = [(i, f"http://a.example/{i}", long) for i in range(40)] + [(i, None, other) for i in (50, 51, 51)]
    rows += [(60, "http://a.example/x y\nz", "short"), (61, "u", "short"), (62, "u", None), (63, "u", ""), (None, "u", long), (None, None, "no id" * 300)]
    rows += [(70, "u", "\r\n\r\nWARC/1.1\r\n" * 9000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_archives_give_back_every_page(spark, pages, tmp_path):
    index = warc.write_archive(pages, f"file://{tmp_path}/archive", frame_bytes=5000)
    got = warc.read_records(index).collect()
    want = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect() if r["page_id"] is not None}
    assert len(got) == pages.count()
    for r in got:
        if r["page_id"] is None:
            continue
        payload = want[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        kept = max((p for p, t in want.items() if t == payload), default=None) if len(payload) >= 1000 else r["page_id"]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if kept == r["page_id"] else ("revisit", kept))
        assert r["payload"] == (payload if kept == r["page_id"] else None)
    assert sorted(r["record_type"] for r in got if r["page_id"] is None) == ["response", "revisit"]


def test_single_records_and_plain_decompression(spark, pages, tmp_path):
    index = warc.write_archive(pages, str(tmp_path / "archive"), frame_bytes=5000)
    assert index.select("file", "frame").distinct().count() > 3
    some = warc.read_records(index.where("page_id in (60, 70)")).collect()
    assert {r["page_id"]: r["url"] for r in some} == {60: "http://a.example/x%20y%0Az", 70: "u"}
    records = 0
    for file in (tmp_path / "archive").iterdir():
        with file.open("rb") as f:  # as any tool reads it, from start to end
            text = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        records += len(re.findall(rb"WARC/1.1\r\nWARC-Type", text))
    assert records == pages.count()


def test_archive_of_nothing(spark, pages, tmp_path):
    assert warc.read_records(warc.write_archive(pages.limit(0), str(tmp_path / "none"))).count() == 0
