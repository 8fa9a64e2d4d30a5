"""Operators on texts against brute-force versions of their rules."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from requestlake.llm import chunk_bpe, jaccard_join, line_dedup, packing, personal_data, quality, repeated_bytes, syncmers


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_encode_as_the_whole_text(texts, tokenizer_file, name):
    path = tokenizer_file.replace("word_bpe_49k.json", name)
    t, enc = Tokenizer.from_file(path), chunk_bpe.ChunkEncoder(path)
    odd = ["It's <|endoftext|>, <|ENDOFTEXT|> x.,  y. Ünï ́a", "\x1cq\x85r s", "İ ΟΔΥΣΣΕΥΣ a.b a. b"]
    rows = [x or "" for _, x in texts] + odd
    for text, ids in zip(rows, enc.encode([x.encode() for x in rows])):
        want = t.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert enc.decode(want) == t.decode(want, skip_special_tokens=False)


def test_round_trip_digests(docs, nothing, texts, tokenizer_file):
    t = Tokenizer.from_file(tokenizer_file)
    want = []
    for d, x in texts:
        ids = t.encode(x or "", add_special_tokens=False).ids
        want.append((d, len(ids), sha(" ".join(map(str, ids)).encode()), sha(t.decode(ids, skip_special_tokens=False).encode())))
    assert Counter(map(tuple, chunk_bpe.round_trip(docs, tokenizer_file).collect())) == Counter(want)
    assert chunk_bpe.round_trip(nothing, tokenizer_file).count() == 0


def test_packing_places_every_token_once(docs, nothing, texts, tokenizer_file):
    t, capacity = Tokenizer.from_file(tokenizer_file), 256
    rows = packing.pack(packing.token_pieces(docs, tokenizer_file, capacity), capacity).collect()
    want = Counter()
    for d, x in texts:
        ids = [*t.encode(x or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), capacity):
            part = np.array(ids[k : k + capacity], "<u4")
            want[d, k // capacity, k, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    at = Counter()
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= capacity and len(at) <= 1.03 * sum(at.values()) / capacity + 1
    assert packing.pack(packing.token_pieces(nothing, tokenizer_file)).count() == 0


def test_quality_separates_held_out_texts(spark, nothing):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9)))
    vocabulary = [word() for _ in range(400)]
    good = lambda: " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(30, 400)))
    bad = lambda: "%%% ".join(rng.choice(vocabulary) for _ in range(200)) if rng.random() < 0.5 else (word() + " ") * 200
    rows = [(i, good() if i % 3 else bad()) for i in range(900)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)]) > 0.97
    assert got[900] == got[901] and 0 <= got[900] <= 1 and len(got) == 902
    assert quality.quality_scores(nothing, labels).count() == 0
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_fingerprints_follow_the_texts(docs, nothing, texts):
    rows = syncmers.edited_fingerprints(docs).collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r.doc_id, r)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert len(rows) == len(texts)
    unique = [(d, t or "") for d, t in texts if d not in (1, None)]
    for (d, t), (_, after) in zip(unique, unique[1:]):
        half = len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        assert (by_text[d].n_chars, by_text[d].edited_sha256) == (len(t), sha(edited.encode()))
    prints = {t: by_text[d].fingerprint for d, t in unique}
    assert prints[""] == "" and by_text[4].fingerprint == by_text[1].fingerprint
    assert by_text[4].near_next > 0.7 > 0.2 > by_text[unique[-3][0]].near_next
    assert syncmers.edited_fingerprints(nothing).count() == 0


def _runs(texts, least):
    """Lines that belong to a later copy of ``least`` lines in a row, by definition."""
    first, out = {}, []
    order = sorted({(d is None, d or 0, t) for d, t in texts if t is not None}, key=lambda x: x[:2])
    for none, d, t in order:
        lines, gone = [s.strip(" ") for s in t.split("\n")], set()
        for i in range(len(lines) - least + 1):
            run = tuple(lines[i : i + least])
            if any(run) and first.setdefault(run, (d, i)) != (d, i):
                gone |= set(range(i, i + least))
        out.append((None if none else d, "\n".join(s for i, s in enumerate(t.split("\n")) if i not in gone)))
    return out


def test_later_runs_of_lines_go(docs, nothing, texts):
    got = line_dedup.drop_repeated_lines(docs, 3)
    assert got.columns == [*docs.columns, "lines_removed"]
    assert {(r.doc_id, r.text) for r in got.collect() if r.text is not None} == set(_runs(texts, 3))
    assert got.count() == len(texts) and line_dedup.drop_repeated_lines(nothing).count() == 0


def test_long_repeated_lines_go_alone(spark):
    long, half = " ".join(f"word{i}" for i in range(50)), " ".join(f"part{i}" for i in range(25))
    other, signs = half.replace("part", "piece"), "".join(chr(0x4E00 + i) for i in range(50))
    rows = [
        (1, f"{long}\n{half}\n{other}\n{signs}"), (2, long), (3, f"own\n\n{long}\nwords"), (4, f"{half}\n{other}"),
        (5, half), (6, f"{half}\nbetween\n{other}"), (7, signs), (8, long[:-7]), (9, f"new {long}\nnew {long}"),
    ]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2] == ("", 1) and got[3] == ("own\n\nwords", 1) and got[4] == ("", 2) and got[7] == ("", 1)
    assert got[9] == (f"new {long}", 1) and all(got[i] == (dict(rows)[i], 0) for i in (1, 5, 6, 8))


@pytest.mark.parametrize("piece", [2000, 4])
def test_near_duplicates_match_all_pairs(docs, nothing, texts, piece):
    sets = []
    for _, t in texts:
        w = [x for x in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = lambda i: min((texts[j][0] for j in range(len(texts)) if root[j] == root[i] and texts[j][0] is not None), default=None)
    want = Counter((d, len(s), least(i)) for i, ((d, _), s) in enumerate(zip(texts, sets)))
    assert Counter(map(tuple, jaccard_join.near_duplicates(docs, 4, 85, piece).collect())) == want
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_regions_that_need_many_pivots_keep_their_pairs(spark):
    # Pairs of sets at the leaves of a binary tree: a pivot parts half of a region from the rest, whichever it is.
    depth, rows = 9, []
    for leaf in range(2**depth):
        s = [(h << 32) + ((leaf >> (depth - h)) << 8) + j for h in range(1, depth + 1) for j in range(11)]
        rows += [(0, 2 * leaf, s, 0), (0, 2 * leaf + 1, [*s, -1 - leaf], 0)]
    nodes = spark.createDataFrame(rows, "region long, node long, s array<long>, parent long")
    pieces = {}
    for r in jaccard_join._pieces(nodes, 98, 2).select("piece", "node").distinct().collect():
        pieces.setdefault(r.piece, set()).add(r.node)
    met = {a // 2 for p in pieces.values() for a in p if a ^ 1 in p}
    assert len(met) == 2**depth


def test_repeated_bytes_go(docs, nothing, texts):
    width, count = 100, Counter()
    data = [(d, (t or "").encode()) for d, t in texts]
    for _, t in data:
        count.update(t[i : i + width] for i in range(len(t) - width + 1))
    want = Counter()
    for d, t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if count[t[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        want[d, len(t), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(t, gone) if not g)] += 1
    got = repeated_bytes.drop_repeated_bytes(docs, width).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in got) == want
    assert repeated_bytes.drop_repeated_bytes(nothing).count() == 0


def test_personal_data_is_found_and_masked(spark, nothing):
    # All identifiers here are made up for the test.
    rows = [
        (1, "write to a.b@mail.example.com, or 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8"),
        (2, "card 4111 1111 1111 1111 and 4111 1111 1111 1112, call +1 (743) 555-3824 now"),
        (3, None), (4, ""), (5, "a@b c@d.e_f@g.h + 12"), (None, "é@x.y 𝒳 z@x.y"),
    ]
    rows += [(10 + i, f"badge: 9{i}.0.0.1 stands here") for i in range(8)] + [(30, "badge: ZX-4471 stands here"), (31, "the ZX-4471 and XY-1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.s for r in personal_data.personal_spans(docs).select("doc_id", personal_data.as_text(personal_data.F.col("spans")).alias("s")).collect()}
    assert got[1] == "email:9:29,ip:34:44,ip:64:71,ip:72:79"
    assert got[2] == "card:5:24,phone:55:72" and got[3] == got[4] == ""
    assert got[5] == "email:4:9,email:9:15" and got[None] == "email:8:13"
    assert got[30] == "ip:7:14" and got[31] == "ip:4:11"
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[2] == "card [CARD] and 4111 1111 1111 1112, call [PHONE] now" and masked[3] is None
    assert personal_data.personal_spans(nothing).count() == 0


def test_patterns_joined_to_identifiers_are_learned(spark):
    # All identifiers here are made up for the test.
    joined = ["ip={}", '<a id="{}">', "host:{}", '{{"addr":"{}"}}']
    rows = [(10 * k + i, f"see {form.format(f'9{i}.{k}.0.1')} here") for k, form in enumerate(joined) for i in range(8)]
    rows += [(100 + k, f"see {form.format(f'ZX-44{k}')} here") for k, form in enumerate(joined)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert [masked[100 + k] for k in range(len(joined))] == [f"see {form.format('[IP]')} here" for form in joined]


def test_long_chains_of_patterns_are_followed(spark):
    # Each word is followed by the identifiers of the word before it and by five new ones, all made up.
    name = lambda k, i: f"7{i}.0.0.1" if k == 0 else f"ZX-{k}{i}"
    rows = [(100 * k + 10 * j + i, f"{'abcdefg'[k]}word {name(k + j, i)} stands") for k in range(7) for j in range(2) for i in range(5)]
    masked = personal_data.mask(spark.createDataFrame(rows, "doc_id long, text string"))
    assert masked.where("text not like '%[IP]%'").count() == 0


def plain_spans(text: str) -> str:
    """The fixed forms, found by plain expressions one after the other."""
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(d: str) -> bool:
        twice = [int(c) * 2 for c in d[-2::-2]]
        return 12 <= len(d) <= 19 and (sum(map(int, d[-1::-2])) + sum(x - 9 * (x > 9) for x in twice)) % 10 == 0

    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (form, keep) in enumerate(forms) for m in re.finditer(form, text) if keep(m[0])]
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_fixed_forms_equal_plain_expressions(spark):
    # Addresses and numbers are made up for the test; some cross the borders of blocks and of parts of a text.
    rng = random.Random(8)
    bits = ["a.b@c.de", "@", "x@y", "10.0.0.1", "300.1.1.1.2", "4111 1111 1111 1111", "+44 (20) 7946-0000", "+1", "7", "é𝄞", " ", "\n", "-", ".", "word"]
    rows = ["".join(rng.choices(bits, k=rng.choice([3, 20, 2500]))) for _ in range(60)] + ["", "9" * 3000]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = personal_data.personal_spans(frame).select("doc_id", personal_data.as_text(personal_data.F.col("base")))
    assert dict(map(tuple, got.collect())) == {i: plain_spans(t) for i, t in enumerate(rows)}


def test_masking_a_text_of_very_many_numbers(spark):
    # 60,000 made-up addresses in one line.
    n = 60_000
    frame = spark.createDataFrame([(1, "at 10.0.0.1 é " * n)], "doc_id long, text string")
    assert personal_data.mask(frame).first().text == "at [IP] é " * n


def test_repeated_lines_are_found_by_counts_alone(spark):
    # Invented texts: both share three lines.
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc")], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert re.search(r"HashAggregate\(keys=\[print#\d+L\], functions=\[(partial_)?count", found._jdf.queryExecution().executedPlan().toString())
    assert [(r.doc_id, sorted(r.lines)) for r in found.collect()] == [(2, [1, 2, 3])]
