"""Finding personal data: fixed forms first, then identifiers in the contexts that those stand in.

Emails, IPv4 addresses, card numbers and phone numbers are found by their form.
They are the seeds.  The word before a seed, with the marks joined to it as in
``ip=`` or ``id="``, is a lexical pattern; a pattern is
trusted when, of all its occurrences in the corpus, at least ``confidence`` are
followed by known identifiers, of which at least ``support`` differ.  Trusted
patterns make the number-like tokens that follow them known identifiers too,
wherever those stand, and these support further patterns in the next round, until
a round finds no new identifier.
Common words are followed by ordinary words nearly always, so they are never
trusted.

Positions count code points, with the end exclusive.  Null texts count as
empty and have no spans.  Rows that repeat an id and a text get the same spans.
"""

from __future__ import annotations

from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from requestlake.llm.common import cut, in_parts, let, running, stored

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind:int,end:int>>"

# A match may begin where a run of its first characters begins, or where the match before it ended:
# no other place can be the leftmost one, and long runs are then read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TOKEN = r"(?:(?<![^\s\"'<>(),;=])|\G)[^\s\"'<>(),;=]*[0-9@][^\s\"'<>(),;=]*+"

# Words with the marks joined to their end.  Patterns and their totals are both cut this way.
MARKS = r"\"'<>(),;=:\[\]{}|/&?#"
WORD = rf"[^\s{MARKS}]++[{MARKS}]*+"
LABEL = r"^[\p{L}_-]++:(?=[^:/][^:]*$)"  # joined to a token, as in badge:X1; not the start of an address


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    """Whether each part of an address is at most 255."""
    return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _luhn(match: Column) -> Column:
    """Whether 12 to 19 digits have a right check digit."""

    def add(total: Column, i: Column, d: Column) -> Column:
        x = F.substring(d, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(x > 9, x - 9).otherwise(x)

    def check(d: Column) -> Column:
        total = F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda t, i: add(t, i, d))
        return F.when(F.length(d).between(12, 19), total % 10 == 0).otherwise(False)

    return let(_digits(match), check)


def located(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column]) -> Column:
    """Spans of the non-overlapping matches that ``keep`` accepts, from the lengths of matches and of gaps."""

    def spans(matches: Column, ends: Column) -> Column:
        def span(m: Column, i: Column) -> Column:
            end = F.get(ends, i + 1)
            return F.when(keep(m), F.struct((end - F.length(m)).alias("start"), F.lit(kind).alias("kind"), end.alias("end")))

        return F.filter(F.transform(matches, span), lambda s: s.isNotNull())

    def found(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        return let(running(lengths, lambda a, b: a + b), lambda ends: spans(matches, ends))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(matches, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda g: found(m, g))))


def base_spans(text: Column) -> Column:
    """Spans of the fixed forms, by start and then by kind."""
    n = lambda match: F.length(_digits(match))
    found = [
        F.when(F.contains(text, F.lit("@")), located(text, EMAIL, 0, lambda m: F.lit(True))),
        located(text, IP, 1, _small_parts),
        located(text, CARD, 2, _luhn),
        F.when(F.contains(text, F.lit("+")), located(text, PHONE, 3, lambda m: n(m).between(9, 15))),
    ]
    none = F.array().cast(SPANS)
    return F.when(text.rlike("[0-9@]"), F.sort_array(F.concat(*[F.coalesce(f, none) for f in found]))).otherwise(none)


def _free(tokens: Column, spans: Column) -> Column:
    """The tokens (their kind follows the last of ``KINDS``) that overlap no span; they do not overlap each other."""
    is_token = lambda x: x["kind"] == len(KINDS)

    def apart(both: Column, covered: Column) -> Column:
        def keep(x: Column, i: Column) -> Column:
            after = F.get(both, i + 1)
            cut = F.coalesce(~is_token(after) & (after["start"] < x["end"]), F.lit(False))
            return is_token(x) & (F.get(covered, i) <= x["start"]) & ~cut

        return F.filter(both, keep)

    ends = lambda both: F.transform(both, lambda x: F.when(is_token(x), 0).otherwise(x["end"]))
    return let(F.sort_array(F.concat(spans, tokens)), lambda both: let(running(ends(both), F.greatest), lambda c: apart(both, c)))


def _mentions(parts: Column, tokens: Column, spans: Column) -> Column:
    """array<struct<start, end, token, before, kind>>: seeds and number-like tokens with the word before them."""
    before = lambda at: F.lower(F.regexp_extract(cut(parts, F.greatest(at - 64, F.lit(0)), F.least(at, F.lit(64))), rf"({WORD})[\s{MARKS}]*$", 1))
    part = lambda s: cut(parts, s["start"], s["end"] - s["start"])
    mention = lambda s, kind: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), part(s).alias("token"), before(s["start"]).alias("before"), kind.alias("kind")
    )
    label = lambda t: F.length(F.regexp_extract(part(t), LABEL, 0))
    free = F.transform(_free(tokens, spans), lambda t: F.struct((t["start"] + label(t)).alias("start"), t["end"].alias("end")))
    return F.concat(
        F.transform(spans, lambda s: mention(s, s["kind"])), F.transform(free, lambda t: mention(t, F.lit(None).cast("int")))
    )


def learned_spans(mentions: DataFrame, words: DataFrame, confidence: float, support: int) -> DataFrame:
    """(doc_id, key, learned): spans that trusted patterns add.

    ``mentions`` has one row per seed or number-like token; ``words`` counts every word of the corpus.
    """
    contexts = mentions.where("before != ''").groupBy("before", "token").agg(F.max("kind").alias("kind"), F.count("*").alias("n"))
    contexts = stored(contexts, "contexts")
    totals = stored(words.join(contexts.select("before").distinct(), "before", "left_semi"), "totals")
    known = stored(contexts.where("kind is not null").groupBy("token").agg(F.max("kind").alias("known")), "known")
    n = known.count()
    while True:
        seen = contexts.join(known, "token")
        scores = seen.groupBy("before").agg(
            F.sum("n").alias("hits"), F.count("*").alias("distinct"), F.mode("known", True).alias("as_kind")
        )
        # Totals meet one row per word, never the many tokens that follow a common word.
        scores = scores.where(F.col("distinct") >= support).join(totals, "before")
        trusted = stored(scores.where(F.col("hits") >= confidence * F.col("total")).select("before", "as_kind"), "trusted")
        found = contexts.where("kind is null").join(trusted, "before")
        found = found.groupBy("token").agg(F.min("as_kind").alias("known"))
        known = stored(known.unionByName(found).groupBy("token").agg(F.min("known").alias("known")), "known")
        before, n = n, known.count()
        if n == before:
            break
    new = mentions.where("kind is null").join(known, "token")
    span = F.struct("start", F.col("known").alias("kind"), "end")
    return new.groupBy("doc_id", "key").agg(F.collect_list(span).alias("learned"))


def personal_spans(docs: DataFrame, confidence: float = 0.5, support: int = 5) -> DataFrame:
    """(doc_id, key, base, spans): spans of every document; ``key`` is a hash of its text."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = F.coalesce(located(F.col("text"), TOKEN, len(KINDS), lambda m: F.lit(True)), F.array().cast(SPANS))
    spans = texts.withColumn("base", base_spans(F.col("text"))).select(
        "doc_id", F.xxhash64("text").alias("key"), "base",
        F.when(F.col("text").rlike("[0-9@]"), let(in_parts(F.col("text")), lambda p: _mentions(p, tokens, F.col("base")))).alias("mentions"),
    )
    spans = stored(spans, "spans")
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("before")).groupBy("before").agg(F.count("*").alias("total"))
    mentions = spans.where("mentions is not null").dropDuplicates(["doc_id", "key"]).select("doc_id", "key", F.explode("mentions").alias("m"))
    learned = learned_spans(mentions.select("doc_id", "key", "m.*"), words, confidence, support)
    learned = learned.select(F.col("doc_id").alias("d"), F.col("key").alias("k"), "learned")
    both = F.sort_array(F.concat("base", F.coalesce("learned", F.array().cast(SPANS))))
    joined = spans.join(learned, spans.doc_id.eqNullSafe(F.col("d")) & (F.col("key") == F.col("k")), "left")
    return joined.select("doc_id", "key", "base", both.alias("spans"))


def as_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``."""
    found = personal_spans(docs, **options).where(F.size("spans") > 0).dropDuplicates(["doc_id", "key"])
    found = found.select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    joined = docs.join(found, docs.doc_id.eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left")
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col("text")

    def replaced(parts: Column, done: Column) -> Column:
        """``done`` tells up to where the spans before each one reach; one that begins earlier is covered already."""
        def put(s: Column, i: Column) -> Column:
            at = F.get(done, i)
            return F.when(s["start"] >= at, F.concat(cut(parts, at, s["start"] - at), F.get(names, s["kind"]))).otherwise("")

        rest = F.substring(text, F.element_at(done, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform("_spans", put), ""), rest)

    ends = running(F.transform("_spans", lambda s: s["end"]), F.greatest)
    masked = F.when(F.col("_spans").isNull(), text).otherwise(let(in_parts(text), lambda p: let(ends, lambda e: replaced(p, e))))
    return joined.select(*[masked.alias("text") if c == "text" else docs[c] for c in docs.columns])
