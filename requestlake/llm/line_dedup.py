"""Removing runs of lines that an earlier document, or the same one, already has.

A run counts when it has ``min_lines`` lines or ``min_words`` words, so that a
paragraph on one long line is a run of its own.  Every shortest window that counts
is fingerprinted by its smallest line hash (winnowing), so two texts that share
a run always share a fingerprint.  Fingerprints that occur at one place only are dropped; the
positions of the others are joined to the earliest place with the same lines.
Matching windows that touch or overlap extend a match both ways to the whole
repeated run, and its later copies are deleted.

Null and empty texts stay as they are.  Rows that repeat a document's id and
text are the same document and get the same result.  Runs with fewer lines and
words, and lines that differ in anything but outer blanks, stay.  In scripts
without spaces between words, each character counts as a word.
Documents without an id come after all others.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from requestlake.llm.common import let, stored


NO_SPACES = r"\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"(?:[!-\x{{DFF}}]++|[^\s{NO_SPACES}])++|[{NO_SPACES}]"  # the first range holds most letters and is quick
BLANK = 2**63 - 1  # stands for the hash of a blank line, above all others


def _windows(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """(doc_id, key, line, n, print, content): the windows of ``n`` lines that count, with at least one line that is not blank.

    Windows that two shorter ones cover are left out.
    """

    def window(hashes: Column, i: Column, n: int) -> Column:
        return let(
            F.slice(hashes, i + 1, F.lit(n)),
            lambda w: F.struct(i.alias("line"), F.lit(n).alias("n"), F.array_min(w).alias("print"), F.xxhash64(w).alias("content")),
        )

    def of_length(hashes: Column, words: Column, n: int) -> Column:
        def counts(i: Column, n: int) -> Column:
            return sum(F.get(words, i + k) for k in range(n)) >= min_words

        def wanted(i: Column) -> Column:
            inside = i + n <= F.size(hashes)
            if n < min_lines:
                inside = inside & counts(i, n)
            return inside & ~(counts(i, n - 1) & counts(i + 1, n - 1)) if n > 1 else inside

        return F.transform(F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), wanted), lambda i: window(hashes, i, n))

    def of_text(hashes: Column, words: Column) -> Column:
        whole = F.transform(F.sequence(F.lit(0), F.size(hashes) - min_lines), lambda i: window(hashes, i, min_lines))
        short_lines = F.array_max(words) * (min_lines - 1) < min_words  # no window of fewer lines can count
        return F.when(short_lines & (F.size(hashes) >= min_lines), whole).when(
            ~short_lines, F.concat(*[of_length(hashes, words, n) for n in range(1, min_lines + 1)])
        )

    lines = F.split("text", "\n")
    hashes = F.transform(lines, lambda s: F.when(F.trim(s) != "", F.xxhash64(F.trim(s))).otherwise(BLANK))
    words = F.transform(lines, lambda s: F.regexp_count(s, F.lit(WORD)))
    windows = let(hashes, lambda h: let(words, lambda w: of_text(h, w)))
    rows = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("key"), F.explode(windows).alias("w"))
    return rows.select("doc_id", "key", "w.*").where(F.col("print") != BLANK)


def repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """(doc_id, key, lines): the line numbers that belong to later copies of a run."""
    windows = stored(_windows(docs.select("doc_id", "text"), min_lines, min_words), "line-windows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "line")
    # A count is all that moves here; rows that repeat a document are told apart below, by their places.
    prints = windows.groupBy("print").count().where("count > 1").select("print")
    shared = windows.join(prints, "print", "left_semi")
    first = shared.groupBy("print", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = first.where("first != last").drop("last")
    later = shared.join(first, ["print", "content"]).where(place != F.col("first"))
    covered = F.explode(F.sequence("line", F.col("line") + F.col("n") - 1))
    return later.select("doc_id", "key", covered.alias("line")).groupBy("doc_id", "key").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text`` and their number in ``lines_removed``.

    An existing column named ``lines_removed`` is replaced; others stay.
    """
    found = repeated_lines(docs, min_lines, min_words).select(
        F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), F.col("lines").alias("_lines")
    )
    docs = docs.drop("lines_removed")
    joined = docs.join(found, docs.doc_id.eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left")
    kept = let(
        F.split("text", "\n"),
        lambda s: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(s) - 1), F.col("_lines")), lambda i: F.get(s, i)
            ),
            "\n",
        ),
    )
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)
    removed = F.coalesce(F.size("_lines"), F.lit(0))
    removed = F.when(F.col("_lines").isNull(), 0).otherwise(removed).alias("lines_removed")
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns], removed)
