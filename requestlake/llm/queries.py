"""Jobs of ``(spark, data_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from requestlake.llm import chunk_bpe, jaccard_join, lexical, line_dedup, packing, personal_data, quality, repeated_bytes, syncmers, top_k, warc
from requestlake.llm.common import TOKENIZER_FILE, read
from requestlake.workspace import run_dir


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = quality.quality_scores(docs.select("doc_id", "text"), labels.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document and of a version with its last half replaced."""
    return syncmers.edited_fingerprints(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, placed in sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(read(spark, data_dir, "documents"), tokenizer_path()))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return chunk_bpe.round_trip(read(spark, data_dir, "documents"), tokenizer_path())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors of every fiftieth one, by integer inner product."""
    return top_k.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts per kind and all spans."""
    found = personal_data.personal_spans(read(spark, data_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.as_text(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles are 85 % alike."""
    return jaccard_join.near_duplicates(read(spark, data_dir, "documents"), width=4, percent=85)


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again."""
    cut = repeated_bytes.drop_repeated_bytes(read(spark, data_dir, "documents"), width=400)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from the archives that all pages were written to."""
    index = warc.write_archive(read(spark, data_dir, "pages"), run_dir(spark, "archive"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
