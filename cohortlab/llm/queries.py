"""The text operators applied to the tables of a folder, with production parameters.

Each job takes a session and a folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    chat,
    credentials,
    decontamination,
    line_templates,
    periodic_runs,
    personal_data,
    pieces,
    quality,
    sharding,
    simhash,
    token_counts,
    warc,
)
from .common import new_folder, whole_text

SHARDS = 8
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shard folders; return each row's place, size and checksum."""
    shards = sharding.write_shards(read_table(spark, folder, "documents"), new_folder(spark, "shards"), SHARDS)
    text = whole_text()
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds, and all spans."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, credentials.STRONG),
        F.sha2(_listed(strong).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_file(PIECE_BPE)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(documents, model), model)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == whole_text()).alias("round_trip"),
        "token_ids",
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1,024 tokens."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file(BYTE_BPE))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    found = decontamination.find_contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("key.id").alias("doc_id"), "item_id", "item_shingles", "shared_shingles", "containment")


def drop_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read each record back."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, date="2026-01-01T00:00:00Z")
    number = lambda c: F.regexp_extract(c, "^<urn:record:(.*)>$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        F.when(stored, F.length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def digest_formatted(conversations: DataFrame) -> DataFrame:
    """Format conversations with the default template, parse the output and digest what it says."""
    return chat.digest_conversations(chat.read_conversations(chat.format_conversations(conversations)))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def digest_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of repeated words in every document; return the longest and digests of all."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    # The longest run; of equal ones that with the smallest start, then period.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", F.array_min(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
        digest(F.array_join(listed, "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of what is written in full, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.fit_detector(documents)).drop("text", "redacted")
    strict = F.filter("personal", lambda s: s["kind"].isin(*personal_data.KINDS))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("personal")).alias("spans"),
    )
