"""Corpus pipeline: from raw documents to deduplicated, clean, encoded ones.

Each stage takes the documents that the one before kept, as a table, and all
but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, line_templates, pieces, quality, simhash
from cohortlab.llm.common import split_words, written
from cohortlab.llm.queries import PIECE_BPE, tokenizer_file


#: Fewest words of a document that lost repeated lines; the quality rules ask for as many.
LEAST_WORDS = 20


def clean_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that fail or lose too much."""
    return _with_text(quality.apply_quality_rules(docs).where("kept"), docs.columns, "clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents, and documents of which only a fragment is left."""
    cleaned = line_templates.drop_recurring_lines(docs)
    whole = (F.col("n_dropped") == 0) | (F.size(split_words(F.col("text"))) >= LEAST_WORDS)
    return _with_text(cleaned.where(whole), docs.columns, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return decontamination.drop_contaminated(docs, benchmark).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document."""
    return pieces.encode(docs, tokenizer_file(PIECE_BPE))


STAGES = [
    ("quality rules", clean_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def _with_text(docs: DataFrame, columns: list[str], text_column: str) -> DataFrame:
    """The given columns, with the cleaned text and its length in place of the old ones."""
    text = F.col(text_column)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in columns])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes its result before the next reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
