"""Prepares a document table for training a language model, stage by stage.

Every stage takes what the one before it kept, and its result is written as a
table that the next one reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from canvass.llm.byte_bpe import encode_and_decode, token_digests
from canvass.llm.decontamination import drop_contaminated
from canvass.llm.jaccard_join import keep_one_of_each
from canvass.llm.language_id import fit_languages, keep_known_languages
from canvass.llm.secret_scan import redact_secrets
from canvass.llm.tables import tokenizer_path
from canvass.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are in no language of the table, are null or have no letter.
    ``lang`` becomes the predicted language where it was null."""
    return keep_known_languages(docs, fit_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its word shingles."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts; all documents stay."""
    return redact_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers,
    with their number and digests."""
    encoded = encode_and_decode(docs, tokenizer_path("byte_bpe_50k.tiktoken"))
    return token_digests(encoded, F.col("ids"))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents. Tables between the stages go to a new
    folder in the session's checkpoint folder."""
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
