"""The corpus operators applied to the tables of one folder, with the settings used in production.

Each function takes (spark, data_dir) and returns one row per document, piece, vector or page.
Tokenizer files come from the folder that TOKENIZER_DIR names, which every worker must have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import (
    byte_bpe, cover_tree, line_blocks, notices, orc_tokens, packing, ranked_search, resampling, rules, sharding, simhash, whitening,
)
from barworks.session import new_run_dir

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 24 shards by its id, and show where it would go with 25."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.assign_shards(digests, ["doc_id"], [1.0] * SHARDS, new_run_dir(spark, "shards"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), new_run_dir(spark, "packing"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw documents by how much more likely their n-grams are in good text than in all text."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                               F.expr("quality = 1 and toxic = 0"), new_run_dir(spark, "resampling"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), "doc_id", "text", new_run_dir(spark, "simhash"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of one label whose cosine is at least 0.93."""
    return cover_tree.near_duplicates(_table(spark, data_dir, "embeddings"), new_run_dir(spark, "embeddings"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and judge it by rules learned from labels."""
    return rules.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                       F.expr("quality = 0"), new_run_dir(spark, "rules"))


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files and return what the files hold."""
    run_dir = new_run_dir(spark, "tokens")
    orc_tokens.write_tokens(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), f"{run_dir}/orc")
    return orc_tokens.token_spans(orc_tokens.read_tokens(spark, f"{run_dir}/orc"), run_dir)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return line_blocks.extract_articles(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), new_run_dir(spark, "whitening"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), new_run_dir(spark, "search"))


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document, misspelt ones included."""
    return notices.find_notices(_table(spark, data_dir, "documents"))
