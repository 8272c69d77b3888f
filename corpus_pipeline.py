"""From raw documents to packed training sequences.

Documents pass quality rules, then a resampling towards good text, then near-duplicate removal; what
is left is packed into sequences. Each stage works on all that the one before it kept, and its result
is written as a table, so a lost executor costs no more than the stage it ran.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/corpus")   # holds documents.parquet, labels.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import packing, resampling, rules, simhash
from barworks.llm.selection import TEXT_HASH, drop_rejected, with_text_hash
from barworks.session import new_run_dir, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = rules.judge(with_text_hash(docs), labels, F.expr("quality = 0"), new_run_dir(spark, "rules"), also=(TEXT_HASH,))
    return drop_rejected(docs, judged)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a draw in proportion to their likeness to good text leaves out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    drawn = resampling.resample(with_text_hash(docs), labels, F.expr("quality = 1 and toxic = 0"),
                                new_run_dir(spark, "resampling"), also=(TEXT_HASH,))
    return drop_rejected(docs, drawn)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in few bits."""
    return simhash.keep_first(docs, "doc_id", "text", new_run_dir(spark, "simhash"), shingle_words=4, radius=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, ranks, new_run_dir(spark, "packing"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicate removal", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is the last stage's table."""
    run_dir = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{run_dir}/{number}")
    return docs
