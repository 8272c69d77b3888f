"""Choose documents by importance resampling towards labelled good text.

Two generative models give the probability of a text's hashed n-grams: one from documents labelled
good, one from all documents. The ratio of the two is a document's importance weight. Adding Gumbel
noise to the log weights and taking the k largest draws k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.numbering import running_total, sorted_places
from barworks.llm.pieces import PieceTable, Runs, runs
from barworks.session import write_table

GRAM = 5                 # characters in an n-gram within a word
BUCKET_BITS = 20         # n-grams are hashed to 2 ** BUCKET_BITS buckets
PSEUDO_COUNT = 0.5       # added to each bucket of both models
TARGET_SAMPLE = 20_000   # most labelled good documents that the target model is fitted on
FLUSH = 1 << 20

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SPACE = re.compile(r"\s")


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text.as_py() or "" for text in batch["text"]]


def _words(part: str, first: bool) -> list[str]:
    return part.split()


def word_buckets(word: str) -> list[int]:
    """Buckets of a word's tokens and of the character n-grams in them, in lower case."""
    buckets = []
    for token in _TOKEN.findall(word.lower()):
        marked = f"^{token}$"
        grams = [marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1)] if len(marked) > GRAM else []
        buckets += [crc32(gram.encode()) >> (32 - BUCKET_BITS) for gram in (marked, *grams)]
    return buckets


def log_ratio(counts: DataFrame) -> np.ndarray:
    """Log of target over raw probability per bucket, from a table (bucket, everywhere, target).

    The table has one row per bucket at most, whatever the corpus holds.
    """
    table = counts.toArrow()
    raw, target = np.zeros((2, 1 << BUCKET_BITS))
    bucket = table["bucket"].to_numpy()
    raw[bucket], target[bucket] = table["everywhere"].to_numpy(), table["target"].to_numpy()
    if not target.any():
        return np.zeros(1 << BUCKET_BITS)
    scaled = raw * (target.sum() / raw.sum())
    return np.log((target + PSEUDO_COUNT) / (scaled + PSEUDO_COUNT))


def bucket_counts(texts: DataFrame) -> DataFrame:
    """N-grams per bucket in all rows and in the target rows of (text, is_target)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(lambda words: runs([word_buckets(w) for w in words]))
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        waiting: list[list[np.ndarray]] = [[], []]

        def flush() -> None:
            for kind in (0, 1):
                if waiting[kind]:
                    totals[kind] += np.bincount(np.concatenate(waiting[kind]), minlength=1 << BUCKET_BITS)
                    waiting[kind].clear()

        held = 0
        for batch in batches:
            is_target = batch["is_target"].to_pylist()
            for row, found in table.of_texts(_texts(batch), _words, _SPACE):
                waiting[bool(is_target[row])].append(found)
                held += len(found)
                if held > FLUSH:
                    flush()
                    held = 0
        flush()
        used = np.flatnonzero(totals.sum(0))
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "everywhere": totals.sum(0)[used],
                               "target": totals[1][used]})

    parts = texts.select("text", "is_target").mapInArrow(run, "bucket int, everywhere long, target long")
    return parts.groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("target").alias("target"))


def log_weights(df: DataFrame, id_col: str, text_col: str, ratio: np.ndarray, also: tuple[str, ...] = ()) -> DataFrame:
    """(id, ``also``, log_weight): the sum of the log ratios of a text's n-grams; 0 for a text without any."""
    ratio = ratio.astype(np.float32)

    def word_weights(words: list[str]) -> Runs:
        buckets, sizes = runs([word_buckets(w) for w in words])
        sums = np.concatenate([[0], np.cumsum(ratio[buckets], dtype=float)])[np.cumsum(sizes)]
        return np.diff(sums, prepend=0), np.ones(len(words), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(word_weights, dtype=np.float64)
        for batch in batches:
            weights = np.zeros(len(batch))
            for row, found in table.of_texts(_texts(batch), _words, _SPACE):
                weights[row] += found.sum()
            yield pa.record_batch({"id": batch["id"], **{name: batch[name] for name in also}, "log_weight": weights})

    columns = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *also)
    return columns.mapInArrow(run, columns.drop("text").withColumn("log_weight", F.lit(0.0)).schema)


def resample(df: DataFrame, labels: DataFrame, is_good: Column, run_dir: str, id_col: str = "doc_id",
             text_col: str = "text", share: float | None = None, seed: int = 7, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``df``: its id, its columns ``also``, ``log_weight``, and whether the draw ``kept`` it.

    ``labels`` holds the ids of judged documents; ``is_good`` is a condition on its columns, and a
    null counts as not good. The raw model counts every document, the target model up to
    TARGET_SAMPLE good ones. The draw takes ``share`` of all rows; by default that is the share of
    good rows among the labelled rows of ``df``, so a corpus loses about as many rows as it has bad
    ones. Without labels all weights are 0 and all rows are kept. Null and empty texts weigh 0;
    repeated rows are weighed and drawn one by one; ties fall by the table's order.
    """
    judged = labels.select(F.col(id_col).alias("id"), F.coalesce(is_good, F.lit(False)).alias("good"))
    present = write_table(df.select(F.col(id_col).alias("id")).join(judged, "id"), f"{run_dir}/judged")
    if share is None:
        share = present.agg(F.avg(F.col("good").cast("double"))).first()[0]
        share = 1.0 if share is None else share
    target = (present.where("good").select("id").distinct()
              .orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(TARGET_SAMPLE).withColumn("is_target", F.lit(True)))
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ratio = log_ratio(bucket_counts(texts.join(F.broadcast(target), "id", "left")))

    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + F.lit(0.5)) / 2.0**53
    # Sorting reads its input twice, to find the ranges first: written weights are summed once.
    weighed = write_table(log_weights(df, id_col, text_col, ratio, also), f"{run_dir}/weights")
    drawn = weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = running_total(sorted_places(drawn, [F.desc("key")], f"{run_dir}/drawn"), "rank")
    keep = round(share * ranked.count())
    return ranked.select(F.col("id").alias(id_col), *also, "log_weight", (F.col("rank") < keep).alias("kept"))
