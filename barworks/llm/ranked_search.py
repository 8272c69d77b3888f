"""Ranked search for the documents that share the most telling words with each question.

A word counts more the fewer documents hold it, and more the more often it occurs in a document,
up to a limit that longer documents reach later. That limit depends on a document's length only through
a whole-number normaliser, so documents of equal normaliser form a stratum. Within a stratum the
places of a word are grouped by how often it occurs, and each such count gets its impact computed once.
The highest counts bound what a question can score in a stratum: every question visits strata by
falling bound and stops at the first that cannot reach its best documents so far.

Only words that some question asks for are indexed, with counts over all documents, so the texts
themselves are read once per block of questions and never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.array_sums import sum_arrays
from barworks.llm.numbering import PLACE, with_place
from barworks.llm.pieces import gather, runs
from barworks.llm.words import spaced, utf8
from barworks.session import write_table

BLOCK_TERMS = 1 << 19     # (question, term) pairs answered together; a longer question is a block of its own
PART_POSTINGS = 1 << 16   # a stratum with more is searched in several parts
SECTION_POSTINGS = 1 << 23  # what a task holds at a time
NO_ID = np.iinfo(np.int64).min  # stands for a null id, which sorts first


def _question_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter(spaced(text).split()) for text in utf8(batch["text"])]
        yield pa.record_batch({PLACE: batch[PLACE], "terms": pa.array([list(c) for c in counts], pa.list_(pa.binary())),
                               "repeats": pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))})


class Questions:
    """A block of questions: which terms each asks for, and with what weight."""

    def __init__(self, block: list):
        self.places = np.array([row[PLACE] for row in block])
        vocabulary = {}
        terms, sizes = runs([[vocabulary.setdefault(bytes(t), len(vocabulary)) for t in row["terms"]] for row in block], np.int64)
        self.vocabulary, self.terms = vocabulary, terms
        self.repeats = runs([row["repeats"] for row in block], np.int64)[0]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.weights = self.repeats

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Set weights from the number of documents and how many of them hold each term."""
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding]
        self.weights = np.array(weights, np.int64)[self.terms] * self.repeats


def question_blocks(questions: DataFrame) -> Iterator[Questions]:
    """The questions in blocks of a bounded number of terms, so their count has no limit; those without a term are left out."""
    block, held = [], 0
    for row in questions.mapInArrow(_question_terms, f"{PLACE} long, terms array<binary>, repeats array<long>").toLocalIterator():
        if not row["terms"]:
            continue
        if block and held + len(row["terms"]) > BLOCK_TERMS:
            yield Questions(block)
            block, held = [], 0
        block.append(row)
        held += len(row["terms"])
    if block:
        yield Questions(block)


class Stratum:
    """Documents of one normaliser: places of each term by count, with impacts, and the bound of each question."""

    def __init__(self, normaliser: int, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, asked: Questions):
        order = np.lexsort((counts, terms))
        self.ids, self.docs = ids, np.repeat(np.arange(len(ids)), sizes)[order]
        levels, level = np.unique(counts, return_inverse=True)
        self.impacts = (10 ** 9 * levels // (1000 * levels + 12 * normaliser))[level][order]
        self.terms, self.starts, self.sizes = np.unique(terms[order], return_index=True, return_counts=True)
        highest = np.zeros(len(asked.vocabulary), np.int64)
        highest[self.terms] = self.impacts[self.starts + self.sizes - 1]
        self.bounds = np.add.reduceat(asked.weights * highest[asked.terms], asked.starts[:-1])

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Every document's score for a question of these terms."""
        at = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        held = self.terms[at] == terms
        at, weights = at[held], weights[held]
        starts, sizes = self.starts[at], self.sizes[at]
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, gather(self.docs, starts, sizes), gather(self.impacts, starts, sizes) * np.repeat(weights, sizes))
        return total


class Best:
    """The best documents so far of each question; equal scores go to the smaller id."""

    def __init__(self, asked: Questions, size: int):
        self.asked, self.size = asked, size
        none = np.zeros(0, np.int64)
        self.found = [(none, none)] * len(asked.places)
        self.visits = 0

    def least(self, question: int) -> int:
        """The score that a document needs to come in."""
        scores, _ = self.found[question]
        return max(int(scores[-1]), 1) if len(scores) == self.size else 1

    def visit(self, strata: list[Stratum]) -> None:
        """Let every question look at the strata by falling bound, as long as they may hold something for it."""
        bounds = np.array([stratum.bounds for stratum in strata])
        order = np.argsort(-bounds, axis=0)
        for question, (start, end) in enumerate(zip(self.asked.starts, self.asked.starts[1:])):
            for at in order[:, question]:
                if bounds[at, question] < self.least(question):
                    break
                self.visits += 1
                scores = strata[at].scores(self.asked.terms[start:end], self.asked.weights[start:end])
                self._add(question, scores, strata[at].ids)

    def _add(self, question: int, scores: np.ndarray, ids: np.ndarray) -> None:
        new = np.flatnonzero(scores >= self.least(question))
        if len(new):
            scores, ids = (np.concatenate(pair) for pair in zip(self.found[question], (scores[new], ids[new])))
            first = np.lexsort((ids, -scores))[:self.size]
            self.found[question] = scores[first], ids[first]

    def rows(self) -> pa.RecordBatch:
        scores, ids = (np.concatenate(parts) for parts in zip(*self.found))
        return pa.record_batch({PLACE: np.repeat(self.asked.places, [len(s) for s, _ in self.found]),
                                "id": pa.array(ids, mask=ids == NO_ID), "score": scores})


def _sections(batches: Iterator[pa.RecordBatch], asked: Questions) -> Iterator[list[Stratum]]:
    """The strata of a partition sorted by (normaliser, part), as many at a time as a task may hold."""
    held, key, strata, size = [], None, [], 0

    def close() -> None:
        nonlocal size
        if held:
            parts = [np.concatenate(column) for column in zip(*held)]
            strata.append(Stratum(key[0], *parts, asked))
            size += len(parts[2])
            held.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch["m"].to_numpy(), batch["part"].to_numpy()], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if key != tuple(keys[start]):
                close()
                if size > SECTION_POSTINGS:
                    yield strata
                    strata, size = [], 0
                key = tuple(keys[start])
            rows = batch.slice(start, end - start)
            held.append((rows["id"].fill_null(NO_ID).to_numpy(), np.diff(rows["terms"].offsets.to_numpy()),
                         rows["terms"].flatten().to_numpy(), rows["counts"].flatten().to_numpy()))
    close()
    if strata:
        yield strata


def _search_block(docs: DataFrame, asked: Questions, run_dir: str, size: int) -> DataFrame:
    """(place of the question, id, score): the best documents of every task for every question of a block."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(asked.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, found = [], []
            for text in utf8(batch["text"]):
                words = spaced(text).split()
                counts = Counter(map(number, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(counts)
            terms, sizes = runs(found, np.int64)
            counts = runs([c.values() for c in found], np.int64)[0]
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.record_batch({"id": batch["id"], "n": pa.array(lengths, pa.int64()), "terms": pa.ListArray.from_arrays(offsets, terms),
                                   "counts": pa.ListArray.from_arrays(offsets, counts)})

    counted = with_place(docs.mapInArrow(count, "id long, n long, terms array<long>, counts array<long>"), f"{run_dir}/counts")
    documents, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    vocabulary = len(asked.vocabulary)
    holding = sum_arrays(counted, lambda batch: np.bincount(batch["terms"].flatten().to_numpy(), minlength=vocabulary), vocabulary, "bigint")
    if not documents:
        return spark.createDataFrame([], f"{PLACE} long, id long, score long")
    asked.weigh(documents, holding)

    held = counted.where(F.size("terms") > 0).withColumn("m", F.expr(f"75 + (25 * n * {documents}) div {words}"))
    parts = held.groupBy("m").agg(F.ceil(F.sum(F.size("terms")) / PART_POSTINGS).alias("parts"))
    strata = (held.join(parts, "m").select("m", F.pmod(F.xxhash64(PLACE), "parts").alias("part"), "id", "terms", "counts")
              .repartition("m", "part").sortWithinPartitions("m", "part"))
    block = spark.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(block.value, size)
        for section in _sections(batches, block.value):
            best.visit(section)
        yield best.rows()

    return write_table(strata.mapInArrow(search, f"{PLACE} long, id long, score long"), f"{run_dir}/found")


def rank_documents(docs: DataFrame, questions: DataFrame, run_dir: str, size: int = 20, id_col: str = "doc_id",
                   text_col: str = "text", question_col: str = "item_id") -> DataFrame:
    """The ``size`` documents that score highest for each question, as (question, rank, document, score).

    Scores are whole numbers; equal scores rank by ascending document id. Documents that share no telling term with a
    question are not returned, so a question may have fewer or none. Null and empty texts have no terms. Repeated
    questions are answered each on their own, and repeated documents are found each on their own. Document ids are
    whole numbers; a null id ranks before others of equal score. Other columns are ignored.
    """
    asked = with_place(questions.select(F.col(question_col).alias("question"), F.col(text_col).alias("text")), f"{run_dir}/questions")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = [_search_block(rows, block, f"{run_dir}/{number}", size) for number, block in enumerate(question_blocks(asked))]
    none = docs.sparkSession.createDataFrame([], f"{PLACE} long, id long, score long")
    best = Window.partitionBy(PLACE).orderBy(F.desc("score"), F.asc("id"))
    ranked = reduce(DataFrame.unionByName, found, none).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    return ranked.join(asked.select(PLACE, "question"), PLACE).select(
        F.col("question").alias(question_col), "rank", F.col("id").alias(id_col), "score")
