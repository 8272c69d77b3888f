"""Write token ids of documents to ORC files in order of the documents' ids, and read them back.

ORC packs each column's integers in runs, stripe by stripe. Row indexes hold the range of document
ids of every few thousand rows, and Bloom filters say which ids may be among them, so a reader that
wants some documents skips the rest of a file. Stripes are read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barworks.llm.numbering import PLACE, running_total, with_place
from barworks.llm.pieces import PieceTable, Runs

ROW_INDEX_STRIDE = 2000
STRIPE_BYTES = 32 << 20
KNOWN_BYTES = 80 << 20   # words that a worker remembers with their ids, and as much again for the pieces of words
PORTION_BYTES = 4 << 20  # text encoded and handed on at a time; a longer document is a portion of its own

# A word that the tokenizer takes apart into its letters and the punctuation after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_BREAK = re.compile("[ \n]")


def _byte_characters() -> dict[int, int]:
    """Characters that byte-level vocabularies write for bytes without a visible character of their own."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + n for n, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of text, with a tokenizer for which white space only parts words.

    Each different word is encoded once. Letters and punctuation go to the tokenizer's model as the
    tokenizer itself would pass them on; any other word goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.characters = _byte_characters()
        self.pieces = PieceTable(self._encode_pieces, max_bytes=KNOWN_BYTES)
        self.words = PieceTable(self._encode_words, max_bytes=KNOWN_BYTES)

    def _encode_pieces(self, pieces: list[str]) -> Runs:
        tokenize, ids, ends = self.tokenizer.model.tokenize, [], []
        other = iter(self.tokenizer.encode_batch_fast([p[1:] for p in pieces if p[0] == " "], add_special_tokens=False))
        for piece in pieces:
            if piece[0] == " ":
                ids += next(other).ids
            else:
                written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
                ids += [token.id for token in tokenize(written)]
            ends.append(len(ids))
        return np.array(ids, np.int32), np.diff(ends, prepend=0)

    def _encode_words(self, words: list[str]) -> Runs:
        pieces, ends = [], []
        for word in words:
            if word.isascii() and word.isalpha():
                pieces.append(word.lower())
            elif plain := _PLAIN.fullmatch(word):
                pieces.append(plain[1].lower())
                if plain[2]:
                    pieces.append(plain[2])
            elif word:
                pieces.append(" " + word)
            ends.append(len(pieces))
        ids, sizes = self.pieces(pieces)
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends], prepend=0)

    def encode(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """(text's number, ids) in order; a long text comes in several parts."""
        return self.words.of_texts(texts, lambda part, first: part.replace("\n", " ").split(" "), _BREAK)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, PORTION_BYTES of text at a time."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        portion = np.cumsum(lengths, dtype=np.int64) // PORTION_BYTES
        cuts = np.flatnonzero(np.diff(portion)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


@cache
def load_encoder(path: str) -> WordEncoder:
    """The vocabulary in ``path``, once per worker."""
    return WordEncoder(path)


def write_tokens(df: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 1) -> None:
    """Write (id, ids) of every row in ascending order of id; each document ends with ``end_id``.

    Null ids come first and a null text is empty. Rows with equal ids lie side by side.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        end = np.array([end_id], np.int32)
        for batch in _portions(batches):
            sizes, found = np.ones(len(batch), np.int64), [[] for _ in range(len(batch))]
            for row, ids in encoder.encode([text.as_py() or "" for text in batch["text"]]):
                found[row].append(ids)
                sizes[row] += len(ids)
            values = np.concatenate([*chain.from_iterable((*parts, end) for parts in found), end[:0]])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.record_batch({"id": batch["id"], PLACE: batch[PLACE],
                                   "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))})

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn(PLACE, F.monotonically_increasing_id())
    (ordered.mapInArrow(run, f"id {id_type}, {PLACE} long, ids array<int>")
     .withColumnRenamed("id", id_col).write
     .option("orc.bloom.filter.columns", id_col).option("orc.row.index.stride", ROW_INDEX_STRIDE)
     .option("orc.stripe.size", STRIPE_BYTES).option("compression", "lz4").orc(path))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", only: list | None = None,
                id_type: str = "bigint") -> DataFrame:
    """(id, ids) of the documents in ``path``; with ``only``, row indexes and Bloom filters skip other ids.

    ``id_type`` is the SQL type that the ids had when they were written.
    """
    table = spark.read.schema(f"{id_col} {id_type}, {PLACE} bigint, ids array<int>").orc(path)
    return table if only is None else table.where(F.col(id_col).isin(only))


def token_spans(tokens: DataFrame, run_dir: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of ``read_tokens``: where its ids lie among all ids, and their checksum.

    Columns: the id, ``start``, ``n_tokens``, and ``ids_crc32`` of the ids as little-endian 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4").tobytes())
            sums = [crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch({"id": batch["id"], "row": batch["row"], "n_tokens": pa.array(np.diff(ends), pa.int64()),
                                   "ids_crc32": pa.array(sums, pa.int64())})

    rows = tokens.select(F.col(id_col).alias("id"), F.col(PLACE).alias("row"), "ids")
    id_type = rows.schema["id"].dataType.simpleString()
    sums = rows.mapInArrow(run, f"id {id_type}, row long, n_tokens long, ids_crc32 long")
    placed = with_place(sums, f"{run_dir}/spans").withColumn(PLACE, F.col("row"))
    return running_total(placed, "start", amount=F.col("n_tokens")).select(
        F.col("id").alias(id_col), "start", "n_tokens", "ids_crc32")
