"""Encode texts with a byte-level byte-pair vocabulary in padded matrices, and decode them.

A text falls into pieces that no merge crosses. Each new piece becomes a row of byte ids in a matrix
of rows of similar length. Per round every row merges its leftmost pair of lowest rank; rows without
a pair left are finished and leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.pieces import PieceTable, Runs, gather

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before a word always starts a new match of the pattern, whatever stands around it.
_WORD_START = re.compile(r" (?=\S)")
NONE = np.int32(2**31 - 1)
LONG_ROW = 2048      # bytes; longer pieces are merged with a heap instead of in a matrix
MATRIX_CELLS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary as an encoding without special tokens, once per worker."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


class PairTable:
    """Ids of merged pairs in an open-addressed hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        keys, waiting = left << 32 | right, np.arange(len(pairs))
        slots, self.probes = self._slots(keys), 0
        while len(waiting):
            free = self.keys[slots[waiting]] < 0
            self.keys[slots[waiting[free]]] = keys[waiting[free]]
            placed = self.keys[slots[waiting]] == keys[waiting]
            self.merged[slots[waiting[placed]]] = merged[waiting[placed]]
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, NONE where there is none or an id is below 0 (padding)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        found, slots = np.full(keys.shape, NONE, np.int32), self._slots(keys)
        open_ = np.nonzero((left >= 0) & (right >= 0))
        for _ in range(self.probes):
            slot, key = slots[open_], keys[open_]
            held = self.keys[slot]
            hit = held == key
            found[tuple(axis[hit] for axis in open_)] = self.merged[slot[hit]]
            more = ~hit & (held >= 0)
            if not more.any():
                break
            open_ = tuple(axis[more] for axis in open_)
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
        return found


class ByteBpe:
    """A vocabulary read from a rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.split = regex.compile(PATTERN)
        self.pairs = PairTable(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.pieces = PieceTable(self.encode_pieces)
        self.words = PieceTable(lambda words: self.encode_words([w[1:] if w[0] == " " else " " + w for w in words]))

    def merge_matrix(self, rows: list[bytes]) -> Runs:
        """Ids of each row; rows of similar length make the least padding."""
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        ids = np.full((len(rows), int(sizes.max()) + 1), -1, np.int32)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(rows), np.uint8)]
        ranks, row = self.pairs(ids[:, :-1], ids[:, 1:]), np.arange(len(rows))
        ended_rows, ended_ids = [], []
        while len(row):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(row)), at]
            go = lowest != NONE
            if not go.all():
                ended_rows.append(np.repeat(row[~go], (ids[~go] >= 0).sum(1)))
                ended_ids.append(ids[~go][ids[~go] >= 0])
                row, ids, ranks, at, lowest = row[go], ids[go], ranks[go], at[go], lowest[go]
            every, width = np.arange(len(row)), ids.shape[1] - 1
            ids[every, at] = lowest
            ids = ids[np.arange(width + 1) != at[:, None] + 1].reshape(-1, width)
            ranks = ranks[np.arange(width) != at[:, None]].reshape(-1, width - 1)
            for left in (at - 1, at):
                inside = np.flatnonzero((left >= 0) & (left < width - 1))
                ranks[inside, left[inside]] = self.pairs(ids[inside, left[inside]], ids[inside, left[inside] + 1])
        owner = np.concatenate(ended_rows)
        return np.concatenate(ended_ids)[owner.argsort(kind="stable")], np.bincount(owner, minlength=len(rows))

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: candidate pairs wait in a heap, lowest rank and leftmost first."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        first = self.pairs(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i), int(ids[i]), int(ids[i + 1])) for i in np.flatnonzero(first != NONE)]
        heapq.heapify(heap)
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                merged = int(self.pairs(np.array([ids[i]]), np.array([ids[after[i]]]))[0])
                if merged != NONE:
                    heapq.heappush(heap, (merged, i, ids[i], ids[after[i]]))

        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_pieces(self, pieces: list[str]) -> Runs:
        """Ids of distinct pieces: tokens at once, the others merged with those of similar length."""
        rows = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.ranks.get(row, -1) for row in rows), np.int64, len(rows))
        rest = sorted(np.flatnonzero(whole < 0).tolist(), key=lambda i: len(rows[i]))
        order, parts = [np.flatnonzero(whole >= 0)], [(whole[whole >= 0], np.ones((whole >= 0).sum(), np.int64))]
        while rest and len(rows[rest[-1]]) > LONG_ROW:
            ids = self.merge_long(rows[rest[-1]])
            order.append(np.array([rest.pop()]))
            parts.append((ids, np.array([len(ids)])))
        at = 0
        while at < len(rest):
            size = 1 << (len(rows[rest[at]]) - 1).bit_length()
            some = [i for i in rest[at:at + max(1, MATRIX_CELLS // size)] if len(rows[i]) <= size]
            order.append(np.array(some))
            parts.append(self.merge_matrix([rows[i] for i in some]))
            at += len(some)
        values, sizes = (np.concatenate(x) for x in zip(*parts))
        back = np.concatenate(order).argsort()
        return gather(values, (np.cumsum(sizes) - sizes)[back], sizes[back]), sizes[back]

    def encode_words(self, words: list[str]) -> Runs:
        """Ids of words, each with the space before it if there is one."""
        split = [[word] if word[1:].isalpha() and word[0] == " " else self.split.findall(word) for word in words]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        ids, sizes = self.pieces(list(chain.from_iterable(split)))
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)], prepend=0)

    @staticmethod
    def _words(part: str, first: bool) -> list[str]:
        """Words without the space before them; the start of a text, which has none, gets a space."""
        start, *words = _WORD_START.split(part)
        return [" " + start, *words] if first and start else words

    def encode(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """(text's number, ids) in order; a long text comes in several parts."""
        return self.words.of_texts(texts, self._words, _WORD_START)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


@cache
def load_vocabulary(path: str) -> ByteBpe:
    """The vocabulary in ``path``, once per worker."""
    return ByteBpe(path)


def round_trip(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: the id, ``n_tokens``, ``ids_sha256`` of the decimal ids joined by spaces, and
    ``decoded_sha256`` of the decoded bytes. A null text counts as empty; strings of special tokens
    are plain text. ``ranks_path`` must exist on every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(ranks_path)
        digits = [b" %d" % i for i in range(len(bpe.token_sizes))]
        digit_bytes = np.frombuffer(b"".join(digits), np.uint8)
        digit_sizes = np.fromiter(map(len, digits), np.int64, len(digits))
        digit_starts = np.cumsum(digit_sizes) - digit_sizes
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            written, decoded = ([hashlib.sha256() for _ in range(len(batch))] for _ in range(2))
            for row, ids in bpe.encode([text.as_py() or "" for text in batch["text"]]):
                decimal = gather(digit_bytes, digit_starts[ids], digit_sizes[ids])
                written[row].update(decimal if counts[row] else decimal[1:])
                decoded[row].update(bpe.decode(ids))
                counts[row] += len(ids)
            yield pa.record_batch({"id": batch["id"], "n_tokens": counts,
                                   "ids_sha256": pa.array([h.hexdigest() for h in written], pa.string()),
                                   "decoded_sha256": pa.array([h.hexdigest() for h in decoded], pa.string())})

    columns = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {columns.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return columns.mapInArrow(run, schema).withColumnRenamed("id", id_col)
