"""Numbers for the pieces of a text, looked up once per piece instead of once per occurrence."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

GROUP = 1 << 21  # characters looked up together
STEP = 1 << 15   # pieces that a table with a byte limit looks up before it checks its size again
PIECE_BYTES = 150  # what a table holds for each piece beside its characters and numbers
Runs = tuple[np.ndarray, np.ndarray]  # numbers of several pieces, and how many each piece has


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[start:start + size], one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + sizes, sizes)]


def runs(lists: Sequence[Sequence], dtype=np.int32) -> Runs:
    """Lists of numbers as one array, and their sizes."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype, int(sizes.sum())), sizes


class _Slots(dict):
    """Gives each new piece the next free slot and remembers that it is new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        slot = self[piece] = len(self)
        self.new.append(piece)
        return slot


class PieceTable:
    """Numbers of each piece of text, as ``encode`` gives them for a list of new pieces.

    A worker keeps one table for all of its tasks. When more than ``limit`` pieces are known, the
    table starts afresh, which costs time but changes no result. So it does when it holds more than
    ``max_bytes``, if given: it then never holds more than that and what STEP pieces add.
    """

    def __init__(self, encode: Callable[[list[str]], Runs], limit: int = 600_000, dtype=np.int32, max_bytes: int | None = None):
        self.encode, self.limit, self.dtype, self.max_bytes = encode, limit, dtype, max_bytes
        self._reset()

    def _reset(self) -> None:
        self.slots, self.held = _Slots(), 0
        self.values, self.used = np.zeros(1 << 16, self.dtype), 0
        self.starts, self.sizes = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    @staticmethod
    def _room(array: np.ndarray, size: int) -> np.ndarray:
        return array if size <= len(array) else np.resize(array, max(size, 2 * len(array)))

    def _learn(self, new: list[str]) -> None:
        values, sizes = self.encode(new)
        first, last = len(self.slots) - len(new), self.used + len(values)
        self.values = self._room(self.values, last)
        self.starts, self.sizes = (self._room(a, len(self.slots)) for a in (self.starts, self.sizes))
        self.values[self.used:last] = values
        self.starts[first:first + len(new)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[first:first + len(new)] = sizes
        self.used = last
        self.held += sum(map(len, new)) + PIECE_BYTES * len(new) + values.nbytes

    def __call__(self, pieces: list[str]) -> Runs:
        """The numbers of all pieces in order, and how many each piece has."""
        if self.max_bytes is None or len(pieces) <= STEP:
            return self._look_up(pieces)
        found = [self._look_up(pieces[at:at + STEP]) for at in range(0, len(pieces), STEP)]
        return tuple(np.concatenate(column) for column in zip(*found))

    def _look_up(self, pieces: list[str]) -> Runs:
        if len(self.slots) > self.limit or self.max_bytes is not None and self.held > self.max_bytes:
            self._reset()
        slots = np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces))
        if self.slots.new:
            new, self.slots.new = self.slots.new, []
            self._learn(new)
        return gather(self.values, self.starts[slots], self.sizes[slots]), self.sizes[slots]

    def of_texts(self, texts: Iterable[str], split: Callable[[str, bool], list[str]],
                 boundary: re.Pattern) -> Iterator[tuple[int, np.ndarray]]:
        """(text's number, its numbers) in order; a long text comes in several parts.

        ``split`` gets a part of a text and whether it is the first. Parts end before a match of
        ``boundary``. Many texts are looked up together, up to GROUP characters at a time.
        """
        owners, pieces, counts, held = [], [], [], 0
        for owner, text in enumerate(texts):
            for number, part in enumerate(segments(text, boundary)):
                words = split(part, not number)
                owners.append(owner)
                counts.append(len(words))
                pieces += words
                held += len(part)
                if held > GROUP:
                    yield from self._cut(owners, pieces, counts)
                    owners, pieces, counts, held = [], [], [], 0
        yield from self._cut(owners, pieces, counts)

    def _cut(self, owners: list[int], pieces: list[str], counts: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        numbers, sizes = self(pieces)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts, dtype=np.int64)] if owners else []
        start = 0
        for owner, end in zip(owners, ends):
            yield owner, numbers[start:end]
            start = end


def segments(text: str, boundary: re.Pattern, size: int = GROUP) -> Iterator[str]:
    """Cut a long text into parts of about ``size`` characters, each ending before a ``boundary`` match."""
    at = 0
    while len(text) - at > size:
        found = boundary.search(text, at + size)
        if not found:
            break
        yield text[at:found.start()]
        at = found.start()
    yield text[at:] if at else text
