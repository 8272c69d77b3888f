"""License notices in texts: exact phrases, and short notices with a few letters changed.

A notice with at most k edits keeps at least one of k + 1 pieces of its wording unharmed. All pieces of all
notices are found in one pass over a text; around each find, a pattern that allows k edits decides
whether the notice stands there, and where it begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.words import spaced, utf8

# Phrases that name a license wherever their words stand next to each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# (label, wording that may be misspelt, ending that must be exact or empty), as words of lower-case letters and digits.
NOTICES = (
    ("agpl-3", "gnu affero general public license version", "3"),
    ("apache-2", "licensed under the apache license version", "2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", ""),
    ("cc-by", "creative commons attribution", "4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", ""),
    ("cc-by-sa", "creative commons attribution sharealike", ""),
    ("gpl-2", "gnu general public license version", "2"),
    ("gpl-3", "gnu general public license version", "3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", ""),
    ("lgpl-3", "gnu lesser general public license version", "3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", ""),
    ("mpl-2", "subject to the terms of the mozilla public license", ""),
    ("unlicense", "free and unencumbered software released into the public domain", ""),
)
LETTERS_PER_EDIT = 12  # of a notice; also about the length of its pieces
MOST_EDITS = 4


def _places(text: str, phrase: str) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


class NoticeFinder:
    """Finds phrases and notices in a text of words that single spaces part and surround."""

    def __init__(self, phrases: dict[str, str], notices: tuple[tuple[str, str, str], ...]):
        self.phrases = {f" {phrase} ": label for phrase, label in phrases.items()}
        self.notices, seeds = [], {}
        for label, wording, ending in notices:
            edits = min(MOST_EDITS, len(wording) // LETTERS_PER_EDIT)
            pattern = regex.compile(f"(?e)(?:{regex.escape(wording, literal_spaces=True)}){{e<={edits}}}" + (f" {ending}(?= )" if ending else ""))
            cuts = [len(wording) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in pairwise(cuts):
                seeds.setdefault(wording[start:end], []).append((len(self.notices), start))
            self.notices.append((label, len(wording), len(ending), edits, pattern))
        self.seeds = ahocorasick.Automaton()
        for seed, owners in seeds.items():
            self.seeds.add_word(seed, (len(seed), owners))
        if seeds:
            self.seeds.make_automaton()

    def exact(self, text: str) -> list[tuple[int, str]]:
        """(position, label) of every place of a phrase."""
        return sorted((at, label) for phrase, label in self.phrases.items() for at in _places(text, phrase))

    def fuzzy(self, text: str) -> list[tuple[int, int, str, int, float]]:
        """(start, end, label, edits, likeness from 0 to 1) of every notice, those of one label apart from each other."""
        begins = set()
        for last, (size, owners) in self.seeds.iter(text) if len(self.seeds) else ():
            begins.update((notice, last + 1 - size - offset) for notice, offset in owners)
        found: dict[str, list] = {}
        for notice, begin in sorted(begins):
            label, size, ending, edits, pattern = self.notices[notice]
            window = max(0, begin - edits)
            match = pattern.search(text[window:begin + size + edits + ending + 2])
            if match:
                wrong = sum(match.fuzzy_counts)
                found.setdefault(label, []).append((window + match.start(), window + match.end(), label, wrong, 1 - wrong / size))
        apart = []
        for spans in found.values():
            kept = []
            for span in sorted(set(spans)):
                if kept and span[0] < kept[-1][1]:
                    kept[-1] = min(kept[-1], span, key=lambda s: s[3])
                else:
                    kept.append(span)
            apart += kept
        return sorted(apart)


def _word_numbers(text: str, positions: list[int]) -> dict[int, int]:
    """The number of the word at each position, from 0; a space belongs to the word after it."""
    numbers, before, count = {}, 0, -1
    for at in sorted(set(positions)):
        count += text.count(" ", before, at + 1)
        numbers[at] = count
        before = at + 1
    return numbers


@cache
def _finder(phrases: tuple, notices: tuple) -> NoticeFinder:
    return NoticeFinder(dict(phrases), notices)


def find_notices(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                 notices: tuple[tuple[str, str, str], ...] = NOTICES) -> DataFrame:
    """One row per document: its license phrases and notices.

    Columns: the id; ``n_words``; ``n_base``, all places of the phrases; ``first_word`` and ``last_word``, the first and last
    word number at which one begins (null if there is none); ``base_labels`` and ``labels``, those of the phrases and of everything found, sorted and
    joined by commas; ``score``, the likeness of the best find (1: exact, 0: none); ``notices``, the spans of the notices in
    word numbers, with their edits. Null and empty texts have no words and empty labels. Repeated documents have a
    row each; other columns are ignored.
    """
    known = tuple(phrases.items())
    id_type = df.schema[id_col].dataType.simpleString()
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())])
    types = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(),
             "labels": pa.string(), "score": pa.float64(), "notices": pa.list_(span)}

    def describe(text: bytes | None, finder: NoticeFinder) -> tuple:
        words = spaced(text).split()
        line = f" {b' '.join(words).decode()} "
        exact, fuzzy = finder.exact(line), finder.fuzzy(line)
        number = _word_numbers(line, [at for at, _ in exact] + [at for start, end, *_ in fuzzy for at in (start, end - 1)])
        places = [number[at] for at, _ in exact]
        base = {label for _, label in exact}
        spans = [{"label": label, "first_word": number[start], "last_word": number[end - 1], "edits": edits} for start, end, label, edits, _ in fuzzy]
        return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | {label for _, _, label, *_ in fuzzy})), 1.0 if exact else max((f[4] for f in fuzzy), default=0.0), spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(known, notices)
        for batch in batches:
            columns = zip(*[describe(text, finder) for text in utf8(batch["text"])]) if batch.num_rows else [[]] * len(types)
            yield pa.record_batch({"id": batch["id"], **{name: pa.array(column, kind) for (name, kind), column in zip(types.items(), columns)}})

    schema = (f"id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
              "notices array<struct<label string, first_word long, last_word long, edits int>>")
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)
