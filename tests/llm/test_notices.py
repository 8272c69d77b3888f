import re
from random import Random

import pytest

from barworks.llm import notices
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """The number of words, and where each phrase stands, word by word."""
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    found = []
    for phrase, label in notices.PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), sorted(found)


def fewest_edits(wording: str, text: str) -> int:
    """Edits between the wording and that part of the text which is most like it, by the full table of distances."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(wording, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (letter != other))
    return min(row)


def test_phrases_equal_a_search_word_by_word(spark):
    texts = odd_texts() + ["Under the MIT-License.", "under the MIT license under the mit license", "CC BY-NC 4.0; (cc)by nc by nc", "cc by ncé",
                           "Apache License, Version 2.0", "the apache license version 2", "apache license version 21", "x\x00cc\tby\x7fnc\xa0", "cc by nc cc by nc"]
    for r in notices.find_notices(documents(spark, texts)).collect():
        words, places = plain_places(texts[r.doc_id])
        starts = [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (words, len(places), min(starts, default=None), max(starts, default=None))
        labels = {label for _, label in places}
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score == 1 or not places) and (r.score > 0) == (r.labels != "")


def test_misspelt_notices_equal_the_full_table_of_distances():
    chance, found = Random(8), []
    finder = notices.NoticeFinder({}, notices.NOTICES)
    for _ in range(250):
        label, wording, ending = chance.choice(notices.NOTICES)
        letters = list(wording)
        for _ in range(chance.randint(0, 7)):  # made-up misspellings
            at = chance.randrange(len(letters))
            letters[at:at + chance.randint(0, 1)] = chance.choice(["", "", "q", "e", " "])
        text = " ".join(["", prose(chance, 5), "".join(letters), ending, prose(chance, 5), ""])
        expected = set()
        for name, words, end in notices.NOTICES:
            edits = min(notices.MOST_EDITS, len(words) // notices.LETTERS_PER_EDIT)
            cut = [text[:m.start()] for m in re.finditer(f" {end}(?= )", text)] if end else [text]
            tails = [part[-len(words) - edits:] for part in cut] if end else cut
            if any((ends_within(words, tail, edits) if end else fewest_edits(words, tail) <= edits) for tail in tails):
                expected.add(name)
        spans = finder.fuzzy(text)
        assert {s[2] for s in spans} == expected, text
        found += [label in expected]
    assert 50 < sum(found) < 240


def ends_within(wording: str, text: str, edits: int) -> bool:
    """Whether some end of the text is the wording but for so many edits."""
    return any(fewest_edits_whole(wording, text[i:]) <= edits for i in range(len(text) + 1))


def fewest_edits_whole(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, letter in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (letter != other))
    return row[-1]


@pytest.mark.parametrize("text, labels, span", [
    ("Licensed under the GNU Genral Public Licence, version 3.", "gpl-3", (3, 8, 2)),
    ("This work is licensed under the GNU General Public License, version 2", "gpl-2", (6, 11, 0)),
    ("GNU General Public License, version 1", "", None),
    ("GNU Lesser General Public License version 3", "lgpl-3", (0, 6, 0)),
    ("Permission is herby granted, free of charge, to any person obtaning a copy", "mit", (0, 12, 2)),
])
def test_spans_of_notices(spark, text, labels, span):
    row = notices.find_notices(documents(spark, [text])).first()
    assert row.labels == labels and [tuple(s)[1:] for s in row.notices] == ([span] if span else [])


def test_no_documents(spark):
    assert notices.find_notices(documents(spark, [])).count() == 0
