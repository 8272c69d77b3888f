import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barworks.llm import ranked_search
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda c: c[0].lower(), word) for word in WORD.findall(text or ""))


def plain_ranking(texts: list[str | None], question: str | None, size: int) -> list[tuple[int, int]]:
    """Every document scored against the question, the best first."""
    held = [plain_terms(text) for text in texts]
    count, total = sum(map(bool, held)), sum(c.total() for c in held)
    scores = Counter()
    for term, repeats in plain_terms(question).items():
        weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in c for c in held) + 1)))
        for i, counts in enumerate(held):
            if counts[term]:
                m = 75 + 25 * counts.total() * count // total
                scores[i] += repeats * weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * m))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda pair: (-pair[1], pair[0]))[:size]


@pytest.mark.parametrize("limits", [(1 << 19, 1 << 20), (30, 40)])
def test_equals_scoring_every_document(spark, tmp_path, monkeypatch, limits):
    for name, limit in zip(("BLOCK_TERMS", "PART_POSTINGS"), limits):
        monkeypatch.setattr(ranked_search, name, limit)
    chance = Random(11)
    texts = odd_texts() + [prose(chance, chance.choice([3, 20, 21, 60])) for _ in range(150)]
    texts += [texts[40]] * 9
    asked = [texts[40], "Stone7 stone7 of LAMP3, nowhere", "été 日本語 One", None, "", "!!", "one", "one", prose(chance, 50)]
    questions = spark.createDataFrame([(i, text, 1) for i, text in enumerate(asked)], "item_id int, text string, score int")
    rows = ranked_search.rank_documents(documents(spark, texts), questions, str(tmp_path), size=5).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.rank):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == {i: best for i, text in enumerate(asked) if (best := plain_ranking(texts, text, 5))}


def test_no_documents_or_questions(spark, tmp_path):
    questions = spark.createDataFrame([(1, "one")], "item_id int, text string")
    for i, (texts, asked) in enumerate([([], questions), ([None, " "], questions), (["one"], questions.limit(0))]):
        assert ranked_search.rank_documents(documents(spark, texts), asked, f"{tmp_path}/{i}").count() == 0


def test_strata_that_cannot_win_are_not_visited():
    asked = ranked_search.Questions([{ranked_search.PLACE: 0, "terms": [b"a"], "repeats": [1]}])
    asked.weigh(100, np.array([3]))
    one = np.ones(1, np.int64)
    strata = [ranked_search.Stratum(m, one * m, one, one * 0, one, asked) for m in (90, 500, 80)]
    best = ranked_search.Best(asked, 1)
    best.visit(strata)
    assert best.visits == 1 and best.found[0][1].tolist() == [80]


def test_sections_hold_whole_strata(monkeypatch):
    monkeypatch.setattr(ranked_search, "SECTION_POSTINGS", 3)
    asked = ranked_search.Questions([{ranked_search.PLACE: 0, "terms": [b"a"], "repeats": [1]}])
    rows = [{"m": m, "part": part, "id": i, "terms": [0], "counts": [i + 1]} for i, (m, part) in enumerate(
        [(80, 0)] * 3 + [(80, 1)] * 4 + [(81, 0)] + [(90, 0)] * 2)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=2)
    sections = [[stratum.ids.tolist() for stratum in section] for section in ranked_search._sections(iter(batches), asked)]
    assert sections == [[[0, 1, 2], [3, 4, 5, 6]], [[7], [8, 9]]]
