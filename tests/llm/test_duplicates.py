from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from barworks.llm import cover_tree, selection, simhash
from tests.llm.rows import documents, odd_texts, prose


def components(ids, linked) -> dict:
    """Smallest id that links reach, by repeated scans."""
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, tmp_path):
    chance = Random(11)
    texts = odd_texts()
    for _ in range(40):
        base = prose(chance, chance.randint(3, 250)).split(" ")
        texts.append(" ".join(base))
        for _ in range(chance.randint(0, 6)):
            base[chance.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    prints = [plain_fingerprint(t) for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components(range(len(texts)), linked)
    assert len(set(expected.values())) < len(texts) - 20
    found = simhash.near_duplicates(documents(spark, texts), "doc_id", "text", f"{tmp_path}/a").collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == dict(enumerate(prints))
    kept = simhash.keep_first(documents(spark, texts), "doc_id", "text", f"{tmp_path}/b")
    assert kept.columns == ["doc_id", "text", "note"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_bit_sliced_links_equal_brute_force_in_large_cells():
    chance = np.random.default_rng(2)
    for radius in (1, 2, 3, 4, 5):
        base = chance.integers(0, 2**63, 60, dtype=np.uint64)
        prints = np.concatenate([base ^ (np.uint64(1) << chance.integers(0, 64, 60, dtype=np.uint64)) for _ in range(9)] + [base])
        cells = chance.integers(0, 3, len(prints))
        u, v = simhash.spanning_links(cells, prints.view(np.int64), radius)
        near = [(a, b) for a, b in combinations(range(len(prints)), 2)
                if cells[a] == cells[b] and int(prints[a] ^ prints[b]).bit_count() <= radius]
        value = [(int(prints.view(np.int64)[a]), int(prints.view(np.int64)[b])) for a, b in near]
        ids = set(prints.view(np.int64).tolist())
        assert components(ids, list(zip(u.tolist(), v.tolist()))) == components(ids, value)


def test_portions_hold_whole_cells():
    cells = np.sort(np.random.default_rng(5).integers(-9, 9, 500))
    batches = [pa.record_batch({"cell": cells[i:i + 7], "print": np.arange(500)[i:i + 7]}) for i in range(0, 500, 7)]
    portions = list(simhash.whole_cells(iter(batches), 60))
    assert np.concatenate([c for c, _ in portions]).tolist() == cells.tolist()
    assert np.concatenate([p for _, p in portions]).tolist() == list(range(500))
    assert len(portions) > 4 and all(a[-1] < b[0] for (a, _), (b, _) in zip(portions, portions[1:]))
    assert list(simhash.whole_cells(iter([]))) == []


def test_hot_fingerprints_are_named_like_others(spark, tmp_path, monkeypatch):
    chance = Random(6)
    texts = [prose(chance, 40) for _ in range(30)] + [prose(chance, 30)] * 25 + [None] * 9 + ["twice"] * 2
    monkeypatch.setattr(simhash, "HOT_SHARE", 5)
    found = simhash.near_duplicates(documents(spark, texts), "doc_id", "text", str(tmp_path)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: texts.index(t) for i, t in enumerate(texts)}
    assert len(found) == len(texts)


def test_repeated_and_missing_ids(spark, tmp_path):
    text = "one text that repeats in several rows of the table"
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, "no id", "c"), (None, "other words without any id here", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.keep_first(df, "doc_id", "text", str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in kept) == [(0, "c"), (0, "d"), (1, "a")]


def test_an_id_with_two_texts_costs_no_group_its_document(spark, tmp_path):
    first, second = "one text that stands in two rows of the table", "quite other words that only share their id with something"
    df = spark.createDataFrame([(1, second), (2, second), (2, first), (3, first)], "doc_id long, text string")
    kept = simhash.keep_first(df, "doc_id", "text", str(tmp_path)).collect()
    assert sorted(tuple(r) for r in kept) == [(1, second), (2, first)]


def test_rejecting_a_text_spares_others_with_its_id(spark):
    df = spark.createDataFrame([(1, "good"), (1, "bad"), (1, "bad"), (None, "bad"), (2, None)], "doc_id long, text string")
    verdicts = selection.with_text_hash(df).withColumn("kept", F.expr("coalesce(text, '') = 'good'"))
    kept = selection.drop_rejected(df, verdicts).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "bad"), (1, "good")]


def test_embedding_groups_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cover_tree, "PART_ROWS", 40)
    chance = np.random.default_rng(4)
    vectors = [v for base in chance.normal(size=(60, 8)) for v in base + chance.normal(size=(4, 8)) * chance.choice([0.01, 0.15, 0.3])]
    rows = [(i, v.tolist(), int(i % 4 == 0)) for i, v in enumerate(vectors)]
    rows += [(900, rows[8][1], 1), (901, [2 * x for x in rows[8][1]], 1), (902, None, 1), (903, [0.0] * 8, 1), (904, [None] + [1.0] * 7, 1),
             (905, [float("nan")] * 8, 1), (906, [float("inf")] * 8, 1), (907, rows[8][1], None), (908, [1.0, 2.0], 1), (909, [], 1)]
    direction = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows[:-8]}
    label = {i: g for i, _, g in rows}
    linked = [(a, b) for a, b in combinations(direction, 2) if label[a] == label[b] and direction[a] @ direction[b] >= 0.93]
    expected = components(label, linked)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in cover_tree.near_duplicates(df, str(tmp_path)).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in pair for pair in linked) for i in label}
    assert all(r.kept == (i == expected[i]) for i, r in found.items())


def test_empty_tables(spark, tmp_path):
    assert simhash.keep_first(documents(spark, []), "doc_id", "text", f"{tmp_path}/a").count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert cover_tree.near_duplicates(none, f"{tmp_path}/b").count() == 0
