import hashlib
import os
from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from barworks.llm import byte_bpe, orc_tokens, packing
from barworks.llm.pieces import PIECE_BYTES, STEP, PieceTable, runs
from tests.llm.rows import documents, odd_texts, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def checksum(ids) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def test_matrix_and_heap_merges_equal_the_library():
    chance = Random(3)
    texts = ["".join(chance.choice(" \n\t\x1c\x85　ab'sé日1²_!🎉") for _ in range(chance.randint(0, 40))) for _ in range(3000)]
    texts += ["ab" * 4000, "日本" * 3000, "word " * 3000]
    expected = byte_bpe.load_encoding(RANKS)
    found = defaultdict(list)
    for number, ids in byte_bpe.load_vocabulary(RANKS).encode(texts):
        found[number] += ids.tolist()
    assert [found[i] for i in range(len(texts))] == [expected.encode_ordinary(t) for t in texts]


def test_round_trip(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in byte_bpe.round_trip(documents(spark), RANKS).collect()}
    for i, ids in enumerate(whole_ids("byte_bpe_50k.json", texts)):
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()


def test_orc_files_hold_all_ids_in_order(spark, tmp_path):
    texts = odd_texts()
    orc_tokens.write_tokens(documents(spark).orderBy("text"), WORDS, f"{tmp_path}/orc")
    tokens = orc_tokens.read_tokens(spark, f"{tmp_path}/orc")
    expected = [[*ids, 1] for ids in whole_ids("word_bpe_49k.json", texts)]
    assert {r.doc_id: r.ids for r in tokens.collect()} == dict(enumerate(expected))
    start = 0
    for i, row in enumerate(orc_tokens.token_spans(tokens, f"{tmp_path}/run").orderBy("doc_id").collect()):
        assert tuple(row) == (i, start, len(expected[i]), checksum(expected[i]))
        start += len(expected[i])
    assert [r.ids for r in orc_tokens.read_tokens(spark, f"{tmp_path}/orc", only=[4]).collect()] == [expected[4]]


def test_packing_places_every_token_once(spark, tmp_path):
    chance = Random(8)
    texts = odd_texts() + [prose(chance, chance.randint(1, 300)) for _ in range(400)]
    expected = [[*ids, 0] for ids in whole_ids("byte_bpe_50k.json", texts)]
    rows = packing.pack(documents(spark, texts), RANKS, str(tmp_path)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == checksum(expected[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(expected[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans, sizes in ((pieces, [len(e) for e in expected]), (sequences, None)):
        for key, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at <= 1024 if sizes is None else at == sizes[key]
    assert len(pieces) == len(texts)
    total = sum(map(len, expected))
    assert len(sequences) * 1024 < total * 1.02 + 1024


@pytest.mark.parametrize("room", [1, 7, 30])
def test_fill_window_is_as_full_as_any_choice(room):
    chance = Random(room)
    for _ in range(200):
        counts = {chance.randint(1, 12): chance.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, count in counts.items():
            sums = {s + length * n for s in sums for n in range(count + 1)}
        chosen = packing.fill_window(counts, room)
        assert all(chosen[n] <= counts[n] for n in chosen)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


def test_empty_tables(spark, tmp_path):
    empty = documents(spark, [])
    assert byte_bpe.round_trip(empty, RANKS).count() == 0
    assert packing.pack(empty, RANKS, f"{tmp_path}/a").count() == 0
    orc_tokens.write_tokens(empty, WORDS, f"{tmp_path}/b")
    assert orc_tokens.token_spans(orc_tokens.read_tokens(spark, f"{tmp_path}/b"), f"{tmp_path}/c").count() == 0


def test_a_table_of_pieces_stays_within_its_bytes():
    learned = []
    table = PieceTable(lambda new: learned.extend(new) or runs([[len(p)] * (len(p) % 3) for p in new]), max_bytes=2_000_000)
    words = [f"{i % 70_000:x}" * (1 + i % 4) for i in range(200_000)]
    numbers, sizes = table(words)
    assert sizes.tolist() == [len(w) % 3 for w in words] and numbers.tolist() == [len(w) for w in words for _ in range(len(w) % 3)]
    most = 2_000_000 + STEP * (PIECE_BYTES + 20 + 8)
    assert table.held < most and len(learned) > len(set(words))


def test_a_workers_word_tables_leave_room_for_the_rest_of_an_executor():
    encoder = orc_tokens.WordEncoder(WORDS)
    assert encoder.words.max_bytes + encoder.pieces.max_bytes <= 160 << 20


def test_ids_keep_their_type(spark, tmp_path):
    df = spark.createDataFrame([("b", "one two"), ("a", "three"), (None, "")], "name string, text string")
    orc_tokens.write_tokens(df, WORDS, f"{tmp_path}/orc", id_col="name")
    tokens = orc_tokens.read_tokens(spark, f"{tmp_path}/orc", id_col="name", id_type="string")
    spans = {r.name: (r.start, r.n_tokens) for r in orc_tokens.token_spans(tokens, f"{tmp_path}/run", id_col="name").collect()}
    assert spans == {None: (0, 1), "a": (1, 2), "b": (3, 3)}
