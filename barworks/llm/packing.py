"""Pack token sequences into windows of a fixed size with little padding.

Documents are cut into full windows and one remainder each. Windows for the remainders come from
minimum bin slack: the longest remaining length opens a window, and subset sums over the remaining
lengths fill it as near to capacity as they can. Only how many remainders have each length matters
for that, so the plan is made from at most one number per length and then applied to all documents
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.byte_bpe import load_encoding
from barworks.llm.numbering import running_total, with_place


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes as near to ``room`` as possible.

    Bit s of ``sums`` says that some choice sums to s. Counts enter in powers of two; what was
    reachable before each step is kept, and the choice is read back from the last step to the first.
    """
    sums, steps, within = 1, [], (2 << room) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << take * length & within
            left, take = left - take, take * 2
        if sums >> room & 1:
            break
    goal, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> goal & 1:
            goal -= take * length
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Windows as (how many of each length, how often), using up all of ``counts``.

    A filling is repeated for as long as its lengths last, so the number of different windows
    depends on the capacity and not on how many pieces there are.
    """
    counts, plan = dict(counts), []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        window = fill_window({n: c for n, c in rest.items() if c}, capacity - longest)
        window[longest] = window.get(longest, 0) + 1
        times = min(counts[n] // needed for n, needed in window.items())
        plan.append((window, times))
        for n, needed in window.items():
            counts[n] -= needed * times
            if not counts[n]:
                del counts[n]
    return plan


def cut_documents(df: DataFrame, id_col: str, text_col: str, ranks_path: str, end_id: int,
                  capacity: int) -> DataFrame:
    """Pieces of each document's ids: (id, start, length, ids_crc32, doc_tokens)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            rows = []
            for number, text in enumerate(batch["text"]):
                ids = np.append(np.array(encoding.encode_ordinary(text.as_py() or ""), np.int64), end_id).astype("<u4")
                rows += [(number, at, min(capacity, len(ids) - at), crc32(ids[at:at + capacity].tobytes()), len(ids))
                         for at in range(0, len(ids), capacity)]
            number, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            names = ["start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch({"id": batch["id"].take(pa.array(number))} | dict(zip(names, map(pa.array, columns))))

    columns = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def place_pieces(ranked: DataFrame, plan: list[tuple[dict[int, int], int]]) -> DataFrame:
    """Replace ``rank``, a piece's number among those of its length, by sequence_id and offset."""
    rows, first_sequence, used = [], 0, {}
    for window, times in plan:
        offset = 0
        for length, needed in sorted(window.items(), reverse=True):
            rows.append((length, used.get(length, 0), needed, first_sequence, offset))
            used[length] = used.get(length, 0) + needed * times
            offset += length * needed
        first_sequence += times
    lengths, firsts, needs, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    starts = (lengths << 44) + firsts
    schema = ranked.drop("rank", "__place").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.searchsorted(starts, (length << 44) + rank, "right") - 1
            window, place = np.divmod(rank - firsts[row], needs[row])
            new = {"sequence_id": sequences[row] + window, "offset": offsets[row] + place * length}
            yield pa.record_batch({f.name: new[f.name] if f.name in new else batch[f.name] for f in schema})

    return ranked.mapInArrow(run, schema)


def pack(df: DataFrame, ranks_path: str, run_dir: str, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    Columns: the id, ``start`` and ``length`` in the document, ``ids_crc32`` of the piece's ids as
    little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id``, and ``offset`` in the sequence.
    Each document ends with ``end_id``, so null and empty texts make one piece of one id. Repeated
    rows are packed one by one. Ids are those of the byte-level vocabulary in ``ranks_path``, with
    no special tokens: their strings are plain text.
    """
    pieces = with_place(cut_documents(df, id_col, text_col, ranks_path, end_id, capacity), f"{run_dir}/pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    ranked = running_total(pieces, "rank", ["length"])
    return place_pieces(ranked, plan_windows(counts, capacity)).withColumnRenamed("id", id_col)
