"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks.

A fingerprint has one bit per majority vote of its shingles' hashes. Two fingerprints that differ
in at most r bits agree on b - r of any b bit blocks, so only fingerprints that share such a
choice of blocks are compared. A comparison never looks at one pair: the fingerprints lie as bit
planes, one array per bit, and one pass over the planes counts the differing bits of 64 pairs per
machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.components import connected_components
from barworks.session import write_table

SEED = 42
SLICE = 1 << 16      # shingles whose bits are counted at once
BLOCKS = 6           # bit blocks of a fingerprint
CELL_ROWS = 4096     # fingerprints compared with one another in one cell
HELD_ROWS = 1 << 16  # fingerprints after which a task compares the cells it has read in full
HOT_SHARE = 1000     # a fingerprint with more than one in so many rows is joined without a shuffle


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Only A-Z are lower-cased, and only ASCII white space parts words. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = list(zip(starts, ends[shingle_words - 1:])) or [(0, len(joined))]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), SLICE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at:at + SLICE]], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes(), "big")


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, print) of every row; print is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"id": batch["id"], "print": pa.array(prints.view(np.int64))})

    columns = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {id_type}, print long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row of machine words per fingerprint bit; bit i of a row belongs to fingerprint i."""
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    words = len(prints) // 64 + 2
    planes = np.zeros((64, words * 8), np.uint8)
    packed = np.packbits(bits, axis=1, bitorder="little")
    planes[:, :packed.shape[1]] = packed
    return planes.view("<u8")


def within_radius(planes: np.ndarray, shift: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Mark each i whose fingerprint differs from that of i + shift in at most ``radius`` bits.

    ``wanted`` and the result are words of one bit per i. Carry-save counters add two planes at a
    time; words of which no wanted pair is left within the radius are abandoned.
    """
    result = np.zeros_like(wanted)
    alive = np.flatnonzero(wanted)
    skip, turn = divmod(shift, 64)
    counters = np.zeros((radius.bit_length(), len(alive)), np.uint64)
    over = ~wanted[alive]

    def differing(plane: int) -> np.ndarray:
        row = planes[plane]
        other = row[alive + skip]
        if turn:
            other = (other >> np.uint64(turn)) | (row[alive + skip + 1] << np.uint64(64 - turn))
        return row[alive] ^ other

    for plane in range(0, 64, 2):
        if not len(alive):
            return result
        first, second = differing(plane), differing(plane + 1)
        half = counters[0] ^ first
        carry = (counters[0] & first) | (half & second)
        counters[0] = half ^ second
        for counter in counters[1:]:
            carry, counter[:] = counter & carry, counter ^ carry
        over |= carry
        if plane % 8 == 6:
            more, equal = np.zeros_like(over), ~np.zeros_like(over)
            for bit in reversed(range(len(counters))):
                if radius >> bit & 1:
                    equal &= counters[bit]
                else:
                    more |= equal & counters[bit]
                    equal &= ~counters[bit]
            near = ~(over | more)
            keep = np.flatnonzero(near)
            alive, counters, over, near = alive[keep], counters[:, keep], over[keep], near[keep]
    result[alive] = near
    return result


def spanning_links(cells: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each cell, and no more than are needed for that."""
    if not len(cells):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, cell, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    order = np.lexsort((cell, -sizes[cell]))
    cell, prints, size = cell[order], prints[order], sizes[cell[order]]
    planes, root = bit_planes(prints.view(np.uint64)), np.arange(len(prints))
    left, right = [], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for shift in range(1, int(size[0])):
        active = int(np.searchsorted(-size, -shift, "left"))  # cells with more than shift members
        same = np.zeros((len(planes[0]) - 1 - shift // 64) * 64, bool)
        pairs = max(0, min(active, len(cell) - shift))
        same[:pairs] = cell[:pairs] == cell[shift:shift + pairs]
        near = within_radius(planes, shift, np.packbits(same, bitorder="little").view("<u8"), radius)
        words = np.flatnonzero(near)
        bits = np.unpackbits(near[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(bits)
        a = words[row] * 64 + bit
        apart = root[a] != root[a + shift]
        for i in a[apart]:
            x, y = find(i), find(i + shift)
            if x != y:
                root[max(x, y)] = min(x, y)
                left.append(prints[i])
                right.append(prints[i + shift])
        while len(a) and (root[root] != root).any():
            root = root[root]
    return np.array(left, np.int64), np.array(right, np.int64)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that join every two distinct fingerprints within ``radius`` bits, if not directly
    then through others.

    A block choice that more than CELL_ROWS fingerprints share is split: each fingerprint joins the
    cells of its own part with every part, so hot choices spread over many tasks and lose no pair.
    """
    if not 0 < radius < BLOCKS:
        raise ValueError(f"the radius must lie between 1 and {BLOCKS - 1} bits")
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, BLOCKS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(signed)])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("print"), parts).cast("int")
    cells = (
        keyed.join(shared, "key")
        .select("print", "key", mine.alias("mine"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("print", F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"))
        .repartition("cell").sortWithinPartitions("cell")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, found in whole_cells(batches):
            u, v = spanning_links(cell, found, radius)
            yield pa.record_batch({"u": u, "v": v})

    return cells.mapInArrow(run, "u long, v long")


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = HELD_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells and fingerprints of rows sorted by cell, in portions of at least ``rows`` that part no cell."""
    cells, prints = np.zeros((2, 0), np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch["cell"].to_numpy()])
        prints = np.concatenate([prints, batch["print"].to_numpy()])
        complete = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if complete >= rows:
            yield cells[:complete], prints[:complete]
            cells, prints = cells[complete:], prints[complete:]
    if len(cells):
        yield cells, prints


def near_duplicates(df: DataFrame, id_col: str, text_col: str, run_dir: str,
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``df``: its id, ``fingerprint`` in hexadecimal digits, and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and component_id is
    the smallest id that links reach. Equal texts, repeated rows and texts without words (null, empty
    or white space) have equal fingerprints and so are linked. A row with a null id takes part, but
    null is never a component's name unless all of its ids are null.
    """
    rows = write_table(fingerprints(df, id_col, text_col, shingle_words), f"{run_dir}/prints")
    distinct = write_table(rows.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")), f"{run_dir}/distinct")
    links = connected_components(near_links(distinct, radius), run_dir)
    linked = distinct.join(links.withColumnRenamed("node", "print"), "print")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    named = linked.join(lowest, "component").select("print", "lowest")
    names = distinct.join(named, "print", "left").select(
        "print", F.coalesce("lowest", "first").alias("component_id"), (F.col("copies") * HOT_SHARE > rows.count()).alias("hot"))
    # Fewer than HOT_SHARE fingerprints can be hot, so their names are broadcast and their rows stay where they are.
    marked = rows.join(F.broadcast(names.where("hot")), "print", "left")
    spread = marked.where("hot is null").select("id", "print").join(names.where("not hot"), "print")
    return marked.where("hot").unionByName(spread).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(df: DataFrame, id_col: str, text_col: str, run_dir: str,
               shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``df`` with one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by id and text, so an id that repeats with another text decides nothing for that
    text. Rows without an id are all kept, since no group can name them.
    """
    key = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    keyed = df.withColumn("__key", key)
    groups = write_table(near_duplicates(keyed, "__key", text_col, run_dir, shingle_words, radius), f"{run_dir}/groups")
    dropped = groups.where("__key != component_id").select("__key")
    repeated = groups.where("__key = component_id").groupBy("__key").count().where("count > 1").select("__key")
    once = keyed.join(dropped.union(repeated), "__key", "left_anti").select(df.columns)
    return once.union(keyed.join(repeated, "__key", "left_semi").select(df.columns).dropDuplicates([id_col, text_col]))
