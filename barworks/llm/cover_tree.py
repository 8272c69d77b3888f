"""Near-duplicate embeddings, found exactly by walking pairs of cover trees.

A cover tree nests balls: the children of a node lie in balls of half its radius. Two nodes whose
balls are further apart than the wanted distance cannot hold a pair, so the walk drops them with all
that lies below. Groups too large for one task are cut into parts, and every two parts are walked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.components import connected_components
from barworks.llm.numbering import PLACE, with_place
from barworks.session import write_table

PART_ROWS = 2048     # vectors in one tree
BLOCK = 256
SLACK = 1e-9         # added to bounds for rounding; pairs are decided by their cosine alone


@dataclass
class Node:
    """Balls around ``points``; ``below`` holds the node inside each ball of more than one point."""

    points: np.ndarray
    radii: np.ndarray
    below: dict[int, Node]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _cover(unit: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres no closer than ``radius``, the first vector among them; each vector's centre and distance."""
    centres: list[int] = []
    owner, distance = np.zeros(len(unit), np.int64), np.zeros(len(unit))
    for start in range(0, len(unit), BLOCK):
        block = np.arange(start, min(start + BLOCK, len(unit)))
        near = np.full(len(block), np.inf)
        if centres:
            apart = _apart(unit[block], unit[centres])
            owner[block], near = apart.argmin(1), apart.min(1)
        among = _apart(unit[block], unit[block])
        for i in range(len(block)):
            if near[i] > radius:
                closer = among[i] < near
                closer[i], near[i] = True, 0.0
                near[closer], owner[block[closer]] = np.minimum(among[i], near)[closer], len(centres)
                centres.append(int(block[i]))
        distance[block] = near
    return np.array(centres), owner, distance


def build_tree(unit: np.ndarray, points: np.ndarray, radius: float = 2.0) -> Node:
    """The cover tree of unit[points], all of which lie within ``radius`` of the first."""
    if radius < SLACK:
        return Node(points, np.zeros(len(points)), {})
    centres, owner, distance = _cover(unit[points], radius / 2)
    radii = np.zeros(len(centres))
    np.maximum.at(radii, owner, distance)
    order, sizes = owner.argsort(kind="stable"), np.bincount(owner, minlength=len(centres))
    ends, below = np.cumsum(sizes), {}
    for i in np.flatnonzero(sizes > 1):
        inside = order[ends[i] - sizes[i]:ends[i]]
        inside = np.append(centres[i], inside[inside != centres[i]])
        below[int(i)] = build_tree(unit, points[inside], radius / 2)
    return Node(points[centres], radii, below)


def near_pairs(unit: np.ndarray, left: Node, right: Node, cosine: float):
    """Yield (points, points, matrix of links) for blocks that hold all pairs with ``cosine`` or more.

    No pair occurs twice. With one tree on both sides each pair occurs in one order only.
    """
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    waiting = [(left, right)]
    while waiting:
        a, b = waiting.pop()
        cosines = unit[a.points] @ unit[b.points].T
        bound = reach + a.radii[:, None] + b.radii
        close = np.sqrt(np.maximum(0, 2 - 2 * cosines)) <= bound
        if a is b:
            close = np.triu(close)
        leaf_a, leaf_b = (np.array([i not in n.below for i in range(len(n.points))]) for n in (a, b))
        links = close & (cosines >= cosine) & leaf_a[:, None] & leaf_b
        if a is b:
            np.fill_diagonal(links, False)
        if links.any():
            yield a.points, b.points, links
        close[np.ix_(leaf_a, leaf_b)] = False
        for i, j in zip(*np.nonzero(close)):
            waiting.append(tuple(
                n.below.get(int(k)) or Node(n.points[k:k + 1], np.zeros(1), {}) for n, k in ((a, i), (b, j))))


def link_part(table: pa.Table, cosine: float) -> pa.Table:
    """Links of one pair of parts: (u, null, n) counts n links of u, and rows (u, v, 0) join what is linked."""
    node, copies, side = (table[c].to_numpy() for c in ("node", "copies", "side"))
    vectors = table["vector"].combine_chunks()
    values = np.asarray(vectors.flatten(), np.float64).reshape(len(node), -1)
    unit = values / np.sqrt((values / np.abs(values).max(1, keepdims=True)) ** 2 @ np.ones((values.shape[1], 1))) \
        / np.abs(values).max(1, keepdims=True)
    trees = [build_tree(unit, np.flatnonzero(side == s)) for s in np.unique(side)]
    degree, label = np.zeros(len(node), np.int64), np.arange(len(node))
    joined: list[tuple[int, int]] = []
    for a, b, links in near_pairs(unit, trees[0], trees[-1], cosine):
        degree[a] += links @ copies[b]
        degree[b] += copies[a] @ links
        for i in np.flatnonzero(links.any(1)):
            others = b[links[i]]
            found, first = np.unique(label[others], return_index=True)
            new = found != label[a[i]]
            if new.any():
                joined += [(a[i], other) for other in others[first[new]]]
                label[np.isin(label, found[new])] = label[a[i]]
    counted = np.flatnonzero(degree)
    u, v = np.array(joined, np.int64).reshape(-1, 2).T
    return pa.table({"u": np.concatenate([node[counted], node[u]]),
                     "v": pa.array([None] * len(counted) + node[v].tolist(), pa.int64()),
                     "links": np.concatenate([degree[counted], np.zeros(len(u), np.int64)])})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(df: DataFrame, run_dir: str, id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """One row per row of ``df``: the id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their groups are equal and not null, they have the same number of
    components, and their cosine is at least ``cosine``. n_links counts the linked vectors,
    component_id is the smallest id that links reach, and the vector with that id is kept. Vectors
    that are null, zero or hold a null or non-finite component are linked with nothing and kept.
    Equal vectors are compared once, whatever their number; repeated rows count as linked vectors.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector"))
    able = F.col("group").isNotNull() & usable(F.col("vector"))
    classes = with_place(rows.where(able).groupBy("group", "vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), f"{run_dir}/classes").withColumnRenamed(PLACE, "node")

    sized = classes.withColumn("size", F.size("vector"))
    parts = sized.groupBy("group", "size").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = (
        sized.join(parts, ["group", "size"]).withColumn("side", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "copies", "vector", "side", "group", "size",
                F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    found = write_table(
        cells.groupBy("group", "size", "low", "high").applyInArrow(lambda table: link_part(table, cosine), "u long, v long, links long"),
        f"{run_dir}/found")
    degrees = found.where("v is null").groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("v is not null").select("u", "v"), run_dir)
    members = classes.drop("vector", "group").join(components, "node")
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    named = members.join(lowest, "component").select("node", "lowest")
    outcome = (classes.join(degrees, "node", "left").join(named, "node", "left")
               .select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("lowest", "first").alias("component_id")))
    return rows.join(outcome, ["group", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
