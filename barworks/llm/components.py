"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.session import write_table


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node next to it."""
    both = links.union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = down.groupBy("u").agg(F.min("v").alias("m"))
    others = down.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), "m")
    return others.union(lowest).toDF("u", "v").distinct()


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """Return (node, component) for every node of ``links``, component being its smallest node.

    ``links`` has two columns of one orderable type; self-links and repeats do no harm. The two
    star steps alternate until every node points straight at the smallest node it can reach,
    which takes a few steps even for long chains. Each step is written under ``run_dir``.
    """
    current = write_table(links.toDF("u", "v").where("u <> v").distinct(), f"{run_dir}/links-0")
    seen, step = None, 0
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
        seen, step = state, step + 1
        current = write_table(_small_star(_large_star(current)), f"{run_dir}/links-{step}")
