"""Spread records over weighted shards by rendezvous hashing.

Every shard bids for a record with a hash of the record's key and the shard's number; the lowest
bid wins. A new shard only ever takes records that it outbids the old ones for, so growing from n
to n + 1 equal shards moves about one record in n + 1 and none between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.numbering import running_total, with_place


def bid(keys: Sequence[str], shard: int, weight: float) -> Column:
    """The bid of one shard: exponentially distributed with rate ``weight``, lowest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11) + F.lit(0.5)) / 2.0**53
    return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))


def winning_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard that a record belongs to, 0 to len(weights) - 1.

    A shard holds a share of the records in proportion to its weight. The choice depends on the
    key columns and the weights alone: rows with equal keys share a shard, and rows whose keys are
    null are one key among others.
    """
    bids = [bid(keys, shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], run_dir: str,
                  added_weight: float = 1.0) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in it, and ``grown_shard`` after adding one shard.

    Slots number the rows of a shard from 0 without gaps, in no particular order. Every row gets a
    place: null keys, repeated rows and empty tables included. Columns of ``df`` that already have
    one of the three names are replaced.
    """
    placed = (
        df.drop("slot")
        .withColumn("shard", winning_shard(keys, weights))
        .withColumn("grown_shard", winning_shard(keys, [*weights, added_weight]))
    )
    return running_total(with_place(placed, f"{run_dir}/sharded"), "slot", ["shard"]).drop("__place")
