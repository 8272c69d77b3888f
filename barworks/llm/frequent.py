"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000  # a key is frequent if it has more than one in so many rows


def join_frequent_apart(rows: DataFrame, table: DataFrame, keys: list[str], copies: str, total: int) -> DataFrame:
    """``rows`` inner-joined with ``table``, which has each key once and says in ``copies`` how many rows have it.

    Fewer than FREQUENT keys can hold more than one in FREQUENT of all ``total`` rows: these few are
    broadcast, so their rows stay where they are. Only rows of other keys meet by a shuffle.
    """
    often = F.col(copies) * FREQUENT > total
    few = F.broadcast(table.where(often))
    return rows.join(few, keys).unionByName(
        rows.join(few.select(*keys), keys, "left_anti").join(table.where(~often), keys))
