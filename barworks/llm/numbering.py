"""Gapless numbers and running totals over tables too large for one task.

A written table keeps its rows in a fixed place: a part of the table and a row within it. Totals
per part are summed first; each row then needs only the total of earlier parts and a running sum
within its own part. No task ever sees more than one part of a group, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.session import write_table

PLACE = "__place"


def with_place(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in its present order and read it back with the place of each row.

    The place is one increasing long; its bits from 33 upwards name the part.
    """
    return write_table(df.withColumn(PLACE, F.monotonically_increasing_id()), path)


def sorted_places(df: DataFrame, order: list[Column], path: str) -> DataFrame:
    """Like ``with_place``, with places that follow ``order`` over the whole table."""
    return with_place(df.repartitionByRange(*order).sortWithinPartitions(*order), path)


def running_total(placed: DataFrame, out: str, groups: list[str] | None = None,
                  amount: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``amount`` (default 1) over earlier rows of the same group.

    ``placed`` comes from one of the functions above; groups hold no nulls. With the default
    amount the result numbers each group's rows from 0 without gaps.
    """
    groups = groups or []
    amount = F.lit(1).cast("long") if amount is None else amount.cast("long")
    part, before = "__part", "__before"
    table = placed.withColumn(part, F.shiftright(PLACE, 33)).withColumn("__amount", amount)
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        table.groupBy(*groups, part).agg(F.sum("__amount").alias("__total"))
        .withColumn(before, F.coalesce(F.sum("__total").over(earlier), F.lit(0)))
        .drop("__total")
    )
    within = (Window.partitionBy(*groups, part).orderBy(PLACE)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (
        table.withColumn("__upto", F.sum("__amount").over(within))
        .join(offsets, [*groups, part])
        .withColumn(out, F.col(before) + F.col("__upto") - F.col("__amount"))
        .drop(part, before, "__upto", "__amount")
    )
