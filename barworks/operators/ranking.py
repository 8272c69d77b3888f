"""Ranks within groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.session import write_table


def ranked(df: DataFrame, keys: list[str], order: list[Column], path: str, name: str = "rank") -> DataFrame:
    """Add each row's rank within its group of ``keys``, from 1; ``order`` must leave no ties and keys no nulls.

    The table is sorted as a whole and written to ``path``, so that rows keep their places. A group's rows lie side by side
    in one part or several; a rank is the distance to the group's first row in its part, after the rows of earlier parts.
    """
    by = [*[F.col(k) for k in keys], *order]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    placed = write_table(placed, path).withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*keys, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        *keys, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return (placed.join(starts, [*keys, "_part"]).withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))
