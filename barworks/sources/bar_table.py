"""The canonical bars as a bucketed table, checked while it is written.

Rows of a symbol lie in one bucket in date order. Jobs that read the table need no shuffle for windows,
joins and sums by symbol, however many of them follow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from barworks.sources.tables import SchemaError

NEEDED = ["symbol", "date", "open", "high", "low", "close", "volume"]


class RepeatedBarError(ValueError):
    """A symbol has two bars of one day, or a bar lacks its symbol or date."""


def write_bar_table(bars: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Write ``bars`` to the new folder ``path`` in buckets of symbols, and return the table.

    Raises SchemaError before the write if a needed column is missing. Repeated and missing (symbol, date) keys are counted as the rows
    pass by, without a job of their own, and raise RepeatedBarError. ``buckets`` defaults to the session's shuffle
    partitions, which later jobs by symbol then match.
    """
    missing = [c for c in NEEDED if c not in bars.columns]
    if missing:
        raise SchemaError(f"bars lack columns {missing}")
    spark = bars.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    day = Window.partitionBy("symbol").orderBy("date")
    repeats = F.lag("date").over(day) == F.col("date")
    seen = Observation()
    checked = (bars.repartition(buckets, "symbol").withColumn("_repeats", repeats)
               .observe(seen, F.count_if("_repeats").alias("repeated"), F.count_if(F.expr("symbol is null or date is null")).alias("unnamed"))
               .drop("_repeats"))
    # Buckets can only be declared through the catalog. The entry goes again once the table is resolved; the files stay.
    name = f"bars_{uuid.uuid4().hex}"
    checked.write.bucketBy(buckets, "symbol").sortBy("symbol", "date").option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    found = seen.get
    if found["repeated"] or found["unnamed"]:
        raise RepeatedBarError(f"{found['repeated']} repeated and {found['unnamed']} unnamed bars in {path}")
    return table
