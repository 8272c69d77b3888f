"""Vendor multi-symbol dumps with a (field, ticker) layout, one row per cell.

A dump covers a few tickers over a date range, with every field present for every ticker and day
and NaN where the vendor has no value. Turning it into bars is a pivot of the six fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions import nan_to_null, utc_day

# The vendor's field names and the bar columns they fill.
FIELD_COLUMNS = {"Open": "open", "High": "high", "Low": "low", "Close": "close",
                 "Adj Close": "adj_close", "Volume": "volume"}
VENDOR_COLUMNS = ["dump_id", "symbol", "date", "open", "high", "low", "close", "adj_close",
                  "volume", "loaded_at"]


def normalize_vendor_quotes(quote_dumps: DataFrame) -> DataFrame:
    """One bar per (dump, symbol, UTC day) with at least one numeric cell; NaN cells become null.

    The pivot is a conditional aggregate, so partial aggregation runs before the shuffle and the
    cells of one dump never have to meet in a single task.
    """
    cells = quote_dumps.select(
        "dump_id", F.col("ticker").alias("symbol"), utc_day(F.col("ts")).alias("date"),
        "field", nan_to_null(F.col("value")).alias("value"), "loaded_at")
    bars = cells.groupBy("dump_id", "symbol", "date").agg(
        *[F.max(F.when(F.col("field") == name, F.col("value"))).alias(col)
          for name, col in FIELD_COLUMNS.items()],
        F.max("loaded_at").alias("loaded_at"))
    bars = bars.where(F.coalesce(*[F.col(c) for c in FIELD_COLUMNS.values()]).isNotNull())
    return bars.withColumn("volume", F.round("volume").cast("bigint")).select(*VENDOR_COLUMNS)
