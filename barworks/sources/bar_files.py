"""Headed CSV bar files, one per symbol, as the studies exchange them.

Writing puts each symbol's rows, in ascending date order, into one file in its own folder
``symbol=<SYMBOL>``; reading binds columns by header name (never by position) and takes the
symbol from the folder, so reordered or extra columns are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The header the studies expect, and the bar column behind each name.
CSV_HEADER = {"Date": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close",
              "Volume": "volume"}
TYPES = {"date": "date", "open": "double", "high": "double", "low": "double", "close": "double",
         "volume": "bigint"}


class MissingColumnError(ValueError):
    """A bar file lacks one of the required columns."""


def write_bars_csv(bars: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write one headed CSV per symbol under ``path``; returns False and writes nothing when
    ``bars`` is empty. Doubles are printed in their shortest round-trip form."""
    if bars.isEmpty():
        return False
    out = bars.select("symbol", *[F.col(c).alias(name) for name, c in CSV_HEADER.items()])
    (out.repartition("symbol").sortWithinPartitions("symbol", "Date")
        .write.mode(mode).partitionBy("symbol")
        .option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path))
    return True


def read_bars_csv(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Read headed bar CSVs, binding columns by name; the symbol comes from the folder name,
    or from ``symbol`` for files outside a ``symbol=`` folder."""
    raw = (spark.read.option("header", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.csv").csv(path))
    missing = [name for name in CSV_HEADER if name not in raw.columns]
    if missing:
        raise MissingColumnError(f"bar files lack columns {missing}")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"symbol=([^/]+)/", 1)
    for _ in ("escapes of the path", "escapes of the folder's name"):
        folder = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))  # a plus sign is no space here
    sym = F.when(folder != "", folder).otherwise(F.lit(symbol))
    return raw.select(sym.alias("symbol"), *[
        F.col(f"`{name}`").cast(TYPES[c]).alias(c) for name, c in CSV_HEADER.items()])
