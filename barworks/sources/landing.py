"""The typed bar landing: one row per line of a downloaded bar file.

Rows arrive with tickers as typed, dates in several layouts and occasional junk. A row is a valid
bar when its date is a real calendar day and its open, high, low, close and volume are present and
not NaN; every other row is quarantined with the reason it failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions import nan_to_null, normalize_symbol, parse_day

BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PARSED_COLUMNS = ["load_id", "line_no", "symbol", "date", "open", "high", "low", "close",
                  "adj_close", "volume", "loaded_at"]


def incomplete(c_open, c_high, c_low, c_close, c_volume):
    """True when a required bar field is missing (NaN was already turned into null)."""
    return (c_open.isNull() | c_high.isNull() | c_low.isNull() | c_close.isNull()
            | c_volume.isNull())


def landing_rows(bar_rows: DataFrame) -> DataFrame:
    """Normalise every landing row and attach ``reason`` (null for a valid bar).

    Copies of a line are kept; callers that need each line once remove them.
    """
    parsed = bar_rows.select(
        "load_id", "line_no",
        normalize_symbol(F.col("symbol")).alias("symbol"),
        parse_day(F.col("trade_date")).alias("date"),
        *[nan_to_null(F.col(c)).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        F.col("volume"),
        "loaded_at",
    )
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(incomplete(F.col("open"), F.col("high"), F.col("low"), F.col("close"),
                         F.col("volume")), F.lit("incomplete"))
    )
    return parsed.withColumn("reason", reason)


def ingest_bar_rows(bar_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the landing into valid bars and quarantined rows, each distinct line once.

    Returns ``(valid, quarantine)``; together they cover every distinct (load_id, line_no).
    """
    rows = distinct_lines(landing_rows(bar_rows))
    valid = rows.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        F.lit("landing").alias("source"), "load_id", "line_no", "reason")
    return valid, quarantine


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (load_id, line_no) of parsed rows, copies of a line being identical.

    Parsing comes first and the copies are collapsed by an aggregate, so a later filter on the
    check stays above the aggregate and each row is parsed and checked once.
    """
    others = [c for c in rows.columns if c not in ("load_id", "line_no")]
    return (rows.groupBy("load_id", "line_no").agg(F.max(F.struct(*others)).alias("_r"))
            .select("load_id", "line_no", "_r.*"))
