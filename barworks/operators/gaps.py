"""Holes in bar series, as date ranges to download again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import series_window


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Every date of ``bars`` with the trading days around it.

    A trading day is a date on which at least half of the symbols between their first and last bar
    have one. Columns: date, ``before`` and ``upto`` (trading days earlier, and including this date),
    ``previous`` and ``following`` (the nearest trading day on either side).
    """
    spans = bars.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = (bars.select("date", F.lit(1).alias("bars"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
            .union(spans.select("first", F.lit(0), F.lit(1), F.lit(0)))
            .union(spans.select("last", F.lit(0), F.lit(0), F.lit(1)))
            .groupBy("date").agg(*[F.sum(c).alias(c) for c in ("bars", "opened", "closed")]))
    # These windows run over one row per calendar date, whatever the number of symbols.
    w = Window.orderBy("date")
    earlier, later = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(1, Window.unboundedFollowing)
    spanning = F.sum("opened").over(w) - F.coalesce(F.sum("closed").over(earlier), F.lit(0))
    days = days.withColumn("open", 2 * F.col("bars") >= spanning)
    day, one = F.when(F.col("open"), F.col("date")), F.col("open").cast("long")
    return days.select("date", F.coalesce(F.sum(one).over(earlier), F.lit(0)).alias("before"), F.sum(one).over(w).alias("upto"),
                       F.max(day).over(earlier).alias("previous"), F.min(day).over(later).alias("following"))


def missing_ranges(bars: DataFrame) -> DataFrame:
    """(symbol, start_date, end_date, missing_days) for every gap between two bars of a symbol that
    holds trading days; ``end_date`` is exclusive."""
    calendar = trading_calendar(bars)
    after = calendar.select("date", F.col("upto"), F.col("following").alias("start_date"))
    until = calendar.select(F.col("date").alias("next"), "before", F.date_add("previous", 1).alias("end_date"))
    gaps = (bars.select("symbol", "date", F.lead("date").over(series_window()).alias("next"))
            .where(F.datediff("next", "date") > 1))
    return (gaps.join(after, "date").join(until, "next").where("before > upto")
            .select("symbol", "start_date", "end_date", (F.col("before") - F.col("upto")).alias("missing_days")))
