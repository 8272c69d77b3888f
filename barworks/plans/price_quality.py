"""How far prices themselves mislead the in-sample study: impossible closes, and dividends that closes leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators.indicators import series_window
from barworks.operators.metrics import PANEL_KEYS, annualized
from barworks.operators.search import geometric_sharpe
from barworks.plans.studies import FULL_SAMPLE_STRATEGIES, tuned_signals

BAD = "close <= 0 or close > high or close < low"


def without_bad_bars(bars: DataFrame, bad: DataFrame) -> DataFrame:
    """The possible bars of those symbols that have rows in ``bad``; no other symbol's results can change."""
    return bars.where(f"not ({BAD})").join(bad.select("symbol").distinct(), "symbol", "left_semi")


def price_distortion(panel: DataFrame, clean_panel: DataFrame, bad: DataFrame) -> DataFrame:
    """Each strategy's figures as they are, beside those without the bars in ``bad``.

    ``clean_panel`` holds the symbols of ``bad`` alone; all others keep their figures. A symbol may occur in one panel only,
    since either can leave it without a pair that scores.
    """
    counts = bad.groupBy("symbol").agg(F.count("*").alias("bad_bars"))
    figures = ["ann_return", "sharpe"]
    cleaned = annualized(clean_panel).select(*PANEL_KEYS, *[F.col(c).alias(f"clean_{c}") for c in figures])
    both = annualized(panel).join(cleaned, PANEL_KEYS, "full").join(counts, "symbol", "left")
    clean = [F.when(F.col("bad_bars").isNull(), F.col(c)).otherwise(F.col(f"clean_{c}")).alias(f"clean_{c}") for c in figures]
    return both.select(*PANEL_KEYS, F.coalesce("bad_bars", F.lit(0)).alias("bad_bars"), *figures, *clean)


def with_total_return(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``total``, the daily return with dividends, and whether it is ``adjusted``.

    It is the change of the adjusted close where both days' come from one delivery. Deliveries adjust to different dates, so
    elsewhere the plain return stands.
    """
    w = series_window()
    rows = series.join(bars.select("symbol", "date", "adj_close", "source_id"), ["symbol", "date"])
    change = F.try_divide("adj_close", F.lag("adj_close").over(w)) - F.lit(1.0)
    rows = rows.withColumn("total", F.when(F.col("source_id") == F.lag("source_id").over(w), change))
    return (rows.withColumn("adjusted", F.col("total").isNotNull()).withColumn("total", F.coalesce("total", "ret"))
            .drop("adj_close", "source_id"))


def dividend_study(series: DataFrame, best: DataFrame, bars: DataFrame) -> DataFrame:
    """The in-sample strategies with and without dividends. Signals and pairs come from plain closes either way."""
    signals = tuned_signals(with_total_return(series, bars), best).withColumn("always", F.lit(1))
    days = []
    for signal, name in zip(["default", "tuned", "gated", "always"], FULL_SAMPLE_STRATEGIES):
        held = F.lag(signal, 1, 0).over(series_window())
        days.append(F.struct(F.lit(name).alias("strategy"), (held * F.col("ret")).alias("r"), (held * F.col("total")).alias("t")))
    rows = signals.select("symbol", "adjusted", F.array(*days).alias("days")).select("symbol", "adjusted", F.inline("days"))
    plain, total = geometric_sharpe(F.col("r")), geometric_sharpe(F.col("t"))
    found = rows.groupBy(*PANEL_KEYS).agg(
        F.count_if("adjusted").alias("adjusted_days"), *[c.alias(name) for name, c in plain.items()],
        *[c.alias(f"total_{name}") for name, c in total.items()])
    return found.select(*PANEL_KEYS, "adjusted_days", "ann_return", F.try_divide("ann_return", "ann_vol").alias("sharpe"),
                        "total_ann_return", F.try_divide("total_ann_return", "total_ann_vol").alias("total_sharpe"))
