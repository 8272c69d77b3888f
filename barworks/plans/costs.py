"""What trading fees leave of the in-sample strategies.

A trade is a day whose position differs from the day before; its return is cut by the fee. Every fee is
an extra aggregate over the same rows, so four fees cost one pass and no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import series_window
from barworks.operators.search import annual_figures, geometric_sharpe, grid_pairs, pair_figures
from barworks.operators.strategy import DEFAULT_LONG, DEFAULT_SHORT
from barworks.plans.studies import FULL_SAMPLE_STRATEGIES, tuned_signals

FEES = (0, 10, 25, 50)  # hundredths of a percent of the traded value
RETUNED = "Retuned+RSI"
FIGURES = ["fee_bps", "ann_return", "ann_vol"]


def after_fee(ret: Column, traded: Column, fee_bps: int) -> Column:
    """A day's return after the fee, which only days with a trade pay."""
    return F.when(traded, (F.lit(1.0) + ret) * F.lit(1 - fee_bps / 10_000) - F.lit(1.0)).otherwise(ret) if fee_bps else ret


def _by_fee(rows: DataFrame, keys: list[str], fees=FEES) -> DataFrame:
    """Trades and annualised figures of each series of ``r`` and ``traded``, one row per fee."""
    figures = []
    for fee in fees:
        g = geometric_sharpe(after_fee(F.col("r"), F.col("traded"), fee))
        figures.append(F.struct(F.lit(fee).alias("fee_bps"), g["ann_return"].alias("ann_return"), g["ann_vol"].alias("ann_vol")))
    found = rows.groupBy(*keys).agg(F.count_if("traded").alias("trades"), F.array(*figures).alias("figures"))
    return found.select(*keys, "trades", F.inline("figures")).withColumn("sharpe", F.try_divide("ann_return", "ann_vol"))


def retuned(series: DataFrame, scores: DataFrame, fees=FEES, digits: int = 4) -> DataFrame:
    """For each symbol and fee, the pair with the best Sharpe after the fee, RSI filter on.

    Only pairs in ``scores`` (those that score without fees) compete. Sharpe is compared at ``digits`` places; ties go to the
    smallest long, then short window.
    """
    pair = ["symbol", "short_w", "long_w"]
    found = pair_figures(series, grid_pairs(), rsi="rsi", fees=fees).join(scores.select(*pair), pair, "left_semi")
    g = annual_figures(F.col("growth"), F.col("days"), F.col("sd"))
    figures = found.select(*pair, "trades", "fee_bps", *[c.alias(name) for name, c in g.items()]).withColumn(
        "sharpe", F.try_divide("ann_return", "ann_vol"))
    order = Window.partitionBy("symbol", "fee_bps").orderBy(F.desc_nulls_last(F.round("sharpe", digits)), F.asc("long_w"), F.asc("short_w"))
    return figures.withColumn("_k", F.row_number().over(order)).where("_k = 1").drop("_k")


def cost_study(series: DataFrame, scores: DataFrame, best: DataFrame, fees=FEES) -> DataFrame:
    """Trades, annualised return, volatility and Sharpe after fees, per symbol, strategy and fee.

    The strategies are those of the in-sample study and RETUNED, whose pair is chosen anew for each fee. ``series``,
    ``scores`` and ``best`` are that study's tables. Positions held at the end are not sold. Buy-and-hold has no pair.
    """
    w = series_window(["symbol"])
    held = tuned_signals(series, best).withColumn("always", F.lit(1))
    rules = dict(zip(["default", "tuned", "gated", "always"], FULL_SAMPLE_STRATEGIES))
    days = []
    for signal, name in rules.items():
        position = F.lag(signal, 1, 0).over(w)
        days.append(F.struct(F.lit(name).alias("strategy"), (position * F.col("ret")).alias("r"),
                             (position != F.lag(signal, 2, 0).over(w)).alias("traded")))
    rows = held.select("symbol", F.array(*days).alias("days")).select("symbol", F.inline("days"))
    pair = {"short_w": DEFAULT_SHORT, "long_w": DEFAULT_LONG}
    fixed, always = F.col("strategy") == rules["default"], F.col("strategy") == rules["always"]
    figures = _by_fee(rows, ["symbol", "strategy"], fees).join(best.select("symbol", *pair), "symbol").withColumns({
        name: F.when(fixed, F.lit(size)).when(~always, F.col(name)) for name, size in pair.items()})
    both = figures.unionByName(retuned(series, scores, fees).withColumn("strategy", F.lit(RETUNED)))
    return both.select("symbol", "strategy", "fee_bps", "short_w", "long_w", "trades", "ann_return", "ann_vol", "sharpe")
