"""Performance of strategy return series: Sharpe ratios, annualised figures, equity and drawdown.

A panel is long: (symbol, strategy, date, ret). Aggregates group by (symbol, strategy); running
figures use a cumulative window over the same keys. Flat days are returns of 0 throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import cumulative
from barworks.operators.search import PERIODS_PER_YEAR, arithmetic_sharpe, geometric_sharpe

PANEL_KEYS = ["symbol", "strategy"]


def sharpe_arithmetic(panel: DataFrame, keys=PANEL_KEYS, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """``mean / sample sd * sqrt(periods)`` per series; 0 when sd is 0, null under 2 rows."""
    return panel.groupBy(*keys).agg(arithmetic_sharpe(F.col("ret"), periods).alias("sharpe"))


def annualized(panel: DataFrame, keys=PANEL_KEYS, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Annualised return (compound), volatility (sample sd) and their ratio, per series.

    ``sharpe`` is null when the volatility is 0 or undefined. Nothing is rounded.
    """
    g = geometric_sharpe(F.col("ret"), periods)
    out = panel.groupBy(*keys).agg(g["ann_return"].alias("ann_return"),
                                   g["ann_vol"].alias("ann_vol"))
    return out.withColumn("sharpe", F.try_divide(F.col("ann_return"), F.col("ann_vol")))


def performance_table(panel: DataFrame, keys=PANEL_KEYS, periods: int = PERIODS_PER_YEAR,
                      digits: int = 4) -> DataFrame:
    """Annualised return, volatility and Sharpe per series, each rounded at the end."""
    t = annualized(panel, keys, periods)
    return t.select(*keys, *[F.round(c, digits).alias(c) for c in ["ann_return", "ann_vol", "sharpe"]])


def total_return(panel: DataFrame, keys=PANEL_KEYS) -> DataFrame:
    """Compounded return of each series, with its number of days."""
    return panel.groupBy(*keys).agg(
        (F.product(F.lit(1.0) + F.col("ret")) - F.lit(1.0)).alias("total_return"),
        F.count(F.lit(1)).alias("days"))


def equity_curve(panel: DataFrame, keys=PANEL_KEYS) -> DataFrame:
    """Growth of one unit: running product of ``1 + ret`` in date order."""
    return panel.withColumn("equity", F.product(F.lit(1.0) + F.col("ret")).over(cumulative(keys)))


def with_drawdown(panel: DataFrame, keys=PANEL_KEYS) -> DataFrame:
    """Add ``equity`` and how far it is below its peak so far, which starts at 1."""
    peak = F.greatest(F.lit(1.0), F.max("equity").over(cumulative(keys)))
    return equity_curve(panel, keys).withColumn("drawdown", F.col("equity") / peak - F.lit(1.0))


def performance_series(panel: DataFrame, keys=PANEL_KEYS) -> DataFrame:
    """Daily return, cumulative return and drawdown, the peak starting at 1."""
    return with_drawdown(panel, keys).select(
        *keys, "date", "ret", (F.col("equity") - F.lit(1.0)).alias("cum_return"), "drawdown")


def risk_table(panel: DataFrame, keys=PANEL_KEYS, *more: Column) -> DataFrame:
    """``annualized`` with each series' deepest drawdown and any further aggregates of its rows."""
    g = geometric_sharpe(F.col("ret"))
    out = with_drawdown(panel, keys).groupBy(*keys).agg(
        g["ann_return"].alias("ann_return"), g["ann_vol"].alias("ann_vol"), F.min("drawdown").alias("max_drawdown"), *more)
    sharpe = F.try_divide("ann_return", "ann_vol").alias("sharpe")
    rest = [c for c in out.columns if c not in (*keys, "ann_return", "ann_vol")]
    return out.select(*keys, "ann_return", "ann_vol", sharpe, *rest)


def drawdown_summary(series: DataFrame, keys=PANEL_KEYS, digits: int = 9) -> DataFrame:
    """The deepest drawdown of each ``performance_series``: when it began, bottomed and was made good.

    Rows without a drawdown part a series into stretches; each stretch starts with such a row, which
    is also where the stretch before it recovered. Dates are null for a series that never falls.
    """
    down = F.round("drawdown", digits) + F.lit(0.0)
    rows = series.withColumn("down", down).withColumn(
        "stretch", F.sum(F.when(F.col("down") == 0, 1).otherwise(0)).over(cumulative(keys)))
    stretches = rows.groupBy(*keys, "stretch").agg(
        F.min(F.struct("down", "date")).alias("low"), F.min(F.when(F.col("down") < 0, F.col("date"))).alias("start"),
        F.min(F.when(F.col("down") == 0, F.col("date"))).alias("level"))
    stretches = stretches.withColumn("recovery", F.lead("level").over(Window.partitionBy(*keys).orderBy("stretch")))
    worst = stretches.groupBy(*keys).agg(F.min(F.struct("low", "start", "recovery")).alias("w"))
    fell = F.col("w.low.down") < 0
    return worst.select(*keys, F.col("w.low.down").alias("max_drawdown"), F.when(fell, F.col("w.start")).alias("start_date"),
                        F.when(fell, F.col("w.low.date")).alias("trough_date"),
                        F.when(fell, F.col("w.recovery")).alias("recovery_date"))


def direction_report(predictions: DataFrame) -> DataFrame:
    """Per symbol: days, up days, right and wrong up calls, and the share of right predictions.

    ``predictions`` has symbol, ``prediction`` and ``label``, both 1 for up and 0 otherwise.
    """
    called, up = F.col("prediction") == 1, F.col("label") == 1
    return predictions.groupBy("symbol").agg(
        F.count("*").alias("days"), F.count_if(up).alias("up_days"), F.count_if(called & up).alias("true_up"),
        F.count_if(called & ~up).alias("false_up"), F.avg((called == up).cast("double")).alias("accuracy"))
