"""What tuned crossover rules did and say now: round trips, the latest signals, and stop-losses.

All take rows with daily signals, as ``tuned_signals`` gives them. A signal on one row is the
position over the next, so a trade is bought at the close of the row before its first held one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import cumulative, series_window
from barworks.operators.metrics import risk_table

STOP_LEVELS = (0, 5, 10, 20)


def trade_log(signals: DataFrame, strategies: dict[str, str]) -> DataFrame:
    """One row per unbroken run of held rows of each strategy, with its compounded return.

    ``strategies`` maps signal columns to strategy names. A signal that first appears on the last
    row is no trade yet; a trade whose signal is still on there is ``still_open``.
    """
    keys = ["symbol", "strategy"]
    names = F.create_map(*[F.lit(x) for pair in strategies.items() for x in pair])
    rows = (signals.unpivot(["symbol", "date", "ret"], list(strategies), "column", "signal")
            .select("symbol", names[F.col("column")].alias("strategy"), "date", "ret", "signal"))
    w = series_window(keys)
    rows = (rows.withColumn("held", F.lag("signal", 1, 0).over(w)).withColumn("bought", F.lag("date").over(w))
            .withColumn("trade", F.sum(F.when(F.col("held") == 0, 1).otherwise(0)).over(cumulative(keys))))
    return rows.where("held = 1").groupBy(*keys, "trade").agg(
        F.min("bought").alias("entry_date"), F.max("date").alias("exit_date"), F.count("*").alias("days"),
        (F.product(F.lit(1.0) + F.col("ret")) - 1).alias("trade_return"),
        (F.max_by("signal", "date") == 1).alias("still_open")).drop("trade")


def latest_signals(signals: DataFrame, signal: str = "gated") -> DataFrame:
    """Each symbol's last row: what to hold next, what was held on that day, and since when the
    signal has been the same."""
    w = series_window()
    before = F.lag(signal).over(w)
    turned = F.when(before.isNull() | (before != F.col(signal)), F.col("date"))
    rows = signals.withColumn("position", F.coalesce(before, F.lit(0))).withColumn("turned", turned)
    last = rows.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close", "short_w", "long_w", F.col(signal).alias("signal"), "position"), "date").alias("last"),
        F.max("turned").alias("since"))
    return last.select("symbol", "last.*", "since")


def stop_loss_study(signals: DataFrame, signal: str = "gated", levels=STOP_LEVELS) -> DataFrame:
    """Return, risk and number of stops per symbol and stop level in percent; level 0 never stops.

    A run of rows with the signal on is entered at its first close. From the row whose close has
    fallen by the level or more the run is flat. Within a run the lowest close so far decides that
    for every level, so the levels share all windows.
    """
    w = series_window()
    begins = (F.col(signal) == 1) & (F.lag(signal, 1, 0).over(w) == 0)
    rows = signals.withColumn("run", F.sum(F.when(begins, 1).otherwise(0)).over(cumulative()))
    in_run = Window.partitionBy("symbol", "run").orderBy("date")
    fallen = F.round(F.try_divide("close", F.first("close").over(in_run)), 9)
    low = F.when(F.col(signal) == 1, F.min("fallen").over(in_run))
    rows = rows.withColumn("fallen", fallen).withColumn("low", low).select(
        "symbol", "date", "ret", F.col(signal).alias("on"), "low",
        F.lag(signal, 1, 0).over(w).alias("was_on"), F.lag("low").over(w).alias("was_low"))
    rows = rows.withColumn("stop_pct", F.explode(F.array(*[F.lit(level) for level in levels])))

    def stopped(lowest: str):
        return F.coalesce((F.col("stop_pct") > 0) & (F.col(lowest) <= (100 - F.col("stop_pct")) / 100), F.lit(False))

    # A run's first row has not fallen, so a stop always has a row of the same run before it.
    rows = rows.select("symbol", "stop_pct", "date", (stopped("low") & ~stopped("was_low")).cast("long").alias("stop"),
                       F.when((F.col("was_on") == 1) & ~stopped("was_low"), F.col("ret")).otherwise(0.0).alias("ret"))
    keys = ["symbol", "stop_pct"]
    return risk_table(rows, keys, F.sum("stop").alias("stops"))
