"""User-submitted backtest requests: validation, then one crossover backtest per request.

Each request names a symbol, a profile, two window lengths and an RSI switch. Requests on the same
symbol, profile and first date trade the same series, so returns and RSI are computed once for each
such series. Its days are then gathered into one array, which is bounded by the symbol's trading
history, and every request reads its window sums from that array: a sum is the difference of two
running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions import EXACT_SUM, normalize_symbol, times
from barworks.operators.dataset import time_split
from barworks.operators.indicators import cumulative, features, with_exact
from barworks.operators.search import arithmetic_sharpe, geometric_sharpe
from barworks.operators.strategy import RSI_LIMIT, five_year_start, rule_series

PROFILES = ("holdout", "full_sample")
SERIES = ["symbol", "profile", "from_date"]


def request_rejects(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Requests that cannot run, with the first failing check as ``reason``."""
    known = bars.select(F.col("symbol").alias("_sym")).distinct().withColumn("_known", F.lit(True))
    r = requests.withColumn("_sym", normalize_symbol(F.col("symbol")))
    r = r.join(known, "_sym", "left")
    profile_ok = F.coalesce(F.col("profile").isin(*PROFILES), F.lit(False))
    windows_bad = (F.col("short_w").isNull() | F.col("long_w").isNull() | (F.col("short_w") < 1)
                   | (F.col("short_w") >= F.col("long_w")))
    date_missing = (((F.col("profile") == "holdout") & F.col("start_date").isNull())
                    | ((F.col("profile") == "full_sample") & F.col("as_of").isNull()))
    reason = (F.when(~profile_ok, "bad_profile")
              .when(windows_bad, "bad_windows")
              .when(date_missing, "missing_date")
              .when(F.col("_known").isNull(), "unknown_symbol"))
    return r.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _requested_days(valid: DataFrame, bars: DataFrame) -> DataFrame:
    """Per series that a request names: ``days``, an array of (date, total, ret, rsi) in date order.

    ``total`` is the exact running sum of closes. The holdout profile trades the test slice of the
    feature rows, the other one all rows.
    """
    rows = (bars.join(valid.select(*SERIES).distinct(), "symbol").where("date >= from_date")
            .select(*SERIES, "date", "close"))
    feats = features(rows.where("profile = 'holdout'"), start=None, keys=SERIES)
    test = time_split(feats, keys=SERIES).where("split = 'test'")
    columns = [*SERIES, "date", "close", "ret", "rsi"]
    series = test.select(*columns).unionByName(
        rule_series(rows.where("profile = 'full_sample'"), SERIES).select(*columns))
    total = F.sum("_px").over(cumulative(SERIES)).cast(EXACT_SUM)
    return with_exact(series, SERIES).withColumn("total", total).groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(F.struct("date", "total", "ret", "rsi"))).alias("days"))


def _return_on(day: Column, i: Column) -> Column:
    """(date, strat_ret) of day ``i``: its return if the request's signal was on the day before."""
    def window_sum(n: str) -> Column:
        def total(at: Column) -> Column:
            return F.coalesce(F.get("days", at)["total"], F.lit(0).cast(EXACT_SUM))
        return (total(i - 1) - total(i - 1 - F.col(n))).cast(EXACT_SUM)

    above = (i >= F.col("long_w")) & (
        times(window_sum("short_w"), F.col("long_w")) > times(window_sum("long_w"), F.col("short_w")))
    calm = ~F.coalesce("use_rsi", F.lit(False)) | F.coalesce(F.get("days", i - 1)["rsi"] < RSI_LIMIT, F.lit(False))
    return F.struct(day["date"].alias("date"), F.when(above & calm, day["ret"]).otherwise(0.0).alias("strat_ret"))


def request_returns(requests: DataFrame, rejects: DataFrame, bars: DataFrame) -> DataFrame:
    """(request_id, symbol, profile, date, strat_ret): each valid request's daily strategy returns.

    A request without usable rows has one row without a date. ``rejects`` comes from
    ``request_rejects``.
    """
    first = F.when(F.col("profile") == "holdout", F.col("start_date")).otherwise(five_year_start(F.col("as_of")))
    valid = requests.join(rejects, "request_id", "left_anti").select(
        "request_id", normalize_symbol(F.col("symbol")).alias("symbol"), "profile",
        first.alias("from_date"), "short_w", "long_w", "use_rsi")
    return valid.join(_requested_days(valid, bars), SERIES, "left").select(
        "request_id", "symbol", "profile", F.inline_outer(F.transform("days", _return_on)))


def run_requests(requests: DataFrame, rejects: DataFrame, bars: DataFrame, digits: int = 4) -> DataFrame:
    """One row per valid request: (request_id, symbol, profile, sharpe, days)."""
    r = F.col("strat_ret")
    g = geometric_sharpe(r)
    per = request_returns(requests, rejects, bars).groupBy("request_id", "symbol", "profile").agg(
        arithmetic_sharpe(r).alias("arithmetic"), F.bool_or(r != 0).alias("traded"),
        g["ann_return"].alias("ann_return"), g["ann_vol"].alias("ann_vol"), F.count("date").alias("days"))
    geometric = F.when(F.col("traded"), F.round(F.try_divide("ann_return", "ann_vol"), digits))
    sharpe = F.when(F.col("profile") == "holdout", F.col("arithmetic")).otherwise(geometric)
    return per.select("request_id", "symbol", "profile", sharpe.alias("sharpe"), "days")
