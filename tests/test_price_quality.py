"""Impossible closes and dividends in the in-sample study, against plain Python on made-up prices."""

import datetime as dt
import math
import statistics

import pytest

from barworks.operators import search
from barworks.operators.strategy import look_back_series
from barworks.plans import price_quality, studies
from tests.test_search import held_returns, made_up_closes, returns_of, wilder_rsi

FIRST_DAY = dt.date(2024, 1, 1)


def figures(r: list[float]) -> tuple[float, float]:
    growth = math.prod(1 + x for x in r) ** (252 / len(r)) - 1
    return growth, growth / (statistics.stdev(r) * math.sqrt(252))


def study(bars, path):
    """The written series of the in-sample study and its best pairs."""
    look_back_series(bars, "2025-12-31").write.parquet(path)
    series = bars.sparkSession.read.parquet(path)
    return series, search.best_params_full_sample(search.score_series(series))


def test_bad_closes_are_left_out_for_their_symbols_alone(spark, tmp_path):
    walk = made_up_closes()["WALK"]
    spoilt = walk[:70] + [0.01] + walk[70:100] + [9_999.0] + walk[100:]      # below its low, above its high
    negative = walk[:-1] + [-walk[-1]]
    rows = [(symbol, FIRST_DAY + dt.timedelta(i), 5_000.0, 0.5 if symbol == "SPOILT" else -500.0, close)
            for symbol, closes in {"GOOD": walk, "SPOILT": spoilt, "NEGATIVE": negative}.items() for i, close in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, date date, high double, low double, close double")
    bad = bars.where(price_quality.BAD)
    clean_bars = price_quality.without_bad_bars(bars, bad)
    assert {r.symbol: r["count"] for r in clean_bars.groupBy("symbol").count().collect()} == {"SPOILT": len(walk), "NEGATIVE": len(walk) - 1}
    panels = [studies.full_sample_panel(*study(b, f"{tmp_path}/{n}")) for n, b in enumerate([bars, clean_bars])]
    found = {(r.symbol, r.strategy): r for r in price_quality.price_distortion(*panels, bad).collect()}
    assert len(found) == 3 * 4
    for strategy in studies.FULL_SAMPLE_STRATEGIES:
        good, mended = found["GOOD", strategy], found["SPOILT", strategy]
        assert (good.bad_bars, mended.bad_bars, found["NEGATIVE", strategy].bad_bars) == (0, 2, 1)
        assert (good.clean_ann_return, good.clean_sharpe) == (good.ann_return, good.sharpe)
        assert (mended.clean_ann_return, mended.clean_sharpe) == pytest.approx((good.ann_return, good.sharpe))
    assert (found["SPOILT", "Benchmark"].ann_return, found["SPOILT", "Benchmark"].sharpe) == pytest.approx(figures(returns_of(spoilt)))
    below_zero = found["NEGATIVE", "Benchmark"]
    assert (below_zero.ann_return, below_zero.sharpe) == (None, None)
    assert below_zero.clean_ann_return == pytest.approx(figures(returns_of(walk[:-1]))[0])


def test_dividends_count_within_a_delivery(spark, tmp_path):
    closes = made_up_closes()["WALK"]
    source = [i // 40 for i in range(len(closes))]
    adjusted = [None if i % 17 == 5 else 0.0 if i == 30 else c * (0.9 + i / 2000) for i, c in enumerate(closes)]
    rows = [("WALK", FIRST_DAY + dt.timedelta(i), *values) for i, values in enumerate(zip(closes, adjusted, source))]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double, adj_close double, source_id long")
    series, best = study(bars, f"{tmp_path}/series")
    plain, total, days = returns_of(closes), returns_of(closes), 0
    for i in range(1, len(closes)):
        if source[i] == source[i - 1] and adjusted[i] is not None and adjusted[i - 1]:
            total[i], days = adjusted[i] / adjusted[i - 1] - 1, days + 1
    pair = best.select("short_w", "long_w").first()
    rsi = wilder_rsi(closes)
    held = {"Default(20/60)": held_returns(closes, 20, 60), "Optimized_MA": held_returns(closes, *pair),
            "Optimized+RSI": held_returns(closes, *pair, rsi), "Benchmark": plain}
    found = {r.strategy: r for r in price_quality.dividend_study(series, best, bars).collect()}
    assert set(found) == set(held) and 0 < days < len(closes) - 10
    for strategy, earned in held.items():
        with_dividends = [t if e else 0.0 for t, e in zip(total, earned)] if strategy != "Benchmark" else total
        row = found[strategy]
        assert row.adjusted_days == days
        assert (row.ann_return, row.sharpe) == pytest.approx(figures(earned))
        assert (row.total_ann_return, row.total_sharpe) == pytest.approx(figures(with_dividends))
