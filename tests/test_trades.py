"""Trades, signals, stop-losses, drawdowns and gaps against plain Python on made-up series."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from barworks.operators import gaps, metrics, trades

DAY = dt.date(2024, 1, 1)


def made_up_signals() -> dict[str, list[tuple[float, int]]]:
    """(close, signal) per day: random runs, one symbol always held, one never, one bought on its last day."""
    chance, out = random.Random(3), {}
    for name in "ABCDE":
        close, signal, rows = 100.0, 0, []
        for _ in range(90):
            close = round(close * (1 + chance.uniform(-0.05, 0.05)), 2)
            signal = 1 - signal if chance.random() < 0.15 else signal
            rows.append((close, signal))
        out[name] = rows
    out["HELD"] = [(10.0, 1), (9.5, 1), (9.4, 1), (12.0, 1)]
    out["NEVER"] = [(10.0, 0), (11.0, 0)]
    out["LAST"] = [(10.0, 0), (11.0, 1)]
    out["WORTHLESS"] = [(0.0, 1), (0.0, 1), (1.0, 0)]
    return out


def returns_of(rows) -> list[float]:
    closes = [c for c, _ in rows]
    return [0.0] + [b / a - 1 if a else 0.0 for a, b in zip(closes, closes[1:])]


@pytest.fixture(scope="module")
def signals(spark):
    rows = [(s, DAY + dt.timedelta(i), close, ret, signal, 1 - signal, 5, 30)
            for s, series in made_up_signals().items()
            for i, ((close, signal), ret) in enumerate(zip(series, returns_of(series)))]
    return spark.createDataFrame(rows, "symbol string, date date, close double, ret double, gated int, other int, short_w int, long_w int")


def test_trade_log(signals):
    expected = {}
    for symbol, rows in made_up_signals().items():
        for name, on in (("Rule", 1), ("Opposite", 0)):
            ret, i = returns_of(rows), 0
            while i < len(rows) - 1:
                if rows[i][1] != on:
                    i += 1
                    continue
                end = i + 1
                while end < len(rows) - 1 and rows[end][1] == on:
                    end += 1
                expected[symbol, name, DAY + dt.timedelta(i)] = (
                    DAY + dt.timedelta(end), end - i, pytest.approx(math.prod(1 + r for r in ret[i + 1:end + 1]) - 1), rows[end][1] == on)
                i = end
    found = trades.trade_log(signals, {"gated": "Rule", "other": "Opposite"})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.select(
        "symbol", "strategy", "entry_date", "exit_date", "days", "trade_return", "still_open").collect()} == expected


def test_latest_signals(signals):
    found = {r.symbol: tuple(r)[1:] for r in trades.latest_signals(signals).collect()}
    for symbol, rows in made_up_signals().items():
        on = [signal for _, signal in rows]
        since = max((i for i in range(1, len(on)) if on[i] != on[i - 1]), default=0)
        assert found[symbol] == (DAY + dt.timedelta(len(rows) - 1), rows[-1][0], 5, 30, on[-1], on[-2], DAY + dt.timedelta(since))


def drawdowns(ret: list[float]) -> list[float]:
    equity, peak, out = 1.0, 1.0, []
    for r in ret:
        equity *= 1 + r
        peak = max(peak, equity)
        out.append(equity / peak - 1)
    return out


def test_stop_losses(signals):
    found = {(r.symbol, r.stop_pct): r for r in trades.stop_loss_study(signals).collect()}
    assert len(found) == 4 * len(made_up_signals())
    for (symbol, level), row in found.items():
        rows, ret = made_up_signals()[symbol], returns_of(made_up_signals()[symbol])
        kept, entry, stopped, stops = [], None, False, 0
        for close, signal in rows:
            if not signal:
                entry, stopped = None, False
            elif entry is None:
                entry = close
            elif level and entry and not stopped and round(close / entry, 9) <= 1 - level / 100:
                stopped, stops = True, stops + 1
            kept.append(int(signal and not stopped))
        earned = [0.0] + [k * r for k, r in zip(kept, ret[1:])]
        growth, sd = math.prod(1 + r for r in earned) ** (252 / len(earned)) - 1, statistics.stdev(earned) * math.sqrt(252)
        assert row.stops == stops and row.ann_return == pytest.approx(growth) and row.ann_vol == pytest.approx(sd)
        assert row.max_drawdown == pytest.approx(min(drawdowns(earned)))
        assert row.sharpe == (pytest.approx(growth / sd) if sd else None)
    assert found["HELD", 5].stops == 1 and found["WORTHLESS", 20].stops == 0


def test_drawdown_summary(spark):
    series = {"DEEPER": [0, -0.1, -0.05, 0, 0, -0.2, -0.3, -0.3, 0, -0.1], "OPEN": [-0.1, 0, -0.2, -0.1],
              "RISING": [0, 0, -1e-12], "AT_ONCE": [-0.4, 0, -0.4]}
    rows = [(s, "Rule", DAY + dt.timedelta(i), float(d)) for s, down in series.items() for i, d in enumerate(down)]
    found = metrics.drawdown_summary(spark.createDataFrame(rows, "symbol string, strategy string, date date, drawdown double"))
    def day(i):
        return DAY + dt.timedelta(i)
    assert {r.symbol: tuple(r)[2:] for r in found.collect()} == {
        "DEEPER": (-0.3, day(5), day(6), day(8)), "OPEN": (-0.2, day(2), day(2), None),
        "RISING": (0.0, None, None, None), "AT_ONCE": (-0.4, day(0), day(0), day(1))}


def test_missing_ranges(spark):
    chance = random.Random(8)
    have = {s: sorted(i for i in range(chance.randint(0, 20), chance.randint(40, 70)) if i % 7 < 5 and chance.random() < 0.7 or i % 31 == 6)
            for s in "ABCDEFG"}
    bars = spark.createDataFrame([(s, DAY + dt.timedelta(i)) for s, days in have.items() for i in days], "symbol string, date date")
    traded = [i for i in range(80) if any(i in d for d in have.values())
              and 2 * sum(i in d for d in have.values()) >= sum(d[0] <= i <= d[-1] for d in have.values())]
    expected = set()
    for symbol, days in have.items():
        for a, b in zip(days, days[1:]):
            if missing := [i for i in traded if a < i < b]:
                expected.add((symbol, DAY + dt.timedelta(missing[0]), DAY + dt.timedelta(missing[-1] + 1), len(missing)))
    found = [tuple(r) for r in gaps.missing_ranges(bars).collect()]
    assert len(found) == len(expected) > 10 and set(found) == expected


def test_direction_report(spark):
    rows = [("A", 1, 1), ("A", 1, 0), ("A", 0, 1), ("A", 0, 0), ("A", 1, 1), ("B", 0, 1)]
    found = metrics.direction_report(spark.createDataFrame(rows, "symbol string, prediction int, label int"))
    assert {tuple(r) for r in found.collect()} == {("A", 5, 3, 2, 1, 0.6), ("B", 1, 1, 0, 0, 0.0)}


def test_risk_table_of_a_portfolio_counts_dates(spark):
    rows = [("P", DAY + dt.timedelta(i), r) for i, r in enumerate([0.1, -0.5, 0.2])]
    found = metrics.risk_table(spark.createDataFrame(rows, "strategy string, date date, ret double"), ["strategy"],
                               F.count("*").alias("days")).first()
    assert found.max_drawdown == pytest.approx(-0.5) and found.days == 3
