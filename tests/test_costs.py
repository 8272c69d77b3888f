"""Strategies after trading fees, against plain Python on made-up prices."""

import math
import statistics

import pytest

from barworks.operators import search
from barworks.operators.strategy import look_back_series
from barworks.plans import costs
from tests.test_search import bars, made_up_closes, returns_of, wilder_rsi


def positions(closes, pair=None, rsi=None) -> list[bool]:
    ticks, out = [round(c * 100) for c in closes], [False]
    for i in range(1, len(closes)):
        above = pair is None or i >= pair[1] and pair[1] * sum(ticks[i - pair[0]:i]) > pair[0] * sum(ticks[i - pair[1]:i])
        out.append(above and (rsi is None or rsi[i - 1] is not None and rsi[i - 1] < 75))
    return out


def figures(closes, held, fee) -> tuple[int, float, float]:
    """Trades, annual return and Sharpe of the positions after the fee."""
    trades = [i for i in range(1, len(held)) if held[i] != held[i - 1]]
    r = [ret if h else 0.0 for ret, h in zip(returns_of(closes), held)]
    for i in trades:
        r[i] = (1 + r[i]) * (1 - fee / 10_000) - 1
    growth = math.prod(1 + x for x in r) ** (252 / len(r)) - 1
    return len(trades), growth, growth / (statistics.stdev(r) * math.sqrt(252)) if any(r) else None


def test_cost_study_equals_plain_python(bars, tmp_path):
    look_back_series(bars, "2025-12-31").write.parquet(f"{tmp_path}/series")
    series = bars.sparkSession.read.parquet(f"{tmp_path}/series")
    scores = search.score_series(series)
    best = search.best_params_full_sample(scores)
    found = {(r.symbol, r.strategy, r.fee_bps): r for r in costs.cost_study(series, scores, best).collect()}
    closes = made_up_closes()["WALK"]
    rsi = wilder_rsi(closes)
    tuned = next((r.short_w, r.long_w) for r in best.collect() if r.symbol == "WALK")
    assert {symbol for symbol, *_ in found} == {"WALK"} and len(found) == 5 * 4
    for fee in costs.FEES:
        scored = {pair: figures(closes, positions(closes, pair, rsi), fee) for pair in search.grid_pairs()
                  if any(positions(closes, pair, rsi))}
        again = min(scored, key=lambda pair: (-round(scored[pair][2], 4), pair[1], pair[0]))
        expected = {"Default(20/60)": ((20, 60), positions(closes, (20, 60))), "Optimized_MA": (tuned, positions(closes, tuned)),
                    "Optimized+RSI": (tuned, positions(closes, tuned, rsi)), "Benchmark": ((None, None), positions(closes)),
                    costs.RETUNED: (again, positions(closes, again, rsi))}
        for strategy, (pair, held) in expected.items():
            row = found["WALK", strategy, fee]
            assert (row.short_w, row.long_w) == pair
            assert (row.trades, row.ann_return, row.sharpe) == pytest.approx(figures(closes, held, fee), abs=1e-9)
    assert found["WALK", costs.RETUNED, 0].sharpe == pytest.approx(found["WALK", "Optimized+RSI", 0].sharpe)
