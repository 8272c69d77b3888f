"""Moving-average crossovers of one series in NumPy, for passes that try many pairs or a pair per series.

A daily series is bounded by its trading history, so one series at a time fits any task.
"""

from __future__ import annotations

import math
from decimal import Context, Decimal

import numpy as np

_WIDE = Context(prec=800)  # digits enough for any double


def decimal_ticks(prices: np.ndarray) -> list[int]:
    """Prices as whole numbers of their smallest common decimal unit; each double stands for its shortest text."""
    texts = [Decimal(repr(x)) for x in prices.tolist()]
    digits = max((0, *(-p.as_tuple().exponent for p in texts)))
    return [int(p.scaleb(digits, _WIDE)) for p in texts]


def whole_prices(prices: np.ndarray, factor: int) -> np.ndarray:
    """``decimal_ticks`` as an array whose sums times ``factor`` stay exact.

    A decimal of at most 15 digits that gives back the double is its shortest text. Other prices become Python integers.
    """
    most = min(10 ** 15, 2 ** 62 // max(factor, len(prices), 1))
    for digits in range(9):
        ticks = np.rint(prices * 10.0 ** digits)
        if not (np.abs(ticks) < most).all():
            break
        if (ticks / 10.0 ** digits == prices).all():
            return ticks.astype(np.int64)
    return np.array(decimal_ticks(prices), dtype=object)


def above(close: np.ndarray, shorts: np.ndarray, longs: np.ndarray) -> np.ndarray:
    """Per pair and row: whether the short average is strictly above the long one, both over full windows.

    Averages are whole numbers in units that all window lengths divide, so each length is averaged once and a pair only compares.
    """
    pairs = list(zip(shorts.tolist(), longs.tolist()))
    lengths = {n for pair in pairs for n in pair}
    unit = math.lcm(*lengths)
    total = np.concatenate([[0], np.cumsum(whole_prices(close, unit))])
    means = {n: (total[n:] - total[:-n]) * (unit // n) for n in lengths}
    higher = np.zeros((len(pairs), len(close)), dtype=bool)
    for found, (short, long) in zip(higher, pairs):
        first = max(short, long)
        if first <= len(close):
            np.greater(means[short][first - short:], means[long][first - long:], out=found[first - 1:])
    return higher


def day_before(signals: np.ndarray) -> np.ndarray:
    """Today's positions: yesterday's signals, flat on the first row."""
    held = np.zeros_like(signals)
    held[:, 1:] = signals[:, :-1]
    return held
