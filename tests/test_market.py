"""Market mood, monthly regimes and past leaders against plain Python on made-up series."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from barworks.operators.ranking import ranked
from barworks.plans import walk_forward

FIRST_DAY = dt.date(2024, 1, 1)


def made_up_market() -> dict[str, list[float]]:
    """Random walks in cents; the later a symbol's name, the later it starts trading."""
    chance, out = random.Random(11), {}
    for late, name in enumerate("ABCDEF"):
        walk = [5_000]
        for _ in range(149 - 15 * late):
            walk.append(max(100, walk[-1] + chance.randint(-200, 205)))
        out[name] = [c / 100 for c in walk]
    return out


def test_ranks_of_groups_that_span_parts(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") % 50 == 0).cast("int").alias("small"), F.xxhash64("id").alias("score"), "id").repartition(7)
    with_parts = ranked(rows, ["small"], [F.desc("score")], str(tmp_path / "ranked"))
    found = with_parts.collect()
    for small in (0, 1):
        ordered = sorted((r for r in found if r.small == small), key=lambda r: -r.score)
        assert [r["rank"] for r in ordered] == list(range(1, len(ordered) + 1))
    assert len(found) == 5000


def test_leaders_by_tenths(spark, tmp_path):
    chance = random.Random(9)
    results = [(f"S{i:02}", year, round(chance.uniform(-1, 1), 1), chance.uniform(-0.5, 0.5), chance.uniform(-0.5, 0.5))
               for year, size in ((2020, 37), (2021, 4), (2022, 1)) for i in range(size)]
    frame = spark.createDataFrame(results, "symbol string, year int, train_sharpe double, total_return double, benchmark_return double")
    expected = {}
    for year in (2020, 2021, 2022):
        members = sorted((r for r in results if r[1] == year), key=lambda r: (-r[2], r[0]))
        for place, row in enumerate(members):
            expected.setdefault((year, place * 10 // len(members) + 1), []).append(row)
    found = {(r.year, r.tenth): r for r in walk_forward.leaders_next_year(frame, str(tmp_path / "leaders")).collect()}
    assert set(found) == set(expected)
    for key, members in expected.items():
        row = found[key]
        assert (row.symbols, row.beats_benchmark) == (len(members), sum(round(r[3], 9) > round(r[4], 9) for r in members))
        assert (row.mean_train_sharpe, row.mean_return, row.mean_benchmark_return) == pytest.approx(
            tuple(statistics.mean(r[i] for r in members) for i in (2, 3, 4)))
