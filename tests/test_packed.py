"""Packed series: the same results as day by day, without another shuffle."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from barworks.operators import search
from barworks.operators.strategy import packed_rule_series, rule_series
from barworks.plans import studies


def test_packed_series_give_the_same_study_without_a_shuffle(spark, tmp_path, capsys):
    closes = {"A": [50 + (i * 7919 % 101) / 4 for i in range(150)], "B": [90 + i % 17 - i / 5 for i in range(120)], "C": [0.0, 2.0, 1.0]}
    rows = [(name, date(2024, 1, 1) + timedelta(days=i), close) for name, prices in closes.items() for i, close in enumerate(prices)]
    bars = spark.createDataFrame(rows[::-1], "symbol string, date date, close double")
    found = []
    for name, pack in {"days": rule_series, "packed": packed_rule_series}.items():
        pack(bars).write.parquet(f"{tmp_path}/{name}")
        series = spark.read.parquet(f"{tmp_path}/{name}")
        scores = search.score_series(series)
        best = search.best_params_full_sample(scores)
        signals = studies.tuned_signals(series, best)
        found.append([sorted(map(str, df.select(*sorted(df.columns)).collect())) for df in (scores, studies.full_sample_panel(series, best), signals)])
    assert found[0] == found[1] and len(found[0][1]) == 4 * 270
    capsys.readouterr()
    search.score_series(series).explain()
    studies.full_sample_panel(series, spark.createDataFrame([("A", 5, 30)], "symbol string, short_w int, long_w int").hint("broadcast")).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    returns = [row.ret for row in rule_series(bars.where(F.col("symbol") == "C")).orderBy("date").collect()]
    assert returns == [0.0, 0.0, -0.5]
