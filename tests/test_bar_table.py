"""The bucketed bars table: its checks, and plans that need no shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barworks.operators import indicators, strategy
from barworks.sources.bar_table import RepeatedBarError, write_bar_table
from barworks.sources.tables import SchemaError
from tests.frames import spark_rows

DAY = dt.date(2024, 1, 1)
SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint"


def bars(spark, days=range(90), symbols=("AAA", "BBB", "CCC")):
    rows = [(s, None if i is None else DAY + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.0 + (i or 0) % 7, 10) for s in symbols for i in days]
    return spark.createDataFrame(rows, SCHEMA)


def test_windows_by_symbol_need_no_shuffle(spark, tmp_path):
    df = bars(spark)
    table = write_bar_table(df, f"{tmp_path}/bars")
    assert spark_rows(table) == spark_rows(df)
    for job in (indicators.returns, strategy.crossover_signal, lambda b: b.groupBy("symbol").agg(F.max("date"))):
        result = job(table)
        assert spark_rows(result) == spark_rows(job(df))
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in job(df)._jdf.queryExecution().executedPlan().toString()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("bars_")]


@pytest.mark.parametrize("days", [[0, 1, 1], [0, None]])
def test_repeated_and_missing_keys_raise(spark, tmp_path, days):
    with pytest.raises(RepeatedBarError):
        write_bar_table(bars(spark, days), f"{tmp_path}/bars")


def test_missing_columns_raise_before_anything_is_written(spark, tmp_path):
    with pytest.raises(SchemaError, match="volume"):
        write_bar_table(bars(spark).drop("volume"), f"{tmp_path}/bars")
    assert not (tmp_path / "bars").exists()


def test_no_bars(spark, tmp_path):
    assert write_bar_table(bars(spark, []), f"{tmp_path}/bars").isEmpty()
