"""Days and numbers as text: what counts as valid, and that checking them stays cheap. All texts are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from barworks.functions import parse_day
from barworks.sources.csv_files import csv_records

DAY = dt.date(2024, 2, 29)
DAYS = {"2024-02-29": DAY, " \t2024-02-29\r\n": DAY, "2024-02-29 00:00:00-05:00 ": DAY, "2024-02-29 ": DAY, "2023-02-29": None, "2024-2-29": None,
        "2024-02-2T": None, "2024-02-29T": None, "2024-02-29  ": None, "": None}
NUMBERS = {"1.5": None, "-.5e3": None, "": None, "7\r": None, "1.5x": "bad_number", "NaN": "bad_number", "\r": "bad_number", "7\r\r": "bad_number"}


def drops(spark):
    """One file with a line for each of NUMBERS, as adjusted close."""
    loaded = dt.datetime(2024, 3, 1)
    lines = ["Date,Open,High,Low,Close,Volume,Adj Close", *[f"2024-02-29,1,2,.5,1e0,100.0,{text}" for text in NUMBERS]]
    rows = [(1, i, line, loaded) for i, line in enumerate(lines)]
    requests = spark.createDataFrame([(1, " abc ")], "request_id long, ticker string")
    return csv_records(spark.createDataFrame(rows, "load_id long, line_no int, line string, loaded_at timestamp"), requests)


def test_days_with_white_space_and_times(spark):
    rows = spark.createDataFrame([(text,) for text in DAYS], "text string").select("text", parse_day(F.col("text")).alias("day"))
    assert {r.text: r.day for r in rows.collect()} == DAYS


def test_numbers_of_csv_lines(spark):
    found = {r.line_no: r.reason for r in drops(spark).collect()}
    assert [found[i + 1] for i in range(len(NUMBERS))] == list(NUMBERS.values())


def test_lines_are_checked_by_compiled_code_and_days_without_trimming(spark, capsys):
    drops(spark).where(F.col("date") >= "2021-01-01").explain()
    plan = capsys.readouterr().out
    assert "RLIKE" in plan and "exists(" not in plan and "transform(" not in plan
    assert "regexp_extract(trim(" not in plan
