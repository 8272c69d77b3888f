"""Incremental merge runs and the landing stream: restarts and repeats change nothing."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barworks.operators.merge import checked_landing, landing_candidates, latest_wins
from barworks.plans import incremental
from barworks.plans.warehouse import Warehouse
from barworks.streaming import bars as streaming
from tests.frames import spark_rows

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)
SCHEMA = ("load_id bigint, line_no int, symbol string, trade_date string, open double, "
          "high double, low double, close double, adj_close double, volume bigint, "
          "loaded_at timestamp")


def landing(spark, loads):
    """Landing rows: each load re-delivers some days, later loads correct closes."""
    rows = []
    for load_id, (symbol, first_day, closes, hours) in loads.items():
        for i, c in enumerate(closes):
            day = (dt.date(2024, 1, 1) + dt.timedelta(days=first_day + i)).isoformat()
            rows.append((load_id, i + 1, symbol, day, c, c + 1, c - 1, c, None, 100,
                         T0 + dt.timedelta(hours=hours)))
    # A junk line and an incomplete line are quarantined.
    rows.append((99, 1, "aaa", "#VALUE!", 1.0, 1.0, 1.0, 1.0, None, 1, T0))
    rows.append((99, 2, "aaa", "2024-01-02", 1.0, 1.0, 1.0, None, None, 1, T0))
    return spark.createDataFrame(rows, SCHEMA)


LOADS = {
    1: ("AAA", 0, [10.0, 11.0, 12.0, 13.0], 0),
    2: (" aaa ", 2, [12.5, 13.5, 14.0], 5),
    3: ("BBB", 0, [20.0, 21.0], 1),
    4: ("AAA", 1, [11.0, 12.25], 9),
    5: ("bbb", 1, [21.5, 22.0, 23.0], 9),
}


def expected(df):
    return latest_wins(landing_candidates(df))


def empty_channels(wh, spark):
    wh._tables["csv_drops"] = spark.createDataFrame(
        [], "load_id bigint, line_no int, line string, loaded_at timestamp")
    wh._tables["quote_dumps"] = spark.createDataFrame(
        [], "dump_id bigint, loaded_at timestamp, ts timestamp, field string, ticker string, value double")
    wh._tables["download_requests"] = spark.createDataFrame(
        [], "request_id bigint, ticker string, start_date date, end_date date, "
            "requested_at timestamp, channel string, status string, message string")


def test_merge_runs_survive_stop_and_repeat(spark):
    df = landing(spark, LOADS)
    wh = Warehouse(spark, "unused")
    wh._tables["bar_rows"] = df
    empty_channels(wh, spark)
    root = tempfile.mkdtemp(prefix="store-")
    cut = int((T0 + dt.timedelta(hours=2)).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    incremental.merge_run(wh, root, cut)
    with pytest.raises(incremental.StopRun):
        incremental.merge_run(wh, root, None, stop_before_commit=True)
    assert incremental.last_commit(spark, root)["version"] == 1
    incremental.merge_run(wh, root, None)
    incremental.merge_run(wh, root, None)
    got = spark_rows(incremental.current_bars(spark, root))
    assert got == spark_rows(expected(df).select(*incremental.BARS_COLUMNS))
    assert incremental.last_commit(spark, root)["version"] == 2


def test_stream_restart_gives_batch_result(spark):
    df = landing(spark, LOADS)
    src = tempfile.mkdtemp(prefix="landing-")
    root, ckpt = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="ckpt-")
    ordered = df.orderBy(F.desc("loaded_at"))  # late rows arrive first
    parts = [ordered.where(F.col("load_id").isin(*ids)) for ids in ([4, 5], [1, 99], [2, 3])]
    parts[0].write.parquet(f"{src}/a")
    streaming.stream_landing(spark, f"{src}/a", root, ckpt, max_files_per_trigger=1)
    # More files land in the same folder; the restarted stream reads only those.
    src2 = f"{src}/a"
    parts[1].write.mode("append").parquet(src2)
    parts[2].write.mode("append").parquet(src2)
    streaming.stream_landing(spark, src2, root, ckpt, max_files_per_trigger=1)
    want = expected(df).withColumnRenamed("source_id", "load_id")
    got = streaming.streamed_bars(spark, root)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    ind = incremental.derived_table(spark, root, "indicators")
    assert spark_rows(ind) == spark_rows(streaming.indicator_rows(want).select(*ind.columns))
    # Replaying an applied batch is a no-op.
    before = incremental.last_commit(spark, root)
    incremental.upsert_batch(spark, root, checked_landing(df), 1, streaming.DERIVED)
    assert incremental.last_commit(spark, root) == before


def files_of(folder: str) -> set[str]:
    return {str(path) for path in Path(folder).rglob("*.parquet")}


def test_a_run_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    symbols = [f"S{i:03}" for i in range(40)]
    wh = Warehouse(spark, "unused")
    empty_channels(wh, spark)
    wh._tables["bar_rows"] = landing(spark, {i: (s, 0, [10.0 + i, 11.0], 0) for i, s in enumerate(symbols)})
    root = str(tmp_path)
    first = incremental.merge_run(wh, root)
    before = files_of(f"{root}/bars")
    wh._tables["bar_rows"] = wh.bar_rows.unionByName(landing(spark, {100: ("S007", 1, [50.0, 51.0], 3)}))
    second = incremental.merge_run(wh, root)
    assert len(files_of(f"{root}/bars") - before) == 1
    moved = {b for b, folder in second["tables"]["bars"].items() if folder != first["tables"]["bars"].get(b)}
    assert len(moved) == 1 and len(second["tables"]["bars"]) > 20
    bars = incremental.current_bars(spark, root)
    assert spark_rows(bars) == spark_rows(expected(wh.bar_rows).select(*bars.columns))
    changed = incremental._changed_symbols(spark, [second["written"]])
    assert [r.symbol for r in changed.collect()] == ["S007"]
    lines = {(r.source, r.load_id, r.line_no, r.reason) for r in incremental.quarantined(spark, root).collect()}
    assert lines == {("landing", 99, 1, "bad_date"), ("landing", 99, 2, "incomplete")}


def test_a_repeated_delivery_changes_no_symbol(spark, tmp_path):
    df = landing(spark, LOADS)
    incremental.upsert_batch(spark, str(tmp_path), checked_landing(df), 1)
    again = incremental.upsert_batch(spark, str(tmp_path), checked_landing(df), 2)
    assert again["version"] == 2 and incremental._changed_symbols(spark, [again["written"]]).isEmpty()


def test_streams_read_folders_with_pattern_letters_in_their_names(spark, tmp_path):
    df = landing(spark, LOADS)
    source = f"{tmp_path}/landing [a]{{b}}"
    df.write.parquet(source)
    streaming.stream_landing(spark, source, f"{tmp_path}/store", f"{tmp_path}/ckpt", derived={})
    got = streaming.streamed_bars(spark, f"{tmp_path}/store")
    assert spark_rows(got) == spark_rows(expected(df).withColumnRenamed("source_id", "load_id").select(*got.columns))
