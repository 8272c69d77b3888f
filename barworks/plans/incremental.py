"""Keeping the canonical bars and the in-sample study current, one run at a time.

Bars live in a store of symbol buckets (``symbol_store``). A run takes only deliveries landed after the last
committed point, checks them once, merges the winners into the buckets of their symbols and commits. Until
the commit is written the run has no effect, so a run that stops part-way is simply repeated; because the merge keeps the
highest-ranked candidate per symbol-day, processing a delivery twice changes nothing either.

Each stored bar says whether the run that wrote its bucket brought it. The study refresh recomputes only
symbols with such bars and keeps the other symbols' rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.merge import BAR_VALUES, BARS_COLUMNS, CANDIDATE_COLUMNS, latest_wins, rejected_lines
from barworks.operators.strategy import look_back_series
from barworks.plans import studies
from barworks.plans.symbol_store import BUCKET, SymbolStore
from barworks.plans.warehouse import Warehouse
from barworks.session import write_by_verdict, write_table

STUDY_COLUMNS = ["symbol", "strategy", "ann_return", "ann_vol", "sharpe"]


class StopRun(RuntimeError):
    """Raised on purpose to stop a run before it commits (used to exercise restarts)."""


def last_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest commit of the store at ``root``, or None before the first run."""
    return SymbolStore(spark, root).last


def _landed_after(df: DataFrame, point: int | None, until: int | None) -> DataFrame:
    """Rows landed after ``point`` and up to ``until`` (both microseconds since the epoch)."""
    cond = F.lit(True)
    if point is not None:
        cond = cond & (F.col("loaded_at") > F.timestamp_micros(F.lit(point)))
    if until is not None:
        cond = cond & (F.col("loaded_at") <= F.timestamp_micros(F.lit(until)))
    return df.where(cond)


def _merge_bars(store: SymbolStore, candidates: DataFrame, tag: str) -> tuple[dict, str, str]:
    """Rewrite the buckets of the candidates' symbols; ``fresh`` marks bars that differ from before.

    Candidates collapse to one per symbol-day first. What is stored already wins a tie, so a repeated delivery
    is not fresh. Grouping by bucket as well lets the rewrite reuse the merge's shuffle.
    """
    touched = store.touched(candidates)
    rows = latest_wins(candidates, keep_line_no=True).select(*CANDIDATE_COLUMNS)
    old = store.read("bars", touched)
    if old is None:
        return store.rewrite("bars", rows.withColumn("fresh", F.lit(True)), touched, tag)
    both = rows.withColumn("stored", F.lit(False)).unionByName(old.select(*CANDIDATE_COLUMNS, F.lit(True).alias("stored")))
    ranked = F.struct("loaded_at", "source_id", "line_no", "stored", *BAR_VALUES)
    merged = (store.with_bucket(both).repartition(max(1, len(touched)), BUCKET).groupBy(BUCKET, "symbol", "date").agg(F.max(ranked).alias("w"))
              .select(BUCKET, "symbol", "date", *[F.col(f"w.{c}").alias(c) for c in CANDIDATE_COLUMNS[2:]], (~F.col("w.stored")).alias("fresh")))
    return store.rewrite("bars", merged, touched, tag)


def _changed_symbols(spark: SparkSession, written: list[str]) -> DataFrame:
    """Symbols whose bars differ since before the runs that wrote these folders."""
    parts = [spark.read.parquet(path).where("fresh").select("symbol") for path in written]
    return reduce(DataFrame.unionByName, parts).distinct()


def merge_run(wh: Warehouse, root: str, until=None, stop_before_commit: bool = False) -> dict:
    """One incremental merge run into the bar store at ``root``.

    ``until`` (microseconds since the epoch) bounds the deliveries this run may see: the landing
    time at which it runs. Returns
    the commit it wrote, or the previous one when nothing new had landed.
    """
    spark = wh.spark
    store = SymbolStore(spark, root)
    point = store.last["point"] if store.last else None
    tables = {name: _landed_after(wh.table(name), point, until) for name in ("bar_rows", "csv_drops", "quote_dumps")}
    landed = reduce(DataFrame.unionByName, [table.select("loaded_at") for table in tables.values()])
    new_point = landed.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if new_point is None:
        return store.last
    batch = Warehouse(spark, wh.data_dir)
    batch._tables = dict(tables, download_requests=wh.download_requests)
    tag = uuid.uuid4().hex
    deliveries = batch.write_deliveries(f"{root}/deliveries/{tag}")
    rejected = f"{root}/quarantine/{tag}"
    rejected_lines(deliveries).write.parquet(rejected)
    bars = _merge_bars(store, deliveries.where("valid").drop("valid"), tag)
    if stop_before_commit:
        raise StopRun("stopped before commit")
    return store.commit(store.version + 1, {"bars": bars}, new_point, bars[2], rejected)


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars table of the last commit."""
    bars = SymbolStore(spark, root).read("bars")
    if bars is None:
        raise FileNotFoundError(f"no committed bars under {root}")
    return bars.select(*BARS_COLUMNS)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of all committed runs; what a run left that stopped before its commit is not read."""
    log = SymbolStore(spark, root).log().where("quarantine is not null")
    return spark.read.parquet(*[row.quarantine for row in log.collect()]).distinct()


def _replace_symbols(store: SymbolStore, table: str, part: DataFrame, changed: DataFrame, tag: str) -> tuple[dict, str, str]:
    """Rewrite the buckets of ``changed`` symbols, whose rows are now those of ``part``."""
    touched = store.touched(changed)
    old = store.read(table, touched)
    if old is not None:
        part = old.join(changed, "symbol", "left_anti").unionByName(part.select(*old.columns))
    return store.rewrite(table, part, touched, tag)


def refresh_study(spark: SparkSession, bars_root: str, study_root: str,
                  as_of: str = studies.DEFAULT_AS_OF, stop_before_commit: bool = False) -> dict | None:
    """Bring the in-sample study at ``study_root`` up to the last committed bars.

    Symbols changed by bar commits the study has not seen are recomputed and their rows replaced
    (dropped when they no longer qualify); other symbols keep their rows. The study's point is the version
    of the bars it has seen.
    """
    bars, store = SymbolStore(spark, bars_root), SymbolStore(spark, study_root)
    done = store.last["point"] if store.last else 0
    if done >= bars.version:
        return store.last
    pending = [row.written for row in bars.log().where(F.col("version") > done).select("written").collect()]
    tag = uuid.uuid4().hex
    changed = write_table(_changed_symbols(spark, pending), f"{study_root}/changed/{tag}")
    rows = bars.read("bars", bars.touched(changed)).select(*BARS_COLUMNS).join(changed, "symbol", "left_semi")
    series = write_table(look_back_series(rows, as_of), f"{study_root}/series/{tag}")
    study = _replace_symbols(store, "study", studies.full_sample_study(series).select(*STUDY_COLUMNS), changed, tag)
    if stop_before_commit:
        raise StopRun("stopped before commit")
    return store.commit(store.version + 1, {"study": study}, bars.version)


def current_study(spark: SparkSession, root: str) -> DataFrame:
    """The study table of the last commit."""
    return SymbolStore(spark, root).read("study").select(*STUDY_COLUMNS)


def yearly_cuts(wh: Warehouse, every_years: int = 1) -> list:
    """Landing-time boundaries (microseconds) at new years, to replay deliveries as runs."""
    lo, hi = (wh.bar_rows.select("loaded_at").unionByName(wh.csv_drops.select("loaded_at"))
              .unionByName(wh.quote_dumps.select("loaded_at"))
              .agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first())
    if lo is None:
        return [None]
    first = datetime.fromtimestamp(lo / 1e6, timezone.utc).year + 1
    last = datetime.fromtimestamp(hi / 1e6, timezone.utc).year
    cuts = [int(datetime(y, 1, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000
            for y in range(first, last + 1, every_years)]
    return cuts + [None]


def upsert_batch(spark: SparkSession, root: str, deliveries: DataFrame, version: int,
                 derived: dict | None = None) -> dict:
    """Merge one batch of checked deliveries (candidates with ``source`` and ``reason``) into the store as commit ``version``.

    A version that is already committed is skipped, so a replayed batch is applied once.
    ``derived`` maps a table name to a function of bars; each derived table is recomputed for
    the symbols this batch changed and kept as it was for all other symbols.
    """
    store = SymbolStore(spark, root)
    if store.version >= version:
        return store.last
    tag = uuid.uuid4().hex
    checked = write_by_verdict(deliveries, f"{root}/deliveries/{tag}")
    rejected = f"{root}/quarantine/{tag}"
    rejected_lines(checked).write.parquet(rejected)
    bars = _merge_bars(store, checked.where("valid").drop("valid"), tag)
    tables = {"bars": bars}
    if derived:
        changed = write_table(_changed_symbols(spark, [bars[2]]), f"{root}/changed/{tag}")
        fresh = spark.read.parquet(bars[2]).select(*BARS_COLUMNS).join(changed, "symbol", "left_semi")
        tables |= {name: _replace_symbols(store, name, fn(fresh), changed, tag) for name, fn in derived.items()}
    return store.commit(version, tables, written=bars[2], quarantine=rejected)


def derived_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A derived table as of the last commit."""
    table = SymbolStore(spark, root).read(name)
    if table is None:
        raise FileNotFoundError(f"no committed {name} under {root}")
    return table
