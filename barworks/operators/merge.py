"""Merging the three delivery channels into one canonical bar per symbol and day.

Every channel proposes candidate bars. For each (symbol, date) the candidate delivered last wins:
the latest ``loaded_at``, then the largest source id, then the largest line number. The winner is
found with a ``max`` over a struct that starts with that ranking, so map-side partial aggregation
collapses repeated and overlapping deliveries before the shuffle, and a symbol that is downloaded
over and over does not pile its copies into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.sources.csv_files import csv_records
from barworks.sources.landing import landing_rows
from barworks.sources.vendor import normalize_vendor_quotes

BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
CANDIDATE_COLUMNS = ["symbol", "date", *BAR_VALUES, "loaded_at", "source_id", "line_no"]
BARS_COLUMNS = ["symbol", "date", *BAR_VALUES, "loaded_at", "source_id"]


def _flag_or_filter(rows: DataFrame, valid, flagged: bool, cols) -> DataFrame:
    """Candidates of one channel: only valid rows, or (``flagged``) all rows with ``valid``.

    Keeping the flag instead of filtering lets the merge parse and check each row once: a filter
    on the check would be pushed below the parsing projection and evaluate the check twice.
    """
    if flagged:
        return rows.select(*cols, valid.alias("valid"))
    return rows.where(valid).select(*cols)


def _renamed(source: str):
    return [c if c != "source_id" else F.col(source).alias("source_id") for c in CANDIDATE_COLUMNS]


def landing_candidates(bar_rows: DataFrame, flagged: bool = False) -> DataFrame:
    """Landing rows as candidates; copies of a line may stay, the merge ignores them."""
    rows = landing_rows(bar_rows)
    return _flag_or_filter(rows, F.col("reason").isNull(), flagged, _renamed("load_id"))


def csv_candidates(csv_drops: DataFrame, download_requests: DataFrame,
                   flagged: bool = False) -> DataFrame:
    """CSV data lines as candidates."""
    rows = csv_records(csv_drops, download_requests)
    return _flag_or_filter(rows, F.col("reason").isNull(), flagged, _renamed("load_id"))


def _vendor_rows(quote_dumps: DataFrame):
    """Vendor bars, and whether each is complete: open, high, low, close and volume are present."""
    complete = F.lit(True)
    for c in ["open", "high", "low", "close", "volume"]:
        complete = complete & F.col(c).isNotNull()
    return normalize_vendor_quotes(quote_dumps).withColumn("line_no", F.lit(0)), complete


def vendor_candidates(quote_dumps: DataFrame, flagged: bool = False) -> DataFrame:
    """Vendor bars as candidates; valid when complete."""
    bars, complete = _vendor_rows(quote_dumps)
    return _flag_or_filter(bars, complete, flagged, _renamed("dump_id"))


def _checked(rows: DataFrame, source: str, source_id: str) -> DataFrame:
    return rows.select(*_renamed(source_id), F.lit(source).alias("source"), "reason")


def checked_landing(bar_rows: DataFrame) -> DataFrame:
    """Landing rows as candidates with their ``source`` and ``reason`` (null for a valid one)."""
    return _checked(landing_rows(bar_rows), "landing", "load_id")


def checked_deliveries(bar_rows: DataFrame, csv_drops: DataFrame, quote_dumps: DataFrame,
                       download_requests: DataFrame) -> DataFrame:
    """Every row of the three channels, checked like the landing's.

    Written once by verdict, they give both the candidates of a merge and the rows it rejects.
    """
    vendor, complete = _vendor_rows(quote_dumps)
    return (checked_landing(bar_rows)
            .unionByName(_checked(csv_records(csv_drops, download_requests), "csv", "load_id"))
            .unionByName(_checked(vendor.withColumn("reason", F.when(~complete, F.lit("incomplete"))), "vendor", "dump_id")))


def rejected_lines(deliveries: DataFrame) -> DataFrame:
    """The distinct rejected lines of checked deliveries, for repair and renewed download.

    A vendor cell without a value only says that a ticker did not trade, so vendor rows are none of them.
    """
    return (deliveries.where("not valid and source <> 'vendor'")
            .select("source", F.col("source_id").alias("load_id"), "line_no", "reason").distinct())


def bar_candidates(bar_rows: DataFrame, csv_drops: DataFrame, quote_dumps: DataFrame,
                   download_requests: DataFrame, flagged: bool = False) -> DataFrame:
    """Candidate bars of the three channels, in one schema (with ``valid`` when flagged)."""
    return (landing_candidates(bar_rows, flagged)
            .unionByName(csv_candidates(csv_drops, download_requests, flagged))
            .unionByName(vendor_candidates(quote_dumps, flagged)))


def _ranked():
    """The struct whose maximum is the winning candidate."""
    return F.struct("loaded_at", "source_id", "line_no", *BAR_VALUES)


def latest_wins(candidates: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """One bar per (symbol, date): the candidate ranked highest by (loaded_at, source_id, line_no).

    Candidates flagged with ``valid`` compete only when valid. With ``keep_line_no`` the winner's
    line number is kept, which an incremental merge needs to rank a stored bar against later
    candidates.
    """
    ranked = _ranked()
    if "valid" in candidates.columns:
        ranked = F.when(F.col("valid"), ranked)
    best = (candidates.groupBy("symbol", "date").agg(F.max(ranked).alias("w"))
            .where(F.col("w").isNotNull()))
    cols = [F.col("symbol"), F.col("date"), *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES],
            F.col("w.loaded_at").alias("loaded_at"), F.col("w.source_id").alias("source_id")]
    if keep_line_no:
        cols.append(F.col("w.line_no").alias("line_no"))
    return best.select(*cols)


def revision_audit(candidates: DataFrame) -> DataFrame:
    """Symbol-days with two or more distinct candidates: how many, how many closes, who won.

    A candidate is one delivery line, so a line that landed twice counts once.
    """
    distinct = candidates.groupBy("symbol", "date", "source_id", "line_no").agg(
        F.max("close").alias("close"), F.max("loaded_at").alias("loaded_at"))
    per_day = distinct.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("close").alias("distinct_closes"),
        F.max(F.struct("loaded_at", "source_id", "line_no")).alias("w"))
    return per_day.where(F.col("candidates") >= 2).select(
        "symbol", "date", "candidates", "distinct_closes",
        F.col("w.source_id").alias("winner_id"),
        (F.col("distinct_closes") > 1).alias("changed"))
