"""Maintaining bars, indicators and crossover positions from the landing table as a stream.

The landing table is read with Structured Streaming. Each micro-batch is validated (invalid rows
go to a quarantine), and its valid rows are upserted into the bar store, where the landing row
ranked highest by (loaded_at, load_id, line_no) wins each symbol-day. The store's commit log is
keyed by the micro-batch id, and the stream's checkpoint records which input has been read, so a
restarted stream neither loses nor applies a batch twice. Late rows and corrections change a
symbol's earlier days, so indicators and positions are recomputed for the symbols a batch touched;
a daily series is bounded by its trading history, so that recomputation stays small.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators import indicators, strategy
from barworks.operators.merge import checked_landing
from barworks.plans import incremental
from barworks.sources.tables import conform, schema_ddl


def indicator_rows(bars: DataFrame) -> DataFrame:
    """Return, simple RSI, MACD and volatility on every bar (nulls kept)."""
    b = indicators.recursive_indicators(bars.select("symbol", "date", "close"), wilder_period=None)
    b = indicators.volatility(indicators.returns(b), 20)
    b = indicators.rsi_simple(b)
    return b.select("symbol", "date", "ret", "rsi", (F.col("ema12") - F.col("ema26")).alias("macd"),
                    "volatility")


def position_rows(bars: DataFrame) -> DataFrame:
    """Position and return of the unfiltered 20/60 crossover on every bar."""
    b = indicators.returns(strategy.crossover_signal(bars.select("symbol", "date", "close")))
    b = strategy.positions(b)
    return b.select("symbol", "date", "position",
                    (F.col("position") * F.coalesce(F.col("ret"), F.lit(0.0)) + F.lit(0.0)).alias("strat_ret"))


DERIVED = {"indicators": indicator_rows, "positions": position_rows}


def _batch_writer(root: str, derived: dict):
    def write(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_batch(batch.sparkSession, root, checked_landing(conform(batch, "bar_rows")), batch_id + 1, derived)
    return write


def _as_pattern(path: str) -> str:
    """A pattern that only ``path`` matches: Spark streams from a pattern for a single file and a folder alike."""
    body, last = (re.sub(r"([\\*?\[\]{}])", r"\\\1", part) for part in (path[:-1], path[-1]))
    return body + (f"[{last}]" if last == path[-1] else last)


def stream_landing(spark: SparkSession, source: str, root: str, checkpoint: str,
                   derived: dict | None = None, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Run the landing stream from ``source`` (a parquet file of landing rows or a folder of them) into the store at ``root``; with ``available_now`` it processes what
    has landed and stops."""
    reader = spark.readStream.schema(schema_ddl("bar_rows"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(_as_pattern(source.rstrip("/")))
    writer = (stream.writeStream.foreachBatch(_batch_writer(root, DERIVED if derived is None
                                                              else derived))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streamed_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars kept by the stream, with the winning row's load id."""
    return incremental.current_bars(spark, root).withColumnRenamed("source_id", "load_id").select(
        "symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "loaded_at",
        "load_id")
