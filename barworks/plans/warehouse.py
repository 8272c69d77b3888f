"""The delivery tables of one warehouse folder, and the canonical bars derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barworks.operators.merge import bar_candidates, checked_deliveries, latest_wins
from barworks.session import new_run_dir, write_by_verdict, write_table
from barworks.sources.bar_table import write_bar_table
from barworks.sources.csv_files import parse_csv_drops
from barworks.sources.landing import ingest_bar_rows
from barworks.sources.tables import read_table


class Warehouse:
    """Lazily read delivery tables of ``data_dir`` and the plans built on them.

    ``bars`` is the canonical bar table: one row per (symbol, date), the latest delivery winning.
    ``saved`` writes a DataFrame under this run's folder in the shared checkpoint root and reads
    it back, so a result that several later steps use is computed once and survives the loss of
    executors.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job: str = "job"):
        self.spark = spark
        self.data_dir = data_dir
        self.job = job
        self._tables: dict[str, DataFrame] = {}
        self._saved: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @property
    def bar_rows(self) -> DataFrame:
        return self.table("bar_rows")

    @property
    def csv_drops(self) -> DataFrame:
        return self.table("csv_drops")

    @property
    def quote_dumps(self) -> DataFrame:
        return self.table("quote_dumps")

    @property
    def download_requests(self) -> DataFrame:
        return self.table("download_requests")

    def candidates(self) -> DataFrame:
        return bar_candidates(self.bar_rows, self.csv_drops, self.quote_dumps,
                              self.download_requests)

    def quarantine(self) -> DataFrame:
        """Every distinct rejected landing row or CSV data line with its first failing reason."""
        _, rows = ingest_bar_rows(self.bar_rows)
        _, lines = parse_csv_drops(self.csv_drops, self.download_requests)
        return rows.unionByName(lines)

    def write_deliveries(self, path: str) -> DataFrame:
        """Parse and check every delivery once, and write valid and rejected rows apart."""
        return write_by_verdict(checked_deliveries(self.bar_rows, self.csv_drops, self.quote_dumps, self.download_requests), path)

    @cached_property
    def bars(self) -> DataFrame:
        return latest_wins(bar_candidates(self.bar_rows, self.csv_drops, self.quote_dumps,
                                          self.download_requests, flagged=True))

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, self.job)

    def saved(self, name: str, df: DataFrame, partition_by: list[str] | None = None, **options: str) -> DataFrame:
        return write_table(df, f"{self.run_dir}/{name}", partition_by, **options)

    @cached_property
    def saved_bars(self) -> DataFrame:
        """The canonical bars, written once for this run in buckets of symbols."""
        return write_bar_table(self.bars, f"{self.run_dir}/bars")
