"""Tables keyed by symbol that change a few symbols at a time.

A store keeps each of its tables in buckets of symbols. A bucket is an immutable folder, and a commit names the
current folder of every bucket. A change writes new folders for the buckets it touches and then
commits; all other buckets stay as they are. What a run wrote that stopped before its commit is never read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
BUCKET = "bucket"
COMMIT_SCHEMA = ("version long, point long, tables map<string, map<string, string>>, schemas map<string, string>, "
                 "written string, quarantine string")


class SymbolStore:
    """The store at ``root``. The number of buckets is fixed by its first commit."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root
        self.commits = f"{root}/commits"
        self.last = self._last_commit()
        self.buckets = int(self.last["schemas"]["buckets"]) if self.last else buckets

    def log(self) -> DataFrame:
        """All commits."""
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits)

    def _last_commit(self) -> dict | None:
        try:
            row = self.log().orderBy(F.desc("version")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row.asDict() if row else None

    @property
    def version(self) -> int:
        return self.last["version"] if self.last else 0

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64("symbol"), F.lit(self.buckets)).cast("int"))

    def touched(self, df: DataFrame) -> list[int]:
        """The buckets of the symbols in ``df``."""
        return [row[0] for row in self.with_bucket(df.select("symbol")).select(BUCKET).distinct().collect()]

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame | None:
        """The committed rows of ``table``, or of some of its buckets only; None if it was never written."""
        if not self.last or table not in self.last["tables"]:
            return None
        folders = self.last["tables"][table]
        chosen = [folder for number, folder in folders.items() if buckets is None or int(number) in buckets]
        schema = StructType.fromJson(json.loads(self.last["schemas"][table]))
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def rewrite(self, table: str, rows: DataFrame, touched: list[int], tag: str) -> tuple[dict, str, str]:
        """Write ``rows``, all that the ``touched`` buckets hold from now on.

        Rows that already carry their bucket must lie together by it. Returns the table's new folders, its schema
        and the folder of this run, for the commit.
        """
        path = f"{self.root}/{table}/{tag}"
        keyed = rows if BUCKET in rows.columns else self.with_bucket(rows).repartition(max(1, len(touched)), BUCKET)
        keyed.write.partitionBy(BUCKET).parquet(path)
        found = self.spark.read.schema(keyed.schema).parquet(path).select(BUCKET).distinct().collect()
        before = self.last["tables"].get(table, {}) if self.last else {}
        folders = {number: folder for number, folder in before.items() if int(number) not in touched}
        folders |= {str(row[0]): f"{path}/{BUCKET}={row[0]}" for row in found}
        return folders, rows.drop(BUCKET).schema.json(), path

    def commit(self, version: int, tables: dict[str, tuple[dict, str, str]], point: int | None = None,
               written: str | None = None, quarantine: str | None = None) -> dict:
        """Make rewritten tables current; tables that were not rewritten stay as they are."""
        folders = dict(self.last["tables"]) if self.last else {}
        schemas = dict(self.last["schemas"]) if self.last else {"buckets": str(self.buckets)}
        for name, (current, schema, _) in tables.items():
            folders[name], schemas[name] = current, schema
        (self.spark.createDataFrame([(version, point, folders, schemas, written, quarantine)], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").json(self.commits))
        self.last = self._last_commit()
        return self.last
