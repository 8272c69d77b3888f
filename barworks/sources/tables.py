"""Reading the warehouse tables with a schema check.

Each table is read by name from a folder of parquet files. Columns are bound by name and cast to
the expected types, so a reordered or widened file still reads correctly, and a missing column
fails fast instead of producing silently wrong bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "download_requests": [
        ("request_id", "bigint"), ("ticker", "string"), ("start_date", "date"),
        ("end_date", "date"), ("requested_at", "timestamp"), ("channel", "string"),
        ("status", "string"), ("message", "string"),
    ],
    "bar_rows": [
        ("load_id", "bigint"), ("line_no", "int"), ("symbol", "string"),
        ("trade_date", "string"), ("open", "double"), ("high", "double"), ("low", "double"),
        ("close", "double"), ("adj_close", "double"), ("volume", "bigint"),
        ("loaded_at", "timestamp"),
    ],
    "csv_drops": [
        ("load_id", "bigint"), ("line_no", "int"), ("line", "string"), ("loaded_at", "timestamp"),
    ],
    "quote_dumps": [
        ("dump_id", "bigint"), ("loaded_at", "timestamp"), ("ts", "timestamp"),
        ("field", "string"), ("ticker", "string"), ("value", "double"),
    ],
    "backtest_requests": [
        ("request_id", "bigint"), ("symbol", "string"), ("profile", "string"),
        ("short_w", "int"), ("long_w", "int"), ("use_rsi", "boolean"),
        ("start_date", "date"), ("as_of", "date"), ("submitted_at", "timestamp"),
    ],
}


class SchemaError(ValueError):
    """A table lacks a column the jobs need."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the expected columns of table ``name`` by name, cast to their expected types."""
    expected = SCHEMAS[name]
    present = set(df.columns)
    missing = [c for c, _ in expected if c not in present]
    if missing:
        raise SchemaError(f"{name} lacks columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in expected])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and check it against its expected schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def schema_ddl(name: str) -> str:
    """The expected schema of table ``name`` as a DDL string, for streaming readers."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])
