"""Raw CSV bar files, landed one row per line.

Line 0 of a file is its header. Columns are bound by header name, so files that order their
columns differently, or carry extra ones, parse the same way. A file without a download request
or without a required column is rejected whole; a line is rejected when its field count differs
from the header's, its date is not a real day, a number is not decimal text, or a required field
is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions import DECIMAL_TEXTS, WHOLE_TEXT, normalize_symbol, parse_day
from barworks.sources.landing import PARSED_COLUMNS, distinct_lines, incomplete

REQUIRED_FIELDS = ["Date", "Open", "High", "Low", "Close", "Volume"]
PRICE_FIELDS = {"open": "Open", "high": "High", "low": "Low", "close": "Close",
                "adj_close": "Adj Close"}
READ_FIELDS = [*REQUIRED_FIELDS, "Adj Close"]


def csv_files(csv_drops: DataFrame, download_requests: DataFrame) -> DataFrame:
    """One row per file: its header names and the symbol of its download request.

    ``places`` says where on a line each of READ_FIELDS stands, from 0; a field that the header lacks is at -1.
    Files with a header but no request, and requests without a header line, are both kept so that
    a data line can tell the two failures apart.
    """
    headers = (csv_drops.where(F.col("line_no") == 0)
               .groupBy("load_id").agg(F.first("line").alias("header"))
               .select("load_id", F.split("header", ",", -1).alias("names")))
    headers = headers.withColumn("places", F.array(*[(F.array_position("names", F.lit(name)) - 1).cast("int") for name in READ_FIELDS]))
    headers = headers.withColumn("has_all", F.forall(F.slice("places", 1, len(REQUIRED_FIELDS)), lambda place: place >= 0))
    requests = download_requests.select(
        F.col("request_id").alias("load_id"),
        normalize_symbol(F.col("ticker")).alias("symbol"),
        F.lit(True).alias("requested"))
    return headers.join(requests, "load_id", "full_outer")


def csv_records(csv_drops: DataFrame, download_requests: DataFrame) -> DataFrame:
    """Parse every non-empty data line and attach ``reason`` (null for a valid bar).

    Copies of a line are kept; callers that need each line once remove them. The texts of a line are taken out once and
    checked together: one long expression per field would be too much code for the JVM to compile, and functions over the
    elements of an array are not compiled at all.
    """
    data = csv_drops.where((F.col("line_no") > 0) & (F.col("line") != ""))
    lines = (data.join(csv_files(csv_drops, download_requests), "load_id", "left")
             .withColumn("fields", F.split("line", ",", -1))
             .withColumn("texts", F.array(*[F.get("fields", F.get("places", F.lit(i))) for i in range(len(READ_FIELDS))])))
    text = {name: F.get("texts", F.lit(i)) for i, name in enumerate(READ_FIELDS)}
    volume_text, price_texts = text["Volume"], F.array(*[text[name] for name in PRICE_FIELDS.values()])
    bad_price = ~F.array_join(price_texts, ",", "").rlike(DECIMAL_TEXTS)
    bad_volume = (volume_text != "") & ~volume_text.rlike(WHOLE_TEXT)
    checked = lines.select(
        "load_id", "line_no", "symbol",
        parse_day(text["Date"]).alias("date"),
        price_texts.try_cast("array<double>").alias("prices"),
        F.regexp_extract(volume_text, r"^([+-]?\d+)", 1).try_cast("bigint").alias("volume"),
        "loaded_at",
        F.coalesce(F.col("requested"), F.lit(False)).alias("requested"),
        F.coalesce(F.col("has_all"), F.lit(False)).alias("has_all"),
        (F.size("fields") != F.size("names")).alias("field_count_differs"),
        (bad_price | F.coalesce(bad_volume, F.lit(False))).alias("bad_number"),
    )
    parsed = checked.select(
        "load_id", "line_no", "symbol", "date", *[F.get("prices", F.lit(i)).alias(col) for i, col in enumerate(PRICE_FIELDS)],
        "volume", "loaded_at", "requested", "has_all", "field_count_differs", "bad_number")
    reason = (
        F.when(~F.col("requested"), F.lit("no_request"))
        .when(~F.col("has_all"), F.lit("missing_column"))
        .when(F.col("field_count_differs"), F.lit("field_count"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("bad_number"), F.lit("bad_number"))
        .when(incomplete(F.col("open"), F.col("high"), F.col("low"), F.col("close"),
                         F.col("volume")), F.lit("incomplete"))
    )
    return parsed.withColumn("reason", reason)


def parse_csv_drops(csv_drops: DataFrame, download_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the CSV lines into parsed bars and quarantined lines, each distinct line once.

    Returns ``(valid, quarantine)``. Headers and empty lines appear in neither.
    """
    rows = distinct_lines(csv_records(csv_drops, download_requests))
    valid = rows.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        F.lit("csv").alias("source"), "load_id", "line_no", "reason")
    return valid, quarantine
