"""Column expressions for cleaning delivered values and for exact price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters stripped from delivered text (Spark's trim strips spaces only).
WHITE_SPACE = " \t\n\r\f\u000b"
# A calendar day written yyyy-MM-dd, alone or followed by a space and a time of day; the time
# (with an optional UTC offset such as -05:00) is ignored, and so is white space around the text.
DAY_WITH_OPTIONAL_TIME = (
    r"^[ \t\n\r\f\x0B]*(\d{4}-\d{2}-\d{2})"
    r"(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?: ?(?:[+-]\d{2}(?::?\d{2})?|Z|UTC))?)?"
    r"[\x{85}\x{2028}\x{2029}]?[ \t\n\r\f\x0B]*\z"
)
# Decimal text as a CSV file prints a number, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
# Any number of such texts joined by commas, some of them empty. A line end may follow a number, as ``$`` allows above.
_DECIMAL = "(?:" + DECIMAL_TEXT[1:-1] + r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?)?"
DECIMAL_TEXTS = f"^{_DECIMAL}(?:,{_DECIMAL})*\\z"
# A whole number, optionally printed with a fraction of zeros such as 123.0.
WHOLE_TEXT = r"^[+-]?\d+(?:\.0*)?$"

# Prices as exact decimals. A double converts through its shortest decimal form, so equal doubles
# stay equal and 62.26 is exactly 62.26; sums and comparisons of these are exact. The unit of a
# series is the power of a million that puts its highest price between 1 and a million, so prices of
# any size fit. Sums of a window or a prefix hold 999,999 bars and leave room for a factor of 5 digits
# within the 38 of a decimal.
EXACT_PRICE = "decimal(26,20)"
EXACT_SUM = "decimal(32,20)"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space: spaces, tabs, line breaks, form and vertical feeds."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_symbol(c: Column) -> Column:
    """Ticker as typed by a person or a vendor, turned into the canonical upper-case symbol."""
    return F.upper(strip_ws(c))


def parse_day(c: Column) -> Column:
    """The calendar day at the start of a date text, or null unless it is a real yyyy-MM-dd day."""
    # The pattern fixes the layout; the cast rejects other text, and days that do not exist, such as 02-30. A filter on the day
    # repeats this expression for every mention of ``c``, so it has only one.
    return F.regexp_extract(c, DAY_WITH_OPTIONAL_TIME, 1).try_cast("date")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that aggregates and comparisons never see it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def exact(c: Column, peak: Column) -> Column:
    """The exact decimal value of a price, in the unit of a series with highest price ``peak``."""
    text = c.cast("string")
    exponent = F.when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
    unit = F.coalesce(6 * F.floor(F.log10(peak) / 6), F.lit(0))
    return F.concat(F.substring_index(text, "E", 1), F.lit("E"), exponent - unit).cast(EXACT_PRICE)


def times(exact_sum: Column, k) -> Column:
    """``exact_sum * k`` without losing digits, for a whole ``k`` (column or literal).

    Null for a ``k`` of 100000 or more; no window of so many bars is ever full.
    """
    factor = k if isinstance(k, Column) else F.lit(k)
    return exact_sum.cast(EXACT_SUM) * factor.try_cast("decimal(5,0)")


def rsi_from_sums(gain_sum: Column, loss_sum: Column) -> Column:
    """100 * G / (G + L) from exact sums of gains and losses.

    Null for a flat stretch (G + L = 0). The values 0, 75 and 100 come out exactly, so that a
    threshold such as ``rsi < 75`` decides the same way as exact arithmetic would.
    """
    g = gain_sum.cast("double")
    l_ = loss_sum.cast("double")
    return (
        F.when(gain_sum + loss_sum == 0, F.lit(None).cast("double"))
        .when(loss_sum == 0, F.lit(100.0))
        .when(gain_sum == 0, F.lit(0.0))
        .when(gain_sum.cast(EXACT_SUM) == times(loss_sum, 3), F.lit(75.0))
        .otherwise(F.lit(100.0) * g / (g + l_))
    )
