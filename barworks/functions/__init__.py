"""Column expressions shared by the operators."""

from barworks.functions.columns import (
    DAY_WITH_OPTIONAL_TIME, DECIMAL_TEXT, DECIMAL_TEXTS, EXACT_PRICE, EXACT_SUM, WHOLE_TEXT, exact, nan_to_null,
    normalize_symbol, parse_day, rsi_from_sums, strip_ws, times, utc_day,
)
