"""DuckDB statements that state what some jobs return, used to test the Spark plans.

Each statement reads the warehouse tables registered as views under their names. They are written
independently of the Spark plans, in plain SQL, and share the canonical-bars derivation below.
Prices enter exact arithmetic through their shortest decimal text, as in the Spark jobs. NaN is
recognised through its text, because DuckDB 2.0 folds ``CASE WHEN isnan(x) ...`` incorrectly.
"""

from __future__ import annotations

# Landing rows, normalised and checked (one row per distinct line).
LANDING_ROWS_SQL = r"""
landing_rows AS (
  SELECT load_id, line_no,
         upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         CASE WHEN regexp_full_match(regexp_replace(trade_date, '^\s+|\s+$', '', 'g'),
                   '\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?( ?([+-]\d{2}(:?\d{2})?|Z|UTC))?)?')
              THEN try_strptime(substr(regexp_replace(trade_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE
         END AS date,
         CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE close END AS close,
         CASE WHEN CAST(adj_close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE adj_close END AS adj_close,
         volume, loaded_at
  FROM (SELECT DISTINCT ON (load_id, line_no) * FROM bar_rows)
),
landing_checked AS (
  SELECT *, CASE WHEN date IS NULL THEN 'bad_date'
                 WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                 THEN 'incomplete' END AS reason
  FROM landing_rows
)"""

# CSV data lines bound to their header, parsed and checked (one row per distinct line).
CSV_ROWS_SQL = r"""
csv_lines AS (SELECT DISTINCT ON (load_id, line_no) * FROM csv_drops),
csv_headers AS (
  SELECT load_id, string_split(any_value(line), ',') AS names FROM csv_lines WHERE line_no = 0 GROUP BY load_id
),
csv_bound AS (
  SELECT l.load_id, l.line_no, l.loaded_at, string_split(l.line, ',') AS fields, h.names,
         upper(regexp_replace(r.ticker, '^\s+|\s+$', '', 'g')) AS symbol,
         r.request_id IS NOT NULL AS requested
  FROM csv_lines l
  LEFT JOIN csv_headers h USING (load_id)
  LEFT JOIN download_requests r ON r.request_id = l.load_id
  WHERE l.line_no > 0 AND l.line <> ''
),
csv_text AS (
  SELECT *,
    CASE WHEN coalesce(list_position(names, 'Date'), 0) > 0 THEN fields[list_position(names, 'Date')] END AS t_date,
    CASE WHEN coalesce(list_position(names, 'Open'), 0) > 0 THEN fields[list_position(names, 'Open')] END AS t_open,
    CASE WHEN coalesce(list_position(names, 'High'), 0) > 0 THEN fields[list_position(names, 'High')] END AS t_high,
    CASE WHEN coalesce(list_position(names, 'Low'), 0) > 0 THEN fields[list_position(names, 'Low')] END AS t_low,
    CASE WHEN coalesce(list_position(names, 'Close'), 0) > 0 THEN fields[list_position(names, 'Close')] END AS t_close,
    CASE WHEN coalesce(list_position(names, 'Adj Close'), 0) > 0 THEN fields[list_position(names, 'Adj Close')] END AS t_adj,
    CASE WHEN coalesce(list_position(names, 'Volume'), 0) > 0 THEN fields[list_position(names, 'Volume')] END AS t_volume,
    names IS NOT NULL AND list_position(names, 'Date') > 0 AND list_position(names, 'Open') > 0
      AND list_position(names, 'High') > 0 AND list_position(names, 'Low') > 0
      AND list_position(names, 'Close') > 0 AND list_position(names, 'Volume') > 0 AS has_all
  FROM csv_bound
),
csv_checked AS (
  SELECT load_id, line_no, symbol,
    CASE WHEN regexp_full_match(regexp_replace(t_date, '^\s+|\s+$', '', 'g'),
              '\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?( ?([+-]\d{2}(:?\d{2})?|Z|UTC))?)?')
         THEN try_strptime(substr(regexp_replace(t_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE END AS date,
    CASE WHEN t_open <> '' THEN TRY_CAST(t_open AS DOUBLE) END AS open,
    CASE WHEN t_high <> '' THEN TRY_CAST(t_high AS DOUBLE) END AS high,
    CASE WHEN t_low <> '' THEN TRY_CAST(t_low AS DOUBLE) END AS low,
    CASE WHEN t_close <> '' THEN TRY_CAST(t_close AS DOUBLE) END AS close,
    CASE WHEN t_adj <> '' THEN TRY_CAST(t_adj AS DOUBLE) END AS adj_close,
    CASE WHEN t_volume <> '' THEN TRY_CAST(regexp_extract(t_volume, '^([+-]?\d+)', 1) AS BIGINT) END AS volume,
    loaded_at,
    CASE WHEN NOT requested THEN 'no_request'
         WHEN NOT coalesce(has_all, false) THEN 'missing_column'
         WHEN len(fields) <> len(names) THEN 'field_count'
         WHEN NOT coalesce(regexp_full_match(regexp_replace(t_date, '^\s+|\s+$', '', 'g'),
              '\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?( ?([+-]\d{2}(:?\d{2})?|Z|UTC))?)?'), false)
              OR try_strptime(substr(regexp_replace(t_date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') IS NULL
           THEN 'bad_date'
         WHEN (t_open <> '' AND NOT regexp_full_match(t_open, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
           OR (t_high <> '' AND NOT regexp_full_match(t_high, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
           OR (t_low <> '' AND NOT regexp_full_match(t_low, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
           OR (t_close <> '' AND NOT regexp_full_match(t_close, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
           OR (coalesce(t_adj, '') <> '' AND NOT regexp_full_match(t_adj, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
           OR (t_volume <> '' AND NOT regexp_full_match(t_volume, '[+-]?\d+(\.0*)?'))
           THEN 'bad_number'
         WHEN coalesce(t_open, '') = '' OR coalesce(t_high, '') = '' OR coalesce(t_low, '') = ''
           OR coalesce(t_close, '') = '' OR coalesce(t_volume, '') = '' THEN 'incomplete'
    END AS reason
  FROM csv_text
)"""

# Vendor dumps pivoted to bars, one per (dump, ticker, UTC day).
VENDOR_BARS_SQL = r"""
vendor_cells AS (
  SELECT dump_id, ticker, CAST(timezone('UTC', ts) AS DATE) AS date, field, loaded_at,
         CASE WHEN CAST(value AS VARCHAR) ILIKE '%nan' THEN NULL ELSE value END AS value
  FROM quote_dumps
),
vendor_bars AS (
  SELECT dump_id, ticker AS symbol, date,
    max(CASE WHEN field = 'Open' THEN value END) AS open,
    max(CASE WHEN field = 'High' THEN value END) AS high,
    max(CASE WHEN field = 'Low' THEN value END) AS low,
    max(CASE WHEN field = 'Close' THEN value END) AS close,
    max(CASE WHEN field = 'Adj Close' THEN value END) AS adj_close,
    CAST(round(max(CASE WHEN field = 'Volume' THEN value END)) AS BIGINT) AS volume,
    max(loaded_at) AS loaded_at
  FROM vendor_cells GROUP BY 1, 2, 3
  HAVING count(value) > 0
)"""

# Candidates of all channels and the canonical bars: the latest delivery wins each symbol-day.
CANONICAL_BARS_SQL = ("WITH" + LANDING_ROWS_SQL + "," + CSV_ROWS_SQL + "," + VENDOR_BARS_SQL + r""",
candidates AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at, load_id AS source_id, line_no
  FROM landing_checked WHERE reason IS NULL
  UNION ALL
  SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at, load_id, line_no
  FROM csv_checked WHERE reason IS NULL
  UNION ALL
  SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at, dump_id, 0
  FROM vendor_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
bars AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at, source_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY loaded_at DESC, source_id DESC, line_no DESC) AS k
    FROM candidates) WHERE k = 1
),
series AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
         CAST(CAST(close AS VARCHAR) AS DECIMAL(26,18)) AS px,
         lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
  FROM bars
)
""")

INGEST_BAR_ROWS_SQL = ("WITH" + LANDING_ROWS_SQL + """
SELECT load_id, line_no, symbol, date, open, high, low, close, adj_close, volume, loaded_at
FROM landing_checked WHERE reason IS NULL""")

PARSE_CSV_DROPS_SQL = ("WITH" + CSV_ROWS_SQL + """
SELECT load_id, line_no, symbol, date, open, high, low, close, adj_close, volume, loaded_at
FROM csv_checked WHERE reason IS NULL""")

NORMALIZE_VENDOR_QUOTES_SQL = ("WITH" + VENDOR_BARS_SQL + """
SELECT dump_id, symbol, date, open, high, low, close, adj_close, volume, loaded_at FROM vendor_bars""")

QUARANTINE_SQL = ("WITH" + LANDING_ROWS_SQL + "," + CSV_ROWS_SQL + """
SELECT 'landing' AS source, load_id, line_no, reason FROM landing_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'csv', load_id, line_no, reason FROM csv_checked WHERE reason IS NOT NULL""")

MERGED_BARS_SQL = CANONICAL_BARS_SQL + """
SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at, source_id FROM bars"""

COVERAGE_SQL = CANONICAL_BARS_SQL + """
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY symbol"""

DAILY_RETURNS_SQL = CANONICAL_BARS_SQL + """
SELECT symbol, date, close, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM series"""

GAINS_LOSSES_SQL = CANONICAL_BARS_SQL + """
SELECT symbol, date, greatest(coalesce(close - prev_close, 0), 0) + 0.0 AS gain,
       greatest(-coalesce(close - prev_close, 0), 0) + 0.0 AS loss FROM series"""

SMA_SERIES_SQL = CANONICAL_BARS_SQL + """
SELECT symbol, date,
  CASE WHEN rn >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) END AS sma20,
  CASE WHEN rn >= 60 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING) END AS sma60
FROM series"""

ROLLING_VOLATILITY_SQL = CANONICAL_BARS_SQL + """
, r AS (SELECT symbol, date, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM series)
SELECT symbol, date,
  CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS volatility
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)"""

# Simple RSI from exact sums of 14 gains and losses; 0, 75 and 100 exact.
RSI_SIMPLE_SQL = CANONICAL_BARS_SQL + """
, d AS (SELECT symbol, date, rn,
          coalesce(px - lag(px) OVER (PARTITION BY symbol ORDER BY date), 0) AS dx FROM series),
s AS (SELECT symbol, date, rn,
        sum(greatest(dx, 0)) OVER w AS g, sum(greatest(-dx, 0)) OVER w AS l
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING))
SELECT symbol, date,
  CASE WHEN rn < 14 OR g + l = 0 THEN NULL
       WHEN l = 0 THEN 100.0 WHEN g = 0 THEN 0.0 WHEN g = 3 * l THEN 75.0
       ELSE 100.0 * CAST(g AS DOUBLE) / (CAST(g AS DOUBLE) + CAST(l AS DOUBLE)) END AS rsi
FROM s"""

CROSSOVER_SIGNAL_SQL = CANONICAL_BARS_SQL + """
, s AS (SELECT symbol, date, rn,
          sum(px) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) AS s20,
          sum(px) OVER (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING) AS s60
        FROM series)
SELECT symbol, date, CASE WHEN rn >= 60 AND s20 * 60 > s60 * 20 THEN 1 ELSE 0 END AS signal FROM s"""

STRATEGY_RETURNS_DEFAULT_SQL = CANONICAL_BARS_SQL + """
, s AS (SELECT symbol, date, rn, close, prev_close,
          sum(px) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) AS s20,
          sum(px) OVER (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING) AS s60
        FROM series),
g AS (SELECT *, CASE WHEN rn >= 60 AND s20 * 60 > s60 * 20 THEN 1 ELSE 0 END AS signal FROM s),
p AS (SELECT *, coalesce(lag(signal) OVER (PARTITION BY symbol ORDER BY date), 0) AS position FROM g)
SELECT symbol, date, position,
       position * coalesce(CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END, 0) AS strat_ret
FROM p"""

LOAD_AUDIT_SQL = ("WITH" + LANDING_ROWS_SQL + "," + CSV_ROWS_SQL + r""",
copies AS (
  SELECT load_id, line_no, count(*) AS n FROM bar_rows GROUP BY 1, 2
  UNION ALL
  SELECT load_id, line_no, count(*) FROM csv_drops WHERE line_no > 0 AND line <> '' GROUP BY 1, 2
),
checked AS (
  SELECT load_id, line_no, date, reason FROM landing_checked
  UNION ALL
  SELECT load_id, line_no, date, reason FROM csv_checked
),
per_load AS (
  SELECT c.load_id, count(*) AS lines_landed, count(*) FILTER (WHERE k.reason IS NULL) AS valid_lines,
         bool_or(c.n > 1) AS landed_twice,
         min(k.date) FILTER (WHERE k.reason IS NULL) AS first_date,
         max(k.date) FILTER (WHERE k.reason IS NULL) AS last_date
  FROM copies c JOIN checked k USING (load_id, line_no) GROUP BY c.load_id
)
SELECT r.request_id, r.ticker, r.channel, r.status,
       CAST(coalesce(p.lines_landed, 0) AS BIGINT) AS lines_landed,
       CAST(coalesce(p.valid_lines, 0) AS BIGINT) AS valid_lines,
       coalesce(p.landed_twice, false) AS landed_twice, p.first_date, p.last_date,
       r.status = 'ok' AND coalesce(p.lines_landed, 0) = 0 AS missing
FROM download_requests r LEFT JOIN per_load p ON p.load_id = r.request_id""")

BAR_REVISION_AUDIT_SQL = CANONICAL_BARS_SQL + """
, distinct_candidates AS (SELECT DISTINCT symbol, date, source_id, line_no, close FROM candidates)
SELECT d.symbol, d.date, count(*) AS candidates, count(DISTINCT d.close) AS distinct_closes,
       any_value(b.source_id) AS winner_id, count(DISTINCT d.close) > 1 AS changed
FROM distinct_candidates d JOIN bars b USING (symbol, date)
GROUP BY d.symbol, d.date HAVING count(*) >= 2"""

BACKTEST_REQUEST_REJECTS_SQL = CANONICAL_BARS_SQL + r"""
, known AS (SELECT DISTINCT symbol FROM bars)
SELECT request_id, reason FROM (
  SELECT r.request_id,
    CASE WHEN r.profile IS NULL OR r.profile NOT IN ('holdout', 'full_sample') THEN 'bad_profile'
         WHEN r.short_w IS NULL OR r.long_w IS NULL OR r.short_w < 1 OR r.short_w >= r.long_w THEN 'bad_windows'
         WHEN (r.profile = 'holdout' AND r.start_date IS NULL)
           OR (r.profile = 'full_sample' AND r.as_of IS NULL) THEN 'missing_date'
         WHEN k.symbol IS NULL THEN 'unknown_symbol' END AS reason
  FROM backtest_requests r
  LEFT JOIN known k ON k.symbol = upper(regexp_replace(r.symbol, '^\s+|\s+$', '', 'g'))
) WHERE reason IS NOT NULL"""

# Feature rows since 2020-01-01 and their 80/20 split. MACD is never null, so a row is a feature
# row exactly when its return, simple RSI and 20-return volatility are all defined.
FEATURE_SPLIT_SQL = CANONICAL_BARS_SQL + """
, f0 AS (
  SELECT symbol, date, close, CAST(CAST(close AS VARCHAR) AS DECIMAL(26,18)) AS px,
         row_number() OVER w AS rn, lag(close) OVER w AS prev_close
  FROM bars WHERE date >= DATE '2020-01-01' WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
f1 AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret,
         coalesce(px - lag(px) OVER (PARTITION BY symbol ORDER BY date), 0) AS dx FROM f0
),
f2 AS (
  SELECT *, count(ret) OVER w20 AS nret,
         sum(greatest(dx, 0)) OVER w14 AS g, sum(greatest(-dx, 0)) OVER w14 AS l
  FROM f1 WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
                 w14 AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
),
feature_rows AS (
  SELECT symbol, date, close FROM f2 WHERE ret IS NOT NULL AND nret = 20 AND rn >= 14 AND g + l <> 0
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k,
         CAST(floor(0.8 * count(*) OVER (PARTITION BY symbol)) AS BIGINT) AS ntrain
  FROM feature_rows
),
split_rows AS (
  SELECT symbol, date, close, CASE WHEN k <= ntrain THEN 'train' ELSE 'test' END AS split,
         CAST(CASE WHEN k <= ntrain THEN k ELSE k - ntrain END AS INTEGER) AS rn_in_split
  FROM numbered
)
"""

TIME_SPLIT_SQL = FEATURE_SPLIT_SQL + """
SELECT symbol, date, split, rn_in_split FROM split_rows"""

EVALUATION_WINDOW_SQL = FEATURE_SPLIT_SQL + """
, test AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS m FROM split_rows WHERE split = 'test')
SELECT symbol, date, CAST(rn_in_split - 60 AS INTEGER) AS eval_rn
FROM test WHERE rn_in_split >= 61 AND rn_in_split <= m - 1"""

DIRECTION_LABELS_SQL = FEATURE_SPLIT_SQL + """
SELECT symbol, date, split,
  CASE WHEN lead(close) OVER (PARTITION BY symbol, split ORDER BY date) > close THEN 1 ELSE 0 END AS label
FROM split_rows"""

ORACLES: dict[str, str] = {
    "ingest_bar_rows": INGEST_BAR_ROWS_SQL,
    "parse_csv_drops": PARSE_CSV_DROPS_SQL,
    "normalize_vendor_quotes": NORMALIZE_VENDOR_QUOTES_SQL,
    "merge_bars_upsert": MERGED_BARS_SQL,
    "quarantine_bad_rows": QUARANTINE_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "bar_revision_audit": BAR_REVISION_AUDIT_SQL,
    "coverage": COVERAGE_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "gains_losses": GAINS_LOSSES_SQL,
    "sma_series": SMA_SERIES_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "rsi_simple": RSI_SIMPLE_SQL,
    "crossover_signal": CROSSOVER_SIGNAL_SQL,
    "strategy_returns_default": STRATEGY_RETURNS_DEFAULT_SQL,
    "backtest_request_rejects": BACKTEST_REQUEST_REJECTS_SQL,
    "time_split": TIME_SPLIT_SQL,
    "evaluation_window": EVALUATION_WINDOW_SQL,
    "direction_labels": DIRECTION_LABELS_SQL,
}
