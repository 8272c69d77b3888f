"""Named jobs over a warehouse folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler runs. Each reads the delivery tables of ``data_dir``,
derives the canonical bars, and applies the operators of the package; steps whose results are
reused or must be kept are written under the run's folder in the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.operators import dataset, gaps, indicators, merge, metrics, packed, requests, search, strategy, trades
from barworks.plans import costs, price_quality, studies, walk_forward
from barworks.plans.warehouse import Warehouse
from barworks.sources import csv_files, landing, vendor
from barworks.sources.tables import read_table, table_path

AS_OF = studies.DEFAULT_AS_OF
START = studies.DEFAULT_START
LONGS = search.GRID_LONGS
MATRIX_COLUMNS = ["symbol", "short_w", *[f"l{n}" for n in LONGS]]


# ----------------------------------------------------------------------------- deliveries

def ingest_bar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landing bars, each distinct line once; rejected lines go to a written quarantine."""
    wh = Warehouse(spark, data_dir, "ingest_bar_rows")
    valid, quarantine = landing.ingest_bar_rows(wh.bar_rows)
    wh.saved("quarantine", quarantine)
    return wh.saved("landing_bars", valid)


def parse_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed CSV bars, bound by header name; rejected files and lines are quarantined."""
    wh = Warehouse(spark, data_dir, "parse_csv_drops")
    valid, quarantine = csv_files.parse_csv_drops(wh.csv_drops, wh.download_requests)
    wh.saved("quarantine", quarantine)
    return wh.saved("csv_bars", valid)


def normalize_vendor_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dumps as one bar per (dump, symbol, day)."""
    return vendor.normalize_vendor_quotes(read_table(spark, data_dir, "quote_dumps"))


def merge_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical bars table: one row per (symbol, date), the latest delivery winning.

    Deliveries are parsed and checked once; the bars and the written quarantine both come from that.
    """
    wh = Warehouse(spark, data_dir, "merge_bars_upsert")
    deliveries = wh.write_deliveries(f"{wh.run_dir}/deliveries")
    wh.saved("quarantine", merge.rejected_lines(deliveries))
    return wh.saved("bars", merge.latest_wins(deliveries.where("valid").drop("valid")))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written quarantine of rejected landing rows and CSV lines."""
    wh = Warehouse(spark, data_dir, "quarantine_bad_rows")
    return wh.saved("quarantine", wh.quarantine())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per download attempt: what landed, how much of it is valid, and what is missing."""
    wh = Warehouse(spark, data_dir, "load_audit")
    land = landing.landing_rows(wh.bar_rows).select(
        "load_id", "line_no", "date", F.col("reason").isNull().alias("ok"))
    csv = csv_files.csv_records(wh.csv_drops, wh.download_requests).select(
        "load_id", "line_no", "date", F.col("reason").isNull().alias("ok"))
    lines = land.unionByName(csv).groupBy("load_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.bool_or("ok").alias("ok"), F.max("date").alias("date"))
    per_load = lines.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines_landed"),
        F.count(F.when(F.col("ok"), 1)).alias("valid_lines"),
        F.bool_or(F.col("copies") > 1).alias("landed_twice"),
        F.min(F.when(F.col("ok"), F.col("date"))).alias("first_date"),
        F.max(F.when(F.col("ok"), F.col("date"))).alias("last_date"))
    req = wh.download_requests.select("request_id", "ticker", "channel", "status")
    out = req.join(per_load.withColumnRenamed("load_id", "request_id"), "request_id", "left")
    landed = F.coalesce(F.col("lines_landed"), F.lit(0)).cast("bigint")
    return out.select(
        "request_id", "ticker", "channel", "status", landed.alias("lines_landed"),
        F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.col("landed_twice"), F.lit(False)).alias("landed_twice"),
        "first_date", "last_date",
        ((F.col("status") == "ok") & (landed == 0)).alias("missing"))


def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days delivered more than once: candidates, distinct closes, winner, changed."""
    wh = Warehouse(spark, data_dir, "bar_revision_audit")
    return merge.revision_audit(wh.candidates())


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and last day of every symbol's bar series."""
    b = Warehouse(spark, data_dir).bars
    return b.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                                   F.max("date").alias("last_date"))


# ----------------------------------------------------------------------------- indicators

def _bars(spark, data_dir, *cols) -> DataFrame:
    return Warehouse(spark, data_dir).bars.select("symbol", "date", *cols)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close simple return of every bar (also the buy-and-hold return)."""
    return indicators.returns(_bars(spark, data_dir, "close")).select("symbol", "date", "close", "ret")


def gains_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative gain and loss of each day's close-to-close change."""
    return indicators.gains_losses(_bars(spark, data_dir, "close")).select(
        "symbol", "date", "gain", "loss")


def sma_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 60-bar simple moving averages of the close."""
    b = indicators.sma(indicators.sma(_bars(spark, data_dir, "close"), 20), 60)
    return b.select("symbol", "date", "sma20", "sma60")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar sample standard deviation of daily returns."""
    b = indicators.volatility(indicators.returns(_bars(spark, data_dir, "close")), 20)
    return b.select("symbol", "date", "volatility")


def rsi_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar RSI from plain means of gains and losses."""
    return indicators.rsi_simple(_bars(spark, data_dir, "close")).select("symbol", "date", "rsi")


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar RSI with Wilder smoothing."""
    return indicators.rsi_wilder(_bars(spark, data_dir, "close")).select("symbol", "date", "rsi")


def ema_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """12- and 26-span EMAs of the close, seeded with the first close."""
    b = indicators.recursive_indicators(_bars(spark, data_dir, "close"), wilder_period=None)
    return b.select("symbol", "date", "ema12", "ema26")


def macd_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line: EMA(12) - EMA(26) of the close."""
    return indicators.macd(_bars(spark, data_dir, "close")).select("symbol", "date", "macd")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars since the start date with return, simple RSI, MACD and volatility, complete rows only."""
    return indicators.features(Warehouse(spark, data_dir).bars, START)


# ----------------------------------------------------------------------------- rule signals

def crossover_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-or-flat state of the 20/60 crossover on every bar."""
    return strategy.crossover_signal(_bars(spark, data_dir, "close")).select("symbol", "date", "signal")


def rsi_filter_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20/60 state, kept only while the Wilder RSI is below 75."""
    b = indicators.rsi_wilder(_bars(spark, data_dir, "close"))
    b = strategy.crossover_signal(b)
    return b.select("symbol", "date", "signal",
                    strategy.rsi_gate(F.col("signal"), F.col("rsi")).alias("filtered"))


def strategy_returns_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily position and return of the unfiltered 20/60 crossover over the whole history."""
    b = indicators.returns(strategy.crossover_signal(_bars(spark, data_dir, "close")))
    b = strategy.positions(b)
    return b.select("symbol", "date", "position",
                    (F.col("position") * F.coalesce(F.col("ret"), F.lit(0.0)) + F.lit(0.0)).alias("strat_ret"))


def ma_backtest_full_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """20/60 crossover with and without the RSI filter over the last five years of bars."""
    return strategy.ma_backtest_full_sample(Warehouse(spark, data_dir).bars, AS_OF)


# ----------------------------------------------------------------------------- holdout slices

def _split(spark, data_dir) -> DataFrame:
    return studies.holdout_split(Warehouse(spark, data_dir).bars, START)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80/20 split of each symbol's feature rows."""
    return _split(spark, data_dir).select("symbol", "date", "split", "rn_in_split")


def evaluation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common out-of-sample dates: test rows after the 60-row warm-up, without the last one."""
    return dataset.evaluation_window(_split(spark, data_dir)).select("symbol", "date", "eval_rn")


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day direction label of each feature row within its slice."""
    return dataset.direction_labels(_split(spark, data_dir)).select("symbol", "date", "split", "label")


def ma_backtest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """20/60 crossover run separately on each symbol's train and test feature slices."""
    b = strategy.split_backtest(_split(spark, data_dir))
    return b.select("symbol", "date", "split", "signal", "position", "strat_ret")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-slice mean and population sd of the four model features, per symbol."""
    return dataset.fit_scaler(_split(spark, data_dir))


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised features of both slices, with each symbol's training moments."""
    wh = Warehouse(spark, data_dir, "apply_scaler")
    split_rows = wh.saved("split", studies.holdout_split(wh.bars, START))
    z = dataset.apply_scaler(split_rows, dataset.fit_scaler(split_rows))
    return z.select("symbol", "date", "split", "z_ret", "z_rsi", "z_macd", "z_volatility")


def _split_saved(wh: Warehouse) -> DataFrame:
    if "split" not in wh._saved:
        wh._saved["split"] = wh.saved("split", studies.holdout_split(wh.bars, START))
    return wh._saved["split"]


def _sequences(wh: Warehouse) -> DataFrame:
    """The written samples. Parts by slice would sort all windows, and a dictionary of their numbers costs more than it saves."""
    split_rows = _split_saved(wh)
    scaled = dataset.apply_scaler(dataset.direction_labels(split_rows), dataset.fit_scaler(split_rows))
    return wh.saved("sequences", dataset.sequences(scaled), **{"parquet.enable.dictionary": "false"})


def _samples(wh: Warehouse) -> DataFrame:
    """The samples of ``sequences`` in blocks, as the model reads them."""
    split_rows = _split_saved(wh)
    scaled = dataset.apply_scaler(dataset.direction_labels(split_rows), dataset.fit_scaler(split_rows))
    return wh.saved("samples", dataset.sample_blocks(scaled), ["split"])


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-row model inputs with next-day labels, written for training and scoring."""
    return _sequences(Warehouse(spark, data_dir, "sequences")).select(
        "symbol", "split", "date", "x", "label")


def model_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy returns of a direction signal, here the stand-in "yesterday's return was up"."""
    wh = Warehouse(spark, data_dir, "model_strategy_returns")
    split_rows = wh.saved("split", studies.holdout_split(wh.bars, START))
    w = indicators.series_window(["symbol", "split"])
    prev_up = F.when(F.coalesce(F.lag("ret").over(w) > 0, F.lit(False)), 1).otherwise(0)
    preds = split_rows.where(F.col("split") == "test").select(
        "symbol", "date", prev_up.alias("prediction"))
    return model_returns(dataset.evaluation_window(split_rows), preds)


def model_returns(window: DataFrame, preds: DataFrame) -> DataFrame:
    """Hold on an evaluation day when the previous evaluation day's prediction was up."""
    rows = window.select("symbol", "date", "ret").join(preds, ["symbol", "date"], "inner")
    rows = strategy.positions(rows, "prediction")
    return rows.select("symbol", "date", F.col("position").cast("int"),
                       (F.col("position") * F.col("ret")).alias("strat_ret"))


# ----------------------------------------------------------------------------- grid search

def grid_search_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic Sharpe of all 60 pairs on each symbol's training slice."""
    return search.grid_search_holdout(_split(spark, data_dir))


def grid_search_full_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric Sharpe (rounded to 4) of all pairs that trade over the last five years."""
    return search.grid_search_full_sample(Warehouse(spark, data_dir).bars, AS_OF)


def best_params_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best training-slice pair per symbol, 20/60 when nothing scores."""
    return search.best_params_holdout(grid_search_holdout(spark, data_dir))


def best_params_full_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best five-year pair per symbol with at least one scored pair."""
    return search.best_params_full_sample(grid_search_full_sample(spark, data_dir))


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year grid scores, one row per short window and one column per long window."""
    return search.score_matrix(grid_search_full_sample(spark, data_dir)).select(*MATRIX_COLUMNS)


def holdout_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-slice grid scores, one row per short window and one column per long window."""
    return search.score_matrix(grid_search_holdout(spark, data_dir)).select(*MATRIX_COLUMNS)


def melt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-year score matrix back in long form, without empty cells."""
    return search.melt_scores(score_matrix(spark, data_dir))


def best_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many symbols each pair wins, under each profile."""
    wh = Warehouse(spark, data_dir, "best_pair_frequency")
    bars = wh.saved_bars
    hold = search.best_params_holdout(search.grid_search_holdout(studies.holdout_split(bars, START)))
    full = search.best_params_full_sample(search.grid_search_full_sample(bars, AS_OF))
    both = (hold.select(F.lit("holdout").alias("profile"), "short_w", "long_w")
            .unionByName(full.select(F.lit("full_sample").alias("profile"), "short_w", "long_w")))
    return both.groupBy("profile", "short_w", "long_w").agg(F.count(F.lit(1)).alias("symbols"))


# ----------------------------------------------------------------------------- in-sample study

def _saved_series(wh: Warehouse, name: str, bars: DataFrame) -> DataFrame:
    return wh.saved(name, strategy.packed_rule_series(strategy.look_back_bars(bars, AS_OF)), **packed.WRITE_OPTIONS)


def _full_sample_parts(wh: Warehouse, bars: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The written look-back series (packed), grid scores and best pairs. Jobs that need ``bars`` again pass the written ones."""
    series = _saved_series(wh, "series", wh.bars if bars is None else bars)
    scores = wh.saved("grid_scores", search.score_series(series))
    return series, scores, wh.saved("best_params", search.best_params_full_sample(scores))


def full_sample_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of the four in-sample strategies on the five-year dates."""
    wh = Warehouse(spark, data_dir, "full_sample_panel")
    series, _, best = _full_sample_parts(wh)
    return studies.full_sample_panel(series, best)


def _panel_stats(spark, data_dir, job) -> DataFrame:
    wh = Warehouse(spark, data_dir, job)
    series, _, best = _full_sample_parts(wh)
    return metrics.annualized(studies.full_sample_panel(series, best))


def annualized_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth rate of each in-sample strategy series."""
    return _panel_stats(spark, data_dir, "annualized_return").select("symbol", "strategy", "ann_return")


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised sample standard deviation of each in-sample strategy series."""
    return _panel_stats(spark, data_dir, "annualized_volatility").select("symbol", "strategy", "ann_vol")


def sharpe_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised return over annualised volatility of each in-sample strategy series."""
    return _panel_stats(spark, data_dir, "sharpe_geometric").select("symbol", "strategy", "sharpe")


def performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, cumulative return and drawdown of each in-sample strategy."""
    wh = Warehouse(spark, data_dir, "performance_series")
    series, _, best = _full_sample_parts(wh)
    return metrics.performance_series(studies.full_sample_panel(series, best))


def full_sample_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole in-sample study: annualised table of four strategies for every symbol."""
    wh = Warehouse(spark, data_dir, "full_sample_study")
    return _full_sample_table(wh)


def _full_sample_table(wh: Warehouse) -> DataFrame:
    series, _, best = _full_sample_parts(wh)
    return wh.saved("performance", studies.full_sample_study(series, best))


def strategy_leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For each in-sample strategy, the ``top`` symbols by Sharpe."""
    table = _full_sample_table(Warehouse(spark, data_dir, "strategy_leaderboard"))
    w = Window.partitionBy("strategy").orderBy(F.desc("sharpe"), F.asc("symbol"))
    ranked = table.where(F.col("sharpe").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("strategy", "rank", "symbol", "sharpe")


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the relative Sharpe gain of the tuned pair over the default 20/60."""
    table = _full_sample_table(Warehouse(spark, data_dir, "tuning_gain"))
    per = table.groupBy("symbol").agg(
        F.max(F.when(F.col("strategy") == "Default(20/60)", F.col("sharpe"))).alias("default_sharpe"),
        F.max(F.when(F.col("strategy") == "Optimized_MA", F.col("sharpe"))).alias("optimized_sharpe"))
    gain = F.when(F.col("default_sharpe") != 0,
                  F.col("optimized_sharpe") / F.col("default_sharpe") - F.lit(1.0))
    return per.select("symbol", "default_sharpe", "optimized_sharpe", gain.alias("gain"))


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-sample strategy: symbols, mean Sharpe, and how often it beats buy-and-hold."""
    table = _full_sample_table(Warehouse(spark, data_dir, "strategy_summary"))
    bench = table.where(F.col("strategy") == "Benchmark").select(
        "symbol", F.col("sharpe").alias("bench"))
    t = table.join(bench, "symbol", "left")
    beats = (F.col("strategy") != "Benchmark") & (F.col("sharpe") > F.col("bench"))
    return t.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("sharpe").alias("mean_sharpe"),
        F.count(F.when(F.coalesce(beats, F.lit(False)), 1)).alias("beats_benchmark"))


def drawdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest drawdown of each in-sample strategy: when it began, bottomed and was made good."""
    return metrics.drawdown_summary(performance_series(spark, data_dir))


def grid_search_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best pairs of the five years to 2025 beside those of the five years that end a year earlier."""
    wh = Warehouse(spark, data_dir, "grid_search_stability")
    earlier_end = F.add_months(F.lit(AS_OF).cast("date"), -12)
    found = wh.saved("scores", search.searches_by_end(wh.bars, {"last": F.lit(AS_OF).cast("date"), "earlier": earlier_end}))
    return search.compare_searches(*[found.where(F.col("search") == name).drop("search") for name in ("last", "earlier")])


def parameter_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's best region of the score matrix, since its best single cell may be noise."""
    _, scores, best = _full_sample_parts(Warehouse(spark, data_dir, "parameter_plateau"))
    return search.parameter_plateau(scores, best)


# ----------------------------------------------------------------------------- tuned rules at work

def _tuned_signals(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    series, _, best = _full_sample_parts(Warehouse(spark, data_dir, job))
    return studies.tuned_signals(series, best)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each symbol's tuned rule says for the next trading day, and since when."""
    return trades.latest_signals(_tuned_signals(spark, data_dir, "latest_signals"))


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round trip of the three in-sample crossover strategies, with its return."""
    names = dict(zip(["default", "tuned", "gated"], studies.FULL_SAMPLE_STRATEGIES))
    return trades.trade_log(_tuned_signals(spark, data_dir, "trade_log"), names)


def stop_loss_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stop-losses of 5, 10 or 20 percent improve each symbol's tuned, filtered rule."""
    return trades.stop_loss_study(_tuned_signals(spark, data_dir, "stop_loss_study"))


def _walk_forward_days(wh: Warehouse) -> DataFrame:
    series = wh.saved("series", walk_forward.yearly_series(wh.bars))
    return walk_forward.traded_days(series, wh.saved("pairs", walk_forward.yearly_pairs(series)))


def walk_forward_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each year's trades earned with the pair chosen on the five years before it."""
    return walk_forward.yearly_results(_walk_forward_days(Warehouse(spark, data_dir, "walk_forward_study")))


def walk_forward_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols in equal parts under yearly re-tuned rules, the default rule and buy-and-hold."""
    return walk_forward.portfolio(_walk_forward_days(Warehouse(spark, data_dir, "walk_forward_portfolio")))


def leaders_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the symbols whose tuned rule scored best on past data also do best in the year after."""
    wh = Warehouse(spark, data_dir, "leaders_next_year")
    return walk_forward.leaders_next_year(walk_forward.yearly_results(_walk_forward_days(wh)), f"{wh.run_dir}/leaders")


# ----------------------------------------------------------------------------- prices that mislead

def bad_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far impossible closes distort each symbol's in-sample results; all such bars are written for repair.

    The study runs again without them, for the symbols that have any in its window.
    """
    wh = Warehouse(spark, data_dir, "bad_price_study")
    series, _, best = _full_sample_parts(wh, wh.saved_bars)
    bad = wh.saved("bad_bars", wh.saved_bars.where(price_quality.BAD)).where(F.col("date") >= strategy.five_year_start(AS_OF))
    clean = _saved_series(wh, "clean_series", price_quality.without_bad_bars(wh.saved_bars, bad))
    clean_best = wh.saved("clean_best_params", search.best_params_full_sample(search.score_series(clean)))
    return price_quality.price_distortion(studies.full_sample_panel(series, best), studies.full_sample_panel(clean, clean_best), bad)


def dividend_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-sample strategies against buy-and-hold once dividends count."""
    wh = Warehouse(spark, data_dir, "dividend_study")
    series, _, best = _full_sample_parts(wh, wh.saved_bars)
    return price_quality.dividend_study(packed.day_rows(series), best, wh.saved_bars)


# ----------------------------------------------------------------------------- holdout study

def _holdout_parts(wh: Warehouse):
    split_rows = _split_saved(wh)
    scores = wh.saved("grid_scores", search.grid_search_holdout(split_rows))
    best = wh.saved("best_params", search.best_params_holdout(scores))
    return split_rows, best


def holdout_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of the four rule strategies over the common evaluation dates."""
    split_rows, best = _holdout_parts(Warehouse(spark, data_dir, "holdout_panel"))
    return studies.holdout_panel(split_rows, best)


def sharpe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic annualised Sharpe of each out-of-sample rule strategy series."""
    return metrics.sharpe_arithmetic(holdout_panel(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of one unit under each out-of-sample rule strategy."""
    return metrics.equity_curve(holdout_panel(spark, data_dir)).select(
        "symbol", "strategy", "date", "equity")


def holdout_rule_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole out-of-sample study without the model: total returns of four rule strategies."""
    wh = Warehouse(spark, data_dir, "holdout_rule_study")
    split_rows, best = _holdout_parts(wh)
    return wh.saved("totals", studies.holdout_rule_study(split_rows, best=best))


# ----------------------------------------------------------------------------- user requests

def backtest_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted backtest requests that cannot run, with the first reason."""
    wh = Warehouse(spark, data_dir, "backtest_request_rejects")
    return requests.request_rejects(wh.table("backtest_requests"), wh.bars)


def run_backtest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crossover backtest per valid request, with its Sharpe ratio and days used."""
    wh = Warehouse(spark, data_dir, "run_backtest_requests")
    return requests.run_requests(*_request_inputs(wh))


def request_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily strategy returns of each valid request, to chart what was submitted."""
    panel = requests.request_returns(*_request_inputs(Warehouse(spark, data_dir, "request_panel")))
    return panel.where("date is not null").select("request_id", "date", "symbol", "strat_ret")


def _request_inputs(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The requests, their written rejects and the written bars."""
    reqs, bars = wh.table("backtest_requests"), wh.saved_bars
    return reqs, wh.saved("rejects", requests.request_rejects(reqs, bars)), bars


# ----------------------------------------------------------------------------- bar files

def redownload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges in which a symbol has no bars although the market traded."""
    return gaps.missing_ranges(Warehouse(spark, data_dir, "redownload_plan").saved_bars)


def export_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the canonical bars as one headed CSV per symbol, then read all files back.

    The export is written twice into this run's folder, the second time replacing the first,
    so that the returned rows show what a re-export leaves behind.
    """
    from barworks.sources import bar_files

    wh = Warehouse(spark, data_dir, "export_bars_csv")
    out = f"{wh.run_dir}/bars_csv"
    bars = wh.saved_bars
    if not bar_files.write_bars_csv(bars, out):
        return spark.createDataFrame([], "symbol string, date date, open double, high double, "
                                         "low double, close double, volume bigint")
    bar_files.write_bars_csv(bars, out, mode="overwrite")
    return bar_files.read_bars_csv(spark, out)


# ----------------------------------------------------------------------------- trading costs

def trading_costs_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-sample strategies, and the pair that is best after fees, at four fees per trade."""
    series, scores, best = _full_sample_parts(Warehouse(spark, data_dir, "trading_costs_study"))
    return costs.cost_study(series, scores, best)


# ----------------------------------------------------------------------------- incremental runs

def incremental_bars_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as merge runs four landing years apart, each taking only what landed
    since the last committed point, with the last run repeated; the bars table after it."""
    from barworks.plans import incremental

    wh = Warehouse(spark, data_dir, "incremental_bars_merge")
    root = f"{wh.run_dir}/store"
    cuts = incremental.yearly_cuts(wh, every_years=4)
    for until in cuts:
        incremental.merge_run(wh, root, until)
    incremental.merge_run(wh, root, cuts[-1])
    return incremental.current_bars(spark, root)


def incremental_study_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as merge runs, refreshing the in-sample study after each run for the
    symbols whose bars changed; the study table after the last run."""
    from barworks.plans import incremental

    wh = Warehouse(spark, data_dir, "incremental_study_refresh")
    bars_root, study_root = f"{wh.run_dir}/store", f"{wh.run_dir}/study"
    for until in incremental.yearly_cuts(wh, every_years=6):
        incremental.merge_run(wh, bars_root, until)
        incremental.refresh_study(spark, bars_root, study_root, AS_OF)
    return incremental.current_study(spark, study_root)


# ----------------------------------------------------------------------------- streams

def _run_landing_stream(spark: SparkSession, data_dir: str, job: str, derived: dict) -> str:
    from barworks.session import new_run_dir
    from barworks.streaming import bars as streaming

    run = new_run_dir(spark, job)
    streaming.stream_landing(spark, table_path(data_dir, "bar_rows"), f"{run}/store", f"{run}/checkpoint", derived)
    return f"{run}/store"


def bars_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars kept current from the landing table read as a stream."""
    from barworks.streaming import bars as streaming

    return streaming.streamed_bars(spark, _run_landing_stream(spark, data_dir, "bars_stream_upsert", {}))


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, simple RSI, MACD and volatility kept current on the streamed bars."""
    from barworks.plans import incremental

    from barworks.streaming.bars import indicator_rows

    root = _run_landing_stream(spark, data_dir, "stream_indicators", {"indicators": indicator_rows})
    return incremental.derived_table(spark, root, "indicators").select(
        "symbol", "date", "ret", "rsi", "macd", "volatility")


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """20/60 crossover positions and returns kept current on the streamed bars."""
    from barworks.plans import incremental

    from barworks.streaming.bars import position_rows

    root = _run_landing_stream(spark, data_dir, "stream_positions", {"positions": position_rows})
    return incremental.derived_table(spark, root, "positions").select(
        "symbol", "date", "position", "strat_ret")


# ----------------------------------------------------------------------------- direction model
