"""Slicing feature rows into training and test parts, and building the model's inputs.

The split is chronological per symbol: the first 80% of its feature rows train, the rest test.
Everything fitted (scaler moments, grid scores, network weights) sees training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import series_window

MODEL_FEATURES = ["ret", "rsi", "macd", "volatility"]
SEQUENCE_LENGTH = 60


def time_split(feats: DataFrame, train_frac: float = 0.8, keys=("symbol",)) -> DataFrame:
    """Add ``split`` ('train' for the first floor(train_frac * n) rows, else 'test') and
    ``rn_in_split`` (1-based position within the split)."""
    w = series_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = (feats.withColumn("_rn", F.row_number().over(w))
                .withColumn("_ntrain", F.floor(n * F.lit(train_frac)).cast("int")))
    is_train = F.col("_rn") <= F.col("_ntrain")
    return (out.withColumn("split", F.when(is_train, "train").otherwise("test"))
               .withColumn("rn_in_split", F.when(is_train, F.col("_rn"))
                           .otherwise(F.col("_rn") - F.col("_ntrain")).cast("int"))
               .drop("_rn", "_ntrain"))


def evaluation_window(split_rows: DataFrame, warmup: int = SEQUENCE_LENGTH,
                      keys=("symbol",)) -> DataFrame:
    """Test rows after the model warm-up and before the last test row, with ``eval_rn``.

    Rows ``warmup + 1 .. m - 1`` of an ``m``-row test slice, so that every strategy, the model's
    included, is scored on the same dates.
    """
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    test = split_rows.where(F.col("split") == "test").withColumn("_m", m)
    keep = (F.col("rn_in_split") >= warmup + 1) & (F.col("rn_in_split") <= F.col("_m") - 1)
    return (test.where(keep).withColumn("eval_rn", (F.col("rn_in_split") - warmup).cast("int"))
                .drop("_m"))


def direction_labels(split_rows: DataFrame) -> DataFrame:
    """``label`` = 1 when the next close in the same slice is strictly higher, else 0."""
    nxt = F.lead("close").over(series_window(["symbol", "split"]))
    return split_rows.withColumn(
        "label", F.when(F.coalesce(nxt > F.col("close"), F.lit(False)), 1).otherwise(0))


def fit_scaler(split_rows: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """Per symbol and feature: mean and population sd over training rows; an sd of 0 becomes 1.

    Long format (symbol, feature, mean, sd), one aggregation over the training rows.
    """
    train = split_rows.where(F.col("split") == "train")
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    wide = train.groupBy("symbol").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__sd").alias("sd")) for c in cols])
    long = wide.select("symbol", F.inline(rows))
    sd = F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
    return long.select("symbol", "feature", "mean", sd.alias("sd"))


def apply_scaler(split_rows: DataFrame, moments: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """``z_f = (f - mean_f) / sd_f`` with the symbol's training moments, on both slices.

    Moments are pivoted back to one row per symbol and joined on the symbol; symbols without
    training rows have no moments and drop out.
    """
    wide = moments.groupBy("symbol").agg(*[
        F.max(F.when(F.col("feature") == c, F.struct("mean", "sd"))).alias(f"m_{c}") for c in cols])
    joined = split_rows.join(wide, "symbol", "inner")
    z = [((F.col(c) - F.col(f"m_{c}.mean")) / F.col(f"m_{c}.sd")).alias(f"z_{c}") for c in cols]
    keep = [c for c in split_rows.columns if c not in cols]
    return joined.select(*keep, *[F.col(c) for c in cols], *z)


def sequences(scaled: DataFrame, labels: DataFrame | None = None,
              length: int = SEQUENCE_LENGTH, cols=MODEL_FEATURES) -> DataFrame:
    """Model samples: for row ``t`` of a slice, the scaled features of rows ``t - length .. t - 1``
    (oldest first, as 32-bit floats) and the label of row ``t``; rows ``length + 1 .. m - 1``.

    Windows are cut from ``row_blocks``, so a sample never crosses the split and no slice is gathered into one place.
    """
    df = scaled if labels is None else scaled.join(
        labels.select("symbol", "date", "label"), ["symbol", "date"], "inner")
    numbered = df.withColumn("rn_in_split", F.row_number().over(series_window(["symbol", "split"])))
    places = F.filter(F.sequence(F.lit(1), F.size("r")), lambda i: F.get("r", i - 1)["sampled"])
    windows = F.transform(places, lambda i: F.struct(
        F.get("r", i - 1)["date"].alias("date"), F.slice("steps", i - length, length).alias("x"), F.get("r", i - 1)["label"].alias("label")))
    blocks = row_blocks(numbered, length, cols).withColumn("steps", F.col("r.step"))
    return blocks.select("symbol", "split", F.inline(windows))


def row_blocks(labelled: DataFrame, length: int = SEQUENCE_LENGTH, cols=MODEL_FEATURES, rows: int = 256) -> DataFrame:
    """Blocks of ``rows`` rows of each slice that hold samples, each with the last ``length`` rows of the block before it.

    ``r`` holds a block's rows in order: ``t`` (the number in the slice), date, key, label, ``sampled`` and ``step`` (the features).
    """
    if rows < length:
        raise ValueError("a block must be at least as long as a window")
    t, block = F.col("rn_in_split"), "_block"
    m = F.count(F.lit(1)).over(Window.partitionBy("symbol", "split"))
    own = F.floor((t - 1) / rows)
    spread = F.explode(F.when(t > (own + 1) * rows - length, F.array(own, own + 1)).otherwise(F.array(own)))
    sampled = (F.col(block) == own) & (t > length) & (t < F.col("_m"))
    row = F.struct(t.alias("t"), "date", F.xxhash64("symbol", "date").alias("key"), F.col("label").cast("int").alias("label"),
                   sampled.alias("sampled"), F.array(*[F.col(f"z_{c}").cast("float") for c in cols]).alias("step"))
    blocks = (labelled.withColumn("_m", m).withColumn(block, spread)
              .groupBy("symbol", "split", block).agg(F.array_sort(F.collect_list(row)).alias("r")))
    return blocks.where(F.exists("r", lambda r: r["sampled"]))


def sample_blocks(labelled: DataFrame, length: int = SEQUENCE_LENGTH, cols=MODEL_FEATURES, rows: int = 256) -> DataFrame:
    """The samples of ``sequences`` without storing each row ``length`` times.

    Each slice is cut into blocks of ``rows`` rows, and a block starts with the last ``length`` rows of the one before it, so every
    sample's window lies in its own block. ``labelled`` holds scaled, numbered rows with their ``label``. One row per block:
    symbol, split, ``length``, ``steps`` (the features row by row) and, for each row, ``dates``, ``keys`` (stable
    numbers), ``labels`` and ``sampled`` (whether the row has a sample here).
    """
    return row_blocks(labelled, length, cols, rows).select(
        "symbol", "split", F.lit(length).alias("length"), F.flatten("r.step").alias("steps"), F.col("r.date").alias("dates"),
        F.col("r.key").alias("keys"), F.col("r.label").alias("labels"), F.col("r.sampled").alias("sampled"))
