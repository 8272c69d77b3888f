"""Whitening of embeddings: uncorrelated components of unit variance, from whole-number vectors.

Vectors are rounded down to whole steps, which makes many of them equal. Each distinct vector is kept
once with its number of rows; means and covariance come from this shorter table, every vector weighing
one or as many as it has rows. Each distinct vector is also whitened only once, and its rows
are joined to the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.array_sums import sum_arrays
from barworks.llm.frequent import join_frequent_apart
from barworks.session import write_table

KEYS = ["__key1", "__key2"]  # 128 bits that stand for a vector where its rows are joined
SCHEMA = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """(id, keys, x) of all rows whose vector has finite entries c only: x = floor(scale * c) + offset."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + offset)
    rows = df.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("__id"), x.alias("__x"))
    return rows.select("__id", F.xxhash64("__x").alias(KEYS[0]), F.xxhash64(F.lit(1), "__x").alias(KEYS[1]), "__x")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["__x"].flatten().to_numpy().reshape(batch.num_rows, -1)


class Centre:
    """The mean of the fitted vectors as an exact fraction: whole + rest / n in each dimension."""

    def __init__(self, sums: np.ndarray, n: int):
        self.n = n
        self.whole, self.rest = np.divmod(sums, n)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of (n * x - sums)^2 per vector; null where it does not fit 64 bits."""
        wide = ((self.centred(x) * self.n) ** 2).sum(axis=1) >= 2.0 ** 63 * (1 - 1e-9)
        with np.errstate(over="ignore"):
            exact = ((self.n * (x - self.whole) - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=wide)


def _weighted_products(of: Callable[[pa.RecordBatch], np.ndarray], weight: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    """For a batch of centred vectors: the sum of their weighted outer products, as one flat array."""
    def products(batch: pa.RecordBatch) -> np.ndarray:
        vectors = of(batch)
        return (vectors.T @ (vectors * batch[weight].to_numpy()[:, None])).ravel()
    return products


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors by falling eigenvalue, as columns over the eigenvalue's root, and their shares of the variance.

    Axes without variance have NaN instead: nothing can be scaled to unit variance there.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    flat = values <= len(covariance) * np.finfo(float).eps * max(values[0], 0)
    trace = np.trace(covariance)
    shares = np.where(flat, 0.0, values) / trace if trace > 0 else np.full(len(values), np.nan)
    return vectors / np.sqrt(np.where(flat, np.nan, values)), shares


def whiten(df: DataFrame, run_dir: str, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           scale: int = 64, offset: int = 1_000_000, by_rows: bool = False) -> DataFrame:
    """One row per vector and component: the vector's whitened value there, and how well the fit whitens.

    Columns: the id; ``component`` from 1 by falling variance; ``n`` (the weight of all fitted vectors);
    ``deviation`` (sum over dimensions of the squared distance from the mean, times n squared); ``whitened``;
    ``explained`` (the component's share of the variance); ``identity_error`` (largest difference between the
    covariance of the whitened vectors and the identity). Each distinct vector weighs one in the fit, or with
    ``by_rows`` as many as it has rows.

    Rows without a vector or with null or non-finite entries are left out, and so are those whose
    length differs from that of most others (the longer one in a tie): they lie in another space. Repeated rows
    and ids each have their own result. Components beyond the number of dimensions do not exist. Where a
    component has no variance, as all have when there is one distinct vector, ``whitened`` is null; ``explained`` is null if none
    has any. ``deviation`` is null beyond 64 bits. An empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = whole_vectors(df, id_col, vector_col, scale, offset)
    counts = rows.groupBy(*KEYS, "__x").agg(F.count("*").alias("__copies"))
    fitted = write_table(counts.withColumn("__weight", F.col("__copies") if by_rows else F.lit(1).cast("long")), f"{run_dir}/distinct")
    lengths = (fitted.where(F.size("__x") > 0).groupBy(F.size("__x").alias("length"))
               .agg(F.sum("__copies").alias("rows"), F.sum("__weight").alias("n")).orderBy(F.desc("rows"), F.desc("length")).first())
    id_type = df.schema[id_col].dataType.simpleString()
    if lengths is None:
        return spark.createDataFrame([], f"`{id_col}` {id_type}, {SCHEMA}")
    size, total, n = lengths
    fitted = fitted.where(F.size("__x") == size)

    sums = sum_arrays(fitted, lambda batch: (_matrix(batch) * batch["__weight"].to_numpy()[:, None]).sum(axis=0), size, "bigint")
    centre = Centre(sums, n)
    products = _weighted_products(lambda batch: centre.centred(_matrix(batch)), "__weight")
    covariance = sum_arrays(fitted, products, size * size).reshape(size, size) / n
    axes, shares = principal_axes(covariance, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            values = centre.centred(x) @ axes
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
            yield pa.record_batch({**{name: batch[name] for name in (*KEYS, "__copies", "__weight")},
                                   "deviation": centre.deviations(x), "__values": lists})

    whitened = write_table(fitted.mapInArrow(project, ", ".join(f"{k} long" for k in (*KEYS, "__copies", "__weight", "deviation"))
                                             + ", __values array<double>"), f"{run_dir}/whitened")
    width = axes.shape[1]
    known = np.flatnonzero(~np.isnan(axes[0]))
    error = None
    if len(known):
        values = _weighted_products(lambda batch: batch["__values"].flatten().to_numpy().reshape(-1, width)[:, known], "__weight")
        error = float(np.abs(sum_arrays(whitened, values, len(known) ** 2).reshape(len(known), -1) / n - np.eye(len(known))).max())

    explained = F.array(*[F.lit(None if np.isnan(share) else float(share)).cast("double") for share in shares])
    joined = join_frequent_apart(rows.drop("__x"), whitened, KEYS, "__copies", total)
    return (joined.select("__id", "deviation", F.posexplode("__values").alias("__at", "__value"))
            .select(F.col("__id").alias(id_col), (F.col("__at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.nanvl("__value", F.lit(None)).alias("whitened"), F.get(explained, F.col("__at")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
