"""Whitening of embeddings: uncorrelated components of equal variance.

Numbers are first turned into whole 256ths, so every sum below is exact. For each
dimension, and for the sum of each pair of dimensions, the squared distances from
the mean are added up over all different vectors. The variance of a sum is that of
its parts plus twice their covariance, so differences of variances give the whole
covariance matrix, without a product of two dimensions ever being formed. The matrix
is as large as the vectors are wide, whatever their number; its eigenvectors
are found in one place and applied to all rows.

Vectors that are null or hold a null or a number that is not finite are left out.
So are vectors of another width than most have (the wider of two equally frequent
ones counts). Equal vectors count once in the covariance, so copies don't distort
it, but each row gets its result. Components without variance are left out: fewer
different vectors than dimensions leave fewer components, and a single one none.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.sources.tables import read_table
from ashgrove.workspace import run_dir

COMPONENTS = 4
STEPS = 256  # of one unit


def whole_steps(vector: Column | str) -> Column:
    """A vector in whole steps, rounded down; null if any of its numbers is missing
    or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64) if len(vectors) else np.zeros((0, 0), dtype=np.int64)


def _added(vectors: DataFrame, centre: list[int] | None) -> list[int]:
    """Sums over all ``vectors`` (``x``), exact: of each dimension, or with a
    ``centre`` the squares around it of each dimension and each sum of two."""

    def values(x: np.ndarray) -> Iterator[np.ndarray]:
        if centre is None:
            yield x
            return
        x = x - np.array(centre, dtype=x.dtype)
        yield x * x
        for i in range(x.shape[1] - 1):
            pair = x[:, i + 1 :] + x[:, i : i + 1]
            yield pair * pair

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            x = _matrix(batch["x"])
            reach = max(int(x.max()), -int(x.min()), *map(abs, centre or [0]))
            if 16 * reach**2 * len(x) >= 2**63:  # beyond 64 bits Python's own numbers take over
                x = x.astype(object)
            total = np.concatenate([v.sum(axis=0) for v in values(x)]).astype(object) + total
        if not isinstance(total, int):
            yield pd.DataFrame({"nth": np.arange(len(total)), "total": [str(t) for t in total]})

    parts = vectors.select("x").mapInPandas(run, "nth int, total string")
    sums = parts.groupBy("nth").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("nth").collect()
    return [int(r.total) for r in sums]


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance matrix (divisor n) of ``vectors`` with these ``sums``, each
    entry the double nearest to the exact value."""
    d = len(sums)
    # Squares are taken around the whole number next to the mean, which keeps them
    # small; what the mean itself is away from it is then taken off exactly.
    centre = [(2 * s + n) // (2 * n) for s in sums]
    off = [s - n * c for s, c in zip(sums, centre)]
    squares = iter(_added(vectors, centre))
    spread = [n * next(squares) - o * o for o in off]  # n² times the variance
    out = np.diag([float(Fraction(v, n * n)) for v in spread])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * next(squares) - (off[i] + off[j]) ** 2
            out[i, j] = out[j, i] = float(Fraction(both - spread[i] - spread[j], 2 * n * n))
    return out


def _projected(x: np.ndarray, n: int, sums: list[int], axes: np.ndarray) -> np.ndarray:
    return (x - np.array([s / n for s in sums])) @ axes


def _largest_error(vectors: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity."""
    k = axes.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for batch in batches:
            w = _projected(_matrix(batch["x"]), n, sums, axes)
            total += w.T @ w
        yield pd.DataFrame({"nth": np.arange(k * k), "total": total.ravel()})

    products = vectors.select("x").mapInPandas(run, "nth int, total double").groupBy("nth").agg(F.sum("total").alias("total"))
    return float(max(abs(r.total / n - (r.nth % (k + 1) == 0)) for r in products.collect()))


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """For each usable row of ``rows`` and each component, largest variance first:
    ``key``, ``component`` from 1, ``n`` different vectors, ``deviation`` (squared
    distance from the mean, n² times, in whole steps; null beyond 64 bits),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error`` (how far
    the covariance of the result is from the identity at most)."""
    spark = rows.sparkSession
    home = run_dir(spark, "whitening")
    rows.select(F.col(key).alias("key"), whole_steps(vector).alias("x")).where("x is not null").write.parquet(f"{home}/rows")
    steps = spark.read.parquet(f"{home}/rows")
    widths = steps.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width"))
    width = widths.first()
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if width is None or not width.width:
        return spark.createDataFrame([], schema)
    steps = steps.where(F.size("x") == width.width)
    steps.select("x").distinct().write.parquet(f"{home}/different")
    different = spark.read.parquet(f"{home}/different")
    n, sums = different.count(), _added(different, None)
    matrix = covariance(different, n, sums)
    variance, vectors = np.linalg.eigh(matrix)
    largest = [i for i in reversed(range(len(variance))) if variance[i] > variance[-1] * len(variance) * np.finfo(float).eps][:components]
    if variance[-1] <= 0 or not largest:
        return spark.createDataFrame([], schema)
    axes = vectors[:, largest] / np.sqrt(variance[largest])
    explained = variance[largest] / np.trace(matrix)
    error = _largest_error(different, n, sums, axes)
    k = len(largest)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low_bits = np.array([s % 2**64 for s in sums], dtype=np.uint64)
        for batch in batches:
            x = _matrix(batch["x"])
            # Unsigned numbers wrap around, which leaves a total below 2**63 exact.
            away = x.astype(np.uint64) * np.uint64(n) - low_bits
            size = ((x * float(n) - np.array(sums, dtype=float)) ** 2).sum(axis=1)
            deviation = pd.array((away * away).sum(axis=1).astype(np.int64), dtype="Int64")
            deviation[size > 2**63 * (1 - 1e-9)] = pd.NA
            out = batch[["key"]].loc[batch.index.repeat(k)].rename(columns={"key": key})
            yield out.assign(
                component=np.tile(np.arange(1, k + 1), len(x)),
                n=n,
                deviation=deviation.repeat(k),
                whitened=_projected(x, n, sums, axes).ravel(),
                explained=np.tile(explained, len(x)),
                identity_error=error,
            )

    return steps.mapInPandas(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"))
