"""Whitening of embeddings: principal components of exactly known covariances.

Vectors count in steps of 1/256, as whole numbers, and each distinct vector counts once.  With n vectors and S their
sum, ``n x - S`` is a centred vector without fractions.  The covariance comes from squares alone: each task adds up the
squares of every dimension and of the sum of every two dimensions, and as

    variance(a + b) = variance(a) + variance(b) + 2 covariance(a, b)

the differences give all covariances.  Squares are added in three parts of small numbers, so no digit is lost, and only
the finished sums, one for each pair of dimensions, reach Spark's driver.

Rows whose vector is null or empty, or holds null, NaN or an infinite number, are left out, as are rows with another
number of dimensions than most.  An empty table gives an empty result.  Directions in which the vectors do not vary cannot be
scaled: their ``whitened`` is null.  Repeated ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import saved

STEPS = 256
LOW = 21
BLOCK_ROWS = 2048


@dataclass
class Whitening:
    """``n`` distinct vectors with sums ``total``; eigenvalues fall, and ``components`` has one unit vector a row."""

    n: int
    total: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.eigenvalues / self.eigenvalues.sum() if self.eigenvalues.sum() > 0 else self.eigenvalues

    def scales(self) -> np.ndarray:
        """What each component is multiplied with to get variance one; NaN where there is none."""
        least = self.eigenvalues.max(initial=0) * 1e-12
        return np.where(self.eigenvalues > least, np.maximum(self.eigenvalues, 1e-300) ** -0.5, np.nan)


def whole_steps(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~odd


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, x`` of the usable rows, all of one length."""
    usable = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(_usable(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.filter(F.size("vector") == (lengths["length"] if lengths else 0)).select("id", whole_steps(F.col("vector")).alias("x"))


def _square_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three numbers for each x that give its square as ``a 2^42 + b 2^22 + c``; thousands of them add up without overflow."""
    high, low = x >> LOW, x & ((1 << LOW) - 1)
    return high * high, high * low, low * low


def _centred(batch: pd.DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    return np.vstack(batch["x"].to_numpy()).astype(np.int64) * n - total


def _pair_squares(n: int, total: np.ndarray):
    """Sums of squares of each dimension (``i = j``) and of the sum of each two, by task."""
    first, second = np.triu_indices(len(total))

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                d = _centred(batch[start:start + BLOCK_ROWS], n, total)
                sums = [np.stack([part.sum(axis=0) for part in _square_parts(np.where(np.arange(i, len(total)) == i, 0, d[:, i:i + 1]) + d[:, i:])])
                        for i in range(len(total))]
                a, b, c = np.concatenate(sums, axis=1)
                yield pd.DataFrame({"i": first, "j": second, "a": a, "b": b, "c": c})

    return squares


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on the distinct ``x`` of whole vectors of one length; None without any."""
    sums = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("total")).orderBy("i").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["total"] for r in sums])
    parts = [F.sum(F.col(p).cast("decimal(38,0)")).alias(p) for p in "abc"]
    squares = vectors.select("x").mapInPandas(_pair_squares(n, total), "i int, j int, a long, b long, c long") \
        .groupBy("i", "j").agg(*parts).collect()
    square = {(r["i"], r["j"]): (int(r["a"]) << 2 * LOW) + (int(r["b"]) << LOW + 1) + int(r["c"]) for r in squares}
    covariance = np.zeros((len(total), len(total)))
    for (i, j), both in square.items():
        product = Fraction(both if i == j else both - square[i, i] - square[j, j], 1 if i == j else 2)
        covariance[i, j] = covariance[j, i] = product / n ** 3
    values, directions = np.linalg.eigh(covariance)
    components = directions.T[::-1]
    # Either sign would do; the largest entry is made positive, so that reruns agree.
    largest = np.abs(components).argmax(axis=1)
    signs = np.sign(components[np.arange(len(components)), largest])
    return Whitening(n, total, np.maximum(values[::-1], 0), components * signs[:, None])


def apply_whitening(vectors: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """The rows of ``vectors`` with ``whitened array<double>`` and ``deviation decimal(38,0)``.

    ``deviation`` is the sum of ``(n x - S)^2`` over all dimensions.
    """
    directions = (fitted.components[:components] * fitted.scales()[:components, None]).T

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch[start:start + BLOCK_ROWS]
                d = _centred(block, fitted.n, fitted.total)
                a, b, c = (part.sum(axis=1) for part in _square_parts(d))
                yield block.drop(columns="x").assign(whitened=list(d / fitted.n @ directions), a=a, b=b, c=c)

    kept = [f for f in vectors.schema.fields if f.name != "x"]
    added = [T.StructField("whitened", T.ArrayType(T.DoubleType())), *[T.StructField(p, T.LongType()) for p in "abc"]]
    rows = vectors.mapInPandas(project, T.StructType(kept + added))
    part = [F.col(p).cast("decimal(38,0)") * F.lit(1 << shift).cast("decimal(19,0)") for p, shift in zip("abc", (2 * LOW, LOW + 1, 0))]
    numbers = F.transform("whitened", lambda z: F.when(~F.isnan(z), z))
    return rows.select(*[f"`{f.name}`" for f in kept], numbers.alias("whitened"), (part[0] + part[1] + part[2]).cast("decimal(38,0)").alias("deviation"))


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity, in its worst entry."""
    z = [F.get("whitened", F.lit(k)) for k in range(components)]
    worst = F.greatest(*[F.abs(F.covar_pop(z[i], z[j]) - float(i == j)) for i in range(components) for j in range(i + 1)], F.lit(0.0))
    return whitened.agg(worst.alias("worst")).first()["worst"]


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """One row per usable vector and component.

    Columns: ``id, component, n, deviation, whitened, explained, identity_error``; components count from 1.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    distinct = saved(vectors.select("x").distinct(), "whitening-vectors")
    fitted = fit_whitening(distinct)
    if fitted is None:
        return vectors.selectExpr("id", "1 as component", "0L as n", "0BD as deviation", "0D as whitened", "0D as explained", "0D as identity_error").limit(0)
    components = min(components, len(fitted.total))
    error = identity_error(apply_whitening(distinct, fitted, components), components)
    shares = F.array(*[F.lit(float(s)) for s in fitted.explained()[:components]])
    return apply_whitening(vectors, fitted, components).select("id", "deviation", F.posexplode("whitened").alias("k", "whitened")) \
        .select("id", (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(shares, F.col("k")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
