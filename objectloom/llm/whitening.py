"""Whitening of vectors: their leading components, with mean zero, variance one and no correlation.

The components are the leading eigenvectors of the covariance matrix, which is
never built. A block of trial vectors Q is improved by passes over the data,
each of which returns the sum of x (x . Q) over the centred rows x. A Chebyshev
polynomial of such passes damps what lies below the block's smallest eigenvalue
estimate. The block is then made orthonormal, and its best combinations
(Rayleigh-Ritz) are kept. This repeats until the residuals of all wanted
components show that they are eigenvectors up to rounding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.llm.components import saved
from objectloom.llm.topk import matrix, quantize
from objectloom.sources.tables import read_table

# Residuals of certified components, and variances that count as zero, as parts of the largest variance.
CERTIFIED = 1e-13
NO_VARIANCE = 1e-12
# Largest factor between two components in one polynomial, so that rounding does not hide the smaller.
AMPLIFIED = 1e8
ROUNDS = 100


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` per dimension; ``variances`` of the
    components, which are the columns of ``vectors``; the ``total`` variance; and
    the largest entry by which the whitened covariance misses the identity."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` less the mean, whose whole part is taken off exactly."""
        return (rows - self.sums // self.n) - (self.sums % self.n) / self.n


def summed(rows: DataFrame, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all blocks of rows, added up by cell before it reaches the driver."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            total += part(matrix(batch.column(0), shape[0]))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.select("x").mapInArrow(sums, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(math.prod(shape), np.int64 if kind == "long" else np.float64)
    for cell, value in cells.collect():
        out[cell] = value
    return out.reshape(shape)


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric, non-negative matrix and their
    vectors, from its ``product`` with blocks of up to ``3 * k`` columns."""
    block = min(width, 3 * k)
    trial = np.linalg.qr(np.random.default_rng(0).standard_normal((width, block)))[0]
    for _ in range(ROUNDS):
        image = product(trial)
        values, turn = np.linalg.eigh(trial.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        trial, image = trial @ turn, image @ turn
        largest = max(values[0], 0)
        if np.linalg.norm((image - trial * values)[:, :k], axis=0).max() <= CERTIFIED * largest:
            return values[:k], trial[:, :k]
        # Chebyshev polynomials stay within 1 on [0, 2 * half] and grow steeply beyond.
        half = max(values[-1], NO_VARIANCE * largest) / 2
        degree = max(2, int(math.log(AMPLIFIED) / math.acosh(max(largest / half - 1, 1.001))))
        before, now = trial, image / half - trial
        for _ in range(min(degree, 30) - 1):
            before, now = now, 2 * (product(now) / half - now) - before
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
        trial = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no {k} components certified in {ROUNDS} rounds")


def whole_vectors(vectors: DataFrame, scale: int, offset: int, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``id, x`` with ``x`` = floor(scale * component) + offset, and the number of
    components. Shorter vectors count as filled up with zeros."""
    rows = quantize(vectors, scale, id_col, vector_col)
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    full = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    return rows.select("id", F.transform(full, lambda v: v + offset).alias("x")), width


def fit_whitening(rows: DataFrame, width: int, k: int = 16) -> Whitening | None:
    """Learn up to ``k`` components from the distinct vectors ``x`` of ``rows``; none without rows.
    Components without variance are left out."""
    distinct = saved(rows.select("x").distinct(), "vectors")
    n = distinct.count()
    if not n:
        return None
    sums = summed(distinct, (width,), lambda x: x.sum(0), "long")
    fit = Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), 0.0, 0.0)
    fit.total = float(summed(distinct, (width,), lambda x: (fit.centred(x) ** 2).sum(0)).sum()) / n
    if not fit.total:
        return fit

    def product(trial: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = fit.centred(x)
            return x.T @ (x @ trial)

        return summed(distinct, trial.shape, part) / n

    values, vectors = leading_components(product, width, min(k, width))
    some = values > NO_VARIANCE * values[0]
    fit.variances, fit.vectors = values[some], vectors[:, some]
    scaled = fit.vectors / np.sqrt(fit.variances)

    def square(x: np.ndarray) -> np.ndarray:
        white = np.zeros((width, width))
        done = fit.centred(x) @ scaled
        white[: done.shape[1], : done.shape[1]] = done.T @ done
        return white

    k = len(fit.variances)
    fit.identity_error = float(np.abs(summed(distinct, (width, width), square)[:k, :k] / n - np.eye(k)).max())
    return fit


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` for every row of ``rows`` (id, x).

    ``deviation`` is the sum of (n * x - sum) squared over the dimensions, exact,
    and null if it exceeds a long. ``whitened`` has one value per component.
    """
    width, scaled = len(fit.sums), fit.vectors / np.sqrt(fit.variances)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            white = fit.centred(x) @ scaled
            far = float(np.abs(fit.centred(x)).max(initial=0)) * fit.n
            whole = np.int64 if max(far * far * width, float(np.abs(x).max(initial=0)) * fit.n) < 2.0**62 else object
            off = ((x.astype(whole) * fit.n - fit.sums.astype(whole)) ** 2).sum(1)
            deviation = pa.array([v if v < 2**63 else None for v in off.tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(white), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    return rows.select("id", "x").mapInArrow(answer, "id long, deviation long, whitened array<double>")


def whitened_components(
    vectors: DataFrame, k: int = 16, scale: int = 64, offset: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Up to ``k`` whitened components of every vector, one row each:
    ``<id_col>, component, n, deviation, whitened, explained, identity_error``.

    Vectors are rounded down to whole multiples of 1 / ``scale`` and shifted by
    ``offset``. The components are fitted to each distinct vector once and are
    numbered from 1 by falling variance; ``explained`` is their part of all
    variance. Vectors that are null, empty, or hold a null or a non-finite
    component take no part. Where all vectors are equal there are no components
    and so no rows; the same holds for an empty table.
    """
    rows, width = whole_vectors(vectors, scale, offset, id_col, vector_col)
    fit = fit_whitening(rows, width, k)
    if fit is None or not len(fit.variances):
        empty = f"`{id_col}` long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], empty)
    shares = F.array(*(F.lit(float(v / fit.total)) for v in fit.variances))
    found = whiten(rows, fit).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def run_whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whitened_components(read_table(spark, data_dir, "embeddings"), offset=1_000_000)
