"""Whitening of embedding vectors by principal components.

Entries become integers first, so counts, sums and deviations are exact.  The
scatter of the centred vectors is added up in Spark; what is left has the size
of one matrix over the dimensions, however many vectors there are.  Its
Cholesky factor is taken with pivoting, and one-sided Jacobi rotations make the
columns of that factor orthogonal: their squared lengths are the eigenvalues,
their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.tables import stored

SCALE = 256
#: Larger products would not be exact as doubles.
LIMIT = 2.0**53
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``f`` of full column rank with ``f @ f.T`` equal to the positive semidefinite ``a``.

    Each step takes the dimension with the most variance left.  Rows come back
    in the order of ``a``; in the order of the pivots they are triangular.
    """
    left = np.diag(a).astype(float).copy()
    factor = np.zeros((len(a), 0))
    enough = len(a) * np.finfo(float).eps * left.max(initial=0)
    while factor.shape[1] < len(a) and left.max() > enough:
        pivot = int(left.argmax())
        column = (a[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        # dimensions that were pivots before have nothing left
        column[left == 0] = 0
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times rotations that make its columns orthogonal, longest first (one-sided Jacobi).

    A sweep meets every pair of columns once, in rounds of disjoint pairs as in
    a tournament.
    """
    u = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats = np.arange(u.shape[1])
    for _ in range(sweeps if len(seats) > 1 else 0):
        worst = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            x, y = u[:, p], u[:, q]
            a, b, c = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            cosine = np.abs(c) / np.maximum(np.sqrt(a * b), np.finfo(float).tiny)
            worst = max(worst, float(cosine.max()))
            turn = cosine > 1e-16
            slope = (b - a) / np.where(turn, 2 * c, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cos = 1 / np.hypot(1, tangent)
            u[:, p], u[:, q] = cos * (x - tangent * y), cos * (tangent * x + y)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-15 * len(factor):
            break
    return u[:, np.argsort(-(u * u).sum(axis=0), kind="stable")][:, : factor.shape[1]]


def whole_entries(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries times 256 rounded down, of all vectors whose entries are there and finite."""
    entries = F.col("embedding").cast("array<double>")

    def usable(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) * SCALE < LIMIT)

    return vectors.filter(F.forall(entries, usable)).select(F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * SCALE)).alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(vectors: DataFrame, size: int, product) -> np.ndarray:
    """The sum over all vectors of ``product(x)`` [size, size]; each task sends one matrix into the shuffle."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                total += product(_rows(batch.column("x").slice(at, 1024)))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "value"])

    out = np.zeros(size * size)
    for cell, value in vectors.mapInArrow(summed, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out.reshape(size, size)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each vector the exact sum over dimensions of (n * x - sums) ** 2; null where a long cannot hold it."""
    widest = n * int(np.abs(x).max(initial=0)) + int(max(map(abs, sums), default=0))
    if widest**2 * max(len(sums), 1) < 1 << 63:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first principal components of every vector, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null or hold a
    null, infinite or undefined entry (or one of 2**45 and more) are left out, as
    are those of another length than most have.  What repeats counts once for
    the fit.  Columns, for each vector and component: ``n`` (vectors in the fit),
    ``deviation`` (squared distance from the mean, times the square of ``n``),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity at most).  Components without variance are not returned, so equal
    vectors, or a single one, give no rows.
    """
    spark = vectors.sparkSession
    rows = stored(whole_entries(vectors), "entries")
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None or length["size"] == 0:
        return spark.createDataFrame([], WHITENED)
    size = length["size"]
    rows = rows.filter(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "fit")
    places = fit.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.sum(F.col("entry").cast("decimal(18,0)")).alias("sum"), F.count("*").alias("n")).collect()
    n, sums = places[0]["n"], np.array([int(p["sum"]) for p in sorted(places)], object)

    def centred(x: np.ndarray) -> np.ndarray:
        return x - (sums / n).astype(float)

    def scatter(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _added_up(fit, size, scatter) / n
    found = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    values = (found**2).sum(axis=0)
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    # unit columns, divided by the deviation along them
    weights = found / values
    explained = values / np.trace(covariance)

    def spread(x: np.ndarray) -> np.ndarray:
        return (centred(x) @ weights).T @ (centred(x) @ weights)

    error = float(np.abs(_added_up(fit, len(values), spread) / n - np.eye(len(values))).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(values)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                x = _rows(part.column("x"))
                each = np.repeat(np.arange(len(x)), many)
                columns = [
                    part.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                    pa.array((centred(x) @ weights).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, WHITENED)
