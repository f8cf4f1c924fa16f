"""Whitening of embeddings: components that don't correlate and have a variance of one.

The covariance is summed over all vectors in Spark tasks.  Its eigenvectors are first computed in single precision and
then corrected by the iterations of Ogita and Aishima, which consist of matrix products in extended precision and double
the number of right digits each time.  Vectors whose eigenvalues are too close for that are separated by solving the
small problem inside their own span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WIDE = np.longdouble
_ROUNDS = 12
# Eigenvalues below this share of the largest are taken for zero; such components can't be scaled to a variance of one.
_LEAST_SHARE = 1e-13


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of eigenvalues that follow each other within ``gap``, two or more at a time."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1)
    return [group for group in groups if len(group) > 1]


def _orthogonal(vectors: np.ndarray) -> np.ndarray:
    """The nearest orthogonal matrix to one that is nearly so."""
    for _ in range(3):
        vectors = vectors + vectors @ (np.eye(len(vectors), dtype=_WIDE) - vectors.T @ vectors) / 2
    return vectors


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, both to double precision."""
    scale = float(np.abs(matrix).max()) or 1.0
    wide = matrix.astype(_WIDE) / scale
    vectors = _orthogonal(np.linalg.eigh(wide.astype(np.float32))[1].astype(_WIDE))
    unit, size = np.eye(len(matrix), dtype=_WIDE), float(np.linalg.norm(wide.astype(float)))
    change = np.inf
    for _ in range(_ROUNDS):
        rest = unit - vectors.T @ vectors
        turned = vectors.T @ wide @ vectors
        values = np.diag(turned) / (1 - np.diag(rest))
        off = turned - np.diag(values)
        # Eigenvalues that are closer than the present error can't tell their vectors apart.
        gap = float(2 * (np.linalg.norm(off.astype(float)) + size * np.linalg.norm(rest.astype(float))))
        clusters = _clusters(values, gap)
        apart = values[None, :] - values[:, None]
        close = np.eye(len(values), dtype=bool)
        for group in clusters:
            close[np.ix_(group, group)] = True
        step = np.where(close, rest / 2, (turned + values[None, :] * rest) / np.where(close, 1, apart))
        vectors = vectors + vectors @ step
        for group in clusters:
            # Around their mean, the small differences between the eigenvalues are all that is left.
            span = vectors[:, group]
            inner = span.T @ wide @ span - values[group].mean() * (span.T @ span)
            inner /= np.abs(inner).max() or 1
            vectors[:, group] = span @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1].astype(_WIDE)
        before, change = change, float(np.abs(step).max())
        if change < 1e-17 or (change < 1e-12 and change >= before):
            break
    vectors = _orthogonal(vectors)
    values = np.einsum("ij,ij->j", vectors, wide @ vectors)
    order = np.argsort(-values)
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def _moments(rows: DataFrame, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the vectors around ``centre`` and of their products.

    Every task adds up its own products and emits one row per dimension.  With whole numbers the sums are exact.
    """
    size = len(centre)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products, met = np.zeros(size), np.zeros((size, size)), False
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.column("x").slice(start, 4096)
                points = part.flatten().to_numpy().astype(float).reshape(len(part), size) - centre
                sums += points.sum(0)
                products += points.T @ points
                met = True
        if met:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(size, dtype=np.int32)), pa.array(sums), pa.array(list(products))], ["i", "total", "products"]
            )

    parts = rows.select("x").mapInArrow(each, "i int, total double, products array<double>")
    totals = parts.groupBy("i").agg(F.sum("total").alias("total"), *[F.sum(F.col("products")[j]).alias(f"p{j}") for j in range(size)])
    sums, products = np.zeros(size), np.zeros((size, size))
    for row in totals.collect():  # one row per dimension
        sums[row.i], products[row.i] = row.total, row[2:]
    return sums, products


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors of whole numbers on the main components of their distribution, each scaled to a variance of one.

    ``vectors`` has vec_id and x, an array of longs.  Returns for every row and component: vec_id, component (from 1, by
    falling variance), n (vectors in the fit), deviation (sum over the dimensions of (n * x - sum)^2; null if larger than
    a long), whitened, explained (the component's share of the total variance) and identity_error (how far the covariance
    of the result is from the identity).  The fit takes in every row, repeated ones as often as they occur.

    Rows without a vector or with a gap in it take no part, nor do vectors of another length than most have.  Components without any variance
    are left out; so a single vector, equal vectors and an empty table give no row.  Other columns are left out.
    """
    whole = F.forall("x", lambda value: value.isNotNull())
    rows = vectors.where((F.size("x") > 0) & whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = common.length, common.n
    rows = rows.where(F.size("x") == size)
    sums = np.array(rows.agg(*[F.sum(F.col("x")[i]) for i in range(size)]).first(), dtype=object)
    middle = np.array([int(s) // n for s in sums], float)
    shifted, products = _moments(rows, middle)
    mean = shifted / n
    values, axes = refined_eigenvectors(products / n - np.outer(mean, mean))
    kept = np.flatnonzero(values > _LEAST_SHARE * max(values[0], 0))[:components]
    if not len(kept) or values[0] <= 0:
        return vectors.sparkSession.createDataFrame([], schema)
    axes = axes[:, kept]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(kept))]) / np.sqrt(values[kept])
    total_variance, whole_sums = float(values.sum()), np.array([int(s) for s in sums], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("x").flatten().to_numpy().reshape(len(batch), size)
            scaled = n * points - whole_sums
            fits = (scaled.astype(float) ** 2).sum(1) < 2.0**63 - 2.0**12
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((scaled * scaled).sum(1), mask=~fits), pa.array(list((points - middle - mean) @ axes), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "x"],
            )

    projected = rows.mapInArrow(project, "vec_id long, deviation long, x array<double>").checkpoint()
    left, squares = _moments(projected, np.zeros(len(kept)))
    error = float(np.abs(squares / n - np.outer(left / n, left / n) - np.eye(len(kept))).max())
    shares = F.array(*[F.lit(float(v / total_variance)) for v in values[kept]])
    return projected.select("vec_id", "deviation", F.posexplode("x").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
