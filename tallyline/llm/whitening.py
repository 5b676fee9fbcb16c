"""Whiten vectors: project them on the eigenvectors of their covariance and scale to unit variance.

Sums and the covariance are taken by all tasks together, so the driver only meets one matrix as large as
the number of dimensions squared. Its eigenvectors are found in single precision, which is fast, and then
refined by matrix multiplications in extended precision after Ogita and Aishima: each pass squares the
error. Where eigenvalues lie too close for the current accuracy, the pass can only make their vectors
orthogonal; their common subspace converges all the same, and a small problem inside it, with the shared
part of the eigenvalues taken out, then tells them apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallyline.llm.tables import read_table, stored

#: Refinement in single steps; convergence takes three to five from single precision.
MOST_PASSES = 20
CONVERGED = 1e-16
ROWS_AT_ONCE = 8_192


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their sums and their covariance (divisor n)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """Mean, unit components as columns by falling eigenvalue, eigenvalues and the trace of the covariance."""

    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def is_whole(vector: str) -> Column:
    """True for vectors with entries, all of them finite numbers."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fine), F.lit(False))


def _matrix(column, dimensions: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _summed(vectors: DataFrame, vector: str, width: int, rows_to_cells) -> np.ndarray:
    """``rows_to_cells`` of all rows, added up cell by cell; every task sends one value a cell into the sums."""

    def cells(batches):
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = rows_to_cells(_matrix(batch.column(0).slice(start, ROWS_AT_ONCE), width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    sums = vectors.select(vector).mapInArrow(cells, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("cell")
    return found["value"].to_numpy()


def moments(vectors: DataFrame, vector: str) -> Moments | None:
    """Moments of the vectors of one column, centred before they are multiplied; None without rows."""
    first = vectors.select(F.size(vector)).first()
    if first is None:
        return None
    width = first[0]
    counted = _summed(vectors, vector, width, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n
    products = _summed(vectors, vector, width, lambda x: (x - mean).T @ (x - mean))
    return Moments(n, sums, products.reshape(width, width) / n)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, by falling eigenvalue, to double precision."""
    scale = float(np.abs(matrix).max()) or 1.0
    a = ((matrix + matrix.T) / 2 / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    values, together = None, None
    for _ in range(MOST_PASSES):
        x, values, change, clusters = _refine(a, x)
        if change < CONVERGED and len(clusters) in (0, together):
            break  # What is still together has equal eigenvalues, so any basis of it will do.
        x, together = _split_clusters(a, x, values, clusters), len(clusters)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(x))] < 0, -1, 1)
    return (values[order] * scale).astype(np.float64), x.astype(np.float64)


def _refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, list[np.ndarray]]:
    """One pass: better vectors, eigenvalues, the size of the change, and clusters of eigenvalues it cannot tell apart."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ (a @ x)
    r, s = (r + r.T) / 2, (s + s.T) / 2  # Rounding must not bend the vectors away from right angles.
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    doubt = 2 * (np.sqrt((off**2).sum()) + np.abs(values).max() * np.sqrt((r**2).sum()))
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > doubt
    e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > doubt) + 1
    clusters = [c for c in np.split(order, breaks) if len(c) > 1]
    return x + x @ e, values, float(np.abs(e).max()), clusters


def _split_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, clusters: list[np.ndarray]) -> np.ndarray:
    """Turn the vectors of each cluster within their subspace, solving for what its eigenvalues do not share."""
    x = x.copy()
    for c in clusters:
        inside = x[:, c]
        shared = values[c].mean()
        small = inside.T @ (a @ inside - shared * inside)
        size = np.abs(small).max()
        if size > 0:
            x[:, c] = inside @ np.linalg.eigh((small / size).astype(np.float64))[1].astype(a.dtype)
    return x


def fit_whitening(fitted: Moments, components: int) -> Whitening:
    """The whitening on the first ``components`` eigenvectors (all, if there are fewer dimensions)."""
    values, vectors = refined_eigenvectors(fitted.covariance)
    return Whitening(fitted.sums / fitted.n, vectors[:, :components], values[:components], float(np.trace(fitted.covariance)))


def whiten(vectors: DataFrame, vector: str, fit: Whitening, output: str = "whitened") -> DataFrame:
    """``vectors`` plus the whitened vector. Components without variance give 0."""
    spread = fit.eigenvalues > max(fit.trace, 0.0) * 1e-15
    scaled = np.where(spread, fit.components / np.sqrt(np.where(spread, fit.eigenvalues, 1.0)), 0.0)
    width, mean, place = len(fit.mean), fit.mean, vectors.columns.index(vector)

    def project(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = (_matrix(part.column(place), width) - mean) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, output])


    return vectors.mapInArrow(project, StructType([*vectors.schema.fields, StructField(output, ArrayType(DoubleType()))]))


def whitened_embeddings(spark, folder: str, components: int = 4, steps: int = 256) -> DataFrame:
    """First whitened components of the stored embeddings, one row per vector and component.

    Entries are read as whole multiples of 1/``steps``. Copies of a vector count once in the fit, so that
    re-used texts do not bend it. Vectors that are missing or hold missing or non-finite entries take no
    part, nor do those of another length than most; without any vector there are no rows.
    ``identity_error`` tells how far the covariance of the result is from the identity.
    """
    table = read_table(spark, folder, "embeddings").where(is_whole("embedding"))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    table = table.select("vec_id", whole.alias("x"))
    lengths = table.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    table = table.where(F.size("x") == (lengths["width"] if lengths else 0))
    distinct = stored(table.select("x").distinct(), "distinct-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = moments(distinct, "x")
    if fitted is None:
        return spark.createDataFrame([], schema)
    fit = fit_whitening(fitted, components)
    check = moments(whiten(distinct, "x", fit).select("whitened"), "whitened")
    error = float(np.abs(check.covariance - np.eye(len(check.covariance))).max())
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums])
    deviation = F.aggregate(F.zip_with("x", sums, lambda x, s: x * fitted.n - s), F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*[F.lit(float(e / fit.trace) if fit.trace > 0 else 0.0) for e in fit.eigenvalues])
    rows = whiten(table, "x", fit).withColumn("deviation", deviation)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
