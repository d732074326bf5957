"""Whitening of vectors: projections on the main axes of their covariance, scaled to unit variance.

The covariance is summed on Spark; its eigenvectors are found on the driver, whose work depends
on the number of dimensions alone. A solution in single precision is a good start, and a few
rounds of matrix products in higher precision correct it. Eigenvalues that lie too close together
for that correction are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.llm.common import columns, map_batches, slices, stage

#: Rounds of correction; each about doubles the number of right digits, so few are needed.
_ROUNDS = 12
#: Axes with a smaller share of the whole variance are rounding errors of a vector space with fewer dimensions.
_NO_VARIANCE = 1e-12
_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Main axes of ``count`` integer vectors with per-dimension ``sums``; one column of ``axes`` each."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less their mean. The whole part goes first, as large numbers would swallow small differences."""
        whole = self.sums // self.count
        return (vectors - whole) - (self.sums - whole * self.count) / self.count

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sums of (count x entry - sum of the dimension) squared, exactly; null where no 64-bit integer holds one."""
        gaps = self.count * vectors - self.sums
        too_large = (gaps.astype(float) ** 2).sum(1) >= 2.0**63
        return pa.array((gaps**2).sum(1), mask=too_large)


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    exact = matrix.astype(np.longdouble)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(_ROUNDS):
        # How far the vectors are from being orthonormal, and from making the matrix diagonal.
        skew = np.eye(len(exact)) - vectors.T @ vectors
        inner = vectors.T @ exact @ vectors
        # Rounding must not break the symmetry, since small gaps would enlarge the difference.
        skew, inner = (skew + skew.T) / 2, (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        reach = 2 * (np.linalg.norm((inner - np.diag(values)).astype(float)) + np.linalg.norm(matrix) * np.linalg.norm(skew.astype(float)))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= reach
        change = np.where(close, skew / 2, (inner + values[None, :] * skew) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        for members in _clusters(values, reach):
            # Less their common value, the members differ by as much as the numbers are large.
            part = vectors[:, members]
            small = part.T @ (exact @ part - values[members].mean() * part)
            vectors[:, members] = part @ np.linalg.eigh(((small + small.T) / 2).astype(float))[1]
        if np.abs(change).max() < np.finfo(float).eps:
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt(np.einsum("ij,ij->j", vectors, vectors))[order]
    return values[order].astype(float), vectors.astype(float)


def _clusters(values: np.ndarray, reach: float) -> Iterator[np.ndarray]:
    """Runs of two or more eigenvalues, each within ``reach`` of the next."""
    order = np.argsort(values)
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > reach) + 1):
        if len(run) > 1:
            yield run


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of the distinct rows of ``vectors`` (x: array of integers, all equally long).

    Only sums per dimension and per pair of dimensions reach the driver. None if all vectors are equal.
    """
    distinct = stage(vectors.select("x").distinct(), "distinct-vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, 0
        for block in map(_matrix, slices(batches, _ROWS)):
            count, sums = count + len(block), sums + block.sum(0)
        if count:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(sums)), "n": np.full(len(sums), count), "total": sums})

    totals = map_batches(distinct, add, "i long, n long, total long").groupBy("i").agg(F.sum("n"), F.sum("total")).orderBy("i").collect()
    if not totals:
        return None
    sums = np.array([row[2] for row in totals])
    mean = Whitening(totals[0][1], sums, np.ones(0), np.zeros((len(sums), 0)), np.ones(0))
    covariance = _covariance(distinct, mean.centred, mean.count)
    variances, axes = eigen(covariance)
    kept = np.flatnonzero(variances > _NO_VARIANCE * np.trace(covariance))[:components]
    if not len(kept):
        return None
    found = Whitening(mean.count, sums, variances[kept], axes[:, kept], variances[kept] / np.trace(covariance))
    error = np.abs(_covariance(distinct, found.apply, found.count) - np.eye(len(kept))).max()
    return Whitening(found.count, sums, found.variances, found.axes, found.explained, float(error))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _covariance(vectors: DataFrame, centred, count: int) -> np.ndarray:
    """Mean products of each two dimensions of ``centred`` vectors; every task adds up its own rows first."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in map(_matrix, slices(batches, _ROWS)):
            if len(block):
                product = centred(block).T @ centred(block)
                total = product if total is None else total + product
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total[i, j]})

    sums = map_batches(vectors, multiply, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    size = int(sums["i"].max()) + 1
    matrix = np.zeros((size, size))
    matrix[sums["i"], sums["j"]] = matrix[sums["j"], sums["i"]] = sums["total"] / count
    return matrix


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened projections of ``vectors`` (vec_id, x: array of integers): one row per vector and component.

    Every vector counts once in the fit, however often it occurs, and every row gets its result.
    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (see
    :meth:`Whitening.deviations`), whitened, explained (share of the whole variance) and
    identity_error (how far the covariance of all results is from the identity).

    A vector that is null, empty or holds a null gets no rows, nor does one of another length than
    most. Components without variance are left out: equal vectors, like an empty table, give an
    empty result. Null and repeated ids are kept; other columns are ignored.
    """
    rows = columns(vectors, vec_id="long", x="array<bigint>").where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = rows.where(F.size("x") == (length["length"] if length else 0))
    found = fit(rows, components) if length else None
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    numbers = np.arange(1, len(found.variances) + 1, dtype=np.int32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            block = _matrix(batch)
            each = pa.array(np.repeat(np.arange(len(block)), len(numbers)))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(each), "component": np.tile(numbers, len(block)), "n": np.full(len(each), found.count),
                "deviation": found.deviations(block).take(each), "whitened": found.apply(block).ravel(),
                "explained": np.tile(found.explained, len(block)), "identity_error": np.full(len(each), found.identity_error)})

    return map_batches(rows, project, schema)
