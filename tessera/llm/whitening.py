"""Whitening of embeddings by shifted Cholesky QR over distributed Gram matrices.

The centred vectors are the rows of a tall matrix that stays spread over the tasks. One pass sums its Gram
matrix, whose Cholesky factor turns the rows, by a triangular solve, into nearly orthogonal ones. A small
shift on the first Gram matrix lets that step succeed even if columns are all but dependent. Passes repeat
until the rows are orthogonal to double precision. The product of the factors is the R of a QR
decomposition, so its singular values and vectors are those of the whole matrix: the components. The
driver and each task hold matrices of the vectors' dimension only.

Entries are put on a whole-number grid first. Sums, means and squared deviations are exact that way, whatever
the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import keep, table

#: Passes after which the factors are taken as they are, and the distance from orthogonal that ends them.
PASSES, ORTHOGONAL = 8, 1e-13

#: Grid values beyond this are set to it. It keeps sums of a million million vectors' parts within a long.
LARGEST = 1 << 40


@dataclass
class Whitening:
    """What ``fit_whitening`` learns. ``components`` has one unit column per component, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> np.ndarray:
        return _centred(points, self.n, self.sums)

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.components / np.sqrt(self.variances)

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Exact sums of ``(n * x - sum)^2``; null where one is too large for a long."""
        about = (self.centred(points) ** 2).sum(axis=1) * float(self.n) ** 2
        whole, rest = np.divmod(self.sums, self.n)
        fits = about < 2.0 ** 63 * 0.999
        exact = ((self.n * (np.where(fits[:, None], points, whole) - whole) - rest) ** 2).sum(axis=1)
        return [int(x) if ok else None for x, ok in zip(exact, fits)]


def _centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Points less their mean. Whole parts are taken off before anything is rounded."""
    whole, rest = np.divmod(sums, n)
    return (points - whole) - rest / n


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(points: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The Gram matrix of ``prepare(points)``: one partial matrix a task, added up row by row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = prepare(_matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total))], names=["i", "row"])

    def add(key: tuple[pa.Scalar, ...], group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_matrix(batch.column(1)).sum(axis=0) for batch in group)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total])], names=["i", "row"])

    schema = "i int, row array<double>"
    rows = points.select("point").mapInArrow(partial, schema).groupBy("i").applyInArrow(add, schema).collect()
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["i"])]).reshape(size, size)


def _orthogonalise(points: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The R factor of the centred points."""
    size = len(sums)
    factors: list[np.ndarray] = []

    def prepare(rows: np.ndarray) -> np.ndarray:
        rows = _centred(rows, n, sums)
        for factor in factors:
            rows = _solve(rows, factor)
        return rows

    product = np.eye(size)
    for step in range(PASSES):
        gram = _gram(points, prepare, size)
        norm = np.linalg.norm(gram, 2)
        if not norm or step and np.abs(gram - np.eye(size)).max() <= ORTHOGONAL * max(n, size) ** 0.5:
            break
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps * norm
        try:
            factor = np.linalg.cholesky(gram + (0 if step else shift) * np.eye(size)).T
        except np.linalg.LinAlgError:  # columns that depend on others leave nothing to divide by
            factor = np.linalg.cholesky(gram + shift * np.eye(size)).T
        factors.append(factor)
        product = factor @ product
    return product if factors else np.zeros((size, size))


def fit_whitening(points: DataFrame, count: int = 16) -> Whitening | None:
    """Learn up to ``count`` whitening components from ``points(point array<long>)``, all of one length.

    Every row counts once. Directions in which the points do not vary have no component; without any
    points the result is None."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total])], names=["n", "sums"])

    sums = (points.select("point").mapInArrow(partial, "n long, sums array<long>").select("n", F.posexplode("sums"))
            .groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect())
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["sum"] for r in sums], np.int64)
    r = _orthogonalise(points, n, total)
    _, spread, directions = np.linalg.svd(r)
    found = min(count, int((spread > 1e-12 * spread[0]).sum()))
    model = Whitening(n, total, directions[:found].T, spread[:found] ** 2 / n, float((r ** 2).sum() / n))
    if found:
        model.identity_error = float(np.abs(_gram(points, model.whiten, found) / n - np.eye(found)).max())
    return model


def grid_points(vectors: DataFrame, column: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``(vec_id, point)``: entries times ``scale``, rounded down, plus ``offset``.

    Vectors that are null or hold a null or a non-finite number are left out, and so are those that do not
    have the commonest length (of equally common ones, the greatest)."""
    c = F.col(column)
    usable = vectors.where(c.isNotNull() & F.forall(c, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = usable.groupBy(F.size(c).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    size = lengths["size"] if lengths else 0

    def place(x):
        scaled = F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
        return F.floor(scaled).cast("long") + offset

    return usable.where((F.size(c) == size) & (F.size(c) > 0)).select("vec_id", F.transform(c, place).alias("point"))


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """One row per row of ``points(vec_id, point)`` and component, numbered from 1."""
    count = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explained = model.variances / model.total_variance
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), model.n)), pa.array(model.deviations(rows), pa.int64()).take(each),
                pa.array(model.whiten(rows).ravel()), pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(each), model.identity_error))], names=names)

    schema = (f"vec_id {points.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    names = [part.split()[0] for part in schema.split(", ")]
    return points.select("vec_id", "point").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, learned from each distinct grid point once."""
    points = grid_points(table(spark, data_dir, "embeddings"))
    distinct = keep(points.select("point").distinct(), "distinct-points")
    model = fit_whitening(distinct) or Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0)
    return whiten(points, model)
