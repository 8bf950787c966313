"""Whiten vectors: project them on the principal axes of all vectors, each axis scaled to variance 1.

Components become integers first, so that sums over all vectors are exact and do not
depend on how the rows are spread. The covariance is summed by Spark; only numbers per
pair of dimensions reach the driver. Its eigenvectors are found in single precision and
then refined in higher precision by the matrix-multiplication iteration of Ogita and
Aishima. That iteration can't tell eigenvectors apart whose eigenvalues nearly agree, so
such clusters are solved on their own, inside the space that they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 2**53  # whole numbers up to here are exact in double precision
LIMIT = float(2**52)
DIGITS = 10**38
STEPS = 12
NO_VARIANCE = 1e-15


@dataclass(frozen=True)
class Whitening:
    """``axes`` holds one unit eigenvector per column, by falling ``variances``."""

    n: int
    sums: tuple[int, ...]
    centre: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    trace: float


def integer_rows(vectors: pa.Array, size: int, scale: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, integers): which vectors have ``size`` finite components, and floor(scale * c) + shift of each."""
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    flat = pc.list_flatten(vectors.take(pa.array(rows))).cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(len(rows), size)  # null becomes NaN
    finite = np.isfinite(values).all(axis=1)
    whole = np.clip(np.floor(scale * values[finite]), -LIMIT, LIMIT).astype(np.int64)
    return rows[finite], whole + shift


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sum of each product of two columns, as whole numbers of any size."""
    largest = max(1, int(np.abs(rows).max(initial=0)))
    step = EXACT // largest**2
    if not step:
        return rows.T.astype(object) @ rows.astype(object)
    total = np.zeros((rows.shape[1],) * 2, object)
    for i in range(0, len(rows), step):
        part = rows[i: i + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def _norm(x: np.ndarray) -> float:
    """An upper bound of the spectral norm."""
    size = np.abs(x)
    return float(np.sqrt(size.sum(axis=0).max() * size.sum(axis=1).max()))


def _solve_clusters(axes: np.ndarray, a: np.ndarray, values: np.ndarray, tolerance: float) -> np.ndarray:
    """Turn the axes of each cluster of eigenvalues, within their span, to their own eigenvectors."""
    order = np.argsort(-values, kind="stable")
    borders = np.flatnonzero(values[order][:-1] - values[order][1:] > tolerance) + 1
    for group in np.split(order, borders):
        own = axes[:, group]
        small = own.T @ a @ own - values[group].mean() * (own.T @ own)
        size = np.abs(small).max()
        if np.abs(small - np.diag(np.diag(small))).max() > len(a) * np.finfo(a.dtype).eps:
            turn = np.linalg.eigh(((small + small.T) / (2 * size)).astype(np.float64))[1]
            axes[:, group] = own @ turn.astype(axes.dtype)
    return axes


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors) of a symmetric matrix in extended precision, by falling value."""
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    axes = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    for kind in (np.float64, np.longdouble):
        a, axes, one = (matrix / scale).astype(kind), axes.astype(kind), np.eye(len(matrix), dtype=kind)
        for _ in range(STEPS):
            lost = one - axes.T @ axes
            inner = axes.T @ a @ axes
            inner = (inner + inner.T) / 2  # rounding must not tilt axes whose values nearly agree
            values = np.diag(inner) / (1 - np.diag(lost))
            tolerance = 2 * (_norm(inner - np.diag(values)) + _norm(a) * _norm(lost))
            gaps = values[None, :] - values[:, None]
            apart = np.abs(gaps) > tolerance
            step = np.where(apart, (inner + values[None, :] * lost) / np.where(apart, gaps, 1), lost / 2)
            axes = axes + axes @ step
            if np.abs(step).max() < len(matrix) * np.finfo(kind).eps:
                break
            if not (apart | (one > 0)).all():
                axes = _solve_clusters(axes, a, values, tolerance)
    values = np.diag(axes.T @ a @ axes)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, axes[:, order]


def _summed(parts: DataFrame) -> dict[int, int]:
    """``parts`` holds arrays of decimals; the sum of each place over all rows."""
    places = parts.select(F.posexplode("values").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total"))
    return {x.place: int(x.total) for x in places.collect()}


def _partial(total: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([[Decimal(int(x)) for x in total]], pa.list_(pa.decimal128(38, 0)))], names=["values"])


def fit(vectors: DataFrame, column: str = "embedding", scale: int = 64, shift: int = 0, components: int = 32) -> Whitening | None:
    """The principal axes of all vectors; None if no vector can be used.

    Vectors that are null, hold null or non-finite components or have another length than most
    take no part. Equal rows each count. The driver works on a matrix of dimensions by dimensions.
    """
    source = vectors.select(F.col(column).alias("vector"))
    lengths = source.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.col("count").desc(), F.col("size").desc()).first()
    if common is None:
        return None
    size = common["size"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, object)
        for batch in batches:
            _, rows = integer_rows(batch.column(0), size, scale, shift)
            total[0] += len(rows)
            total[1:] += rows.sum(axis=0) if np.abs(rows).max(initial=0) * max(len(rows), 1) < 2**63 else rows.astype(object).sum(axis=0)
        yield _partial(total)

    found = _summed(source.mapInArrow(add_up, "values array<decimal(38,0)>"))
    n, sums = found.get(0, 0), [found.get(i + 1, 0) for i in range(size)]
    if not n:
        return None
    centre = [round(Fraction(x, n)) for x in sums]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for batch in batches:
            _, rows = integer_rows(batch.column(0), size, scale, shift)
            total += exact_products(rows - np.array(centre))
        yield _partial(total[np.triu_indices(size)])

    found = _summed(source.mapInArrow(multiply, "values array<decimal(38,0)>"))
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    covariance = np.zeros((size, size), np.longdouble)
    for place, (i, j) in enumerate(zip(*np.triu_indices(size), strict=True)):
        top, below = n * found[place] - rest[i] * rest[j], n * n
        near = top / below
        p, q = near.as_integer_ratio()
        covariance[i, j] = covariance[j, i] = np.longdouble(near) + np.longdouble((top * q - p * below) / (below * q))
    values, axes = refined_eigenvectors(covariance)
    trace = covariance.trace()
    kept = np.flatnonzero(values > NO_VARIANCE * trace)[:components]
    return Whitening(n, tuple(sums), tuple(centre), axes[:, kept].astype(np.float64), values[kept].astype(np.float64), float(trace))


def whiten(vector: Column, model: Whitening, scale: int = 64, shift: int = 0) -> Column:
    """``whitened``, the projections on the model's axes, and ``deviation``, the sum over all dimensions of
    (n * x - sum of all x) squared, null beyond 38 digits. Vectors that take no part give null.

    ``scale`` and ``shift`` are those that the model was fitted with.
    """
    size, n = len(model.sums), model.n
    centre = np.array(model.centre)
    rest = np.array([s - n * c for s, c in zip(model.sums, model.centre, strict=True)], object)
    mean = np.array([float(Fraction(int(x), n)) for x in rest])
    turn = model.axes / np.sqrt(model.variances)
    rest_square = int((rest * rest).sum())

    def project(vectors: pa.Array) -> pa.Array:
        at, rows = integer_rows(vectors, size, scale, shift)
        rows = rows - centre
        projected = (rows - mean) @ turn
        small = np.abs(rows).max(initial=0) ** 2 * size < 2**63 and np.abs(rows).max(initial=0) * int(np.abs(rest).sum()) < 2**63
        exact = rows if small else rows.astype(object)
        squares, mixed = (exact * exact).sum(axis=1), (exact * (rest.astype(np.int64) if small else rest)).sum(axis=1)
        deviations = [n * n * a - 2 * n * b + rest_square for a, b in zip(squares.tolist(), mixed.tolist(), strict=True)]
        found = pa.StructArray.from_arrays([
            pa.array([Decimal(x) if x < DIGITS else None for x in deviations], pa.decimal128(38, 0)),
            pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * turn.shape[1], projected.ravel())], names=["deviation", "whitened"])
        place = np.full(len(vectors), -1)
        place[at] = np.arange(len(at))
        return found.take(pa.array(place, mask=place < 0))

    return F.arrow_udf(project, "struct<deviation:decimal(38,0),whitened:array<double>>").asNondeterministic()(vector)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest absolute entry of the covariance of whitened vectors minus the identity; 0 without rows."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = pc.list_flatten(batch.column(0)).to_numpy().reshape(batch.num_rows, -1)
            rows = np.hstack((np.ones((len(rows), 1)), rows))
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["values"])

    parts = whitened.where(F.col(column).isNotNull()).select(column).mapInArrow(add_up, "values array<double>")
    sums = parts.select(F.posexplode("values").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total")).collect()
    if not sums:
        return 0.0
    total = np.array([x.total for x in sorted(sums, key=lambda x: x.place)])
    total = total.reshape(round(len(total) ** 0.5), -1)
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0))


def whitened_components(embeddings: DataFrame, vec_id: str = "vec_id", column: str = "embedding", scale: int = 64,
                        shift: int = 0, components: int = 32) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Returns ``vec_id``, ``component``, ``n`` (vectors in all), ``deviation``, ``whitened``, ``explained`` (the share of
    all variance that lies on the component) and ``identity_error``. Components without any variance are left out, so equal
    vectors alone, like an empty table, give no rows. Other columns take no part, whatever their names.
    """
    source = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(column).alias("vector"))
    model = fit(source, "vector", scale, shift, components)
    if model is None:
        model = Whitening(0, (), (), np.zeros((0, 0)), np.zeros(0), 0.0)
        rows = source.limit(0).withColumn("found", F.lit(None).cast("struct<deviation:decimal(38,0),whitened:array<double>>"))
    else:
        rows = source.select("vec_id", whiten(F.col("vector"), model, scale, shift).alias("found"))
    error = identity_error(rows.select("found.whitened")) if len(model.variances) else 0.0
    shares = F.array(*[F.lit(float(x / model.trace)) for x in model.variances]).cast("array<double>")
    return (rows.where("found IS NOT NULL").select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select(F.col("vec_id").alias(vec_id), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
