"""Whitening: vectors projected on their strongest principal components, at unit variance.

The components come from Chebyshev-filtered subspace iteration. A block of directions is kept on
the driver; the vectors stay on the executors, and a pass over them multiplies the block by their
covariance. A polynomial of the covariance, built from such passes by the Chebyshev recurrence,
stays small over the unwanted part of the spectrum and grows fast above it. After each filter the
block is made orthonormal and turned to the best directions within it (Rayleigh-Ritz), until the
residuals prove the wanted ones. A pass returns a small matrix whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables, workspace

COMPONENTS = 4
#: Entries are counted in parts of one, so that sums over all vectors are exact.
PARTS = 256
#: Directions in the block beside the wanted ones: the more, the fewer passes.
SPARE = 16
#: A component is proved when its error, as an angle, is below this...
ANGLE = 1e-11
#: ...or its residual is at the rounding of the largest variance: components of equal variance.
ROUNDING = 1e-14
#: Variances below this share of the largest are rounding, not components.
LEAST_VARIANCE = 1e-10
#: One filter may part the largest and the least direction of the block so far, and no more: QR
#: would lose the weak ones.
STRETCH = 1e7
MOST_FILTERS = 200

_LONG = 2.0**62


def _x(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exactly: as 64-bit numbers where they suffice, else as Python's."""
    if not x.size or n * float(np.abs(x.astype(float)).max()) + max(map(abs, sums.tolist())) < _LONG:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums


def _squares(y: np.ndarray) -> list[int | None]:
    """The sum of squares of each row; None where it exceeds 64 bits."""
    if y.dtype != object and float((y.astype(float) ** 2).sum(axis=1).max(initial=0)) < _LONG:
        return (y * y).sum(axis=1).tolist()
    return [s if s < 2**63 else None for s in (y.astype(object) ** 2).sum(axis=1).tolist()]


def _exact_sums(fit: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each dimension, as Python integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _x(batch.column("x"))
            high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([len(x)] * size, pa.int64()), pa.array(high), pa.array(low)], names=["at", "n", "high", "low"])

    rows = fit.select("x").mapInArrow(run, "at int, n long, high long, low long")
    rows = rows.groupBy("at").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]).orderBy("at").collect()
    return int(rows[0]["n"]), np.array([(int(r["high"]) << 32) + int(r["low"]) for r in rows], dtype=object)


class Covariance:
    """The covariance of vectors ``x`` of a DataFrame, known by its products with few directions."""

    def __init__(self, fit: DataFrame, size: int):
        self.fit, self.size = fit.select("x"), size
        self.n, self.sums = _exact_sums(fit, size)
        self.trace = 0.0

    def __call__(self, block: np.ndarray) -> np.ndarray:
        """The covariance times the block: one pass over the vectors. Also finds the trace."""
        n, sums, size, width = self.n, self.sums, self.size, block.shape[1]
        shared = self.fit.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, width))  # the last row is for the trace
            for batch in batches:
                centred = _centred(_x(batch.column("x")), n, sums).astype(float) / n
                total[:size] += centred.T @ (centred @ shared.value)
                total[size, 0] += (centred**2).sum()
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), *map(pa.array, total.T)], names=["at", *names])

        names = [f"c{i}" for i in range(width)]
        sums_of = self.fit.mapInArrow(run, "at int, " + ", ".join(f"{c} double" for c in names)).groupBy("at").agg(*[F.sum(c) for c in names])
        out = np.array([row[1:] for row in sorted(sums_of.collect())]) / n
        shared.unpersist()
        self.trace = float(out[size, 0])
        return out[:size]


def _lower_end(times: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 8) -> float:
    """A bound below the smallest eigenvalue, from a few Lanczos steps."""
    before, now, beta = np.zeros_like(start), start / np.linalg.norm(start), 0.0
    diagonal, beside = [], []
    for _ in range(min(steps, len(start))):
        new = times(now) - beta * before
        diagonal.append(float((new * now).sum()))
        new -= diagonal[-1] * now
        beta = float(np.linalg.norm(new))
        beside.append(beta)
        if beta <= ROUNDING * diagonal[0]:
            break
        before, now = now, new / beta
    inner = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - beside[-1])


def principal_components(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit
    eigenvectors as columns. ``times`` multiplies the matrix by a block of columns. Of a matrix of
    lower rank there are fewer."""
    draw = np.random.default_rng(11)
    width = min(size, wanted + SPARE)
    block = np.linalg.qr(draw.normal(size=(size, width)))[0]
    low = _lower_end(times, draw.normal(size=(size, 1))) if width < size else 0.0
    for _ in range(MOST_FILTERS):
        product = times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        count = int((values[:wanted] > LEAST_VARIANCE * values[0]).sum()) if values[0] > 0 else 0
        residuals = np.linalg.norm(product - block * values, axis=0)[:count]
        gaps = np.abs(np.diff(values, prepend=np.inf, append=-np.inf if width == size else values[-1]))
        gaps = np.minimum(gaps[:-1], gaps[1:])[:count]
        if (residuals <= np.maximum(ANGLE * gaps, ROUNDING * values[0])).all():
            return values[:count], block[:, :count]
        half = max((values[-1] - low) / 2, 1e-3 * values[0])
        middle = values[-1] - half
        top = (values[0] - middle) / half
        degree = int(np.clip(np.log(STRETCH) / np.log(top + np.sqrt(top * top - 1)), 2, 20))
        before, now = block, (product - middle * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 / half * (times(now) - middle * now) - before
        block = np.linalg.qr(now)[0]
    raise RuntimeError(f"components were not proved after {MOST_FILTERS} filters")


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten rows (id, vector): (id, component, n, deviation, whitened, explained, identity_error),
    a row for each vector and component.

    Entries are rounded down to whole parts. Components are fitted on the ``n`` different vectors,
    each counted once, so copies weigh nothing; all rows are projected, copies too. ``deviation``
    is the squared distance to the mean times n squared, exactly, and null beyond 64 bits.
    ``explained`` is a component's share of the variance, and ``identity_error`` the largest entry
    by which the covariance of the whitened vectors differs from the identity.

    Vectors that are null, empty, of another length than most, or hold a null or non-finite entry
    are left out. There are fewer components where the vectors span fewer dimensions, and none
    where all are equal.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).filter(_usable(F.col("vector")) & (F.size("vector") > 0))
    rows = rows.select("id", F.transform("vector", lambda v: F.floor(v * PARTS).cast("long")).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("x") == usual["size"])
    covariance = Covariance(workspace.stored(rows.select("x").distinct(), "whitening"), usual["size"])
    values, directions = principal_components(covariance, usual["size"], components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance(scaled) - np.eye(len(values))).max())
    n, sums, explained = covariance.n, covariance.sums, values / covariance.trace

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            centred = _centred(_x(batch.column("x")), n, sums)
            count = len(centred)
            each = pa.array(np.repeat(np.arange(count), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * k, n)),
                    pa.array(_squares(centred), pa.int64()).take(each),
                    pa.array((centred.astype(float) / n @ scaled).reshape(-1)),
                    pa.array(np.tile(explained, count)),
                    pa.array(np.full(count * k, error)),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, schema)


def whitened_embeddings(embeddings: DataFrame) -> DataFrame:
    """The embeddings (vec_id, embedding) on their four strongest components."""
    return whiten(embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))).withColumnRenamed("id", "vec_id")


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitened_embeddings(spark.read.parquet(tables.path(data_dir, "embeddings")))
