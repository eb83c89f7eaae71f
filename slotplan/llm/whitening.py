"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the eigenvalues and eigenvectors of the vectors it has seen, and turns them
with every further vector by a rank-one update. The tasks' spectra are combined in rounds, one
eigenvector at a time. At last the whole table is projected on the basis found, and the small
covariance of the projections corrects what rounding has left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from slotplan.functions.dates import int_div
from slotplan.session import ensure_checkpoint_dir, run_dir

SPECTRA_AT_ONCE = 16
EPS = np.finfo(float).eps
SPECTRUM = "part long, n long, total array<double>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How far the roots of 1 + sum(weights / (poles - x)) lie above each pole.

    ``poles`` ascend and differ, and ``weights`` are positive, so one root follows each pole.
    The result has a row for each root and a column for each pole: distances are exact even
    where a root is too close to a pole to differ from it.
    """
    k = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    half = (above - poles) / 2
    middle = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1)
    right = (middle < 0) & (np.arange(k) < k - 1)  # these are nearer to the pole above
    away = poles - np.where(right, above, poles)[:, None]
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    low[-1], high[-1] = (half[-1], 2 * half[-1]) if middle[-1] < 0 else (0.0, half[-1])
    x = (low + high) / 2
    left = np.tri(k, dtype=bool)
    rows = np.arange(k)
    for _ in range(80):
        inverse = 1 / (away - x[:, None])
        terms = weights * inverse
        value, slopes = 1 + terms.sum(axis=1), terms * inverse
        done = np.abs(value) <= 8 * EPS * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The sums left and right of the root are each replaced by one pole of equal slope.
        slope = slopes.sum(axis=1)
        before = (slopes * left).sum(axis=1)
        one, two = away[rows, rows] - x, away[rows, np.minimum(rows + 1, k - 1)] - x
        c = value - one * before - two * (slope - before)
        a, b = (one + two) * value - one * two * slope, one * two * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):  # then the middle of the range serves
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = one[-1] * value[-1] / (value[-1] - one[-1] * slope[-1])
        inside = (x + step > low) & (x + step < high)
        x = np.where(done, x, np.where(inside, x + step, (low + high) / 2))
    return x[:, None] - away


class Spectrum:
    """Eigenvalues and eigenvectors of the scatter of all vectors added so far."""

    def __init__(self, size: int):
        self.n, self.total = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        """Count one more vector."""
        if self.n:
            self.turn((vector - self.total / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.total = self.total + vector

    def merge(self, n: int, total: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        """Count all vectors of another spectrum."""
        if self.n:
            self.turn((total / n - self.total / self.n) * np.sqrt(self.n * n / (self.n + n)))
        for value, vector in zip(values, vectors.T, strict=True):
            if value > 0:
                self.turn(vector * np.sqrt(value))
        self.n += n
        self.total = self.total + total

    def turn(self, change: np.ndarray) -> None:
        """Add ``change`` times its transpose to the scatter."""
        parts = self.vectors.T @ change
        least = 8 * EPS * (self.values[-1] + parts @ parts)
        # Of eigenvectors with equal values, one is turned so that it takes the whole change.
        for i in np.flatnonzero(np.diff(self.values) <= least):
            length = np.hypot(parts[i], parts[i + 1])
            if length > 0:
                cos, sin = parts[i + 1] / length, parts[i] / length
                self.vectors[:, [i, i + 1]] = self.vectors[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
                parts[i], parts[i + 1] = 0.0, length
        # Those that the change hardly touches stay as they are.
        moved = np.flatnonzero(np.abs(parts) * np.sqrt(parts @ parts) > least)
        if not len(moved):
            return
        poles, signs = self.values[moved], np.sign(parts[moved])
        gaps = secular_roots(poles, parts[moved] ** 2)
        # The change for which the roots are exact, so that the new vectors are orthogonal.
        between = poles[:, None] - poles + np.eye(len(poles))
        fitted = signs * np.exp((np.log(np.abs(gaps)).sum(axis=0) - np.log(np.abs(between)).sum(axis=0)) / 2)
        turned = fitted / -gaps
        turned /= np.linalg.norm(turned, axis=1)[:, None]
        self.values[moved] = poles + np.diagonal(gaps)
        self.vectors[:, moved] = self.vectors[:, moved] @ turned.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def batch(self, part: int) -> pa.RecordBatch:
        row = (part, self.n, self.total, self.values, self.vectors.ravel())
        numbers = pa.list_(pa.float64())
        return pa.RecordBatch.from_arrays(
            [pa.array([x], kind) for x, kind in zip(row, [pa.int64(), pa.int64(), numbers, numbers, numbers], strict=True)],
            names=["part", "n", "total", "values", "vectors"])


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learns. ``components`` has a unit vector in each column, by
    falling ``variances``; ``explained`` are their shares of the whole variance."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(frame: DataFrame, vector: str) -> DataFrame:
    """The rows of ``frame`` with a vector of finite numbers, of the length that most have."""
    whole = frame.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (lengths.length if lengths else 0))


def matrices(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch that has rows, and their vectors as rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            flat = batch.column(vector).flatten().to_numpy(zero_copy_only=False)
            yield batch, flat.astype(float).reshape(batch.num_rows, -1)


def projected_covariance(points: DataFrame, vector: str, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """The covariance of all vectors projected on ``basis``; only its cells reach the driver."""
    def task(batches):
        found = np.zeros((basis.shape[1],) * 2)
        for _, own in matrices(batches, vector):
            own = (own - mean) @ basis
            found += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array([found.ravel()], pa.list_(pa.float64()))], names=["cells"])

    cells = (points.select(vector).mapInArrow(task, "cells array<double>").select(F.posexplode("cells").alias("at", "value"))
             .groupBy("at").agg(F.sum("value").alias("value")).collect())
    result = np.zeros(basis.shape[1] ** 2)
    for at, value in cells:
        result[at] = value
    return result.reshape((basis.shape[1],) * 2) / n


def fit_whitening(points: DataFrame, vector: str, components: int = 16) -> Whitening | None:
    """The main components of all vectors in ``points``, and how to scale them to variance 1.

    ``points`` is read three times, so pass a written table. Vectors must be :func:`usable`.
    The covariance has the number of vectors as its divisor. Directions without any variance
    are no components, so there may be fewer than asked for, and none for equal vectors.
    Without any vector the result is None.
    """
    ensure_checkpoint_dir(points.sparkSession)

    def task(batches):
        found = None
        for _, rows in matrices(batches, vector):
            for own in rows:
                found = found or Spectrum(len(own))
                found.add(own)
        if found:
            yield found.batch(TaskContext.get().partitionId())

    def merged(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        found = Spectrum(len(rows[0]["total"]))
        for row in rows:
            found.merge(row["n"], np.array(row["total"]), np.array(row["values"]),
                        np.array(row["vectors"]).reshape(len(row["total"]), -1))
        return pa.Table.from_batches([found.batch(rows[0]["part"] // SPECTRA_AT_ONCE)])

    spectra = points.select(vector).mapInArrow(task, SPECTRUM).checkpoint()
    while spectra.count() > 1:
        spectra = spectra.groupBy(int_div(F.col("part"), SPECTRA_AT_ONCE)).applyInArrow(merged, SPECTRUM).checkpoint()
    whole = spectra.first()
    if whole is None:
        return None
    mean = np.array(whole.total) / whole.n
    basis = np.array(whole.vectors).reshape(len(mean), -1)
    variances, turned = np.linalg.eigh(projected_covariance(points, vector, mean, basis, whole.n))
    trace = variances.sum()
    chosen = np.arange(len(mean))[::-1][:components]
    chosen = chosen[variances[chosen] > 1e-12 * max(trace, 1e-300)]
    axes = basis @ turned[:, chosen]
    check = projected_covariance(points, vector, mean, axes / np.sqrt(variances[chosen]), whole.n)
    error = float(np.abs(check - np.eye(len(chosen))).max()) if len(chosen) else 0.0
    return Whitening(mean, axes, variances[chosen], variances[chosen] / trace if trace else variances[chosen], error)


def whiten(frame: DataFrame, vector: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """Add ``out``: each row's vector on the model's components, each with variance 1.

    Vectors must be :func:`usable`; a column that already has that name is replaced.
    """
    frame = frame.drop(out)
    scaled = model.components / np.sqrt(model.variances)

    def task(batches):
        for batch, own in matrices(batches, vector):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list((own - model.mean) @ scaled), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, out])

    return frame.mapInArrow(task, StructType([*frame.schema, StructField(out, ArrayType(DoubleType()))]))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 main components, which are fitted to each distinct vector once.

    Entries are first rounded down to 64ths, which makes sums exact: ``deviation`` is the
    squared distance from the mean, times the squared number of fitted vectors ``n``.
    """
    rows = usable(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = rows.select("vec_id", steps.alias("x"))
    target = run_dir(spark, "whitening")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.select("x").distinct().repartition(parts).write.parquet(target)
    points = spark.read.parquet(target)
    model = fit_whitening(points, "x")
    size = len(model.mean) if model else 0
    sums = points.agg(F.count("*"), *(F.sum(F.get("x", F.lit(i))) for i in range(size))).first()
    n = F.lit(sums[0])
    totals = F.array(*map(F.lit, sums[1:])).cast("array<bigint>")
    squares = F.zip_with("x", totals, lambda x, total: (n * x - total) * (n * x - total))
    rows = rows.withColumn("deviation", F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x))
    if model is None:
        rows, explained = rows.withColumn("whitened", F.array().cast("array<double>")), F.array().cast("array<double>")
    else:
        rows, explained = whiten(rows, "x", model), F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
