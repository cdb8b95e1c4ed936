"""Whitened leading components of vectors, by Chebyshev-filtered subspace iteration.

The covariance of wide vectors is never formed.  A small block of directions is multiplied with it instead: each
task centres its vectors X and returns its part of XᵀXQ.  A Chebyshev polynomial of the covariance, built by its
three-term recurrence from such passes, damps all directions whose variance lies in the unwanted part of the spectrum.  Then
QR makes the block orthonormal, and the Rayleigh-Ritz step finds the best eigenvectors within it.  This repeats until
the residual of every wanted component certifies it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.vectors import matrix
from sheetwise.session import materialize

# Residual of a component, relative to the largest variance, that certifies it.
_EXACT = 2e-14
_LOST = 1e-8
_BLOCK_ROWS = 4096
# Lines of a matrix that one task adds up.
_SLICE = 256


@dataclass
class Whitening:
    """Mean, unit directions (one per column) with falling variances, the total variance and the number of vectors."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)


def _packed(batches):
    """Blocks of vectors as bytes; in single precision where that loses nothing."""
    for batch in batches:
        for low in range(0, batch.num_rows, _BLOCK_ROWS):
            x = matrix(batch.column("vector").slice(low, _BLOCK_ROWS))
            short = x.astype(np.float32)
            exact = bool((short == x).all())
            yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array([exact]), pa.array([(short if exact else x).tobytes()], pa.binary())], ["rows", "short", "data"])


def _arrays(batches):
    for batch in batches:
        for rows, short, data in zip(*(batch.column(c).to_pylist() for c in ("rows", "short", "data"))):
            yield np.frombuffer(data, np.float32 if short else np.float64).reshape(rows, -1).astype(np.float64)


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], lines: int) -> np.ndarray:
    """Sum of ``part(X)``, a matrix of ``lines`` lines, over all blocks X.  Tasks add up their own blocks, a few more add up what these found, slice by slice."""
    def task(batches):
        total = 0
        for x in _arrays(batches):
            total = total + part(x)
        if np.ndim(total):
            for low in range(0, lines, _SLICE):
                yield pa.RecordBatch.from_arrays([pa.array([low]), pa.array([total[low:low + _SLICE].tobytes()], pa.binary())], ["line", "data"])

    def join(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, data in zip(batch.column("line").to_pylist(), batch.column("data").to_pylist()):
                found[line] = found.get(line, 0.0) + np.frombuffer(data)
        for line, total in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([line]), pa.array([total.tobytes()], pa.binary())], ["line", "data"])

    schema = "line long, data binary"
    sums = blocks.mapInArrow(task, schema).repartition(-(-lines // _SLICE), "line").mapInArrow(join, schema).collect()
    return np.frombuffer(b"".join(bytes(r["data"]) for r in sorted(sums, key=lambda r: r.line))).reshape(lines, -1)


def _lowest(apply: Callable, size: int, rng: np.random.Generator, steps: int = 6) -> float:
    """A careful guess at the smallest eigenvalue, by a few Lanczos steps."""
    basis, diagonal, beside = [np.linalg.qr(rng.normal(size=(size, 1)))[0]], [], []
    for _ in range(min(steps, size)):
        new = apply(basis[-1])
        diagonal.append(float(basis[-1][:, 0] @ new[:, 0]))
        known = np.concatenate(basis, 1)
        new = new - known @ (known.T @ new)
        beside.append(float(np.linalg.norm(new)))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(new / beside[-1])
    inner = np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - beside[-1])


def leading_eigenvectors(apply: Callable[[np.ndarray], np.ndarray], size: int, count: int, block: int | None = None, degree: int = 10,
                         rounds: int = 60, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix, with unit eigenvectors as columns.

    ``apply`` multiplies the matrix of ``size`` rows with a block.  ``block`` directions are carried along, four times ``count`` by
    default; more of them need fewer passes.  Raises an error if components stay uncertain after all ``rounds``.
    """
    rng = np.random.default_rng(seed)
    count, block = min(count, size), min(size, block or 4 * count)
    low = _lowest(apply, size, rng) if block < size else 0.0
    q = np.linalg.qr(rng.normal(size=(size, block)))[0]
    before = np.inf
    for _ in range(rounds):
        image = apply(q)
        inner = q.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        worst = float(np.linalg.norm(image[:, :count] - q[:, :count] * values[:count], axis=0).max()) / max(float(values[0]), 1e-300)
        # Below what the passes can tell apart, residuals no longer fall.
        if block == size or values[0] <= 0 or worst <= _EXACT or worst <= 1e-11 and worst > before / 4:
            return values[:count], q[:, :count]
        before = worst
        high = float(values[-1])
        middle, half = (high + low) / 2, max((high - low) / 2, 1e-9 * float(values[0]))
        scale = half / (float(values[0]) - middle)  # keeps the largest direction near its length
        now, factor = (image - middle * q) * (scale / half), scale
        for _ in range(degree - 1):
            after = 1 / (2 / scale - factor)
            q, now = now, (apply(now) - middle * now) * (2 * after / half) - factor * after * q
            factor = after
        q = np.linalg.qr(now)[0]
    raise RuntimeError(f"components not certified after {rounds} rounds; residual {worst:.1e}")


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Fit leading components to all vectors, which are equally long and hold finite numbers only.

    The covariance has the number of vectors as divisor.  Each pass reads the vectors once from a compact copy.  Directions
    without variance aren't listed, so there can be fewer than ``components``.
    """
    blocks = materialize(vectors.select(F.col(vector).alias("vector")).mapInArrow(_packed, "rows long, short boolean, data binary"))
    rows = blocks.agg(F.sum("rows")).first()[0] or 0
    if not rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = vectors.select(F.size(vector)).first()[0]
    sums = _summed(blocks, lambda x: x.sum(0)[:, None], size)[:, 0]
    mean = sums / rows

    def apply(q):
        def part(x):
            x = x - mean
            return x.T @ (x @ q)
        return _summed(blocks, part, size) / rows

    total = float(_summed(blocks, lambda x: ((x - mean) ** 2).sum(0)[:, None], size).sum()) / rows
    if not total > 0:
        return Whitening(rows, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    values, directions = leading_eigenvectors(apply, size, components)
    kept = values > _LOST * values[0]
    return Whitening(rows, sums, directions[:, kept], values[kept], total)


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """Each row as the struct ``row`` with ``whitened``, its centred vector along each component over the square root of the variance there."""
    turn = fitted.directions / np.sqrt(fitted.variances)

    def task(batches):
        for batch in batches:
            if batch.num_rows:
                found = (matrix(batch.column("vector")) - fitted.mean) @ turn
                ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["row", "whitened"])

    rows = vectors.select(F.struct("*").alias("row"), F.col(vector).alias("vector"))
    return rows.mapInArrow(task, "row " + rows.schema["row"].dataType.simpleString() + ", whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    blocks = whitened.select(F.col("whitened").alias("vector")).mapInArrow(_packed, "rows long, short boolean, data binary")
    width = whitened.select(F.size("whitened")).first()
    if width is None or not width[0]:
        return 0.0
    moments = _summed(blocks, lambda x: np.concatenate([x.sum(0)[None], np.full((1, x.shape[1]), float(len(x)))]), 2)
    mean, rows = moments[0] / moments[1], moments[1][0]
    covariance = _summed(blocks, lambda x: (x - mean).T @ (x - mean), width[0]) / rows
    return float(np.abs(covariance - np.eye(width[0])).max())


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """Eight whitened components of all embeddings, whose entries are first put on a grid of whole numbers.

    Rows with a missing or non-finite entry are left out.  ``deviation`` is the squared distance from the mean times the squared
    number of rows, so it is exact; it is null where that exceeds a long.
    """
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.col("embedding").isNotNull() & finite).select("vec_id", grid.alias("x"))
    fitted = fit_whitening(rows, "x")
    if not len(fitted.variances):
        return spark.range(0).selectExpr("id as vec_id", "0 as component", "0L as n", "0L as deviation", "0D as whitened", "0D as explained", "0D as identity_error")
    done = materialize(whiten(rows, fitted, "x"))
    apart = F.zip_with("row.x", F.lit([int(s) for s in fitted.sums]), lambda x, s: fitted.rows * x - s)
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d.cast("decimal(19,0)") * d).cast("decimal(38,0)"))
    shares = F.lit([float(v / fitted.total) for v in fitted.variances])
    return done.select("row.vec_id", squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(identity_error(done)).alias("identity_error"))
