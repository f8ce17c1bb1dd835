"""Embedding whitening by a block Jacobi-Davidson eigensolver.

The covariance matrix is never formed: the solver only asks for its product
with a few directions, and each product is one Spark pass over the vectors.
The driver holds a search space of a few dozen directions. From it,
Rayleigh-Ritz takes the best eigenvectors so far; those whose residual has
reached double precision are locked, leading ones first. For the others inner
MINRES steps solve the projected correction equations, all in step, so that
one pass over the data serves every equation, and the corrections widen the
search space.

Entries are scaled to whole numbers, so sums are exact and vectors can be
centred without cancellation: n times the entry minus its sum, over n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import settle

BLOCK_BYTES = 1 << 22
#: Entries from this size on count as not finite, so that all sums fit a long.
LARGEST = 2.0 ** 20
Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WhiteningParams:
    """``scale`` and ``shift`` turn entries into whole numbers. ``guard`` more directions than
    components are followed; the search space starts anew at ``space`` directions per followed one.
    ``tolerance`` is the residual, relative to the largest eigenvalue, that counts as double precision."""

    components: int = 8
    scale: int = 1024
    shift: int = 100_000
    guard: int = 4
    inner_steps: int = 2
    space: int = 6
    tolerance: float = 5e-14
    rounds: int = 200
    seed: int = 7


def _project(away: np.ndarray, x: np.ndarray) -> np.ndarray:
    """x without its part in the span of the orthonormal columns ``away``; twice, against rounding."""
    x = x - away @ (away.T @ x)
    return x - away @ (away.T @ x)


def _orthonormal(x: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of x add to ``against``."""
    x = _project(against, x / np.maximum(np.linalg.norm(x, axis=0), 1e-300))
    left, size, _ = np.linalg.svd(x, full_matrices=False)
    fresh = _project(against, left[:, size > 1e-8])
    return np.linalg.qr(fresh)[0] if fresh.shape[1] else fresh


def corrections(product: Product, shifts: np.ndarray, residuals: np.ndarray, away: np.ndarray, steps: int) -> np.ndarray:
    """A few MINRES steps for (A - shift) t = -residual, both sides projected off ``away``.

    One column per equation, solved in step: each step takes one product for all of them.
    """
    r = -_project(away, residuals)
    beta = np.linalg.norm(r, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)
    v, before = r / safe(beta), np.zeros_like(r)
    x, w, w_before = (np.zeros_like(r) for _ in range(3))
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    rest, last = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        p = _project(away, product(v) - v * shifts) - before * last  # Lanczos step
        alpha = (v * p).sum(0)
        p -= v * alpha
        following = np.linalg.norm(p, axis=0)
        # The two rotations before act on the new column, then one of its own clears its last entry.
        third, middle = sin_before * last, cos_before * last
        second, first = cos * middle + sin * alpha, cos * alpha - sin * middle
        length = np.hypot(first, following)
        w, w_before = (v - w * second - w_before * third) / safe(length), w
        cos_before, sin_before = cos, sin
        cos, sin = first / safe(length), following / safe(length)
        x = x + w * (cos * rest)
        rest = -sin * rest
        before, v, last = v, p / safe(following), following
    return _project(away, x)


def leading_eigenvectors(product: Product, size: int, count: int, params: WhiteningParams) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, of the symmetric matrix behind ``product``, and their unit eigenvectors."""
    count = min(count, size)
    follow = min(count + params.guard, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = _orthonormal(np.random.default_rng(params.seed).standard_normal((size, follow)), locked)
    image = product(space)
    largest = 0.0
    for _ in range(params.rounds):
        theta, y = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        theta, y = theta[::-1], y[:, ::-1]
        ritz, ritz_image = space @ y, image @ y
        largest = max(largest, *values, *np.abs(theta))
        residuals = _project(locked, ritz_image - ritz * theta)
        exact = np.linalg.norm(residuals, axis=0) <= params.tolerance * largest
        done = min(int(np.argmin(np.append(exact, False))), count - len(values))
        locked, values = np.hstack([locked, ritz[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        theta, ritz, ritz_image, residuals = theta[done:], ritz[:, done:], ritz_image[:, done:], residuals[:, done:]
        open_ = min(follow - len(values), ritz.shape[1])
        if ritz.shape[1] + open_ > max(params.space * follow, 2 * follow):
            ritz, ritz_image = ritz[:, :2 * open_], ritz_image[:, :2 * open_]
        t = corrections(product, theta[:open_], residuals[:, :open_], np.hstack([locked, ritz[:, :open_]]), params.inner_steps)
        known = np.hstack([locked, ritz])
        fresh = _orthonormal(t, known)
        if not fresh.shape[1]:  # nothing to add: go on from a random direction, or from all there is
            fresh = _orthonormal(np.random.default_rng(known.shape[1]).standard_normal((size, min(open_, size - known.shape[1]))), known)
        space = np.hstack([ritz, fresh])
        image = np.hstack([ritz_image, product(fresh)]) if fresh.shape[1] else product(space)
    raise RuntimeError(f"{len(values)} of {count} eigenvectors reached double precision in {params.rounds} rounds")


def packed_vectors(vectors: DataFrame, params: WhiteningParams) -> DataFrame:
    """(ids, n, width, block): whole-number vectors of equal width, some thousands to a row, of vectors (id, v)."""
    usable = vectors.where(F.col("v").isNotNull() & F.forall("v", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column("v")).to_numpy()
            for width in np.unique(widths[widths > 0]):
                rows = batch.take(pa.array(np.flatnonzero(widths == width)))
                entries = rows.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                x = np.floor(params.scale * entries).astype(np.int64) + params.shift
                step = max(1, BLOCK_BYTES // (8 * int(width)))
                for a in range(0, len(x), step):
                    ids = rows.column("id")[a:a + step]
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(ids)], pa.int64()),
                         pa.array([width], pa.int32()), pa.array([x[a:a + step].tobytes()])], names=["ids", "n", "width", "block"])

    kind = vectors.schema["id"].dataType.simpleString()
    return usable.select("id", "v").mapInArrow(pack, f"ids array<{kind}>, n bigint, width int, block binary")


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column("block"):
            yield np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)


def _summed(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``work`` over all blocks, flat: added up in each task, then by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _blocks(batches, width):
            total = work(x).ravel() if total is None else total + work(x).ravel()
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    cells = blocks.select("block").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value")).collect()
    return np.array([v for _, v in sorted(cells)])


def _deviations(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares per row, as decimals: a long may be too short for them."""
    if not centred.size or float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2.0 ** 62:
        return pa.array((centred ** 2).sum(1)).cast(pa.decimal128(38, 0))
    from decimal import Decimal

    return pa.array([Decimal(sum(int(c) ** 2 for c in row)) for row in centred], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", params: WhiteningParams = WhiteningParams()) -> DataFrame:
    """One row per vector and component: id, ``component`` (from 1), ``n`` vectors, ``deviation`` (n times the
    vector minus the sum of all, squared and summed), ``whitened``, ``explained`` share of the variance,
    ``identity_error`` of the whitened vectors' covariance.

    Vectors that are null or empty or hold null or non-finite entries (or entries beyond a million) are left out,
    and so are vectors of another width than most have. Repeated rows count each time. Directions without variance
    give no component, so equal vectors, or a table without vectors, give no rows. Other columns are not read.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    blocks = settle(packed_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")), params), "vectors")
    common = blocks.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    width, n = common
    blocks = blocks.where(F.col("width") == width)
    total = _summed(blocks, width, lambda x: x.sum(0), "bigint").astype(np.int64)
    centre = lambda x: (n * x - total) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            d = centre(x)
            return d.T @ (d @ directions)

        return _summed(blocks, width, work).reshape(directions.shape) / n

    values, vectors_ = leading_eigenvectors(product, width, params.components, params)
    real = values > 1e-12 * max(values[0], 1e-300)
    values, count = values[real], int(real.sum())
    if not count:
        return spark.createDataFrame([], schema)
    axes = vectors_[:, real] / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        d = centre(x)
        white = d @ axes
        return np.concatenate([(white.T @ white).ravel(), white.sum(0), [(d * d).sum()]])

    sums = _summed(blocks, width, moments) / n
    mean = sums[count * count:-1]
    error = float(np.abs(sums[:count * count].reshape(count, count) - np.outer(mean, mean) - np.eye(count)).max())
    explained = values / sums[-1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column("ids"), _blocks([batch], width)):
                row, rows = np.repeat(np.arange(len(x)), count), len(x) * count
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(rows, n, np.int64)), _deviations(n * x - total).take(pa.array(row)),
                     pa.array((centre(x) @ axes).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(rows, error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "block").mapInArrow(project, schema)


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of the whole ``embeddings`` table; a deviation too large for a long is null."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn("deviation", F.col("deviation").try_cast("bigint"))
