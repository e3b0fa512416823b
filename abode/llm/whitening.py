"""Whitening of embeddings by the principal components of their covariance.

Spark sums up the covariance, exactly, since the vectors hold whole numbers.
Its eigenvectors are found in single precision and then refined to double
precision by the iteration of Ogita and Aishima, which is made of matrix
products. Where eigenvalues lie too close for it to tell their vectors apart,
the small problem inside their common space is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm.common import read_table, store

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
# Sums of whole numbers below this are exact as doubles, and so are fast products.
_EXACT = 2**53
_LONG = 2**63 - 1
# The arithmetic of the refinement. It has more digits than a double where the
# machine offers them.
_WIDE = np.longdouble
_MAX_STEPS = 30


@dataclass
class Whitening:
    """``n`` fitted vectors with ``sums`` per dimension. ``directions`` has a
    column per component, ``values`` their variances, falling, and ``total``
    the variance of all dimensions."""

    n: int
    sums: list[int]
    directions: np.ndarray
    values: np.ndarray
    total: float


def _slices(x: np.ndarray, axis: int, bits: int) -> list[np.ndarray]:
    """Doubles of so many bits, from the highest down, that add up to ``x``."""
    parts = []
    for _ in range(3):
        peak = np.abs(x).max(axis=axis, keepdims=True)
        unit = np.ldexp(_WIDE(1), np.frexp(np.where(peak, peak, 1))[1] - bits)
        parts.append((np.rint(x / unit) * unit).astype(float))
        x = x - parts[-1]
    return parts


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A matrix product in extended precision, made of fast products of doubles
    with so few bits that each is exact."""
    bits = (53 - a.shape[1].bit_length()) // 2
    left, right = _slices(a, 1, bits), _slices(b, 0, bits)
    return sum((left[i] @ right[j]).astype(_WIDE) for i, j in ((2, 0), (0, 2), (1, 1), (1, 0), (0, 1), (0, 0)))


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix from approximate
    vectors, both in extended precision. Each step squares the error."""
    a, x = matrix.astype(_WIDE), vectors.astype(_WIDE)
    norm, one = np.abs(a).sum(axis=0).max(initial=0), np.eye(len(a), dtype=_WIDE)
    values, before = np.diag(a), np.inf
    for _ in range(_MAX_STEPS if norm else 0):
        r, s = one - product(x.T, x), product(x.T, product(a, x))
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        unclear = 2 * (np.linalg.norm(off.astype(float)) + norm * np.linalg.norm(r.astype(float)))
        gaps = values - values[:, None]
        close = np.abs(gaps) <= unclear
        step = np.where(close, r / 2, (s + values * r) / np.where(close, 1, gaps))
        x = x + product(x, step)
        x = _split_clusters(a, x, values, unclear)
        size = float(np.abs(step).max())
        # Done once rounding keeps the steps from shrinking further.
        if size < np.finfo(_WIDE).eps * len(a) or (size < 1e-15 and size >= before / 2):
            break
        before = size
    for _ in range(2):
        # Rounding may have tilted vectors of nearly equal eigenvalues.
        x = x + product(x, (one - product(x.T, x)) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _split_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, unclear: float) -> np.ndarray:
    """Turn the vectors of eigenvalues that lie within ``unclear`` of each other
    so that they become eigenvectors inside the space they span."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > unclear) + 1):
        if len(cluster) > 1:
            basis = x[:, cluster]
            # Without its mean, the small matrix keeps all digits of the differences.
            inner = product(basis.T, product(a, basis) - values[cluster].mean() * basis)
            inner = (inner + inner.T) / 2
            scale = np.abs(inner).max()
            if scale > 0:
                x[:, cluster] = product(basis, np.linalg.eigh((inner / scale).astype(float))[1].astype(_WIDE))
    return x


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, right to double precision."""
    scale = float(np.abs(covariance).max(initial=0)) or 1.0
    values, vectors = refine(covariance / scale, np.linalg.eigh((covariance / scale).astype(np.float32))[1])
    return (values * scale).astype(float), vectors.astype(float)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of the rows of ``x``, as Python integers."""
    peak = int(np.abs(x).max(initial=0))
    rows = _EXACT // max(1, peak * peak)
    if not rows:
        x = x.astype(object)
        return x.T @ x
    total = np.zeros((x.shape[1],) * 2, object)
    for a in range(0, len(x), rows):
        some = x[a : a + rows].astype(float)
        total += (some.T @ some).astype(np.int64).astype(object)
    return total


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch["vector"].flatten().to_numpy()
    return flat.reshape(batch.num_rows, len(flat) // max(1, batch.num_rows))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of the ``size`` whole numbers that ``part`` makes
    of a block of them. Every task sends one row per number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for b in batches:
            if b.num_rows:
                total = total + part(_matrix(b)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.tolist(), pa.decimal128(38, 0))], ["place", "part"])

    parts = vectors.select("vector").mapInArrow(run, "place int, part decimal(38,0)")
    rows = parts.groupBy("place").agg(F.sum("part").cast("decimal(38,0)").alias("total")).collect()
    out = np.zeros(size, object)
    for r in rows:
        out[r.place] = int(r.total)
    return out


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Learn to whiten ``vectors``, a table with ``vector``, arrays of longs
    without nulls. Only the commonest length takes part (of equally common ones,
    the longest). Without rows there is nothing to learn: the result is None.

    The vectors are centred on the whole number nearest to their mean before
    they are multiplied; what is left of the mean is then taken off exactly.
    Only sums reach the driver: one number for each pair of dimensions.
    """
    lengths = vectors.where("vector is not null").groupBy(F.size("vector").alias("d")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    if commonest is None:
        return None
    d = commonest.d
    vectors = vectors.where(F.size("vector") == d)
    sums = _summed(vectors, lambda x: np.append(x.astype(object).sum(axis=0), len(x)), d + 1)
    n, sums = sums[-1], sums[:-1]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    near = np.array(centre, np.int64)
    squares = _summed(vectors, lambda x: _products(x - near), d * d).reshape(d, d)
    rest = np.array([s - n * c for s, c in zip(sums, centre)], object)
    exact = n * squares - np.outer(rest, rest)
    covariance = np.array([[v / (n * n) for v in row] for row in exact], float).reshape(d, d)
    values, directions = components(covariance)
    return Whitening(n, [int(s) for s in sums], directions[:, :count], values[:count], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array with a value per component, and
    ``deviation``, the exact sum of squares of ``n * x - sums`` (null beyond 64
    bits). A component along which the fitted vectors don't vary is null. Null
    vectors and those of another length than the fitted ones are left out;
    repeated rows are not."""
    n, sums = model.n, np.array(model.sums, object)
    flat = np.maximum(model.values, 0) <= 1e-14 * model.total
    scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, model.values)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b)
            peak = n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums), default=0)
            centred = n * x - sums.astype(np.int64) if peak < _LONG else n * x.astype(object) - sums
            spread = int(np.abs(centred).max(initial=0))
            exact = centred if spread * spread * max(1, x.shape[1]) < _LONG else centred.astype(object)
            deviation = [v if v <= _LONG else None for v in (exact * exact).sum(axis=1).tolist()]
            whitened = (centred.astype(float) / n) @ model.directions * scale
            values = pa.array(whitened.ravel(), from_pandas=True)
            offsets = pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.ListArray.from_arrays(offsets, values), pa.array(deviation, pa.int64())], [*b.schema.names, "whitened", "deviation"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name not in ("whitened", "deviation"))
    kept = vectors.drop("whitened", "deviation").where(F.size("vector") == len(model.sums))
    return kept.mapInArrow(run, f"{names}, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame, count: int) -> float | None:
    """The largest difference between the covariance of ``whitened`` values and
    the identity; components without variance are left out. Null without rows."""
    mean = [F.avg(F.col("whitened")[i]).alias(f"m{i}") for i in range(count)]
    means = whitened.agg(*mean).first() if count else []
    pairs = [(i, j) for i in range(count) for j in range(i, count) if means[i] is not None and means[j] is not None]
    if not pairs:
        return None
    centred = lambda i: F.col("whitened")[i] - F.lit(means[i])
    errors = [F.abs(F.avg(centred(i) * centred(j)) - float(i == j)) for i, j in pairs]
    return whitened.agg(F.greatest(*errors, errors[0]).alias("error")).first().error


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` along their leading components, a row per vector and
    component, with how well whitening worked.

    Entries are scaled and rounded down to whole numbers. Vectors that are
    null, or hold a null or a number that is not finite, take no part, nor do
    those of an uncommon length.
    """
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long") + OFFSET)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & ~bad).select("vec_id", whole.alias("vector"))
    model = fit_whitening(rows)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    found = store(whiten(rows, model).select("vec_id", "deviation", "whitened"), "whitened")
    share = F.array(*[F.lit(float(v / model.total) if model.total else None).cast("double") for v in model.values])
    error = identity_error(found, len(model.values))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
