"""Whitened principal components of embedding vectors.

Spark sums the vectors and their centred products; what remains is a small
symmetric matrix, whose largest eigenvalues are found by contour integration.
An integral of shifted solves around an interval of the real line projects any
vectors onto the eigenvectors inside it, a Rayleigh-Ritz step separates those,
and the signs of a factorisation's pivots count how many there must be.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlog.llm.storage import stored

_NODES = 16
_SLICE = 8
_ROUNDS = 40
_FARTHEST = float(1 << 31)


@dataclass(frozen=True)
class GridParams:
    """Entries count in whole steps of 1 / ``steps`` from ``-offset`` steps on, so that sums of them are exact."""

    steps: int = 64
    offset: int = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """Components in columns of ``directions``, with what places a vector on them."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vector: Column, grid: GridParams = GridParams()) -> Column:
    """``vector`` in whole steps; null if it is null or empty or holds null or non-finite entries.

    Entries over 2^31 steps from zero count as that far.
    """
    usable = (F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = lambda c: F.greatest(F.least(c.cast("double") * grid.steps, F.lit(_FARTHEST)), F.lit(-_FARTHEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(steps(c)) + grid.offset))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, add, kind: str) -> np.ndarray:
    """The sum of ``add(rows)`` over all batches of ``x``, a flat array of a size that doesn't depend on the rows."""

    def partial(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + add(_rows(batch.column(0), width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    total = F.sum(F.col("part").cast("decimal(38,0)") if kind == "bigint" else F.col("part"))
    found = vectors.select("x").mapInArrow(partial, f"at bigint, part {kind}").groupBy("at").agg(total.alias("part"))
    return np.array([r["part"] for r in sorted(found.collect())])


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``value``: the positive pivots of its shifted factorisation."""
    scale = max(np.abs(matrix).max(), 1e-300)
    for nudge in (0, 1, -1, 2, -2, 4, -4):
        rest, signs = matrix - (value + nudge * 1e-14 * scale) * np.eye(len(matrix)), []
        while len(rest):
            at = int(np.argmax(np.abs(np.diag(rest))))
            pivot = rest[at, at]
            if abs(pivot) < 1e-15 * scale:
                break
            signs.append(pivot > 0)
            others = np.arange(len(rest)) != at
            rest = rest[np.ix_(others, others)] - np.outer(rest[others, at], rest[at, others]) / pivot
        if not len(rest):
            break
    return sum(signs)


def _cut(matrix: np.ndarray, low: float, high: float, wanted: int) -> float:
    """A value with ``wanted`` eigenvalues above it, or with the fewest more where several are equal."""
    for _ in range(80):
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above == wanted:
            return middle
        low, high = (middle, high) if above > wanted else (low, middle)
    return low


def _inside(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """An orthonormal basis of the ``count`` eigenvectors with eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(_NODES) + 0.5) / _NODES)
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) * t for t in turns]
    basis, best, least = rng.standard_normal((size, min(size, count + _SLICE))), None, np.inf
    for _ in range(_ROUNDS):
        basis, _ = np.linalg.qr(sum((inverse @ basis).real for inverse in inverses))
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixes
        found = np.argsort(np.abs(values - centre))[:count]
        error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max()
        if error < least:
            best, least = basis[:, found], error
        elif error < 1e-13 * np.abs(matrix).max():
            break
    return best


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors in columns.

    The range that holds them is cut into intervals of a few eigenvalues each,
    counted beforehand, so that none is missed. The largest entry of every
    eigenvector is positive.
    """
    count, bound = min(count, len(matrix)), np.abs(matrix).sum(axis=1).max() * 1.01 + 1e-300
    high, found, parts, rng = bound, 0, [], np.random.default_rng(0)
    while found < count:
        low = _cut(matrix, -bound, high, min(found + _SLICE, count))
        upto = count_above(matrix, low)
        if upto > found:
            parts.append(_inside(matrix, low, high, upto - found, rng))
        high, found = low, max(upto, found)
    basis, _ = np.linalg.qr(np.hstack(parts))
    values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:count]
    vectors = (basis @ mixes)[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the leading components of the distinct values of ``x`` (equally long arrays of whole numbers).

    Repeated vectors collapse before they are shuffled. Products are taken
    after subtracting the rounded mean, and stay exact sums of whole numbers
    below 2^53. Directions along which the vectors don't vary are no
    components. Returns None without vectors.
    """
    distinct = stored(vectors.select("x").filter("x is not null").distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None:
        return None
    n, width = distinct.count(), len(first["x"])
    sums = _summed(distinct, width, lambda x: x.sum(axis=0), "bigint").astype(object)
    near = np.array([(2 * int(s) + n) // (2 * n) for s in sums])

    def products(x):
        apart = (x - near).astype(np.float64)
        return (apart.T @ apart).ravel()

    rest = np.array([float(int(s) - n * int(m)) / n for s, m in zip(sums, near)])
    covariance = _summed(distinct, width, products, "double").reshape(width, width) / n - np.outer(rest, rest)
    covariance = (covariance + covariance.T) / 2
    total = np.trace(covariance)
    values, directions = largest_eigenpairs(covariance, components) if total > 0 else (np.empty(0), np.empty((width, 0)))
    used = values > 1e-12 * total
    values, directions = values[used], directions[:, used]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, directions, values, values / total, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Every vector of ``x`` on every component, a row for each.

    ``vectors`` has ``vec_id`` and ``x``; other columns are ignored, and rows
    without ``x`` are left out. Returns ``vec_id``, ``component`` (from 1),
    ``n`` (vectors learned from), ``deviation`` (the exact squared distance
    from the mean, times n squared; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).
    """
    count, width = len(model.eigenvalues), len(model.sums)
    means = np.array([int(s) // model.n for s in model.sums])
    rest = np.array([float(int(s) % model.n) / model.n for s in model.sums])
    remainders = np.array([int(s) % model.n for s in model.sums])
    scaled = model.directions / np.sqrt(model.eigenvalues)

    def place(batches):
        for batch in batches:
            apart = _rows(batch.column(1), width) - means
            if np.square((np.abs(apart) + 1.0) * model.n).sum(axis=1).max(initial=0) < 2.0**62:
                deviation = np.square(apart * model.n - remainders).sum(axis=1).tolist()
            else:
                exact = [sum((int(a) * model.n - int(r)) ** 2 for a, r in zip(row, remainders)) for row in apart]
                deviation = [d if d < 1 << 63 else None for d in exact]
            places = (apart - rest) @ scaled
            rows = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(rows), model.n)), pa.array(deviation, pa.int64()).take(pa.array(rows)), pa.array(places.ravel()),
                pa.array(np.tile(model.explained, batch.num_rows)), pa.array(np.full(len(rows), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.filter("x is not null").select(F.col("vec_id").cast("bigint"), "x").mapInArrow(
        place, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whitened_embeddings(embeddings: DataFrame, components: int = 16, grid: GridParams = GridParams()) -> DataFrame:
    """Whitened components of ``embedding`` for every row of ``embeddings`` that has a usable one (see ``on_grid``, ``whiten``).

    All embeddings should have the same length; those of another length than
    most are left out (of equally frequent lengths the longest stays). An
    empty table gives an empty result.
    """
    placed = stored(embeddings.select("vec_id", on_grid(F.col("embedding"), grid).alias("x")).filter("x is not null"), "grid-vectors")
    width = placed.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    vectors = placed.filter(F.size("x") == (width["width"] if width else 0))
    model = fit(vectors, components)
    if model is None:
        model = Whitening(1, np.zeros(1, object), np.empty((1, 0)), np.empty(0), np.empty(0), 0.0)
    return whiten(vectors, model)
