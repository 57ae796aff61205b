"""Whitening of embeddings by contour integration.

Spark adds up the covariance of all distinct vectors; what is left is a matrix
as wide as one vector. Its leading eigenvectors are found interval by interval:
solving shifted systems along a circle in the complex plane and adding them up
projects any vectors onto the eigenvectors inside, a Rayleigh-Ritz step separates
these, and counts of eigenvalues by inertia prove that none is missing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import work_path

STEPS_PER_UNIT, SHIFT = 64, 1_000_000  # vectors become whole numbers
LARGEST = float(1 << 52)
NODES = 8  # points on half a circle


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a similar tridiagonal matrix."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(bands: tuple[np.ndarray, np.ndarray], at: float) -> int:
    """How many eigenvalues are greater than ``at``: the inertia of the shifted matrix."""
    diagonal, squares = bands
    found, pivot = 0, 1.0
    for d, b in zip(diagonal, np.concatenate([[0.0], squares])):
        pivot = d - at - b / pivot
        if pivot == 0:
            pivot = -np.finfo(float).tiny ** 0.5
        found += pivot > 0
    return found


def ranked(bands: tuple[np.ndarray, np.ndarray], rank: int, low: float, high: float) -> float:
    """The eigenvalue that ``rank`` others reach or exceed, by bisection."""
    for _ in range(60):
        middle = (low + high) / 2
        if count_above(bands, middle) > rank:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def inside(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors between two bounds, of which there are ``expected``."""
    width, eye = len(matrix), np.eye(len(matrix))
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    size = min(width, expected * 2 + 2)
    basis = np.random.default_rng(0).standard_normal((width, size))
    for _ in range(40):
        projected = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * eye - matrix, basis)).real
                        for t, w in zip(turns, weights))
        basis, _ = np.linalg.qr(projected)
        values, mixture = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixture
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        # A value inside may also be a mixture of those outside; then its error stays large.
        chosen = (values > low) & (values < high) & (errors <= 1e-14 * width * np.abs(matrix).max())
        if chosen.sum() == expected:
            return values[chosen], basis[:, chosen]
    raise ArithmeticError(f"{chosen.sum()} of {expected} eigenvalues found between {low} and {high}")


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues above zero (but for rounding), falling,
    and their unit eigenvectors as columns."""
    bands, width = tridiagonal(matrix), len(matrix)
    top = np.abs(matrix).sum(axis=1).max() * (1 + 1e-9)  # no eigenvalue is greater
    count = min(most, count_above(bands, top * width * 1e-14)) if top else 0
    edge = lru_cache(None)(lambda i: ranked(bands, i, -top, top) if i < width else -top)
    values, vectors, done = [], [], 0
    while done < count:
        end = done + 1
        while end < width and edge(end - 1) - edge(end) <= 1e-10 * top:  # equal ones stay together
            end += 1
        # The circle keeps clear of the neighbours on both sides.
        gap = min(edge(end - 1) - edge(end), edge(done - 1) - edge(done) if done else top) / 2
        low, high = edge(end - 1) - gap, edge(done) + gap
        found, basis = inside(matrix, low, high, count_above(bands, low) - count_above(bands, high))
        values.append(found[::-1])
        vectors.append(basis[:, ::-1])
        done = end
    if not values:
        return np.zeros(0), np.zeros((width, 0))
    vectors = np.concatenate(vectors, axis=1)[:, :count]
    return np.concatenate(values)[:count], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(count)])


def matrix_of(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whiten(table: DataFrame, components: int = 16, vector: str = "embedding") -> DataFrame:
    """Project vectors onto the leading components of their covariance, scaled to
    variance 1.

    ``table`` has ``vec_id`` and a column of float or double arrays, whose entries
    c become floor(64 c) + 1000000. Rows take no part if the vector is null,
    empty or has a null or non-finite entry, or if it is not as long as most are;
    entries beyond 2**46 count as that. Equal vectors count once in the mean and
    covariance, but every row gets its result. Rows may share an id or have none.
    Fewer components come back if the others don't vary; without any, no rows do.

    Returns for each row and component (from 1, greatest variance first):
    ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (the sum of
    (n x - S)**2 over the vector's entries x and their sums S; null if beyond a
    long), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error``, how far the covariance of all ``whitened`` is from the identity."""
    spark = table.sparkSession
    scaled = F.transform(vector, lambda c: (F.floor(F.greatest(F.least(
        c.cast("double") * STEPS_PER_UNIT, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT).cast("long"))
    rows = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    width = lengths["width"]
    rows = rows.where(F.size("x") == width)
    path = work_path(spark, "distinct_vectors")
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(width, np.int64), 0
        for batch in batches:
            total += matrix_of(batch.column(0), width).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype=np.int32), "total": total, "n": np.full(width, n)})

    sums = distinct.mapInArrow(add_up, "i int, total long, n long").groupBy("i").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").toPandas()
    n, total = int(sums["n"][0]), sums["total"].to_numpy(np.int64)
    middle = total // n  # whole numbers near the mean, so that the products below are exact
    rest = total - n * middle

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            centred = (matrix_of(batch.column(0), width) - middle).astype(float)
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(products.ravel())],
                                         ["cell", "product"])

    products = distinct.mapInArrow(multiply, "cell long, product double").groupBy("cell").agg(
        F.sum("product").alias("product")).orderBy("cell").toPandas()["product"].to_numpy()
    covariance = (products.reshape(width, width) - np.outer(rest, rest / n)) / n
    values, vectors = leading_components(covariance, components)
    scale = vectors / np.sqrt(values)
    error = float(np.abs(scale.T @ covariance @ scale - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(covariance) if len(values) else values

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = matrix_of(batch.column("x"), width) - middle
            size = batch.num_rows * k
            exact = n * x - rest
            fits = (np.abs(n * x.astype(float) - rest) ** 2).sum(axis=1) < 9.2e18
            deviation = np.where(fits, (exact * exact).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)), pa.array(np.full(size, n)),
                 pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array(((x - rest / n) @ scale).ravel()),
                 pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
