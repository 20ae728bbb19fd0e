"""Embedding whitening: leading principal components, scaled to unit variance.

Spark sums up the vectors and their products; what reaches the driver has the size of the
covariance matrix, not of the data. There the leading eigenvalues are found one by one by
slicing the spectrum:

1. The LDL' factorisation of covariance - s * identity has as many positive pivots as
   there are eigenvalues above s (Sylvester's law of inertia). Halving an interval by such
   counts isolates the k-th eigenvalue.
2. Rayleigh quotient iteration, started inside the interval, converges cubically to
   its eigenvector.
3. Counts just below and just above the result certify that it is number k. If it isn't, the interval is
   halved further and the iteration starts again.

Entries are whole numbers: floor(1024 * entry) + 100000. They are centred on the
rounded mean before they are multiplied, so products stay small and their sums exact.

Defined results: vectors that are null, empty or hold null or non-finite entries are left
out, and so are those with an entry of a billion or more and those whose length differs from that of most vectors (of the longer on a tie). Rows that
repeat count each time. Directions without variance cannot be whitened and are no
components, so an input of equal vectors gives no rows. A deviation beyond 38 digits is null.
Other columns of the input are not looked at.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
LIMIT = 2.0**30  # larger entries are no embedding, and their sums would not fit 64 bits
FLAT = 1e-12  # share of the largest eigenvalue below which a direction has no variance
EPS = np.finfo(float).eps


def whole_entries(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.floor(flat * float(SCALE)).astype(np.int64) + OFFSET


def _sum_up(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            x = whole_entries(batch.column(0), width)
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([total], pa.list_(pa.int64()))], ["n", "total"])

    return run


def _products(centre: np.ndarray):
    """Per task, the sums of products of all centred entries, one row of the matrix per output row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            y = (whole_entries(batch.column(0), len(centre)) - centre).astype(float)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centre)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    return run


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed shift: the positive pivots of its LDL' factorisation.

    The largest remaining entry is the next pivot; off the diagonal it makes a block of two, which has
    one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        p = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        i, j = np.unravel_index(int(off.argmax()), a.shape)
        if max(diagonal[p], off[i, j]) == 0:
            break
        if diagonal[p] >= 0.64 * off[i, j]:
            above += int(a[p, p] > 0)
            block = [p]
        else:
            above += 1
            block = [int(i), int(j)]
        rest = np.delete(np.arange(len(a)), block)
        across = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - across @ np.linalg.solve(a[np.ix_(block, block)], across.T)
    return above


def _rayleigh(matrix: np.ndarray, start: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near start, orthogonal to the found vectors, by Rayleigh quotient iteration."""
    size = len(matrix)
    vector = np.random.default_rng(size).normal(size=size)
    shift, norm = start, np.abs(matrix).sum(axis=1).max()
    for step in range(30):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # the first steps keep the shift, so that the iteration stays in the interval
            shift = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - shift * vector) <= 8 * EPS * norm:
                break
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + EPS * norm) * np.eye(size), vector)
        vector /= np.linalg.norm(vector)
    vector -= found.T @ (found @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero, falling, and their unit eigenvectors as rows; at most count."""
    norm = np.abs(matrix).sum(axis=1).max(initial=0)
    slack = 64 * EPS * norm
    values, vectors = [], np.zeros((0, len(matrix)))
    for k in range(1, min(count, len(matrix)) + 1):
        low, high = 0.0, norm + slack
        at_low, at_high = eigenvalues_above(matrix, low), 0
        if at_low < k:
            break
        certain = False
        while not certain:
            # Halve until one eigenvalue is left inside, or those inside are equal to the last digits.
            alone = False
            while high - low > slack and not alone:
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                if above >= k:
                    low, at_low = middle, above
                else:
                    high, at_high = middle, above
                alone = at_low - at_high == 1
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors)
            certain = high - low <= slack or eigenvalues_above(matrix, value + slack) < k <= eigenvalues_above(matrix, value - slack)
        if value <= FLAT * norm:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _project(n: int, total: list[int], values: np.ndarray, vectors: np.ndarray, explained: np.ndarray, error: float):
    sums = np.array(total, np.int64)
    k = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_entries(batch.column(1), len(sums))
            furthest = n * np.abs(x - sums / n).max(initial=0)
            if furthest**2 * len(sums) >= 2.0**62:  # beyond 64 bits, Python's integers take over
                x = x.astype(object)
            apart = n * x - sums
            deviation = [decimal.Decimal(int(d)) if d < 10**38 else None for d in (apart * apart).sum(axis=1)]
            white = (apart.astype(float) / n) @ vectors.T / np.sqrt(values)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array([n] * (len(x) * k), pa.int64()),
                    pa.array(np.repeat(np.array(deviation, object), k), pa.decimal128(38, 0)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array([error] * (len(x) * k), pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


OUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable vector and leading component.

    n: vectors in the fit; deviation: squared distance from the mean, times n squared, exact; whitened: the
    centred vector on the component, in units of its standard deviation; explained: the component's share
    of the variance; identity_error: how far the whitened covariance is from the identity.
    """
    spark = rows.sparkSession
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = vectors.where(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LIMIT)) & (F.size("v") > 0))
    width = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], OUT)
    width = width["width"]
    usable = usable.where(F.size("v") == width)
    sums = usable.select("v").mapInArrow(_sum_up(width), "n long, total array<long>")
    n = sums.agg(F.sum("n")).first()[0]
    by_place = sums.select(F.posexplode("total").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).orderBy("i")
    total = [r["x"] for r in by_place.collect()]  # one number per dimension
    centre = np.array([round(t / n) for t in total], np.int64)
    products = usable.select("v").mapInArrow(_products(centre), "i int, products array<double>")
    cells = products.select("i", F.posexplode("products").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    covariance = np.zeros((width, width))
    for r in cells.collect():  # dimensions squared, whatever the number of vectors
        covariance[r["i"], r["j"]] = r["x"]
    beside = np.array([t - n * int(c) for t, c in zip(total, centre)], float) / n
    covariance = covariance / n - np.outer(beside, beside)
    values, found = leading_eigenpairs(covariance, components)
    if not len(values):
        return spark.createDataFrame([], OUT)
    scaled = found / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max())
    return usable.mapInArrow(_project(n, total, values, found, values / np.trace(covariance), error), OUT)
