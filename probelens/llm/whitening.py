"""Whitening of embeddings: projection on principal components of equal variance.

The covariance is summed up where the vectors lie.  Its eigenvectors are first
computed in single precision, which is fast, and then corrected by a few matrix
products in higher precision (the iteration of Ogita and Aishima).  Each round
about doubles the number of right digits.  The correction of two eigenvectors
divides by the difference of their eigenvalues, so it fails for eigenvalues that
lie close together; for every such cluster, the small problem inside the space
that its vectors span is solved by itself, relative to the cluster's own spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import read_table, stored

COMPONENTS = 8
# Embeddings as whole numbers: their sums are exact, whatever the order.
SCALE, OFFSET = 1024, 100_000
ROUNDS = 30
# Vectors that a task multiplies at once.
ROWS_AT_ONCE = 4096


@dataclass
class Moments:
    """Number, sum and covariance (divisor n) of a table of vectors."""

    n: int
    total: np.ndarray
    covariance: np.ndarray


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    for i in range(0, len(batch), ROWS_AT_ONCE):
        part = batch.slice(i, ROWS_AT_ONCE)
        yield _matrix(part.column("v"), length)


def moments(vectors: DataFrame, length: int) -> Moments:
    """Moments of ``vectors``, whose column v holds arrays of that length without nulls.

    Two passes: the second centres the vectors on the means that the first has
    found, rounded to whole numbers, so that nothing cancels.  For whole numbers
    all sums below 2^53 are exact.  One length x length matrix reaches the driver.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1)
        for batch in batches:
            total[0] += len(batch)
            for block in _blocks(batch, length):
                total[1:] += block.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(length + 1), "value": total})

    sums = dict(vectors.select("v").mapInArrow(totals, "i long, value double").groupBy("i").agg(F.sum("value")).collect())
    n, total = int(sums.get(0, 0)), np.array([sums.get(i + 1, 0.0) for i in range(length)])
    centre = np.rint(total / max(n, 1))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            for block in _blocks(batch, length):
                block = block - centre
                total += block.T @ block
        i, j = np.triu_indices(length)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total[i, j]})

    covariance = np.zeros((length, length), np.longdouble)
    rows = vectors.select("v").mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value"))
    for i, j, value in rows.collect():
        covariance[i, j] = covariance[j, i] = value
    rest = (total - n * centre).astype(np.longdouble) / max(n, 1)
    return Moments(n, total, covariance / max(n, 1) - np.outer(rest, rest))


def _clusters(values: np.ndarray, distance: float) -> list[slice]:
    """Runs of sorted eigenvalues in which neighbours are at most ``distance`` apart."""
    edges = [0, *(np.flatnonzero(np.abs(np.diff(values)) > distance) + 1).tolist(), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _corrected(a: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One round: better eigenvectors of ``a``, whose norm is 1, and the error of those given."""
    missing = np.eye(len(a)) - vectors.T @ vectors
    inner = vectors.T @ a @ vectors
    values = np.diag(inner) / (1 - np.diag(missing))
    order = np.argsort(-values, kind="stable")
    vectors, values = vectors[:, order], values[order]
    missing, inner = missing[np.ix_(order, order)], inner[np.ix_(order, order)]
    off = inner - np.diag(np.diag(inner))
    error = float(np.linalg.norm(off.astype(float)) + np.linalg.norm(missing.astype(float)))
    apart = values[None, :] - values[:, None]
    together = np.zeros(apart.shape, bool)
    # A direct correction is about error / distance, and leaves an error of its square.
    clusters = _clusters(values, 10 * error ** 0.5)
    for c in clusters:
        together[c, c] = True
    step = np.where(together, missing / 2, (inner + values[None, :] * missing) / np.where(together, 1, apart))
    vectors = vectors + vectors @ step
    for c in clusters:
        if c.stop - c.start > 1:
            # What is left of the matrix in this space, without what its eigenvalues have in common.
            base = vectors[:, c]
            own = base.T @ (a @ base) - values[c].mean() * (base.T @ base)
            scale = np.abs(own).max()
            if scale:
                _, turn = np.linalg.eigh(((own + own.T) / (2 * scale)).astype(float))
                vectors[:, c] = base @ turn[:, ::-1]
    return vectors, error


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision.

    Equal eigenvalues have any orthonormal vectors of their space.  The largest
    entry of each vector is positive.
    """
    norm = np.abs(matrix).sum(axis=0).max(initial=0)
    if not norm:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = matrix.astype(np.longdouble) / norm
    _, start = np.linalg.eigh(exact.astype(np.float32))
    vectors, before = start[:, ::-1].astype(float), np.inf
    for _ in range(ROUNDS):
        vectors, error = _corrected(exact.astype(float), vectors)
        if error >= before / 2:
            break
        before = error
    vectors, _ = _corrected(exact, vectors.astype(np.longdouble))
    vectors = vectors / np.sqrt((vectors ** 2).sum(axis=0))
    values = ((exact @ vectors) * vectors).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))]
    return (values * norm).astype(float), (vectors * np.where(largest < 0, -1, 1)).astype(float)


@dataclass
class Whitening:
    """A fitted projection: ``explained`` is each component's share of the variance."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def usable(vectors: DataFrame, vector: str, length: int) -> DataFrame:
    """Rows whose vector has this length and no null or non-finite component."""
    fits = f"size(`{vector}`) = {length} and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return vectors.where(F.coalesce(F.expr(fits), F.lit(False)))


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable rows of ``vectors``; None without any.

    The most common length of a vector counts, of equally common ones the
    longest.  Components without variance are left out, so there may be fewer
    than asked for.
    """
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return None
    rows = usable(vectors, vector, most.length).select(F.col(vector).cast("array<double>").alias("v"))
    found = moments(rows, most.length)
    if not found.n:
        return None
    values, directions = eigenvectors(found.covariance)
    trace = float(np.trace(found.covariance))
    real = int((values[:components] > most.length * np.finfo(float).eps * max(values[0], 0)).sum()) if trace else 0
    return Whitening(found.n, found.total, values[:real], directions[:, :real], values[:real] / (trace or 1))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector", into: str = "whitened") -> DataFrame:
    """The usable rows of ``vectors`` with their projection ``into``, an array of double.

    Over the rows that the model was fitted on, the projections have mean 0,
    variance 1 and no correlation.  An existing column ``into`` is replaced.
    """
    n, total, project = model.n, model.total, model.vectors / np.sqrt(model.values)

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in columns:
            found = (n * _matrix(batch, len(total)) - total) / n @ project
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * project.shape[1]
            yield pa.ListArray.from_arrays(offsets, found.ravel())

    return usable(vectors, vector, len(total)).withColumn(
        into, F.arrow_udf(apply, "array<double>").asNondeterministic()(F.col(vector).cast("array<double>")))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest absolute entry of the projections' covariance minus the identity, measured on all rows."""
    first = whitened.select(F.size(column)).first()
    if not first or not first[0]:
        return 0.0
    found = moments(whitened.select(F.col(column).alias("v")), first[0]).covariance
    return float(np.abs(found - np.eye(len(found))).max())


def squared_deviation(vector: str, model: Whitening) -> F.Column:
    """Sum over the dimensions of (n x - total)^2 for a vector of whole numbers, as decimal(38, 0): exact."""
    totals = F.lit([int(t) for t in model.total]).cast("array<bigint>")
    away = F.zip_with(vector, totals, lambda x, total: (model.n * x.cast("long") - total).cast("decimal(19,0)"))
    return F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda s, d: (s + d * d).cast("decimal(38,0)"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, with measures of the fit."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    rows = rows.where("e is not null and forall(e, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = rows.select("vec_id", F.transform("e", lambda c: F.floor(SCALE * c) + OFFSET).alias("vector"))
    model = fit_whitening(rows)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    found = stored(whiten(rows, model).select("vec_id", squared_deviation("vector", model).try_cast("long").alias("deviation"),
                                              "whitened"), "whitened")
    shares = F.lit(model.explained.tolist()).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(found)).alias("identity_error"))
