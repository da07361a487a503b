"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and
deviation.  For segments of length L, the squared distance of two vectors is at
least the sum of L * ((mean difference)^2 + (deviation difference)^2).  As
distance, lengths and inner product determine each other, that lower bound on
the distance is an upper bound on the inner product: the inner product of the
two summaries.  Candidates that a coarse summary can't exclude meet a finer
one, and only the survivors are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.common import read_table

TOP_K = 5
QUERY_EVERY = 50
SCALE = 256
# Segments of the summaries, coarse to fine.
SEGMENTS = (4, 16)
# Queries that one pass over the vectors answers, and candidates compared at once:
# a task holds a few matrices of that many doubles.
QUERIES_PER_PASS = 4096
CANDIDATES_AT_ONCE = 1024


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that inner products bound those of the rows."""
    n, length = vectors.shape
    size = -(-length // segments)
    cut = np.pad(vectors, ((0, 0), (0, size * segments - length))).reshape(n, segments, size)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * np.sqrt(size)


class BestMatches:
    """The k best candidates of every query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = [summary(queries.astype(float), s) for s in SEGMENTS]
        self.least = np.full(len(ids), -np.inf)  # a score that a new candidate must reach
        self.found = [np.empty(0, np.int64) for _ in range(3)]  # query row, vector id, score

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        at, to = np.nonzero(self.ids[:, None] != ids)
        for segments, own in zip(SEGMENTS, self.levels):
            other = summary(vectors.astype(float), segments)
            bound = own @ other.T
            slack = 1e-9 * np.linalg.norm(own, axis=1).max(initial=0) * np.linalg.norm(other, axis=1).max(initial=0)
            keep = bound[at, to] + slack >= self.least[at]
            at, to = at[keep], to[keep]
        scores = np.concatenate([np.einsum("ij,ij->i", self.queries[at[i:i + 65536]], vectors[to[i:i + 65536]])
                                 for i in range(0, len(at), 65536)] or [np.empty(0, np.int64)])
        keep = scores >= self.least[at]
        row, vec, score = (np.concatenate(x) for x in zip(self.found, (at[keep], ids[to[keep]], scores[keep])))
        order = np.lexsort((vec, -score, row))
        row, vec, score = row[order], vec[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < self.k
        self.found = [row[top], vec[top], score[top]]
        last = place == self.k - 1
        self.least[row[last]] = score[last]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP_K, vector_id: str = "vec_id",
                vector: str = "vector", queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the highest inner product.

    Ids are long and vectors arrays of long whose products fit a long.  Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller id.  Rows
    with the query's own id are not candidates, and neither are vectors of
    another length.  Rows with a null id, vector or component take no part.  A
    query with fewer than ``k`` candidates gets them all; one without gets no
    row.  Queries are taken in blocks of bounded size, each in one pass.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v")
                         ).where("id is not null and v is not null and forall(v, x -> x is not null)")

    def search(block: list[tuple[int, list[int]]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_length: dict[int, list[tuple[int, list[int]]]] = {}
            for query in shared.value:
                by_length.setdefault(len(query[1]), []).append(query)
            best = {n: BestMatches(np.array([i for i, _ in q]), np.array([v for _, v in q], np.int64).reshape(len(q), n), k)
                    for n, q in by_length.items()}
            for batch in batches:
                ids, rows = batch.column("id").to_numpy(), batch.column("v")
                lengths = rows.value_lengths().to_numpy()
                for n in set(lengths.tolist()) & best.keys():
                    which = np.flatnonzero(lengths == n)
                    for i in range(0, len(which), CANDIDATES_AT_ONCE):
                        some = which[i:i + CANDIDATES_AT_ONCE]
                        best[n].compare(ids[some], rows.take(pa.array(some)).flatten().to_numpy().reshape(len(some), n))
            for found in best.values():
                row, vec, score = found.found
                yield pa.RecordBatch.from_pydict({"query_id": found.ids[row], "vec_id": vec, "score": score})

        return clean(vectors).mapInArrow(scan, "query_id long, vec_id long, score long")

    found, block = None, []
    rows = clean(queries).dropDuplicates(["id"]).toLocalIterator()
    for query in rows:
        block.append((query.id, query.v))
        if len(block) == queries_per_pass:
            found, block = search(block) if found is None else found.union(search(block)), []
    if block or found is None:
        found = search(block) if found is None else found.union(search(block))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings, in whole numbers."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    usable = rows.where("e is not null and forall(e, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = usable.select("vec_id", F.transform("e", lambda x: F.floor(SCALE * x)).alias("vector"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
