"""Exact top-k inner-product search with vector-approximation files.

Vectors are rounded to whole numbers (256 steps per unit). Each task turns a block of them into
an approximation file: every component is replaced by one of 16 cells. One matrix product over
the cells bounds the score of every pair of query and vector from below and above:

* vectors whose upper bound is under the k-th best lower bound can't be among the results;
* of the others, exact vectors are read in order of their upper bounds until the k-th best
  exact score is at least the next upper bound.

The query set is sent to the tasks in chunks of at most about ``QUERY_CHUNK`` vectors, and each
task returns k rows per query, so nothing grows with the number of vectors but the scan.

Defined cases: vectors that are null or hold a null or non-finite component take no part; a
query meets only vectors of its own length and never its own row; equal scores go to the
smaller ``vec_id``; fewer than k candidates give fewer rows; empty tables give none. Scores are
exact for components below a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.common import read_table

CELLS = 16
QUERY_CHUNK = 16_384
# Queries and vectors bounded by one matrix product.
QUERY_ROWS, VECTOR_ROWS = 512, 4096
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def rounded_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and the whole-number ``vector`` of the rows that take part."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * 256))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.filter("embedding is not null and vec_id is not null").filter(usable).select(
        F.col("vec_id").cast("long"), x.alias("vector")
    )


class ApproximationFile:
    """A block of vectors of one length, as cells and as exact values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.exact = ids[order], vectors[order]
        low = self.exact.min(axis=0)
        self.width = (self.exact.max(axis=0) - low) // CELLS + 1
        self.cells = ((self.exact - low) // self.width).astype(np.uint8)
        self.low = low

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the scores of `queries` with every vector."""
        corner = (self.cells * self.width + self.low).astype(np.float64)
        scores = queries.astype(np.float64) @ corner.T
        inside = self.width - 1
        least = np.minimum(queries, 0) @ inside
        most = np.maximum(queries, 0) @ inside
        return scores + least[:, None], scores + most[:, None]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, vector ids and scores of the k best vectors of each query."""
        lower, upper = self.bounds(queries)
        own = np.searchsorted(self.ids, query_ids)
        own_at = np.flatnonzero(self.ids[np.minimum(own, len(self.ids) - 1)] == query_ids)
        lower[own_at, own[own_at]] = upper[own_at, own[own_at]] = -np.inf
        enough = len(self.ids) > k
        limit = -np.partition(-lower, k - 1, axis=1)[:, k - 1] if enough else np.full(len(queries), -np.inf)
        found = []
        for q in range(len(queries)):
            left = np.flatnonzero((upper[q] >= limit[q]) & (upper[q] > -np.inf))
            left = left[np.argsort(-upper[q, left], kind="stable")]
            scores, read = np.empty(0, np.int64), 0
            while read < len(left):
                if read >= k and -np.partition(-scores, k - 1)[k - 1] > upper[q, left[read]]:
                    break
                scores = np.concatenate([scores, self.exact[left[read : read + 4 * k]] @ queries[q]])
                read += 4 * k
            ids = self.ids[left[: len(scores)]]
            best = np.lexsort((ids, -scores))[:k]
            found.append((np.full(len(best), q), ids[best], scores[best]))
        return tuple(np.concatenate(c) for c in zip(*found))


def _by_length(vectors: pa.Array, ids: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.diff(vectors.offsets.to_numpy())
    flat, starts = vectors.flatten().to_numpy(), np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield ids.to_numpy()[rows], flat[starts[rows][:, None] + np.arange(length)]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The `k` best-scoring rows of `vectors` for each of those where `is_query` holds:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``."""
    spark = vectors.sparkSession
    queries = vectors.filter(is_query)
    chunks = -(-queries.count() // QUERY_CHUNK) or 1
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    for chunk in range(chunks):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).toArrow().combine_chunks()
        held = []
        for batch in part.to_batches():
            held += [(len(v[0]), *v) for v in _by_length(batch.column("vector"), batch.column("vec_id"))]
        sent = spark.sparkContext.broadcast([(ids, rows) for _, ids, rows in held])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, VECTOR_ROWS):
                    block = batch.slice(start, VECTOR_ROWS)
                    for ids, rows in _by_length(block.column("vector"), block.column("vec_id")):
                        file = ApproximationFile(ids, rows)
                        for query_ids, queries in sent.value:
                            if queries.shape[1] != rows.shape[1]:
                                continue
                            for i in range(0, len(queries), QUERY_ROWS):
                                q, names, scores = file.search(query_ids[i : i + QUERY_ROWS], queries[i : i + QUERY_ROWS], k)
                                yield pa.RecordBatch.from_arrays([pa.array(query_ids[i + q]), pa.array(names), pa.array(scores)], schema=FOUND)

        found = found.union(vectors.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scoring vectors for every fiftieth one."""
    return top_k(rounded_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0, 5)
