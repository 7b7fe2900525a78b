"""Exact top-k search by inner product with vector-approximation files.

Every component is quantised to a few bits.  A scan of these cells bounds each
candidate's score from both sides.  The k-th highest lower bound rules out most
candidates.  The exact vectors of the others are read from the highest upper
bound down, until the k-th best score found exceeds every bound still to come.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.vector_grid import Compare, best_of, search, usable_vectors

#: Queries whose bounds are held in memory at once.
QUERY_BATCH = 256


class ApproximationFile:
    """Cells of a block of vectors: equal widths between the least and the largest value of each dimension."""

    def __init__(self, vectors: np.ndarray, bits: int):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = np.where(high > low, (high - low) / 2**bits, 1.0)
        self.cells = np.minimum((vectors - low) / width, 2**bits - 1).astype(np.uint8)
        self.low, self.width = low, width

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The middle of the possible scores of every query and vector, and their largest distance from it."""
        centres = self.low + (self.cells + 0.5) * self.width
        size = np.abs(queries) @ (np.abs(self.low) + (self.cells.max(axis=0) + 1) * self.width)
        # The last term covers the rounding of the sums.
        return queries @ centres.T, np.abs(queries) @ (self.width / 2) + 1e-12 * size


def nearest_exactly(k: int, bits: int = 6) -> Compare:
    """Comparison that finds the ``k`` largest inner products within a cell of the search."""

    def compare(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        file, found = ApproximationFile(vectors, bits), []
        for start in range(0, len(queries), QUERY_BATCH):
            middles, slacks = file.bounds(queries[start : start + QUERY_BATCH])
            # One more than k, as the query itself may be among the candidates.
            place = max(0, len(ids) - k - 1)
            least = np.partition(middles, place, axis=1)[:, place] if place else np.full(len(middles), -np.inf)
            for i, (middle, slack) in enumerate(zip(middles, slacks)):
                own, query = query_ids[start + i], queries[start + i]
                left = np.flatnonzero((middle + slack >= least[i] - slack) & (ids != own))
                left = left[np.argsort(-middle[left])]
                read, scores = left[:0], np.empty(0)
                while len(read) < len(left):
                    if len(read) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > middle[left[len(read)]] + slack:
                        break
                    more = left[len(read) : len(read) + 2 * k]
                    scores = np.concatenate((scores, vectors[more] @ query))
                    read = left[: len(read) + len(more)]
                best = best_of(ids[read], scores, k)
                found.append((np.full(len(best), own), ids[read][best], scores[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return compare


def exact_top_k(spark: SparkSession, table: DataFrame, key: str, vector: Column, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``is_query`` is a condition on ``id``, the key.  Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller id.  Vectors that are null or hold
    null or non-finite components take no part.  With fewer candidates than
    ``k`` all are returned.
    """
    vectors = usable_vectors(spark, table.select(F.col(key).alias("id"), vector.alias("vector")), "id", "vector", zero=True)
    return search(vectors, is_query, nearest_exactly(k), k)


def search_scaled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector in ``root``, on components scaled to whole numbers."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = exact_top_k(spark, table.where(usable), "vec_id", whole, F.col("id") % 20 == 0, k=20)
    return found.withColumn("score", F.col("score").cast("long"))
