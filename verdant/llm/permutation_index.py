"""Approximate nearest neighbours by a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order of its
nearest pivots, and posted with its place in that order in the inverted file of
each of them.  Near vectors see the pivots in a similar order, so a query reads
the files of its own pivots and ranks the vectors by footrule distance, the sum
of differences in place.  The best share of them is ranked again by the exact
measure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.vector_grid import Compare, best_of, search, usable_vectors

QUERY_BATCH = 256


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


def _postings(orders: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The inverted file of each pivot: the vectors that see it near, and its place in their order."""
    flat = np.argsort(orders.ravel(), kind="stable")
    cuts = np.searchsorted(orders.ravel()[flat], np.arange(pivots + 1))
    length = orders.shape[1]
    return [(flat[a:b] // length, (flat[a:b] % length).astype(np.int16)) for a, b in zip(cuts, cuts[1:])]


def nearest_by_permutation(k: int, pivots: np.ndarray, length: int, share: float) -> Compare:
    """Comparison that ranks by footrule distance and scores the best ``share`` of a cell exactly."""

    def compare(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        kept = min(length, len(pivots))
        files, found = _postings(nearest_pivots(vectors, pivots, kept), len(pivots)), []
        reread = min(len(ids), max(int(share * len(ids)), 50 * k))
        for start in range(0, len(queries), QUERY_BATCH):
            batch = queries[start : start + QUERY_BATCH]
            # A pivot missing from an order stands behind its end; each one shared brings two vectors closer.
            closer = np.zeros((len(batch), len(ids)), np.int16)
            for (asking, place), (posted, other) in zip(_postings(nearest_pivots(batch, pivots, kept), len(pivots)), files):
                for row, at in zip(asking, place):
                    closer[row, posted] += kept - np.abs(other - at)
            for i, query in enumerate(batch):
                own = query_ids[start + i]
                near = np.argpartition(-closer[i], reread - 1)[:reread]
                near = near[ids[near] != own]
                scores = vectors[near] @ query
                best = best_of(ids[near], scores, k)
                found.append((np.full(len(best), own), ids[near][best], scores[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return compare


def approximate_top_k(
    spark: SparkSession,
    table: DataFrame,
    key: str,
    vector: str,
    is_query: Column,
    k: int,
    pivots: int = 128,
    length: int = 64,
    share: float = 0.25,
) -> DataFrame:
    """Near the ``k`` largest inner products of each query row with all other rows.

    ``pivots`` vectors, drawn by a hash of their key, are the only ones that
    reach the driver; all vectors are indexed.  ``is_query`` is a condition on
    ``id``, the key.  Returns ``query_id, rank, vec_id, score``; scores are
    exact and ties go to the smaller id.  Vectors that are null, zero or hold
    null or non-finite components take no part.  Where a cell has few vectors
    they are all scored.
    """
    vectors = usable_vectors(spark, table, key, vector, zero=False)
    drawn = vectors.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(pivots).collect()
    chosen = np.array([row["vector"] for row in drawn], np.float64)
    return search(vectors, is_query, nearest_by_permutation(k, chosen, length, share), k)


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth vector in ``root``."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return approximate_top_k(spark, table, "vec_id", "embedding", F.col("id") % 20 == 0, k=20)
