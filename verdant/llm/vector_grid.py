"""Searching a set of query vectors against all vectors, in cells of bounded size.

Candidates and queries are dealt into blocks, and each pair of blocks is one
cell.  A cell's rows meet in one task, which returns the best candidates of its
queries; a final ranking merges the cells.  Memory depends on the block sizes
only, and a lost executor costs its cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.session import checkpointed

CANDIDATES, QUERIES = 8_192, 4_096

#: Finds the best candidates: (query ids, query vectors, ids, vectors) to (query ids, ids, scores).
Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(spark: SparkSession, table: DataFrame, key: str, vector: str, zero: bool) -> DataFrame:
    """``id, vector`` (doubles) of the rows that can be compared.

    Left out are null keys and vectors, vectors with null or non-finite
    components, vectors not of the most frequent length and, unless ``zero``,
    vectors of zeros.  Of rows that share a key the smallest vector stays.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    rows = checkpointed(rows.groupBy("id").agg(F.min("vector").alias("vector")), spark)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def search(vectors: DataFrame, is_query: Column, compare: Compare, k: int) -> DataFrame:
    """The ``k`` best candidates that ``compare`` finds for each query: ``query_id, rank, vec_id, score``.

    Ties go to the smaller id.  Queries are candidates of each other.
    """
    size = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, -(-size[0] // CANDIDATES)), max(1, -(-size[1] // QUERIES))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    query_block = F.pmod(F.xxhash64("id", F.lit("query")), F.lit(query_blocks))
    candidates = vectors.select(
        block.alias("block"), _each(query_blocks).alias("query_block"),
        "id", "vector", F.lit(False).alias("asks"),
    )
    queries = vectors.where(is_query).select(
        _each(blocks).alias("block"), query_block.alias("query_block"),
        "id", "vector", F.lit(True).alias("asks"),
    )

    def cell(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        values = table["vector"].combine_chunks()
        values = values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        asks = table["asks"].to_numpy(zero_copy_only=False)[order]
        ids, values = ids[order], values[order]
        found = compare(ids[asks], values[asks], ids[~asks], values[~asks]) if asks.any() and not asks.all() else ([], [], [])
        types = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(x, t) for x, t in zip(found, types)], names=["query_id", "vec_id", "score"])

    found = candidates.unionByName(queries).groupBy("block", "query_block").applyInArrow(cell, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
