"""Shards of nearly equal bytes from groups that must stay whole.

Karmarkar-Karp differencing: every group starts as a partial partition with all
its bytes in one part.  The two partial partitions with the largest spread are
combined, the fullest part of one with the emptiest of the other, until one is
left.  On Spark this runs as a tree: buckets of some thousand groups are
combined in separate tasks, then the buckets' partitions in the same way, up to
one root.  Walking back down the tree tells each group its shard.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.positions import bucket_of, running_total
from verdant.session import checkpointed

#: Partial partitions that one task combines.
FAN_IN = 16_384


def combine_partitions(partitions: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions into one.

    Returns, for each of them, the part of the result that each of its parts
    goes to, and the sums of the result.  Ties go by position in the list.
    """
    width = len(partitions[0])

    def ordered(sums: list[int]) -> tuple[list[int], list[int]]:
        order = sorted(range(width), key=sums.__getitem__)
        place = [0] * width
        for i, part in enumerate(order):
            place[part] = i
        return [sums[part] for part in order], place

    # A node knows where each of its parts stood when it was sorted, and its parent.
    places, parents, heap = [], [], []
    for node, sums in enumerate(partitions):
        ranked, place = ordered(sums)
        places.append(place)
        parents.append(-1)
        heap.append((ranked[0] - ranked[-1], node, ranked))
    heapq.heapify(heap)
    flipped = set()
    while len(heap) > 1:
        _, a, low = heapq.heappop(heap)
        _, b, high = heapq.heappop(heap)
        ranked, place = ordered([x + y for x, y in zip(low, reversed(high))])
        parents[a] = parents[b] = len(places)
        flipped.add(b)
        heapq.heappush(heap, (ranked[0] - ranked[-1], len(places), ranked))
        places.append(place)
        parents.append(-1)
    final: list[list[int]] = [[]] * len(places)
    for node in range(len(places) - 1, -1, -1):
        above = final[parents[node]] if parents[node] >= 0 else list(range(width))
        final[node] = [above[width - 1 - i if node in flipped else i] for i in places[node]]
    return final[: len(partitions)], heap[0][2]


def balanced_parts(spark: SparkSession, groups: DataFrame, shards: int) -> DataFrame:
    """A shard for every group, with nearly equal sums.

    ``groups`` has ``key`` (string, unique) and ``bytes``.  Returns ``key,
    shard``.  A group larger than a fair share fills most of a shard alone.
    """

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        parts, sums = combine_partitions([list(map(int, x)) for x in rows["sums"]])
        return pd.DataFrame({"key": rows["key"], "parent": rows["parent"], "parts": parts, "total": [sums] * len(rows)})

    empty = F.array_repeat(F.lit(0).cast("long"), shards - 1)
    nodes = groups.select("key", F.concat(empty, F.array(F.col("bytes").cast("long"))).alias("sums"))
    levels, left = [], groups.count()
    while left:
        buckets = -(-left // FAN_IN)
        parent = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("string")
        level = checkpointed(
            nodes.withColumn("parent", parent).groupBy("parent")
            .applyInPandas(combine, "key string, parent string, parts array<int>, total array<long>"),
            spark,
        )
        levels.append(level)
        nodes = level.groupBy(F.col("parent").alias("key")).agg(F.first("total").alias("sums"))
        left = buckets if buckets > 1 else 0
    if not levels:
        return groups.select("key", F.lit(0).alias("shard"))
    found = levels.pop().select("key", "parts")
    while levels:
        above = found.select(F.col("key").alias("parent"), F.col("parts").alias("above"))
        found = levels.pop().join(above, "parent").select(
            "key", F.transform("parts", lambda part: F.get("above", part)).alias("parts")
        )
    return found.select("key", F.element_at("parts", -1).alias("shard"))


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and place in it of every document; equal texts share a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator),
    ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps).  Null and
    empty texts are equal.  Rows that repeat a ``doc_id`` have slots of their
    own.  Texts are told apart by their SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("key"),
        ),
        spark,
    )
    parts = balanced_parts(spark, checkpointed(rows.groupBy("key").agg(F.sum("size").alias("bytes")), spark), shards)
    placed = rows.join(parts, "key").withColumns({"_bucket": bucket_of(rows.count(), "doc_id"), "_one": F.lit(1)})
    placed = running_total(checkpointed(placed, spark), ["shard"], "_bucket", ["doc_id", "key"], "_one", "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def shard_folder(spark: SparkSession, root: str) -> DataFrame:
    """The documents in ``root`` in 8 shards of nearly equal bytes."""
    rows = shard_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
