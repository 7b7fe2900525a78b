"""Near-duplicate documents by SimHash fingerprints and anchor points.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles.  Documents whose fingerprints differ in few bits are linked,
and links are followed to whole groups.

Close fingerprints are found through *anchor points*.  The 64 bits are cut into
segments so that two linked fingerprints differ by at most one bit in one of
them.  In each segment a covering code is laid: the code words of the Hamming
(15, 11) code on 15 bits, with the remaining bits free.  Every segment value
lies within one bit of an anchor, so two values at distance one share an anchor
within two bits of both.  Each fingerprint is sent to all anchors within that
radius (about 15 a segment), and only fingerprints at one anchor are compared,
on all their 64 bits.  No link can be missed.

Equal fingerprints are one row before any of this, so exact copies cost
nothing.  Where thousands of different fingerprints crowd around one anchor,
they are split into blocks that are compared pairwise in separate tasks.  Each
anchor links a connected set to its smallest member and does not report all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.session import checkpointed

SEED = 42
#: Fingerprints at one anchor that a task compares at once; more are split into blocks.
ANCHOR_BLOCK = 8_192
CODE_BITS, RADIUS = 15, 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Repeated shingles vote repeatedly.  A text with fewer words than a shingle
    has one shingle, the whole sequence; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of column ``text`` in a new long column ``name``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x.as_py(), shingle_words) for x in texts), pa.int64())

    return docs.withColumn(name, simhash(F.col(text)))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """Bit ranges, one of which holds at most one of ``max_distance`` differing bits."""
    count = max(2, max_distance // 2 + 1)
    cuts = [64 * i // count for i in range(count + 1)]
    return list(zip(cuts, cuts[1:]))


def _code_words() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of every 15-bit value; the error patterns of weight 0, 1 and 2 with their syndromes.

    The parity checks of the Hamming code are the numbers 1 to 15: the syndrome
    of a value is the exclusive or of the positions of its set bits.
    """
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros(len(values), np.int64)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return syndrome, values


def _flips(width: int, reach: int) -> np.ndarray:
    """All patterns of up to ``reach`` set bits among ``width``."""
    return np.array([sum(1 << b for b in c) for n in range(reach + 1) for c in combinations(range(width), n)], np.int64)


def anchors_of(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchor keys: every anchor within reach of every fingerprint, in each segment."""
    syndrome, _ = _code_words()
    rows, keys = [], []
    bits = fingerprints.view(np.uint64)
    for number, (low, high) in enumerate(_segments(max_distance)):
        width = high - low
        value = (bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        coded = width >= CODE_BITS
        # Without room for the code every value is an anchor itself (radius 0).
        for flip in _flips(width, RADIUS + 1 if coded else 1).tolist():
            anchor = value ^ flip
            hit = np.flatnonzero(syndrome[anchor & (1 << CODE_BITS) - 1] == 0) if coded else np.arange(len(value))
            rows.append(hit)
            keys.append(anchor[hit] | number << 56)
    return np.concatenate(rows), np.concatenate(keys)


def _forest(points: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join whatever ``points`` are connected by steps of ``max_distance`` bits.

    Each connected set is linked to its smallest member, which spares the
    search for components most of its rounds.
    """
    left, links = points, []
    while len(left):
        group, queue, left = [left[0]], [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found = list(left[near])
                left = left[~near]
                group += found
                queue += found
        least = min(group, key=lambda x: x.astype(np.int64))
        links += [(least, x) for x in group if x != least]
    return links


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links among rows of equal ``key, cell``, which come sorted."""
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def of(keys: np.ndarray, cells: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1]))))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
        busy, step = np.zeros(len(starts), bool), 1
        largest = np.diff(np.append(starts, len(keys)))
        busy |= largest > 256
        # Compare each row with the one `step` places on, for all small groups at once.
        rows = np.flatnonzero(~busy[group])
        while True:
            rows = rows[rows + step < len(keys)]
            rows = rows[group[rows + step] == group[rows]]
            if not len(rows):
                break
            busy[group[rows[np.bitwise_count(points[rows] ^ points[rows + step]) <= max_distance]]] = True
            step += 1
        links = []
        for g in np.flatnonzero(busy):
            links += _forest(points[starts[g] : starts[g] + largest[g]], max_distance)
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], schema=schema)

    held = None
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        new[2] = new[2].view(np.uint64)
        held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        # The last group may go on in the next batch.
        same = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
        cut = int(np.argmax(same))
        if cut:
            yield of(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
    if held is not None:
        yield of(*held)


def link_fingerprints(spark: SparkSession, points: DataFrame, max_distance: int) -> DataFrame:
    """Links ``u, v`` between different fingerprints at most ``max_distance`` bits apart.

    ``points`` has one long column of distinct fingerprints.  The links connect
    exactly what all close pairs would connect.
    """
    column = points.columns[0]

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for part in range(0, len(values), 4_096):
                chunk = values[part : part + 4_096]
                rows, keys = anchors_of(chunk, max_distance)
                yield pa.record_batch([pa.array(keys), pa.array(chunk[rows])], names=["key", "point"])

    posted = points.where(F.col(column).isNotNull()).mapInArrow(to_anchors, "key long, point long")
    crowded = (
        posted.groupBy("key").count().where(F.col("count") > ANCHOR_BLOCK)
        .select("key", F.ceil(F.col("count") / (ANCHOR_BLOCK // 2)).cast("int").alias("blocks"))
    )
    # Of a crowded anchor each pair of blocks is a cell of its own; a row goes to all cells of its block.
    block = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(other, block) * F.col("blocks") + F.greatest(other, block),
    )
    posted = (
        posted.join(checkpointed(crowded, spark), "key", "left")
        .select("key", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(cells)).alias("cell"), "point")
    )
    return (
        posted.repartition("key", "cell").sortWithinPartitions("key", "cell")
        .mapInArrow(lambda batches: _links(batches, max_distance), "u long, v long")
    )


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle_words: int, max_distance: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and a group is everything reachable over links.  Returns ``key``,
    ``fingerprint`` (long) and ``component_id``, the smallest key of the group.

    A null or empty text has fingerprint 0 and is linked like any other.  Rows
    that share a key each keep their row.  A null key takes part but never
    names a group unless all keys of it are null.  Other columns are ignored.
    """
    rows = checkpointed(with_fingerprints(docs.select(key, text), shingle_words, text).select(key, "fingerprint"), spark)
    # One row for each different fingerprint: exact copies meet in a partial aggregation.
    points = checkpointed(rows.groupBy("fingerprint").agg(F.min(key).alias("least")), spark)
    linked = connected_components(spark, link_fingerprints(spark, points.select("fingerprint"), max_distance))
    named = points.join(linked, points["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(least, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int, max_distance: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The document with the smallest key of each near-duplicate group, with all its columns.

    Documents are told apart by key and text together, so different texts under
    one key are documents of their own, and of rows equal in both one stays.  A
    document without a key stays only if its whole group has none.
    """
    identity = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    rows = docs.withColumn("_row", identity)
    groups = near_duplicate_groups(spark, rows, shingle_words, max_distance, "_row", text)
    kept = groups.where(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents in ``root``: 4-word shingles, 4 bits apart at most."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    groups = near_duplicate_groups(spark, docs, shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
