"""Packing documents into training sequences by vector best-fit.

A sequence has room for so many tokens, so many documents and so much attention
cost, the sum of the squared lengths of what it holds.  Pieces of documents are
placed from the longest to the shortest.  Each goes to the sequence where it
fits in every respect and leaves the least room: the smallest weighted norm of
the residual capacities.  Where none has room, a new sequence begins.

Pieces of one length are alike, and so are sequences with the same contents.
The plan is therefore made from the number of pieces of each length, at most as
many numbers as a sequence has tokens, however large the corpus is.  Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.bpe import SPLIT_PATTERN, read_ranks
from verdant.llm.positions import bucket_of, running_total
from verdant.llm.words import RankedWords, Words, portions
from verdant.session import checkpointed


@dataclass(frozen=True)
class Room:
    """Capacities of a sequence, and how much the room left in each respect weighs."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)


#: A stretch of equal pieces: ``pieces`` of ``length`` from number ``first`` on stand ``each`` to a sequence,
#: from ``sequence_id`` on and in it from ``offset`` on.
RUN = "length long, first long, pieces long, each long, sequence_id long, offset long"


def plan_sequences(counts: dict[int, int], room: Room = Room()) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``RUN``."""
    full = np.array([room.tokens, room.documents, room.attention], np.int64)
    weights = np.array(room.weights) / full**2
    # Sequences with the same room left: the first of them, their number, and the room.
    firsts, sizes, left = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 3), np.int64)
    runs, used = [], 0
    for length in sorted(counts, reverse=True):
        item, placed = np.array([length, 1, length * length]), 0
        if length < 1 or (item > full).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while placed < counts[length]:
            wanted = counts[length] - placed
            fits = np.flatnonzero((left >= item).all(axis=1))
            if len(fits):
                at = fits[np.argmin((left[fits] - item) ** 2 @ weights)]
            else:
                at = len(firsts)
                new = -(-wanted // int((full // item).min()))
                firsts, sizes, left = np.append(firsts, used), np.append(sizes, new), np.vstack((left, full))
                used += new
            # After a piece its sequence has still less room, so it stays the best until it is full.
            each = min(wanted, int((left[at] // item).min()))
            taken = min(int(sizes[at]), wanted // each)
            runs.append((length, placed, taken * each, each, int(firsts[at]), int(full[0] - left[at, 0])))
            placed += taken * each
            if taken < sizes[at]:
                firsts, sizes, left = np.append(firsts, firsts[at] + taken), np.append(sizes, sizes[at] - taken), np.vstack((left, left[at]))
                sizes[at] = taken
            left[at] -= each * item
        # Sequences that are full are of no more interest.
        open_ = left.min(axis=1) > 0
        firsts, sizes, left = firsts[open_], sizes[open_], left[open_]
    return runs


def place_pieces(spark: SparkSession, pieces: DataFrame, key: list[str], room: Room = Room()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the tokens before each piece in its sequence.

    ``pieces`` has ``length`` (from 1 to the room's tokens); columns with the
    names of added ones are replaced.  ``key`` orders pieces of equal length;
    rows equal in it get places of their own.  An empty table gives an empty one.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # The caller's columns travel in a struct, where their names can't clash with those used here.
    rows = pieces.select(
        F.struct(*kept).alias("piece"), F.col("length").cast("long").alias("length"), F.lit(1).alias("one"),
        F.struct(*key).alias("key"), bucket_of(pieces.count(), *key).alias("bucket"),
    )
    sums = checkpointed(rows.groupBy("length", "bucket").agg(F.sum("one").alias("_sum")), spark)
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("_sum").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(counts, room), RUN)
    numbered = running_total(rows, ["length"], "bucket", ["key"], "one", "number", sums)
    # The runs depend on the number of different lengths, not of pieces.
    place = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(runs), "length")
        .where((place >= 0) & (place < F.col("pieces")))
        .select(
            "piece.*",
            (F.col("sequence_id") + F.floor(place / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("offset") + place % F.col("each") * F.col("length")).cast("long").alias("offset"),
        )
    )


@lru_cache(maxsize=2)
def _encoder(rank_file: str) -> RankedWords:
    """One encoder for each Python worker and vocabulary."""
    return RankedWords(read_ranks(rank_file), SPLIT_PATTERN)


def cut_documents(docs: DataFrame, rank_file: str, end_id: int, most: int, keep_ids: bool = True) -> DataFrame:
    """Token pieces of every document: its columns but ``text``, and ``piece, start, length, ids_crc32, token_ids``.

    A document is the ids of its text and ``end_id``; a null text counts as
    empty.  Only documents of more than ``most`` tokens are cut, and only the
    first piece is then shorter.  ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers.  Without ``keep_ids`` the ids are left out.
    Columns with the names of added ones are replaced.
    """
    kind = "piece:int,start:long,length:long,ids_crc32:long" + (",token_ids:array<int>" if keep_ids else "")

    def cut(texts: pa.Array) -> pa.Array:
        ids, bounds = Words(texts).encode(_encoder(rank_file))
        ids = np.insert(ids, bounds[1:], end_id).astype("<i4")
        starts = bounds + np.arange(len(bounds))
        sizes = np.diff(starts)
        pieces = -(-sizes // most)
        ends = np.concatenate(([0], np.cumsum(pieces)))
        number = np.arange(ends[-1]) - np.repeat(ends[:-1], pieces)
        # Pieces are counted from the document's end, where all are full.
        place = np.maximum(0, np.repeat(sizes, pieces) - (np.repeat(pieces, pieces) - number) * most)
        cuts = np.append(np.repeat(starts[:-1], pieces) + place, len(ids))
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        fields = {
            "piece": pa.array(number.astype(np.int32)), "start": pa.array(place), "length": pa.array(np.diff(cuts)),
            "ids_crc32": pa.array(sums, pa.int64()),
        }
        if keep_ids:
            fields["token_ids"] = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    @F.arrow_udf(f"array<struct<{kind}>>")
    def pieces_of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([cut(part) for part in portions(texts)])

    added = ["text", "piece", "start", "length", "ids_crc32", "token_ids"]
    kept = [c for c in docs.columns if c not in added]
    return docs.select(*kept, F.inline(pieces_of("text")))


def packed_sequences(spark: SparkSession, docs: DataFrame, rank_file: str, end_id: int, room: Room = Room()) -> DataFrame:
    """The training sequences of all documents: ``sequence_id, token_ids, lengths``, the last one of the pieces inside."""
    pieces = checkpointed(cut_documents(docs.select("doc_id", "text"), rank_file, end_id, room.tokens), spark)
    placed = place_pieces(spark, pieces, ["doc_id", "piece", "ids_crc32"], room)
    held = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return placed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id",
        F.flatten("held.token_ids").alias("token_ids"),
        F.transform("held.token_ids", F.size).alias("lengths"),
    )


def pack_folder(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in ``root`` in sequences of 1,024 tokens.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names, and id 2 ends a document.
    """
    rank_file, room = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), Room()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    pieces = checkpointed(cut_documents(docs, rank_file, 2, room.tokens, keep_ids=False), spark)
    return place_pieces(spark, pieces, ["doc_id", "piece", "ids_crc32"], room).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
