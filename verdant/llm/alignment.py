"""Alignment of the tokens of two tokenizers over the same texts.

Both token lists of a text are reduced to the byte offsets where tokens end.
The shorter list is driven through the longer one by galloping: steps of
doubled width find the stretch that may hold an offset, and binary search its
place.  Offsets in both lists cut the tokens into groups that cover the same
bytes, and the differences of their ranks say how many tokens of each side
overlap there.  Two tokens that end together are linked.

Both tokenizers end a token before a space between visible characters.  So the
different words of a batch are aligned once each, and the groups of a text are
those of its words.  How often two ids are linked in the whole corpus is counted
by Spark.  One of two linked tokens ends with all the bytes of the other, so the
vocabularies bound the number of linked pairs, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdant.llm.bpe import SPLIT_PATTERN, read_ranks
from verdant.llm.words import EncodeWords, RankedWords, Words, bytes_and_ends, in_a_row, portions, without_cycle_search
from verdant.session import checkpointed

_SPACE = "▁"


def shared_places(one: list[int], other: list[int]) -> tuple[list[int], list[int]]:
    """Places in two ascending lists of the numbers that both hold."""
    if len(one) > len(other):
        return shared_places(other, one)[::-1]
    here, there, low, size = [], [], 0, len(other)
    for place, number in enumerate(one):
        high, step = low, 1
        while high < size and other[high] < number:
            low, high, step = high + 1, high + step, 2 * step
        low = bisect_left(other, number, low, min(high, size))
        if low < size and other[low] == number:
            here.append(place)
            there.append(low)
    return here, there


class PieceWords:
    """Encodes words with a sentence piece model whose pieces never run on from one word into the next."""

    def __init__(self, model_file: str):
        self.coder = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError(f"{model_file} has pieces that hold parts of two words")
        self.tokens = [
            bytes((int(piece[3:5], 16),)) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace(_SPACE, " ").encode()
            for piece in pieces
        ]

    def __call__(self, different: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with a space, which the model adds by itself."""
        return in_a_row(self.coder.encode([w[1:].decode("utf-8", "replace") for w in different.to_pylist()], num_threads=1))


class Vocabularies:
    """Two tokenizers and what their tokens stand for."""

    def __init__(self, rank_file: str, model_file: str):
        ranks = read_ranks(rank_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        second = PieceWords(model_file)
        self.sides = (RankedWords(ranks, SPLIT_PATTERN), tokens), (second, second.tokens)
        #: Both vocabularies' ids as text, each with the sign after it inside a group and at the group's end.
        self.names = [f"{i}{sign}" for (_, held), end in zip(self.sides, "|;") for i in range(len(held)) for sign in ("," + end)]


@lru_cache(maxsize=2)
def _vocabularies(rank_file: str, model_file: str) -> Vocabularies:
    """Loaded once for each Python worker."""
    return Vocabularies(rank_file, model_file)


class _Side:
    """One tokenizer's tokens of different words; ``whole`` says which words' bytes they give back."""

    def __init__(self, words: pa.Array, encode: EncodeWords, tokens: list[bytes]):
        self.ids, self.counts = encode(words)
        held = [tokens[i] for i in self.ids.tolist()]
        self.sizes = np.fromiter(map(len, held), np.int64, len(held))
        self.whole = np.ones(len(words), bool)
        if b"".join(held) != bytes_and_ends(words)[0].tobytes():
            ends, counts = np.cumsum(self.counts).tolist(), self.counts.tolist()
            self.whole[:] = [b"".join(held[e - n : e]) == w for e, n, w in zip(ends, counts, words.to_pylist())]

    def keep(self, words: np.ndarray) -> None:
        if not words.all():
            kept = np.repeat(words, self.counts)
            self.ids, self.sizes, self.counts = self.ids[kept], self.sizes[kept], np.where(words, self.counts, 0)


def _align(texts: pa.Array, known: Vocabularies) -> pa.Array:
    """Alignments of a batch of texts."""
    texts, empty, space = texts.cast(pa.large_string()).fill_null(""), *(pa.scalar(x, pa.large_string()) for x in ("", " "))
    words = Words(pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty)))
    a, b = (_Side(words.different, *side) for side in known.sides)
    whole = a.whole & b.whole
    a.keep(whole)
    b.keep(whole)
    in_a, in_b = (np.array(x, np.int64) for x in shared_places(np.cumsum(a.sizes).tolist(), np.cumsum(b.sizes).tolist()))
    links = a.ids[in_a].astype(np.int64) * len(known.sides[1][1]) + b.ids[in_b]
    # A word's groups end with its last token.
    groups = np.diff(np.searchsorted(in_a, np.cumsum(a.counts), "left"), prepend=0)

    # Both sides' tokens in one row: each group's first the one, then the other.
    held_a, held_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
    row = np.empty(len(a.ids) + len(b.ids), np.int64)
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[in_a] = last_b[in_b] = 1
    row[np.arange(len(a.ids)) + np.repeat(np.cumsum(held_b) - held_b, held_a)] = 2 * a.ids + last_a
    row[np.arange(len(b.ids)) + np.repeat(np.cumsum(held_a), held_b)] = 2 * (len(known.sides[0][1]) + b.ids) + last_b
    names = [known.names[i] for i in row.tolist()]
    sizes = a.counts + b.counts
    of_word = ["".join(names[e - n : e]) for e, n in zip(np.cumsum(sizes).tolist(), sizes.tolist())]

    def total(counts: np.ndarray) -> np.ndarray:
        """Sums over the words of each text."""
        return np.diff(np.concatenate(([0], np.cumsum(counts[words.each])))[words.bounds])

    usable = total(~whole) == 0
    linked, starts = words.lay_out(links, groups)
    numbers = np.where(usable, np.diff(starts), 0)
    each, bounds = words.each.tolist(), words.bounds.tolist()
    fields = {
        "n_a": pa.array(np.where(usable, total(a.counts), 0)),
        "n_b": pa.array(np.where(usable, total(b.counts), 0)),
        "groups": pa.array(["".join([of_word[w] for w in each[i:j]])[:-1] if u else "" for i, j, u in zip(bounds, bounds[1:], usable)], pa.string()),
        "links": pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(numbers))).astype(np.int32)), pa.array(linked[np.repeat(usable, np.diff(starts))])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def align_texts(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """The tokens of each whole ``text`` by two tokenizers, side by side: the columns of ``docs`` but ``text``, and ``aligned``.

    The fields of ``aligned`` are ``n_a`` and ``n_b``, the numbers of tokens;
    ``groups``, such as ``a1,a2|b1;a3|b2,b3``; and ``links``, for each pair of
    tokens that end together the first id times the size of the second
    vocabulary, plus the second id.  The byte-level merges of ``rank_file`` get
    the text after a space, which the model in ``model_file`` adds by itself.  A
    null or empty text has no tokens; neither has one whose bytes the tokens
    don't give back.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("text", "aligned")], "text")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabularies(rank_file, model_file)
        for batch in batches:
            start = 0
            for texts in portions(batch["text"], 1 << 20):
                with without_cycle_search():
                    found = _align(texts, known)
                others = batch.slice(start, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, found], [*batch.schema.names[:-1], "aligned"])
                start += len(texts)

    kind = StructType(docs.schema.fields[:-1]).add(
        "aligned", StructType.fromDDL("n_a long, n_b long, groups string, links array<long>")
    )
    return docs.mapInArrow(aligned, kind)


def count_links(rows: DataFrame, vocabulary: int, links: str = "links") -> DataFrame:
    """``rows`` without their ``links``, but with how common these are in all rows.

    Adds ``n_best``, the links whose pair of ids is the most frequent one of
    its second id, ties included, and ``count_sum``, the sum of the pairs'
    counts; both are 0 without links.  ``vocabulary`` is the size of the second
    one.  The other columns must be of types that can be grouped.
    """
    link, count = F.col("_link"), F.col("_count")
    pairs = rows.select(F.explode(links).alias("_link")).groupBy("_link").agg(F.count("*").alias("_count"))
    most = F.max(count).over(Window.partitionBy(link % vocabulary))
    pairs = pairs.withColumn("_best", (count == most).cast("long"))
    others = [c for c in rows.columns if c != links]
    # A row's links stay in its task, which adds them up before anything is shuffled.
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    each = numbered.select("_row", *others, F.explode_outer(links).alias("_link"))
    # The vocabularies bound the number of pairs, so each executor can hold them.
    return each.join(F.broadcast(pairs), "_link", "left").groupBy("_row", *others).agg(
        F.coalesce(F.sum("_best"), F.lit(0)).alias("n_best"), F.coalesce(F.sum(count), F.lit(0)).alias("count_sum")
    ).drop("_row")


def align_folder(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document in ``root``.

    They are ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    model_file = os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    groups = F.col("aligned.groups")
    rows = align_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), model_file).select(
        "doc_id", "aligned.n_a", "aligned.n_b", F.size("aligned.links").cast("long").alias("n_links"),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"), "aligned.links",
    )
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size()
    return count_links(checkpointed(rows, spark), vocabulary).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
