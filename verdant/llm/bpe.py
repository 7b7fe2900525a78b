"""Byte-level BPE encoding and decoding as streaming transducers.

Encoding.  The merge ranks define one valid token sequence for every byte
string, and a sequence is valid exactly if each two neighbouring tokens are:
merging the bytes of the two gives the two back.  So after each byte there is
one valid last token for the text read so far.  The encoder is a finite-state
transducer over bytes.  Its state is the longest end of the text read so far
that begins a vocabulary entry, and with it come all tokens that can end there;
the one that may follow the valid last token before it is the next.  So there
are no more states than beginnings of entries, whatever is read.  States and
transitions are made when first needed and kept.  Texts repeat most of their
words, so the transducer reads the different pieces of many texts, in order, and
goes on from what each has in common with the one before.

Decoding.  Tokens are joined chunk by chunk, and an incremental UTF-8 decoder
holds back the bytes of a character that the next chunk completes.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern published with the rank files: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Judged pairs of tokens that a worker keeps before it starts anew, and encoded pieces before it forgets those that the next texts lack.
KEPT_PAIRS, KEPT_PIECES = 1_000_000, 400_000
DECODE_CHUNK = 4_096
#: Characters of the texts whose different pieces are encoded together.
PORTION = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        #: For each token, whether it may follow another one, as far as known.
        self.follows: dict[int, dict[int | None, bool]] = {}
        self.judged = 0
        # A state: its transitions by byte, its text, and the tokens that end it, each with its length and what it may follow.
        self.states: dict[bytes, tuple[dict, bytes, list]] = {}
        self.start = self._state(b"")
        self.pieces = _Pieces(self)

    def _state(self, text: bytes) -> tuple[dict, bytes, list]:
        """The state after ``text``, which begins a vocabulary entry."""
        found = self.states.get(text)
        if found is None:
            ranks = ((len(text) - i, self.ranks.get(text[i:])) for i in range(len(text)))
            ends = [(size, rank, self.follows.setdefault(rank, {})) for size, rank in ranks if rank is not None]
            found = self.states[text] = ({}, text, ends)
        return found

    def _merged(self, data: bytes) -> list[int]:
        """The tokens of a short byte string, by applying merges in rank order."""
        rank_of, never = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i : i + 2], never) for i in range(len(data) - 1)]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], never)
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], never)
        return [self.ranks[p] for p in parts]

    def _may_follow(self, before: int | None, token: int) -> bool:
        """Whether ``token`` may follow the one before; after None, whether it may start a text."""
        if self.judged >= KEPT_PAIRS:
            self.judged = 0
            for known in self.follows.values():
                known.clear()
        left, pair = (b"", [token]) if before is None else (self.tokens[before], [before, token])
        self.judged += 1
        found = self.follows[token][before] = self._merged(left + self.tokens[token]) == pair
        return found

    def _step(self, state: tuple[dict, bytes, list], byte: int) -> tuple[dict, bytes, list]:
        """Make the transition of ``state`` on ``byte``."""
        text = state[1] + bytes((byte,))
        while text not in self.prefixes:
            text = text[1:]
        found = state[0][byte] = self._state(text)
        return found

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """Tokens of each piece of text.  A beginning shared with the piece read before is not read again."""
        read = b""
        # For each number of bytes read: the state, the valid last token, and its length.
        states: list[tuple[dict, bytes, list]] = [self.start]
        last: list[int | None] = [None]
        sizes = [0]
        for data in pieces:
            if (whole := self.ranks.get(data)) is not None:
                yield [whole]
                continue
            end = 0
            for a, b in zip(read, data):
                if a != b:
                    break
                end += 1
            del states[end + 1 :], last[end + 1 :], sizes[end + 1 :]
            read, state = data, states[end]
            for end, byte in enumerate(data[end:], end + 1):
                state = state[0].get(byte) or self._step(state, byte)
                for size, rank, follows in state[2]:
                    before = last[end - size]
                    fits = follows.get(before)
                    if self._may_follow(before, rank) if fits is None else fits:
                        break
                states.append(state)
                last.append(rank)
                sizes.append(size)
            ids, end = [], len(data)
            while end:
                ids.append(last[end])
                end -= sizes[end]
            yield ids[::-1]

    def encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Tokens of each text, each match of the split pattern by itself."""
        split = [_split(text) for text in texts]
        different = set().union(*split)
        if len(self.pieces) >= KEPT_PIECES:
            again = {piece: self.pieces[piece] for piece in different.intersection(self.pieces)}
            self.pieces.clear()
            self.pieces.update(again)
        new = sorted(piece for piece in different.difference(self.pieces) if len(piece) <= 32)
        for piece, ids in zip(new, self.encode_pieces(piece.encode("utf-8", "replace") for piece in new)):
            self.pieces[piece] = array("i", ids).tobytes()
        for pieces in split:
            yield np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Tokens of each text; as many texts as fill a portion are encoded together."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= PORTION:
                yield from self.encode_together(waiting)
                waiting, size = [], 0
        yield from self.encode_together(waiting)

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a whole text."""
        return next(self.encode_together([text]))

    def decode(self, ids: list[int]) -> str:
        """The text of a token sequence; bytes that are no UTF-8 become replacement characters."""
        stream, tokens = codecs.getincrementaldecoder("utf-8")("replace"), self.tokens
        parts = [stream.decode(b"".join([tokens[i] for i in ids[low : low + DECODE_CHUNK]])) for low in range(0, len(ids), DECODE_CHUNK)]
        return "".join(parts) + stream.decode(b"", True)


class _Pieces(dict):
    """Packed tokens of short pieces met so far; a long piece is encoded whenever it is looked up."""

    def __init__(self, coder: Transducer):
        self.coder = coder

    def __missing__(self, piece: str) -> bytes:
        return array("i", next(self.coder.encode_pieces([piece.encode("utf-8", "replace")]))).tobytes()


_split = regex.compile(SPLIT_PATTERN).findall


@lru_cache(maxsize=2)
def _transducer(rank_file: str) -> Transducer:
    """One transducer for each Python worker and vocabulary."""
    return Transducer(read_ranks(rank_file))


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, without special tokens.

    ``rank_file`` must exist under this path on every executor.  A null text
    counts as empty and has no ids.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _transducer(rank_file)
        # The tables hold a million small objects and no cycles; searching them for cycles would take a third of the time.
        gc.disable()
        try:
            rows = list(coder.encode_all(x.as_py() or "" for x in texts))
        finally:
            gc.enable()
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))

    # Spark repeats a deterministic function for each column made from its result, here the ids and what is decoded from them.
    return docs.withColumn(name, encode.asNondeterministic()(F.col(text)))


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text of each sequence of token ids; a null sequence gives an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder = _transducer(rank_file)
        return pa.array((coder.decode(x.values.tolist() if x.is_valid else []) for x in rows), pa.string())

    return docs.withColumn(name, decode(F.col(ids)))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document in ``root`` and the text they decode to, as digests.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, rank_file), rank_file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
