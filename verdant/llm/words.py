"""Token ids of many texts by way of their different words.

Tokenizers that start a new token at a space between visible characters give a
text the ids of its words, one after the other.  Texts repeat most of their
words, so each different word of a batch is encoded once, and the texts' ids
are put together from these in NumPy.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from verdant.llm.polynomials import BLOCK, Prefixes

#: Encodes different words: their ids in a row, and the number of ids of each.
EncodeWords = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# First bytes of characters that are not white space.  Those of the ranges that also hold white space are left out.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE0] = _VISIBLE[0xE4:0xF5] = True
# Last bytes of a character after which a space may belong to the token before: white space, and the mark U+2581 for a space.
_JOINING = np.zeros(256, bool)
_JOINING[[*b"\t\n\x0b\x0c\r ", 0x81]] = True


def bytes_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins in them, with one more entry for the end."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of runs with the given starts and lengths, in a row."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def _equal_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal spans: the group of each span, and the first span of each group.

    Spans are grouped by one fingerprint and checked by a second one.
    """
    # A span that no block holds whole gets numbers of its own.
    prints = np.tile(np.arange(len(starts), dtype=np.uint64), (2, 1))
    for low in range(0, len(data), BLOCK):
        a, b = np.searchsorted(starts, low), np.searchsorted(ends, low + BLOCK, "right")
        for salt in (0, 1) if a < b else ():
            prints[salt, a:b] = Prefixes(data[low : low + BLOCK], salt).fingerprints(starts[a:b] - low, ends[a:b] - low)
    group, different = pd.factorize(prints[0])
    first = np.empty(len(different), np.int64)
    first[group[::-1]] = np.arange(len(group))[::-1]
    if not np.array_equal(prints[1], prints[1][first[group]]):
        group = first = np.arange(len(starts))
    return group, first


class Words:
    """The words of a batch of texts: the different ones, and which of them each text has.

    A word begins with the space before it.  Null texts count as empty.
    """

    def __init__(self, texts: pa.Array):
        data, ends = bytes_and_ends(texts.cast(pa.large_binary()).fill_null(b""))
        cuts = np.flatnonzero(data[1:-1] == 32) + 1
        cuts = cuts[_VISIBLE[data[cuts + 1]] & ~_JOINING[data[cuts - 1]]]
        starts = np.sort(np.concatenate((cuts, ends[:-1][np.diff(ends) > 0])))
        starts = starts[np.diff(starts, prepend=-1) > 0]
        places = np.append(starts, len(data))
        self.each, first = _equal_spans(data, starts, places[1:])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data)])
        self.different = words.take(pa.array(first))
        #: For each text, the number of words up to its start; one more entry for the end.
        self.bounds = np.searchsorted(starts, ends)

    def encode(self, encode: EncodeWords) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the place where each text starts in them, with one more entry for the end."""
        return self.lay_out(*encode(self.different))

    def lay_out(self, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``encode`` returns, from the values of the different words in a row and the number of each."""
        first, own = np.cumsum(counts) - counts, counts[self.each]
        return values[spread(first[self.each], own)], np.concatenate(([0], np.cumsum(own)))[self.bounds]


def in_a_row(found: list[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and the number of ids of each."""
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int32, counts.sum()), counts


class RankedWords:
    """Encodes words by the merges of a rank file, many in one call."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.coder = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def __call__(self, different: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, ends = bytes_and_ends(different)
        sizes = np.diff(ends)
        # Words that begin with a space and a visible character can stand in one text; each of the others is one of its own.
        joined = np.zeros(len(sizes), bool)
        long = np.flatnonzero(sizes > 1)
        joined[long] = (data[ends[long]] == 32) & _VISIBLE[data[ends[long] + 1]]
        text, _ = bytes_and_ends(different.filter(pa.array(joined)))
        found = self.coder.encode_ordinary(text.tobytes().decode("utf-8", "replace"))
        for word in different.filter(pa.array(~joined)).to_pylist():
            found += self.coder.encode_ordinary(word.decode("utf-8", "replace"))
        ids = np.array(found, np.int32)
        order = np.concatenate((np.flatnonzero(joined), np.flatnonzero(~joined)))
        past = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes[order]), "right")
        counts, firsts = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        counts[order] = np.diff(past, prepend=0)
        firsts[order] = past - counts[order]
        return ids[spread(firsts, counts)], counts


def portions(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """The texts in slices of about ``most_bytes`` at most, so that a batch of long texts needs no more memory."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]))


@contextmanager
def without_cycle_search() -> Iterator[None]:
    """Keep Python from searching millions of small live objects for cycles, of which there are none."""
    searching = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searching:
            gc.enable()
