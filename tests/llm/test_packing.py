"""Sequences packed from small documents, against the ids of the public tokenizer and simple laws."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdant.llm import packing

TEXTS = [None, "", " ", "same words here", "same words here", "x " * 3_000, "Naïve  café\n\n 日本語 😀!", "a" * 4_000, *("word " * n for n in range(1, 60))]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def expected(folder):
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    return [[*coder.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]


def test_every_token_has_one_place(spark, tmp_path, expected):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = packing.pack_folder(spark, str(tmp_path)).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = expected[r.doc_id][r.start : r.start + r.length]
        assert len(ids) == r.length
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(by_doc) == set(range(len(TEXTS)))
    for doc, pieces in by_doc.items():
        pieces.sort()
        assert [p for p, _, _ in pieces] == list(range(-(-len(expected[doc]) // 1024)))
        assert all(length == 1024 for _, _, length in pieces[1:])
        assert [s for _, s, _ in pieces] == [sum(n for _, _, n in pieces[:i]) for i in range(len(pieces))]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(by_sequence) == -(-sum(map(len, expected)) // 1024)


def test_sequences_hold_the_tokens_of_their_pieces(spark, folder, expected):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("offset", F.lit("clash"))
    room = packing.Room(tokens=512, documents=3)
    rows = packing.packed_sequences(spark, docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 2, room).collect()
    assert sum(len(r.token_ids) for r in rows) == sum(map(len, expected))
    found = []
    for r in rows:
        assert len(r.token_ids) <= 512 and len(r.lengths) <= 3 and sum(r.lengths) == len(r.token_ids)
        ends = np.cumsum(r.lengths)
        found += [tuple(r.token_ids[e - n : e]) for e, n in zip(ends, r.lengths)]
    cut = [tuple(ids[max(0, e - 512) : e]) for ids in expected for e in range(len(ids), 0, -512)]
    assert sorted(found) == sorted(cut)


@pytest.mark.parametrize("room", [packing.Room(), packing.Room(tokens=100, documents=4, attention=4_000)])
def test_equal_pieces_planned_together_keep_every_limit(room):
    draw = np.random.default_rng(5)
    lengths, numbers = np.unique(draw.integers(1, 60, 5_000), return_counts=True)
    counts = dict(zip(lengths.tolist(), numbers.tolist()))
    held, placed = {}, dict.fromkeys(counts, 0)
    for length, first, pieces, each, sequence, offset in packing.plan_sequences(counts, room):
        assert first == placed[length]
        placed[length] += pieces
        for i in range(pieces):
            held.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert placed == counts
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= room.tokens and len(places) <= room.documents
        assert sum(n * n for _, n in places) <= room.attention
    if room.documents > 100:
        assert len(held) == -(-sum(k * v for k, v in counts.items()) // room.tokens)


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert packing.pack_folder(spark, str(tmp_path)).collect() == []
