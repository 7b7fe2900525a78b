"""Aligned tokens of two public vocabularies against a plain comparison of all token pairs."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from verdant.llm import alignment

TEXTS = [
    None, "", " ", "  ", "a", " a  b ", "Unbelievable misunderstandings, obviously!", "naïve café – 日本語 😀\n\n x\ty", "same text", "same text",
    "a ▁ sign", "x" * 3_000, "<s> and </s> are <|endoftext|> text", "It's 12,345  o'clock\r\n", "　wide space ｆｕｌｌ", "under_score " * 700,
]


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_shared_places_are_those_of_the_common_numbers(one, other):
    one, other = sorted(one), sorted(other)
    here, there = alignment.shared_places(one, other)
    common = sorted({*one} & {*other})
    assert [one[i] for i in here] == [other[i] for i in there] == common


def plain(texts):
    """For each text the tokens of both sides with their byte ranges, its groups and its links."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(map(chr, visible), visible)) | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    assert set(letters) == set(ByteLevel.alphabet())

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if text and not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            a = b = []
        ends = [[sum(len(x) for _, x in side[: i + 1]) for i in range(len(side))] for side in (a, b)]
        links = [(a[i][0], b[j][0]) for i, x in enumerate(ends[0]) for j, y in enumerate(ends[1]) if x == y]
        cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
        groups = ";".join(
            "|".join(",".join(str(t) for (t, _), e in zip(side, es) if low < e <= high) for side, es in zip((a, b), ends))
            for low, high in zip(cuts, cuts[1:])
        )
        yield len(a), len(b), groups, links


def test_documents_align_like_the_plain_comparison(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    expected = list(plain(TEXTS))
    counts = Counter(link for *_, links in expected for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    found = alignment.align_folder(spark, str(tmp_path)).collect()
    rows = {r.doc_id: r for r in found}
    assert len(found) == len(rows) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        best = sum(counts[x] == most[x[1]] for x in links)
        assert tuple(rows[i]) == (i, n_a, n_b, groups.count("|"), len(links), best, sum(counts[x] for x in links), digest), TEXTS[i]


@pytest.mark.parametrize("schema", ["doc_id long, text string"])
def test_no_documents_align_to_nothing(spark, tmp_path, schema):
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.align_folder(spark, str(tmp_path)).collect() == []
