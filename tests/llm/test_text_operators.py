"""Tokens, page texts, quality, personal data and secrets against independent answers on small rows."""

import base64
import os
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from verdant.llm import bpe, html_text, personal_data, quality, secrets

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t x",
    "It's 12345 o'clock -- naïve café, 日本語!",
    "a" * 5_000,
    "ab " * 20_000,
    "   mixed \r\n\r\n spaces  ",
    "😀👍🏽 é",
    "same",
    "same",
]


def texts_of(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_the_public_encoder_and_decode_back(spark, rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = texts_of(spark, ODD_TEXTS).withColumn("decoded", F.lit("replaced"))
    for row in bpe.decode_ids(bpe.encode_texts(docs, rank_file), rank_file).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        assert row["token_ids"] == known.encode_ordinary(text)
        assert row["decoded"] == text


def test_texts_are_encoded_once_for_ids_and_decoded_texts(spark, rank_file):
    docs = texts_of(spark, ODD_TEXTS)
    coded = bpe.decode_ids(bpe.encode_texts(docs, rank_file), rank_file).select(F.size("token_ids"), F.length("decoded"))
    plan = coded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(text") == 1


def test_pieces_are_encoded_alike_in_any_order_and_after_others_are_forgotten(monkeypatch, rank_file):
    ranks = bpe.read_ranks(rank_file)
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(bpe, "KEPT_PIECES", 2)
    coder = bpe.Transducer(ranks)
    for text in ("unthinkably unthinkable", "unthinkablest thinkablest", "zz unthinkably", "x" * 50 + " unthinkably"):
        assert coder.encode(text).tolist() == known.encode_ordinary(text)


def test_characters_split_between_tokens_are_decoded_whole(spark, rank_file):
    text = "日本語😀" * 3_000
    coder = bpe.Transducer(bpe.read_ranks(rank_file))
    assert coder.decode(coder.encode(text).tolist()) == text


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site and it is what you want to have with that.</div>
<article><h1>Fish &amp; chips</h1><p>The fish was in the sea, and it is not known
  to the people of the town why it had left.</p><p>Short one.</p>
<div class="comments"><p>I think that the fish is the best of all the fish in the sea, and so on.</p></div></article>
<footer>&copy; The town in the north of the sea, which is not for you.</footer></body></html>"""


def test_main_text_keeps_the_article_only(spark):
    pages = texts_of(spark, [PAGE, None, "", "<nav><a href='/'>Home</a></nav>", "<p>1 &lt; 2"], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.with_main_text(pages).collect()}
    article = "Fish & chips\nThe fish was in the sea, and it is not known to the people of the town why it had left.\nShort one."
    assert found == {0: article, 1: "", 2: "", 3: "", 4: "1 < 2"}


PROSE = "The fish was in the sea, and it is not known to the people of the town why it had left."


def test_links_inside_main_are_no_text_and_prose_beside_a_teaser_is():
    links = "".join(f'<li><a href="/{i}">Offer number {i}</a></li>' for i in range(5))
    page = f"<main><h1><a href='/'>Fish</a></h1><p>By A. B.</p><p>{PROSE}</p><p>The end.</p><h2>More</h2><ul>{links}</ul></main>"
    assert html_text.main_text(page) == f"Fish\nBy A. B.\n{PROSE}\nThe end."
    assert html_text.main_text(f"<article><p>Read on</p></article><div><h2>Fish</h2><p>{PROSE}</p></div>") == f"Read on\nFish\n{PROSE}"


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div class="story share"', 'div id="post-related"', "form", 'div class="comments-open"'])
def test_a_misleading_wrapper_keeps_its_article(wrapper):
    # Made-up page: the wrapper also holds things that do stand beside the article.
    beside = f'<div class="sidebar"><p>{PROSE}</p></div><div class="comments"><h3>Replies</h3><p>{PROSE}</p><p>{PROSE}</p></div>'
    page = f"<{wrapper}><h1>Fish</h1><p>{PROSE}</p><p>{PROSE}</p>{beside}</{wrapper.split()[0]}><footer><h2>Us</h2>{PROSE * 9}</footer>"
    assert html_text.main_text(page) == f"Fish\n{PROSE}\n{PROSE}"


def test_unclosed_markup_takes_linear_time():
    assert html_text.main_text("<a " * 100_000) is not None
    assert html_text.main_text("<div>" * 20_000 + "x") == "x"


def test_quality_is_learned_and_holds_on_unseen_rows(spark):
    # Made-up texts: running words are good, repeated noise is bad.
    words = "the river ran past an old mill where people met to talk about weather and bread".split()
    rows = [
        (i, " ".join(words[(i * 7 + j * j) % len(words)] for j in range(60)) if i % 2 else f"$$ BUY {i}!! " * 40, i % 2) for i in range(400)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    unseen = quality.with_quality(table, net).where(quality.is_held_out(F.col("doc_id"))).collect()
    assert len(unseen) > 100
    assert sum((r["score"] >= 0.5) == r["quality"] for r in unseen) >= 0.95 * len(unseen)
    odd = quality.with_quality(texts_of(spark, [None, "", "x" * 3_000_000]), net).orderBy("doc_id").collect()
    assert all(0 <= r["score"] <= 1 for r in odd) and odd[0]["score"] == odd[1]["score"]


def test_quality_without_labels(spark):
    docs = texts_of(spark, ["a", None])
    net = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.with_quality(docs, net).count() == 2


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def strict_spans(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS.values()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = (
                True,
                all(int(x) < 256 for x in m[0].split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and luhn(digits),
                9 <= len(digits) <= 15,
            )[kind]
            if valid:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


# Made-up contact data in the shapes that the patterns tell apart.
PRIVATE_TEXTS = [
    None,
    "",
    "a.b@c.d@e.f g@h i@j.k..l",
    "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111222233334444",
    "+1 (555) 010-9999 or +49 30 123456 +1 2",
    "ü😀 x@mail.example.com" * 300,
    "1" * 50_000,
    "tel 555-010-9999 and order 555-010-99",
    "1-" * 3_000 + "x",
]


def test_strict_spans_equal_a_plain_search(spark):
    candidates = personal_data.with_candidates(texts_of(spark, PRIVATE_TEXTS))
    found = personal_data.with_personal_data(candidates, personal_data.fit_span_classifier(spark, candidates)).collect()
    for row in found:
        spans = [(s["start"], s["kind"], s["end"]) for s in row["spans"] if s["kind"] < 4]
        assert spans == strict_spans(PRIVATE_TEXTS[row["doc_id"]]), row["doc_id"]


def test_counts_tell_the_kinds_apart(spark, tmp_path):
    texts_of(spark, PRIVATE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.find_personal_data(spark, str(tmp_path)).collect():
        kinds = [kind for _, kind, _ in strict_spans(PRIVATE_TEXTS[row["doc_id"]])]
        assert [row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]] == [kinds.count(k) for k in range(4)], row["doc_id"]


def test_redaction_masks_spans_and_keeps_the_rest(spark):
    texts = ["mail x@y.example now", None, "nothing", "ip 10.0.0.1, 4111 1111 1111 1111."]
    rows = personal_data.redact(spark, texts_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["mail <EMAIL> now", None, "nothing", "ip <IP>, <CARD>."]
    assert personal_data.redact(spark, texts_of(spark, texts).limit(0)).count() == 0


def made_up_findings():
    """Random strings in the shape of credentials, and of checksums and names; none is real."""
    import random

    draw = random.Random(3)
    for i in range(1_200):
        code = "".join(draw.choices("0123456789abcdef", k=40))
        yield code, draw.choice(["the token = \"", "password=", "api_key: "]), "", "app/config.yaml", True
        yield code[::-1], draw.choice(["commit ", "sha256 checksum: ", "etag="]), "", "docs/a.md", False
        yield f"userProfileHandler{i}", "call ", "", "src/a.py", False


def test_forest_removes_false_positives(spark):
    findings = spark.createDataFrame(list(made_up_findings()), "found string, before string, after string, path string, is_secret boolean")
    forest = secrets.fit_forest(spark, findings)
    code = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    texts = [f'é set token = "{code}" here', f"see commit {code} here", None, "", "userProfileHandler77 " * 500, f'token = "{code}"', f'token = "{code}"']
    docs = texts_of(spark, texts).withColumns({"source": F.lit(None).cast("string"), "found": F.lit(1), "score": F.lit("x")})
    found = sorted((r["doc_id"], r["start"], r["end"], r["secret"]) for r in secrets.scan(docs, forest).collect())
    assert found == [(0, 15, 55, code), (5, 9, 49, code), (6, 9, 49, code)]


def test_forest_needs_a_labelled_finding(spark):
    empty = spark.createDataFrame([], "found string, before string, after string, path string, is_secret boolean")
    with pytest.raises(ValueError):
        secrets.fit_forest(spark, empty)
