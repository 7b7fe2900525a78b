"""Personal data in texts, by weak supervision, in DataFrame expressions only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers;
these always count.  A looser pattern proposes other written-out numbers, such
as national phone and identity numbers.  Three labelers vote on every
candidate: its format, gazetteers of domains, issuers and dialling codes, and
the words before it.  Expectation-maximisation estimates from the counts of
vote patterns how reliable each labeler is and how likely each pattern is
personal data.  A logistic regression trained on these estimates decides the
candidates, also by their shape.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.spans import folded_before, let, matches
from verdant.session import checkpointed

KINDS = ("email", "ip", "card", "phone", "number")
_LOCAL = "[A-Za-z0-9._%+-]"
#: Written so that no text makes them try the same characters again and again.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z+.(-])\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![0-9A-Za-z.-]?[0-9A-Za-z])",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Generic and large national domains.
DOMAINS = "com net org edu gov info io co eu uk de fr es it nl pt pl se ch at be us ca mx br ar au in jp".split()
#: Leading digits of card issuers, and dialling codes of countries.
ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|36|38|6011|65|35|62)"
DIALLING = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: Words before personal numbers and addresses, and before other numbers, in four languages.
PERSONAL_WORDS = r"\b(?:tel|phone|call|mobile|cell|fax|mail|e-mail|email|contact|ssn|passport|card|visa|address|telefon|handy|kontakt|ausweis|karte|téléphone|courriel|carte|teléfono|correo|tarjeta|dni)\b"
OTHER_WORDS = r"\b(?:version|order|invoice|isbn|issn|page|pages|total|chapter|section|date|year|figure|table|seite|jahr|datum|année|página|año|fecha)\b"
#: National phone and identity numbers; dates and the like.
PERSONAL_FORMAT = r"^(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"
VOTERS = ("format", "gazetteer", "context")
#: Characters before a candidate in which its context is looked for.
CONTEXT = 24


def _luhn(digits: Column) -> Column:
    size = F.char_length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, size - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """Whether a match of the strict pattern of ``kind`` is valid."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.char_length(digits).between(7, 15) if kind == "number" else F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _candidates_of(text: Column, kind: str) -> Column:
    """Valid matches of one kind with the votes on them."""

    def judged(match: Column) -> Column:
        found, start = match["found"], match["start"]
        before = F.lower(F.substring(text, F.greatest(start - CONTEXT + 1, F.lit(1)).cast("int"), F.least(start, F.lit(CONTEXT)).cast("int")))
        never = F.lit(False)
        known = {
            "email": F.lower(F.substring_index(found, ".", -1)).isin(DOMAINS),
            "ip": ~found.rlike(r"^(?:0|10|127|169\.254|192\.168|2[2-5][0-9])\."),
            "card": found.rlike(ISSUERS),
            "phone": found.rlike(DIALLING),
            "number": never,
        }[kind]
        formed = found.rlike(PERSONAL_FORMAT) if kind == "number" else F.lit(True)
        return F.struct(
            match["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            match["end"].alias("end"),
            _vote(formed, ~formed).alias("format"),
            _vote(known, never if kind == "number" else ~known).alias("gazetteer"),
            _vote(before.rlike(PERSONAL_WORDS), before.rlike(OTHER_WORDS)).alias("context"),
            F.least(F.floor(F.char_length(found) / 8), F.lit(4)).cast("int").alias("length"),
        )

    present = F.contains(text, F.lit("@" if kind == "email" else "+")) if kind in ("email", "phone") else text.rlike("[0-9]{2}|[0-9][. -][0-9]")
    valid = F.transform(F.filter(matches(text, PATTERNS[kind]), lambda m: _holds(kind, m["found"])), judged)
    return F.when(present, valid)


def with_candidates(docs: DataFrame, text: str = "text", name: str = "candidates") -> DataFrame:
    """``docs`` with all candidates of each whole text, by start and kind.

    A loose number that touches a strict match is left out.  A null text has none.
    """
    source = F.coalesce(text, F.lit(""))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,format:int,gazetteer:int,context:int,length:int>>")
    strict = F.concat(*(F.coalesce(_candidates_of(source, kind), empty) for kind in KINDS[:-1]))
    loose = F.coalesce(_candidates_of(source, "number"), empty)

    def apart(known: Column) -> Column:
        return F.filter(loose, lambda a: ~F.exists(known, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))

    return docs.withColumn(name, let(strict, lambda known: F.array_sort(F.concat(known, apart(known)))))


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each vote pattern marks personal data, by expectation-maximisation.

    ``counts`` has the candidates with each pattern: the kind, then one vote a
    labeler (1, -1 or 0 for none).  Each labeler votes by its own reliability,
    given the truth, and each kind has its own share of true ones.  The start
    trusts every labeler in four of five votes, which settles which side is which.
    """
    sides = (1, 0)
    share = {kind: 0.5 for kind, *_ in counts}
    right = {side: [0.8 if side else 0.2] * len(VOTERS) for side in sides}  # chance of a vote of 1
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for pattern in counts:
            kind, *votes = pattern
            chance = {
                side: (share[kind] if side else 1 - share[kind])
                * prod(p if vote > 0 else 1 - p for p, vote in zip(right[side], votes) if vote)
                for side in sides
            }
            likely[pattern] = chance[1] / (chance[1] + chance[0])
        # One vote each way is added to every count, so nothing becomes certain.
        for kind in share:
            own = [(n, likely[p]) for p, n in counts.items() if p[0] == kind]
            share[kind] = (1 + sum(n * q for n, q in own)) / (2 + sum(n for n, _ in own))
        for side in sides:
            for voter in range(len(VOTERS)):
                cast = [(n * (likely[p] if side else 1 - likely[p]), p[voter + 1]) for p, n in counts.items() if p[voter + 1]]
                start = 8 if side else 2
                right[side][voter] = (start + sum(n for n, vote in cast if vote > 0)) / (10 + sum(n for n, _ in cast))
    return likely


def _features(candidate: Column) -> list[Column]:
    return [
        *(candidate[v].cast("double") for v in VOTERS),
        *((candidate["kind"] == k).cast("double") for k in range(len(KINDS))),
        (candidate["length"] / 4).cast("double"),
    ]


def fit_span_classifier(spark: SparkSession, candidates: DataFrame, column: str = "candidates") -> list[float]:
    """Weights of the span classifier, the constant last, from the ``candidates`` of all texts.

    Candidates are counted by kind, votes and length class: a few hundred
    different ones at most, whatever the number of texts.
    """
    keys = ["kind", *VOTERS, "length"]
    counted = candidates.select(F.explode(column).alias("c")).groupBy(*(F.col(f"c.{k}") for k in keys)).count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for row in counted:
        pattern = tuple(row[k] for k in keys[:-1])
        patterns[pattern] = patterns.get(pattern, 0) + row["count"]
    if not patterns:
        return [0.0] * (len(VOTERS) + len(KINDS) + 2)
    likely = estimate_votes(patterns)
    rows = [
        (*(row[k] for k in keys), float(side), row["count"] * (q if side else 1 - q) + 1e-6)
        for row in counted
        for q in (likely[tuple(row[k] for k in keys[:-1])],)
        for side in (0, 1)
    ]
    table = spark.createDataFrame(rows, ", ".join(f"{k} int" for k in keys) + ", label double, weight double")
    table = table.coalesce(1).withColumn("features", array_to_vector(F.array(*_features(F.struct(*keys)))))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(table)
    return [*map(float, model.coefficients), float(model.intercept)]


def with_personal_data(candidates: DataFrame, weights: list[float], name: str = "spans", column: str = "candidates") -> DataFrame:
    """Replace the candidates in ``column`` by the spans that count: all strict ones, and others that the classifier accepts."""

    def accepted(c: Column) -> Column:
        return (c["kind"] < KINDS.index("number")) | (sum((w * x for w, x in zip(weights, _features(c))), F.lit(weights[-1])) > 0)

    spans = F.transform(F.filter(column, accepted), lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return candidates.withColumn(name, spans).drop(column)


def redact(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<EMAIL>``.

    Of overlapping spans the text of all is removed, and each leaves its mark.
    Texts without personal data stay as they are, null ones too.
    """
    candidates = with_candidates(docs, text, "_candidates")
    found = with_personal_data(candidates, fit_span_classifier(spark, candidates, "_candidates"), "_spans", "_candidates")
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))

    def cut(spans: Column, done: Column) -> Column:
        # The text kept before a span starts where all earlier spans have ended.
        pieces = F.transform(
            spans,
            lambda s, i: F.concat(
                F.substring(text, (F.get(done, i) + 1).cast("int"), F.greatest(s["start"] - F.get(done, i), F.lit(0)).cast("int")),
                F.element_at(names, s["kind"] + 1),
            ),
        )
        rest = F.greatest(F.get(done, F.size(spans) - 1), F.element_at(spans, -1)["end"])
        return F.concat(F.array_join(pieces, ""), F.substring(text, (rest + 1).cast("int"), F.char_length(text)))

    ends = F.transform("_spans", lambda s: s["end"])
    redacted = let(
        F.col("_spans"), lambda spans: let(folded_before(ends, lambda a, b: F.greatest(a, b)), lambda done: cut(spans, done))
    )
    return found.withColumn(text, F.when(F.size("_spans") > 0, redacted).otherwise(F.col(text))).drop("_spans")


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document in ``root``, with counts by kind."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    candidates = checkpointed(with_candidates(docs).drop("text"), spark)
    found = with_personal_data(candidates, fit_span_classifier(spark, candidates))
    strict = F.filter("spans", lambda s: s["kind"] < KINDS.index("number"))

    def count_of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count_of(k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(_written(strict), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
