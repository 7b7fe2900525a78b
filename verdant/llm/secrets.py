"""Secrets in texts, with a random forest that removes false positives.

Every long run of letters, digits and a few signs is a candidate: keys and
tokens, but also checksums, card numbers, identifiers, host names and long
words.  So is every value assigned to a name such as ``password``, whatever its
length and characters.  A forest trained on labelled findings tells them apart by their
length, the kinds of characters that follow each other, how much of them
dictionary words cover, the path of the text and the words next to them.
Everything is DataFrame expressions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.spans import matches
from verdant.session import checkpointed

_SIGN = "[A-Za-z0-9_+/.-]"
_NAME = r"(?i:secret|token|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth(?!ors?\b)|signing)[\w.-]{0,24}[\"'`]?\]?[\x20\t]{0,4}[=:]"
_SCHEME = r"(?i:bearer|basic)\x20"
#: Right after a secret-like name and an assignment sign.  The short tests come first, since most places fail them.
_ASSIGNED = (
    rf"(?<=[=:>\x20\t\"'`])(?<=[=:]>?[\x20\t]{{0,4}}[\"'`]?|{_SCHEME})"
    rf"(?<={_NAME}{{1,2}}>?[\x20\t]{{0,4}}[\"'`]?(?:{_SCHEME})?)(?!{_SCHEME})"
)
#: All that stands between quotes, or else all up to white space or the next assignment, without closing punctuation.
_VALUE = "|".join(
    [rf"(?<={q})[^{q}\r\n]+(?:(?<=\\){q}[^{q}\r\n]+){{0,50}}(?={q})" for q in "\"'`"]
    + [r"[^\s\"'`=:>]\S*?(?=[,;)\]}\"'`]{0,8}(?:\s|\z)|[&,;][\"']?[\w-]{1,40}[\"']?[=:])"]
)
#: Long runs, with the padding of base64, but not the names of assigned values.
_LONG = rf"(?<!{_SIGN})(?!{_SIGN}*{_NAME})(?:{_SIGN}{{15,}}[A-Za-z0-9_+/-](?:={{1,2}}(?![\w=\"']))?|{_SIGN}{{14}}[A-Za-z0-9_+/-]={{1,2}}(?![\w=\"']))"
CANDIDATE = rf"{_ASSIGNED}(?:{_VALUE})|{_LONG}"
#: Characters on either side of a candidate whose words count.
CONTEXT = 40
#: Words that make up identifiers, file names, hosts and placeholders.
DICTIONARY = """access account action address admin api app auth base build button change class client cloud code column
    com config content control count create data date default delete demo dev document dummy error event example false
    field file filter find first font function get group handler header here host html http icon image index info insert
    item key last left link list local log main mail manager map menu message method model module name new node null
    number object option order org page param password path place post print private product profile public query read
    release remove report request response right root sample script search secret section select server service session
    set sha show size source start state static status string style sum table target task temp test text time title
    token true type update upload url user value version view web widget with work www xxx your""".split()
#: The most frequent pairs of letters in running text.
PAIRS = "th he in er an re on en at es ed te ti or st ar nd to nt is of it al as ha ng co se me de le ou".split()
SECRET_WORDS = r"(?i)(?:secret|token|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer|signing)"
OTHER_WORDS = r"(?i)(?:commit|revision|sha-?[0-9]|md5|checksum|digest|hash|integrity|etag|uuid|guid|build|version|order|invoice|isbn|card|phone|mail|http|www)"
SECRET_PATHS = r"(?i)(?:\.env|config|settings|credential|secret|deploy|\.pem|\.ya?ml$|\.ini$|\.properties$)"
OTHER_PATHS = r"(?i)(?:test|example|sample|fixture|docs?/|readme|mock|\.lock$|lock\.json$|\.sum$|dist/|vendor|node_modules)"


def _features(found: Column, before: Column, after: Column, path: Column) -> Column:
    size = F.char_length(found)

    def share(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern)) / size

    covered = size - F.char_length(F.regexp_replace(found, f"(?i)(?:{'|'.join(sorted(DICTIONARY, key=len, reverse=True))})", ""))
    return F.array(
        size.cast("double"),
        share("[0-9]"),
        share("[A-Z]"),
        share("[^A-Za-z0-9]"),
        share("[g-zG-Z]"),
        share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        share(f"(?i)(?={'|'.join(PAIRS)})"),
        covered / size,
        *(F.coalesce(path.rlike(p), F.lit(False)).cast("double") for p in (SECRET_PATHS, OTHER_PATHS)),
        *(before.rlike(p).cast("double") for p in (SECRET_WORDS, OTHER_WORDS, r"[=:]\s*[\"']?$")),
        after.rlike(r"^[\"']").cast("double"),
    )


def _described(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_features`` of their columns ``found, before, after, path``; nulls count as empty."""
    texts = (F.coalesce(c, F.lit("")) for c in ("found", "before", "after"))
    return rows.withColumn("_features", array_to_vector(_features(*texts, F.col("path"))))


def fit_forest(
    spark: SparkSession, findings: DataFrame, trees: int = 40, depth: int = 10, max_rows: int = 20_000, seed: int = 7
) -> RandomForestClassificationModel:
    """Train on labelled findings: ``found, before, after, path`` (strings) and ``is_secret`` (boolean).

    ``before`` and ``after`` are the text next to a finding, of which 40
    characters count.  At most ``max_rows`` findings are used, drawn by a hash
    of their content.  Findings without text or label are left out.  Raises
    ``ValueError`` if none is left.
    """
    columns = "found", "before", "after", "path", "is_secret"
    usable = findings.select(*columns).where((F.char_length("found") > 0) & F.col("is_secret").isNotNull())
    drawn = usable.orderBy(F.xxhash64(*columns, F.lit(seed)), *columns).limit(max_rows)
    near = {"before": F.right("before", F.lit(CONTEXT)), "after": F.left("after", F.lit(CONTEXT))}
    rows = checkpointed(drawn.withColumns(near), spark)
    if rows.isEmpty():
        raise ValueError("no labelled finding to train on")
    learner = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, labelCol="_label", featuresCol="_features",
        rawPredictionCol="_votes", probabilityCol="_shares", predictionCol="_side",
    )
    return learner.fit(_described(rows).select("_features", F.col("is_secret").cast("double").alias("_label")))


def scan(
    docs: DataFrame,
    forest: RandomForestClassificationModel,
    key: str = "doc_id",
    text: str = "text",
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """The secrets in each whole text: ``key, start, end, secret, score``, one row each.

    Places are code points from 0, the end exclusive.  ``score`` is the share
    of the forest that takes the candidate for a secret, at least ``threshold``.
    A null or empty text has none, a null path says nothing, and rows that
    repeat a key are scanned each.  Other columns are ignored.
    """
    found = matches(F.col(text), CANDIDATE, CONTEXT)
    rows = docs.select(F.col(key).alias("_key"), F.col(path).cast("string").alias("path"), F.explode(found).alias("_match"))
    scored = forest.transform(_described(rows.select("_key", "path", "_match.*")))
    return (
        scored.withColumn("score", F.get(vector_to_array("_shares"), F.lit(1)))
        .where(F.col("score") >= threshold)
        .select(F.col("_key").alias(key), "start", "end", F.col("found").alias("secret"), "score")
    )
