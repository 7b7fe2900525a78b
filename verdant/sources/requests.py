"""Scoring requests in the split JSON layout ``{"columns", "index", "data"}``.

Bodies are parsed with ``from_json`` (JVM side, no Python).  Cells are read
as their JSON text so numbers and numeric strings both become doubles after
trimming; anything else is null.  Cells bind to features by column name, so
reordered, missing or extra columns are handled per body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import trim_unicode

BODY_SCHEMA = "struct<columns: array<string>, index: array<bigint>, data: array<array<string>>>"


def parse_bodies(payloads: DataFrame, body: str = "body", needed: tuple[str, ...] = ("columns", "data")) -> DataFrame:
    """Add ``_parsed`` and ``reason`` (null for usable bodies, which have all ``needed`` keys).

    ``from_json`` turns a cut-off body into nulls and ignores text after the
    object.  Set into an array before one more element, a valid body makes
    exactly two.
    """
    text = F.regexp_replace(body, r"\s+$", "")
    whole = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False)) & text.endswith("}")
    parsed = payloads.withColumn("_parsed", F.from_json(F.col(body), BODY_SCHEMA, {"mode": "PERMISSIVE"}))
    reason = F.when(~whole | F.col("_parsed").isNull(), F.lit("invalid_json"))
    for key in needed:
        reason = reason.when(F.col(f"_parsed.{key}").isNull(), F.lit(f"missing_{key}"))
    return parsed.withColumn("reason", reason)


def _number(cell):
    t = trim_unicode(cell)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.cast("double"))


def request_rows(payloads: DataFrame, features: tuple[str, ...], keep: tuple[str, ...] = ("request_id",), needed: tuple[str, ...] = ("columns", "data")) -> tuple[DataFrame, DataFrame]:
    """One typed row per data row of every parseable body, and the quarantined bodies.

    Rows carry ``keep`` columns, ``pos`` (0-based in data), ``row_index``,
    one double per feature and ``extra_columns``.  Quarantined bodies carry
    ``keep`` columns and ``reason``; bodies without one of the ``needed`` keys are among them.
    """
    parsed = parse_bodies(payloads, needed=needed)
    good = parsed.where(F.col("reason").isNull())
    bad = parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")
    feats = F.array(*[F.lit(f) for f in features])
    exploded = good.select(
        *keep,
        F.col("_parsed.columns").alias("_cols"),
        F.col("_parsed.index").alias("_index"),
        F.posexplode("_parsed.data").alias("pos", "_row"),
    )
    cells = {}
    for f in features:
        at = F.array_position(F.col("_cols"), F.lit(f))
        cells[f] = F.when(at > 0, _number(F.get(F.col("_row"), (at - 1).cast("int"))))
    rows = exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.get(F.col("_index"), F.col("pos")).alias("row_index"),
        *[c.alias(f) for f, c in cells.items()],
        F.size(F.filter("_cols", lambda c: ~F.array_contains(feats, c))).cast("int").alias("extra_columns"),
    )
    return rows, bad
