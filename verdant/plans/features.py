"""Feature transforms: label ids and one-hot rows, min-max and standard scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import canonical_label, class_id
from verdant.operators import scaling
from verdant.plans.common import Tables
from verdant.tables import FEATURES, distinct_rows, training_rows


def _vocab_col(classes: list[str]):
    return F.array(*[F.lit(c) for c in classes])


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Class name to 0-based id in the production vocabulary, and back.

    Labels are matched after trimming Unicode white space, ignoring case;
    null and unknown labels get null ids.
    """
    t = Tables(spark, root)
    vocab = _vocab_col(t.vocabulary())
    ids = class_id("species", vocab)
    return t.label_log.select(
        "seq",
        "species",
        ids.alias("class_id"),
        canonical_label("species", vocab).alias("class_name"),
    )


LABEL_INDEX_SQL = """
WITH production AS (
  SELECT * FROM model_registry WHERE stage = 'Production' ORDER BY version DESC, model_id DESC LIMIT 1
), m AS (
  SELECT l.seq, l.species,
    list_position(list_transform(p.classes, lambda c: lower(c)),
                  lower(regexp_replace(l.species, '^\\s+|\\s+$', '', 'g'))) AS pos,
    p.classes
  FROM label_log l, production p
)
SELECT seq, species,
  CAST(CASE WHEN pos > 0 THEN pos - 1 END AS INTEGER) AS class_id,
  CASE WHEN pos > 0 THEN classes[pos] END AS class_name
FROM m
"""


def label_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Full K-wide indicator row per label in vocabulary order; null when unmatched."""
    t = Tables(spark, root)
    classes = t.vocabulary()
    ids = class_id("species", _vocab_col(classes))
    hot = F.array(*[F.when(ids == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(len(classes))])
    return t.label_log.select("seq", F.when(ids.isNotNull(), hot).alias("one_hot"))


LABEL_ONE_HOT_SQL = """
WITH production AS (
  SELECT * FROM model_registry WHERE stage = 'Production' ORDER BY version DESC, model_id DESC LIMIT 1
), m AS (
  SELECT l.seq,
    list_position(list_transform(p.classes, lambda c: lower(c)),
                  lower(regexp_replace(l.species, '^\\s+|\\s+$', '', 'g'))) AS pos,
    len(p.classes) AS k
  FROM label_log l, production p
)
SELECT seq,
  CASE WHEN pos > 0 THEN list_transform(range(1, k + 1), lambda i: CASE WHEN i = pos THEN 1.0 ELSE 0.0 END::DOUBLE) END AS one_hot
FROM m
"""


def _scaled(spark: SparkSession, root: str, kind: str) -> DataFrame:
    t = Tables(spark, root)
    fitted = scaling.fit(distinct_rows(training_rows(t.label_log)), FEATURES, kind)
    inputs = t.inputs(FEATURES)
    return inputs.select("seq", *[fitted.column(f).alias(f) for f in FEATURES])


def scale_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scale serving inputs with the training rows' min and max."""
    return _scaled(spark, root, "min-max")


def scale_standard(spark: SparkSession, root: str) -> DataFrame:
    """Standardise serving inputs with the training mean and population deviation."""
    return _scaled(spark, root, "standardization")


def _scale_sql(shift: str, spread: str, zero_guard: str) -> str:
    cols = []
    fits = []
    for f in FEATURES:
        fits.append(
            f"{shift}({f}) FILTER (WHERE NOT isnan({f})) AS s_{f}, "
            f"{spread.format(f=f)} AS d_{f}"
        )
        cols.append(f"(i.{f} - s_{f}) / CASE WHEN d_{f} = 0 THEN 1 ELSE d_{f} END AS {f}")
    return (
        "WITH train AS (SELECT DISTINCT * FROM label_log WHERE input_seq IS NULL),\n"
        f"fit AS (SELECT {', '.join(fits)} FROM train)\n"
        f"SELECT i.seq, {', '.join(cols)} FROM (SELECT DISTINCT * FROM input_log) i, fit"
    )


SCALE_MIN_MAX_SQL = _scale_sql(
    "min", "max({f}) FILTER (WHERE NOT isnan({f})) - min({f}) FILTER (WHERE NOT isnan({f}))", ""
)
SCALE_STANDARD_SQL = _scale_sql("avg", "stddev_pop({f}) FILTER (WHERE NOT isnan({f}))", "")
