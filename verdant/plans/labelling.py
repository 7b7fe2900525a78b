"""Where a model and its labels disagree: groups of inputs that it serves badly, and labels that are probably wrong."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import class_id
from verdant.operators.scoring import StoredModel
from verdant.plans.backtest import CLASS_SCORES_SQL, COMPLETE_SQL, complete
from verdant.plans.common import PRODUCTION_SQL, Tables
from verdant.session import checkpointed, run_folder
from verdant.tables import FEATURES, LABEL

SLICE_COLUMNS = ("client_key", "labeller", "model_version", "month", LABEL)
#: Share by which a probability may miss a mean of equal probabilities, which rounding moves a little.
ROUNDING = 1e-12


def slice_accuracy(examples: DataFrame, columns: tuple[str, ...] | list[str], right: str) -> DataFrame:
    """Accuracy inside and outside each slice: all examples with one value, or one pair of values, of ``columns``.

    ``right`` names a boolean column.  Nulls make no slice.  Each task adds up
    its own examples by slice first, so only one row a slice and task is
    shuffled.  The sums over all examples are one more slice, without columns.
    """

    def part(names: tuple[str, ...]) -> Column:
        shown = [x for n in names for x in (F.lit(n), F.col(n).cast("string"))] + [F.lit("")] * (4 - 2 * len(names))
        return F.struct(*[x.alias(a) for x, a in zip(shown, ("column_a", "value_a", "column_b", "value_b"))])

    slices = F.array(*[part(names) for size in (0, 1, 2) for names in combinations(columns, size)])
    keys = ["column_a", "value_a", "column_b", "value_b"]
    counts = (
        examples.select(F.col(right).cast("int").alias("_right"), F.inline(slices))
        .where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
        .groupBy(*keys).agg(F.count("*").alias("n_rows"), F.sum("_right").alias("_right"))
    )
    counts = checkpointed(counts, examples.sparkSession)
    everything = counts.where(F.col("column_a") == "").first()
    n, n_right = (everything["n_rows"], everything["_right"]) if everything else (0, 0)
    return counts.where(F.col("column_a") != "").select(
        *keys, "n_rows", (F.col("_right") / F.col("n_rows")).alias("accuracy"),
        F.try_divide(F.lit(n_right) - F.col("_right"), F.lit(n) - F.col("n_rows")).cast("double").alias("rest_accuracy"),
    )


def slice_quality_scan(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the production model on every value and pair of values of what is logged about an input.

    Sorting by accuracy shows the groups that the model serves badly;
    ``rest_accuracy`` tells how it does on all others.
    """
    t = Tables(spark, root)
    model = t.model()
    names = F.array(*map(F.lit, model.classes))
    labels = t.label_log.select("seq", "input_seq", "labeller", *FEATURES, LABEL).where(F.col("input_seq").isNotNull() & complete())
    labels = labels.dropDuplicates(["seq"]).select(
        F.col("input_seq").alias("seq"), "labeller", F.get(names, class_id(LABEL, names)).alias(LABEL), model.class_name().alias("_predicted")
    )
    inputs = t.inputs(["client_key", "model_version", "logged_at"]).withColumn("month", F.date_format("logged_at", "yyyy-MM"))
    examples = labels.where(F.col(LABEL).isNotNull()).join(inputs, "seq").withColumn("_right", F.col(LABEL) == F.col("_predicted"))
    return slice_accuracy(examples, SLICE_COLUMNS, "_right")


def propose_labels(rows: DataFrame, model: StoredModel, label: str = LABEL) -> DataFrame:
    """Usable labelled rows with the class that the model proposes for them, by confident learning.

    A class is proposed for a row if its probability is at least the mean that
    the class has over the rows labelled with it; of several, the most probable
    one.  So a class that the model is often unsure about needs less.  Rows that
    lack a feature or a known label are left out.  Adds ``label_id``,
    ``probabilities`` and ``proposed_id``, which is null where no class qualifies.
    """
    known = class_id(label, F.array(*map(F.lit, model.classes)))
    scored = rows.where(complete(model.features)).withColumn("label_id", known).where(F.col("label_id").isNotNull())
    scored = checkpointed(scored.withColumn("probabilities", model.probabilities()), rows.sparkSession)
    means = scored.groupBy("label_id").agg(F.avg(F.get("probabilities", F.col("label_id"))).alias("mean")).collect()
    # One number a class; a class without rows is never reached.
    mean = {r["label_id"]: r["mean"] for r in means}
    least = F.array(*[F.lit(mean[k] * (1 - ROUNDING) if k in mean else 2.0) for k in range(len(model.classes))])
    likely = F.transform("probabilities", lambda p, k: F.when(p >= F.get(least, k), p).otherwise(F.lit(-1.0)))
    best = F.array_max(likely)
    return scored.withColumn("proposed_id", F.when(best >= 0, (F.array_position(likely, best) - 1).cast("int")))


def review_labels(rows: DataFrame, model: StoredModel, folder: str) -> DataFrame:
    """Divide labelled rows into ``<folder>/suspects``, to be labelled again, and ``<folder>/cleaned``, to train on.

    Returns the suspects: ``seq, labeller, species, proposed`` and both
    probabilities.  The cleaned rows keep their columns, with the label spelled
    as the model spells it.
    """
    spark, names = rows.sparkSession, F.array(*map(F.lit, model.classes))
    judged = propose_labels(rows, model)
    spelled = F.get(names, F.col("label_id")).alias(LABEL)
    wrong = F.coalesce(F.col("proposed_id") != F.col("label_id"), F.lit(False))
    judged.where(wrong).select(
        "seq", "labeller", spelled, F.get(names, F.col("proposed_id")).alias("proposed"),
        F.get("probabilities", F.col("label_id")).alias("species_probability"),
        F.get("probabilities", F.col("proposed_id")).alias("proposed_probability"),
    ).write.parquet(f"{folder}/suspects")
    judged.where(~wrong).select(*[spelled if c == LABEL else c for c in rows.columns]).write.parquet(f"{folder}/cleaned")
    return spark.read.parquet(f"{folder}/suspects")


def label_error_scan(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the label log that are probably wrong, each with the class that the production model proposes."""
    t = Tables(spark, root)
    rows = t.label_log.select("seq", "labeller", *FEATURES, LABEL).dropDuplicates(["seq"])
    return review_labels(rows, t.model(), run_folder(spark, "label_review"))


_LABEL_SQL = "lower(regexp_replace(species, '^\\s+|\\s+$', '', 'g'))"

# Reference SQL for tests: accuracy of every slice of one or two columns, and of all other examples.
SLICE_QUALITY_SCAN_SQL = f"""
WITH {PRODUCTION_SQL.strip()},
src AS (SELECT seq AS row, {", ".join(FEATURES)} FROM (SELECT DISTINCT * FROM label_log) WHERE {COMPLETE_SQL}),
{CLASS_SCORES_SQL.strip()},
top AS (
  SELECT row, arg_max(class_name, (score, -list_position(p.classes, class_name))) AS predicted
  FROM class_scores JOIN production p USING (model_id) GROUP BY row
),
examples AS (
  SELECT row, client_key, labeller, model_version::VARCHAR AS model_version, strftime(logged_at, '%Y-%m') AS month,
    c.name AS species, c.name = predicted AS ok
  FROM (SELECT DISTINCT * FROM label_log) l JOIN top ON row = l.seq JOIN (SELECT DISTINCT * FROM input_log) i ON i.seq = input_seq
  JOIN (SELECT unnest(classes) AS name FROM production) c ON lower(c.name) = {_LABEL_SQL}
),
attributes AS (
  SELECT e.row, e.ok, v.* FROM examples e, LATERAL (VALUES
    (1, 'client_key', client_key), (2, 'labeller', labeller), (3, 'model_version', model_version), (4, 'month', month), (5, 'species', species)
  ) v(k, name, value) WHERE value IS NOT NULL
),
slices AS (
  SELECT name AS column_a, value AS value_a, '' AS column_b, '' AS value_b, ok FROM attributes
  UNION ALL SELECT a.name, a.value, b.name, b.value, a.ok FROM attributes a JOIN attributes b ON a.row = b.row AND a.k < b.k
),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE ok) AS good FROM examples)
SELECT column_a, value_a, column_b, value_b, count(*) AS n_rows, count(*) FILTER (WHERE ok) / count(*) AS accuracy,
  (any_value(good) - count(*) FILTER (WHERE ok)) / nullif(any_value(n) - count(*), 0) AS rest_accuracy
FROM slices, total GROUP BY ALL
"""

# Reference SQL for tests: labels that differ from the most probable class above its own mean.
LABEL_ERROR_SCAN_SQL = f"""
WITH {PRODUCTION_SQL.strip()},
src AS (
  SELECT seq AS row, labeller, {_LABEL_SQL} AS label, {", ".join(FEATURES)} FROM (SELECT DISTINCT * FROM label_log) WHERE {COMPLETE_SQL}
),
{CLASS_SCORES_SQL.strip()},
e AS (
  SELECT row, class_name, list_position(p.classes, class_name) AS k, exp(score - max(score) OVER (PARTITION BY row)) AS e
  FROM class_scores JOIN production p USING (model_id)
),
probs AS (SELECT row, class_name, k, labeller, label, e / sum(e) OVER (PARTITION BY row) AS p FROM e JOIN src USING (row)),
least AS (SELECT class_name, avg(p) AS mean FROM probs WHERE lower(class_name) = label GROUP BY class_name),
proposed AS (
  SELECT row, arg_max(class_name, (p, -k)) AS proposed, max(p) AS proposed_probability
  FROM probs JOIN least USING (class_name) WHERE p >= mean * (1 - {ROUNDING}) GROUP BY row
)
SELECT row AS seq, labeller, class_name AS species, proposed, p AS species_probability, proposed_probability
FROM probs JOIN proposed USING (row) WHERE lower(class_name) = label AND class_name <> proposed
"""
