"""Reports over the life of a service: who promoted which model, and which clients it serves badly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.columns import class_id
from verdant.operators import metrics
from verdant.plans.common import LINEAR_SCORE_SQL, PRODUCTION_SQL, Tables
from verdant.session import checkpointed
from verdant.tables import FEATURES, distinct_rows


def _score(name: str) -> Column:
    """A score in which a missing one (null or NaN) is below every number."""
    return F.when(F.col(name).isNull() | F.isnan(name), float("-inf")).otherwise(F.col(name))


def promotions(spark: SparkSession, decisions: DataFrame) -> DataFrame:
    """The promotions that follow from decisions on challengers, with versions counted from 1.

    A challenger that scores at least as well as the champion replaces it; the
    first one of a registry needs no score.  One registry may hold most of the
    decisions, so windows run within single days, and each day takes over the
    champion and the version of the days before it.
    """
    day, registry = ["registry_id", "_day"], Window.partitionBy("registry_id")
    rows = distinct_rows(decisions).withColumns(
        {"_day": F.date_trunc("day", "decided_at"), "_at": F.struct("decided_at", "decision_id")}
    )
    rows = checkpointed(rows, spark)
    first = rows.groupBy(*day).agg(F.min("_at").alias("_first")).withColumn("_first", F.min("_first").over(registry))
    passed = rows.join(first, day).where(
        (F.col("_at") == F.col("_first")) | (_score("challenger_score") >= _score("champion_score"))
    )
    earlier = registry.orderBy("_day")
    last = passed.groupBy(*day).agg(F.max_by("candidate_id", "_at").alias("_last"))
    last = last.select(*day, F.lag("_last").over(earlier).alias("_last"))
    within = Window.partitionBy(*day).orderBy("_at")
    promoted = (
        passed.join(last, day)
        .withColumn("replaced_id", F.coalesce(F.lag("candidate_id").over(within), "_last"))
        .where(F.col("replaced_id").isNull() | (F.col("replaced_id") != F.col("candidate_id")))
    )
    promoted = checkpointed(promoted, spark)
    counts = promoted.groupBy(*day).count()
    before = F.coalesce(F.sum("count").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return promoted.join(counts.select(*day, before.alias("_before")), day).select(
        "registry_id",
        (F.row_number().over(within) + F.col("_before")).cast("int").alias("version"),
        "decision_id",
        "candidate_id",
        F.col("decided_at").alias("promoted_at"),
        F.col("decided_by").alias("promoted_by"),
        F.col("candidate_stage").alias("from_stage"),
        F.lit("Production").alias("to_stage"),
        "replaced_id",
    )


def model_promotion_log(spark: SparkSession, root: str) -> DataFrame:
    """Every promotion to production: which model, when, by whom, from which stage, and what it replaced."""
    return promotions(spark, Tables(spark, root).promotion_decisions)


MODEL_PROMOTION_LOG_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY registry_id ORDER BY decided_at, decision_id) AS n,
    CASE WHEN challenger_score IS NULL OR isnan(challenger_score) THEN '-infinity'::DOUBLE ELSE challenger_score END AS challenger,
    CASE WHEN champion_score IS NULL OR isnan(champion_score) THEN '-infinity'::DOUBLE ELSE champion_score END AS champion
  FROM (SELECT DISTINCT * FROM promotion_decisions)
),
passed AS (
  SELECT *, lag(candidate_id) OVER (PARTITION BY registry_id ORDER BY decided_at, decision_id) AS replaced_id
  FROM ordered WHERE n = 1 OR challenger >= champion
)
SELECT registry_id, row_number() OVER (PARTITION BY registry_id ORDER BY decided_at, decision_id)::INT AS version,
  decision_id, candidate_id, decided_at AS promoted_at, decided_by AS promoted_by, candidate_stage AS from_stage,
  'Production' AS to_stage, replaced_id
FROM passed WHERE replaced_id IS NULL OR replaced_id <> candidate_id
"""


def client_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro F1 of the production model on each client's labelled inputs, month by month.

    Every client and month with inputs has a row; without usable labels the
    scores are null.  Several labels of one input all count.
    """
    t = Tables(spark, root)
    model, by = t.model(), ["client_key", "month"]
    inputs = t.inputs(["client_key", "logged_at", *FEATURES])
    month = F.date_trunc("month", "logged_at").cast(inputs.schema["logged_at"].dataType)
    inputs = inputs.withColumn("month", month).drop("logged_at")
    labels = t.label_log.where(F.col("input_seq").isNotNull()).select("seq", "input_seq", "species").dropDuplicates(["seq"])
    scored = model.predict(labels.drop("seq").join(inputs, F.col("input_seq") == F.col("seq")))
    usable = scored.select(
        *by, class_id("species", F.array(*map(F.lit, model.classes))).alias("label_id"), F.col("class_ids").alias("pred_id")
    ).where(F.col("label_id").isNotNull() & F.col("pred_id").isNotNull())
    # A client's rows meet as counts of label and prediction, so a large client is no large task.
    pairs = checkpointed(usable.groupBy(*by, "label_id", "pred_id").count(), spark)
    right = F.sum(F.when(F.col("label_id") == F.col("pred_id"), F.col("count")).otherwise(0))
    accuracy = pairs.groupBy(*by).agg(F.sum("count").alias("n_labels"), (right / F.sum("count")).alias("accuracy"))
    f1 = metrics.f1_of_counts(pairs, by).select(*by, "macro_f1")
    return (
        inputs.groupBy(*by).agg(F.count("*").alias("n_inputs"))
        .join(accuracy, by, "left").join(f1, by, "left")
        .select(*by, "n_inputs", F.coalesce("n_labels", F.lit(0)).cast("bigint").alias("n_labels"), "accuracy", "macro_f1")
    )


CLIENT_QUALITY_REPORT_SQL = f"""
WITH {PRODUCTION_SQL.strip()},
inputs AS (SELECT DISTINCT *, date_trunc('month', logged_at)::TIMESTAMP AS month FROM input_log),
src AS (SELECT seq AS src_id, {", ".join(FEATURES)} FROM inputs),
{LINEAR_SCORE_SQL.strip()},
pairs AS (
  SELECT i.client_key, i.month, s.class_id AS p,
    list_position(list_transform(r.classes, lambda c: lower(c)), lower(regexp_replace(l.species, '^\\s+|\\s+$', '', 'g'))) - 1 AS t
  FROM (SELECT DISTINCT * FROM label_log) l JOIN inputs i ON l.input_seq = i.seq JOIN scored s ON s.src_id = i.seq
  CROSS JOIN production r
),
usable AS (SELECT * FROM pairs WHERE t >= 0),
seen AS (SELECT client_key, month, t AS c FROM usable UNION SELECT client_key, month, p FROM usable),
per_class AS (
  SELECT s.client_key, s.month, s.c, count(*) FILTER (WHERE u.t = s.c AND u.p = s.c) AS tp,
    count(*) FILTER (WHERE (u.t = s.c) <> (u.p = s.c)) AS wrong
  FROM seen s JOIN usable u USING (client_key, month) GROUP BY ALL
),
f AS (SELECT client_key, month, avg(2.0 * tp / (2 * tp + wrong)) AS macro_f1 FROM per_class GROUP BY ALL),
a AS (SELECT client_key, month, count(*) AS n_labels, avg(CASE WHEN t = p THEN 1.0 ELSE 0.0 END) AS accuracy FROM usable GROUP BY ALL)
SELECT i.client_key, i.month, i.n_inputs, coalesce(a.n_labels, 0) AS n_labels, a.accuracy, f.macro_f1
FROM (SELECT client_key, month, count(*) AS n_inputs FROM inputs GROUP BY ALL) i
LEFT JOIN a USING (client_key, month) LEFT JOIN f USING (client_key, month)
"""
