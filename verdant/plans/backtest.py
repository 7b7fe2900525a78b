"""Scoring the same rows with many registered models: backtests and shadow comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import class_id, first_argmax, present
from verdant.operators import metrics
from verdant.operators.scoring import StoredModel
from verdant.plans.common import Tables
from verdant.plans.monitoring import GATE
from verdant.session import run_folder
from verdant.sources import stores
from verdant.tables import FEATURES, LABEL, distinct_rows, training_rows


def complete(features: tuple[str, ...] = FEATURES) -> Column:
    """Whether a row has all features."""
    return reduce(Column.__and__, map(present, features))


def true_class_loss(probabilities: str, label_id: str) -> Column:
    """-ln of the true class's probability, after clipping all and dividing by their sum."""
    clipped = F.transform(probabilities, lambda x: F.least(F.greatest(x, F.lit(metrics.EPS)), F.lit(1 - metrics.EPS)))
    return -F.log(F.get(clipped, F.col(label_id)) / F.aggregate(clipped, F.lit(0.0), lambda a, x: a + x))


def backtest(rows: DataFrame, models: list[StoredModel], by: list[str], label: str = LABEL) -> DataFrame:
    """``model_id, by..., n_rows, accuracy, macro_f1, log_loss`` of every model on the same labelled rows.

    All models score a row in one scan.  Rows that lack a feature or whose
    label is none of a model's classes don't count for it.
    """
    scored = [
        F.struct(
            F.lit(m.model_id).cast("bigint").alias("model_id"),
            class_id(label, F.array(*map(F.lit, m.classes))).alias("label_id"),
            m.probabilities().alias("probabilities"),
        )
        for m in models
    ]
    keys = ["model_id", *by]
    usable = rows.where(complete()).select(*by, F.inline(F.array(*scored))).where(F.col("label_id").isNotNull())
    # Pairs of label and prediction are few for each model and group, whatever the number of rows.
    pairs = usable.groupBy(*keys, "label_id", first_argmax("probabilities").alias("pred_id")).agg(
        F.count("*").alias("count"), F.sum(true_class_loss("probabilities", "label_id")).alias("loss")
    )
    right = F.sum(F.when(F.col("label_id") == F.col("pred_id"), F.col("count")).otherwise(0))
    totals = pairs.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"), (right / F.sum("count")).alias("accuracy"), (F.sum("loss") / F.sum("count")).alias("log_loss")
    )
    f1 = metrics.f1_of_counts(pairs, keys).select(*keys, "macro_f1")
    return totals.join(f1, keys).select(*keys, "n_rows", "accuracy", "macro_f1", "log_loss")


def registry_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every registered model on the whole label log, month by month.

    Each model is saved as a bundle with its data schema, the profile of the
    training rows and the score that gates it, and scores as reloaded from there.
    """
    t = Tables(spark, root)
    folder = run_folder(spark, "registry_backtest")
    profile = stores.summary_profile(distinct_rows(training_rows(t.label_log)), list(FEATURES), [LABEL])
    settings = {"score": "macro_f1", "threshold": str(GATE)}
    stores.save_bundles(spark, list(t.models().values()), t.feature_schema, f"{folder}/bundles", profile, settings)
    models = stores.load_bundles(spark, f"{folder}/bundles")
    rows = t.label_log.select("seq", "labelled_at", *FEATURES, LABEL).dropDuplicates(["seq"])
    month = F.date_trunc("month", "labelled_at").cast(t.label_log.schema["labelled_at"].dataType)
    return backtest(rows.withColumn("month", month), list(models.values()), ["month"])


def shadow_compare(spark: SparkSession, root: str) -> DataFrame:
    """How often each staged model gives an input another class than production, by client and pair of classes."""
    t = Tables(spark, root)
    staged = [r["model_id"] for r in t.model_registry.where(F.col("stage") == "Staging").select("model_id").distinct().collect()]
    models = t.models([*staged, t.production_id()])
    others = [
        F.struct(F.lit(i).cast("bigint").alias("model_id"), models[i].class_name().alias("staged_class")) for i in sorted(staged) if i in models
    ]
    none = F.array().cast("array<struct<model_id:bigint,staged_class:string>>")
    inputs = t.inputs(["client_key", *FEATURES]).where(complete())
    scored = inputs.select(
        "client_key", models[t.production_id()].class_name().alias("production_class"), F.inline(F.array(*others) if others else none)
    )
    return scored.groupBy("model_id", "client_key", "production_class", "staged_class").agg(F.count("*").alias("n_rows"))


# SQL fragments shared by reference queries: the class scores of every model for ``src(row, features...)``.
CLASS_SCORES_SQL = f"""
cells AS (UNPIVOT src ON {", ".join(FEATURES)} INTO NAME feature VALUE x),
scaled AS (
  SELECT c.row, m.model_id, c.feature, CASE m.scaler
    WHEN 'min-max' THEN (x - fit_min) / CASE WHEN fit_max = fit_min THEN 1 ELSE fit_max - fit_min END
    ELSE (x - fit_mean) / CASE WHEN fit_std = 0 THEN 1 ELSE fit_std END END AS x
  FROM cells c CROSS JOIN model_registry m JOIN (SELECT DISTINCT * FROM scaler_fits) f USING (model_id, feature)
),
networks AS (SELECT DISTINCT * FROM network_weights),
linear AS (SELECT DISTINCT * FROM model_weights),
hidden AS (
  SELECT s.row, s.model_id, w.unit, greatest(0, sum(w.weight * s.x) + any_value(b.weight)) AS x
  FROM scaled s JOIN networks w ON w.model_id = s.model_id AND w.layer = 1 AND w.term = s.feature
  JOIN networks b ON b.model_id = w.model_id AND b.layer = 1 AND b.unit = w.unit AND b.term = 'intercept'
  GROUP BY ALL
),
class_scores AS (
  SELECT s.row, s.model_id, w.class_name, sum(w.weight * s.x) + any_value(b.weight) AS score
  FROM scaled s JOIN linear w ON w.model_id = s.model_id AND w.term = s.feature
  JOIN linear b ON b.model_id = w.model_id AND b.class_name = w.class_name AND b.term = 'intercept'
  GROUP BY ALL
  UNION ALL
  SELECT h.row, h.model_id, w.unit, sum(w.weight * h.x) + any_value(b.weight)
  FROM hidden h JOIN networks w ON w.model_id = h.model_id AND w.layer = 2 AND w.term = h.unit
  JOIN networks b ON b.model_id = w.model_id AND b.layer = 2 AND b.unit = w.unit AND b.term = 'intercept'
  GROUP BY ALL
)"""

COMPLETE_SQL = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)

# Reference SQL for tests: every model's scores and metrics from the registry's tables.
REGISTRY_BACKTEST_SQL = f"""
WITH src AS (
  SELECT seq AS row, date_trunc('month', labelled_at)::TIMESTAMP AS month, lower(regexp_replace(species, '^\\s+|\\s+$', '', 'g')) AS label,
    {", ".join(FEATURES)}
  FROM (SELECT DISTINCT * FROM label_log) WHERE {COMPLETE_SQL}
),
{CLASS_SCORES_SQL.strip()},
ranked AS (
  SELECT c.*, list_position(m.classes, class_name) AS k, exp(score - max(score) OVER (PARTITION BY row, model_id)) AS e
  FROM class_scores c JOIN model_registry m USING (model_id)
),
probs AS (SELECT *, e / sum(e) OVER (PARTITION BY row, model_id) AS p FROM ranked),
clipped AS (SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM probs),
per_row AS (
  SELECT s.month, c.row, c.model_id, arg_max(c.class_name, (c.p, -c.k)) AS predicted,
    max(c.class_name) FILTER (WHERE lower(c.class_name) = s.label) AS label,
    -ln(sum(c.q) FILTER (WHERE lower(c.class_name) = s.label) / sum(c.q)) AS loss
  FROM clipped c JOIN src s USING (row) GROUP BY ALL
),
usable AS (SELECT * FROM per_row WHERE label IS NOT NULL),
seen AS (SELECT model_id, month, label AS c FROM usable UNION SELECT model_id, month, predicted FROM usable),
f AS (
  SELECT model_id, month, avg(f1) AS macro_f1 FROM (
    SELECT s.model_id, s.month, s.c,
      2.0 * count(*) FILTER (WHERE label = c AND predicted = c) / (count(*) FILTER (WHERE label = c) + count(*) FILTER (WHERE predicted = c)) AS f1
    FROM seen s JOIN usable u USING (model_id, month) GROUP BY ALL
  ) GROUP BY ALL
)
SELECT model_id, month, count(*) AS n_rows, avg(CASE WHEN label = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
  any_value(f.macro_f1) AS macro_f1, avg(loss) AS log_loss
FROM usable JOIN f USING (model_id, month) GROUP BY model_id, month
"""

# Reference SQL for tests: pairs of production's and each staged model's class, counted by client.
SHADOW_COMPARE_SQL = f"""
WITH src AS (SELECT seq AS row, client_key, {", ".join(FEATURES)} FROM (SELECT DISTINCT * FROM input_log) WHERE {COMPLETE_SQL}),
{CLASS_SCORES_SQL.strip()},
top AS (
  SELECT c.row, c.model_id, arg_max(c.class_name, (score, -list_position(m.classes, class_name))) AS class
  FROM class_scores c JOIN model_registry m USING (model_id) GROUP BY ALL
),
production AS (SELECT model_id FROM model_registry WHERE stage = 'Production' ORDER BY version DESC, model_id DESC LIMIT 1)
SELECT o.model_id, s.client_key, p.class AS production_class, o.class AS staged_class, count(*) AS n_rows
FROM src s JOIN top p ON p.row = s.row AND p.model_id IN (FROM production)
JOIN top o ON o.row = s.row JOIN model_registry m ON m.model_id = o.model_id AND m.stage = 'Staging'
GROUP BY ALL
"""
