"""Scoring jobs: probabilities, classes and all outputs from a stored linear
model, validated scoring, pseudo-labelling, and user-supplied estimators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import present
from verdant.operators import validation
from verdant.operators.scoring import score_with_estimator
from verdant.plans.common import LINEAR_SCORE_SQL, PRODUCTION_SQL, Tables
from verdant.tables import FEATURES

PREDICT_KEYS = (
    "probabilities",
    "classes",
    "class_ids",
    "class_one_hot_ids",
    "all_classes",
    "all_class_ids",
)


def predict_outputs_frame(
    inputs: DataFrame, model, keys: tuple[str, ...] = PREDICT_KEYS, keep: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Any subset of the prediction outputs for each row of ``inputs``."""
    unknown = set(keys) - set(PREDICT_KEYS)
    if unknown:
        raise ValueError(f"unknown prediction keys {sorted(unknown)}")
    k = len(model.classes)
    scored = model.predict(inputs)
    cols = {
        "probabilities": F.col("probabilities"),
        "classes": F.col("classes"),
        "class_ids": F.col("class_ids"),
        "class_one_hot_ids": F.when(
            F.col("class_ids").isNotNull(),
            F.array(*[F.when(F.col("class_ids") == i, 1.0).otherwise(0.0) for i in range(k)]),
        ),
        "all_classes": F.array(*[F.lit(c) for c in model.classes]),
        "all_class_ids": F.array(*[F.lit(i) for i in range(k)]),
    }
    return scored.select(*keep, *[cols[c].alias(c) for c in keys])


def predict_proba(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """K class probabilities per serving row from a stored linear model."""
    t = Tables(spark, root)
    return predict_outputs_frame(t.inputs(FEATURES), t.model(model_id), ("probabilities",))


def predict_classes(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Highest-probability class per serving row, first class winning ties."""
    t = Tables(spark, root)
    out = predict_outputs_frame(t.inputs(FEATURES), t.model(model_id), ("classes",))
    return out.withColumnRenamed("classes", "predicted_class")


def predict_outputs(
    spark: SparkSession, root: str, model_id: int | None = None, keys: tuple[str, ...] = PREDICT_KEYS
) -> DataFrame:
    """All prediction outputs per serving row, or the requested subset."""
    t = Tables(spark, root)
    return predict_outputs_frame(t.inputs(FEATURES), t.model(model_id), keys)


_SRC_INPUTS = "src AS (SELECT seq AS src_id, * FROM (SELECT DISTINCT * FROM input_log))"

PREDICT_PROBA_SQL = f"""
WITH {PRODUCTION_SQL.strip()}, {_SRC_INPUTS}, {LINEAR_SCORE_SQL.strip()}
SELECT s.seq, sc.probabilities FROM src s LEFT JOIN scored sc ON sc.src_id = s.src_id
"""

PREDICT_CLASSES_SQL = f"""
WITH {PRODUCTION_SQL.strip()}, {_SRC_INPUTS}, {LINEAR_SCORE_SQL.strip()}
SELECT s.seq, sc.predicted_class FROM src s LEFT JOIN scored sc ON sc.src_id = s.src_id
"""


def predict_validated(
    spark: SparkSession,
    root: str,
    model_id: int | None = None,
    start: str = "2026-07-01",
    end: str = "2026-08-01",
) -> DataFrame:
    """Score a serving batch and list its SERVING anomalies beside the predictions.

    The batch is ``input_log`` rows logged in ``[start, end)``.  Anomalies
    never stop scoring: both kinds of rows come out of one job.
    """
    t = Tables(spark, root)
    model = t.model(model_id)
    batch = t.inputs(["logged_at", *FEATURES]).where(
        (F.col("logged_at") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("logged_at") < F.lit(end).cast("timestamp_ntz"))
    )
    preds = predict_outputs_frame(batch, model, ("classes",)).select(
        F.lit("prediction").alias("kind"),
        "seq",
        F.col("classes").alias("predicted_class"),
        F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("string").alias("code"),
    )
    schema = t.feature_schema.where(F.col("model_id") == model.model_id).dropDuplicates(["feature"])
    anomalies = validation.presence_anomalies(batch, schema, environment="SERVING").select(
        F.lit("anomaly").alias("kind"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("predicted_class"),
        "feature",
        "code",
    )
    return preds.unionByName(anomalies)


def pseudo_label(spark: SparkSession, root: str) -> DataFrame:
    """Label unlabelled, complete serving rows with the production model.

    Rows whose ``seq`` already has a label are removed by an anti-join on
    the label log's ``input_seq``; the teacher's class becomes ``species``.
    """
    t = Tables(spark, root)
    model = t.model()
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & present(f)
    labelled = t.label_log.where(F.col("input_seq").isNotNull()).select(F.col("input_seq").alias("seq")).distinct()
    todo = t.inputs(FEATURES).where(complete).join(labelled, "seq", "left_anti")
    scored = model.predict(todo)
    return scored.select("seq", *FEATURES, F.col("classes").alias("species"))


PSEUDO_LABEL_SQL = f"""
WITH {PRODUCTION_SQL.strip()},
src AS (
  SELECT seq AS src_id, * FROM (SELECT DISTINCT * FROM input_log) i
  WHERE NOT EXISTS (SELECT 1 FROM label_log l WHERE l.input_seq = i.seq)
    AND sepal_length IS NOT NULL AND NOT isnan(sepal_length)
    AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)
    AND petal_length IS NOT NULL AND NOT isnan(petal_length)
    AND petal_width IS NOT NULL AND NOT isnan(petal_width)
), {LINEAR_SCORE_SQL.strip()}
SELECT s.seq, s.sepal_length, s.sepal_width, s.petal_length, s.petal_width, sc.predicted_class AS species
FROM src s JOIN scored sc ON sc.src_id = s.src_id
"""


class NearestCentroid:
    """A tiny classifier with the scikit-learn surface, fitted on Spark.

    Class centroids of the training rows are computed with one grouped
    average; ``predict_proba`` is a softmax of negative squared distances.
    It shows how any object with ``classes_``, ``predict`` and
    ``predict_proba`` plugs into ``score_with_estimator``.
    """

    def __init__(self, classes, centroids):
        import numpy as np

        self.classes_ = np.asarray(classes, dtype=object)
        self.centroids_ = np.asarray(centroids, dtype="float64")

    @classmethod
    def fit(cls, df: DataFrame, features: tuple[str, ...], label: str) -> "NearestCentroid":
        rows = df.groupBy(label).agg(*[F.avg(f).alias(f) for f in features]).orderBy(label).collect()
        return cls([r[label] for r in rows], [[r[f] for f in features] for r in rows])

    def predict_proba(self, x):
        import numpy as np

        d = ((x[:, None, :] - self.centroids_[None, :, :]) ** 2).sum(axis=2)
        z = -d - (-d).max(axis=1, keepdims=True)
        e = np.exp(z)
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, x):
        return self.classes_[self.predict_proba(x).argmax(axis=1)]


def custom_estimator(spark: SparkSession, root: str) -> DataFrame:
    """Score serving inputs with a user-supplied classifier object.

    The object here is a nearest-centroid model fitted on the cleaned
    training rows; any object with the same three members works.
    """
    from verdant.plans.lifecycle import clean_training_rows

    t = Tables(spark, root)
    train = clean_training_rows(t.label_log.where(F.col("input_seq").isNull()), t.vocabulary())
    est = NearestCentroid.fit(train, FEATURES, "species")
    scored = score_with_estimator(t.inputs(FEATURES), est, FEATURES)
    return scored.select("seq", "probabilities", "classes", "class_ids")
