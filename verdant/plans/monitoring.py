"""Monitoring jobs over count windows of the serving and label logs.

* data windows: every complete window of 1,000 input rows, skew of each
  numeric feature against training and drift against the preceding window;
* performance windows: the production model gated on each complete window
  of 3,000 labelled rows after the seed rows;
* skew-triggered evaluation: skewed input windows evaluated once all their
  rows have labels;
* the retrain signal: true iff a periodic or skew-triggered evaluation
  fails the gate; skew alone never retrains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import class_id
from verdant.operators import drift, metrics
from verdant.operators.profile import long_values
from verdant.operators.scoring import StoredModel
from verdant.plans.common import Tables
from verdant.session import checkpointed
from verdant.plans.logs import keyed_positions
from verdant.tables import FEATURES, LABEL, training_rows

NUMERIC = list(FEATURES)
DATA_WINDOW = 1000
PERFORMANCE_WINDOW = 3000
GATE = 0.85
RETRAIN_SIGNAL = (
    "retrain boolean, periodic_windows bigint, periodic_failed bigint, skew_evaluated bigint, skew_failed bigint, skew_pending bigint"
)


def windowed(log: DataFrame, size: int, offset: int = 0) -> DataFrame:
    """Rows of complete windows of ``size`` positions after ``offset``, with window bounds."""
    rows = log.where(F.col("pos") > offset).withColumn(
        "window_id", F.floor((F.col("pos") - offset - 1) / size).cast("bigint")
    )
    bounds = (
        rows.groupBy("window_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("seq", F.col("pos")).alias("start_seq"),
            F.max_by("seq", F.col("pos")).alias("end_seq"),
        )
        .where(F.col("_n") == size)
        .drop("_n")
    )
    # One bounds row per window: AQE broadcasts it while it is small and
    # shuffles it with the rows once the log is large.
    return rows.join(bounds, "window_id")


def window_feature_distances(
    windows: DataFrame, baseline: DataFrame, thresholds: DataFrame, features: list[str] = NUMERIC
) -> DataFrame:
    """Per window and feature: skew against ``baseline`` and drift against window - 1.

    Windows have a bounded row count, so their histograms are built from
    values gathered per window; the baseline may be any size and is
    histogrammed by grouped counts.
    """
    base = drift.histograms(long_values(baseline, features), ["feature"], "p_hist")
    return window_distances(windows, base, thresholds, features)


def window_distances(
    windows: DataFrame, base: DataFrame, thresholds: DataFrame, features: list[str] = NUMERIC
) -> DataFrame:
    """``window_feature_distances`` against a baseline already histogrammed.

    ``base`` holds ``feature, p_hist``: one row per feature.
    """
    vals = long_values(windows, features, ["window_id"])
    q = drift.small_group_histograms(vals, ["window_id", "feature"], "q_hist")
    prev = q.select(
        (F.col("window_id") + 1).alias("window_id"), "feature", F.col("q_hist").alias("prev_hist")
    )
    grid = windows.select("window_id", "start_seq", "end_seq").distinct().select(
        "*", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")
    )
    out = (
        grid.join(q, ["window_id", "feature"], "left")
        .join(F.broadcast(base), "feature", "left")
        .join(prev, ["window_id", "feature"], "left")
        .join(F.broadcast(thresholds), "feature", "left")
        .withColumn("skew", drift.js_from_arrays("p_hist", "q_hist"))
        .withColumn("drift", F.when(F.col("window_id") > 0, drift.js_from_arrays("prev_hist", "q_hist")))
    )
    return out.select(
        "window_id",
        "feature",
        "start_seq",
        "end_seq",
        "skew",
        "drift",
        F.coalesce(F.col("skew") > F.col("skew_threshold"), F.lit(False)).alias("skew_anomaly"),
        F.coalesce(F.col("drift") > F.col("drift_threshold"), F.lit(False)).alias("drift_anomaly"),
    )


def summarise_windows(per_feature: DataFrame) -> DataFrame:
    return per_feature.groupBy("window_id", "start_seq", "end_seq").agg(
        (~F.bool_or("skew_anomaly")).alias("skew_ok"),
        (~F.bool_or("drift_anomaly")).alias("drift_ok"),
        F.max("skew").alias("max_skew"),
        F.max("drift").alias("max_drift"),
    )


def data_window_distances(t: Tables, size: int) -> DataFrame:
    windows = windowed(keyed_positions(t.input_log, FEATURES), size)
    th = drift.thresholds(t.feature_schema, t.production_id())
    return window_feature_distances(windows, training_rows(t.label_log), th)


def window_data_monitor(spark: SparkSession, root: str, size: int = DATA_WINDOW) -> DataFrame:
    """Per complete window of ``size`` inputs: skew and drift flags and maxima."""
    return summarise_windows(data_window_distances(Tables(spark, root), size)).select(
        "window_id", "start_seq", "end_seq", "skew_ok", "drift_ok", "max_skew", "max_drift"
    )


def gate_rows(rows: DataFrame, model: StoredModel, by: list[str], threshold: float = GATE) -> DataFrame:
    """Score labelled rows with ``model`` and gate macro F1 per group.

    Rows with a missing feature or a label outside the vocabulary are
    excluded.  Returns ``by..., n_rows, macro_f1, verdict``.
    """
    vocab = F.array(*[F.lit(c) for c in model.classes])
    scored = (
        model.predict(rows)
        .withColumn("label_id", class_id(LABEL, vocab))
        .withColumnRenamed("class_ids", "pred_id")
        .where(F.col("pred_id").isNotNull() & F.col("label_id").isNotNull())
    )
    return metrics.f1_summary(scored, by).select(
        *by,
        "n_rows",
        "macro_f1",
        F.when(F.col("macro_f1") >= F.lit(threshold), F.lit("success")).otherwise(F.lit("fail")).alias("verdict"),
    )


def performance_windows(t: Tables, size: int = PERFORMANCE_WINDOW, threshold: float = GATE) -> DataFrame:
    # Seed rows, which label no input, enter no window.
    log = keyed_positions(t.label_log.where(F.col("input_seq").isNotNull()), [*FEATURES, LABEL])
    windows = checkpointed(windowed(log, size).select("window_id", "start_seq", "end_seq", *FEATURES, LABEL), t.spark)
    gated = gate_rows(windows, t.model(), ["window_id"], threshold)
    bounds = windows.select("window_id", "start_seq", "end_seq").distinct()
    return bounds.join(gated, "window_id", "left").select(
        "window_id",
        "start_seq",
        "end_seq",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "macro_f1",
        F.coalesce("verdict", F.lit("fail")).alias("verdict"),
    )


def window_performance_monitor(spark: SparkSession, root: str, size: int = PERFORMANCE_WINDOW) -> DataFrame:
    """Gate the production model on each complete window of ``size`` labelled rows."""
    return performance_windows(Tables(spark, root), size)


def skew_windows(t: Tables, size: int = DATA_WINDOW, threshold: float = GATE) -> DataFrame:
    """Skewed input windows: evaluated once every row has a label, else pending.

    Each input row is evaluated with the features it was served with and
    the label(s) that arrived for it.
    """
    log = keyed_positions(t.input_log, FEATURES)
    # The windowed log feeds the distances, the skewed-window rows and the
    # evaluation; a reliable checkpoint cuts its lineage so it is computed once.
    windows = checkpointed(windowed(log, size).select("window_id", "start_seq", "end_seq", "seq", *FEATURES), t.spark)
    th = drift.thresholds(t.feature_schema, t.production_id())
    per_feature = window_feature_distances(windows, training_rows(t.label_log), th)
    # One row per skewed window, read three times below.
    skewed = checkpointed(
        summarise_windows(per_feature).where(~F.col("skew_ok")).select("window_id", "start_seq", "end_seq"), t.spark
    )
    rows = windows.join(skewed.select("window_id"), "window_id", "left_semi")
    evaluated = evaluate_when_labelled(rows, t.labels(), t.model(), threshold)
    return skewed.join(evaluated, "window_id", "left").select(
        "window_id", "start_seq", "end_seq", "n_labelled", "status", "n_rows", "macro_f1", "verdict"
    )


def evaluate_when_labelled(rows: DataFrame, label_log: DataFrame, model: StoredModel, threshold: float = GATE) -> DataFrame:
    """Gate ``model`` on each window of ``rows`` whose inputs all have labels.

    ``rows`` carry ``window_id, seq`` and the features; labels join by
    ``input_seq = seq``.  Returns ``window_id, n_labelled, status, n_rows,
    macro_f1, verdict``; windows still waiting for labels are ``pending``
    with a null verdict.
    """
    labels = label_log.where(F.col("input_seq").isNotNull()).select(F.col("input_seq").alias("seq"), LABEL)
    labelled = rows.join(labels.select("seq").distinct().withColumn("_has", F.lit(1)), "seq", "left")
    readiness = labelled.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("n_inputs"), F.count("_has").alias("n_labelled")
    )
    ready = readiness.where(F.col("n_inputs") == F.col("n_labelled")).select("window_id")
    eval_rows = rows.join(ready, "window_id", "left_semi").select("window_id", "seq", *FEATURES).join(labels, "seq")
    gated = gate_rows(eval_rows, model, ["window_id"], threshold)
    done = F.col("n_inputs") == F.col("n_labelled")
    return readiness.join(gated, "window_id", "left").select(
        "window_id",
        "n_labelled",
        F.when(done, F.lit("evaluated")).otherwise(F.lit("pending")).alias("status"),
        "n_rows",
        "macro_f1",
        F.when(done, F.coalesce("verdict", F.lit("fail"))).alias("verdict"),
    )


def skew_triggered_eval(spark: SparkSession, root: str, size: int = DATA_WINDOW) -> DataFrame:
    """Skewed input windows and, once fully labelled, the production model's gate on them."""
    return skew_windows(Tables(spark, root), size)


def retrain_signal(spark: SparkSession, root: str) -> DataFrame:
    """Whether to retrain: true iff a periodic or skew-triggered evaluation fails.

    Skewed windows that are still pending never trigger retraining.  Without a
    production model nothing can be evaluated, and a model must be trained.
    """
    t = Tables(spark, root)
    if not t.has_production():
        return spark.createDataFrame([(True, 0, 0, 0, 0, 0)], RETRAIN_SIGNAL)
    periodic = performance_windows(t).select(F.lit("periodic").alias("source"), "window_id", "verdict")
    skewed = skew_windows(t).persist()
    triggered = skewed.where(F.col("status") == "evaluated").select(
        F.lit("skew_triggered").alias("source"), "window_id", "verdict"
    )
    pending = skewed.where(F.col("status") == "pending").count()
    both = periodic.unionByName(triggered)
    summary = both.agg(
        F.count_if(F.col("source") == "periodic").alias("periodic_windows"),
        F.count_if((F.col("source") == "periodic") & (F.col("verdict") == "fail")).alias("periodic_failed"),
        F.count_if(F.col("source") == "skew_triggered").alias("skew_evaluated"),
        F.count_if((F.col("source") == "skew_triggered") & (F.col("verdict") == "fail")).alias("skew_failed"),
    )
    return summary.select(
        ((F.col("periodic_failed") + F.col("skew_failed")) > 0).alias("retrain"),
        "periodic_windows",
        "periodic_failed",
        "skew_evaluated",
        "skew_failed",
        F.lit(pending).cast("bigint").alias("skew_pending"),
    )
