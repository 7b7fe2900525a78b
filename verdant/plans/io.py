"""Reading and writing jobs: request bodies, stored profiles, model bundles
and JSON-lines predictions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.validation import infer_schema
from verdant.plans.common import Tables
from verdant.plans.scoring import predict_outputs_frame
from verdant.session import run_folder
from verdant.sources import stores
from verdant.sources.requests import request_rows
from verdant.tables import FEATURES, LABEL, distinct_rows, training_rows


def json_batch_scan(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per data row of every parseable request body.

    Bodies that do not parse, or lack columns or data, are written to a
    quarantine table with their request id and reason.
    """
    t = Tables(spark, root)
    rows, bad = request_rows(distinct_rows(t.request_payloads), FEATURES)
    folder = run_folder(spark, "json_batch_scan")
    bad.write.parquet(f"{folder}/quarantine")
    return rows.select("request_id", "pos", "row_index", *FEATURES, "extra_columns")


def profile_io(spark: SparkSession, root: str) -> DataFrame:
    """Profile and schema of the training rows, stored and read back for later comparisons."""
    t = Tables(spark, root)
    train = distinct_rows(training_rows(t.label_log))
    folder = run_folder(spark, "profile")
    stores.write_profile(
        stores.summary_profile(train, list(FEATURES), [LABEL]), infer_schema(train, list(FEATURES), LABEL), folder
    )
    profile, _ = stores.read_profile(spark, folder)
    return profile.select(*stores.PROFILE_COLUMNS)


def model_bundle_io(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Save a model's bundle, refuse to save over it, reload it and score the inputs."""
    t = Tables(spark, root)
    model = t.model(model_id)
    path = run_folder(spark, "bundle")
    stores.save_bundles(spark, [model], t.feature_schema, path)
    try:
        stores.save_bundles(spark, [model], t.feature_schema, path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"saving over the existing bundle {path} was not refused")
    reloaded = stores.load_bundles(spark, path)[model.model_id]
    out = predict_outputs_frame(t.inputs(FEATURES), reloaded, ("classes", "probabilities"))
    return out.select("seq", F.col("classes").alias("predicted_class"), "probabilities")


def prediction_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows as JSON lines (pred_id, model_id, species, probabilities), read back."""
    t = Tables(spark, root)
    rows = distinct_rows(t.scored_rows)
    record = F.to_json(F.struct("pred_id", "model_id", "species", "probabilities"), {"ignoreNullFields": "false"})
    folder = run_folder(spark, "predictions")
    rows.select(record.alias("value")).write.text(folder)
    back = spark.read.text(folder)
    return back.select(F.get_json_object("value", "$.pred_id").cast("bigint").alias("pred_id"), F.col("value").alias("json"))
