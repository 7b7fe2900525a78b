"""The batch scoring job: parse request payloads, validate them for serving,
score every row with the production model, and log inputs and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.ordering import dense_positions
from verdant.operators.scoring import StoredModel
from verdant.plans.common import Tables
from verdant.session import run_folder
from verdant.sources.requests import request_rows
from verdant.tables import FEATURES, distinct_rows

OUTPUT_COLUMNS = ("request_id", "pos", "model_id", "predicted_class", "probabilities")


def score_requests(payloads: DataFrame, model: StoredModel) -> tuple[DataFrame, DataFrame]:
    """Parsed and scored rows, and quarantined bodies, for a batch of payloads.

    Scored rows keep the request columns, the features and the model's
    id and version.
    """
    rows, bad = request_rows(payloads, FEATURES, keep=("request_id", "received_at", "client_key"), needed=("columns", "index", "data"))
    scored = (
        model.predict(rows)
        .withColumn("model_id", F.lit(model.model_id).cast("bigint"))
        .withColumn("model_version", F.lit(model.version).cast("int"))
        .withColumnRenamed("classes", "predicted_class")
    )
    return scored, bad


def serve_request_batches(spark: SparkSession, root: str) -> DataFrame:
    """Score every data row of every parseable request with the production model.

    Writes under the run folder: quarantined bodies with their request id
    and reason; the parsed inputs appended to an input log with dense
    arrival positions (received_at, request_id, pos) and the model version
    stamped on each row; and serving anomalies per daily batch.
    """
    t = Tables(spark, root)
    model = t.model()
    folder = run_folder(spark, "serving")
    scored, bad = score_requests(distinct_rows(t.request_payloads), model)
    bad.write.parquet(f"{folder}/quarantine")
    scored.hint("rebalance", "model_version").write.partitionBy("model_version").parquet(f"{folder}/scored")
    logged = spark.read.parquet(f"{folder}/scored")
    dense_positions(
        logged.select("received_at", "request_id", "pos", "client_key", "model_id", "model_version", *FEATURES),
        ["request_id", "pos"],
        pos="arrival_pos",
    ).write.parquet(f"{folder}/input_log")
    schema = t.feature_schema.where(F.col("model_id") == model.model_id).dropDuplicates(["feature"])
    batches = logged.withColumn("batch", F.to_date("received_at"))
    for_anomalies = batches.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f).isNull() | F.isnan(f)).alias(f) for f in FEATURES],
    )
    thresholds = {r["feature"]: r["min_fraction"] for r in schema.collect() if r["feature"] in FEATURES}
    anomalies = for_anomalies.select(
        "batch",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        (F.lit(1.0) - F.col(f) / F.col("n_rows")).alias("present_share"),
                        F.lit(thresholds.get(f)).cast("double").alias("min_fraction"),
                    )
                    for f in FEATURES
                ]
            )
        ),
    ).where(F.col("present_share") < F.col("min_fraction"))
    anomalies.withColumn("code", F.lit("FEATURE_TYPE_LOW_FRACTION_PRESENT")).write.parquet(f"{folder}/anomalies")
    return logged.select(*OUTPUT_COLUMNS)
