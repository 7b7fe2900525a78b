"""Publishing models to a registry: its four tables, written anew with the added model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.scoring import LinearModel, StoredModel

TABLES = ("model_registry", "scaler_fits", "model_weights", "network_weights")


def _rows(model: StoredModel) -> tuple[list[tuple], list[tuple]]:
    """The model's rows of ``model_weights`` and of ``network_weights``."""
    names, inputs = [], model.features
    for number, layer in enumerate(model.layers, 1):
        units = model.classes if number == len(model.layers) else tuple(f"h{i}" for i in range(len(layer.intercepts)))
        names += [
            (model.model_id, number, unit, term, weight)
            for unit, intercept, weights in zip(units, layer.intercepts, layer.weights)
            for term, weight in (("intercept", intercept), *zip(inputs, weights))
        ]
        inputs = units
    if isinstance(model, LinearModel):
        return [(i, unit, term, weight) for i, _, unit, term, weight in names], []
    return [], names


def publish(spark: SparkSession, tables: dict[str, DataFrame], model: StoredModel, algorithm: str, promoted: bool, folder: str) -> None:
    """Write the registry ``tables`` with ``model`` to ``folder``.

    Its version follows the highest one in production.  A promoted model goes
    into production and archives the one there; another has no stage.
    """
    registry = tables["model_registry"]
    version = registry.where(F.col("stage") == "Production").agg(F.max("version")).first()[0] or 0
    new = spark.createDataFrame(
        [(model.model_id, f"aster_{algorithm}", version + 1, algorithm, "Production" if promoted else None, model.scaler.kind, list(model.classes))],
        "model_id bigint, model_name string, version int, algorithm string, stage string, scaler string, classes array<string>",
    ).withColumn("registered_at", F.localtimestamp())
    if promoted:
        registry = registry.withColumn("stage", F.when(F.col("stage") == "Production", F.lit("Archived")).otherwise(F.col("stage")))
    ends = zip(model.features, model.scaler.shift, model.scaler.divisor)
    # Min-max scalers are stored by both ends, standardisation by mean and deviation.
    fits = [(model.model_id, f, shift, shift + divisor, shift, divisor) for f, shift, divisor in ends]
    linear, network = _rows(model)
    added = {
        "model_registry": new,
        "scaler_fits": spark.createDataFrame(
            fits, "model_id bigint, feature string, fit_min double, fit_max double, fit_mean double, fit_std double"
        ),
        "model_weights": spark.createDataFrame(linear, "model_id bigint, class_name string, term string, weight double"),
        "network_weights": spark.createDataFrame(network, "model_id bigint, layer int, unit string, term string, weight double"),
    }
    for name in TABLES:
        old = registry if name == "model_registry" else tables[name]
        old.unionByName(added[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
