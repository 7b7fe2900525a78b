"""Tables that jobs store for later steps, and reading them back.

Everything is Parquet under a folder the caller names; a writer that must
not replace earlier results uses ``errorifexists`` so an existing path is
refused by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import present, value_or_null
from verdant.operators.scaling import Scaler
from verdant.operators.scoring import Layer, LinearModel, NetworkModel, StoredModel

PROFILE_COLUMNS = ("feature", "num_examples", "num_missing", "mean", "std_dev", "min", "max")


def summary_profile(df: DataFrame, numeric: list[str], strings: list[str] = ()) -> DataFrame:
    """One row per feature: examples, missing cells, mean, population std, min, max.

    Null and NaN count as missing; string features get null statistics.
    One aggregation pass computes every cell.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(numeric):
        v = value_or_null(F.col(f))
        aggs += [
            F.count_if(~present(f)).alias(f"_m{i}"),
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_pop(v).alias(f"_sd{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
        ]
    for i, f in enumerate(strings):
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"_s{i}"))
    cells = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col("_n").cast("bigint").alias("num_examples"),
            F.col(f"_m{i}").cast("bigint").alias("num_missing"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("std_dev"),
            F.col(f"_min{i}").cast("double").alias("min"),
            F.col(f"_max{i}").cast("double").alias("max"),
        )
        for i, f in enumerate(numeric)
    ]
    cells += [
        F.struct(
            F.lit(f).alias("feature"),
            F.col("_n").cast("bigint").alias("num_examples"),
            F.col(f"_s{i}").cast("bigint").alias("num_missing"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std_dev", "min", "max")],
        )
        for i, f in enumerate(strings)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def write_profile(profile: DataFrame, schema: DataFrame, folder: str) -> None:
    """Store a profile and its inferred schema side by side."""
    profile.write.mode("errorifexists").parquet(f"{folder}/profile")
    schema.write.mode("errorifexists").parquet(f"{folder}/schema")


def read_profile(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/profile"), spark.read.parquet(f"{folder}/schema")


def write_split(df: DataFrame, folder: str, split: str = "split") -> None:
    """Store a split as one Parquet partition per split value."""
    df.write.mode("errorifexists").partitionBy(split).parquet(folder)


def read_split(spark: SparkSession, folder: str, value: str, split: str = "split") -> DataFrame:
    """Read one split back; the filter on the partition column prunes folders."""
    return spark.read.parquet(folder).where(F.col(split) == value)


#: One row for each part of a bundle: what it belongs to, its name and place, and its value.
BUNDLE_SCHEMA = (
    "model_id bigint, component string, name string, position int, term string, value double, text string, strings array<string>"
)


def bundle_rows(model: StoredModel, settings: dict[str, str]) -> list[tuple]:
    """A model's scaler, layers and evaluation settings as rows of a bundle."""

    def row(component: str, name: str | None, position: int, term: str | None = None, value: float | None = None, text: str | None = None):
        return model.model_id, component, name, position, term, value, text, None

    rows = [row("model", model.name, model.version or 0, text=model.scaler.kind)]
    rows += [row("class", c, i) for i, c in enumerate(model.classes)]
    for j, f in enumerate(model.features):
        rows += [row("scaler", f, j, "shift", model.scaler.shift[j]), row("scaler", f, j, "divisor", model.scaler.divisor[j])]
    for number, layer in enumerate(model.layers):
        for unit, (intercept, weights) in enumerate(zip(layer.intercepts, layer.weights)):
            rows += [row("layer", str(number), unit, str(term), float(w)) for term, w in enumerate((intercept, *weights))]
    return rows + [row("evaluation", name, 0, text=value) for name, value in settings.items()]


def save_bundles(
    spark: SparkSession,
    models: list[StoredModel],
    schemas: DataFrame,
    path: str,
    profile: DataFrame | None = None,
    settings: dict[str, str] | None = None,
) -> None:
    """Save each model with its data schema, the profile of its training data and how it is evaluated.

    ``schemas`` has a row for each ``model_id`` and ``feature``.  The bundles are
    the folders ``model_id=...`` in ``path``.  Saving over existing bundles
    fails instead of mixing two models.
    """
    ids = spark.createDataFrame([(m.model_id,) for m in models], "model_id bigint")
    bundle = spark.createDataFrame([r for m in models for r in bundle_rows(m, settings or {})], BUNDLE_SCHEMA)
    nothing = F.lit(None)
    schema = schemas.dropDuplicates(["model_id", "feature"]).join(F.broadcast(ids), "model_id", "left_semi").select(
        "model_id",
        F.lit("schema").alias("component"),
        F.col("feature").alias("name"),
        nothing.cast("int").alias("position"),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("term"), F.col(c).cast("double").alias("value")) for c in ("min_fraction", "skew_threshold", "drift_threshold")])
        ),
        F.col("type").alias("text"),
        F.col("domain").alias("strings"),
    )
    bundle = bundle.unionByName(schema)
    if profile is not None:
        numbers = [c for c in PROFILE_COLUMNS if c != "feature"]
        stats = profile.select(
            F.lit("profile").alias("component"),
            F.col("feature").alias("name"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("term"), F.col(c).cast("double").alias("value")) for c in numbers])),
        )
        # A profile has one row for each feature, and a registry few models.
        bundle = bundle.unionByName(stats.crossJoin(F.broadcast(ids)), allowMissingColumns=True)
    bundle.repartition("model_id").write.mode("errorifexists").partitionBy("model_id").parquet(path)


def load_bundles(spark: SparkSession, path: str) -> dict[int, StoredModel]:
    """The models saved by ``save_bundles``, by id."""
    parts: dict[int, dict[str, list]] = {}
    bundle = spark.read.schema(BUNDLE_SCHEMA).parquet(path)
    for r in bundle.where(F.col("component").isin("model", "class", "scaler", "layer")).orderBy("position").collect():
        parts.setdefault(r["model_id"], {}).setdefault(r["component"], []).append(r)
    models: dict[int, StoredModel] = {}
    for model_id, part in sorted(parts.items()):
        (about,) = part["model"]
        shift, divisor = ([r for r in part["scaler"] if r["term"] == term] for term in ("shift", "divisor"))
        scaler = Scaler(about["text"], tuple(r["name"] for r in shift), tuple(r["value"] for r in shift), tuple(r["value"] for r in divisor))
        layers = []
        for number in sorted({r["name"] for r in part["layer"]}, key=int):
            units: dict[int, dict[int, float]] = {}
            for r in part["layer"]:
                if r["name"] == number:
                    units.setdefault(r["position"], {})[int(r["term"])] = r["value"]
            rows = [[unit[i] for i in sorted(unit)] for _, unit in sorted(units.items())]
            layers.append(Layer(tuple(r[0] for r in rows), tuple(tuple(r[1:]) for r in rows)))
        known = model_id, tuple(r["name"] for r in part["class"]), scaler
        named = {"name": about["name"] or "", "version": about["position"]}
        models[model_id] = (
            LinearModel(*known, layers[0].intercepts, layers[0].weights, **named) if len(layers) == 1 else NetworkModel(*known, tuple(layers), **named)
        )
    return models
