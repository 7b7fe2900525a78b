"""Scoring with stored models, linear or network, and with user-supplied ones.

A stored model is a scaler and layers of weighted sums.  A linear model has one
layer, whose sums are the class scores; a network has others before it, whose
negative sums become 0.  Probabilities are the softmax of the class scores in
vocabulary order and the predicted class is the first one attaining the
maximum.  A model is a few dozen numbers, read once on the driver and unrolled
into a column expression, so any number of models can score a table in one scan.

``score_with_estimator`` is the open extension point: any object with
``classes_``, ``predict`` and ``predict_proba`` (the scikit-learn contract)
scores Arrow batches inside a pandas UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import first_argmax
from verdant.operators.scaling import Scaler, from_statistics


def _bind(value: Column, body) -> Column:
    """``body(v)`` with ``value`` computed once and bound to ``v`` (an array of doubles)."""
    return F.aggregate(F.array(value), F.lit(None).cast("array<double>"), lambda _, v: body(v))


@dataclass(frozen=True)
class Layer:
    """Units of ``intercept + sum(weight * input)``."""

    intercepts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]  # [unit][input]

    def sums(self, x: Column) -> Column:
        """The units' values for the array ``x`` of inputs."""
        out = []
        for intercept, weights in zip(self.intercepts, self.weights):
            s = F.lit(intercept)
            for j, w in enumerate(weights):
                s = s + F.lit(w) * x[j]
            out.append(s)
        return F.array(*out)


class StoredModel:
    """What linear models and networks share: scoring rows by column expressions."""

    classes: tuple[str, ...]
    scaler: Scaler
    layers: tuple[Layer, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def _from_scores(self, body) -> Column:
        """``body`` of the class scores; null if a feature is missing.

        The scaled features and each layer's values are bound once to a lambda
        variable, so the expression grows with the number of weights only,
        however often later steps refer to the result.
        """

        def through(layers: tuple[Layer, ...], x: Column) -> Column:
            if len(layers) == 1:
                return _bind(layers[0].sums(x), body)
            return _bind(F.transform(layers[0].sums(x), lambda v: F.greatest(v, F.lit(0.0))), lambda h: through(layers[1:], h))

        return _bind(
            F.array(*[self.scaler.column(f) for f in self.features]),
            lambda x: F.when(~F.exists(x, lambda v: v.isNull() | F.isnan(v)), through(self.layers, x)),
        )

    def probabilities(self) -> Column:
        """Max-shifted softmax of the class scores; null if a feature is missing."""
        return self._from_scores(
            lambda s: _bind(
                F.transform(s, lambda v: F.exp(v - F.array_max(s))),
                lambda e: F.transform(e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)),
            )
        )

    def class_name(self) -> Column:
        """The class with the highest score, the first one on ties; null if a feature is missing."""
        names = F.array(*[F.lit(c) for c in self.classes])
        best = self._from_scores(lambda s: F.array((F.array_position(s, F.array_max(s)) - 1).cast("double")))
        return F.get(names, F.get(best, F.lit(0)).cast("int"))

    def predict(self, df: DataFrame, probabilities: str = "probabilities") -> DataFrame:
        """Add ``probabilities``, ``class_ids`` and ``classes`` columns."""
        classes = F.array(*[F.lit(c) for c in self.classes])
        return (
            df.withColumn(probabilities, self.probabilities())
            .withColumn("class_ids", first_argmax(probabilities))
            .withColumn("classes", F.get(classes, F.col("class_ids")))
        )


@dataclass(frozen=True)
class LinearModel(StoredModel):
    """Scaler plus class scores ``intercept + sum(weight * scaled feature)``."""

    model_id: int
    classes: tuple[str, ...]
    scaler: Scaler
    intercepts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]  # [class][feature]
    name: str = ""
    version: int | None = None

    @property
    def layers(self) -> tuple[Layer, ...]:
        return (Layer(self.intercepts, self.weights),)


@dataclass(frozen=True)
class NetworkModel(StoredModel):
    """Scaler plus layers; the last one gives the class scores."""

    model_id: int
    classes: tuple[str, ...]
    scaler: Scaler
    layers: tuple[Layer, ...]
    name: str = ""
    version: int | None = None


def production_model_id(registry: DataFrame) -> int:
    """The Production model: stage 'Production', highest version, then highest id."""
    row = (
        registry.where(F.col("stage") == "Production")
        .orderBy(F.desc("version"), F.desc("model_id"))
        .select("model_id")
        .first()
    )
    if row is None:
        raise LookupError("the registry has no Production model")
    return int(row["model_id"])


def load_models(
    registry: DataFrame,
    scaler_fits: DataFrame,
    model_weights: DataFrame,
    network_weights: DataFrame,
    features: tuple[str, ...],
    model_ids: list[int] | None = None,
) -> dict[int, StoredModel]:
    """The registered models by id, linear or network; those without weights are left out.

    Reads model-sized tables only.  ``model_ids`` limits what is read.
    """

    def rows(table: DataFrame) -> dict[int, list]:
        found: dict[int, list] = {}
        for r in (table if model_ids is None else table.where(F.col("model_id").isin(model_ids))).collect():
            found.setdefault(r["model_id"], []).append(r)
        return found

    fits, linear, networks = rows(scaler_fits), rows(model_weights), rows(network_weights)
    models: dict[int, StoredModel] = {}
    for model_id, (reg, *_) in sorted(rows(registry).items()):
        if model_id not in linear and model_id not in networks:
            continue
        stats = {r["feature"]: {s: r[f"fit_{s}"] for s in ("min", "max", "mean", "std")} for r in fits[model_id]}
        about = int(model_id), tuple(reg["classes"]), from_statistics(reg["scaler"], stats, features)
        known = {"name": reg["model_name"], "version": reg["version"]}
        if model_id in linear:
            w = {(r["class_name"], r["term"]): float(r["weight"]) for r in linear[model_id]}
            layer = _layer(w, about[1], features)
            models[model_id] = LinearModel(*about, layer.intercepts, layer.weights, **known)
        else:
            layers, inputs = [], features
            last = max(r["layer"] for r in networks[model_id])
            for number in sorted({r["layer"] for r in networks[model_id]}):
                w = {(r["unit"], r["term"]): float(r["weight"]) for r in networks[model_id] if r["layer"] == number}
                units = about[1] if number == last else tuple(sorted({unit for unit, _ in w}))
                layers.append(_layer(w, units, inputs))
                inputs = units
            models[model_id] = NetworkModel(*about, tuple(layers), **known)
    return models


def _layer(weights: dict[tuple[str, str], float], units: tuple[str, ...], inputs: tuple[str, ...]) -> Layer:
    return Layer(
        tuple(weights.get((u, "intercept"), 0.0) for u in units), tuple(tuple(weights.get((u, i), 0.0) for i in inputs) for u in units)
    )


def score_with_estimator(df: DataFrame, estimator, features: tuple[str, ...]) -> DataFrame:
    """Score rows with any classifier exposing ``classes_``, ``predict``, ``predict_proba``.

    The object is shipped to the executors once (it is pickled with the UDF)
    and called on Arrow batches.  Rows with a missing feature get null
    outputs.  Adds ``probabilities``, ``classes``, ``class_ids``.
    """
    classes = [str(c) for c in estimator.classes_]

    @F.pandas_udf("struct<probabilities:array<double>,classes:string>")
    def _score(cells: pd.DataFrame) -> pd.DataFrame:
        x = cells.to_numpy(dtype="float64", na_value=np.nan)
        ok = ~np.isnan(x).any(axis=1)
        probs = np.full((len(x), len(classes)), np.nan)
        labels = np.empty(len(x), dtype=object)
        if ok.any():
            probs[ok] = np.asarray(estimator.predict_proba(x[ok]), dtype="float64")
            labels[ok] = [str(v) for v in estimator.predict(x[ok])]
        return pd.DataFrame(
            {
                "probabilities": [list(p) if k else None for p, k in zip(probs, ok)],
                "classes": [v if k else None for v, k in zip(labels, ok)],
            }
        )

    vocab = F.array(*[F.lit(c) for c in classes])
    return (
        df.withColumn("_scored", _score(F.struct(*[F.col(f).cast("double") for f in features])))
        .withColumn("probabilities", F.col("_scored.probabilities"))
        .withColumn("classes", F.col("_scored.classes"))
        .withColumn("class_ids", (F.array_position(vocab, F.col("classes")) - 1).cast("int"))
        .withColumn("class_ids", F.when(F.col("class_ids") >= 0, F.col("class_ids")))
        .drop("_scored")
    )
