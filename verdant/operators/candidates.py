"""Fitting several classifiers on the same rows and comparing them on held-out ones.

Training rows repeat, since features are measured to one decimal.  So the rows
are counted first, and everything is fitted and compared on the counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import first_argmax
from verdant.operators import scaling, training
from verdant.operators.scoring import Layer, LinearModel, NetworkModel, StoredModel


@dataclass(frozen=True)
class Candidate:
    """A fitted classifier with its scores on the held-out rows."""

    algorithm: str
    model: StoredModel
    accuracy: float | None = None
    macro_f1: float | None = None


def network_layers(model: training.MLP) -> tuple[Layer, Layer]:
    """The layers of a fitted network."""
    w1, b1, w2, b2 = training._unpack(np.asarray(model.theta), len(model.features), model.hidden, len(model.classes))
    return tuple(Layer(tuple(map(float, b)), tuple(tuple(map(float, unit)) for unit in w.T)) for w, b in ((w1, b1), (w2, b2)))


def confusions(rows: DataFrame, models: dict[str, StoredModel], classes: int, label_id: str = "label_id", weight: str = "n") -> dict[str, np.ndarray]:
    """Each model's counts of true against predicted class, in one pass over ``rows``."""
    scored: list[Column] = [
        F.struct(F.lit(name).alias("name"), first_argmax(model.probabilities()).alias("pred_id")) for name, model in models.items()
    ]
    found = {name: np.zeros((classes, classes)) for name in models}
    pairs = rows.select(label_id, weight, F.inline(F.array(*scored))).where(F.col("pred_id").isNotNull())
    for r in pairs.groupBy("name", label_id, "pred_id").agg(F.sum(weight).alias("n")).collect():
        found[r["name"]][r[label_id], r["pred_id"]] = r["n"]
    return found


def fit_candidates(
    counted: DataFrame, features: tuple[str, ...], classes: list[str], settings: training.MLPSettings, model_id: int = 0
) -> list[Candidate]:
    """Logistic regression, discriminant analysis and a network on the ``train`` rows, compared on the ``test`` rows.

    ``counted`` has the features, ``label_id``, ``split`` and ``n``, the number
    of equal rows; it is read several times.  Features are clipped to quantiles
    of the training rows: a few impossible values would otherwise decide the
    linear models.
    """
    train = counted.where(F.col("split") == "train")
    scaler = scaling.fit_counted(train, features, "n")
    scaled = scaler.transform(train)
    known = model_id, tuple(classes), scaler
    fitted: list[Candidate] = []
    for name, fit in (("logistic_regression", training.fit_logistic), ("linear_discriminant", training.fit_lda)):
        linear = fit(scaled, features, classes, weight="n")
        fitted.append(Candidate(name, LinearModel(*known, linear.intercepts, linear.weights)))
    network, _ = training.fit_mlp(scaled, features, classes, settings, report=[], weight="n")
    fitted.append(Candidate("mlp_classifier", NetworkModel(*known, network_layers(network))))
    found = confusions(counted.where(F.col("split") == "test"), {c.algorithm: c.model for c in fitted}, len(classes))
    summaries = {name: training.confusion_summary(conf) for name, conf in found.items()}
    return [replace(c, accuracy=summaries[c.algorithm]["accuracy"], macro_f1=summaries[c.algorithm]["macro_f1"]) for c in fitted]


def best_candidate(candidates: list[Candidate]) -> Candidate:
    """The highest macro F1; the earlier candidate wins ties."""
    return max(candidates, key=lambda c: -1.0 if c.macro_f1 is None else c.macro_f1)
