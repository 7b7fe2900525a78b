"""Fitted models against direct NumPy solutions of the same objectives, on
rows built here."""

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.operators import training
from verdant.plans import lifecycle
from verdant.plans.common import Tables
from verdant.session import work_root
from verdant.sources import stores

FEATURES = ("a", "b")
CLASSES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = np.array([[0.2, 0.8], [0.5, 0.3], [0.8, 0.7]])
    y = rng.integers(0, 3, 300)
    x = centres[y] + rng.normal(scale=0.15, size=(300, 2))
    return x, y


def newton_logistic(x, y, k):
    """Minimise summed cross-entropy + 0.5 ||W||^2 (intercepts free) by Newton steps."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    onehot = np.eye(k)[y]
    penal = np.tile(np.r_[np.ones(d), 0.0], k)
    theta = np.zeros(k * (d + 1))
    for _ in range(50):
        w = theta.reshape(k, d + 1)
        z = xa @ w.T
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        grad = ((p - onehot).T @ xa).ravel() + penal * theta
        hess = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                s = p[:, a] * ((a == b) - p[:, b])
                hess[a * (d + 1) : (a + 1) * (d + 1), b * (d + 1) : (b + 1) * (d + 1)] = (xa * s[:, None]).T @ xa
        hess += np.diag(penal) + 1e-9 * np.eye(len(theta))
        theta -= np.linalg.lstsq(hess, grad, rcond=None)[0]
    w = theta.reshape(k, d + 1)
    w[:, d] -= w[:, d].mean()
    return w


def test_logistic_regression_reaches_the_optimum(spark, rows):
    x, y = rows
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, label_id int")
    model = training.fit_logistic(df, FEATURES, CLASSES)
    got = np.hstack([np.array(model.weights), np.array(model.intercepts)[:, None]])
    assert got == pytest.approx(newton_logistic(x, y, 3), abs=1e-4)


def test_lda_matches_pooled_covariance_solution(spark, rows):
    x, y = rows
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, label_id int")
    model = training.fit_lda(df, FEATURES, CLASSES)
    pred = np.argmax(x @ np.array(model.weights).T + np.array(model.intercepts), axis=1)
    means = np.array([x[y == c].mean(0) for c in range(3)])
    pooled = sum((x[y == c] - means[c]).T @ (x[y == c] - means[c]) for c in range(3)) / (len(y) - 3)
    inv = np.linalg.inv(pooled)
    priors = np.bincount(y) / len(y)
    scores = x @ inv @ means.T - 0.5 * np.sum(means @ inv * means, 1) + np.log(priors)
    assert (pred == np.argmax(scores, axis=1)).mean() == 1.0


def test_network_learns_separable_classes(spark, rows):
    x, y = rows
    df = spark.createDataFrame(
        [(float(a), float(b), int(c), "train" if i % 5 else "test") for i, ((a, b), c) in enumerate(zip(x, y))],
        "a double, b double, label_id int, split string",
    )
    model, history = training.fit_mlp(df, FEATURES, CLASSES, training.MLPSettings(epochs=60))
    final = [h for h in history if h["epoch"] == 60 and h["split"] == "test"][0]
    conf = final["confusion"]
    assert conf.trace() / conf.sum() > 0.85
    assert len(history) == 2 * 61
    losses = [h["loss_sum"] / h["n_rows"] for h in history if h["split"] == "train"]
    assert losses[-1] < losses[0]


def test_published_model_is_accurate_and_can_be_loaded(spark, data_dir):
    """Both linear candidates learn in spite of impossible values; the selected model scores from its stored tables."""
    before = set(glob.glob(f"{work_root(spark)}/verdant/train_and_publish-*"))
    root = f"{data_dir}/sf0.01"
    rows = {r.algorithm: r for r in lifecycle.train_and_publish(spark, root).collect()}
    assert rows["logistic_regression"].test_accuracy >= 0.9
    assert rows["linear_discriminant"].test_accuracy >= 0.9
    assert rows["mlp_classifier"].test_accuracy >= 0.9
    selected = [r for r in rows.values() if r.selected]
    assert len(selected) == 1 and selected[0].decision in ("promoted", "rejected")
    (folder,) = set(glob.glob(f"{work_root(spark)}/verdant/train_and_publish-*")) - before
    stored = Tables(spark, folder)
    new = stored.model_registry.orderBy(F.desc("model_id")).first()
    assert new.algorithm == selected[0].algorithm
    assert (new.stage == "Production") == (selected[0].decision == "promoted")
    test = stores.read_split(spark, f"{folder}/splits", "test")
    scored = stored.model(new.model_id).predict(test)
    right = scored.agg(F.avg((F.col("class_ids") == F.col("label_id")).cast("double"))).first()[0]
    assert right == pytest.approx(selected[0].test_accuracy)
