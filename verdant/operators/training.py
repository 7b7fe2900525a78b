"""Cleaning, splitting and fitting classifiers on labelled rows.

All fitting is data-parallel: the data stays in partitions and only model-
sized numbers reach the driver.

* ``fit_logistic`` uses MLlib's multinomial logistic regression (L-BFGS over
  distributed gradient aggregation).
* ``fit_lda`` needs only per-class counts, sums and cross-product sums, which
  one grouped aggregation computes; the 4x4 algebra runs on the driver.
* ``fit_mlp`` trains a one-hidden-layer ReLU network with full-batch Adam on
  a bounded draw of the different training rows, weighted by how often they
  occur.  One pass over all rows then scores every epoch's weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import class_position, hash_bits, present
from verdant.functions.ordering import flag_smallest

EPS = 1e-15


def clean_labelled(
    df: DataFrame,
    classes: list[str],
    features: tuple[str, ...],
    label: str = "species",
    non_negative: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into kept rows and quarantined rows with a reason.

    Kept rows carry the vocabulary spelling of the label and ``label_id``
    (0-based).  A row is quarantined for an unknown or null label, a missing
    feature (null or NaN), or, with ``non_negative``, a negative feature.
    """
    vocab = F.array(*[F.lit(c) for c in classes])
    pos = F.coalesce(class_position(label, vocab), F.lit(0))
    reason = F.when(pos == 0, F.lit("unknown_label"))
    for f in features:
        reason = reason.when(~present(f), F.lit(f"missing_{f}"))
    if non_negative:
        for f in features:
            reason = reason.when(F.col(f) < 0, F.lit(f"negative_{f}"))
    marked = df.withColumn("_reason", reason).withColumn("_pos", pos)
    kept = (
        marked.where(F.col("_reason").isNull())
        .withColumn(label, F.get(vocab, (F.col("_pos") - 1).cast("int")))
        .withColumn("label_id", (F.col("_pos") - 1).cast("int"))
        .drop("_reason", "_pos")
    )
    quarantined = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").drop("_pos")
    return kept, quarantined


def seeded_split(df: DataFrame, seed: int = 1, test_size: float = 0.2, split: str = "split") -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` rows 'test' and the rest 'train'.

    Each row draws a 52-bit hash of the seed and its whole content; the
    rows with the smallest draws are the test rows.  The choice depends on
    the seed and the rows only, not on partitioning or order.
    """
    n = df.count()
    k = math.ceil(round(test_size * n, 9))
    keyed = df.withColumn("_draw", hash_bits(seed, *df.columns))
    flagged = flag_smallest(keyed, "_draw", k, flag="_test")
    return flagged.withColumn(split, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop(
        "_draw", "_test"
    )


@dataclass(frozen=True)
class Linear:
    """Class scores ``intercept[k] + sum_j weights[k][j] * x_j`` on scaled features."""

    classes: tuple[str, ...]
    features: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]
    priors: tuple[float, ...] | None = None

    def rows(self) -> list[tuple[str, str, float]]:
        out = []
        for k, c in enumerate(self.classes):
            for j, f in enumerate(self.features):
                out.append((c, f, float(self.weights[k][j])))
            out.append((c, "intercept", float(self.intercepts[k])))
            if self.priors is not None:
                out.append((c, "prior", float(self.priors[k])))
        return out

    def scores(self) -> list:
        out = []
        for k in range(len(self.classes)):
            s = F.lit(self.intercepts[k])
            for j, f in enumerate(self.features):
                s = s + F.lit(self.weights[k][j]) * F.col(f)
            out.append(s)
        return out


def softmax_columns(scores: list) -> list:
    top = F.greatest(*scores)
    e = [F.exp(s - top) for s in scores]
    tot = e[0]
    for x in e[1:]:
        tot = tot + x
    return [x / tot for x in e]


def fit_logistic(
    train: DataFrame, features: tuple[str, ...], classes: list[str], label_id: str = "label_id", weight: str | None = None
) -> Linear:
    """Multinomial logistic regression minimising summed cross-entropy + 0.5 ||W||^2.

    MLlib minimises the mean loss plus ``regParam / 2 * ||W||^2``; with
    ``regParam = 1 / n`` the two objectives have the same optimum.  The
    intercepts are not penalised and come out centred (summing to zero).
    ``weight`` may name a column that says how many equal rows a row stands for.
    """
    n = train.count() if weight is None else train.agg(F.sum(weight)).first()[0] or 0
    vec = VectorAssembler(inputCols=list(features), outputCol="_x").transform(train)
    lr = LogisticRegression(
        featuresCol="_x",
        labelCol=label_id,
        family="multinomial",
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=500,
        tol=1e-12,
    )
    if weight is not None:
        lr = lr.setWeightCol(weight)
    model = lr.fit(vec.withColumn(label_id, F.col(label_id).cast("double")))
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    k = len(classes)
    if coef.shape[0] < k:  # labels never seen leave trailing classes out
        coef = np.vstack([coef, np.zeros((k - coef.shape[0], coef.shape[1]))])
        icpt = np.concatenate([icpt, np.full(k - len(icpt), -1e9)])
    return Linear(tuple(classes), tuple(features), tuple(map(float, icpt)), tuple(tuple(map(float, r)) for r in coef))


def fit_lda(
    train: DataFrame, features: tuple[str, ...], classes: list[str], label_id: str = "label_id", weight: str | None = None
) -> Linear:
    """Linear discriminant analysis with pooled covariance and empirical priors.

    One grouped aggregation gives, per class, the count, feature sums and
    cross-product sums; the pooled within-class scatter follows from them.
    ``weight`` may name a column that says how many equal rows a row stands for.
    """
    d = len(features)
    rows = F.lit(1) if weight is None else F.col(weight)
    aggs = [F.sum(rows).alias("n")]
    aggs += [F.sum(rows * F.col(f)).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [
        F.sum(rows * F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)
    ]
    stats = {r[label_id]: r for r in train.groupBy(label_id).agg(*aggs).collect()}
    present_ids = sorted(stats)
    n = sum(stats[c]["n"] for c in present_ids)
    kk = len(present_ids)
    scatter = np.zeros((d, d))
    means = {}
    for c in present_ids:
        r = stats[c]
        mu = np.array([r[f"s{i}"] for i in range(d)]) / r["n"]
        cross = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cross[i, j] = cross[j, i] = r[f"p{i}_{j}"]
        scatter += cross - r["n"] * np.outer(mu, mu)
        means[c] = mu
    cov = scatter / max(n - kk, 1)
    inv = np.linalg.pinv(cov)
    weights, intercepts, priors = [], [], []
    for c in range(len(classes)):
        if c in means:
            mu = means[c]
            prior = stats[c]["n"] / n
            w = inv @ mu
            weights.append(tuple(map(float, w)))
            intercepts.append(float(-0.5 * mu @ inv @ mu + math.log(prior)))
            priors.append(float(prior))
        else:
            weights.append(tuple(0.0 for _ in range(d)))
            intercepts.append(-1e9)
            priors.append(0.0)
    return Linear(tuple(classes), tuple(features), tuple(intercepts), tuple(weights), tuple(priors))


@dataclass(frozen=True)
class MLPSettings:
    hidden: int = 10
    epochs: int = 100
    learning_rate: float = 0.1
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    seed: int = 7
    # About how many different training rows the fit reads at most; all rows are scored.
    max_rows: int = 50_000


def _unpack(theta: np.ndarray, d: int, h: int, k: int):
    i = 0
    w1 = theta[i : i + d * h].reshape(d, h)
    i += d * h
    b1 = theta[i : i + h]
    i += h
    w2 = theta[i : i + h * k].reshape(h, k)
    i += h * k
    b2 = theta[i : i + k]
    return w1, b1, w2, b2


def _forward(theta, x, d, h, k):
    w1, b1, w2, b2 = _unpack(theta, d, h, k)
    z1 = x @ w1 + b1
    a1 = np.maximum(z1, 0.0)
    z2 = a1 @ w2 + b2
    z2 = z2 - z2.max(axis=1, keepdims=True)
    e = np.exp(z2)
    p = e / e.sum(axis=1, keepdims=True)
    return z1, a1, p


@dataclass(frozen=True)
class MLP:
    classes: tuple[str, ...]
    features: tuple[str, ...]
    hidden: int
    theta: tuple[float, ...]

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        return _forward(np.asarray(self.theta), x, len(self.features), self.hidden, len(self.classes))[2]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.asarray(self.classes, dtype=object)[self.predict_proba(x).argmax(axis=1)]

    @property
    def classes_(self):
        return np.asarray(self.classes, dtype=object)


def _drawn_rows(train: DataFrame, features: tuple[str, ...], label_id: str, settings: MLPSettings, weight: str | None):
    """Features, labels and weights of the different training rows, or of a seeded draw of them."""
    rows = train.groupBy(*features, label_id).agg(F.sum(F.lit(1) if weight is None else F.col(weight)).alias("count"))
    share = min(1.0, settings.max_rows / max(1, rows.count()))
    drawn = rows.where(hash_bits(settings.seed, *features, label_id) < int(share * 2**52)).collect()
    if not drawn:
        raise ValueError("no training rows")
    table = np.array(sorted(map(tuple, drawn)), dtype="float64")
    return table[:, :-2], table[:, -2].astype("int64"), table[:, -1]


def _history(data: DataFrame, thetas: dict[int, np.ndarray], d: int, h: int, k: int, features, split: str, label_id: str) -> list[dict]:
    """Loss, row count and confusion of each epoch's weights on both splits, in one pass over all rows.

    Every partition returns its sums in long form, and a grouped sum combines
    them: the driver receives one row per number.
    """
    splits = ("train", "test")
    shape = (len(thetas), len(splits), 2 + k * k)

    def part(batches):
        import pandas as pd

        sums = np.zeros(shape)
        for b in batches:
            x = b[list(features)].to_numpy(dtype="float64")
            y = b[label_id].to_numpy(dtype="int64")
            sides = [b[split].to_numpy() == name for name in splits]
            for e, theta in enumerate(thetas.values()):
                p = _forward(theta, x, d, h, k)[2]
                loss = -np.log(np.clip(p[np.arange(len(y)), y], EPS, 1 - EPS))
                cell = y * k + p.argmax(axis=1)
                for side, own in enumerate(sides):
                    sums[e, side] += [loss[own].sum(), own.sum(), *np.bincount(cell[own], minlength=k * k)]
        yield pd.DataFrame({"i": np.arange(sums.size, dtype="int32"), "v": sums.ravel()})

    total = np.zeros(shape)
    partial = data.select(*features, label_id, split).mapInPandas(part, "i int, v double")
    for r in partial.groupBy("i").agg(F.sum("v").alias("v")).collect():
        total.flat[r["i"]] = r["v"]
    return [
        {"epoch": epoch, "split": name, "loss_sum": t[0], "n_rows": int(t[1]), "confusion": t[2:].reshape(k, k)}
        for epoch, sides in zip(thetas, total)
        for name, t in zip(splits, sides)
    ]


def fit_mlp(
    data: DataFrame,
    features: tuple[str, ...],
    classes: list[str],
    settings: MLPSettings = MLPSettings(),
    split: str = "split",
    label_id: str = "label_id",
    report: list[int] | None = None,
    weight: str | None = None,
) -> tuple[MLP, list[dict]]:
    """Train on rows with ``split == 'train'``; report epochs on both splits.

    ``data`` holds scaled features, ``label_id`` and ``split``.  Returns the
    model and one record per reported epoch and split.  Epoch e is the network
    after e Adam steps; ``report`` lists the epochs, all of them by default.
    ``weight`` may name a column that says how many equal rows a row stands for;
    reports count every row once.
    """
    d, h, k = len(features), settings.hidden, len(classes)
    x, y, share = _drawn_rows(data.where(F.col(split) == "train"), features, label_id, settings, weight)
    share = (share / share.sum())[:, None]
    onehot = np.eye(k)[y]
    rng = np.random.default_rng(settings.seed)
    lim1 = math.sqrt(6.0 / (d + h))
    lim2 = math.sqrt(6.0 / (h + k))
    theta = np.concatenate(
        [rng.uniform(-lim1, lim1, d * h), np.zeros(h), rng.uniform(-lim2, lim2, h * k), np.zeros(k)]
    )
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    thetas = {0: theta}
    for t in range(1, settings.epochs + 1):
        z1, a1, p = _forward(theta, x, d, h, k)
        dz2 = (p - onehot) * share
        dz1 = (dz2 @ _unpack(theta, d, h, k)[2].T) * (z1 > 0)
        g = np.concatenate([(x.T @ dz1).ravel(), dz1.sum(axis=0), (a1.T @ dz2).ravel(), dz2.sum(axis=0)])
        m = settings.beta1 * m + (1 - settings.beta1) * g
        v = settings.beta2 * v + (1 - settings.beta2) * g * g
        mhat = m / (1 - settings.beta1**t)
        vhat = v / (1 - settings.beta2**t)
        theta = theta - settings.learning_rate * mhat / (np.sqrt(vhat) + settings.epsilon)
        thetas[t] = theta
    wanted = thetas if report is None else {e: thetas[e] for e in report}
    history = _history(data, wanted, d, h, k, features, split, label_id) if wanted else []
    return MLP(tuple(classes), tuple(features), h, tuple(map(float, theta))), history


def confusion_summary(conf: np.ndarray) -> dict:
    """Accuracy and macro and weighted precision, recall and F1 of a confusion
    matrix (rows true, columns predicted), over classes seen in either."""
    n = conf.sum()
    seen = [c for c in range(conf.shape[0]) if conf[c, :].sum() + conf[:, c].sum() > 0]
    out = {"accuracy": float(np.trace(conf) / n) if n else None}
    prec, rec, f1, sup = [], [], [], []
    for c in seen:
        tp = conf[c, c]
        fp = conf[:, c].sum() - tp
        fn = conf[c, :].sum() - tp
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        prec.append(p)
        rec.append(r)
        f1.append(2 * p * r / (p + r) if p + r else 0.0)
        sup.append(conf[c, :].sum())
    tot = sum(sup)
    for name, vals in (("precision", prec), ("recall", rec), ("f1", f1)):
        out[f"macro_{name}"] = float(np.mean(vals)) if vals else None
        out[f"weighted_{name}"] = float(np.dot(vals, sup) / tot) if tot else None
    return out
