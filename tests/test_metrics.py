"""Known-answer cases for the evaluation metrics (six scored rows, classes a, b, c)."""

import pytest
from pyspark.sql import functions as F

from verdant.operators import metrics

ROWS = [
    ("a", [0.7, 0.2, 0.1]),
    ("a", [0.5, 0.3, 0.2]),
    ("a", [0.3, 0.6, 0.1]),
    ("b", [0.2, 0.6, 0.2]),
    ("b", [0.5, 0.1, 0.4]),
    ("c", [0.3, 0.3, 0.4]),
]


@pytest.fixture(scope="module")
def usable(spark):
    scored = spark.createDataFrame(
        [(1, lab, p) for lab, p in ROWS], "model_id bigint, species string, probabilities array<double>"
    )
    registry = spark.createDataFrame([(1, ["a", "b", "c"])], "model_id bigint, classes array<string>")
    return metrics.usable_rows(scored, registry)


def test_confusion(usable):
    got = {(r.true_id, r.pred_id): r["count"] for r in metrics.confusion(usable, ["model_id"]).collect()}
    assert [[got[(i, j)] for j in range(3)] for i in range(3)] == [[2, 1, 0], [1, 1, 0], [0, 0, 1]]


def test_scalars(usable):
    acc = metrics.accuracy(usable, ["model_id"]).first()
    assert acc.accuracy == pytest.approx(0.666667, abs=1e-6)
    kap = metrics.kappa(metrics.confusion(usable, ["model_id"]), ["model_id"]).first()
    assert kap.kappa == pytest.approx(0.454545, abs=1e-6)
    ll = metrics.log_loss(usable, ["model_id"]).first()
    assert ll.log_loss == pytest.approx(0.997249, abs=1e-6)


def test_report(usable):
    rep = {r.report_row: r for r in metrics.report(metrics.confusion(usable, ["model_id"]), ["model_id"]).collect()}
    assert [rep[str(i)].f1 for i in range(3)] == pytest.approx([0.666667, 0.5, 1.0], abs=1e-6)
    assert rep["macro avg"].f1 == pytest.approx(0.722222, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(0.666667, abs=1e-6)
    assert rep["macro avg"].support == 6


def test_roc_auc(usable):
    got = metrics.roc_auc(usable, ["model_id"]).collect()
    per = {r.class_id: r.auc for r in got if r.class_id is not None}
    avg = {r.average: r.auc for r in got if r.class_id is None}
    assert [per[i] for i in range(3)] == pytest.approx([0.777778, 0.4375, 0.9], abs=1e-6)
    assert avg["macro"] == pytest.approx(0.705093, abs=1e-6)
    assert avg["weighted"] == pytest.approx(0.684722, abs=1e-6)
    assert avg["micro"] == pytest.approx(0.722222, abs=1e-6)
    assert avg["samples"] == pytest.approx(0.75, abs=1e-6)


def test_roc_auc_ovo(usable):
    got = {r.average: r.auc for r in metrics.roc_auc_ovo(usable, ["model_id"]).collect()}
    assert got["macro"] == pytest.approx(0.708333, abs=1e-6)
    assert got["weighted"] == pytest.approx(0.704861, abs=1e-6)


def _brute_roc(rows, c):
    import numpy as np

    y = np.array([lab == "abc"[c] for lab, _ in rows])
    s = np.array([p[c] for _, p in rows])
    pts = [(0.0, 0.0)]
    for t in sorted(set(s), reverse=True):
        pts.append(((s[~y] >= t).sum() / (~y).sum(), (s[y] >= t).sum() / y.sum()))
    return pts


def _without_middles(points):
    """Drop points inside a vertical or horizontal run."""
    kept = points[:1]
    for before, at, after in zip(points, points[1:], points[2:]):
        if not any(before[k] == at[k] == after[k] for k in (0, 1)):
            kept.append(at)
    return [*kept, points[-1]]


def test_roc_curve_points(usable):
    curve = metrics.roc_curve(usable, ["model_id"]).orderBy("class_id", "point").collect()
    for c in range(3):
        pts = [(r.fpr, r.tpr) for r in curve if r.class_id == c]
        assert pts == _without_middles(_brute_roc(ROWS, c))


def test_pr_curve(usable):
    curve = metrics.pr_curve(usable, ["model_id"]).orderBy("class_id", "point").collect()
    a = [(r.threshold, r.precision, r.recall) for r in curve if r.class_id == 0]
    # Class a: positives score 0.7, 0.5, 0.3; full recall is first reached at 0.3.
    assert a[0] == (0.3, pytest.approx(3 / 5), 1.0)
    assert a[-1] == (None, 1.0, 0.0)
    assert [p[2] for p in a] == sorted([p[2] for p in a], reverse=True)


def test_unmatched_labels_are_dropped(spark):
    scored = spark.createDataFrame(
        [(1, " A\t", [0.9, 0.1]), (1, "z", [0.5, 0.5]), (1, None, [0.5, 0.5]), (1, "b", None), (1, "b", [0.2, None])],
        "model_id bigint, species string, probabilities array<double>",
    )
    registry = spark.createDataFrame([(1, ["a", "b"])], "model_id bigint, classes array<string>")
    u = metrics.usable_rows(scored, registry).collect()
    assert [(r.label_id, r.pred_id) for r in u] == [(0, 0)]
    assert metrics.usable_rows(scored, registry).where(F.col("label_id") == 0).count() == 1


def test_f1_summary_known_answer(usable):
    r = metrics.f1_summary(usable, ["model_id"]).first()
    assert r.n_rows == 6
    assert r.macro_f1 == pytest.approx(0.722222, abs=1e-6)
    assert r.weighted_f1 == pytest.approx(0.666667, abs=1e-6)


def test_f1_summary_agrees_with_the_report(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    rows = [(int(g), int(t), int(p)) for g, t, p in zip(rng.integers(0, 4, 400), rng.integers(0, 3, 400), rng.integers(0, 4, 400))]
    usable = spark.createDataFrame(rows, "g long, label_id int, pred_id int")
    rep = metrics.report(metrics.confusion(usable, ["g"]), ["g"]).where(F.col("class_id").isNull()).collect()
    expected = {(r.g, r.report_row): r.f1 for r in rep}
    for r in metrics.f1_summary(usable, ["g"]).collect():
        assert r.macro_f1 == pytest.approx(expected[(r.g, "macro avg")], abs=1e-12)
        assert r.weighted_f1 == pytest.approx(expected[(r.g, "weighted avg")], abs=1e-12)
