"""Chosen metrics against plain NumPy answers over the smallest tables and a copy with odd rows."""

import os

import numpy as np
import pandas as pd
import pytest

from verdant.operators.configured import Metric
from verdant.plans import evaluation


def plain(root):
    """The default metrics of every model: ``(model, metric, row, column): value``."""
    scored = pd.read_parquet(os.path.join(root, "scored_rows.parquet")).drop_duplicates("pred_id")
    registry = pd.read_parquet(os.path.join(root, "model_registry.parquet")).drop_duplicates("model_id").set_index("model_id")
    found = {}
    for model, rows in scored.groupby("model_id"):
        classes = list(registry.classes[model])
        key = {c.lower(): i for i, c in enumerate(classes)}
        usable = [
            (key[s.strip().lower()], np.array(p, float))
            for s, p in zip(rows.species, rows.probabilities)
            if s is not None and s.strip().lower() in key and p is not None and len(p) == len(classes) and not np.isnan(np.array(p, float)).any()
        ]
        if not usable:
            continue
        label, probs = np.array([u[0] for u in usable]), np.stack([u[1] for u in usable])
        guess = probs.argmax(1)
        seen = sorted({*label, *guess})
        conf = np.array([[np.sum((label == a) & (guess == b)) for b in seen] for a in seen])
        right = np.diag(conf)
        precision, recall = (np.divide(right, n, out=np.zeros(len(seen)), where=n > 0) for n in (conf.sum(0), conf.sum(1)))
        total = precision + recall
        f1 = np.divide(2 * precision * recall, total, out=np.zeros(len(seen)), where=total > 0)
        for name, values in (("precision", precision), ("recall", recall), ("f1", f1)):
            found[model, name, "", ""] = values.mean()
        for i, a in enumerate(seen):
            for j, b in enumerate(seen):
                found[model, "confusion_matrix", f"True {classes[a]}", f"Prediction {classes[b]}"] = conf[i, j]
        areas, sizes = [], []
        for c in range(len(classes)):
            up, down = probs[label == c, c], probs[label != c, c]
            sizes.append(len(up))
            areas.append(np.mean((up[:, None] > down) + 0.5 * (up[:, None] == down)) if len(up) and len(down) else np.nan)
        found[model, "roc_auc_score", "", ""] = np.dot(areas, sizes) / sum(sizes)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_default_metrics_equal_plain_answers(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = evaluation.configured_evaluation(spark, root).collect()
    got = {(r.model_id, r.metric, r.report_row, r.report_column): np.nan if r.value is None else r.value for r in rows}
    expected = plain(root)
    assert got.keys() == expected.keys() and len(got) == len(rows)
    assert all(got[k] == pytest.approx(v, nan_ok=True) for k, v in expected.items())
    assert {r.metric for r in rows if r.is_score} == {"f1"}


@pytest.mark.parametrize(
    "wanted, score",
    [((Metric("f2"),), "f2"), ((Metric("f1", {"average": "best"}),), "f1"), ((Metric("f1"),), "recall"), ((Metric("f1"), Metric("f1")), "f1")],
)
def test_wrong_settings_fail_before_any_job(wanted, score):
    with pytest.raises(ValueError):
        evaluation.configured_evaluation(None, "nowhere", wanted, score)


def test_one_metric_can_be_asked_for_twice(spark, data_dir):
    wanted = (Metric("f1"), Metric("f1", {"average": "weighted"}, "weighted f1"), Metric("accuracy"))
    rows = evaluation.configured_evaluation(spark, os.path.join(data_dir, "sf0.001"), wanted, "weighted f1").collect()
    assert {r.metric for r in rows} == {"f1", "weighted f1", "accuracy"}
    assert {r.metric for r in rows if r.is_score} == {"weighted f1"}
