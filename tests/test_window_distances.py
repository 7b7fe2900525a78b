"""Window skew and drift against a NumPy brute force of the definition.

Inputs: the input log with exact repeats once, in seq order, cut into
windows of N rows; baseline: the label log's seed rows.  Each side is a
10-bucket equal-width histogram of its non-missing values; both are re-cut
at the union of their edges (counts spread by width share, point masses
whole), normalised, and compared by Jensen-Shannon divergence in base 2.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from verdant.plans import monitoring
from verdant.plans.common import Tables

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def histogram(values):
    v = np.asarray(values, dtype=float)
    v = v[~np.isnan(v)]
    if len(v) == 0:
        return None
    lo, hi = v.min(), v.max()
    if lo == hi:
        return [(lo, hi, float(len(v)))]
    w = (hi - lo) / 10.0
    idx = np.minimum(np.floor((v - lo) / w), 9).astype(int)
    counts = np.bincount(idx, minlength=10)
    return [(lo + b * w, hi if b == 9 else lo + (b + 1) * w, float(counts[b])) for b in range(10)]


def js(p, q):
    if p is None or q is None:
        return None
    edges = sorted({e for h in (p, q) for a, b, _ in h for e in (a, b)})
    pieces = [(edges[i], edges[i + 1]) for i in range(len(edges) - 1)]
    pieces += sorted({(a, a) for h in (p, q) for a, b, _ in h if a == b})

    def mass(h):
        out = []
        for lo, hi in pieces:
            m = 0.0
            for a, b, c in h:
                if a == b:
                    m += c if lo == hi == a else 0.0
                elif lo != hi:
                    m += c * max(0.0, min(hi, b) - max(lo, a)) / (b - a)
            out.append(m)
        arr = np.array(out)
        return arr / arr.sum()

    pm, qm = mass(p), mass(q)
    mid = (pm + qm) / 2
    total = sum(0.5 * a * math.log2(a / m) for a, m in zip(pm, mid) if a > 0)
    total += sum(0.5 * b * math.log2(b / m) for b, m in zip(qm, mid) if b > 0)
    return min(1.0, max(0.0, total))


@pytest.mark.parametrize("size", [300, 1000])
def test_window_distances_match_brute_force(spark, data_dir, size):
    root = os.path.join(data_dir, "sf0.001")
    inputs = pd.read_parquet(os.path.join(root, "input_log.parquet")).drop_duplicates()
    inputs = inputs.sort_values("seq", kind="stable").reset_index(drop=True)
    labels = pd.read_parquet(os.path.join(root, "label_log.parquet"))
    base = labels[labels.input_seq.isna()]
    expected = {}
    for w in range(len(inputs) // size):
        win = inputs.iloc[w * size : (w + 1) * size]
        prev = inputs.iloc[(w - 1) * size : w * size] if w > 0 else None
        for f in FEATURES:
            skew = js(histogram(base[f]), histogram(win[f]))
            drift = js(histogram(prev[f]), histogram(win[f])) if prev is not None else None
            expected[(w, f)] = (int(win.seq.iloc[0]), int(win.seq.iloc[-1]), skew, drift)

    got = monitoring.data_window_distances(Tables(spark, root), size).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        start, end, skew, drift = expected[(r.window_id, r.feature)]
        assert (r.start_seq, r.end_seq) == (start, end)
        assert r.skew == pytest.approx(skew, abs=1e-9)
        if drift is None:
            assert r.drift is None
        else:
            assert r.drift == pytest.approx(drift, abs=1e-9)
