"""Label delays per logging week against a pandas brute force: each input's
earliest label, delays in seconds, quantiles at rank ceil(q m)."""

import math
import os

import pandas as pd
import pytest

from verdant.plans import logs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_label_delay_report_matches_pandas(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    inputs = pd.read_parquet(os.path.join(root, "input_log.parquet")).drop_duplicates("seq")
    labels = pd.read_parquet(os.path.join(root, "label_log.parquet")).dropna(subset=["input_seq"])
    first = labels.groupby("input_seq").labelled_at.min().rename("labelled_at").reset_index()
    joined = inputs.merge(first, left_on="seq", right_on="input_seq", how="left")
    joined["week"] = joined.logged_at.dt.to_period("W-SUN").dt.start_time
    joined["delay"] = (joined.labelled_at - joined.logged_at).dt.total_seconds()
    expected = {}
    for week, g in joined.groupby("week"):
        d = sorted(g.delay.dropna())
        m = len(d)
        q = [d[math.ceil(p * m) - 1] if m else None for p in (0.5, 0.9)]
        expected[pd.Timestamp(week)] = (len(g), m, *q)
    got = {pd.Timestamp(r.week): (r.n_inputs, r.n_labelled, r.delay_p50, r.delay_p90) for r in logs.label_delay_report(spark, root).collect()}
    assert set(got) == set(expected)
    for week, (n, m, p50, p90) in expected.items():
        g = got[week]
        assert g[:2] == (n, m)
        for a, b in zip(g[2:], (p50, p90)):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-6)
