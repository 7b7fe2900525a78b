"""Late-label readiness per input window against a pandas brute force."""

import os

import pandas as pd
import pytest

from verdant.plans import logs


@pytest.mark.parametrize("folder, size", [("sf0.001", 1000), ("sf0.001", 250), ("odd", 50)])
def test_delayed_label_join_matches_pandas(spark, data_dir, folder, size):
    root = os.path.join(data_dir, folder)
    inputs = pd.read_parquet(os.path.join(root, "input_log.parquet")).drop_duplicates("seq").sort_values("seq")
    labels = pd.read_parquet(os.path.join(root, "label_log.parquet"))
    labelled = set(labels.input_seq.dropna().astype("int64"))
    seqs = inputs.seq.astype("int64").tolist()
    expected = {}
    for w in range(len(seqs) // size):
        window = seqs[w * size : (w + 1) * size]
        n = sum(1 for s in window if s in labelled)
        expected[w] = (window[0], window[-1], n, "ready" if n == size else "pending")
    got = {
        r.window_id: (r.start_seq, r.end_seq, r.n_labelled, r.status)
        for r in logs.delayed_label_join(spark, root, size).collect()
    }
    assert got == expected
