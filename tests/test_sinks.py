"""Exact round trip of the JSON-lines prediction sink: every record parses back
to the scored row it came from, nested probabilities included."""

import json
import math
import os

import pandas as pd
import pytest

from verdant.plans import io


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prediction_json_lines_round_trip(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    scored = pd.read_parquet(os.path.join(root, "scored_rows.parquet")).drop_duplicates("pred_id")
    stored = {
        int(r.pred_id): (int(r.model_id), r.species, None if r.probabilities is None else [float(x) for x in r.probabilities])
        for r in scored.itertuples(index=False)
    }
    got = io.prediction_json_sink(spark, root).collect()
    assert len(got) == len(stored)
    for r in got:
        rec = json.loads(r.json)
        assert set(rec) == {"pred_id", "model_id", "species", "probabilities"}
        model_id, species, probs = stored[rec["pred_id"]]
        assert rec["model_id"] == model_id and rec["species"] == species
        got_probs = None if rec["probabilities"] is None else [float(x) for x in rec["probabilities"]]
        assert same(got_probs, probs)
