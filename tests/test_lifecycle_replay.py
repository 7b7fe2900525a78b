"""A log of labels replayed from a good, a bad and no model in production."""

import os

import pytest
from pyspark.sql import functions as F

from verdant.plans import replay
from verdant.plans.common import Tables
from verdant.sources.registry import TABLES

SIZE = 200


@pytest.fixture(scope="module", params=["as stored", "without production", "empty"])
def tables(request, spark, data_dir, tmp_path_factory):
    """The smallest tables, with the registry changed as the case says."""
    root, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("registry"))
    for name in (*TABLES, "label_log"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if request.param == "empty" and name != "label_log":
            table = table.limit(0)
        if request.param == "without production" and name == "model_registry":
            table = table.where(F.coalesce(F.col("stage") != "Production", F.lit(True)))
        table.write.parquet(f"{folder}/{name}.parquet")
    return request.param, Tables(spark, folder)


def test_every_window_is_served_by_the_model_of_its_time(tables):
    case, t = tables
    rows = sorted(replay.replay(t, SIZE).collect(), key=lambda r: r.window_id)
    labels = sorted(r.seq for r in t.label_log.where("input_seq IS NOT NULL").select("seq").distinct().collect())
    assert [(r.window_id, r.start_seq, r.end_seq) for r in rows] == [
        (w, labels[w * SIZE], labels[(w + 1) * SIZE - 1]) for w in range(len(labels) // SIZE)
    ]
    promotions = 0 if case == "as stored" else 1
    for r in rows:
        assert r.generation == promotions
        assert r.verdict == ("success" if r.macro_f1 is not None and r.macro_f1 >= 0.85 else "fail")
        assert (r.decision is None) == (r.verdict == "success")
        promotions += r.decision == "promoted"
    assert all(r.macro_f1 >= 0.85 for r in rows if r.generation)
