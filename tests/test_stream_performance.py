"""The streaming quality monitor gives the batch result in any order of arrival, over a restart and without a model."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from verdant.plans import monitoring
from verdant.plans.common import Tables
from verdant.sources.registry import TABLES
from verdant.streaming import performance

SIZE = 150


def drifts(root):
    """Largest change of a label's share from window to window, by plain counting."""
    rows = pd.read_parquet(os.path.join(root, "label_log.parquet")).drop_duplicates("seq").sort_values("seq")
    labels = [None if s is None else s.strip().lower() for s in rows[rows.input_seq.notna()].species]
    shares, found = [], []
    for w in range(len(labels) // SIZE):
        n = Counter(x for x in labels[w * SIZE : (w + 1) * SIZE] if x is not None)
        shares.append({k: v / n.total() for k, v in n.items()})
        found.append(None if w == 0 else max(abs(shares[w].get(k, 0) - shares[w - 1].get(k, 0)) for k in {*shares[w], *shares[w - 1]}))
    return found


@pytest.mark.parametrize("arrival", ["in order", "mixed"])
def test_windows_equal_the_batch_result(spark, data_dir, tmp_path, arrival):
    root, source = os.path.join(data_dir, "sf0.001"), tmp_path / "labels"
    log = spark.read.parquet(f"{root}/label_log.parquet")
    key = F.ntile(3).over(Window.orderBy("seq")) if arrival == "in order" else F.pmod(F.xxhash64("seq"), F.lit(3)) + 1
    parts = log.withColumn("part", key)

    def run(part):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(source))
        performance.start_performance_stream(spark, str(source), root, f"{tmp_path}/out", f"{tmp_path}/checkpoint", SIZE).awaitTermination()

    for part in (1, 2, 3):
        run(part)
    got = sorted(performance.performance_results(spark, f"{tmp_path}/out").collect())
    expected = sorted(monitoring.performance_windows(Tables(spark, root), SIZE).collect())
    assert len(got) == len(expected) > 3
    for a, b, drift in zip(got, expected, drifts(root)):
        assert (a.window_id, a.start_seq, a.end_seq, a.n_rows, a.verdict) == (b.window_id, b.start_seq, b.end_seq, b.n_rows, b.verdict)
        assert a.macro_f1 == pytest.approx(b.macro_f1) and a.label_drift == (drift if drift is None else pytest.approx(drift))
        assert a.retrain == (a.verdict != "success")


def test_without_a_model_every_window_asks_for_training(spark, data_dir, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    source = f"{data_dir}/sf0.001/label_log.parquet*"
    performance.start_performance_stream(spark, source, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint", SIZE).awaitTermination()
    rows = performance.performance_results(spark, f"{tmp_path}/out").collect()
    assert rows and all((r.verdict, r.retrain, r.n_rows, r.macro_f1) == ("no_model", True, 0, None) for r in rows)
