"""Stored profiles and joined labels are the same however their streams are cut, in any order, with repeats and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from verdant.streaming import labels, profiles

PARTS = 3


def append(spark, rows, folder):
    rows.coalesce(1).write.mode("append").parquet(str(folder))


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def in_parts(spark, root, name):
    log = spark.read.parquet(f"{root}/{name}.parquet")
    return [log.where(F.pmod(F.xxhash64("seq"), F.lit(PARTS)) == i) for i in range(PARTS)]


def test_profile_does_not_depend_on_batches(spark, root, tmp_path):
    parts = in_parts(spark, root, "input_log")
    # The second batch arrives twice.
    for batch_id, i in enumerate([0, 1, 1, 2]):
        profiles.extend_profile(parts[i], str(tmp_path), batch_id)
    keys = ("client_key", "month", "feature")
    got = {tuple(r[k] for k in keys): r for r in profiles.profile_report(spark, str(tmp_path)).collect()}
    whole = {tuple(r[k] for k in keys): r for r in profiles.profile_history(spark, root).collect()}
    assert got.keys() == whole.keys() and len(got) > 8
    for key, row in got.items():
        assert list(row[3:]) == pytest.approx(list(whole[key][3:]), nan_ok=True)


def test_empty_profile(spark, root, tmp_path):
    profiles.extend_profile(spark.read.parquet(f"{root}/input_log.parquet").limit(0), str(tmp_path), 0)
    assert profiles.profile_report(spark, str(tmp_path)).count() == 0


def test_labels_may_come_before_their_inputs_and_after_a_restart(spark, root, tmp_path):
    inputs, given = in_parts(spark, root, "input_log"), in_parts(spark, root, "label_log")
    out = str(tmp_path / "out")
    append(spark, inputs[0].limit(0), tmp_path / "inputs")
    for i in range(PARTS):
        append(spark, given[i], tmp_path / "labels")
        if i:
            append(spark, inputs[i], tmp_path / "inputs")
        if i == PARTS - 1:
            append(spark, inputs[0], tmp_path / "inputs")
        for query in labels.start_label_join(spark, str(tmp_path / "inputs"), str(tmp_path / "labels"), out, str(tmp_path / "checkpoint")):
            query.awaitTermination()
    joined = labels.joined_labels(spark, out)
    assert rows_of(joined) == rows_of(labels.stream_label_join(spark, root))
    progress = labels.window_progress(spark, out).agg(F.sum("n_inputs"), F.sum("n_labelled")).first()
    assert tuple(progress) == (spark.read.parquet(f"{root}/input_log.parquet").select("seq").distinct().count(), joined.select("input_seq").distinct().count())
