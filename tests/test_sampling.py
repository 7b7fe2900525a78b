"""Sampling and splitting jobs: exact sizes, membership, no repeats where
none are allowed, and the same result for the same seed."""

import math
import os

import pytest
from pyspark.sql import functions as F

from verdant.plans import lifecycle, logs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def normal(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def rows_of(df):
    return sorted((tuple(normal(x) for x in r) for r in df.collect()), key=repr)


def test_sample_rows_exact_distinct_and_reproducible(spark, root):
    inputs = spark.read.parquet(os.path.join(root, "input_log.parquet")).dropDuplicates()
    n = inputs.count()
    k = min(300, n - 1)
    first = logs.sample_rows(spark, root, k=k, seed=9)
    assert first.count() == k
    assert first.dropDuplicates().count() == k
    assert first.exceptAll(inputs).count() == 0
    assert rows_of(first) == rows_of(logs.sample_rows(spark, root, k=k, seed=9))
    assert rows_of(first) != rows_of(logs.sample_rows(spark, root, k=k, seed=10))
    assert logs.sample_rows(spark, root, k=n + 5, seed=9).count() == n


def test_bootstrap_sample_draws_every_index_once(spark, root):
    log = spark.read.parquet(os.path.join(root, "label_log.parquet"))
    n = log.count()
    draws = logs.bootstrap_sample(spark, root, seed=3)
    assert draws.count() == 2 * n
    assert sorted(r.draw for r in draws.select("draw").collect()) == list(range(2 * n))
    # Rows equal in seq are copies, so each draw must equal the stored row of its seq.
    cols = [c for c in draws.columns if c != "draw"]
    stored = {r.seq: tuple(normal(x) for x in r) for r in log.select(*cols).collect()}
    assert all(tuple(normal(x) for x in r[1:]) == stored[r.seq] for r in draws.select("draw", *cols).collect())
    assert rows_of(draws) == rows_of(logs.bootstrap_sample(spark, root, seed=3))


def test_train_test_split_sizes(spark, root):
    split = lifecycle.train_test_split(spark, root)
    n = spark.read.parquet(os.path.join(root, "label_log.parquet")).count()
    test = split.where(F.col("split") == "test").count()
    assert split.count() == n
    assert test == -(-n * 2 // 10)
    assert rows_of(split) == rows_of(lifecycle.train_test_split(spark, root))
