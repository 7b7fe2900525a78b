"""Known-answer and brute-force checks of profiling, distances, scaling,
ordering, splitting and scoring operators on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.functions.ordering import dense_positions, flag_smallest, prefix_sums, value_ranks
from verdant.operators import  scaling, training
from verdant.operators.profile import equal_width_histogram, long_values, numeric_summary
from verdant.operators.scaling import from_statistics
from verdant.operators.scoring import LinearModel
from verdant.plans.logs import count_windows_of, union_splits


def hist(spark, rows):
    return spark.createDataFrame(
        [("f", i, float(lo), float(hi), c) for i, (lo, hi, c) in enumerate(rows)],
        "feature string, bucket int, low double, high double, sample_count bigint",
    )


def test_numeric_summary_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    r = numeric_summary(df, ["x"]).first()
    assert r.median == 3.0
    assert r.std_dev == pytest.approx(1.118034, abs=1e-6)
    assert r.mean == pytest.approx(2.5)
    assert r.n == 4


def test_all_null_feature_still_has_a_row(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    rows = {r.feature: r for r in numeric_summary(df, ["x", "y"]).collect()}
    assert rows["x"].n == 0 and rows["x"].mean is None
    assert rows["y"].n == 2


def test_equal_width_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    xs = rng.normal(size=500).round(3)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = equal_width_histogram(long_values(df, ["x"])).orderBy("bucket").collect()
    counts, _ = np.histogram(xs, bins=10, range=(xs.min(), xs.max()))
    assert [r.sample_count for r in got] == counts.tolist()


def test_constant_column_is_one_point_bucket(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    got = equal_width_histogram(long_values(df, ["x"])).collect()
    assert [(r.low, r.high, r.sample_count) for r in got] == [(2.0, 2.0, 2)]


def test_min_max_and_standard_scalers(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    mm = scaling.fit(train, ("x", "c"), "min-max")
    out = mm.transform(spark.createDataFrame([(4.0, 5.0)], "x double, c double")).first()
    assert out.x == pytest.approx(1.5)
    assert out.c == 0.0
    st = scaling.fit(train, ("x",), "standardization")
    got = [r.x for r in st.transform(train.select("x")).orderBy("x").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_clipped_scaler_ignores_impossible_values(spark):
    rows = [(float(x),) for x in range(1000)] + [(-1e6,), (1e6,)]
    scaler = scaling.fit(spark.createDataFrame(rows, "x double"), ("x",), "clipped-min-max")
    odd = spark.createDataFrame([(-1e6,), (500.0,), (1e6,), (None,), (float("nan"),)], "x double")
    got = [r.x for r in scaler.transform(odd).collect()]
    assert got[0] == 0.0 and got[2] == 1.0 and got[3] is None and math.isnan(got[4])
    assert got[1] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize("rows_per_range", [7, 90, 10_000])
def test_ranks_and_prefix_sums_at_several_range_sizes(spark, rows_per_range):
    rng = np.random.default_rng(5)
    rows = [(int(g), int(v)) for g, v in rng.integers(0, [3, 80], (600, 2))]
    df = spark.createDataFrame(rows, "g long, v long")
    for r in value_ranks(df, ["g"], "v", rows_per_range).collect():
        own = [v for g, v in rows if g == r.g]
        assert (r.cnt, r.below, r.n) == (own.count(r.v), sum(v < r.v for v in own), len(own))
    counts = df.groupBy("g", "v").count()
    for r in prefix_sums(counts, ["g"], "v", ["count"], descending=True, rows_per_range=rows_per_range).collect():
        assert r.count_before == sum(g == r.g and v > r.v for g, v in rows)


def test_dense_positions_across_ranges(spark):
    rng = np.random.default_rng(11)
    keys = rng.integers(0, 1000, 3000)
    df = spark.createDataFrame([(int(k), i) for i, k in enumerate(keys)], "k long, i long")
    got = dense_positions(df, ["k", "i"], rows_per_range=400).select("k", "i", "pos").collect()
    expected = {(int(k), i): p + 1 for p, (k, i) in enumerate(sorted((int(k), i) for i, k in enumerate(keys)))}
    assert {(r.k, r.i): r.pos for r in got} == expected


def test_flag_smallest_is_exact(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "i long, key long")
    flagged = flag_smallest(df, "key", 37, flag="sel")
    picked = sorted(r.key for r in flagged.where("sel").collect())
    assert picked == sorted((i * 7919) % 1000 for i in range(1000))[:37]


def test_seeded_split_sizes_and_determinism(spark):
    df = spark.createDataFrame([(i % 50, float(i)) for i in range(150)], "a long, b double")
    s1 = training.seeded_split(df, 1, 0.2)
    s2 = training.seeded_split(df.repartition(7), 1, 0.2)
    assert s1.where("split = 'test'").count() == 30
    assert s1.where("split = 'train'").count() == 120
    key = ["a", "b", "split"]
    assert sorted(s1.select(*key).collect()) == sorted(s2.select(*key).collect())


def test_count_windows_with_offset(spark):
    log = spark.range(1, 2201).select(F.col("id").alias("pos"), (F.col("id") * 10).alias("seq"))
    got = [(r.start_pos, r.end_pos) for r in count_windows_of(log, 1000, 150).orderBy("window_id").collect()]
    assert got == [(151, 1150), (1151, 2150)]
    small = spark.range(1, 451).select(F.col("id").alias("pos"), F.col("id").alias("seq"))
    got = [(r.start_pos, r.end_pos) for r in count_windows_of(small, 200, 0).orderBy("window_id").collect()]
    assert got == [(1, 200), (201, 400)]


def test_union_splits_by_name_keeps_duplicates(spark):
    train = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    test = spark.createDataFrame([("b", 2)], "v string, k long")
    got = sorted(tuple(r) for r in union_splits(train, test).collect())
    assert got == [(1, "a", "train"), (1, "a", "train"), (2, "b", "test")]


def softmax_rows(x, model):
    z = np.array(model.intercepts) + np.array(model.weights) @ x
    e = np.exp(z - z.max())
    return e / e.sum()


def test_linear_model_matches_numpy(spark):
    stats = {f: {"min": 0.0, "max": 2.0, "mean": 1.0, "std": 0.5} for f in ("a", "b")}
    model = LinearModel(
        model_id=1,
        classes=("x", "y", "z"),
        scaler=from_statistics("min-max", stats, ("a", "b")),
        intercepts=(0.1, -0.2, 0.0),
        weights=((1.0, -1.0), (0.5, 0.5), (-2.0, 1.5)),
    )
    rows = [(0.0, 1.0), (2.0, 0.0), (1.0, 1.0), (None, 1.0), (float("nan"), 0.0), (1e3, -1e3)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = model.predict(df).collect()
    for (a, b), r in zip(rows, got):
        if a is None or b is None or math.isnan(a) or math.isnan(b):
            assert r.probabilities is None and r.classes is None
            continue
        p = softmax_rows((np.array([a, b]) - 0.0) / 2.0, model)
        assert r.probabilities == pytest.approx(p.tolist(), abs=1e-12)
        assert r.classes == model.classes[int(np.argmax(p))]


def test_tied_probabilities_pick_the_first_class(spark):
    stats = {"a": {"min": 0.0, "max": 1.0, "mean": 0.0, "std": 1.0}}
    model = LinearModel(1, ("x", "y"), from_statistics("min-max", stats, ("a",)), (0.0, 0.0), ((0.0,), (0.0,)))
    r = model.predict(spark.createDataFrame([(0.3,)], "a double")).first()
    assert r.probabilities == [0.5, 0.5]
    assert r.classes == "x"
