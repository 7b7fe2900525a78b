"""Profiling jobs over the serving inputs and the label log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import present, value_or_null
from verdant.operators import profile
from verdant.plans.common import Tables
from verdant.tables import FEATURES, LABEL, training_rows

PRESENCE_COLUMNS = [*FEATURES, "client_key", "tags"]


def profile_presence(spark: SparkSession, root: str) -> DataFrame:
    """Row count, non-missing and missing counts, and values per cell per column."""
    return profile.presence(Tables(spark, root).input_log, PRESENCE_COLUMNS)


def _presence_sql() -> str:
    parts = []
    for c in PRESENCE_COLUMNS:
        num = c in FEATURES
        miss = f"({c} IS NULL OR isnan({c}))" if num else f"{c} IS NULL"
        parts.append(
            f"SELECT '{c}' AS feature, '{'FLOAT' if num else 'STRING'}' AS type, count(*) AS num_examples, "
            f"count(*) FILTER (WHERE NOT {miss}) AS num_non_missing, count(*) FILTER (WHERE {miss}) AS num_missing, "
            f"CASE WHEN count(*) FILTER (WHERE NOT {miss}) > 0 THEN 1 END::BIGINT AS min_num_values, "
            f"CASE WHEN count(*) FILTER (WHERE NOT {miss}) > 0 THEN 1 END::BIGINT AS max_num_values, "
            f"CASE WHEN count(*) FILTER (WHERE NOT {miss}) > 0 THEN 1.0 END::DOUBLE AS avg_num_values, "
            f"count(*) FILTER (WHERE NOT {miss}) AS tot_num_values FROM input_log"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_PRESENCE_SQL = _presence_sql()


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population deviation, min, upper median, max and zeros per feature."""
    s = profile.numeric_summary(Tables(spark, root).input_log, list(FEATURES))
    return s.select("feature", "mean", "std_dev", "min", "median", "max", "num_zeros")


def _long_sql(table: str, features=FEATURES) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, {f} AS value FROM {table} WHERE {f} IS NOT NULL AND NOT isnan({f})" for f in features
    )


PROFILE_NUMERIC_SQL = f"""
WITH v AS ({_long_sql('input_log')}),
r AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rk,
             count(*) OVER (PARTITION BY feature) AS n FROM v),
f(feature) AS (VALUES {', '.join(f"('{f}')" for f in FEATURES)})
SELECT f.feature, avg(value) AS mean, stddev_pop(value) AS std_dev, min(value) AS min,
  max(value) FILTER (WHERE rk = n // 2 + 1) AS median, max(value) AS max,
  count(*) FILTER (WHERE value = 0) AS num_zeros
FROM f LEFT JOIN r USING (feature) GROUP BY f.feature
"""


def histogram_equal_width(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width buckets per feature with exact counts, empty ones kept."""
    vals = profile.long_values(Tables(spark, root).input_log, list(FEATURES))
    return profile.equal_width_histogram(vals)


HISTOGRAM_EQUAL_WIDTH_SQL = f"""
WITH v AS ({_long_sql('input_log')}),
b AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY feature),
g AS (SELECT b.*, unnest(CASE WHEN hi = lo THEN [0] ELSE range(0, 10) END) AS bucket FROM b),
c AS (SELECT v.feature, CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.value - b.lo) / ((b.hi - b.lo) / 10.0)), 9) END::INTEGER AS bucket,
             count(*) AS cnt FROM v JOIN b USING (feature) GROUP BY ALL)
SELECT g.feature, g.bucket::INTEGER AS bucket,
  CASE WHEN hi = lo THEN lo ELSE lo + g.bucket * ((hi - lo) / 10.0) END AS low,
  CASE WHEN hi = lo OR g.bucket = 9 THEN hi ELSE lo + (g.bucket + 1) * ((hi - lo) / 10.0) END AS high,
  coalesce(c.cnt, 0)::BIGINT AS sample_count
FROM g LEFT JOIN c ON c.feature = g.feature AND c.bucket = g.bucket
"""


def histogram_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-mass buckets per feature with observed decile boundaries."""
    vals = profile.long_values(Tables(spark, root).input_log, list(FEATURES))
    return profile.quantile_histogram(vals)


HISTOGRAM_QUANTILE_SQL = f"""
WITH v AS ({_long_sql('input_log')}),
r AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rk,
             count(*) OVER (PARTITION BY feature) AS n FROM v),
t AS (SELECT DISTINCT feature, n FROM r),
e AS (SELECT t.feature, t.n, i.i AS idx, least(t.n, (i.i * t.n) // 10 + 1) AS rk FROM t, range(0, 11) i(i)),
ev AS (SELECT e.feature, e.n, e.idx, r.value FROM e JOIN r ON r.feature = e.feature AND r.rk = e.rk)
SELECT a.feature, a.idx::INTEGER AS bucket, a.value AS low, b.value AS high, a.n / 10.0 AS sample_count
FROM ev a JOIN ev b ON a.feature = b.feature AND b.idx = a.idx + 1
"""


def histogram_value_count(spark: SparkSession, root: str) -> DataFrame:
    """Decile buckets of the number of probabilities per scored row."""
    scored = Tables(spark, root).scored_rows.where(F.col("probabilities").isNotNull())
    vals = scored.select(F.lit("probabilities").alias("feature"), F.size("probabilities").cast("double").alias("value"))
    hist = profile.quantile_histogram(vals)
    counts = vals.agg(F.min("value").cast("bigint").alias("min_num_values"), F.max("value").cast("bigint").alias("max_num_values"))
    return hist.join(F.broadcast(counts.withColumn("feature", F.lit("probabilities"))), "feature").select(
        "bucket", "low", "high", "sample_count", "min_num_values", "max_num_values"
    )


HISTOGRAM_VALUE_COUNT_SQL = """
WITH v AS (SELECT len(probabilities)::DOUBLE AS value FROM scored_rows WHERE probabilities IS NOT NULL),
r AS (SELECT value, row_number() OVER (ORDER BY value) AS rk, count(*) OVER () AS n FROM v),
e AS (SELECT i.i AS idx, least(n, (i.i * n) // 10 + 1) AS rk, n FROM (SELECT DISTINCT n FROM r), range(0, 11) i(i)),
ev AS (SELECT e.idx, e.n, r.value FROM e JOIN r USING (rk))
SELECT a.idx::INTEGER AS bucket, a.value AS low, b.value AS high, a.n / 10.0 AS sample_count,
  (SELECT min(value) FROM v)::BIGINT AS min_num_values, (SELECT max(value) FROM v)::BIGINT AS max_num_values
FROM ev a JOIN ev b ON b.idx = a.idx + 1
"""


def _string_inputs(t: Tables) -> DataFrame:
    """species of the label log and client_key of the input log, as one long frame."""
    sp = t.label_log.select(F.lit("species").alias("feature"), F.col("species").alias("value"))
    ck = t.input_log.select(F.lit("client_key").alias("feature"), F.col("client_key").alias("value"))
    return sp.unionByName(ck).where(F.col("value").isNotNull())


def profile_string(spark: SparkSession, root: str) -> DataFrame:
    """Distinct count and mean UTF-8 byte length of species and client_key."""
    vals = _string_inputs(Tables(spark, root))
    per_value = vals.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return per_value.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_unique"),
        (F.sum(F.octet_length("value") * F.col("cnt")) / F.sum("cnt")).alias("avg_length"),
    )


PROFILE_STRING_SQL = """
SELECT 'species' AS feature, count(DISTINCT species) AS n_unique, avg(octet_length(encode(species))) AS avg_length
FROM label_log WHERE species IS NOT NULL
UNION ALL
SELECT 'client_key', count(DISTINCT client_key), avg(octet_length(encode(client_key))) FROM input_log WHERE client_key IS NOT NULL
"""


def top_values(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 most frequent species and client keys with counts and ranks."""
    vals = _string_inputs(Tables(spark, root))
    freq = vals.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency"))
    return profile.top_values(freq, k=k).select("feature", "value", "frequency", "rank")


TOP_VALUES_SQL = """
WITH v AS (
  SELECT 'species' AS feature, species AS value FROM label_log WHERE species IS NOT NULL
  UNION ALL SELECT 'client_key', client_key FROM input_log WHERE client_key IS NOT NULL
), f AS (SELECT feature, value, count(*) AS frequency FROM v GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, encode(value)) - 1)::INTEGER AS rank FROM f)
SELECT feature, value, frequency, rank FROM r WHERE rank < 20
"""

COMPARE_STATS = ("num_examples", "num_missing", "mean", "std_dev", "min", "max")


def _side_stats(df: DataFrame, side: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(FEATURES):
        v = value_or_null(F.col(f))
        aggs += [
            F.count_if(~present(f)).alias(f"_m{i}"),
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_pop(v).alias(f"_sd{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
        ]
    cells = []
    for i, f in enumerate(FEATURES):
        vals = {
            "num_examples": F.col("_n"),
            "num_missing": F.col(f"_m{i}"),
            "mean": F.col(f"_mean{i}"),
            "std_dev": F.col(f"_sd{i}"),
            "min": F.col(f"_min{i}"),
            "max": F.col(f"_max{i}"),
        }
        for s in COMPARE_STATS:
            cells.append(F.struct(F.lit(f).alias("feature"), F.lit(s).alias("statistic"), vals[s].cast("double").alias(side)))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def profile_compare(spark: SparkSession, root: str) -> DataFrame:
    """Training and serving profiles side by side with their differences."""
    t = Tables(spark, root)
    train = _side_stats(training_rows(t.label_log), "train_value")
    serving = _side_stats(t.input_log, "serving_value")
    return train.join(serving, ["feature", "statistic"], "full").select(
        "feature", "statistic", "train_value", "serving_value",
        (F.col("serving_value") - F.col("train_value")).alias("difference"),
    )


def class_pair_density(spark: SparkSession, root: str, buckets: int = 10) -> DataFrame:
    """Grid counts of every ordered feature pair by class: a scatter matrix as a table.

    Each feature's range comes from the label log values of rows where the
    pair is complete; ranges are per (x, y) pair and computed in one pass.
    """
    t = Tables(spark, root)
    ll = t.label_log.where(F.col("species").isNotNull())
    pairs = [(x, y) for x in FEATURES for y in FEATURES if x != y]
    structs = [
        F.struct(
            F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"),
            F.col(x).alias("vx"), F.col(y).alias("vy"),
        )
        for x, y in pairs
    ]
    cells = (
        ll.select("species", F.inline(F.array(*structs)))
        .where(present("vx") & present("vy"))
    )
    # Feature ranges over the labelled rows where the pair is complete.
    rng = cells.groupBy("feature_x", "feature_y").agg(
        F.min("vx").alias("x_lo"), F.max("vx").alias("x_hi"), F.min("vy").alias("y_lo"), F.max("vy").alias("y_hi")
    )

    def bucket(v, lo, hi):
        w = (F.col(hi) - F.col(lo)) / F.lit(float(buckets))
        return F.when(F.col(hi) == F.col(lo), F.lit(0)).otherwise(
            F.least(F.floor((F.col(v) - F.col(lo)) / w), F.lit(buckets - 1))
        ).cast("int")

    return (
        cells.join(F.broadcast(rng), ["feature_x", "feature_y"])
        .groupBy("species", "feature_x", "feature_y", bucket("vx", "x_lo", "x_hi").alias("bucket_x"), bucket("vy", "y_lo", "y_hi").alias("bucket_y"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def class_feature_density(spark: SparkSession, root: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of each feature within each class on a 50-point grid.

    Bandwidth ``s * n^(-1/5)`` with the population deviation.  Equal values are
    counted first, and the grid is exploded for each different value only.
    """
    t = Tables(spark, root)
    ll = t.label_log
    vals = profile.long_values(ll.where(F.col("species").isNotNull()), list(FEATURES), ["species"])
    counted = vals.groupBy("species", "feature", "value").agg(F.count("*").alias("times"))
    grid_rng = vals.groupBy("feature").agg(
        F.min("value").alias("g_lo"), F.max("value").alias("g_hi")
    )
    groups = vals.groupBy("species", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_pop("value").alias("s")
    ).where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    step = (F.col("g_hi") - F.col("g_lo")) / F.lit(float(points - 1))
    kern = F.lit(1.0 / math.sqrt(2 * math.pi))
    return (
        counted.join(groups, ["species", "feature"])
        .join(F.broadcast(grid_rng), "feature")
        .select("species", "feature", "value", "times", "n", "h", "g_lo", "g_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("grid", F.when(F.col("point") == points - 1, F.col("g_hi")).otherwise(F.col("g_lo") + F.col("point") * step))
        .groupBy("species", "feature", "point", "grid", "h", "n")
        .agg((F.sum(F.col("times") * F.exp(-F.pow((F.col("grid") - F.col("value")) / F.col("h"), 2) / 2)) / F.col("n")).alias("_k"))
        .select("species", "feature", F.col("point").cast("int"), "grid", (F.col("_k") * kern / F.col("h")).alias("density"))
    )


def approx_profile(spark: SparkSession, root: str, relative_error: float = 0.005) -> DataFrame:
    """Sketch-based deciles and distinct counts of the serving inputs.

    ``approx_count_distinct`` (HyperLogLog++, 2% relative deviation) and
    ``percentile_approx`` (rank error below ``relative_error * n``) merge
    per-partition sketches, so the profile costs one pass at any size.
    """
    il = Tables(spark, root).input_log
    probs = [i / 10 for i in range(1, 10)]
    accuracy = int(1 / relative_error)
    aggs = []
    for i, f in enumerate(FEATURES):
        v = value_or_null(F.col(f))
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.approx_count_distinct(v, 0.02).alias(f"_d{i}"),
            F.percentile_approx(v, probs, accuracy).alias(f"_q{i}"),
        ]
    strings = ("client_key", "tags")
    for i, c in enumerate(strings):
        aggs += [F.count(c).alias(f"_sn{i}"), F.approx_count_distinct(c, 0.02).alias(f"_sd{i}")]
    agg = il.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"), F.col(f"_n{i}").alias("n_values"),
            F.col(f"_d{i}").alias("approx_distinct"), F.col(f"_q{i}").alias("deciles"),
        )
        for i, f in enumerate(FEATURES)
    ] + [
        F.struct(
            F.lit(c).alias("feature"), F.col(f"_sn{i}").alias("n_values"),
            F.col(f"_sd{i}").alias("approx_distinct"), F.lit(None).cast("array<double>").alias("deciles"),
        )
        for i, c in enumerate(strings)
    ]
    return agg.select(F.inline(F.array(*rows)))
