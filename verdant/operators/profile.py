"""Data profiles: presence, numeric summaries, histograms, string statistics.

Every operator takes ``by``, leading group columns (model, window, client),
so one job profiles all groups.  Profiles are long-form frames with one row
per feature (and bucket or value).  Null and NaN are missing for doubles;
null is missing for strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from verdant.functions.columns import is_missing, value_or_null
from verdant.functions.ordering import value_ranks, values_at_ranks

# Hash shards for the first top-k pass over distinct values.
TOP_SHARDS = 64


def feature_type(df: DataFrame, feature: str) -> str:
    """Profile type of a column: FLOAT, INT, STRING (BYTES in schemas)."""
    t = df.schema[feature].dataType
    if isinstance(t, (DoubleType, FloatType)):
        return "FLOAT"
    if isinstance(t, NumericType):
        return "INT"
    if isinstance(t, StringType):
        return "STRING"
    return t.simpleString().upper()


def _missing(df: DataFrame, feature: str):
    t = df.schema[feature].dataType
    if isinstance(t, (DoubleType, FloatType)):
        return is_missing(feature)
    return F.col(feature).isNull()


def long_values(df: DataFrame, features: list[str], by: list[str] = ()) -> DataFrame:
    """Unpivot numeric features to ``by..., feature, value`` with missing values dropped."""
    by = list(by)
    pairs = [
        F.struct(F.lit(f).alias("feature"), value_or_null(F.col(f).cast("double")).alias("value"))
        for f in features
    ]
    return (
        df.select(*by, F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull())
    )


def presence(df: DataFrame, features: list[str], by: list[str] = ()) -> DataFrame:
    """Row count and, per feature, non-missing and missing counts and values per cell.

    Every present scalar cell holds one value, so the per-cell statistics
    are 1 when any cell is present and null otherwise.
    """
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs.append(F.count_if(~_missing(df, f)).alias(f"_p{i}"))
    agg = df.groupBy(*by).agg(*aggs)
    rows = []
    for i, f in enumerate(features):
        p = F.col(f"_p{i}")
        one = F.when(p > 0, F.lit(1)).cast("bigint")
        rows.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(feature_type(df, f)).alias("type"),
                F.col("_n").alias("num_examples"),
                p.alias("num_non_missing"),
                (F.col("_n") - p).alias("num_missing"),
                one.alias("min_num_values"),
                one.alias("max_num_values"),
                F.when(p > 0, F.lit(1.0)).alias("avg_num_values"),
                p.alias("tot_num_values"),
            )
        )
    return agg.select(*by, F.inline(F.array(*rows)))


def numeric_summary(df: DataFrame, features: list[str], by: list[str] = (), median: bool = True) -> DataFrame:
    """Mean, population deviation, min, upper median, max and zero count per feature.

    The median is the value at rank ``n div 2 + 1`` of the sorted
    non-missing values, an exact order statistic computed without sorting a
    whole feature in one task.
    """
    by = list(by)
    vals = long_values(df, features, by)
    stats = vals.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_dev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_if(F.col("value") == 0).alias("num_zeros"),
    )
    # Features with no value at all still get a row.
    feats = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("_ord")) for i, f in enumerate(features)])
    frame = (df.select(*by).distinct() if by else df.sparkSession.range(1)).select(*by, F.inline(feats))
    if median:
        ranked = value_ranks(vals, [*by, "feature"], "value")
        targets = stats.select(*by, "feature", F.lit("median").alias("target"), (F.floor(F.col("n") / 2) + 1).alias("rank"))
        med = values_at_ranks(ranked, [*by, "feature"], "value", targets).select(
            *by, "feature", F.col("value").alias("median")
        )
        stats = stats.join(med, [*by, "feature"], "left")
    else:
        stats = stats.withColumn("median", F.lit(None).cast("double"))
    out = frame.join(stats, [*by, "feature"], "left").select(
        *by,
        "feature",
        "mean",
        "std_dev",
        "min",
        "median",
        "max",
        F.coalesce("num_zeros", F.lit(0)).cast("bigint").alias("num_zeros"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "_ord",
    )
    return out


def bounds(vals: DataFrame, by: list[str] = ()) -> DataFrame:
    """``by..., feature, lo, hi, n`` of long-form values."""
    return vals.groupBy(*by, "feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n")
    )


def equal_width_histogram(
    vals: DataFrame, by: list[str] = (), buckets: int = 10, edges: DataFrame | None = None
) -> DataFrame:
    """Equal-width buckets from each group's min to max, empty buckets kept.

    ``vals`` is long form (``by..., feature, value``, no missing values).  A
    value goes to ``floor((x - min) / w)``, the maximum to the last bucket.
    A constant group has one point bucket with ``low = high``.  Returns
    ``by..., feature, bucket, low, high, sample_count``.
    """
    by = list(by)
    keys = [*by, "feature"]
    b = edges if edges is not None else bounds(vals, by)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(buckets))
    idx = F.when(
        F.col("hi") == F.col("lo"), F.lit(0)
    ).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(buckets - 1))
    ).cast("int")
    # Ungrouped bounds have one row per feature; a shuffle would send all values to a few keys.
    known = b.select(*keys, "lo", "hi")
    counts = (
        vals.join(known if by else F.broadcast(known), keys)
        .groupBy(*keys, idx.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("sample_count"))
    )
    grid = b.select(
        *keys,
        "lo",
        "hi",
        F.explode(
            F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(buckets - 1)))
        ).alias("bucket"),
    )
    return grid.join(counts, [*keys, "bucket"], "left").select(
        *keys,
        F.col("bucket").cast("int").alias("bucket"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + F.col("bucket") * width)
        .alias("low"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
        .when(F.col("bucket") == buckets - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bucket") + 1) * width)
        .alias("high"),
        F.coalesce("sample_count", F.lit(0)).cast("bigint").alias("sample_count"),
    )


def quantile_histogram(vals: DataFrame, by: list[str] = (), buckets: int = 10) -> DataFrame:
    """Equal-mass buckets whose boundaries are observed values.

    Boundary i (0..buckets) is the value at rank ``min(n, i*n div buckets + 1)``
    of the sorted values; each bucket carries ``n / buckets`` rows.
    """
    by = list(by)
    keys = [*by, "feature"]
    ranked = value_ranks(vals, keys, "value")
    totals = ranked.select(*keys, "n").distinct()
    targets = totals.select(
        *keys,
        "n",
        F.explode(F.sequence(F.lit(0), F.lit(buckets))).alias("target"),
    ).select(*keys, "target", F.least(F.col("n"), F.floor(F.col("target") * F.col("n") / buckets) + 1).alias("rank"))
    at = values_at_ranks(ranked, keys, "value", targets)
    lo = at.select(*keys, F.col("target").alias("bucket"), F.col("value").alias("low"))
    hi = at.select(*keys, (F.col("target") - 1).alias("bucket"), F.col("value").alias("high"))
    return (
        lo.join(hi, [*keys, "bucket"])
        .join(totals, keys)
        .select(
            *keys,
            F.col("bucket").cast("int").alias("bucket"),
            "low",
            "high",
            (F.col("n") / F.lit(float(buckets))).alias("sample_count"),
        )
    )


def string_stats(df: DataFrame, features: list[str], by: list[str] = ()) -> DataFrame:
    """Exact distinct count and mean UTF-8 byte length of non-null values."""
    by = list(by)
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    vals = df.select(*by, F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    per_value = vals.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return per_value.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("n_unique"),
        (F.sum(F.octet_length("value") * F.col("cnt")) / F.sum("cnt")).alias("avg_length"),
    )


def value_frequencies(df: DataFrame, features: list[str], by: list[str] = ()) -> DataFrame:
    """``by..., feature, value, frequency`` over non-null string values."""
    by = list(by)
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    return (
        df.select(*by, F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull())
        .groupBy(*by, "feature", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def top_values(freq: DataFrame, by: list[str] = (), k: int = 20) -> DataFrame:
    """The ``k`` most frequent values per feature with 0-based rank.

    Ties are broken by ascending value in binary order.  Distinct values are
    first cut into hash shards and the top ``k`` kept per shard, so a
    feature with very many distinct values is never sorted in one task;
    the final ranking sees at most ``k`` values per shard.
    """
    from pyspark.sql import Window

    by = list(by)
    order = [F.desc("frequency"), F.col("value").cast("binary")]
    shard = F.pmod(F.xxhash64("value"), F.lit(TOP_SHARDS))
    w1 = Window.partitionBy(*by, "feature", "_shard").orderBy(*order)
    w2 = Window.partitionBy(*by, "feature").orderBy(*order)
    return (
        freq.withColumn("_shard", shard)
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= k)
        .withColumn("rank", (F.row_number().over(w2) - 1).cast("int"))
        .where(F.col("rank") < k)
        .drop("_shard", "_r")
    )
