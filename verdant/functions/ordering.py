"""Global order without a single-partition window.

A window ordered over a whole table sends every row to one task.  These
helpers instead cut the leading order key into ranges at approximate
quantiles, number rows within each range with a window partitioned by the
range, and add the sums of all earlier ranges.  Those sums have one row per
group and range and stay in Spark.  The numbering is exact whatever the
quantiles turn out to be, and every size of input takes the same path.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.columns import col
from verdant.session import checkpointed

# Rows per range: small enough that one range sorts comfortably inside one task.
ROWS_PER_RANGE = 2_000_000
KEY_BITS, DIGIT_BITS = 52, 18


def _ranged(df: DataFrame, key: str, rows_per_range: int) -> DataFrame:
    """``df`` with ``_range``, the number of the key range of each row; equal keys share a range."""
    ranges = max(2, -(-df.count() // rows_per_range))
    probs = [i / ranges for i in range(1, ranges)]
    found = df.select(F.percentile_approx(F.col(key).cast("double"), probs, max(10_000, 20 * ranges))).first()[0]
    cuts = sorted({float(c) for c in found or [] if c is not None and math.isfinite(c)}) or [0.0]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *cuts, float("inf")], inputCol="_order_key", outputCol="_range", handleInvalid="keep"
    )
    keyed = bucketizer.transform(df.withColumn("_order_key", F.col(key).cast("double")))
    # Rows without a key come first, as they do in an ascending sort.
    return keyed.withColumn("_range", F.coalesce("_range", F.lit(-1.0))).drop("_order_key")


def _range_sums(keyed: DataFrame, groups: list[str], sums: list[str]) -> DataFrame:
    """One row per group and range: each sum over the group's earlier ranges (``_o<i>``) and over all (``_all<i>``)."""
    totals = keyed.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_s{i}") for i, c in enumerate(sums)])
    every = Window.partitionBy(*groups)
    earlier = every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *groups,
        "_range",
        *[F.coalesce(F.sum(f"_s{i}").over(earlier), F.lit(0)).alias(f"_o{i}") for i in range(len(sums))],
        *[F.sum(f"_s{i}").over(every).alias(f"_all{i}") for i in range(len(sums))],
    )


def dense_positions(
    df: DataFrame,
    order: list[str | Column],
    pos: str = "pos",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``pos``: the 1-based row number in ascending ``order``.

    ``order[0]`` must be a numeric column name; rows equal in it always fall
    into the same range, so ties are ordered by the remaining columns.
    """
    key = order[0]
    assert isinstance(key, str), "the leading order key must be a column name"
    staged = checkpointed(df, df.sparkSession)
    keyed = _ranged(staged, key, rows_per_range).withColumn("_one", F.lit(1))
    within = Window.partitionBy("_range").orderBy(*[col(c) for c in order])
    return (
        keyed.join(_range_sums(keyed, [], ["_one"]), "_range")
        .withColumn(pos, (F.row_number().over(within) + F.col("_o0")).cast("bigint"))
        .select(*[c for c in df.columns if c != pos], pos)
    )


def flag_smallest(df: DataFrame, key: str, k: int, flag: str = "selected") -> DataFrame:
    """Flag exactly ``min(k, n)`` rows with the smallest ``key``.

    ``key`` is a non-negative bigint below 2^52, such as ``hash_bits``.  The
    k-th smallest value is found by radix search: each of three rounds counts
    rows per digit within the current range (a grouped count, at most 262,144
    rows to the driver) and narrows to the digit holding the k-th row.
    Rows below the boundary value are flagged, rows above are not.  Rows at
    the boundary value (repeated keys) are grouped by content and given
    exactly the number of flags still needed, so identical copies may land
    on both sides and the total is exact.
    """
    keys = checkpointed(df.select(key), df.sparkSession)
    n = keys.count()
    if k <= 0 or n == 0:
        return df.withColumn(flag, F.lit(False))
    if k >= n:
        return df.withColumn(flag, F.lit(True))
    kc = F.col(key)
    boundary, bits, below = 0, KEY_BITS, 0
    while bits:
        shift = max(0, bits - DIGIT_BITS)
        in_range = keys.where((kc >= boundary) & (kc < boundary + (1 << bits)))
        counts = in_range.groupBy(F.shiftright(kc - F.lit(boundary), shift).alias("digit")).count().collect()
        for digit, count in sorted((r["digit"], r["count"]) for r in counts):
            if below + count >= k:
                break
            below += count
        boundary, bits = boundary + (digit << shift), shift
    need = k - below
    at = df.where(kc == F.lit(boundary))
    groups = at.groupBy(*df.columns).count().collect()
    total = sum(r["count"] for r in groups)
    if need >= total:
        return df.withColumn(flag, kc <= F.lit(boundary))
    rest = df.where(kc != F.lit(boundary)).withColumn(flag, kc < F.lit(boundary))
    rows = []
    for r in sorted(groups, key=lambda r: repr(tuple(r[c] for c in df.columns))):
        take = min(need, r["count"])
        need -= take
        rows.append(tuple(r[c] for c in df.columns) + (r["count"], take))
    spark = df.sparkSession
    schema = df.schema.add("_copies", "bigint").add("_take", "bigint")
    copies = (
        spark.createDataFrame(rows, schema)
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn(flag, F.col("_i") <= F.col("_take"))
        .select(*df.columns, flag)
    )
    return rest.unionByName(copies)


def value_ranks(
    df: DataFrame,
    groups: list[str],
    value: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Distinct values per group with counts and the number of smaller values.

    Returns ``groups..., value, cnt, below, n``: ``below`` counts rows of the
    group with a strictly smaller value, ``n`` all rows of the group.  Values
    are counted map-side first.  ``groups`` must name at least one column,
    never null.  Nulls must be filtered out beforehand.
    """
    assert groups, "value_ranks needs at least one group column"
    counted = checkpointed(df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt")), df.sparkSession)
    keyed = _ranged(counted, value, rows_per_range)
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(_range_sums(keyed, groups, ["cnt"]), [*groups, "_range"])
        .withColumn("below", (F.coalesce(F.sum("cnt").over(within), F.lit(0)) + F.col("_o0")).cast("bigint"))
        .select(*groups, value, "cnt", "below", F.col("_all0").alias("n"))
    )


def values_at_ranks(ranked: DataFrame, groups: list[str], value: str, targets: DataFrame) -> DataFrame:
    """The value at 1-based ``rank`` for each row of ``targets``.

    ``targets`` has ``groups..., target, rank`` with few rows per group; it is
    broadcast and probed by group, so the ranked values are never shuffled.
    """
    t = targets.alias("t")
    r = ranked.alias("r")
    cond = [F.col(f"r.{g}").eqNullSafe(F.col(f"t.{g}")) for g in groups]
    cond.append(F.col("r.below") < F.col("t.rank"))
    cond.append(F.col("t.rank") <= F.col("r.below") + F.col("r.cnt"))
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    return r.join(F.broadcast(t), on).select(
        *[F.col(f"t.{g}").alias(g) for g in groups], F.col("t.target"), F.col(f"r.{value}").alias(value)
    )


def prefix_sums(
    df: DataFrame,
    groups: list[str],
    order: str,
    sums: list[str],
    descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows earlier in ``order`` within the group.

    ``df`` holds one row per group and distinct ``order`` value (aggregate
    first); group columns are never null.  The window runs per group and
    range of ``order``, so no task sorts a whole group.
    """
    key = F.col(order)
    staged = checkpointed(df, df.sparkSession)
    keyed = _ranged(staged, order, rows_per_range)
    if descending:
        keyed = keyed.withColumn("_range", -F.col("_range"))
    within = (
        Window.partitionBy(*groups, "_range")
        .orderBy(key.desc() if descending else key.asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(_range_sums(keyed, groups, sums), [*groups, "_range"])
        .withColumns({f"{c}_before": F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_o{i}") for i, c in enumerate(sums)})
        .select(*df.columns, *[f"{c}_before" for c in sums])
    )
