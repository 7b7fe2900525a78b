"""Running totals within groups of any size.

A window over a group runs in one task, which fails when one source or shard
holds a third of all rows.  Here each group is cut into buckets by a hash of
the row's key: bucket sums give every bucket its start, and only the rows of
one bucket meet in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one bucket holds on average.
BUCKET_ROWS = 16_384


def bucket_of(rows: int, *keys: str) -> Column:
    """Bucket of a row among as many as ``rows`` rows fill."""
    return F.pmod(F.xxhash64(*keys), F.lit(max(1, -(-rows // BUCKET_ROWS)))).cast("int")


def running_total(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: str, name: str, sums: DataFrame | None = None) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before each in its group.

    Rows are ordered by ``bucket`` and then by ``order``; ``group`` columns are
    never null.  ``sums`` may give the known ``_sum`` of each group and bucket;
    its other columns are joined to the rows.
    """
    if sums is None:
        sums = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, [*group, bucket])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_start")
    )
