"""A stored profile of the serving inputs that every batch extends.

The profile counts how often each value of a feature occurs for a client in a
month.  Such counts add up, so it does not matter how the inputs were cut into
batches, and means, deviations and medians follow from them exactly.  Measured
features have few different values, so the counts stay small; a feature whose
values hardly repeat would take one row for each of them.

An input that is read again must not count again.  Its ``seq`` is looked up in
the stored ones, but only in files that reach into the batch's own range:
``seq`` grows with arrival, so old files are skipped by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.functions.columns import value_or_null
from verdant.functions.ordering import prefix_sums
from verdant.session import checkpointed, run_folder
from verdant.streaming.inference import BATCH, earlier_batches, stream_source, table_glob, write_batch_partition
from verdant.tables import FEATURES

COUNTS = "client_key string, month timestamp_ntz, feature string, value double, n bigint"
#: What a row of the report is about: which of client and month it splits by.
LEVELS = ((True, True), (True, False), (False, True), (False, False))


def extend_profile(batch: DataFrame, out: str, batch_id: int) -> None:
    """Add the inputs of ``batch`` that are not in the profile under ``out`` yet.

    Running the same ``batch_id`` again replaces what it wrote before.
    """
    spark = batch.sparkSession
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return
    seen = earlier_batches(spark, f"{out}/seen", batch_id, f"seq bigint, {BATCH} bigint").where(F.col("seq").between(low, high))
    inputs = batch.select("seq", "client_key", "logged_at", *FEATURES).dropDuplicates(["seq"])
    fresh = checkpointed(inputs.join(seen.select("seq"), "seq", "left_anti"), spark)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), value_or_null(f).alias("value")) for f in FEATURES])
    month = F.date_trunc("month", "logged_at").cast("timestamp_ntz").alias("month")
    counts = fresh.select("client_key", month, F.inline(cells)).groupBy("client_key", "month", "feature", "value").agg(F.count("*").alias("n"))
    write_batch_partition(counts, f"{out}/counts", batch_id)
    write_batch_partition(fresh.select("seq"), f"{out}/seen", batch_id)


def profile_report(spark: SparkSession, out: str) -> DataFrame:
    """The stored profile by client and month, by client, by month and as a whole.

    ``client_key`` and ``month`` are null where a row does not split by them.
    Reads the stored counts only.  The median is the upper one.
    """
    counts = earlier_batches(spark, f"{out}/counts", 2**62, f"{COUNTS}, {BATCH} bigint")
    # A level without a client or a month holds a fixed value in its place, as null keys don't join.
    client, month = F.col("client_key"), F.col("month")
    levels = [
        F.struct(
            F.lit(by_client).alias("by_client"), F.lit(by_month).alias("by_month"),
            (client if by_client else F.lit("")).alias("client_key"),
            (month if by_month else F.lit("1970-01-01").cast("timestamp_ntz")).alias("month"),
        )
        for by_client, by_month in LEVELS
    ]
    keys = ["by_client", "by_month", "client_key", "month", "feature"]
    merged = counts.select(F.inline(F.array(*levels)), "feature", "value", "n").groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    merged = checkpointed(merged, spark)
    n, v = F.col("n"), F.col("value")
    sums = merged.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(v.isNull(), n).otherwise(0)).alias("n_missing"),
        (F.sum(v * n) / F.sum(F.when(v.isNotNull(), n))).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    present, rank = F.col("n_rows") - F.col("n_missing"), F.floor((F.col("n_rows") - F.col("n_missing")) / 2) + 1
    is_median = (F.col("n_before") < rank) & (rank <= F.col("n_before") + n)
    ranked = prefix_sums(merged.where(v.isNotNull()), keys, "value", ["n"]).join(sums.select(*keys, "n_rows", "n_missing", "mean"), keys)
    spread = ranked.groupBy(*keys).agg(
        F.sqrt(F.sum(n * (v - F.col("mean")) ** 2 / present)).alias("std_dev"), F.max(F.when(is_median, v)).alias("median")
    )
    return sums.join(spread, keys, "left").select(
        F.when(F.col("by_client"), client).alias("client_key"), F.when(F.col("by_month"), month).alias("month"),
        "feature", "n_rows", "n_missing", "mean", "std_dev", "min", "max", "median",
    )


def start_profile_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Start extending the profile under ``out`` with the inputs arriving under ``source``."""
    writer = stream_source(spark, source, None, max_files).writeStream.foreachBatch(lambda batch, i: extend_profile(batch, out, i))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the input log of ``root`` by client and month, built up from the batches that arrive."""
    folder = run_folder(spark, "profile_history")
    start_profile_stream(spark, table_glob(root, "input_log"), f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return profile_report(spark, f"{folder}/out")


# Reference SQL for tests: the same levels straight from the input log.
PROFILE_HISTORY_SQL = f"""
WITH log AS (SELECT DISTINCT seq, client_key, date_trunc('month', logged_at)::TIMESTAMP AS month, {", ".join(FEATURES)} FROM input_log),
cells AS (FROM log UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(FEATURES)}))),
clean AS (SELECT client_key, month, feature, CASE WHEN NOT isnan(x) THEN x END AS x FROM cells)
SELECT client_key, month, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_pop(x) AS std_dev,
  min(x) AS min, max(x) AS max, list_sort(list(x) FILTER (WHERE x IS NOT NULL))[count(x) // 2 + 1] AS median
FROM clean GROUP BY GROUPING SETS ((client_key, month, feature), (client_key, feature), (month, feature), (feature))
"""
