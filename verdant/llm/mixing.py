"""Mixing sources to target weights along a training curriculum.

Each source has a weight schedule over training time, which runs from 0 to 1:
its weight rises or falls linearly around its mean.  The integral of the
schedule says what share of a source's words is due by any moment.  Its
documents stand in a fixed random order, and inverting the integral at the
number of words before a document gives the moment at which it is due.  Sorting
by these positions interleaves all sources as scheduled.  A source whose
demand exceeds its words is read again from the start.

Everything is DataFrame expressions.  The running word count of a source is
summed over buckets, so one source may hold most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.positions import bucket_of, running_total
from verdant.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_passes: float) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row for each source: ``_none`` (whether it is null),
    ``_name`` and ``source_size``.  Sources in code point order, null last, get
    ``weights`` in turn, and together ``share`` times all words.  A target
    stops at ``most_passes`` times its source's size; the excess goes to the
    others by weight.  Adds ``_rank`` and ``target``.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("_rank", F.row_number().over(Window.orderBy("_none", "_name")) - 1)
        .withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * float(most_passes))
        .withColumn("_total", F.sum("source_size").over(every) * float(share))
    )
    # With the sources in order of how soon they are full, the full ones come first.
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    full = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("_level", (F.col("_total") - full) / rest)
    common = F.max(F.when(F.col("_cap") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(every)
    return (
        level.withColumn("_common", common)
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_common") * F.col("_weight")), F.col("_cap")))
        .drop("_weight", "_cap", "_total", "_level", "_common")
    )


def _moment(share: Column, ramp: Column) -> Column:
    """When ``share`` of a source is due, if its weight goes from 1 - ramp to 1 + ramp times its mean.

    By time t the share (1 - ramp) t + ramp t^2 is due; this is the inverse.
    """
    level = 1 - ramp
    return 2 * share / (level + F.sqrt(level * level + 4 * ramp * share))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_passes: int = 2,
    ramps: Sequence[float] = (-0.5, 0.0, 0.5),
) -> DataFrame:
    """``docs`` with what the mix takes of each document, and when.

    Adds ``size`` (words), ``source_size``, ``target`` (words taken of the
    source), ``taken`` (words taken of the document, repeats counted) and
    ``positions``, the moment of each pass over the document.  The words taken
    of a source are its target rounded down: the document in which the demand
    ends is taken in part.  ``ramps`` (above -1, below 1) say how the sources'
    weights change, in the order of ``weights``.

    Reruns agree.  A null text has no words.  A null source is a source.  Rows
    that repeat a ``doc_id`` are documents of their own.  Columns of ``docs``
    with the names of added ones are replaced.
    """
    added = ["size", "source_size", "target", "taken", "positions"]
    rows = (
        docs.drop(*added)
        .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_none", F.col("source").isNull())
        .withColumn("_name", F.coalesce("source", F.lit("")))
        .withColumn("_bucket", bucket_of(docs.count(), "doc_id"))
    )
    group = ["_none", "_name"]
    sums = checkpointed(rows.groupBy(*group, "_bucket").agg(F.sum("size").alias("_sum")), spark)
    targets = source_targets(sums.groupBy(*group).agg(F.sum("_sum").alias("source_size")), weights, share, most_passes)
    # Each bucket carries its source's target along, so no join meets a whole source in one task.
    sums = sums.join(targets, group)
    draw = F.xxhash64("doc_id", F.lit("mix"))
    placed = running_total(rows.withColumn("_draw", draw), group, "_bucket", ["_draw", "doc_id", "size"], "size", "_before", sums)
    ramp = F.element_at(F.array(*map(F.lit, map(float, ramps))), (F.col("_rank") % len(ramps) + 1).cast("int"))
    words = F.floor("target")

    def due(number: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), words - number * F.col("source_size") - F.col("_before")))

    passes = F.filter(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda k: due(k) > 0)
    return (
        placed.withColumn("taken", sum((due(F.lit(k)) for k in range(1, most_passes)), due(F.lit(0))).cast("long"))
        .withColumn(
            "positions",
            F.transform(passes, lambda k: _moment((k * F.col("source_size") + F.col("_before")) / F.col("target"), ramp)),
        )
        .select(*(c for c in docs.columns if c not in added), *added)
    )


def each_pass(mixed: DataFrame) -> DataFrame:
    """One row for each pass over a document, with its ``position``.

    The document in which a source's demand ends is kept whole.
    """
    return mixed.select("*", F.explode("positions").alias("position")).drop("positions")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``each_pass``, range-sorted by position."""
    return each_pass(mixed).orderBy("position", "doc_id")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document in ``root``, by first position."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(spark, docs).withColumn("position", F.get("positions", F.lit(0)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")
