"""Labelled CSV files whose header line may be absent.

A folder of part files, as Spark writes them, counts as one file: its parts
follow each other by name.  Each file is read as text lines; a file or part has
a header exactly when its first line's first cell is the first declared feature
name.  Lines are parsed with ``from_csv`` (quotes honoured, surrounding white
space kept) and numbered per file among non-blank data lines.  Numbering is
exact without moving any line: lines are numbered where they are read, within
each input split, and each split's offset is a prefix sum over the per-split
counts, a table with one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The last part of the path of a file that is only a part of its folder.
PART_FILE = "/part-[0-9]+[^/]*$"


def read_labelled_csv(spark: SparkSession, paths: list[str], x_headers: list[str], y_header: str) -> DataFrame:
    """``file, line, <x_headers> double, <y_header> string`` for every data line."""
    names = [*x_headers, y_header]
    schema = ", ".join(f"`{n}` string" for n in names)
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_part"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("_line"),
    )
    # The first line of each file or part decides whether it has a header.
    firsts = (
        lines.groupBy("_part")
        .agg(F.min_by(F.struct("_block", "_id"), F.struct("_block", "_id")).alias("_first"), F.min_by("_line", F.struct("_block", "_id")).alias("_head"))
        .select(
            "_part",
            F.col("_first._block").alias("_hblock"),
            F.col("_first._id").alias("_hid"),
            (F.from_csv(F.col("_head"), schema).getField(names[0]) == F.lit(x_headers[0])).alias("_has_header"),
        )
    )
    is_header = F.coalesce(F.col("_has_header"), F.lit(False)) & (F.col("_block") == F.col("_hblock")) & (
        F.col("_id") == F.col("_hid")
    )
    data = (
        lines.join(F.broadcast(firsts), "_part")
        .where(~is_header & (F.trim(F.col("_line")) != ""))
        .select("_part", "_block", "_line")
        # The lines of a split stay together and in order, so these numbers have no gaps within it.
        .withColumn("_n", F.monotonically_increasing_id())
    )
    splits = data.groupBy("_part", "_block").agg(F.count(F.lit(1)).alias("_c"), F.min("_n").alias("_start"))
    splits = splits.withColumn("file", F.regexp_replace("_part", PART_FILE, ""))
    before = Window.partitionBy("file").orderBy("_part", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    numbered = data.join(F.broadcast(offsets), ["_part", "_block"]).withColumn(
        "line", (F.col("_n") - F.col("_start") + F.col("_off") + 1).cast("bigint")
    )
    cells = F.from_csv(F.col("_line"), schema)
    return numbered.select(
        "file",
        "line",
        *[cells.getField(x).try_cast("double").alias(x) for x in x_headers],
        cells.getField(y_header).alias(y_header),
    )
