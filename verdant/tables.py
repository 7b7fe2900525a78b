"""Table names, column roles and loading helpers for the serving domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The four numeric inputs of the flower classifier, in declared order.
FEATURES: tuple[str, ...] = ("sepal_length", "sepal_width", "petal_length", "petal_width")
# The label column of labelled tables.
LABEL = "species"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse rows identical in every column (replays) into one.

    Spark hashes all columns and combines map-side, so copies are dropped
    before the shuffle carries them.
    """
    return df.dropDuplicates()


def training_rows(label_log: DataFrame) -> DataFrame:
    """Seed rows of the label log: the original labelled training table."""
    return label_log.where(label_log["input_seq"].isNull())
