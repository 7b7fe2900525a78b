"""Streaming join of late labels to the inputs that they belong to.

Inputs and labels are two streams.  Either side may come first and a label may
come any time later, so the join has no watermark: Spark keeps both sides as
keyed state, on the executors' disks.  Matches go to a table as they arise.

The position of an input counts all inputs with a smaller ``seq``, so a late
input moves those behind it.  Positions are therefore not part of the stream:
it only collects every ``seq``, and they are numbered when results are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.functions.ordering import dense_positions
from verdant.plans.monitoring import DATA_WINDOW
from verdant.session import run_folder
from verdant.streaming.inference import stream_source, table_glob
from verdant.tables import FEATURES, LABEL

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def start_label_join(
    spark: SparkSession, inputs: str, labels: str, out: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> list[StreamingQuery]:
    """Start joining the labels arriving under ``labels`` to the inputs arriving under ``inputs``.

    Two queries write to ``out``: one the matches, one the ``seq`` of every
    input.  Both go on where they stopped when started again with the same
    ``checkpoint``.  Rows equal in ``seq`` are copies and count once.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    logged = stream_source(spark, inputs, None, max_files).select(F.col("seq").alias("input_seq"), *FEATURES).dropDuplicates(["input_seq"])
    given = stream_source(spark, labels, None, max_files).where(F.col("input_seq").isNotNull())
    given = given.select(F.col("seq").alias("label_seq"), "input_seq", "labelled_at", LABEL).dropDuplicates(["label_seq"])
    arrived = stream_source(spark, inputs, None, max_files).select("seq")

    def start(rows: DataFrame, name: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trigger)
        return writer.start(f"{out}/{name}")

    before = spark.conf.get(PROVIDER)
    # State on disk: unlabelled inputs are kept for good, which is too much for the memory of a JVM.
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return [start(given.join(logged, "input_seq"), "matches"), start(arrived, "arrived")]
    finally:
        spark.conf.set(PROVIDER, before)


def input_positions(spark: SparkSession, out: str, size: int = DATA_WINDOW) -> DataFrame:
    """``input_seq, pos, window_id`` of every input that has arrived."""
    numbered = dense_positions(spark.read.parquet(f"{out}/arrived").distinct(), ["seq"])
    return numbered.select(F.col("seq").alias("input_seq"), "pos", F.floor((F.col("pos") - 1) / size).cast("bigint").alias("window_id"))


def joined_labels(spark: SparkSession, out: str, size: int = DATA_WINDOW) -> DataFrame:
    """Every label whose input has arrived, with the input's features, position and window."""
    matches = spark.read.parquet(f"{out}/matches")
    return matches.join(input_positions(spark, out, size), "input_seq").select(
        "label_seq", "input_seq", "pos", "window_id", "labelled_at", *FEATURES, LABEL
    )


def window_progress(spark: SparkSession, out: str, size: int = DATA_WINDOW) -> DataFrame:
    """``window_id, n_inputs, n_labelled``: how many inputs of each window have a label so far."""
    labelled = spark.read.parquet(f"{out}/matches").select("input_seq").distinct().withColumn("labelled", F.lit(1))
    return (
        input_positions(spark, out, size).join(labelled, "input_seq", "left").groupBy("window_id")
        .agg(F.count("*").alias("n_inputs"), F.count("labelled").alias("n_labelled"))
    )


def stream_label_join(spark: SparkSession, root: str) -> DataFrame:
    """Join the label log of ``root`` to its input log, both read as streams until all rows are consumed."""
    folder = run_folder(spark, "label_join")
    sources = table_glob(root, "input_log"), table_glob(root, "label_log")
    for query in start_label_join(spark, *sources, f"{folder}/out", f"{folder}/checkpoint"):
        query.awaitTermination()
    return joined_labels(spark, f"{folder}/out")


# Reference SQL for tests: the same join over the whole logs.
STREAM_LABEL_JOIN_SQL = f"""
WITH inputs AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS pos, {", ".join(FEATURES)} FROM (SELECT DISTINCT ON (seq) * FROM input_log)
)
SELECT l.seq AS label_seq, input_seq, pos, (pos - 1) // {DATA_WINDOW} AS window_id, labelled_at, {", ".join(f"i.{f}" for f in FEATURES)}, species
FROM (SELECT DISTINCT ON (seq) * FROM label_log) l JOIN inputs i ON i.seq = l.input_seq
"""
