"""Streaming scoring of request payloads.

Payloads are read with a file stream source and scored micro-batch by
micro-batch in ``foreachBatch``.  Each batch:

1. collapses repeated payloads (rows equal in ``request_id`` are copies),
   inside the batch and against the requests of earlier batches;
2. re-reads the production model from the registry tables, so a promotion
   takes effect at the next batch;
3. writes scored rows, quarantined bodies and the ids of the requests it
   handled into partitions named after the batch id.

Every write replaces exactly the partition of its own batch (dynamic
partition overwrite), so when a batch is replayed after a failure it
rewrites its own output and adds nothing.  Progress is the stream's own
checkpoint: a stopped query resumes at the first uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.plans.common import Tables
from verdant.plans.serving import OUTPUT_COLUMNS, score_requests
from verdant.session import run_folder

BATCH = "batch_id"


def stream_source(spark: SparkSession, path: str, like: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet files matching ``path``.

    ``path`` is a folder or a glob; the schema is taken from ``like`` (a
    static path with the same layout), or from ``path`` itself.
    """
    schema = spark.read.parquet(like or path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_glob(root: str, name: str) -> str:
    """Glob matching table ``name`` under ``root`` whether it is one file or a folder of parts."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def write_batch_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the partition of ``batch_id`` under ``folder`` with ``df``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(folder)
    )


def earlier_batches(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of ``schema`` written by batches before ``batch_id``; empty before the first write.

    Appending an empty frame creates the folder on first use and changes
    nothing afterwards, so the read never depends on whether a batch has
    written yet.
    """
    spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH).parquet(folder)
    return spark.read.schema(schema).parquet(folder).where(F.col(BATCH) < batch_id)


class InferenceBatches:
    """The ``foreachBatch`` function of the scoring stream."""

    def __init__(self, model_root: str, out: str):
        self.model_root = model_root
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = earlier_batches(spark, f"{self.out}/requests", batch_id, "request_id bigint, batch_id bigint")
        fresh = batch.dropDuplicates(["request_id"]).join(seen.select("request_id"), "request_id", "left_anti")
        model = Tables(spark, self.model_root).model()
        scored, bad = score_requests(fresh, model)
        write_batch_partition(scored, f"{self.out}/scored", batch_id)
        write_batch_partition(bad, f"{self.out}/quarantine", batch_id)
        write_batch_partition(fresh.select("request_id"), f"{self.out}/requests", batch_id)


def start_inference_stream(
    spark: SparkSession,
    source: str,
    model_root: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
    like: str | None = None,
) -> StreamingQuery:
    """Start scoring payloads arriving under ``source`` into ``out``."""
    writer = (
        stream_source(spark, source, like, max_files)
        .writeStream.foreachBatch(InferenceBatches(model_root, out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_output(spark: SparkSession, out: str) -> DataFrame:
    """The scored rows of every committed batch."""
    return spark.read.parquet(f"{out}/scored").select(*OUTPUT_COLUMNS)


def stream_inference(spark: SparkSession, root: str) -> DataFrame:
    """Score the request payloads of ``root`` as a stream until all are consumed."""
    folder = run_folder(spark, "stream_inference")
    query = start_inference_stream(
        spark,
        table_glob(root, "request_payloads"),
        root,
        f"{folder}/out",
        f"{folder}/checkpoint",
    )
    query.awaitTermination()
    return scored_output(spark, f"{folder}/out")
