"""Streaming quality monitor over count windows of the label log.

Labels arrive as a file stream.  Each micro-batch, in ``foreachBatch``:

1. leaves out seed rows and rows that are already stored (rows equal in ``seq``
   are copies);
2. scores the new rows once with the production model and stores their label
   and prediction;
3. numbers them together with the stored rows after the last window that ends
   before them.  In order of arrival those are the rows of the open window only;
   late rows make the monitor go back to the window that they belong to;
4. judges every window that is now complete, and writes it with its counts of
   labels, from which the next window's drift follows.

All writes replace the partition of their own batch.  What a later batch says
about a window takes the place of what earlier ones said.  So the result depends
neither on how the stream is cut nor on stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.functions.columns import class_id, trim_unicode
from verdant.functions.ordering import dense_positions
from verdant.operators import metrics
from verdant.plans.common import Tables
from verdant.plans.monitoring import GATE, PERFORMANCE_WINDOW
from verdant.session import run_folder
from verdant.streaming.inference import BATCH, earlier_batches, stream_source, table_glob, write_batch_partition
from verdant.tables import FEATURES, LABEL

ROWS = "seq bigint, label string, label_id int, pred_id int"
WINDOWS = (
    "window_id bigint, start_seq bigint, end_seq bigint, n_rows bigint, macro_f1 double, verdict string, retrain boolean, "
    "label_drift double, labels map<string, bigint>"
)
COLUMNS = ("window_id", "start_seq", "end_seq", "n_rows", "macro_f1", "verdict", "retrain", "label_drift")


def largest_share_change(now: Column, before: Column) -> Column:
    """Largest difference of any label's share between two maps of counts; null if one is missing or empty."""

    def share(counts: Column, label: Column) -> Column:
        return F.coalesce(F.try_element_at(counts, label), F.lit(0)) / F.aggregate(F.map_values(counts), F.lit(0).cast("bigint"), lambda a, n: a + n)

    labels = F.array_union(F.map_keys(now), F.map_keys(before))
    changes = F.transform(labels, lambda label: F.abs(share(now, label) - share(before, label)))
    return F.when((F.size(now) > 0) & (F.size(before) > 0), F.array_max(changes))


def newest(windows: DataFrame) -> DataFrame:
    """What the latest batch says about each window."""
    columns = [c for c in windows.columns if c not in ("window_id", BATCH)]
    return windows.groupBy("window_id").agg(F.max_by(F.struct(*columns), BATCH).alias("w")).select("window_id", "w.*")


class PerformanceBatches:
    """The ``foreachBatch`` function of the quality monitor."""

    def __init__(self, root: str, out: str, size: int = PERFORMANCE_WINDOW, threshold: float = GATE):
        self.root, self.out, self.size, self.threshold = root, out, size, threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, t = batch.sparkSession, Tables(batch.sparkSession, self.root)
        stored = earlier_batches(spark, f"{self.out}/rows", batch_id, f"{ROWS}, {BATCH} bigint").drop(BATCH)
        judged = newest(earlier_batches(spark, f"{self.out}/windows", batch_id, f"{WINDOWS}, {BATCH} bigint"))
        fresh = batch.where(F.col("input_seq").isNotNull()).select("seq", *FEATURES, LABEL).dropDuplicates(["seq"])
        first = fresh.agg(F.min("seq")).first()[0]
        if first is None:
            return
        last = judged.where(F.col("end_seq") < first).orderBy(F.desc("window_id")).first()
        window, labels = (last["window_id"] + 1, last["labels"]) if last else (0, None)
        behind = stored.where(F.col("seq") > (last["end_seq"] if last else -1))
        scored = self._scored(t, fresh.join(behind.select("seq"), "seq", "left_anti"))
        write_batch_partition(scored, f"{self.out}/rows", batch_id)
        written = earlier_batches(spark, f"{self.out}/rows", batch_id + 1, f"{ROWS}, {BATCH} bigint").where(F.col(BATCH) == batch_id).drop(BATCH)
        numbered = dense_positions(behind.unionByName(written), ["seq"]).withColumn(
            "window_id", F.floor((F.col("pos") - 1) / self.size).cast("bigint") + window
        )
        write_batch_partition(self._judged(numbered, t.has_production(), window, labels), f"{self.out}/windows", batch_id)

    def _scored(self, t: Tables, rows: DataFrame) -> DataFrame:
        label = F.lower(trim_unicode(LABEL)).alias("label")
        if not t.has_production():
            nothing = F.lit(None).cast("int")
            return rows.select("seq", label, nothing.alias("label_id"), nothing.alias("pred_id"))
        model = t.model()
        known = class_id(LABEL, F.array(*map(F.lit, model.classes))).alias("label_id")
        return model.predict(rows).select("seq", label, known, F.col("class_ids").alias("pred_id"))

    def _judged(self, numbered: DataFrame, with_model: bool, first: int, labels: dict[str, int] | None) -> DataFrame:
        """The complete windows; ``labels`` are those of the window before the ``first`` one."""
        by = ["window_id"]
        bounds = numbered.groupBy(*by).agg(F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq"), F.count("*").alias("n"))
        counts = numbered.where(F.col("label").isNotNull()).groupBy(*by, "label").count()
        held = counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias("labels"))
        scores = metrics.f1_summary(numbered.where(F.col("label_id").isNotNull() & F.col("pred_id").isNotNull()), by)
        earlier = held.select((F.col("window_id") + 1).alias("window_id"), F.col("labels").alias("before"))
        if labels is not None:
            known = numbered.sparkSession.createDataFrame([(first, labels)], "window_id bigint, before map<string, bigint>")
            earlier = earlier.unionByName(known)
        passed = F.coalesce(F.col("macro_f1") >= self.threshold, F.lit(False))
        verdict = F.when(passed, "success").otherwise("fail") if with_model else F.lit("no_model")
        return (
            bounds.where(F.col("n") == self.size).join(scores, by, "left").join(held, by, "left").join(earlier, by, "left")
            .select(
                *by, "start_seq", "end_seq", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "macro_f1",
                verdict.alias("verdict"), (verdict != "success").alias("retrain"),
                largest_share_change(F.col("labels"), F.col("before")).alias("label_drift"), "labels",
            )
        )


def start_performance_stream(
    spark: SparkSession, source: str, root: str, out: str, checkpoint: str, size: int = PERFORMANCE_WINDOW,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Start judging windows of the labels arriving under ``source``; the registry in ``root`` gives the model."""
    writer = stream_source(spark, source, None, max_files).writeStream.foreachBatch(PerformanceBatches(root, out, size))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def performance_results(spark: SparkSession, out: str) -> DataFrame:
    """Every complete window with its verdict and whether it asks for retraining."""
    return newest(earlier_batches(spark, f"{out}/windows", 2**62, f"{WINDOWS}, {BATCH} bigint")).select(*COLUMNS)


def stream_performance_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Judge the production model on the label log of ``root``, read as a stream until all labels are consumed."""
    folder = run_folder(spark, "stream_performance")
    start_performance_stream(spark, table_glob(root, "label_log"), root, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return performance_results(spark, f"{folder}/out")
