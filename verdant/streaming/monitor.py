"""Streaming data monitor over count windows of the input log.

Inputs arrive as a file stream in arrival order (``seq`` grows with
arrival; a replay repeats an earlier row with the same ``seq``).  Each
micro-batch, in ``foreachBatch``:

1. drops replays: rows repeated inside the batch, and rows whose ``seq`` is
   already committed;
2. numbers the new rows after the rows already committed.  A row that arrives
   late, below the highest committed ``seq``, takes its place in the order
   instead: its window and all later ones are numbered and computed again.  So
   the window grid (positions ``1000w+1 .. 1000w+1000``) never depends on how
   the stream is cut into batches or in which order rows arrive;
3. appends them to the monitor's own positioned log;
4. for every window completed or changed by this batch, computes skew of each
   numeric feature against the training rows and drift against the
   preceding window, and flags both against the production schema's
   thresholds;
5. evaluates skewed windows once all their inputs have labels, together
   with any window still pending from earlier batches, and writes a
   retrain signal when one fails the quality gate;
6. commits progress (rows so far, last window, highest ``seq``, first window
   computed again) only after the results above are written.  From then on,
   what earlier batches wrote about the windows computed again is ignored.

All writes replace the partition of their own batch, so a batch replayed
after a failure rewrites its output instead of adding to it, and a
restarted query continues on the same window grid.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.functions.ordering import dense_positions
from verdant.operators import drift
from verdant.operators.profile import long_values
from verdant.plans.common import Tables
from verdant.plans.monitoring import DATA_WINDOW, GATE, NUMERIC, evaluate_when_labelled, window_distances
from verdant.session import run_folder
from verdant.streaming.inference import BATCH, earlier_batches, stream_source, table_glob, write_batch_partition
from verdant.tables import FEATURES, training_rows

PROGRESS_SCHEMA = "n_rows bigint, last_window bigint, max_seq bigint, redone_from bigint, batch_id bigint"
SIGNAL_SCHEMA = (
    "window_id bigint, n_labelled bigint, status string, n_rows bigint, macro_f1 double, "
    "verdict string, retrain boolean, batch_id bigint"
)
LOG_SCHEMA = f"seq bigint, {', '.join(f'{f} double' for f in FEATURES)}, pos bigint, window_id bigint, batch_id bigint"
RESULT_SCHEMA = (
    "window_id bigint, feature string, start_seq bigint, end_seq bigint, skew double, drift double, "
    "skew_anomaly boolean, drift_anomaly boolean, batch_id bigint"
)
RESULT_COLUMNS = ("window_id", "feature", "start_seq", "end_seq", "skew", "drift", "skew_anomaly", "drift_anomaly")


def baseline_histograms(spark: SparkSession, training: DataFrame, features: list[str] = NUMERIC) -> DataFrame:
    """Training histograms, one row per feature, computed once per stream.

    The result has one row per feature whatever the training size, so it
    is materialised as a local table and reused by every batch.
    """
    base = drift.histograms(long_values(training, features), ["feature"], "p_hist")
    rows = base.collect()
    assert len(rows) <= len(features)
    return spark.createDataFrame(rows, base.schema)


def valid_rows(rows: DataFrame, progress: DataFrame) -> DataFrame:
    """The ``rows`` of committed batches whose window no later batch has computed again."""
    redone = progress.where(F.col("redone_from").isNotNull()).select(F.col(BATCH).alias("_by"), "redone_from")
    replaced = (F.col("_by") > F.col(BATCH)) & (F.col("window_id") >= F.col("redone_from"))
    committed = rows.join(F.broadcast(progress.select(BATCH)), BATCH, "left_semi")
    return committed.join(F.broadcast(redone), replaced, "left_anti")


class MonitorBatches:
    """The ``foreachBatch`` function of the monitoring stream."""

    def __init__(self, root: str, out: str, base: DataFrame, size: int = DATA_WINDOW, threshold: float = GATE):
        self.root = root
        self.out = out
        self.base = base
        self.size = size
        self.threshold = threshold

    def _committed(self, spark: SparkSession, batch_id: int):
        last = (
            earlier_batches(spark, f"{self.out}/progress", batch_id, PROGRESS_SCHEMA)
            .orderBy(F.desc(BATCH))
            .first()
        )
        if last is None:
            return 0, -1, None
        return int(last["n_rows"]), int(last["last_window"]), last["max_seq"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log_folder = f"{self.out}/log"
        n_before, last_window, max_seq = self._committed(spark, batch_id)
        progress = earlier_batches(spark, f"{self.out}/progress", batch_id, PROGRESS_SCHEMA)
        earlier = valid_rows(earlier_batches(spark, log_folder, batch_id, LOG_SCHEMA), progress)
        redone_from = None
        # Rows equal in seq are copies; only seq and the features are kept.
        rows = batch.select("seq", *FEATURES).dropDuplicates(["seq"]).persist(StorageLevel.MEMORY_AND_DISK)
        if max_seq is not None:
            below = rows.where(F.col("seq") <= max_seq)
            low = below.agg(F.min("seq")).first()[0]
            if low is not None:
                late = below.join(earlier.where(F.col("seq") >= low).select("seq"), "seq", "left_anti")
                first_late = late.agg(F.min("seq")).first()[0]
                if first_late is not None:
                    redone_from = earlier.where(F.col("seq") > first_late).agg(F.min("window_id")).first()[0]
            fresh = rows.where(F.col("seq") > max_seq)
            if redone_from is not None:
                again = earlier.where(F.col("window_id") >= redone_from).select("seq", *FEATURES)
                fresh = fresh.unionByName(late).unionByName(again)
                earlier = earlier.where(F.col("window_id") < redone_from)
                n_before, last_window = redone_from * self.size, min(last_window, redone_from - 1)
        else:
            fresh = rows

        numbered = dense_positions(fresh, ["seq"]).withColumn("pos", F.col("pos") + F.lit(n_before))
        numbered = numbered.withColumn("window_id", F.floor((F.col("pos") - 1) / self.size).cast("bigint"))
        write_batch_partition(numbered, log_folder, batch_id)
        written = earlier_batches(spark, log_folder, batch_id + 1, LOG_SCHEMA).where(F.col(BATCH) == batch_id)
        log = earlier.unionByName(written)
        added = written.agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m")).first()
        n_total = n_before + int(added["n"])
        new_max = added["m"] if added["m"] is not None else max_seq
        complete = n_total // self.size - 1

        t = Tables(spark, self.root)
        production = t.production_id()
        results = self._windows(log, last_window, complete, drift.thresholds(t.feature_schema, production))
        write_batch_partition(results, f"{self.out}/windows", batch_id)
        written = earlier_batches(spark, f"{self.out}/windows", batch_id + 1, RESULT_SCHEMA).where(F.col(BATCH) == batch_id)
        signals = self._signals(spark, log, written, t, batch_id, progress, redone_from)
        write_batch_partition(signals, f"{self.out}/signals", batch_id)
        done = spark.createDataFrame(
            [(n_total, max(last_window, complete), new_max, redone_from)],
            "n_rows bigint, last_window bigint, max_seq bigint, redone_from bigint",
        )
        write_batch_partition(done, f"{self.out}/progress", batch_id)
        rows.unpersist()

    def _windows(self, log: DataFrame, last_window: int, complete: int, thresholds: DataFrame) -> DataFrame:
        """Distances of windows ``last_window + 1 .. complete``; the one before is read for drift."""
        lo = max(last_window, 0)
        rows = log.where(F.col("window_id").between(lo, complete))
        bounds = rows.groupBy("window_id").agg(F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq"))
        windows = rows.select("window_id", "seq", *FEATURES).join(bounds, "window_id")
        out = window_distances(windows, self.base, thresholds).where(F.col("window_id") > last_window)
        return out.select(*RESULT_COLUMNS)

    def _signals(
        self, spark: SparkSession, log: DataFrame, results: DataFrame, t: Tables, batch_id: int, progress: DataFrame, redone_from: int | None
    ) -> DataFrame:
        """Skew-triggered evaluations of new skewed windows and of windows still pending."""
        earlier = valid_rows(earlier_batches(spark, f"{self.out}/signals", batch_id, SIGNAL_SCHEMA), progress)
        if redone_from is not None:
            earlier = earlier.where(F.col("window_id") < redone_from)
        latest = earlier.groupBy("window_id").agg(F.max_by("status", F.col(BATCH)).alias("status"))
        pending = latest.where(F.col("status") == "pending").select("window_id")
        skewed = results.where(F.col("skew_anomaly")).select("window_id").distinct()
        candidates = skewed.unionByName(pending).distinct()
        rows = log.join(candidates, "window_id", "left_semi").select("window_id", "seq", *FEATURES)
        evaluated = evaluate_when_labelled(rows, t.labels(), t.model(), self.threshold)
        return evaluated.withColumn("retrain", F.coalesce(F.col("verdict") == "fail", F.lit(False)))


def start_monitor_stream(
    spark: SparkSession,
    source: str,
    root: str,
    out: str,
    checkpoint: str,
    size: int = DATA_WINDOW,
    available_now: bool = True,
    max_files: int | None = None,
    like: str | None = None,
) -> StreamingQuery:
    """Start monitoring inputs arriving under ``source``; tables of ``root`` give training rows and schema."""
    t = Tables(spark, root)
    base = baseline_histograms(spark, training_rows(t.label_log))
    writer = (
        stream_source(spark, source, like, max_files)
        .writeStream.foreachBatch(MonitorBatches(root, out, base, size))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _committed_rows(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out}/progress")
    return valid_rows(spark.read.schema(schema).parquet(f"{out}/{name}"), progress)


def window_results(spark: SparkSession, out: str) -> DataFrame:
    """Per window and feature results of every committed batch."""
    return _committed_rows(spark, out, "windows", RESULT_SCHEMA).select(*RESULT_COLUMNS)


def retrain_signals(spark: SparkSession, out: str) -> DataFrame:
    """Latest evaluation of each skew-triggered window, with its retrain flag."""
    return (
        _committed_rows(spark, out, "signals", SIGNAL_SCHEMA)
        .groupBy("window_id")
        .agg(F.max_by(F.struct("status", "macro_f1", "verdict", "retrain"), F.col(BATCH)).alias("s"))
        .select("window_id", "s.*")
    )


def stream_monitor(spark: SparkSession, root: str, size: int = DATA_WINDOW) -> DataFrame:
    """Monitor the input log of ``root`` as a stream until all rows are consumed."""
    folder = run_folder(spark, "stream_monitor")
    query = start_monitor_stream(
        spark, table_glob(root, "input_log"), root, f"{folder}/out", f"{folder}/checkpoint", size
    )
    query.awaitTermination()
    return window_results(spark, f"{folder}/out")
