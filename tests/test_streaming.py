"""Streaming jobs give the batch result whatever the batch cuts, across a
restart, and with replayed rows spread over several files.

The tables of the smallest scale in TEST_DATA_DIR provide the model, the
schema and the training rows; the streamed inputs are those tables cut into
files here.
"""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from verdant.plans import monitoring
from verdant.plans.common import Tables
from verdant.plans.serving import OUTPUT_COLUMNS, score_requests
from verdant.streaming import inference, monitor
from verdant.tables import distinct_rows, training_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def cut_into_files(table: pa.Table, order: str, parts: int, folder: str) -> list[str]:
    """Write ``table`` sorted by ``order`` as ``parts`` files with increasing modification times."""
    table = table.sort_by(order)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def with_replays(table: pa.Table, every: int) -> pa.Table:
    """Append a copy of every ``every``-th row (made-up replays for the test)."""
    idx = list(range(0, table.num_rows, every))
    return pa.concat_tables([table, table.take(idx)])


def run_in_two_legs(start, source, first_files, all_files, **kw):
    """Run a stream over the first files, stop, then restart on all of them."""
    staging = os.path.join(source, "_staging")
    os.makedirs(staging)
    for p in all_files[first_files:]:
        os.rename(p, os.path.join(staging, os.path.basename(p)))
    start(**kw).awaitTermination()
    for p in all_files[first_files:]:
        os.rename(os.path.join(staging, os.path.basename(p)), p)
    start(**kw).awaitTermination()


def test_stream_inference_equals_batch_scoring(spark, root):
    work = tempfile.mkdtemp(prefix="stream-inference-")
    table = with_replays(pq.read_table(os.path.join(root, "request_payloads.parquet")), 7)
    source = os.path.join(work, "in")
    files = cut_into_files(table, "request_id", 4, source)

    def start():
        return inference.start_inference_stream(
            spark, f"{source}/*.parquet", root, f"{work}/out", f"{work}/checkpoint", max_files=1
        )

    run_in_two_legs(start, source, 2, files)
    got = inference.scored_output(spark, f"{work}/out")
    scored, _ = score_requests(distinct_rows(spark.read.parquet(os.path.join(root, "request_payloads.parquet"))), Tables(spark, root).model())
    expected = scored.withColumnRenamed("classes", "predicted_class").select(*OUTPUT_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_replayed_batch_adds_nothing(spark, root):
    work = tempfile.mkdtemp(prefix="stream-replay-")
    batch = spark.read.parquet(os.path.join(root, "request_payloads.parquet"))
    handler = inference.InferenceBatches(root, f"{work}/out")
    handler(batch, 0)
    first = inference.scored_output(spark, f"{work}/out").count()
    handler(batch, 0)
    assert inference.scored_output(spark, f"{work}/out").count() == first
    handler(batch, 1)
    assert inference.scored_output(spark, f"{work}/out").count() == first


def rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if c in ("skew", "drift") else F.col(c) for c in df.columns])


def test_stream_monitor_equals_batch_windows(spark, root):
    size = 300
    work = tempfile.mkdtemp(prefix="stream-monitor-")
    table = with_replays(pq.read_table(os.path.join(root, "input_log.parquet")), 11)
    source = os.path.join(work, "in")
    files = cut_into_files(table, "seq", 5, source)

    def start():
        return monitor.start_monitor_stream(
            spark, f"{source}/*.parquet", root, f"{work}/out", f"{work}/checkpoint", size=size, max_files=2
        )

    run_in_two_legs(start, source, 2, files)
    got = monitor.window_results(spark, f"{work}/out")
    expected = monitoring.data_window_distances(Tables(spark, root), size).select(*got.columns)
    assert got.count() == expected.count() > 0
    assert rounded(got).exceptAll(rounded(expected)).count() == 0
    signals = monitor.retrain_signals(spark, f"{work}/out")
    assert set(r.status for r in signals.collect()) <= {"evaluated", "pending"}


def test_monitor_starts_before_a_window_is_complete(spark, root):
    work = tempfile.mkdtemp(prefix="stream-short-")
    log = spark.read.parquet(os.path.join(root, "input_log.parquet")).dropDuplicates(["seq"])
    rows = log.orderBy("seq").limit(250).collect()
    base = monitor.baseline_histograms(spark, training_rows(Tables(spark, root).label_log))
    handler = monitor.MonitorBatches(root, f"{work}/out", base, size=200)
    handler(spark.createDataFrame(rows[:1], log.schema), 0)
    assert monitor.window_results(spark, f"{work}/out").count() == 0
    handler(spark.createDataFrame(rows[1:], log.schema), 1)
    found = monitor.window_results(spark, f"{work}/out").select("window_id", "start_seq", "end_seq").distinct().collect()
    assert [tuple(r) for r in found] == [(0, rows[0].seq, rows[199].seq)]


def test_monitor_puts_late_rows_in_their_windows_and_drops_replays(spark, root):
    work = tempfile.mkdtemp(prefix="stream-late-")
    log = spark.read.parquet(os.path.join(root, "input_log.parquet")).dropDuplicates(["seq"])
    ordered = log.orderBy("seq").limit(700).collect()
    base = monitor.baseline_histograms(spark, training_rows(Tables(spark, root).label_log))

    def results(name, *batches):
        handler = monitor.MonitorBatches(root, f"{work}/{name}", base, size=200)
        for i, rows in enumerate(batches):
            handler(spark.createDataFrame(rows, log.schema), i)
        return monitor.window_results(spark, f"{work}/{name}"), monitor.retrain_signals(spark, f"{work}/{name}")

    # Made-up arrival for the test: replays of committed rows, and rows that
    # arrive only after higher ones were committed, the lowest of all last.
    late = results("late", [*ordered[1:250], *ordered[251:600]], [ordered[10], ordered[250], *ordered[600:700]], [ordered[0], ordered[250]])
    whole = results("whole", ordered)
    assert whole[0].select("window_id").distinct().count() == 3
    for got, expected in zip(late, whole):
        assert got.count() == expected.count()
        assert rounded(got).exceptAll(rounded(expected)).count() == 0
