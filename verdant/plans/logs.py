"""Arrival-ordered logs: ingesting them idempotently, numbering rows, cutting
count windows, joining late labels, sampling and perturbing rows.

Positions in a log come from ``dense_positions``, which numbers rows in a
global order without sending the whole log to one task.  Writers use
dynamic partition overwrite, so a replayed batch replaces its own partition
and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import hash_bits, normal, uniform
from verdant.functions.ordering import dense_positions, flag_smallest, value_ranks, values_at_ranks
from verdant.plans.common import Tables
from verdant.session import run_folder
from verdant.sources import stores
from verdant.tables import FEATURES, LABEL, distinct_rows

#: Partition column of an ingested log.
INGEST_BATCH = "ingest_batch"
INPUT_ORDER = ["seq", "logged_at", "client_key"]
# Ascending order puts nulls first, as the label log wants for species.
LABEL_ORDER = ["seq", "labelled_at", "species"]


def _total_order(df: DataFrame, leading: list[str]) -> list[str]:
    """``leading`` keys, then every other column, so equal keys still order deterministically."""
    return [*leading, *[c for c in df.columns if c not in leading]]


def append_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write ``df`` as ingest batch ``batch_id`` of the log in ``folder`` and read the whole log back.

    Each batch is a partition of its own: appending a batch again replaces its
    rows and leaves all other batches as they are.  Replayed rows inside a
    batch are collapsed before writing.
    """
    (
        distinct_rows(df)
        .withColumn(INGEST_BATCH, F.lit(batch_id).cast("bigint"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(INGEST_BATCH)
        .parquet(folder)
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def ingest_log(df: DataFrame, folder: str, batch_id: int, order: list[str]) -> DataFrame:
    """Append one batch to a log, collapse replays across batches and number all rows in arrival order."""
    return positioned(append_batch(df, folder, batch_id), order)


def input_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Serving inputs appended to a new log, replays collapsed, with dense positions."""
    return ingest_log(Tables(spark, root).input_log, run_folder(spark, "input_log"), 0, INPUT_ORDER)


def label_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Labels appended to a new log without cleaning; only exact replays collapse."""
    return ingest_log(Tables(spark, root).label_log, run_folder(spark, "label_log"), 0, LABEL_ORDER)


def positioned(df: DataFrame, order: list) -> DataFrame:
    """Replays collapsed, rows numbered 1.. in ``order`` (ties by the other columns)."""
    kept = distinct_rows(df)
    return dense_positions(kept, _total_order(kept, order))


def keyed_positions(log: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Dense positions of a log in ``seq`` order, keeping ``seq`` and ``columns``.

    Rows equal in ``seq`` are copies, so collapsing replays on this
    projection numbers rows exactly as on whole rows, while the shuffle
    carries only the columns the caller needs (not free-text notes).
    """
    return positioned(log.select("seq", *[c for c in columns if c != "seq"]), ["seq"])


def count_windows_of(log: DataFrame, size: int, offset: int, pos: str = "pos") -> DataFrame:
    """Complete tumbling windows of ``size`` rows after ``offset`` rows.

    ``log`` carries ``pos`` and ``seq``; one grouped aggregation (combined
    map-side) gives each window's bounds.
    """
    after = log.where(F.col(pos) > offset).withColumn("window_id", F.floor((F.col(pos) - offset - 1) / size).cast("bigint"))
    return (
        after.groupBy("window_id")
        .agg(
            F.min(pos).alias("start_pos"),
            F.max(pos).alias("end_pos"),
            F.min_by("seq", F.col(pos)).alias("start_seq"),
            F.max_by("seq", F.col(pos)).alias("end_seq"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_rows") == size)
    )


def count_windows(spark: SparkSession, root: str, size: int = 3000) -> DataFrame:
    """Windows of ``size`` label-log rows after the seed rows; the incomplete tail is held back."""
    t = Tables(spark, root)
    log = keyed_positions(t.label_log, ["input_seq"])
    offset = log.where(F.col("input_seq").isNull()).count()
    return count_windows_of(log, size, offset).select(
        "window_id", "start_pos", "end_pos", "start_seq", "end_seq", "n_rows"
    )


def row_range_scan(spark: SparkSession, root: str, start: int = 1001, end: int = 3000) -> DataFrame:
    """Rows ``start``..``end`` (1-based, inclusive) of the input log in arrival order."""
    t = Tables(spark, root)
    log = positioned(t.input_log, ["seq", "logged_at"])
    return log.where((F.col("pos") >= start) & (F.col("pos") <= end)).select("pos", *t.input_log.columns)


def feature_label_project(spark: SparkSession, root: str) -> DataFrame:
    """Features in declared order and the label, values unchanged."""
    t = Tables(spark, root)
    return t.label_log.select("seq", *FEATURES, LABEL)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union two parts of a split by column name, keeping every row, with a split column."""
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def feature_label_join(spark: SparkSession, root: str) -> DataFrame:
    """Serving inputs left-joined to their labels by row identity (seq = input_seq)."""
    t = Tables(spark, root)
    inputs = t.inputs(FEATURES)
    labels = t.labels().where(F.col("input_seq").isNotNull()).select(
        F.col("input_seq").alias("seq"), LABEL, F.col("seq").alias("label_seq")
    )
    return inputs.join(labels, "seq", "left").select("seq", *FEATURES, LABEL, "label_seq")


def delayed_label_join(spark: SparkSession, root: str, size: int = 1000, as_of: str | None = None) -> DataFrame:
    """Per window of ``size`` inputs, how many rows already have a label, and whether all do."""
    t = Tables(spark, root)
    log = keyed_positions(t.input_log).withColumn("window_id", F.floor((F.col("pos") - 1) / size).cast("bigint"))
    labels = t.labels().where(F.col("input_seq").isNotNull())
    if as_of is not None:
        labels = labels.where(F.col("labelled_at") <= F.lit(as_of).cast("timestamp_ntz"))
    labelled = labels.select(F.col("input_seq").alias("seq")).distinct().withColumn("_has", F.lit(1))
    return (
        log.join(labelled, "seq", "left")
        .groupBy("window_id")
        .agg(
            F.min_by("seq", F.col("pos")).alias("start_seq"),
            F.max_by("seq", F.col("pos")).alias("end_seq"),
            F.count(F.lit(1)).alias("_n"),
            F.count("_has").alias("n_labelled"),
        )
        .where(F.col("_n") == size)
        .select(
            "window_id",
            "start_seq",
            "end_seq",
            "n_labelled",
            F.when(F.col("n_labelled") == size, F.lit("ready")).otherwise(F.lit("pending")).alias("status"),
        )
    )


def label_delay_report(spark: SparkSession, root: str, quantiles=(0.5, 0.9)) -> DataFrame:
    """Per ISO week of logging: inputs, labelled inputs, and label delay quantiles.

    A quantile q is the delay at rank ceil(q m) of the m sorted delays, an
    exact order statistic found without sorting a week in one task.
    """
    t = Tables(spark, root)
    first = (
        t.labels()
        .where(F.col("input_seq").isNotNull())
        .groupBy(F.col("input_seq").alias("seq"))
        .agg(F.min("labelled_at").alias("labelled_at"))
    )
    rows = (
        t.inputs(["logged_at"])
        .join(first, "seq", "left")
        .withColumn("week", F.date_trunc("week", "logged_at").cast("timestamp_ntz"))
        .withColumn(
            "delay",
            (F.unix_micros(F.col("labelled_at").cast("timestamp")) - F.unix_micros(F.col("logged_at").cast("timestamp")))
            / F.lit(1e6),
        )
    )
    counts = rows.groupBy("week").agg(F.count(F.lit(1)).alias("n_inputs"), F.count("delay").alias("n_labelled"))
    delays = rows.where(F.col("delay").isNotNull()).select("week", "delay")
    ranked = value_ranks(delays, ["week"], "delay")
    names = [f"delay_p{round(q * 100)}" for q in quantiles]
    targets = counts.where(F.col("n_labelled") > 0).select(
        "week",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("target"), F.ceil(F.lit(q) * F.col("n_labelled")).cast("bigint").alias("rank"))
                    for n, q in zip(names, quantiles)
                ]
            )
        ),
    )
    picked = values_at_ranks(ranked, ["week"], "delay", targets).groupBy("week").pivot("target", names).agg(F.first("delay"))
    return counts.join(picked, "week", "left").select("week", "n_inputs", "n_labelled", *names)


def sample_rows(spark: SparkSession, root: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(k, n) distinct input rows, chosen by a seeded hash of each row."""
    t = Tables(spark, root)
    rows = t.inputs()
    keyed = rows.withColumn("_draw", hash_bits(seed, *rows.columns))
    return flag_smallest(keyed, "_draw", k, flag="_take").where("_take").select(*rows.columns)


def bootstrap_sample(spark: SparkSession, root: str, seed: int = 42, size: int | None = None) -> DataFrame:
    """``size`` draws with replacement (default twice the row count) from the label log.

    Rows are numbered 0..n-1 in a content order; draw i picks the row at
    floor(u(seed, i) * n).  Draws are a range joined to the numbered rows,
    so both sides stay partitioned.
    """
    t = Tables(spark, root)
    log = t.label_log.select("seq", *FEATURES, LABEL)
    n = log.count()
    if n == 0:
        return spark.createDataFrame([], "draw bigint, seq bigint, " + ", ".join(f"{f} double" for f in FEATURES) + ", species string")
    size = 2 * n if size is None else size
    numbered = dense_positions(log, _total_order(log, ["seq"]), pos="_row").withColumn("_row", F.col("_row") - 1)
    draws = spark.range(size).select(
        F.col("id").alias("draw"), F.least(F.floor(uniform(seed, "id") * n), F.lit(n - 1)).cast("bigint").alias("_row")
    )
    return draws.join(numbered, "_row").select("draw", "seq", *FEATURES, LABEL)


PERTURB_MEAN = 0.5
# Mild noise setting: deviation per feature, in declared feature order.
PERTURB_STD = (0.3, 0.2, 0.5, 0.5)


def gaussian_perturb(
    spark: SparkSession, root: str, mean: float = PERTURB_MEAN, std=PERTURB_STD, seed: int = 42
) -> DataFrame:
    """Each feature plus its own normal draw, fixed by seed, seq and feature."""
    t = Tables(spark, root)
    return t.inputs(FEATURES).select(
        "seq",
        *[(F.col(f) + F.lit(mean) + F.lit(s) * normal(seed, "seq", F.lit(f))).alias(f) for f, s in zip(FEATURES, std)],
    )


def split_dataset_io(spark: SparkSession, root: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Write a per-key seeded split partitioned by split and read the test part back.

    The read filters on the partition column, so only the test folder is
    scanned.
    """
    t = Tables(spark, root)
    rows = t.labels().select("seq", *FEATURES, LABEL)
    split = rows.withColumn(
        "split", F.when(uniform(seed, "seq") < test_share, F.lit("test")).otherwise(F.lit("train"))
    )
    folder = run_folder(spark, "split_dataset")
    stores.write_split(split, folder)
    return stores.read_split(spark, folder, "test").select("seq", *FEATURES, LABEL)



# Reference SQL for tests: the labelled table's features and label, unchanged.
FEATURE_LABEL_PROJECT_SQL = """
SELECT seq, sepal_length, sepal_width, petal_length, petal_width, species FROM label_log
"""

# Reference SQL for tests: positions 1001..3000 of the input log, replays once, in seq order.
ROW_RANGE_SCAN_SQL = """
WITH kept AS (SELECT DISTINCT * FROM input_log),
numbered AS (SELECT row_number() OVER (ORDER BY seq, logged_at) AS pos, * FROM kept)
SELECT pos, seq, logged_at, client_key, model_version,
       sepal_length, sepal_width, petal_length, petal_width, tags
FROM numbered WHERE pos BETWEEN 1001 AND 3000
"""

# Reference SQL for tests: complete windows of 3,000 label-log rows after the seed rows.
COUNT_WINDOWS_SQL = """
WITH kept AS (SELECT DISTINCT * FROM label_log),
numbered AS (SELECT row_number() OVER (ORDER BY seq) AS pos, seq FROM kept),
seed AS (SELECT count(*) AS n FROM kept WHERE input_seq IS NULL),
windowed AS (
  SELECT CAST((pos - seed.n - 1) // 3000 AS BIGINT) AS window_id, pos, seq
  FROM numbered, seed WHERE pos > seed.n
)
SELECT window_id, min(pos) AS start_pos, max(pos) AS end_pos,
       arg_min(seq, pos) AS start_seq, arg_max(seq, pos) AS end_seq, count(*) AS n_rows
FROM windowed GROUP BY window_id HAVING count(*) = 3000
"""

# Reference SQL for tests: inputs left-joined to their labels by seq = input_seq.
FEATURE_LABEL_JOIN_SQL = """
WITH inputs AS (SELECT DISTINCT * FROM input_log),
labels AS (SELECT DISTINCT * FROM label_log WHERE input_seq IS NOT NULL)
SELECT i.seq, i.sepal_length, i.sepal_width, i.petal_length, i.petal_width,
       l.species, l.seq AS label_seq
FROM inputs i LEFT JOIN labels l ON l.input_seq = i.seq
"""
