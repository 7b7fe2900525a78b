"""Replaying a model's whole life over the log of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import class_id, first_argmax, uniform
from verdant.operators import candidates, metrics, training
from verdant.operators.scoring import StoredModel
from verdant.plans.backtest import complete
from verdant.plans.common import Tables
from verdant.plans.lifecycle import at_least_production
from verdant.plans.logs import keyed_positions
from verdant.plans.monitoring import GATE, PERFORMANCE_WINDOW, windowed
from verdant.session import checkpointed, run_folder
from verdant.sources import registry
from verdant.tables import FEATURES, LABEL, training_rows

#: Window of the seed rows, before all others.
SEED_WINDOW = -1


def observations(seeds: DataFrame, windows: DataFrame, classes: list[str], held_out: float, seed: int) -> DataFrame:
    """Usable rows counted by window, features, label and split: all that scoring and training need.

    Later windows only add rows to this table, so nothing reads the log again.
    """
    columns = ["window_id", "seq", *FEATURES, LABEL]
    rows = seeds.withColumn("window_id", F.lit(SEED_WINDOW).cast("bigint")).select(columns).unionByName(windows.select(columns))
    labelled = rows.where(complete()).withColumn("label_id", class_id(LABEL, F.array(*map(F.lit, classes))))
    split = F.when(uniform(seed, "seq") < held_out, "test").otherwise("train")
    return labelled.where(F.col("label_id").isNotNull()).groupBy("window_id", *FEATURES, "label_id", split.alias("split")).agg(F.count("*").alias("n"))


def window_scores(counted: DataFrame, model: StoredModel) -> DataFrame:
    """``window_id, macro_f1`` of the model on every window."""
    scored = counted.select("window_id", "label_id", "n", first_argmax(model.probabilities()).alias("pred_id"))
    pairs = scored.groupBy("window_id", "label_id", "pred_id").agg(F.sum("n").alias("count"))
    return metrics.f1_of_counts(pairs, ["window_id"]).select("window_id", "macro_f1")


class Life:
    """The registry as it grows while the log is replayed, and the decisions taken."""

    def __init__(self, tables: Tables, folder: str, counted: DataFrame, classes: list[str], settings: training.MLPSettings):
        self.tables, self.folder, self.counted, self.classes, self.settings = tables, folder, counted, classes, settings
        self.promotions = 0

    def retrain(self, window: int) -> str:
        """Fit all candidates on the rows up to ``window`` and promote the best one if production is no better."""
        spark = self.tables.spark
        known = self.counted.where(F.col("window_id") <= window)
        rows = known.groupBy(*FEATURES, "label_id", "split").agg(F.sum("n").alias("n")).persist()
        newest = self.tables.model_registry.agg(F.max("model_id")).first()[0] or 0
        best = candidates.best_candidate(candidates.fit_candidates(rows, FEATURES, self.classes, self.settings, newest + 1))
        promoted = not self.tables.has_production() or at_least_production(self.tables, best, rows, self.classes)
        rows.unpersist()
        decision = "promoted" if promoted else "rejected"
        spark.createDataFrame(
            [(window, newest + 1, best.algorithm, best.macro_f1, decision)],
            "window_id bigint, model_id bigint, algorithm string, macro_f1 double, decision string",
        ).write.mode("append").parquet(f"{self.folder}/decisions")
        if promoted:
            self.promotions += 1
            published = f"{self.folder}/registry-{self.promotions}"
            registry.publish(spark, {name: getattr(self.tables, name) for name in registry.TABLES}, best.model, best.algorithm, True, published)
            self.tables = Tables(spark, published)
        return decision


def replay(t: Tables, size: int = PERFORMANCE_WINDOW, threshold: float = GATE, held_out: float = 0.2, seed: int = 1, settings=training.MLPSettings()) -> DataFrame:
    """``window_id, start_seq, end_seq, generation, macro_f1, verdict, decision`` of every complete window of labels.

    All windows are scored at once by the model in production.  The first one
    that fails starts a training on everything up to its end.  Only a promotion
    changes the model, so the later windows are scored anew only then.
    """
    spark, folder = t.spark, run_folder(t.spark, "lifecycle_replay")
    seeds = training_rows(t.label_log).dropDuplicates(["seq"])
    windows = checkpointed(windowed(keyed_positions(t.label_log.where(F.col("input_seq").isNotNull()), [*FEATURES, LABEL]), size), spark)
    classes = t.vocabulary()
    life = Life(t, folder, checkpointed(observations(seeds, windows, classes, held_out, seed), spark), classes, settings)
    bounds = checkpointed(windows.select("window_id", "start_seq", "end_seq").distinct(), spark)
    if not t.has_production():
        life.retrain(SEED_WINDOW)
    start, left = 0, bounds.count()
    while start < left:
        # The model is read back from the registry that it was published to.
        scores = checkpointed(window_scores(life.counted, life.tables.model()), spark)
        judged = bounds.where(F.col("window_id") >= start).join(scores, "window_id", "left")
        failed = F.coalesce(F.col("macro_f1") < threshold, F.lit(True))
        judged = checkpointed(judged.withColumn("verdict", F.when(failed, "fail").otherwise("success")), spark)
        generation, end = life.promotions, start
        while life.promotions == generation and end < left:
            worst = judged.where((F.col("window_id") >= end) & (F.col("verdict") == "fail")).agg(F.min("window_id")).first()[0]
            if worst is None:
                end = left
            else:
                life.retrain(worst)
                end = worst + 1
        judged.where(F.col("window_id") < end).withColumn("generation", F.lit(generation)).write.mode("append").parquet(f"{folder}/windows")
        start = end
    columns = "window_id bigint, start_seq bigint, end_seq bigint, generation int, macro_f1 double, verdict string"
    if not left:
        return spark.createDataFrame([], f"{columns}, decision string")
    # An empty frame makes the table where no window has failed.
    spark.createDataFrame([], "window_id bigint, decision string").write.mode("append").parquet(f"{folder}/decisions")
    decisions = spark.read.schema("window_id bigint, decision string").parquet(f"{folder}/decisions")
    return spark.read.schema(columns).parquet(f"{folder}/windows").join(decisions, "window_id", "left")


def lifecycle_replay(spark: SparkSession, root: str) -> DataFrame:
    """Monitor each window of labels, retrain when quality fails, publish the winner and serve the next windows with it."""
    return replay(Tables(spark, root))
