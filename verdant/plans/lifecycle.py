"""Training jobs: refreshing the training set, splitting, fitting the three
classifiers, per-epoch metrics, and the whole train-and-publish run."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import candidates, scaling, training
from verdant.operators.validation import infer_schema
from verdant.plans.common import Tables
from verdant.session import run_folder
from verdant.sources import registry, stores
from verdant.tables import FEATURES, LABEL, distinct_rows

SEED = 1
TEST_SIZE = 0.2


def clean_training_rows(df: DataFrame, classes: list[str], non_negative: bool = False) -> DataFrame:
    """Rows with a known label (vocabulary spelling, ``label_id``) and four present features."""
    return training.clean_labelled(df, classes, FEATURES, LABEL, non_negative)[0]


def training_set_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The next training set from the whole label log.

    Labels are canonicalised to the production vocabulary; rows with an
    unknown label or a missing or negative feature go to a quarantine table
    with their reason.  Exact replays count once; distinct observations
    with equal values all stay.
    """
    t = Tables(spark, root)
    kept, dropped = training.clean_labelled(distinct_rows(t.label_log), t.vocabulary(), FEATURES, LABEL, True)
    folder = run_folder(spark, "training_set_refresh")
    dropped.write.parquet(f"{folder}/quarantine")
    kept.select("seq", *FEATURES, LABEL).write.parquet(f"{folder}/training_set")
    return spark.read.parquet(f"{folder}/training_set")


def train_test_split(spark: SparkSession, root: str, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """Seeded split of every label-log row; exactly ceil(test_size * n) test rows."""
    t = Tables(spark, root)
    return training.seeded_split(t.label_log, seed, test_size).select("seq", LABEL, "split")


def _prepared(t: Tables, dedupe: bool, seed: int, test_size: float, kind: str = "min-max"):
    """Clean rows, split them, fit the scaler on the train part and scale both parts."""
    classes = t.vocabulary()
    rows = distinct_rows(t.label_log) if dedupe else t.label_log
    kept = clean_training_rows(rows, classes).select("seq", *FEATURES, LABEL, "label_id")
    split = training.seeded_split(kept, seed, test_size)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    scaler = scaling.fit(split.where(F.col("split") == "train"), FEATURES, kind)
    scaled = scaler.transform(split)
    return classes, split, scaler, scaled


def _confusion(df: DataFrame, pred: str = "pred_id", label: str = "label_id", k: int = 3) -> np.ndarray:
    conf = np.zeros((k, k))
    for r in df.groupBy(label, pred).count().collect():
        conf[r[label], r[pred]] = r["count"]
    return conf


def _linear_predictions(df: DataFrame, model: training.Linear) -> DataFrame:
    probs = training.softmax_columns(model.scores())
    arr = F.array(*probs)
    return df.withColumn("_p", arr).withColumn("pred_id", (F.array_position("_p", F.array_max("_p")) - 1).cast("int"))


def _test_log_loss(pred: DataFrame) -> float:
    clipped = F.transform("_p", lambda x: F.least(F.greatest(x, F.lit(training.EPS)), F.lit(1 - training.EPS)))
    true_p = F.get(clipped, F.col("label_id")) / F.aggregate(clipped, F.lit(0.0), lambda a, x: a + x)
    return pred.agg(F.avg(-F.log(true_p))).first()[0]


def logistic_regression(spark: SparkSession, root: str, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """Multinomial logistic regression on min-max scaled features.

    Weights per class and term, plus '_test' rows with test accuracy and
    log loss.
    """
    t = Tables(spark, root)
    classes, split, _, scaled = _prepared(t, False, seed, test_size)
    model = training.fit_logistic(scaled.where(F.col("split") == "train"), FEATURES, classes)
    pred = _linear_predictions(scaled.where(F.col("split") == "test"), model)
    acc = training.confusion_summary(_confusion(pred, k=len(classes)))["accuracy"]
    rows = model.rows() + [("_test", "accuracy", acc), ("_test", "log_loss", _test_log_loss(pred))]
    split.unpersist()
    return spark.createDataFrame(rows, "class string, term string, weight double")


def linear_discriminant(spark: SparkSession, root: str) -> DataFrame:
    """LDA on the seed rows of the label log: weights, intercepts and priors per class."""
    t = Tables(spark, root)
    classes = t.vocabulary()
    train = clean_training_rows(t.label_log.where(F.col("input_seq").isNull()), classes)
    model = training.fit_lda(train, FEATURES, classes)
    return spark.createDataFrame(model.rows(), "class string, term string, weight double")


def _mlp_history(t: Tables, seed: int, test_size: float, settings: training.MLPSettings, report: list[int] | None = None):
    classes, split, _, scaled = _prepared(t, False, seed, test_size)
    data = scaled.select(*FEATURES, "label_id", "split").persist(StorageLevel.MEMORY_AND_DISK)
    model, history = training.fit_mlp(data, FEATURES, classes, settings, report=report)
    data.unpersist()
    split.unpersist()
    return model, history


def mlp_classifier(
    spark: SparkSession, root: str, seed: int = SEED, test_size: float = TEST_SIZE, settings=training.MLPSettings()
) -> DataFrame:
    """One-hidden-layer ReLU network trained with Adam; final accuracy and loss per split."""
    t = Tables(spark, root)
    _, final = _mlp_history(t, seed, test_size, settings, [settings.epochs])
    rows = []
    for h in final:
        s = training.confusion_summary(h["confusion"])
        n = int(h["n_rows"])
        rows.append((h["split"], n, s["accuracy"], float(h["loss_sum"] / n) if n else None))
    return spark.createDataFrame(rows, "split string, n_rows bigint, accuracy double, loss double")


def epoch_metrics(
    spark: SparkSession, root: str, seed: int = SEED, test_size: float = TEST_SIZE, settings=training.MLPSettings()
) -> DataFrame:
    """Loss, accuracy and macro and weighted precision, recall and F1 per epoch and split.

    Epoch e reports the network after e Adam steps (epoch 0 is the
    initialisation).
    """
    t = Tables(spark, root)
    _, history = _mlp_history(t, seed, test_size, settings)
    names = ("macro_precision", "macro_recall", "macro_f1", "weighted_precision", "weighted_recall", "weighted_f1")
    rows = []
    for h in history:
        s = training.confusion_summary(h["confusion"])
        n = int(h["n_rows"])
        rows.append((h["epoch"], h["split"], n, float(h["loss_sum"] / n) if n else None, s["accuracy"], *[s[x] for x in names]))
    schema = "epoch int, split string, n_rows bigint, loss double, accuracy double, " + ", ".join(
        f"{x} double" for x in names
    )
    return spark.createDataFrame(rows, schema)


def train_and_publish(
    spark: SparkSession, root: str, seed: int = SEED, test_size: float = TEST_SIZE, settings=training.MLPSettings()
) -> DataFrame:
    """Split, profile, infer the schema, scale, fit three classifiers, evaluate,
    select the best and promote it against production.

    Stored under the run folder: the train and test splits, the training
    profile and inferred schema, a bundle of each fitted model, and the registry
    tables with the selected model appended as production version + 1.  Its
    stage is 'Production' if it was promoted and null if not.  Every scoring job
    can load it from there, linear or network.  Without a production model the
    best candidate is promoted.
    """
    t = Tables(spark, root)
    folder = run_folder(spark, "train_and_publish")
    classes = t.vocabulary()
    kept = clean_training_rows(distinct_rows(t.label_log), classes).select("seq", *FEATURES, LABEL, "label_id")
    stores.write_split(training.seeded_split(kept, seed, test_size), f"{folder}/splits")
    train_raw = stores.read_split(spark, f"{folder}/splits", "train")
    profile = stores.summary_profile(train_raw, list(FEATURES), [LABEL])
    schema = infer_schema(train_raw, list(FEATURES), LABEL)
    stores.write_profile(profile, schema, f"{folder}/training_profile")

    counted = spark.read.parquet(f"{folder}/splits").groupBy(*FEATURES, "label_id", "split").agg(F.count("*").alias("n"))
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    next_id = t.model_registry.agg(F.max("model_id")).first()[0] + 1
    fitted = candidates.fit_candidates(counted, FEATURES, classes, settings, next_id)
    best = candidates.best_candidate(fitted)
    promoted = best.macro_f1 is not None and (not t.has_production() or at_least_production(t, best, counted, classes))
    counted.unpersist()
    for c in fitted:
        stores.save_bundles(spark, [c.model], t.feature_schema, f"{folder}/models/{c.algorithm}", stores.read_profile(spark, f"{folder}/training_profile")[0])
    registry.publish(spark, {name: getattr(t, name) for name in registry.TABLES}, best.model, best.algorithm, promoted, folder)
    rows = [
        (c.algorithm, c.accuracy, c.macro_f1, c is best, ("promoted" if promoted else "rejected") if c is best else None) for c in fitted
    ]
    spark.createDataFrame(
        rows, "algorithm string, test_accuracy double, test_macro_f1 double, selected boolean, decision string"
    ).write.parquet(f"{folder}/candidates")
    return spark.read.parquet(f"{folder}/candidates")


def at_least_production(t: Tables, best: candidates.Candidate, counted: DataFrame, classes: list[str]) -> bool:
    """Whether the candidate scores at least as well as the production model on the ``test`` rows."""
    held_out = counted.where(F.col("split") == "test")
    found = candidates.confusions(held_out, {"production": t.model()}, len(classes))["production"]
    champion = training.confusion_summary(found)["macro_f1"]
    return best.macro_f1 is not None and (champion is None or best.macro_f1 >= champion)
