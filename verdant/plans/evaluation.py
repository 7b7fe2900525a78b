"""Evaluation jobs over scored rows: metrics per model, gates, selection,
champion against challenger, and stored evaluation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators import configured, metrics
from verdant.operators.distances import linf_distance
from verdant.plans.common import Tables
from verdant.session import checkpointed, run_folder, work_root
from verdant.tables import distinct_rows

BY = ["model_id"]


def _usable(t: Tables, scored: DataFrame | None = None) -> DataFrame:
    scored = distinct_rows(t.scored_rows) if scored is None else scored
    return metrics.usable_rows(scored, t.model_registry)


def _vocab(t: Tables) -> DataFrame:
    return t.model_registry.select("model_id", "classes").dropDuplicates(["model_id"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per model, counts of true against predicted class over the classes seen."""
    t = Tables(spark, root)
    conf = metrics.confusion(_usable(t), BY)
    v = _vocab(t)
    named = metrics.name_classes(conf, v, "true_id", "true_class")
    named = metrics.name_classes(named, v, "pred_id", "predicted_class")
    return named.select("model_id", "true_class", "predicted_class", "count")


_USABLE_SQL = """
usable AS (
  SELECT s.model_id, s.eval_set, s.eval_row, s.probabilities, r.classes, len(r.classes) AS k,
    list_position(list_transform(r.classes, lambda c: lower(c)), lower(regexp_replace(s.species, '^\\s+|\\s+$', '', 'g'))) - 1 AS label_id,
    list_position(s.probabilities, list_max(s.probabilities)) - 1 AS pred_id
  FROM (SELECT DISTINCT * FROM scored_rows) s JOIN model_registry r USING (model_id)
  WHERE s.probabilities IS NOT NULL AND len(s.probabilities) = len(r.classes)
    AND list_count(s.probabilities) = len(s.probabilities)
    AND list_position(list_transform(r.classes, lambda c: lower(c)), lower(regexp_replace(s.species, '^\\s+|\\s+$', '', 'g'))) > 0
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_USABLE_SQL.strip()},
counts AS (SELECT model_id, label_id, pred_id, count(*) AS n FROM usable GROUP BY ALL),
seen AS (SELECT DISTINCT model_id, label_id AS cid FROM counts UNION SELECT DISTINCT model_id, pred_id FROM counts),
grid AS (SELECT a.model_id, a.cid AS t, b.cid AS p FROM seen a JOIN seen b USING (model_id))
SELECT g.model_id, r.classes[g.t + 1] AS true_class, r.classes[g.p + 1] AS predicted_class, coalesce(c.n, 0)::BIGINT AS count
FROM grid g JOIN model_registry r USING (model_id)
LEFT JOIN counts c ON c.model_id = g.model_id AND c.label_id = g.t AND c.pred_id = g.p
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model, precision, recall, F1 and support per class and averaged."""
    t = Tables(spark, root)
    rep = metrics.report(metrics.confusion(_usable(t), BY), BY)
    named = metrics.name_classes(rep, _vocab(t), "class_id", "_name")
    return named.select(
        "model_id",
        F.coalesce("_name", "report_row").alias("report_row"),
        "precision",
        "recall",
        "f1",
        "support",
    )


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per model and evaluation set, the share of rows predicted right."""
    return metrics.accuracy(_usable(Tables(spark, root)), ["model_id", "eval_set"]).select(
        "model_id", "eval_set", "n_rows", "accuracy"
    )


ACCURACY_SQL = f"""
WITH {_USABLE_SQL.strip()}
SELECT model_id, eval_set, count(*) AS n_rows, avg(CASE WHEN label_id = pred_id THEN 1.0 ELSE 0.0 END) AS accuracy
FROM usable GROUP BY ALL
"""


def cohen_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Per model, unweighted Cohen's kappa of true against predicted class."""
    return metrics.kappa(metrics.confusion(_usable(Tables(spark, root)), BY), BY)


COHEN_KAPPA_SQL = f"""
WITH {_USABLE_SQL.strip()},
n AS (SELECT model_id, count(*)::DOUBLE AS n, avg(CASE WHEN label_id = pred_id THEN 1.0 ELSE 0.0 END) AS po FROM usable GROUP BY ALL),
lab AS (SELECT model_id, label_id AS c, count(*) AS nl FROM usable GROUP BY ALL),
pre AS (SELECT model_id, pred_id AS c, count(*) AS np FROM usable GROUP BY ALL),
pe AS (SELECT l.model_id, sum(l.nl * coalesce(p.np, 0))::DOUBLE AS s FROM lab l LEFT JOIN pre p USING (model_id, c) GROUP BY ALL)
SELECT n.model_id, CASE WHEN pe.s / (n.n * n.n) < 1 THEN (n.po - pe.s / (n.n * n.n)) / (1 - pe.s / (n.n * n.n)) END AS kappa
FROM n JOIN pe USING (model_id)
"""


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per model, mean negative log probability of the true class."""
    return metrics.log_loss(_usable(Tables(spark, root)), BY)


LOG_LOSS_SQL = f"""
WITH {_USABLE_SQL.strip()},
c AS (SELECT model_id, label_id, list_transform(probabilities, lambda x: least(greatest(x, 1e-15), 1 - 1e-15)) AS p FROM usable)
SELECT model_id, avg(-ln(p[label_id + 1] / list_sum(p))) AS log_loss FROM c GROUP BY model_id
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per model, one-vs-rest ROC area per class and its four averages."""
    t = Tables(spark, root)
    res = metrics.roc_auc(_usable(t), BY)
    named = metrics.name_classes(res, _vocab(t), "class_id", "_name")
    return named.select("model_id", F.coalesce("average", "_name").alias("average"), "auc")


def roc_auc_ovo(spark: SparkSession, root: str) -> DataFrame:
    """Per model, one-vs-one ROC area, macro and prevalence-weighted."""
    return metrics.roc_auc_ovo(_usable(Tables(spark, root)), BY)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per model and class, one-vs-rest false and true positive rates by threshold."""
    t = Tables(spark, root)
    c = metrics.name_classes(metrics.roc_curve(_usable(t), BY), _vocab(t), "class_id", "class")
    return c.select("model_id", "class", "point", "threshold", "fpr", "tpr")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per model and class, precision and recall by threshold."""
    t = Tables(spark, root)
    c = metrics.name_classes(metrics.pr_curve(_usable(t), BY), _vocab(t), "class_id", "class")
    return c.select("model_id", "class", "point", "threshold", "precision", "recall")


REPORT_COLUMNS = (("precision", "precision"), ("recall", "recall"), ("f1-score", "f1"), ("support", "support"))
SCALAR_METRICS = ("accuracy", "cohen_kappa", "log_loss", "roc_auc")


def metric_table(usable: DataFrame, registry: DataFrame, by: list[str], groups: DataFrame) -> DataFrame:
    """The metric suite as one long table: ``by..., metric, report_row, report_column, value, error``.

    ``groups`` lists every group to report (``by`` columns), so a group with
    no usable rows still gets rows, with null values and an error.  A metric
    that cannot be computed for a group gives a null value and its error,
    leaving the other metrics untouched.
    """
    acc = metrics.accuracy(usable, by)
    conf = metrics.confusion(usable, by)
    kap = metrics.kappa(conf, by)
    ll = metrics.log_loss(usable, by)
    auc = metrics.roc_auc(usable, by).where(F.col("average") == "weighted").select(*by, F.col("auc").alias("roc_auc"))
    scal = (
        groups.join(acc, by, "left").join(kap, by, "left").join(ll, by, "left").join(auc, by, "left")
    )
    no_rows = F.coalesce(F.col("n_rows"), F.lit(0)) == 0
    errors = {
        "accuracy": F.when(no_rows, F.lit("no usable rows")),
        "cohen_kappa": F.when(no_rows, F.lit("no usable rows")).when(F.col("kappa").isNull(), F.lit("expected agreement is 1")),
        "log_loss": F.when(no_rows, F.lit("no usable rows")),
        "roc_auc": F.when(no_rows, F.lit("no usable rows")).when(
            F.col("roc_auc").isNull(), F.lit("only one class present in labels")
        ),
    }
    values = {"accuracy": "accuracy", "cohen_kappa": "kappa", "log_loss": "log_loss", "roc_auc": "roc_auc"}
    scalars = scal.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.lit("").alias("report_row"),
                        F.lit("").alias("report_column"),
                        F.col(values[m]).cast("double").alias("value"),
                        errors[m].alias("error"),
                    )
                    for m in SCALAR_METRICS
                ]
            )
        ),
    )
    rep = metrics.report(conf, by)
    if "model_id" in by:
        reg = registry.select("model_id", "classes").dropDuplicates(["model_id"])
        rep = metrics.name_classes(rep, reg, "class_id", "_name")
        row_name = F.coalesce("_name", "report_row")
    else:
        row_name = F.col("report_row")
    cells = rep.select(
        *by,
        F.lit("classification_report").alias("metric"),
        row_name.alias("report_row"),
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("report_column"), F.col(c).cast("double").alias("value")) for name, c in REPORT_COLUMNS])
        ),
    ).withColumn("error", F.lit(None).cast("string"))
    missing = groups.join(usable.select(*by).distinct(), by, "left_anti").select(
        *by,
        F.lit("classification_report").alias("metric"),
        F.lit("").alias("report_row"),
        F.lit("").alias("report_column"),
        F.lit(None).cast("double").alias("value"),
        F.lit("no usable rows").alias("error"),
    )
    return scalars.unionByName(cells).unionByName(missing)


def metric_suite(spark: SparkSession, root: str) -> DataFrame:
    """Named metrics per model as one long table; a failing metric yields null and its error."""
    t = Tables(spark, root)
    groups = t.scored_rows.select("model_id").distinct()
    # Usable rows feed every metric below; staging them once saves a
    # deduplicating shuffle of the scored rows per metric.
    usable = checkpointed(metrics.usable_rows(distinct_rows(t.scored_rows), t.model_registry), spark)
    return metric_table(usable, t.model_registry, BY, groups)


def configured_evaluation(
    spark: SparkSession, root: str, wanted: tuple[configured.Metric, ...] = configured.DEFAULT, score: str = "f1"
) -> DataFrame:
    """Every scored model by the user's own list of metrics, with the one marked that selects models."""
    configured.check_metrics(wanted, score)
    t = Tables(spark, root)
    return configured.evaluate(distinct_rows(t.scored_rows), t.model_registry, wanted, score)


def gate(score: DataFrame, threshold: float = 0.85) -> DataFrame:
    """``verdict``: 'success' when the score reaches the threshold (equality passes)."""
    return score.withColumn(
        "verdict", F.when(F.col("score") >= F.lit(float(threshold)), F.lit("success")).otherwise(F.lit("fail"))
    )


def model_gate(spark: SparkSession, root: str, threshold: float = 0.85) -> DataFrame:
    """Pass or fail each model on macro F1 against the threshold."""
    t = Tables(spark, root)
    f1 = metrics.macro_f1(_usable(t), BY)
    models = t.model_registry.select("model_id").distinct()
    scored = models.join(f1, BY, "left").select("model_id", F.col("macro_f1").alias("score"))
    return gate(scored, threshold).select("model_id", "score", "verdict")


MODEL_GATE_SQL = f"""
WITH {_USABLE_SQL.strip()},
seen AS (SELECT DISTINCT model_id, label_id AS c FROM usable UNION SELECT DISTINCT model_id, pred_id FROM usable),
pc AS (
  SELECT s.model_id, s.c,
    count(*) FILTER (WHERE u.label_id = s.c AND u.pred_id = s.c) AS tp,
    count(*) FILTER (WHERE u.label_id <> s.c AND u.pred_id = s.c) AS fp,
    count(*) FILTER (WHERE u.label_id = s.c AND u.pred_id <> s.c) AS fn
  FROM seen s JOIN usable u USING (model_id) GROUP BY ALL
),
f AS (
  SELECT model_id,
    avg(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END) AS score
  FROM pc GROUP BY model_id
)
SELECT m.model_id, f.score, CASE WHEN f.score >= 0.85 THEN 'success' ELSE 'fail' END AS verdict
FROM (SELECT DISTINCT model_id FROM model_registry) m LEFT JOIN f USING (model_id)
"""


def _common_rows(scored: DataFrame, model_ids: list[int]) -> DataFrame:
    """Holdout rows of examples scored by every one of ``model_ids``."""
    hold = scored.where((F.col("eval_set") == "holdout") & F.col("model_id").isin(model_ids))
    shared = (
        hold.groupBy("eval_row")
        .agg(F.count_distinct("model_id").alias("_m"))
        .where(F.col("_m") == len(set(model_ids)))
        .select("eval_row")
    )
    return hold.join(shared, "eval_row", "left_semi")


def model_select(spark: SparkSession, root: str) -> DataFrame:
    """Score every registered model on the same holdout rows and keep the best.

    Candidates are ranked by macro F1; the lower model id wins ties and a
    null score ranks last.
    """
    t = Tables(spark, root)
    ids = sorted(r["model_id"] for r in t.model_registry.select("model_id").distinct().collect())
    rows = _common_rows(distinct_rows(t.scored_rows), ids)
    f1 = metrics.macro_f1(metrics.usable_rows(rows, t.model_registry), BY)
    cands = spark.createDataFrame([(i,) for i in ids], "model_id bigint").join(f1, BY, "left")
    # Few candidates: the ranking window covers one row per model.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last("macro_f1"), F.asc("model_id"))
    return cands.select(
        "model_id",
        F.col("macro_f1").alias("score"),
        F.row_number().over(w).cast("int").alias("rank"),
    ).withColumn("selected", F.col("rank") == 1)


def _registry_row(t: Tables, cond, order) -> dict | None:
    r = t.model_registry.where(cond).orderBy(*order).first()
    return r.asDict() if r is not None else None


def champion_challenger(spark: SparkSession, root: str, decisions: str | None = None) -> DataFrame:
    """Compare the newest staged model with production on shared holdout rows.

    The challenger is promoted when there is no champion or when it scores
    at least as well (ties promote); it then becomes the champion's version
    plus one.  The decision is appended to one table for all runs, the folder
    ``decisions`` or else ``promotions`` in the work folder.  The registry is
    rewritten under the run's folder, with the promoted model in production
    under its new version.
    """
    t = Tables(spark, root)
    challenger = _registry_row(t, F.col("stage") == "Staging", [F.desc("registered_at"), F.desc("model_id")])
    champion = _registry_row(t, F.col("stage") == "Production", [F.desc("version"), F.desc("model_id")])
    if challenger is None:
        raise LookupError("no Staging model to compare")
    ids = [challenger["model_id"]] + ([champion["model_id"]] if champion else [])
    rows = _common_rows(distinct_rows(t.scored_rows), ids)
    f1 = {
        r["model_id"]: r["macro_f1"]
        for r in metrics.macro_f1(metrics.usable_rows(rows, t.model_registry), BY).collect()
    }
    ch_score = f1.get(challenger["model_id"])
    cp_score = f1.get(champion["model_id"]) if champion else None
    if champion is None:
        promoted = True
    else:
        promoted = ch_score is not None and (cp_score is None or ch_score >= cp_score)
    new_version = ((champion["version"] if champion else 0) + 1) if promoted else None
    out = [("challenger", challenger["model_id"], ch_score, "promoted" if promoted else "rejected", new_version)]
    if champion:
        out.append(("champion", champion["model_id"], cp_score, None, None))
    result = spark.createDataFrame(out, "role string, model_id bigint, score double, decision string, new_version int")
    folder = run_folder(spark, "champion_challenger")
    decisions = decisions or f"{work_root(spark)}/verdant/promotions"
    run = folder.rpartition("/")[2]
    result.withColumns({"decided_at": F.current_timestamp(), "run": F.lit(run)}).write.mode("append").parquet(decisions)
    if promoted:
        stage = (
            F.when(F.col("model_id") == challenger["model_id"], F.lit("Production"))
            .when(F.col("stage") == "Production", F.lit("Archived"))
            .otherwise(F.col("stage"))
        )
        version = F.when(F.col("model_id") == challenger["model_id"], F.lit(new_version)).otherwise(F.col("version"))
        t.model_registry.withColumns({"stage": stage, "version": version}).write.parquet(f"{folder}/model_registry.parquet")
    return spark.read.parquet(decisions).where(F.col("run") == run).select(*result.columns)


def eval_result_io(spark: SparkSession, root: str) -> DataFrame:
    """Store accuracy and row count per model partitioned by model, then find them again.

    The results are written with one folder per model; reading the root
    discovers the partitions, and models without scored rows simply have
    no folder.
    """
    t = Tables(spark, root)
    acc = metrics.accuracy(_usable(t), BY)
    long = acc.select(
        "model_id",
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
                F.struct(F.lit("n_rows").alias("metric"), F.col("n_rows").cast("double").alias("value")),
            )
        ),
    )
    folder = run_folder(spark, "eval_results")
    long.write.partitionBy("model_id").parquet(folder)
    back = spark.read.option("basePath", folder).parquet(folder)
    return back.select(F.col("model_id").cast("bigint"), "metric", "value")


EVAL_RESULT_IO_SQL = f"""
WITH {_USABLE_SQL.strip()}
SELECT model_id, 'accuracy' AS metric, avg(CASE WHEN label_id = pred_id THEN 1.0 ELSE 0.0 END) AS value FROM usable GROUP BY model_id
UNION ALL SELECT model_id, 'n_rows', count(*)::DOUBLE FROM usable GROUP BY model_id
"""


def model_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate each model on its labelled scored rows, in one long metric table.

    Metrics: accuracy, kappa, log loss, macro and weighted F1, weighted
    one-vs-rest ROC area, row count, and label skew: the L-infinity
    distance between the label shares of the holdout and window sets.  The
    table is written partitioned by model, and the label profile of the
    evaluation data is stored for later drift checks.
    """
    t = Tables(spark, root)
    usable = checkpointed(_usable(t), spark)
    acc = metrics.accuracy(usable, BY)
    conf = metrics.confusion(usable, BY)
    kap = metrics.kappa(conf, BY)
    ll = metrics.log_loss(usable, BY)
    f1 = metrics.macro_f1(usable, BY)
    auc = metrics.roc_auc(usable, BY).where(F.col("average") == "weighted").select(*BY, F.col("auc").alias("roc_auc_weighted"))
    freq = usable.groupBy("model_id", "eval_set", F.col("label_id").alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
    hold = freq.where(F.col("eval_set") == "holdout").drop("eval_set").withColumn("value", F.col("value").cast("string"))
    win = freq.where(F.col("eval_set") == "window").drop("eval_set").withColumn("value", F.col("value").cast("string"))
    linf = linf_distance(hold, win, BY).select("model_id", F.col("distance").alias("label_linf"))
    wide = acc.join(kap, BY, "left").join(ll, BY, "left").join(f1, BY, "left").join(auc, BY, "left").join(linf, BY, "left")
    names = ("accuracy", "cohen_kappa", "log_loss", "macro_f1", "weighted_f1", "roc_auc_weighted", "n_rows", "label_linf")
    source = {"cohen_kappa": "kappa"}
    long = wide.select(
        "model_id",
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(source.get(n, n)).cast("double").alias("value")) for n in names])),
    )
    folder = run_folder(spark, "model_analysis")
    long.write.partitionBy("model_id").parquet(f"{folder}/metrics")
    freq.write.parquet(f"{folder}/label_profile")
    return spark.read.parquet(f"{folder}/metrics").select(F.col("model_id").cast("bigint"), "metric", "value")
