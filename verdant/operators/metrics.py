"""Evaluation metrics over scored rows, per group (model, window, split).

Input is a *usable* frame: ``by..., label_id, pred_id, probabilities, k,
classes`` where ids are 0-based vocabulary positions.  Counting metrics
(confusion matrix, report, accuracy, kappa) are grouped counts; ranking
metrics (ROC area, curves) count rows per distinct score and take running
sums over scores with ``prefix_sums``, so no group is ever sorted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import class_id, first_argmax, usable_probabilities
from verdant.functions.ordering import prefix_sums

EPS = 1e-15


def usable_rows(scored: DataFrame, registry: DataFrame, label: str = "species") -> DataFrame:
    """Scored rows that metrics can use, with label and predicted ids.

    Joins the model's class list (the registry is a small table, broadcast),
    keeps rows whose probabilities have K non-null values and whose label
    matches a class after trimming and ignoring case.
    """
    reg = registry.select("model_id", "classes").dropDuplicates(["model_id"])
    joined = scored.join(F.broadcast(reg), "model_id")
    k = F.size("classes")
    return (
        joined.withColumn("k", k)
        .withColumn("label_id", class_id(label, "classes"))
        .where(usable_probabilities("probabilities", F.col("k")) & F.col("label_id").isNotNull())
        .withColumn("pred_id", first_argmax("probabilities"))
    )


def confusion(usable: DataFrame, by: list[str]) -> DataFrame:
    """``by..., true_id, pred_id, count`` over C x C, zeros included.

    C holds the classes occurring as label or prediction in the group.
    """
    counts = usable.groupBy(*by, F.col("label_id").alias("true_id"), "pred_id").agg(F.count(F.lit(1)).alias("count"))
    seen = (
        counts.select(*by, F.explode(F.array("true_id", "pred_id")).alias("cid"))
        .groupBy(*by)
        .agg(F.array_sort(F.collect_set("cid")).alias("_c"))
    )
    grid = seen.select(*by, F.explode("_c").alias("true_id"), "_c").select(*by, "true_id", F.explode("_c").alias("pred_id"))
    return grid.join(counts, [*by, "true_id", "pred_id"], "left").select(
        *by, "true_id", "pred_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def per_class(conf: DataFrame, by: list[str]) -> DataFrame:
    """``by..., class_id, tp, fp, fn, support`` from a confusion frame."""
    tp = conf.where(F.col("true_id") == F.col("pred_id")).select(*by, F.col("true_id").alias("class_id"), F.col("count").alias("tp"))
    row = conf.groupBy(*by, F.col("true_id").alias("class_id")).agg(F.sum("count").alias("support"))
    col = conf.groupBy(*by, F.col("pred_id").alias("class_id")).agg(F.sum("count").alias("predicted"))
    return tp.join(row, [*by, "class_id"]).join(col, [*by, "class_id"]).select(
        *by,
        "class_id",
        "tp",
        (F.col("predicted") - F.col("tp")).alias("fp"),
        (F.col("support") - F.col("tp")).alias("fn"),
        F.col("support").cast("bigint").alias("support"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def report(conf: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages.

    Returns ``by..., class_id (null for averages), report_row, precision,
    recall, f1, support``; ``report_row`` is the class id as a string for
    classes, to be named by the caller, or 'macro avg' / 'weighted avg'.
    """
    pc = per_class(conf, by)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    cls = pc.select(*by, "class_id", p.alias("precision"), r.alias("recall"), "support")
    cls = cls.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    avg = cls.groupBy(*by).agg(
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum("support").alias("n"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    macro = avg.select(
        *by, F.lit(None).cast("int").alias("class_id"), F.lit("macro avg").alias("report_row"),
        F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support"),
    )
    weighted = avg.select(
        *by, F.lit(None).cast("int").alias("class_id"), F.lit("weighted avg").alias("report_row"),
        _ratio(F.col("wp"), F.col("n")).alias("precision"), _ratio(F.col("wr"), F.col("n")).alias("recall"),
        _ratio(F.col("wf"), F.col("n")).alias("f1"), F.col("n").cast("bigint").alias("support"),
    )
    classes = cls.select(*by, "class_id", F.col("class_id").cast("string").alias("report_row"), "precision", "recall", "f1", "support")
    return classes.unionByName(macro).unionByName(weighted)


def macro_f1(usable: DataFrame, by: list[str]) -> DataFrame:
    """``by..., macro_f1, weighted_f1``: F1 averages over classes seen in the group."""
    return f1_summary(usable, by).drop("n_rows")


def f1_summary(usable: DataFrame, by: list[str]) -> DataFrame:
    """``by..., n_rows, macro_f1, weighted_f1`` in two small aggregations."""
    return f1_of_counts(usable.groupBy(*by, "label_id", "pred_id").count(), by)


def f1_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``f1_summary`` of rows counted as ``by..., label_id, pred_id, count``.

    Each (true, predicted) count adds its rows to the support of the true
    class and to the predictions of the predicted class; one grouped sum
    then gives tp, support and predictions per class seen, and F1 follows
    with the same arithmetic as the full report.
    """
    counts = counts.select(*by, F.col("label_id").alias("_t"), F.col("pred_id").alias("_p"), F.col("count").alias("_c"))
    zero = F.lit(0).cast("bigint")
    sides = counts.select(
        *by,
        F.inline(
            F.array(
                F.struct(
                    F.col("_t").alias("class_id"),
                    F.col("_c").alias("support"),
                    F.when(F.col("_t") == F.col("_p"), F.col("_c")).otherwise(zero).alias("tp"),
                    zero.alias("predicted"),
                ),
                F.struct(F.col("_p").alias("class_id"), zero.alias("support"), zero.alias("tp"), F.col("_c").alias("predicted")),
            )
        ),
    )
    pc = sides.groupBy(*by, "class_id").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted")
    )
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    f1 = pc.select(*by, "support", _ratio(2 * p * r, p + r).alias("f1"))
    return f1.groupBy(*by).agg(
        F.sum("support").cast("bigint").alias("n_rows"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )


def accuracy(usable: DataFrame, by: list[str]) -> DataFrame:
    """``by..., n_rows, accuracy``."""
    return usable.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("label_id") == F.col("pred_id")).cast("double")).alias("accuracy"),
    )


def kappa(conf: DataFrame, by: list[str]) -> DataFrame:
    """``by..., kappa``: unweighted Cohen's kappa, null when expected agreement is 1."""
    pc = per_class(conf, by).withColumn("predicted", F.col("tp") + F.col("fp"))
    agg = pc.groupBy(*by).agg(
        F.sum("tp").alias("agree"),
        F.sum("support").alias("n"),
        F.sum(F.col("support").cast("double") * F.col("predicted").cast("double")).alias("pe_num"),
    )
    po = F.col("agree") / F.col("n")
    pe = F.col("pe_num") / (F.col("n").cast("double") * F.col("n").cast("double"))
    return agg.select(*by, F.when(pe < 1.0, (po - pe) / (F.lit(1.0) - pe)).alias("kappa"))


def log_loss(usable: DataFrame, by: list[str]) -> DataFrame:
    """``by..., log_loss``: mean -ln p(true) after clipping and renormalising."""
    clipped = F.transform("probabilities", lambda x: F.least(F.greatest(x, F.lit(EPS)), F.lit(1 - EPS)))
    total = F.aggregate(clipped, F.lit(0.0), lambda a, x: a + x)
    p_true = F.get(clipped, F.col("label_id")) / total
    return usable.groupBy(*by).agg(F.avg(-F.log(p_true)).alias("log_loss"))


def class_events(usable: DataFrame, by: list[str]) -> DataFrame:
    """One row per usable row and class: ``by..., class_id, score, positive``."""
    return usable.select(
        *by,
        "label_id",
        F.posexplode("probabilities").alias("class_id", "score"),
    ).select(*by, "class_id", "score", (F.col("class_id") == F.col("label_id")).alias("positive"))


def auc_from_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """ROC area per group of ``keys..., score, positive`` events, ties counting half.

    Returns ``keys..., auc, n_pos, n_neg``; ``auc`` is null when a group
    lacks positives or negatives.
    """
    counts = events.groupBy(*keys, "score").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")
    )
    ranked = prefix_sums(counts, keys, "score", ["neg"])
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg") * 0.5)).alias("_num"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *keys,
        F.when(ok, F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
        "n_pos",
        "n_neg",
    )


def roc_auc(usable: DataFrame, by: list[str]) -> DataFrame:
    """One-vs-rest ROC area per class and its macro, weighted, micro and samples averages.

    Returns ``by..., class_id (null for averages), average, auc``.
    """
    ev = class_events(usable, by)
    per = auc_from_events(ev, [*by, "class_id"])
    # Every vocabulary class appears, with null area when it cannot be computed.
    classes = usable.select(*by, "k").distinct().select(*by, F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("class_id"))
    per = classes.join(per, [*by, "class_id"], "left")
    avgs = per.groupBy(*by).agg(
        F.avg("auc").alias("macro"),
        (F.sum(F.when(F.col("auc").isNotNull(), F.col("auc") * F.col("n_pos"))) / F.sum(F.when(F.col("auc").isNotNull(), F.col("n_pos")))).alias("weighted"),
    )
    micro = auc_from_events(ev, by).select(*by, F.col("auc").alias("micro"))
    # Samples: per row, the area of its K scores with its label as the only positive.
    own = F.get(F.col("probabilities"), F.col("label_id"))
    lower = F.size(F.filter("probabilities", lambda x: x < own))
    equal = F.size(F.filter("probabilities", lambda x: x == own)) - 1
    row_auc = F.when(F.col("k") > 1, (lower + equal * 0.5) / (F.col("k") - 1))
    samples = usable.groupBy(*by).agg(F.avg(row_auc).alias("samples"))
    summary = avgs.join(micro, by, "full").join(samples, by, "full")
    long = summary.select(
        *by,
        F.inline(
            F.array(
                *[F.struct(F.lit(a).alias("average"), F.col(a).alias("auc")) for a in ("macro", "weighted", "micro", "samples")]
            )
        ),
    ).withColumn("class_id", F.lit(None).cast("int"))
    cls = per.select(*by, F.col("class_id").cast("int"), F.lit(None).cast("string").alias("average"), "auc")
    return cls.unionByName(long)


def roc_auc_ovo(usable: DataFrame, by: list[str]) -> DataFrame:
    """One-vs-one ROC area over label pairs: ``by..., average ('macro', 'weighted'), auc``.

    For a directed pair (a, b) the rows labelled a are positives, those
    labelled b negatives, and the score is the probability of a.
    """
    ev = usable.select(*by, "label_id", "k", F.posexplode("probabilities").alias("a", "score"))
    others = F.filter(F.sequence(F.lit(0), F.col("k") - 1), lambda b: b != F.col("a"))
    directed = (
        ev.withColumn("b", F.when(F.col("label_id") == F.col("a"), others).otherwise(F.array(F.col("label_id"))))
        .select(*by, "a", F.explode("b").alias("b"), "score", (F.col("label_id") == F.col("a")).alias("positive"))
    )
    d = auc_from_events(directed, [*by, "a", "b"])
    n = usable.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    pairs = (
        d.where(F.col("a") < F.col("b")).alias("x")
        .join(d.alias("y"), [F.col(f"x.{c}") == F.col(f"y.{c}") for c in by] + [F.col("x.a") == F.col("y.b"), F.col("x.b") == F.col("y.a")])
        .where(F.col("x.auc").isNotNull() & F.col("y.auc").isNotNull())
        .select(*[F.col(f"x.{c}").alias(c) for c in by], ((F.col("x.auc") + F.col("y.auc")) / 2).alias("pair_auc"), (F.col("x.n_pos") + F.col("x.n_neg")).alias("pair_rows"))
        .join(n, by)
    )
    agg = pairs.groupBy(*by).agg(
        F.avg("pair_auc").alias("macro"),
        (F.sum(F.col("pair_auc") * F.col("pair_rows") / F.col("_n")) / F.sum(F.col("pair_rows") / F.col("_n"))).alias("weighted"),
    )
    return agg.select(*by, F.inline(F.array(*[F.struct(F.lit(a).alias("average"), F.col(a).alias("auc")) for a in ("macro", "weighted")])))


def _threshold_counts(usable: DataFrame, by: list[str]) -> DataFrame:
    ev = class_events(usable, by)
    return ev.groupBy(*by, "class_id", "score").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")
    )


def roc_curve(usable: DataFrame, by: list[str]) -> DataFrame:
    """One-vs-rest ROC points per class: ``by..., class_id, point, threshold, fpr, tpr``.

    Thresholds are distinct scores in falling order; a point is dropped when
    the steps before and after it are both purely vertical or both purely
    horizontal.  The first point is (0, 0) with a null threshold.
    """
    keys = [*by, "class_id"]
    c = _threshold_counts(usable, by).withColumn("one", F.lit(1))
    c = prefix_sums(c, keys, "score", ["pos", "neg", "one"], descending=True)
    totals = c.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("T"))
    pts = c.join(totals, keys).where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *keys,
        F.col("one_before").alias("i"),
        "T",
        "score",
        (F.col("pos") + F.col("pos_before")).alias("tp"),
        (F.col("neg") + F.col("neg_before")).alias("fp"),
        "P",
        "N",
    )
    prev = pts.select(*keys, (F.col("i") + 1).alias("i"), F.col("tp").alias("tp0"), F.col("fp").alias("fp0"))
    nxt = pts.select(*keys, (F.col("i") - 1).alias("i"), F.col("tp").alias("tp2"), F.col("fp").alias("fp2"))
    j = pts.join(prev, [*keys, "i"], "left").join(nxt, [*keys, "i"], "left")
    # The highest threshold follows the origin.
    j = j.withColumns({c: F.when(F.col("i") == 0, F.lit(0)).otherwise(F.col(c)) for c in ("tp0", "fp0")})
    vertical = (F.col("fp0") == F.col("fp")) & (F.col("fp") == F.col("fp2"))
    horizontal = (F.col("tp0") == F.col("tp")) & (F.col("tp") == F.col("tp2"))
    kept = j.where(~F.coalesce(vertical | horizontal, F.lit(False))).withColumn("one", F.lit(1))
    kept = prefix_sums(kept.select(*keys, "score", "tp", "fp", "P", "N", "one"), keys, "score", ["one"], descending=True)
    curve = kept.select(
        *keys,
        (F.col("one_before") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    origin = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(curve)


def pr_curve(usable: DataFrame, by: list[str]) -> DataFrame:
    """Precision-recall points per class: ``by..., class_id, point, threshold, precision, recall``.

    Thresholds are distinct scores from the highest one reaching full
    recall (the lowest positive score) upwards; a final point has recall 0,
    precision 1 and a null threshold.  Points are numbered by falling recall.
    """
    keys = [*by, "class_id"]
    c = _threshold_counts(usable, by)
    lowest = c.where(F.col("pos") > 0).groupBy(*keys).agg(F.min("score").alias("_lo"), F.sum("pos").alias("P"))
    c = c.join(lowest, keys).where(F.col("score") >= F.col("_lo")).withColumn("one", F.lit(1))
    c = prefix_sums(c, keys, "score", ["pos", "neg"], descending=True)
    c = prefix_sums(c, keys, "score", ["one"], descending=False)
    tp = F.col("pos") + F.col("pos_before")
    fp = F.col("neg") + F.col("neg_before")
    curve = c.select(
        *keys,
        F.col("one_before").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (tp / (tp + fp)).alias("precision"),
        (tp / F.col("P")).alias("recall"),
    )
    final = c.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("point")).select(
        *keys, "point", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return curve.unionByName(final)


def name_classes(df: DataFrame, vocab: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Replace a 0-based class id by its name from ``vocab(model_id, classes)``."""
    return df.join(F.broadcast(vocab), "model_id").withColumn(
        name_col, F.get(F.col("classes"), F.col(id_col))
    ).drop("classes")


__all__ = [
    "usable_rows", "confusion", "per_class", "report", "macro_f1", "accuracy", "kappa", "log_loss",
    "auc_from_events", "roc_auc", "roc_auc_ovo", "roc_curve", "pr_curve", "name_classes",
]
