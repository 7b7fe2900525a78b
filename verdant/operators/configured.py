"""Evaluating scored rows with a list of metrics that the user chooses.

A metric is a name with arguments.  Names and arguments are checked before any
job starts.  Metrics that count are all computed from one confusion table, and
ROC areas from one ranking of the scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators import metrics
from verdant.session import checkpointed

COLUMNS = ("report_row", "report_column", "value")


@dataclass(frozen=True)
class Metric:
    """A metric by name, with its arguments; ``label`` names its rows where one metric is asked for twice."""

    name: str
    arguments: dict[str, str] = field(default_factory=dict)
    label: str | None = None


class Evaluation:
    """What the metrics of one evaluation share: each part is computed once, when first needed."""

    def __init__(self, usable: DataFrame, classes: DataFrame):
        self.usable, self.classes = usable, classes
        self.spark = usable.sparkSession

    @cached_property
    def confusion(self) -> DataFrame:
        return checkpointed(metrics.confusion(self.usable, ["model_id"]), self.spark)

    @cached_property
    def report(self) -> DataFrame:
        return checkpointed(metrics.report(self.confusion, ["model_id"]), self.spark)

    @cached_property
    def areas(self) -> DataFrame:
        """One-vs-rest ROC area of every class with its support."""
        found = metrics.auc_from_events(metrics.class_events(self.usable, ["model_id"]), ["model_id", "class_id"])
        return checkpointed(found, self.spark)


def _single(rows: DataFrame, value: str | Column) -> DataFrame:
    value = F.col(value) if isinstance(value, str) else value
    return rows.select("model_id", F.lit("").alias("report_row"), F.lit("").alias("report_column"), value.cast("double").alias("value"))


def _average(column: str) -> Callable[[Evaluation, str], DataFrame]:
    return lambda e, average: _single(e.report.where(F.col("report_row") == f"{average} avg"), column)


def _roc_auc(e: Evaluation, average: str) -> DataFrame:
    weight = F.col("n_pos") if average == "weighted" else F.lit(1)
    area = F.sum(F.col("auc") * weight) / F.sum(weight)
    return _single(e.areas.groupBy("model_id").agg(F.when(F.count_if(F.col("auc").isNull()) == 0, area).alias("auc")), "auc")


def _confusion_matrix(e: Evaluation) -> DataFrame:
    named = e.confusion.join(F.broadcast(e.classes), "model_id")
    return named.select(
        "model_id",
        F.concat(F.lit("True "), F.get("classes", F.col("true_id"))).alias("report_row"),
        F.concat(F.lit("Prediction "), F.get("classes", F.col("pred_id"))).alias("report_column"),
        F.col("count").cast("double").alias("value"),
    )


_AVERAGES = {"average": ("macro", "weighted")}
#: Each metric's function and the values that its arguments may have, the default first.
METRICS: dict[str, tuple[Callable[..., DataFrame], dict[str, tuple[str, ...]]]] = {
    "f1": (_average("f1"), _AVERAGES),
    "recall": (_average("recall"), _AVERAGES),
    "precision": (_average("precision"), _AVERAGES),
    "roc_auc_score": (_roc_auc, {"average": ("weighted", "macro")}),
    "confusion_matrix": (_confusion_matrix, {}),
    "accuracy": (lambda e: _single(metrics.accuracy(e.usable, ["model_id"]), "accuracy"), {}),
    "cohen_kappa": (lambda e: _single(metrics.kappa(e.confusion, ["model_id"]), "kappa"), {}),
    "log_loss": (lambda e: _single(metrics.log_loss(e.usable, ["model_id"]), "log_loss"), {}),
}
DEFAULT = (
    Metric("f1"), Metric("recall"), Metric("precision"), Metric("confusion_matrix"), Metric("roc_auc_score"),
)


def check_metrics(wanted: tuple[Metric, ...], score: str) -> None:
    """Raise ``ValueError`` for an unknown metric or argument, a label given twice, or a score that is no metric of the list."""
    labels = [m.label or m.name for m in wanted]
    for m in wanted:
        if m.name not in METRICS:
            raise ValueError(f"unknown metric {m.name!r}; expected one of {sorted(METRICS)}")
        allowed = METRICS[m.name][1]
        for argument, value in m.arguments.items():
            if value not in allowed.get(argument, ()):
                raise ValueError(f"metric {m.name!r} takes no {argument}={value!r}")
    if len({*labels}) < len(labels):
        raise ValueError(f"labels of metrics repeat: {labels}")
    if score not in labels:
        raise ValueError(f"the score {score!r} is none of the metrics {labels}")


def evaluate(scored: DataFrame, registry: DataFrame, wanted: tuple[Metric, ...] = DEFAULT, score: str = "f1") -> DataFrame:
    """``model_id, metric, report_row, report_column, value, is_score`` for every model with usable rows."""
    check_metrics(wanted, score)
    usable = metrics.usable_rows(scored, registry).where(~F.exists("probabilities", F.isnan))
    shared = Evaluation(checkpointed(usable, scored.sparkSession), registry.select("model_id", "classes").dropDuplicates(["model_id"]))
    parts = []
    for m in wanted:
        compute, allowed = METRICS[m.name]
        arguments = {name: values[0] for name, values in allowed.items()} | m.arguments
        label = m.label or m.name
        parts.append(compute(shared, **arguments).select("model_id", F.lit(label).alias("metric"), *COLUMNS, F.lit(label == score).alias("is_score")))
    return reduce(DataFrame.unionByName, parts)
