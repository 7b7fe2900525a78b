"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import trim_unicode
from verdant.operators.scoring import StoredModel, load_models, production_model_id
from verdant.tables import FEATURES, distinct_rows, read_table, training_rows


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def inputs(self, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
        """Serving inputs with replayed rows collapsed.

        With ``columns``, only ``seq`` and those columns are kept: rows equal
        in ``seq`` are copies, so one row per ``seq`` is the same collapse
        with a shuffle that leaves out the long free-text notes.
        """
        if columns is None:
            return distinct_rows(self.input_log)
        return self.input_log.select("seq", *[c for c in columns if c != "seq"]).dropDuplicates(["seq"])

    def labels(self) -> DataFrame:
        """Label log with replayed rows collapsed."""
        return distinct_rows(self.label_log)

    def production_id(self) -> int:
        return production_model_id(self.model_registry)

    def has_production(self) -> bool:
        return not self.model_registry.where(F.col("stage") == "Production").isEmpty()

    def models(self, model_ids: list[int] | None = None) -> dict[int, StoredModel]:
        """Registered models with weights, linear or network, by id."""
        return load_models(self.model_registry, self.scaler_fits, self.model_weights, self.network_weights, FEATURES, model_ids)

    def model(self, model_id: int | None = None) -> StoredModel:
        """One registered model, the one in production by default."""
        wanted = self.production_id() if model_id is None else model_id
        found = self.models([wanted])
        if wanted not in found:
            raise LookupError(f"model {wanted} is not in the registry or has no weights")
        return found[wanted]

    def vocabulary(self, model_id: int | None = None) -> list[str]:
        """The classes of a model; by default those in production, or the newest ones if none is."""
        rows = self.model_registry
        if model_id is not None:
            rows = rows.where(F.col("model_id") == model_id)
        order = [F.desc(F.coalesce(F.col("stage") == "Production", F.lit(False))), F.desc("version"), F.desc("model_id")]
        if model_id is None and not self.has_production():
            order = [F.desc("registered_at"), F.desc("model_id")]
        row = rows.orderBy(*order).first()
        if row is None and model_id is None:
            return self._seed_classes()
        if row is None:
            raise LookupError(f"model {model_id} is not in the registry")
        return list(row["classes"])

    def _seed_classes(self, least_share: float = 0.05) -> list[str]:
        """The labels of the seed rows, for a registry without any model; rare ones are taken for errors."""
        label = trim_unicode("species")
        spelled = training_rows(self.label_log).where(label != "").groupBy(F.lower(label).alias("key"), label.alias("name")).count()
        classes = spelled.groupBy("key").agg(F.max_by("name", F.struct("count", "name")).alias("name"), F.sum("count").alias("n"))
        total = classes.agg(F.sum("n")).first()[0] or 0
        # At most one in ``least_share`` labels can be that common.
        found = sorted(r["name"] for r in classes.where(F.col("n") >= least_share * total).collect())
        if not found:
            raise LookupError("neither the registry nor the seed rows have classes")
        return found


# SQL fragment shared by reference queries: the production model row.
PRODUCTION_SQL = """
production AS (
  SELECT * FROM model_registry WHERE stage = 'Production'
  ORDER BY version DESC, model_id DESC LIMIT 1
)"""

# SQL fragment: one linear-model score table per (seq, class) for a scored
# input ``src(seq, sepal_length, sepal_width, petal_length, petal_width)``.
LINEAR_SCORE_SQL = """
fits AS (
  SELECT DISTINCT s.feature,
    CASE WHEN p.scaler = 'min-max' THEN s.fit_min ELSE s.fit_mean END AS shift,
    CASE WHEN p.scaler = 'min-max' THEN CASE WHEN s.fit_max - s.fit_min = 0 THEN 1 ELSE s.fit_max - s.fit_min END
         ELSE CASE WHEN s.fit_std = 0 THEN 1 ELSE s.fit_std END END AS divisor
  FROM scaler_fits s JOIN production p USING (model_id)
),
weights AS (
  SELECT DISTINCT w.class_name, w.term, w.weight FROM model_weights w JOIN production p USING (model_id)
),
classes AS (
  SELECT c.class_name, c.k FROM production p,
    unnest(p.classes) WITH ORDINALITY AS c(class_name, k)
),
cells AS (
  SELECT src_id, 'sepal_length' AS feature, sepal_length AS x FROM src UNION ALL
  SELECT src_id, 'sepal_width', sepal_width FROM src UNION ALL
  SELECT src_id, 'petal_length', petal_length FROM src UNION ALL
  SELECT src_id, 'petal_width', petal_width FROM src
),
bad AS (SELECT DISTINCT src_id FROM cells WHERE x IS NULL OR isnan(x)),
class_scores AS (
  SELECT c.src_id, k.k, k.class_name,
    (SELECT weight FROM weights w WHERE w.class_name = k.class_name AND w.term = 'intercept')
    + sum(w.weight * (c.x - f.shift) / f.divisor) AS score
  FROM cells c JOIN fits f USING (feature) CROSS JOIN classes k
  JOIN weights w ON w.class_name = k.class_name AND w.term = c.feature
  WHERE c.src_id NOT IN (SELECT src_id FROM bad)
  GROUP BY c.src_id, k.k, k.class_name
),
shifted AS (
  SELECT src_id, k, class_name, exp(score - max(score) OVER (PARTITION BY src_id)) AS e
  FROM class_scores
),
soft AS (
  SELECT src_id, k, class_name, e / sum(e) OVER (PARTITION BY src_id) AS p FROM shifted
),
top AS (
  SELECT src_id, min(k) FILTER (WHERE p = mx) AS k
  FROM (SELECT *, max(p) OVER (PARTITION BY src_id) AS mx FROM soft) GROUP BY src_id
),
scored AS (
  SELECT s.src_id, list(s.p ORDER BY s.k) AS probabilities,
    any_value(CASE WHEN s.k = t.k THEN s.class_name END ORDER BY (s.k = t.k) DESC) AS predicted_class,
    any_value(t.k) - 1 AS class_id
  FROM soft s JOIN top t USING (src_id) GROUP BY s.src_id
)"""
