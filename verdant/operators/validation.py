"""Schemas inferred from training data, and checks of batches against them.

A schema is a small constraint frame, one row per feature: type,
``min_fraction``, ``domain`` (allowed strings), ``not_in_environment`` and
skew and drift thresholds.  Checks return one anomaly row per feature and
code; they never stop the job that scores the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from verdant.functions.columns import is_missing
from verdant.operators.profile import feature_type

SCHEMA_COLUMNS = (
    "feature string, type string, min_count int, min_fraction double, shape int, "
    "domain array<string>, not_in_environment array<string>, skew_threshold double, drift_threshold double"
)
MAX_DOMAIN = 100


def _missing(df: DataFrame, f: str):
    if isinstance(df.schema[f].dataType, (DoubleType, FloatType)):
        return is_missing(f)
    return F.col(f).isNull()


def infer_schema(
    df: DataFrame,
    features: list[str],
    label: str,
    threshold: float = 0.15,
    max_domain: int = MAX_DOMAIN,
) -> DataFrame:
    """Infer constraints from training rows.

    Never-missing features get ``min_fraction`` 1 and shape 1; a string
    feature with at most ``max_domain`` distinct values gets its sorted
    values as domain.  The label is excluded from SERVING and has no drift
    threshold.  One aggregation counts missing cells and bounded distinct
    sets; each set is capped at ``max_domain + 1`` values while it is built.
    """
    cols = [*features, label]
    aggs = [F.count(F.lit(1)).alias("_n")]
    strings = [c for c in cols if feature_type(df, c) == "STRING"]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(_missing(df, c)).alias(f"_m{i}"))
    for i, c in enumerate(strings):
        aggs.append(F.approx_count_distinct(c).alias(f"_a{i}"))
    r = df.agg(*aggs).first()
    domains = {}
    for i, c in enumerate(strings):
        if r[f"_a{i}"] <= 2 * max_domain:
            vals = [v[c] for v in df.where(F.col(c).isNotNull()).select(c).distinct().limit(max_domain + 1).collect()]
            if len(vals) <= max_domain:
                domains[c] = sorted(vals, key=lambda s: s.encode("utf-8"))
    rows = []
    for i, c in enumerate(cols):
        never_missing = r[f"_m{i}"] == 0
        typ = feature_type(df, c)
        rows.append(
            (
                c,
                "BYTES" if typ == "STRING" else typ,
                1,
                1.0 if never_missing else None,
                1 if never_missing else None,
                domains.get(c),
                ["SERVING"] if c == label else [],
                float(threshold),
                None if c == label else float(threshold),
            )
        )
    return df.sparkSession.createDataFrame(rows, SCHEMA_COLUMNS)


def _schema_rows(schema: DataFrame) -> list:
    return schema.select(
        "feature", "min_fraction", "domain", "not_in_environment"
    ).dropDuplicates(["feature"]).collect()


def anomalies(
    batch: DataFrame,
    schema: DataFrame,
    environment: str | None = None,
    with_domain: bool = True,
) -> DataFrame:
    """Anomalies of ``batch`` against ``schema``.

    Codes: ``SCHEMA_NEW_COLUMN``, ``SCHEMA_MISSING_COLUMN``,
    ``FEATURE_IN_WRONG_ENVIRONMENT``, ``FEATURE_TYPE_LOW_FRACTION_PRESENT``
    (measured = present share) and ``ENUM_TYPE_UNEXPECTED_STRING_VALUES``
    (measured = share of non-null values outside the domain, detail = those
    values sorted).  Returns ``feature, code, measured, detail``.
    """
    spark = batch.sparkSession
    rules = _schema_rows(schema)
    known = {r["feature"] for r in rules}
    static = [(c, "SCHEMA_NEW_COLUMN", None, None) for c in batch.columns if c not in known]
    checked = []
    for r in rules:
        f = r["feature"]
        excluded = environment is not None and environment in (r["not_in_environment"] or [])
        if f not in batch.columns:
            if not excluded:
                static.append((f, "SCHEMA_MISSING_COLUMN", None, None))
            continue
        if excluded:
            static.append((f, "FEATURE_IN_WRONG_ENVIRONMENT", None, None))
            continue
        checked.append(r)
    out = spark.createDataFrame(static, "feature string, code string, measured double, detail array<string>")
    if not checked:
        return out
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, r in enumerate(checked):
        aggs.append(F.count_if(~_missing(batch, r["feature"])).alias(f"_p{i}"))
    agg = batch.agg(*aggs)
    parts = []
    for i, r in enumerate(checked):
        if r["min_fraction"] is None:
            continue
        share = F.col(f"_p{i}") / F.col("_n")
        parts.append(
            F.when(
                (F.col("_n") > 0) & (share < F.lit(r["min_fraction"])),
                F.struct(
                    F.lit(r["feature"]).alias("feature"),
                    F.lit("FEATURE_TYPE_LOW_FRACTION_PRESENT").alias("code"),
                    share.alias("measured"),
                    F.lit(None).cast("array<string>").alias("detail"),
                ),
            )
        )
    if parts:
        presence = agg.select(F.explode(F.array_compact(F.array(*parts))).alias("a")).select("a.*")
        out = out.unionByName(presence)
    if with_domain:
        for r in checked:
            f, domain = r["feature"], r["domain"]
            if domain is None:
                continue
            vals = batch.where(F.col(f).isNotNull()).groupBy(F.col(f).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
            outside = ~F.col("value").isin(list(domain))
            dom = vals.agg(
                F.sum("cnt").alias("_all"),
                F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("_out"),
                F.array_sort(F.collect_list(F.when(outside, F.col("value")))).alias("_vals"),
            ).where(F.col("_out") > 0)
            out = out.unionByName(
                dom.select(
                    F.lit(f).alias("feature"),
                    F.lit("ENUM_TYPE_UNEXPECTED_STRING_VALUES").alias("code"),
                    (F.col("_out") / F.col("_all")).alias("measured"),
                    F.col("_vals").alias("detail"),
                )
            )
    return out


def presence_anomalies(batch: DataFrame, schema: DataFrame, environment: str | None = None) -> DataFrame:
    """Only the low-presence anomalies of ``batch`` (features present in it)."""
    return anomalies(batch, schema, environment, with_domain=False).where(
        F.col("code") == "FEATURE_TYPE_LOW_FRACTION_PRESENT"
    )


ROW_REASONS = ("missing", "not_a_number", "negative")


def row_reasons(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows per feature and reason (missing, not_a_number, negative), plus valid rows.

    One aggregation pass: every reason is a conditional count, and a row is
    valid when no reason holds for any feature.
    """
    aggs, clean = [], F.lit(True)
    for i, f in enumerate(features):
        c = F.col(f)
        conds = {"missing": c.isNull(), "not_a_number": F.isnan(c), "negative": c < 0}
        for reason, cond in conds.items():
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{i}:{reason}"))
            clean = clean & ~F.coalesce(cond, F.lit(False))
    aggs.append(F.count_if(clean).alias("all:valid"))
    agg = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.lit(reason).alias("reason"), F.col(f"`{i}:{reason}`").alias("n_rows"))
        for i, f in enumerate(features)
        for reason in ROW_REASONS
    ]
    rows.append(F.struct(F.lit("all").alias("feature"), F.lit("valid").alias("reason"), F.col("`all:valid`").alias("n_rows")))
    return agg.select(F.inline(F.array(*rows))).where(F.col("n_rows") > 0)
