"""Feature scalers fitted on training rows and applied as column arithmetic.

Min-max maps ``x`` to ``(x - min) / (max - min)``; standardisation maps it to
``(x - mean) / sd`` with the population deviation.  A zero divisor is
replaced by 1, and neither clips.  Clipped min-max takes the 1% and 99%
quantiles for the ends and clips to them, so that a few impossible values do
not squeeze all others together.  Fitting is one aggregation; the
fitted statistics are a few numbers per feature, so applying them is a
projection that stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import value_or_null

SCALERS = ("min-max", "standardization", "clipped-min-max")
# Share of the training values beyond each bound of the clipped scaler.
CLIPPED_SHARE = 0.01


@dataclass(frozen=True)
class Scaler:
    """Per-feature shift and divisor: scaled = (x - shift) / divisor."""

    kind: str
    features: tuple[str, ...]
    shift: tuple[float, ...]
    divisor: tuple[float, ...]

    def column(self, feature: str, source: Column | None = None) -> Column:
        i = self.features.index(feature)
        x = F.col(feature) if source is None else source
        scaled = (x - F.lit(self.shift[i])) / F.lit(self.divisor[i])
        if self.kind != "clipped-min-max":
            return scaled
        # Written so that null and NaN stay what they are.
        return F.when(scaled < 0, 0.0).when((scaled > 1) & ~F.isnan(scaled), 1.0).otherwise(scaled)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: self.column(f) for f in self.features})


def _divisor(d: float | None) -> float:
    return 1.0 if d is None or d == 0 else float(d)


def from_statistics(kind: str, stats: dict[str, dict[str, float]], features: tuple[str, ...]) -> Scaler:
    """Scaler from per-feature statistics ``min``, ``max``, ``mean``, ``std``."""
    if kind not in SCALERS:
        raise ValueError(f"unknown scaler {kind!r}; expected one of {SCALERS}")
    if kind != "standardization":
        shift = tuple(float(stats[f]["min"]) for f in features)
        div = tuple(_divisor(stats[f]["max"] - stats[f]["min"]) for f in features)
    else:
        shift = tuple(float(stats[f]["mean"]) for f in features)
        div = tuple(_divisor(stats[f]["std"]) for f in features)
    return Scaler(kind, tuple(features), shift, div)


def fit(df: DataFrame, features: tuple[str, ...], kind: str = "min-max") -> Scaler:
    """Fit a scaler on non-missing values (null and NaN excluded)."""
    aggs = []
    for i, f in enumerate(features):
        v = value_or_null(F.col(f))
        clipped = kind == "clipped-min-max"
        aggs += [
            (F.percentile_approx(v, CLIPPED_SHARE) if clipped else F.min(v)).alias(f"min{i}"),
            (F.percentile_approx(v, 1 - CLIPPED_SHARE) if clipped else F.max(v)).alias(f"max{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_pop(v).alias(f"std{i}"),
        ]
    r = df.agg(*aggs).first()
    stats = {
        f: {"min": r[f"min{i}"], "max": r[f"max{i}"], "mean": r[f"mean{i}"], "std": r[f"std{i}"]}
        for i, f in enumerate(features)
    }
    if any(v is None for s in stats.values() for v in s.values()):
        raise ValueError("cannot fit a scaler: a feature has no values")
    return from_statistics(kind, stats, features)


def fit_counted(df: DataFrame, features: tuple[str, ...], weight: str) -> Scaler:
    """The clipped scaler of rows that each stand for ``weight`` equal ones."""
    ends = [F.percentile(f, [CLIPPED_SHARE, 1 - CLIPPED_SHARE], F.col(weight)).alias(f) for f in features]
    found = df.agg(*ends).first()
    if any(found[f] is None for f in features):
        raise ValueError("cannot fit a scaler: a feature has no values")
    stats = {f: {"min": found[f][0], "max": found[f][1]} for f in features}
    return from_statistics("clipped-min-max", stats, features)
