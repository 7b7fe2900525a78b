"""Small column expressions: missing values, label matching, argmax, draws."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space (Java regex property).
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """Null, or NaN for doubles: the value is absent for profiling."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def present(c: str | Column) -> Column:
    return ~is_missing(c)


def value_or_null(c: str | Column) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def trim_unicode(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs, NBSP, ...)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def class_position(label: str | Column, classes: str | Column) -> Column:
    """1-based position of the vocabulary class matching ``label``, or 0.

    The label is trimmed of Unicode white space and compared ignoring case;
    a null label gives null.
    """
    key = F.lower(trim_unicode(label))
    return F.array_position(F.transform(col(classes), lambda x: F.lower(x)), key)


def class_id(label: str | Column, classes: str | Column) -> Column:
    """0-based vocabulary id of ``label``, null when it matches no class."""
    p = class_position(label, classes)
    return F.when(p > 0, (p - 1).cast("int"))


def canonical_label(label: str | Column, classes: str | Column) -> Column:
    """Vocabulary spelling of ``label``, null when it matches no class."""
    p = class_position(label, classes)
    return F.when(p > 0, F.get(col(classes), (p - 1).cast("int")))


def first_argmax(values: str | Column) -> Column:
    """0-based position of the first maximum of a numeric array."""
    v = col(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def usable_probabilities(probs: str | Column, k: int | Column) -> Column:
    """True when the array is present, has ``k`` elements and none is null."""
    p = col(probs)
    k = k if isinstance(k, Column) else F.lit(k)
    return p.isNotNull() & (F.size(p) == k) & F.forall(p, lambda x: x.isNotNull())


def hash_bits(seed: int | str, *keys: str | Column) -> Column:
    """52-bit integer from md5 of ``seed:key1:key2...`` (first 13 hex digits).

    Identical on every engine that has md5 and base-16 parsing, and fixed by
    seed and key alone, whatever the partitioning.
    """
    parts = [F.lit(str(seed))] + [col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def uniform(seed: int | str, *keys: str | Column) -> Column:
    """Uniform draw in (0, 1) from seed and key: (h + 0.5) / 2^52."""
    return (hash_bits(seed, *keys).cast("double") + F.lit(0.5)) / F.lit(float(2**52))


def normal(seed: int | str, *keys: str | Column) -> Column:
    """Standard normal draw from seed and key by the Box-Muller transform."""
    u1 = uniform(seed, *keys, F.lit("u1"))
    u2 = uniform(seed, *keys, F.lit("u2"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
