"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that a running fold gathers before it starts from a stored total.
CHUNK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it.

    An expression used inside the function of ``transform`` or ``filter`` would
    be computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def folded_before(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of longs, the fold of all elements before it, from 0.

    Totals of chunks are folded first, so an array of a hundred thousand
    elements costs some millions of steps and not billions.
    """

    def fold(array: Column) -> Column:
        return F.aggregate(array, F.lit(0).cast("long"), merge)

    def chunk(i: Column) -> Column:
        return F.floor(i / CHUNK).cast("int")

    def with_totals(array: Column, totals: Column) -> Column:
        return F.transform(array, lambda _, i: merge(F.get(totals, chunk(i)), fold(F.slice(array, chunk(i) * CHUNK + 1, i % CHUNK))))

    def of(array: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), chunk(F.size(array))), lambda c: fold(F.slice(array, c * CHUNK + 1, F.lit(CHUNK))))
        totals = let(chunks, lambda sums: F.transform(sums, lambda _, c: fold(F.slice(sums, F.lit(1), c))))
        return let(totals, lambda known: with_totals(array, known))

    return let(values, of)


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches of ``pattern``: an array of ``start`` (code points from 0), ``end`` and ``found``.

    With ``context`` also ``before`` and ``after``, up to so many characters
    between a match and its neighbours.  The pattern must not match the empty
    string.  A null text gives null.
    """

    def of(found: Column) -> Column:
        # The text between the matches says where each one starts.
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(found, gaps)))

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.transform(gaps, lambda gap: F.char_length(gap).cast("long"))
        steps = F.zip_with(lengths, found, lambda gap, match: gap + F.coalesce(F.char_length(match), F.lit(0)))

        def around(i: Column) -> list[Column]:
            size = F.lit(context)
            return [F.right(F.get(gaps, i), size).alias("before"), F.left(F.get(gaps, i + 1), size).alias("after")] if context else []

        def at(ends: Column) -> Column:
            return F.transform(
                found,
                lambda match, i: F.struct(
                    (F.get(ends, i + 1) - F.char_length(match)).alias("start"), F.get(ends, i + 1).alias("end"), match.alias("found"), *around(i)
                ),
            )

        return let(folded_before(steps, lambda a, b: a + b), at)

    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string%s>>" % (",before:string,after:string" if context else ""))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.isNotNull(), F.coalesce(let(found, of), none))
