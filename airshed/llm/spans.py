"""Pattern matches with their positions, as column expressions.

Spark's regular-expression functions return matched strings but not where they
lie. Splitting a text at a pattern gives the gaps between its matches, so the
positions follow from running lengths of gaps and matches. All positions count
code points, from 0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``add``, in log2(n) passes over the array."""
    passes = F.ceil(F.log2(F.size(values).cast("double"))).cast("int")

    def add_shifted(totals: Column, step: Column) -> Column:
        shift = F.pow(F.lit(2), step).cast("int")
        return F.transform(totals, lambda x, i: F.when(i < shift, x).otherwise(add(F.get(totals, i - shift), x)))

    return F.when(F.size(values) < 2, values).otherwise(
        F.aggregate(F.sequence(F.lit(0), passes - 1), values, add_shifted))


def running_lengths(lengths: Column) -> Column:
    return running(lengths, lambda total, x: total + x)


def _contexts(gaps: Column, found: Column, context: int, across: bool) -> Column:
    """The text before each match: since the previous match, or ``across`` earlier ones, which are left out.

    Gaps without letters, such as commas in a list, take no room then.
    """
    tails = F.transform(F.slice(gaps, 1, F.size(found)), lambda gap: F.substring(gap, -context, context))
    if not across:
        return tails
    worded = F.transform(tails, lambda tail: F.when(
        (F.length(tail) < context) & ~tail.rlike(r"\p{L}"), "").otherwise(tail))
    return running(worded, lambda earlier, own: F.when(own == "", earlier).otherwise(
        F.substring(F.concat(earlier, F.lit(" "), own), -context, context)))


def _pieces(text: Column, pattern: str, some: Callable[[Column, Column], Column], none: Column) -> Column:
    """``some(gaps, found)`` where the pattern occurs in the text, else ``none``."""
    return let(F.split(text, pattern, -1), lambda gaps: F.when(F.size(gaps) < 2, none).otherwise(
        let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: some(gaps, found))))


def matches(text: Column, pattern: str, context: int = 60, across: bool = False) -> Column:
    """Leftmost non-overlapping matches of a pattern that never matches the empty string.

    An array of structs: ``start``, ``end``, ``found`` (the matched string) and
    ``before`` (up to ``context`` characters since the previous match, or
    ``across`` earlier matches). A null text gives null, a text without matches an
    empty array.
    """
    kind = "array<struct<start:bigint,end:bigint,found:string,before:string>>"

    def located(gaps: Column, found: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                             lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long"))
        return let(running_lengths(lengths), lambda ends: let(
            _contexts(gaps, found, context, across), lambda before: F.transform(found, lambda hit, i: F.struct(
                (F.get(ends, i) - F.length(hit)).alias("start"), F.get(ends, i).alias("end"),
                hit.alias("found"), F.get(before, i).alias("before"))))).cast(kind)

    return _pieces(text, pattern, located, F.array().cast(kind))


def replace_matches(text: Column, pattern: str, replacement: Callable[[Column, Column], Column],
                    context: int = 60, across: bool = False) -> Column:
    """The text with each match exchanged for ``replacement(found, before)``."""
    def rebuilt(gaps: Column, found: Column) -> Column:
        parts = let(_contexts(gaps, found, context, across), lambda before: F.transform(
            found, lambda hit, i: F.concat(F.get(gaps, i), replacement(hit, F.get(before, i)))))
        return F.concat(F.array_join(parts, ""), F.element_at(gaps, -1))

    return _pieces(text, pattern, rebuilt, text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
