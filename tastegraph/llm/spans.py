"""Positions of pattern matches as native columns.

Spark's regular-expression functions return matched texts but not their positions. Splitting the
text at the same pattern gives the pieces between the matches; adding up both lengths gives every
match's start and end in code points. Only texts with a match pay for the split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
#: Characters before and after a match that go with it, up to the next match.
NEAR = 40


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of a pattern that never matches the empty string."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, wherever ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def running_totals(numbers: Column) -> Column:
    """For every element of a filled array of integers, the sum of those before it.

    Sums of blocks, as many as a block has elements, keep the work per element at the square root of the array's size.
    """

    def within_blocks(numbers: Column, block: Column, before: Column) -> Column:
        first = lambda i: F.floor(i / block).cast("int")
        return F.transform(
            numbers, lambda _, i: F.get(before, first(i)) + _total(F.slice(numbers, first(i) * block + 1, i - first(i) * block))
        )

    def with_blocks(numbers: Column, block: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int"))
        return _with(
            F.transform(starts, lambda b: _total(F.slice(numbers, b * block + 1, block))),
            lambda totals: _with(
                F.transform(totals, lambda _, b: _total(F.slice(totals, F.lit(1), b))),
                lambda before: within_blocks(numbers, block, before),
            ),
        )

    return _with(numbers, lambda n: _with(F.ceil(F.sqrt(F.size(n))).cast("int"), lambda block: with_blocks(n, block)))


def located(text: Column, pattern: str, found: Column) -> Column:
    """``array<struct<start, end, value, before, after>>`` for ``found = matches(text, pattern)``."""

    def place(parts: Column) -> Column:
        before = running_totals(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["value"])))

        def span(part: Column) -> Column:
            start = part["before"] + F.length(part["part"]["gap"])
            value = part["part"]["value"]
            near = [F.right(part["part"]["gap"], F.lit(NEAR)).alias("before"), F.left(part["part"]["next"], F.lit(NEAR)).alias("after")]
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), *near)

        return F.transform(F.arrays_zip(parts.alias("part"), before.alias("before")), span)

    def with_gaps(gaps: Column) -> Column:
        before, after = (F.slice(gaps, F.lit(first), F.size(found)) for first in (1, 2))
        return _with(F.arrays_zip(before.alias("gap"), after.alias("next"), found.alias("value")), place)

    spans = _with(F.split(text, pattern, -1), with_gaps)
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN_TYPE))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, marker: Column | str) -> Column:
    """``text`` with every span replaced by a marker; overlapping spans share one marker.

    ``spans`` must be ordered by start.
    """
    mark = F.lit(marker) if isinstance(marker, str) else marker

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return (
            F.when(
                span["start"] >= state["at"],
                F.struct(span["end"].alias("at"), F.concat(state["out"], between, mark).alias("out")),
            )
            .otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, first, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
