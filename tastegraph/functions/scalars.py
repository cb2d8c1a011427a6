"""Scalar features and helpers used across the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegraph.config import ROUND_PLACES
from tastegraph.sources.tables import COMPLIMENT_COLUMNS


def scale_longitude(longitude: Column) -> Column:
    """(longitude + 180) / 360, or 0.5 when missing; no clamping."""
    return F.coalesce((longitude.cast("double") + F.lit(180.0)) / F.lit(360.0), F.lit(0.5))


def scale_latitude(latitude: Column) -> Column:
    """(latitude + 90) / 180, or 0.5 when missing; no clamping."""
    return F.coalesce((latitude.cast("double") + F.lit(90.0)) / F.lit(180.0), F.lit(0.5))


def compliment_total(*cols: Column) -> Column:
    """Sum of the eleven compliment counters as a double; null if any counter is null."""
    parts = [c.cast("double") for c in (cols or [F.col(name) for name in COMPLIMENT_COLUMNS])]
    return reduce(lambda a, b: a + b, parts)


def is_json_value(text: Column) -> Column:
    """True when the text is exactly one valid JSON value; text after it and single quotes make it invalid."""
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    valid = F.from_json(wrapped, "value string, corrupt string", strict)["corrupt"].isNull()
    return F.coalesce(one_value & valid, F.lit(False))


def checkin_size(time: Column) -> Column:
    """Size of a raw check-in ``time`` value.

    A JSON object gives its number of top-level keys, a JSON array its number of elements, and
    anything else (a plain comma-separated string of times) its length in characters. Null stays
    null.
    """
    text = time.cast("string")
    is_object = text.rlike(r"^\s*\{[\s\S]*\}\s*$") & is_json_value(text)
    is_array = text.rlike(r"^\s*\[[\s\S]*\]\s*$") & is_json_value(text)
    return F.coalesce(
        F.when(is_object, F.size(F.json_object_keys(text))),
        F.when(is_array, F.json_array_length(text)),
        F.length(text),
    ).cast("bigint")


def pair_key(a: Column, b: Column) -> tuple[Column, Column]:
    """Order two ids so a symmetric pair has one key: (smaller, larger) in binary order."""
    return F.least(a, b), F.greatest(a, b)


def rounded(value: Column, places: int = ROUND_PLACES) -> Column:
    """``value`` rounded half-up to ``places`` decimals, as used for ranking and bucketing."""
    return F.round(value, places)
