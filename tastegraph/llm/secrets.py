"""Secret scanning with native Spark expressions.

Two detectors run over every whole text:

* fixed patterns for credential assignments, cloud access keys and long hexadecimal strings;
* sliding-window Shannon entropy over candidate strings, one detector per character class. A
  window of fixed width moves along the candidate; the count of the character that enters goes up
  and the count of the one that leaves goes down, so each step updates the entropy instead of
  recounting the window. Candidates that an allow-list pattern matches whole are not reported, nor are made-up keys.

Null and empty texts have no spans; repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.frames import packed, text_or_empty, unpacked
from tastegraph.llm.spans import located, matches, replaced

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED = 12
#: Equal to keeping the matches of ``AKIA[A-Z0-9]+`` with 18 characters and more.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"


@dataclass(frozen=True)
class CharacterClass:
    """One entropy detector: candidates are runs of the alphabet that are at least a window long."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        escaped = "".join("\\" + c if c in "-/+" else c for c in self.alphabet)
        return f"[{escaped}]{{{self.window},}}"


UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
CLASSES = (
    CharacterClass("entropy_hex", DIGITS + "abcdefABCDEF", 20, 3.0),
    CharacterClass("entropy_base64", UPPER + LOWER + DIGITS + "+/_=-", 20, 3.8),
)
#: Whole candidates that are no secrets: numbers, words joined by signs or capitals, UUIDs. A word has two letters or stands
#: alone, so letters in mixed case remain. The possessive quantifiers keep very long candidates off the stack.
ALLOWED = (
    r"[0-9_=+/-]++",
    r"(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}+|(?<![A-Za-z])[A-Za-z](?![A-Za-z])|[-_/=+])++",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
)
#: What shows in the suspicious part that it was made up: characters in order, or "example" within a key.
MADE_UP = r"0123456789|(?i:abcdefghij)|[A-Za-z0-9](?i:example)|(?i:example)[A-Za-z0-9]"
KINDS = ("assign", "access", "hex", *(c.kind for c in CLASSES))


def _c_log_c(count: Column) -> Column:
    return count * F.log2(F.greatest(count, F.lit(1)))


def hot_range(candidate: Column, cls: CharacterClass) -> Column:
    """``struct<first, last>``: characters (from 0) that windows of at least ``min_bits`` cover; null without one.

    The entropy of a window of ``w`` characters with counts ``c`` is ``log2(w) - sum(c * log2(c)) / w``.
    The state carries the counts and the sum; a step changes one or two counts and two terms of the sum.
    """
    width = cls.window
    chars = F.split(candidate, "")
    slot = lambda i: F.instr(F.lit(cls.alphabet), F.get(chars, i)) - 1

    def step(state: Column, i: Column) -> Column:
        into, out = slot(i), F.when(i >= width, slot(i - width)).otherwise(-1)
        counts, same = state["counts"], slot(i) == F.when(i >= width, slot(i - width)).otherwise(-1)
        gained, lost = F.get(counts, into), F.get(counts, out)
        change = _c_log_c(gained + 1) - _c_log_c(gained)
        change += F.when(i >= width, _c_log_c(lost - 1) - _c_log_c(lost)).otherwise(0.0)
        total = state["total"] + F.when(same, 0.0).otherwise(change)
        moved = F.transform(counts, lambda c, k: c + (k == into).cast("int") - (k == out).cast("int"))
        hot = (i >= width - 1) & (F.log2(F.lit(float(width))) - total / width >= cls.min_bits)
        return F.struct(
            moved.alias("counts"),
            total.alias("total"),
            F.when(hot & state["first"].isNull(), i - (width - 1)).otherwise(state["first"]).alias("first"),
            F.when(hot, i).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(cls.alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )
    end = F.aggregate(F.sequence(F.lit(0), F.length(candidate) - 1), start, step)
    return F.when(end["first"].isNotNull(), F.struct(end["first"].alias("first"), end["last"].alias("last")))


def _with_kind(spans: Column, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind_no"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            s["value"].alias("value"),
        ),
    )


def _entropy_spans(candidates: Column, cls: CharacterClass, allowed: tuple[str, ...]) -> Column:
    suspicious = F.filter(candidates, lambda s: ~s["value"].rlike(f"^(?:{'|'.join(allowed)})$"))
    ranged = F.transform(suspicious, lambda s: F.struct(s.alias("span"), hot_range(s["value"], cls).alias("hot")))
    hot = F.filter(ranged, lambda r: r["hot"].isNotNull())
    parts = F.transform(
        hot,
        lambda r: F.struct(
            (r["span"]["start"] + r["hot"]["first"]).alias("start"),
            (r["span"]["start"] + r["hot"]["last"] + 1).alias("end"),
            r["span"]["value"].substr(r["hot"]["first"] + 1, r["hot"]["last"] - r["hot"]["first"] + 1).alias("value"),
        ),
    )
    return F.filter(parts, lambda s: ~s["value"].rlike(MADE_UP))


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """Add ``secrets``: an array of ``start, kind_no, end, kind, value`` ordered by start and kind.

    Positions count code points from 0, the end excluded. Spans of different kinds may overlap.
    """
    patterns = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "hex": HEX_STRING} | {c.kind: c.pattern for c in classes}
    text = F.col("text")
    work = packed(docs, text=text_or_empty(text_column))
    work = work.select("row", "text", *[matches(text, p).alias(k) for k, p in patterns.items()])
    work = work.select("row", *[located(text, p, F.col(k)).alias(k) for k, p in patterns.items()])
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], f"^{ASSIGNMENT}$", 1)) >= MIN_ASSIGNED
    found = [
        _with_kind(F.filter("assign", long_enough), "assign"),
        _with_kind(F.col("access"), "access"),
        _with_kind(F.col("hex"), "hex"),
        *[_with_kind(_entropy_spans(F.col(c.kind), c, allowed), c.kind) for c in classes],
    ]
    return unpacked(work, secrets=F.array_sort(F.concat(*found)))


def redact_secrets(docs: DataFrame, text_column: str = "text", marker: str = "[SECRET]") -> DataFrame:
    """Replace every detected secret in the text by a marker; texts without one, nulls included, stay as they are."""
    columns = docs.columns
    scanned = scan_secrets(packed(docs, text=F.col(text_column)), "text")
    clean = F.when(F.size("secrets") > 0, replaced(F.col("text"), F.col("secrets"), marker)).otherwise(F.col("text"))
    return unpacked(scanned, **{text_column: clean}).select(*columns)
