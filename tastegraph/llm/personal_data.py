"""Detection of personal data with native Spark expressions.

Patterns propose spans, validators confirm them (the Luhn checksum for payment cards, mod 97 for
bank accounts, value ranges for network addresses), and words near a span raise its score. Spans
of the fixed kinds are always reported; the contextual kinds only from ``min_score`` on.

Null and empty texts have no spans; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.frames import packed, text_or_empty, unpacked
from tastegraph.llm.spans import NEAR, located, matches, replaced

# Possessive quantifiers and start conditions keep the search linear in very long runs of one class;
# they find the same matches as the plain patterns, because a run that fails at its start fails at
# every later start too.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Characters of a bank account by country. The end of an account can't be seen in the text when capitals or numbers follow it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_COUNTRIES = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
_ACCOUNTS = [rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items()]
BANK_ACCOUNT = rf"(?:{'|'.join(_ACCOUNTS)}|(?!{_COUNTRIES})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}})(?![A-Za-z0-9])"
#: Only the first characters are matched, so that a wrong candidate doesn't hide an account that starts within it.
ACCOUNT_START = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?={BANK_ACCOUNT})[A-Z0-9]{{4}}"
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

PATTERNS = {
    "email": EMAIL,
    "ip": ADDRESS,
    "card": CARD,
    "phone": PHONE,
    "iban": ACCOUNT_START,
    "ssn": SOCIAL_SECURITY,
}
KINDS = tuple(PATTERNS)
ALWAYS = ("email", "ip", "card", "phone")
#: Score without context; a context word near the match adds ``CONTEXT_GAIN``.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write to)\b",
    "ip": r"(?i)\b(?:ip|address|host|server)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|payment|credit|debit)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(?:iban|bank|account|konto)\b",
    "ssn": r"(?i)\b(?:ssn|social security)\b",
}
CONTEXT_GAIN = 0.3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid_bank_account(value: Column) -> Column:
    """ISO 13616 check: with the first four characters last and letters as 10 to 35, the number mod 97 is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")

    def take(rest: Column, c: Column) -> Column:
        return F.when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(chars, F.lit(0), take) == 1


def _whole_accounts(text: Column, starts: Column) -> Column:
    """Extend spans of ``ACCOUNT_START`` to the whole accounts."""

    def extend(s: Column) -> Column:
        value = F.regexp_extract(F.substring(text, s["start"] + 1, F.lit(72)), f"^{BANK_ACCOUNT}", 0)
        after = F.substring(s["after"], F.length(value) - F.length(s["value"]) + 1, F.lit(NEAR))
        return F.struct(
            s["start"].alias("start"),
            (s["start"] + F.length(value)).alias("end"),
            value.alias("value"),
            s["before"].alias("before"),
            after.alias("after"),
        )

    return F.transform(starts, extend)


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return valid_bank_account(value)
    return F.lit(True)


def _scored(spans: Column, kind: str) -> Column:
    def score(s: Column) -> Column:
        near = F.concat_ws(" | ", s["before"], s["after"]).rlike(CONTEXT[kind])
        return F.lit(SCORES[kind]) + F.when(near, CONTEXT_GAIN).otherwise(0.0)

    return F.transform(
        F.filter(spans, lambda s: _valid(kind, s)),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind_no"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            s["value"].alias("value"),
            F.least(score(s), F.lit(1.0)).alias("score"),
        ),
    )


def find_personal_data(docs: DataFrame, text_column: str = "text", min_score: float = 0.5) -> DataFrame:
    """Add ``personal_data``: an array of ``start, kind_no, end, kind, value, score`` ordered by start and kind.

    Positions count code points from 0, the end excluded. Spans of different kinds may overlap.
    """
    text = F.col("text")
    work = packed(docs, text=text_or_empty(text_column))
    work = work.select("row", "text", *[matches(text, p).alias(k) for k, p in PATTERNS.items()])
    work = work.select("row", "text", *[located(text, p, F.col(k)).alias(k) for k, p in PATTERNS.items()])
    work = work.withColumn("iban", _whole_accounts(text, F.col("iban")))
    found = [_scored(F.col(k), k) for k in KINDS]
    kept = F.filter(F.concat(*found), lambda s: s["kind"].isin(*ALWAYS) | (s["score"] >= min_score))
    return unpacked(work, personal_data=F.array_sort(kept))


def mask_personal_data(docs: DataFrame, text_column: str = "text", marker: str = "[PERSONAL]") -> DataFrame:
    """Replace every reported span in the text by a marker; texts without one, nulls included, stay as they are."""
    columns = docs.columns
    scanned = find_personal_data(packed(docs, text=F.col(text_column)), "text")
    found = F.col("personal_data")
    clean = F.when(F.size(found) > 0, replaced(F.col("text"), found, marker)).otherwise(F.col("text"))
    return unpacked(scanned, **{text_column: clean}).select(*columns)
