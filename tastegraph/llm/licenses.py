"""Find license notices in documents by patience alignment with the notices' texts.

A notice and a part of a document are aligned on the words that occur exactly once in both. The longest run of these
words that has the same order on both sides is kept, and the gaps between them are aligned again in the same way. The share of the
notice's words that found a partner is its coverage, so changed, missing or added words lower the score but don't hide a notice.

A copy with the least coverage lacks a known number of the notice's words. Alignments start at the notice's longest words, one
more than that number, so every such copy has a start. Texts are only searched where enough long words lie close
together.

In a short notice the license's name is a small share of the words, so coverage alone would take one license for another. The
words that name it must therefore all be there, side by side.

Null and empty texts have no notices, an empty table gives an empty result, and repeated rows get the same notices each. Texts of
any length are searched whole. Of overlapping notices with the same number of words found, the one with more coverage
stays, then the first by name.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.license_texts import NOTICES
from tastegraph.llm.words import ALPHANUMERIC, Words, slices, split_words

MIN_COVERAGE = 0.8


@dataclass
class Notice:
    """Word hashes of a notice. ``places`` has its longest words' places, twice the number that a copy may lack and one more.

    ``names`` are the runs of words that name the license.
    """

    license: str
    words: list[int]
    needed: int
    places: list[int]
    names: list[list[int]]

    @property
    def lacking(self) -> int:
        return len(self.words) - self.needed

    @property
    def slack(self) -> int:
        """How many words a copy may have before or after the places where they are expected."""
        return max(2, len(self.words) // 4)


def increasing(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    tops, piles, before = [], [], []
    for place, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [value], [place]
    chain, place = [], piles[-1] if piles else -1
    while place >= 0:
        chain.append(place)
        place = before[place]
    return chain[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, increasing on both sides."""
    pairs, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        uses_a, uses_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        there = {word: place for place, word in enumerate(b[b0:b1], b0) if uses_b[word] == 1}
        shared = [(place, there[word]) for place, word in enumerate(a[a0:a1], a0) if uses_a[word] == 1 and word in there]
        anchors = [shared[i] for i in increasing([y for _, y in shared])]
        for (x0, y0), (x1, y1) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)], strict=True) if anchors else ():
            open_.append((x0 + 1, x1, y0 + 1, y1))
        pairs += anchors
    return sorted(pairs)


def has_run(words: list[int], run: list[int]) -> bool:
    """Whether ``run`` occurs in ``words`` without other words in between."""
    return any(words[i : i + len(run)] == run for i, word in enumerate(words) if word == run[0])


def _hashed(notices: dict[str, list[str]], min_coverage: float) -> list[Notice]:
    found = []
    for name, texts in notices.items():
        for text in texts:
            plain = re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
            words = split_words([text.encode()], ALPHANUMERIC).hashes.tolist()
            needed = ceil(min_coverage * len(words) - 1e-9)
            places = sorted(range(len(words)), key=lambda i: (-len(plain[i]), i))
            names = [split_words([n.encode()], ALPHANUMERIC).hashes.tolist() for n in re.findall(r"\*([^*]+)\*", text)]
            found.append(Notice(name, words, needed, places[: 2 * (len(words) - needed) + 1], names))
    return found


def texts_with_notice(words: Words, notice: Notice) -> np.ndarray:
    """Numbers of the texts that can have a copy: it has more of the long words than a copy may lack, close together."""
    at = np.flatnonzero(np.isin(words.hashes, np.array([notice.words[i] for i in notice.places], dtype=np.uint64)))
    first, last = at[: max(0, len(at) - notice.lacking)], at[notice.lacking :]
    near = (last - first < len(notice.words) + 2 * notice.slack) & (words.text_no[first] == words.text_no[last])
    return np.unique(words.text_no[first[near]])


def notices_in(words: np.ndarray, notices: list[Notice]) -> list[dict]:
    """Notices of one text: the best one where several overlap. ``start`` and ``end`` count words."""
    found = []
    for notice in notices:
        n, uses = len(notice.words), Counter(notice.words)
        seeds = notice.places[: notice.lacking + 1]
        for begin in sorted({at - i for i in seeds for at in np.flatnonzero(words == np.uint64(notice.words[i])).tolist()}):
            start = max(0, begin - notice.slack)
            part = words[start : begin + n + notice.slack].tolist()
            if (uses & Counter(part)).total() < notice.needed:
                continue
            pairs = align(notice.words, part)
            if len(pairs) >= notice.needed and all(has_run(part[pairs[0][1] : pairs[-1][1] + 1], name) for name in notice.names):
                found.append((len(pairs), len(pairs) / n, notice.license, start + pairs[0][1], start + pairs[-1][1] + 1))
    kept = []
    for _, coverage, name, start, end in sorted(set(found), key=lambda f: (-f[0], -f[1], f[2:])):
        if all(end <= k["start"] or start >= k["end"] for k in kept):
            kept.append({"license": name, "coverage": coverage, "start": start, "end": end})
    return sorted(kept, key=lambda k: k["start"])


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: dict[str, list[str]] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per document: ``id, licenses``, an array of ``license, coverage, start, end`` in the order of the text."""
    hashed = _hashed(notices, min_coverage)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found_type = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch, 1):
                words = split_words(part, ALPHANUMERIC)
                found, possible = [[] for _ in part], {}
                for notice in hashed:
                    for i in texts_with_notice(words, notice).tolist():
                        possible.setdefault(i, []).append(notice)
                for i, own in possible.items():
                    found[i] = notices_in(words.hashes[words.first[i] : words.first[i + 1]], own)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(found, found_type)], ["id", "licenses"])

    return texts.mapInArrow(scan, f"id {kind}, licenses array<struct<license:string,coverage:double,start:bigint,end:bigint>>")
