"""Document fingerprints by consistent weighted sampling.

A text is a set of terms weighted by their number of uses. For every sample, each term has two gamma-distributed
numbers and a uniform one that depend on the term only. They turn the term's weight into a level and a rank; the term
with the smallest rank and its level are the sample. Two texts have the same sample with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.

The numbers come from a table with ``ROWS`` rows that a term's hash selects from. Terms that share a row share their ranks, and
the smaller hash wins in every text, so equal terms still decide alike.

Texts without words (null or empty) have the fingerprint of no terms: they are equal to each other and to nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.words import Words, mixed, split_words

SAMPLES = 64
ROWS = 1 << 14
SLICE_TEXTS = 256


class Sampler:
    """Draws the samples of weighted terms; equal settings draw equal samples in every task."""

    def __init__(self, samples: int = SAMPLES, seed: int = 3):
        random = np.random.default_rng(seed)
        size = (ROWS, samples)
        self.step = random.gamma(2.0, 1.0, size).astype(np.float32)
        self.log_rank = np.log(random.gamma(2.0, 1.0, size)).astype(np.float32)
        self.shift = random.random(size).astype(np.float32)
        self.once = self.log_rank - self.step * (1 - self.shift)
        self.salt = mixed(np.arange(1, samples + 1, dtype=np.uint64))

    def __call__(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """16 bits per sample for distinct terms in ascending order; no terms give zeros."""
        if not len(terms):
            return np.zeros(len(self.salt), dtype=np.uint16)
        rows = (terms & np.uint64(ROWS - 1)).astype(np.int64)
        rank, level = self.once[rows], np.zeros((len(terms), len(self.salt)), dtype=np.float32)
        more = np.flatnonzero(weights > 1)
        if len(more):
            step, shift = self.step[rows[more]], self.shift[rows[more]]
            level[more] = np.floor(np.log(weights[more].astype(np.float32))[:, None] / step + shift)
            rank[more] = self.log_rank[rows[more]] - step * (level[more] - shift + 1)
        best = rank.argmin(axis=0)
        levels = level[best, np.arange(len(best))].astype(np.uint64)
        return (mixed(terms[best] + levels * np.uint64(0x9E3779B97F4A7C15) + self.salt) >> np.uint64(48)).astype(np.uint16)


def term_weights(words: Words, text: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of ``size`` words of one text and how often each is used; a shorter text is one term."""
    own = words.hashes[words.first[text] : words.first[text + 1]]
    size = min(size, len(own))
    total = np.zeros(len(own) - size + 1 if size else 0, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + own[i : i + len(total)]
    return np.unique(mixed(total), return_counts=True)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: the estimate of the generalised Jaccard similarity."""
    return float(np.mean(a == b))


def _fingerprints(texts: list[str], sampler: Sampler, size: int) -> list[np.ndarray]:
    words = split_words([t.encode() for t in texts])
    return [sampler(*term_weights(words, i, size)) for i in range(len(texts))]


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_TEXTS):
            yield batch.slice(first, SLICE_TEXTS)


def fingerprint(docs: DataFrame, text_column: str = "text", term_words: int = 1, samples: int = SAMPLES) -> DataFrame:
    """The distinct texts of ``docs`` with their ``fingerprint``: 4 hexadecimal digits per sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(samples)
        for batch in _text_chunks(batches):
            prints = _fingerprints([t or "" for t in batch.column(0).to_pylist()], sampler, term_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p.tobytes().hex() for p in prints])], ["text", "fingerprint"])

    return docs.select(F.col(text_column).cast("string").alias("text")).distinct().mapInArrow(run, "text string, fingerprint string")


def in_ranges(docs: DataFrame, partitions: int) -> DataFrame:
    """Split ``id, text`` into ranges of ids; adds ``range`` and ``ahead``.

    Every range also gets a copy of the document that follows its last one in descending order, marked as ``ahead``;
    after the smallest id comes the largest. The driver holds two ids per partition.
    """
    parts = docs.select("id").repartitionByRange(partitions, "id").groupBy(F.spark_partition_id().alias("part"))
    limits = sorted((r["low"], r["high"]) for r in parts.agg(F.min("id").alias("low"), F.max("id").alias("high")).collect())
    lows, highs = (np.array([limit[i] for limit in limits], dtype=np.int64) for i in (0, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            ranges = np.searchsorted(lows, ids, side="right") - 1
            last = np.flatnonzero(highs[ranges] == ids)
            for rows, target, ahead in ((None, ranges, False), (last, (ranges[last] + 1) % len(lows), True)):
                part = batch if rows is None else batch.take(pa.array(rows))
                columns = [*part.columns, pa.array(target, pa.int64()), pa.array(np.full(len(target), ahead))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text", "range", "ahead"])

    return docs.mapInArrow(place, "id bigint, text string, range bigint, ahead boolean")


def compare_with_next(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", term_words: int = 1, samples: int = SAMPLES
) -> DataFrame:
    """Fingerprint every text, the next text in descending order of ids, and a half-and-half edit of both.

    The edit replaces the last half of a text (rounded down, in code points) by as much of the next text's start; after the
    smallest id comes the largest. Columns: ``id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. Ids are integers; rows without one are left out.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = ["bigint", "bigint", "string", "string", "string", "double", "double"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, waiting = Sampler(samples), None
        for batch in _text_chunks(batches):
            ids, own, ranges, ahead = (c.to_pylist() for c in batch.columns)
            rows = list(zip(ids, own, _fingerprints(own, sampler, term_words), ranges, ahead, strict=True))
            pairs = [(a, b) for a, b in zip([waiting, *rows[:-1]], rows, strict=True) if a and a[3] == b[3] and not a[4]]
            waiting = rows[-1]
            edits = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in pairs]
            prints = _fingerprints(edits, sampler, term_words) if edits else []
            found = [
                (a[0], len(a[1]), hashlib.sha256(e.encode()).hexdigest(), a[2].tobytes().hex(), p.tobytes().hex(), likeness(a[2], p), likeness(a[2], b[2]))
                for (a, b), e, p in zip(pairs, edits, prints, strict=True)
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    ranged = in_ranges(texts.filter("id is not null"), partitions)
    ordered = ranged.repartition(partitions, "range").sortWithinPartitions("range", "ahead", F.desc("id"), "text")
    return ordered.select("id", "text", "range", "ahead").mapInArrow(compare, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)))
