"""Remove byte strings that an earlier document has too, with suffix sorting spread over tasks.

Every string of ``LENGTH`` bytes of a text is the start of a suffix. Sorting all suffixes to this depth puts equal
strings side by side. The sort is distributed by content: the smallest hash among the ``GRAM``-byte strings inside
a ``LENGTH``-byte string names its bucket, so equal strings always meet in one bucket, and neighbouring strings mostly
go to the same one and travel as one piece of text.

Inside a bucket the suffixes are sorted in two phases. The shallow phase is a multikey sort: by the first
eight bytes, and where these are equal by the next eight. Groups that still share their prefix go to the deep phase,
which builds blind tries: the members of a group are compared with its first member, the group branches at the first byte
where any of them differs, and the bytes before it are never looked at again.

Null and empty texts, and texts shorter than ``LENGTH`` bytes, stay whole. Rows without an id stay whole and are no
source for others. Rows that repeat an id are not earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.frames import saved
from tastegraph.llm.words import RangeHashes, slices

LENGTH = 50
GRAM = 12
SHALLOW = 16
BUCKETS_PER_PARTITION = 16
SLICE = 4_000_000


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_pieces(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``name, text number, start, end`` of the pieces; starts and ends count in the joined texts."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    at = np.arange(len(data) - gram + 1)
    hashes = (RangeHashes(data)(at, at + gram) >> np.uint64(32)).astype(np.uint32)
    names = window_minima(hashes, length - gram + 1)
    ends = np.cumsum([len(t) for t in texts])
    whole, fresh = np.ones(len(names) + 1, dtype=bool), np.zeros(len(names) + 1, dtype=bool)
    whole[-1] = False
    for start, end in zip([0, *ends[:-1]], ends, strict=True):
        whole[max(start, end - length + 1) : end] = False
        fresh[start : start + 1] = True
    fresh[1:-1] |= names[1:] != names[:-1]
    fresh[1:] |= whole[1:] != whole[:-1]
    edges = np.flatnonzero(fresh)
    edges = edges[edges < len(names)]
    stops = np.append(edges[1:], len(names))
    kept = whole[edges]
    starts, stops = edges[kept], stops[kept]
    return names[starts].astype(np.int64), np.searchsorted(ends, starts, side="right"), starts, stops + length - 1


def _cut(buckets: int, length: int, gram: int):
    """Rows ``bucket, ids, starts, sizes, bytes``: all pieces of a slice of texts that go to one bucket."""
    names = ["bucket", "ids", "starts", "sizes", "n_bytes", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            for first, texts in slices(batch, 1, SLICE):
                ids = batch.column(0).slice(first, len(texts)).to_numpy(zero_copy_only=False)
                name, text, start, end = text_pieces(texts, length, gram)
                order = np.argsort(name % buckets, kind="stable")
                bucket, text, start, end = (name % buckets)[order], text[order], start[order], end[order]
                raw, text_start = b"".join(texts), np.cumsum([0] + [len(t) for t in texts])
                edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                rows = []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    content = b"".join([raw[s:e] for s, e in zip(start[a:b].tolist(), end[a:b].tolist(), strict=True)])
                    own = start[a:b] - text_start[text[a:b]]
                    rows.append(
                        (
                            int(bucket[a]),
                            ids[text[a:b]].astype(np.int64).tobytes(),
                            own.astype(np.int32).tobytes(),
                            (end[a:b] - start[a:b]).astype(np.int32).tobytes(),
                            len(content),
                            codec.compress(content, asbytes=True),
                        )
                    )
                for part in range(0, len(rows), 256):
                    columns = zip(*rows[part : part + 256], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return cut


def byte_words(data: np.ndarray) -> np.ndarray:
    """For every position the next eight bytes as one number that sorts like the bytes."""
    return np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)


def _common_bytes(heads: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int, known: int) -> np.ndarray:
    """Length of the common prefix of the suffixes ``a`` and ``b``, up to ``depth``; ``known`` bytes are equal."""
    common, open_ = np.full(len(a), depth), np.arange(len(a))
    for at in [*range(known, depth - 8, 8), depth - 8]:
        differ = heads[a[open_] + at] ^ heads[b[open_] + at]
        hit = differ != 0
        # The highest bit that differs is in the first byte that differs; the float must not round up to the next bit.
        top = differ[hit] & ~(differ[hit] >> np.uint64(1))
        common[open_[hit]] = at + (64 - np.frexp(top.astype(np.float64))[1]) // 8
        open_ = open_[~hit]
    return common


def sort_suffixes(heads: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by the ``depth`` bytes that follow, and for each whether it differs from the one before.

    ``heads`` comes from ``byte_words``; ``depth`` is at least ``SHALLOW + 8``.
    """
    head = heads[at]
    order = np.argsort(head, kind="stable")
    at, head = at[order], head[order]
    new = np.concatenate(([True], head[1:] != head[:-1]))
    group = np.cumsum(new)
    for start in range(8, SHALLOW, 8):
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        head = heads[at[tied] + start]
        order = np.lexsort((head, group[tied]))
        at[tied], head = at[tied[order]], head[order]
        new[tied[1:]] |= (head[1:] != head[:-1]) & (group[tied[1:]] == group[tied[:-1]])
        group = np.cumsum(new)
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    while len(tied):
        own, members = np.cumsum(new[tied]) - 1, at[tied]
        firsts = np.flatnonzero(new[tied])
        branch = np.minimum.reduceat(_common_bytes(heads, members, members[firsts][own], depth, SHALLOW), firsts)
        open_ = branch[own] < depth
        tied, own, members = tied[open_], own[open_], members[open_]
        if not len(tied):
            break
        byte = heads[members + branch[own] - 7] & np.uint64(255)
        order = np.lexsort((byte, own))
        at[tied], byte = members[order], byte[order]
        new[tied[1:]] |= (byte[1:] != byte[:-1]) & (own[1:] == own[:-1])
        alone = new[tied] & np.append(new[tied[1:]], True)
        tied = tied[~alone]
    return at, new


def repeated_ranges(data: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``piece, from, to``: bytes of the pieces covered by strings that a piece with a smaller id has too."""
    first = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    piece = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(len(piece)) + np.repeat(first - (np.cumsum(windows) - windows), windows)
    heads, hashes = byte_words(data), np.zeros(len(at), dtype=np.uint64)
    for start in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ heads[at + start]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    # Strings whose hash slot is used once are unique; only the others have to be sorted.
    bits = np.uint64(64 - max(16, int(len(at)).bit_length() + 2))
    slots = (hashes >> bits).astype(np.int64)
    twice = np.flatnonzero(np.bincount(slots)[slots] > 1)
    if not len(twice):
        return (np.empty(0, np.int64),) * 3
    ordered, new = sort_suffixes(heads, at[twice], length)
    number = np.empty(len(data), dtype=np.int64)
    number[at] = np.arange(len(at))
    window = number[ordered]
    owner, starts = ids[piece[window]], np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(new))))
    found = np.sort(window[owner > least])
    if not len(found):
        return (np.empty(0, np.int64),) * 3
    begins = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(piece[found], prepend=-1) != 0))
    a, b = found[begins], found[np.append(begins[1:], len(found)) - 1]
    return piece[a], at[a] - first[piece[a]], at[b] - first[piece[a]] + length


def _search(length: int):
    """Rows ``id, start, end`` of repeated ranges; the rows of a bucket follow each other."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        codec = pa.Codec("zstd")
        ids = np.concatenate([np.frombuffer(r[0], np.int64) for r in rows])
        starts = np.concatenate([np.frombuffer(r[1], np.int32) for r in rows]).astype(np.int64)
        sizes = np.concatenate([np.frombuffer(r[2], np.int32) for r in rows]).astype(np.int64)
        data = np.frombuffer(b"".join([codec.decompress(r[4], r[3], asbytes=True) for r in rows]), np.uint8)
        piece, a, b = repeated_ranges(data, sizes, ids, length)
        columns = ids[piece], starts[piece] + a, starts[piece] + b
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for i, bucket in enumerate(batch.column(0).to_pylist()):
                if bucket != current:
                    if rows:
                        yield solve(rows)
                    current, rows = bucket, []
                rows.append(tuple(batch.column(c)[i].as_py() for c in range(1, 6)))
        if rows:
            yield solve(rows)

    return search


def repeated_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, spans``: the byte ranges of every document that earlier documents have too, ordered by start; they may overlap.

    Only documents with such ranges have a row. Ids are integers; the smaller id is the earlier document.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = texts.filter("id is not null").mapInArrow(
        _cut(partitions * BUCKETS_PER_PARTITION, length, GRAM),
        "bucket bigint, ids binary, starts binary, sizes binary, n_bytes bigint, bytes binary",
    )
    found = pieces.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_search(length), "id bigint, start bigint, end bigint")
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    return saved(found, "substrings").groupBy("id").agg(spans.alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, n_bytes, n_spans, kept`` from ``id, text, spans``."""
    for batch in batches:
        kept, sizes, counts = [], [], []
        for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            text, parts, done, merged = text or b"", [], 0, 0
            for span in spans or ():
                if span["start"] > done or not merged:
                    merged += 1
                    parts.append(text[done : span["start"]])
                done = max(done, span["end"])
            parts.append(text[done:])
            kept.append(b"".join(parts))
            sizes.append(len(text))
            counts.append(merged)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``id, n_bytes, n_spans, kept``.

    ``kept`` holds the bytes that are left and ``n_spans`` counts the maximal ranges that were removed. A cut can
    lie inside a character of several bytes, so ``kept`` is binary.
    """
    return without_spans(docs, repeated_substrings(docs, id_column, text_column, length), id_column, text_column)


def without_spans(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut byte ranges (``id, spans``) out of the texts; returns the same columns as ``remove_repeats``."""
    spans = spans.withColumnRenamed("id", "found_id")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    joined = texts.join(spans, F.col("id") == F.col("found_id"), "left").select("id", "text", "spans")
    return joined.mapInArrow(_without, f"id {kind}, n_bytes bigint, n_spans bigint, kept binary")
