"""Find passages that repeat across documents by content-defined chunking.

A gear hash rolls over the bytes of every text: each step shifts the hash by one bit and adds a random number for the new
byte, so it depends on the last 32 bytes only. A chunk ends where the hash is smaller than at all positions within
``RADIUS`` bytes. Cuts thus depend on the text around them: an insertion moves the following chunks but does not change
them, and a repeated passage is cut alike wherever it stands. Chunks have about twice
``RADIUS`` bytes on average. Where no cut is found, as in one word repeated many times, a chunk ends after ``MAX_CHUNK`` bytes.

Chunks are compared by a 64-bit digest and their size. The first document that has a chunk keeps it; in later
documents, neighbouring repeated chunks form a passage, reported from ``min_bytes`` on.

Null and empty texts have no chunks. Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.bit_filter import bit_filter, passes
from tastegraph.llm.frames import saved
from tastegraph.llm.substrings import window_minima, without_spans
from tastegraph.llm.words import RangeHashes, slices

RADIUS = 24
MAX_CHUNK = 192
MIN_BYTES = 80
_GEAR = np.random.default_rng(9).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after every byte: the sum of the last 32 bytes' numbers, each shifted by its distance."""
    total = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        total[step:] = total[step:] + (total[:-step] << np.uint32(step))
    return total


def chunk_ends(text: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Ends of the chunks of one text; the last one is the end of the text."""
    if len(text) <= 2 * radius + 1:
        return np.array([len(text)] if len(text) else [], dtype=np.int64)
    hashes = gear_hashes(text)
    around = window_minima(hashes, 2 * radius + 1)
    cuts = np.flatnonzero(hashes[radius : len(hashes) - radius] == around) + radius + 1
    cuts = cuts[np.diff(cuts, prepend=-radius - 1) > radius]
    ends = np.unique(np.append(cuts, len(text)))
    starts = np.concatenate(([0], ends[:-1]))
    long = np.flatnonzero(ends - starts > MAX_CHUNK)
    return np.unique(np.concatenate((ends, *[np.arange(starts[i] + MAX_CHUNK, ends[i], MAX_CHUNK) for i in long])))


def _chunk(radius: int):
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch, 1):
                data, at = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
                ends = [a + chunk_ends(data[a:b], radius) for a, b in zip(at[:-1], at[1:], strict=True)]
                counts, ends = [len(e) for e in ends], np.concatenate(ends).astype(np.int64)
                begin = np.repeat(at[:-1], counts)
                starts = np.maximum(np.concatenate(([0], ends[:-1])), begin)[: len(ends)]
                digests = RangeHashes(data)(starts, ends) + (ends - starts).astype(np.uint64)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                lists = [digests.view(np.int64), (ends - begin).astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists]],
                    ["id", "digests", "ends"],
                )

    return chunk


def _repeated(bitmap):
    """``digest, id, start, end`` of the chunks whose digest passes the filter."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, ends = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            counts = np.diff(batch.column(1).offsets.to_numpy())
            starts = np.concatenate(([0], ends[:-1]))[: len(ends)]
            starts[(np.cumsum(counts) - counts)[counts > 0]] = 0
            kept = np.flatnonzero(passes(bitmap.value, digests))
            owner = np.repeat(np.arange(len(counts)), counts)[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests[kept]), batch.column(0).take(pa.array(owner)), pa.array(starts[kept], pa.int64()), pa.array(ends[kept], pa.int64())],
                ["digest", "id", "start", "end"],
            )

    return select


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", radius: int = RADIUS, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """One row per repeated passage: ``id, start, end, n_chunks, first_ids``.

    ``start`` and ``end`` count bytes of the UTF-8 text; ``first_ids`` lists the earlier documents (smaller ids) that
    have the passage's chunks first.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).filter("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    chunked = saved(texts.mapInArrow(_chunk(radius), f"id {kind}, digests array<bigint>, ends array<int>"), "chunks")
    firsts = chunked.select(F.explode("digests").alias("digest"), "id").groupBy("digest")
    firsts = saved(firsts.agg(F.min("id").alias("first_id"), F.max("id").alias("last")).filter("first_id < last").drop("last"), "chunk-digests")
    bitmap = docs.sparkSession.sparkContext.broadcast(bit_filter(firsts, "digest"))
    chunks = chunked.mapInArrow(_repeated(bitmap), f"digest bigint, id {kind}, start bigint, end bigint")
    later = chunks.join(firsts, "digest").filter("first_id < id").select("id", "start", "end", "first_id")
    order = Window.partitionBy("id").orderBy("start")
    begins = F.coalesce((F.col("start") != F.lag("end").over(order)).cast("int"), F.lit(1))
    runs = later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    passages = runs.groupBy("id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.count(F.lit(1)).alias("n_chunks"),
        F.array_sort(F.collect_set("first_id")).alias("first_ids"),
    )
    return passages.filter(F.col("end") - F.col("start") >= min_bytes).drop("run")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row per document, ``id, n_bytes, n_spans, kept``, without the passages that an earlier document has."""
    found = repeated_passages(docs, id_column, text_column, **options)
    spans = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return without_spans(docs, spans, id_column, text_column)
