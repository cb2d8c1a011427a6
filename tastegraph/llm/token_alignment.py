"""Align the tokens of two tokenizers over the same text.

A byte offset where tokens of both end is a shared cut. The text between two neighbouring cuts is a group: its tokens
say the same with different borders. The groups are found by divide and conquer: look for the shared cut nearest to the middle by
bisecting the other tokenizer's ends, then go on in both halves; a stretch without a cut is a group. Both tokenizers
cut before every word, so words are halves of their own, and each different word is divided once per task.

Two ids are linked in a document when tokens of both lie in one group. How many documents link a pair of ids says how
well they stand for each other.

Defined results: null and empty texts, and texts that a tokenizer changes (its token bytes are not the text's),
have no tokens and no links. Of repeated rows each is a document. An empty table gives an empty table. The length of a text is not limited:
only one text at a time is held whole. Other columns are ignored.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.frames import saved
from tastegraph.llm.tokens import Remembered, Tokens, byte_level_tokens, piece_tokens, spaced_words
from tastegraph.llm.words import slices

#: Bytes of a 64-bit integer.
INT = 8


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the rising offsets ``a_ends`` are in ``b_ends`` too, looked for in the stretches ``first[i]:last[i]`` of ``a_ends``.

    All stretches are divided at the same time: each at its shared cut nearest to the middle, tried from there outwards.
    """
    found, tried = np.zeros(len(a_ends), dtype=bool), np.zeros(len(first), dtype=np.int64)
    while len(first):
        at = (first + last) // 2 + (tried + 1) // 2 * np.where(tried % 2, 1, -1)
        inside = (at >= first) & (at < last)
        offset = a_ends[np.where(inside, at, 0)]
        hit = inside & (b_ends[np.minimum(np.searchsorted(b_ends, offset), len(b_ends) - 1)] == offset)
        found[at[hit]] = True
        on = ~hit & (tried < last - first)
        tried = np.concatenate((tried[on] + 1, np.zeros(2 * hit.sum(), dtype=np.int64)))
        first, last = np.concatenate((first[on], first[hit], at[hit] + 1)), np.concatenate((last[on], at[hit], last[hit]))
        open_ = first < last
        first, last, tried = first[open_], last[open_], tried[open_]
    return found


def _parts(data: str | bytes, sizes: np.ndarray, unit: int = 1) -> list:
    """Consecutive parts of ``data`` with so many units each."""
    ends = (np.cumsum(sizes) * unit).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def align_words(words: list[str], a: Tokens, b: Tokens) -> list[tuple | None]:
    """Per word: its groups as text, the numbers of both tokens and of groups, and the linked ids in 64 bits each.

    A word that a tokenizer changes gives ``None``.
    """
    a_ids, b_ids = a.encode(words), b.encode(words)
    same = [a.text(x) == b.text(y) == word.encode() for word, x, y in zip(words, a_ids, b_ids, strict=True)]
    if not all(same):
        kept = iter(align_words([w for w, ok in zip(words, same, strict=True) if ok], a, b))
        return [next(kept) if ok else None for ok in same]
    if not words:
        return []
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a_ids, b_ids))
    a_ids, b_ids = (np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in (a_ids, b_ids))
    a_ends, b_ends, last = np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids]), np.cumsum(n_a) - 1
    cut = shared_cuts(a_ends, b_ends, last + 1 - n_a, last)
    cut[last] = True
    a_group, b_group = np.cumsum(cut) - cut, np.searchsorted(a_ends[cut], b_ends)
    in_a, in_b = np.bincount(a_group), np.bincount(b_group)
    n_groups = np.diff(np.append(0, np.cumsum(cut)[last]))

    times = in_b[a_group]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    links = np.repeat(a_ids, times) << 32 | b_ids[np.repeat((np.cumsum(in_b) - in_b)[a_group], times) + nth]
    n_links = np.add.reduceat(times, last + 1 - n_a)

    order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
    marks = np.full(len(order), ",")
    ends = np.cumsum(np.stack((in_a, in_b), 1).ravel()) - 1
    marks[ends[::2]], marks[ends[1::2]] = "|", ";"
    names = [f"{i}{m}" for i, m in zip(np.concatenate((a_ids, b_ids))[order].tolist(), marks.tolist(), strict=True)]
    texts = ["".join(part) for part in _parts(names, n_a + n_b)]
    sizes = _parts(np.stack((n_a, n_b, n_groups), 1).astype(np.int64).tobytes(), np.full(len(words), 3), INT)
    return list(zip(texts, sizes, _parts(links.tobytes(), n_links, INT), strict=True))


def _align_texts(a_model: bytes, b_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the remembered words hold no cycles, and searching many of them for some takes long
        a, b = byte_level_tokens(a_model), piece_tokens(b_model)
        aligned = Remembered(lambda words: align_words(words, a, b))
        for batch in batches:
            for start, texts in slices(batch, 1):
                groups, sizes, ids, counts, ends = [], [], [], [], [0]
                for words in aligned([spaced_words(f" {t.decode()}") if t else [] for t in texts]):
                    whole = words if None not in words else []
                    groups.append("".join([w[0] for w in whole])[:-1])
                    sizes.append(np.frombuffer(b"".join([w[1] for w in whole]), dtype=np.int64).reshape(-1, 3).sum(0))
                    links = np.frombuffer(b"".join([w[2] for w in whole]), dtype=np.int64)
                    own, times = np.unique(links, return_counts=True)
                    ids.append(own)
                    counts.append(times)
                    ends.append(ends[-1] + len(own))
                pairs, times = np.concatenate(ids), np.concatenate(counts)
                links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times.astype(np.int32))], ["pair", "n"])
                n_a, n_b, n_groups = np.array(sizes).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        *(pa.array(n) for n in (n_a, n_b, n_groups)),
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links),
                    ],
                    ["id", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    return run


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id, n_a, n_b, n_groups, groups, links``.

    A is a byte-level tokenizer file (JSON) that reads a space before the text, B a piece model that adds the space itself. ``groups`` lists
    the ids as ``a,a|b;a|b,b``. ``links`` has every linked pair of ids, ``pair = a * 2**32 + b``, with the number of linked tokens.
    """
    models = [Path(file).read_bytes() for file in (byte_level_file, piece_file)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<pair:bigint,n:int>>"
    return texts.mapInArrow(_align_texts(*models), schema)


def link_documents(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids, the number of documents that link it and whether no other pair of its A id has more.

    Columns ``pair, documents, best``; at most the product of both vocabularies' sizes.
    """
    counted = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counted = saved(counted, "token-links")
    a = F.shiftright("pair", 32).alias("a")
    most = counted.groupBy(a).agg(F.max("documents").alias("most"))
    return counted.join(most, F.shiftright(counted["pair"], 32) == most["a"]).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")
    )


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its links' total number, those to the A id's best partner, and the sum of their document counts.

    Takes rows of ``align_tokenizers``; columns that the caller dropped or added, such as digests, are kept.
    """
    rows = saved(aligned.withColumn("row_no", F.monotonically_increasing_id()), "token-alignment")
    weights = saved(link_documents(rows), "token-link-weights")
    links = rows.select("row_no", F.explode("links").alias("link")).select("row_no", "link.pair", "link.n").join(weights, "pair")
    sums = links.groupBy("row_no").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("documents")).alias("count_sum"),
    )
    zero = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in ("n_links", "n_best", "count_sum")}
    return rows.join(sums, "row_no", "left").withColumns(zero).drop("row_no", "links")
