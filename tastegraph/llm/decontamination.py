"""Find benchmark passages in documents with a prefix-filtered containment join.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words; a shorter item is one window. A
window is found in a document when all its shingles (runs of ``SHINGLE`` words) are there in the same
order. The join works in four steps:

1. Shingles are ordered by rarity. For full containment the necessary prefix of a window is its rarest
   shingle: a document without it can't contain the window.
2. Documents are read once. A bitmap of fixed size, made from the prefix shingles, drops nearly all
   other positions in the task that reads the text, before any shuffle.
3. The remaining positions are joined with the windows on the shingle. The place of the shingle in the window and the number of
   words around it in the document say where the window would lie and whether it fits.
4. The words there are compared with the words of the window, by 64-bit hashes.

A document or item without words (null or empty texts) has no hits. Rows that share an id count as one
document. An empty benchmark or an empty document table gives no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.bit_filter import bit_filter, passes
from tastegraph.llm.frames import saved, without
from tastegraph.llm.words import ALPHANUMERIC, slices, split_words

WINDOW = 13
SHINGLE = 5
_HASH = np.dtype(">u8")


def _windows(window: int, shingle: int):
    """Cut items into windows; every shingle of a window is a row, so that the rarest can be chosen."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch, 1):
                words, rows = split_words(texts, ALPHANUMERIC), []
                for i in range(len(texts)):
                    own = words.hashes[words.first[i] : words.first[i + 1]]
                    size = min(window, len(own))
                    width = min(shingle, size)
                    item = batch.column(0)[first + i].as_py()
                    for at in range(len(own) - size + 1 if size else 0):
                        part = own[at : at + size]
                        runs = split_runs(part, width)
                        rows += [(item, part.astype(_HASH).tobytes(), size, width, o, int(h)) for o, h in enumerate(runs)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), _WINDOW_TYPES, strict=True)], _WINDOW_NAMES
                    )

    return cut


_WINDOW_NAMES = ["item_id", "words", "n_words", "width", "offset", "shingle"]
_WINDOW_TYPES = [pa.string(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]


def split_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Signed 64-bit hashes of all runs of ``width`` words."""
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + len(total)]
    return (total ^ (total >> np.uint64(32))).view(np.int64)


def benchmark_windows(
    items: DataFrame, id_column: str, text_column: str, window: int = WINDOW, shingle: int = SHINGLE
) -> DataFrame:
    """Distinct windows of every item with their rarest shingle and its place: ``item_id, words, n_words, width, offset, shingle``."""
    texts = items.select(F.col(id_column).cast("string"), F.col(text_column).cast("string"))
    rows = saved(
        texts.mapInArrow(
            _windows(window, shingle),
            "item_id string, words binary, n_words int, width int, offset int, shingle bigint",
        ),
        "benchmark-shingles",
    )
    rarity = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.struct("uses", "shingle", "offset", "width")
    chosen = rows.join(rarity, "shingle").groupBy("item_id", "words", "n_words").agg(F.min(rarest).alias("prefix"))
    return saved(chosen.select("item_id", "words", "n_words", "prefix.width", "prefix.offset", "prefix.shingle"), "benchmark-windows")


def _candidates(bitmap, widths: list[int], window: int):
    """Per document its number of words and the positions whose shingle may be a prefix, with the words around them."""
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("words", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for first, texts in slices(batch, 1):
                words = split_words(texts, ALPHANUMERIC)
                places = [[] for _ in texts]
                for width in widths if len(words.hashes) else ():
                    if len(words.hashes) < width:
                        continue
                    runs = split_runs(words.hashes, width)
                    for i in np.flatnonzero(passes(bits, runs)):
                        text = words.text_no[i]
                        start, end = words.first[text], words.first[text + 1]
                        if i + width > end:
                            continue
                        left, right = max(start, i - window + width), min(end, i + window)
                        around = words.hashes[left:right].astype(_HASH).tobytes()
                        places[text].append({"shingle": int(runs[i]), "at": i - start, "before": i - left, "words": around})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(places, pa.list_(place)),
                    ],
                    ["id", "n_words", "places"],
                )

    return scan


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per document id: ``id, n_words, n_hit, item_ids``.

    ``n_hit`` counts the document's words inside any occurrence of a window; ``item_ids`` lists the items found, sorted
    as strings.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(items, item_column, item_text_column, window)
    widths = sorted(r[0] for r in windows.select("width").distinct().collect())
    bitmap = spark.sparkContext.broadcast(bit_filter(windows, "shingle"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    scanned = saved(
        texts.mapInArrow(
            _candidates(bitmap, widths, window),
            f"id {kind}, n_words bigint, places array<struct<shingle:bigint,at:int,before:int,words:binary>>",
        ),
        "decontamination-scan",
    )
    places = scanned.select("id", F.inline("places")).withColumnRenamed("words", "around")
    start = F.col("before") - F.col("offset")
    fits = (start >= 0) & (F.octet_length("around") >= (start + F.col("n_words")) * 8)
    same = F.substring("around", start * 8 + 1, F.col("n_words") * 8) == F.col("words")
    found = (
        places.join(windows, "shingle")
        .filter(fits & same)
        .select("id", "item_id", (F.col("at") - F.col("offset")).alias("start"), "n_words")
        .distinct()
    )
    found = saved(found, "decontamination-found")
    ranges = found.groupBy("id", "start").agg(F.max("n_words").alias("n_words"))
    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.col("start") + F.col("n_words")).over(before), F.lit(0))
    new_words = F.greatest(F.col("start") + F.col("n_words") - F.greatest("start", covered), F.lit(0))
    hits = ranges.select("id", new_words.alias("new")).groupBy("id").agg(F.sum("new").alias("n_hit"))
    names = found.groupBy("id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    found_in = hits.join(names, hits["id"].eqNullSafe(names["id"])).select(hits["id"].alias("found_id"), "n_hit", "item_ids")
    counts = scanned.groupBy("id").agg(F.sum("n_words").alias("n_words"))
    return counts.join(found_in, F.col("id").eqNullSafe(F.col("found_id")), "left").select(
        "id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated(min_share: float = 0.05):
    """Whether the hit words of a row of ``find_contamination`` are at least this share of its words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents without those that hold benchmark passages; all columns stay."""
    bad = find_contamination(docs, items, id_column, **options).filter(is_contaminated())
    return without(docs, id_column, bad.select("id"))
