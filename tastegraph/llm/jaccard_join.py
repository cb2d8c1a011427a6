"""Find documents whose word shingles are nearly the same, by the Jaccard similarity of the shingle sets.

The shingles of every document are hashed into groups, and the join works on the groups:

1. Two similar sets differ in a bounded number of shingles, so some groups are the same in both. Documents meet in a cluster when
   they share such a group, so the sets that have to be compared are found with equality joins only. The groups of larger sets hold
   more shingles: common passages alone don't make one, and clusters don't grow together in large tables.
2. Inside a cluster the numbers of shingles per group are the coordinates of a point. The points are packed into
   the leaves of an R-tree, each with the largest value of every coordinate. The sum of coordinate-wise minima of
   a point and a leaf, or of two points, is never below the overlap of the sets; what stays under the needed
   overlap is skipped.
3. The pairs that are left are verified on the shingles themselves.

Only connected documents are looked for, so documents already connected are not compared again and a group
of copies costs about one comparison per member. Clusters above ``BLOCK`` shingles are split by size; every two blocks that can
hold similar sets are compared by a task of their own.

Documents without words (null or empty texts) are similar to nothing. Equal sets are one node, by a 64-bit hash. Sets are hashed
several times where all equal groups could be empty or none could be equal; the chance of missing a similar pair is below one in a
billion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.llm.bit_filter import bit_filter, passes
from tastegraph.llm.frames import free_shuffles, saved, without
from tastegraph.llm.graph import components
from tastegraph.llm.words import SPACED, mixed, slices, split_words

COORDINATES = 64
LEAF = 32
#: Shingles of a block; every set counts as some more, so that blocks of short sets stay small too.
BLOCK = 2_500_000
SET_COST = 300
#: A similar pair of large sets shares no group with a probability of ``exp(-MISS)`` at most.
MISS = 30


def size_classes(largest: int) -> np.ndarray:
    """Upper limits of the set sizes that share one number of groups."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 7 // 5))
    return np.array(limits)


LIMITS = size_classes(1 << 38)


@cache
def grouping(most: int) -> tuple[int, int]:
    """Numbers of groups and of keys for similar sets that differ in at most ``most`` shingles.

    One hashing into ``most + 1`` groups leaves an equal group in any case. Larger sets are hashed several times into fewer groups instead.
    These hold more shingles each, so that texts with only some sentences in common hardly ever share one.
    """
    if most == 0:
        return 1, 1
    keys = max(most + 1, min(2 * (most + 1), 150))
    crowding = min(3.0, -math.log(-math.expm1(-MISS / keys)))
    if crowding > 1:
        return int(most / crowding) + 1, keys
    return most + 1, (most + 1) * -(-16 // (most + 1))


def group_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the groups of one set, for its own size class and the next ones that similar sets can be in."""
    n = len(shingles)
    first, last = np.searchsorted(LIMITS, [n, max(n, n * 100 // percent)])
    keys = []
    for limit in LIMITS[first : last + 1].tolist():
        groups, wanted = grouping(2 * limit * (100 - percent) // (100 + percent))
        repeats = np.arange(-(-wanted // groups), dtype=np.uint64)[:, None]
        seeded = mixed(shingles + (repeats * np.uint64(1_000_003) + np.uint64(1)))
        group = (((seeded >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)) + repeats * np.uint64(groups)
        content = np.zeros(groups * len(repeats), dtype=np.uint64)
        np.add.at(content, group.ravel().astype(np.int64), mixed(seeded).ravel())
        used = np.flatnonzero(content[:wanted])
        keys.append(mixed(content[used] + np.uint64(limit << 24) + used.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.unique(np.concatenate(keys))


def set_hash(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch, 1):
                split = split_words(texts, SPACED)
                sets = [split.shingles(i, words) for i in range(len(texts))]
                columns = [
                    batch.column(0).slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node"])

    return describe


def _keys(words: int, percent: int, bitmap=None):
    """``key, node`` of all groups of the texts' sets, or of those that pass the filter; copies within a task are given once."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            for _, texts in slices(batch, 0):
                split, nodes, keys = split_words(texts, SPACED), [], [np.empty(0, np.int64)]
                for i in range(len(texts)):
                    shingles = split.shingles(i, words)
                    if len(shingles) and (node := set_hash(shingles)) not in given:
                        given.add(node)
                        own = group_keys(shingles, percent).view(np.int64)
                        keys.append(own if bitmap is None else own[passes(bitmap.value, own)])
                        nodes.append(np.full(len(keys[-1]), node))
                found = [pa.array(np.concatenate(keys)), pa.array(np.concatenate([*nodes, np.empty(0, np.int64)]), pa.int64())]
                yield pa.RecordBatch.from_arrays(found, ["key", "node"])

    return select


def _sets(bitmap, words: int):
    """``node, shingles`` of the documents whose set may be in a cluster; copies within a task are given once."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            for _, texts in slices(batch, 0):
                split, nodes, sets = split_words(texts, SPACED), [], []
                for i in range(len(texts)):
                    shingles = split.shingles(i, words)
                    if len(shingles) and (node := set_hash(shingles)) not in given and passes(bitmap.value, np.array([node]))[0]:
                        given.add(node)
                        nodes.append(node)
                        sets.append(shingles.tobytes())
                if nodes:
                    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    return select


def _overlaps(sets: list[np.ndarray]):
    """A function from the number of a set to the sizes of its overlaps with all sets, by lists of each shingle's sets."""
    sizes = np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    users = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    ends, last = np.cumsum(np.bincount(shingle)), np.cumsum(sizes)
    starts = np.concatenate(([0], ends[:-1]))

    def count(number: int) -> np.ndarray:
        own = shingle[last[number] - sizes[number] : last[number]]
        lists = [users[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]
        return np.bincount(np.concatenate(lists), minlength=len(sets))

    return count


def connected(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the number of the first set that it is connected with by similar pairs."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    points = np.stack([np.bincount((sets[i] >> np.uint64(40)).astype(np.int64) % COORDINATES, minlength=COORDINATES) for i in order])
    points = points.astype(np.int32)
    starts = np.arange(0, len(sets), LEAF)
    boxes, least = np.maximum.reduceat(points, starts), sizes[starts]
    overlaps = _overlaps([sets[i] for i in order])
    root, waiting = np.full(len(sets), -1), np.ones(len(sets), dtype=bool)
    needed = lambda a, b: -(-percent * (a + b) // (100 + percent))
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first], reached = False, [first]
        for at in reached:
            leaves = np.minimum(boxes, points[at]).sum(1) >= needed(sizes[at], least)
            near = (np.flatnonzero(leaves)[:, None] * LEAF + np.arange(LEAF)).ravel()
            near = near[near < len(sets)]
            near = near[waiting[near]]
            near = near[np.minimum(points[near], points[at]).sum(1) >= needed(sizes[at], sizes[near])]
            if len(near):
                near = near[overlaps(at)[near] >= needed(sizes[at], sizes[near])]
                waiting[near] = False
                reached += near.tolist()
        root[order[reached]] = order[reached].min()
    return root


def _compare(percent: int):
    """Edges ``a, b`` that connect the similar sets of every cluster; the rows of a cluster follow each other."""

    def edges(sets: dict[int, bytes]) -> list[tuple[int, int]]:
        if len(sets) < 2:
            return []
        nodes = list(sets)
        roots = connected([np.frombuffer(s, dtype=np.uint64) for s in sets.values()], percent)
        return [(nodes[i], nodes[r]) for i, r in enumerate(roots) if i != r]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sets = None, {}
        pack = lambda found: pa.RecordBatch.from_arrays([pa.array([e[i] for e in found], pa.int64()) for i in (0, 1)], ["a", "b"])
        for batch in batches:
            found = []
            for cluster, node, shingles in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if cluster != current:
                    found += edges(sets)
                    current, sets = cluster, {}
                sets.setdefault(node, shingles)
            yield pack(found)
        yield pack(edges(sets))

    return compare


def _blocks(clusters: DataFrame, percent: int) -> DataFrame:
    """``task, node`` from ``root, node, n_shingles``: a small cluster is one task.

    A large one is dealt to blocks of sets of about the same size. Similar sets have similar sizes, so only blocks whose sizes are near enough
    meet in a task. Places in the order of sizes come from the sums per size level, not from sorting a cluster.
    """
    level = F.floor(F.log("n_shingles") * 20).alias("level")
    clusters = clusters.select("root", "node", "n_shingles", level)
    smaller = Window.partitionBy("root").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    levels = clusters.groupBy("root", "level").agg(F.sum(F.col("n_shingles") + SET_COST).alias("n"))
    levels = levels.withColumn("smaller", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    place = F.col("smaller") + F.pmod(F.xxhash64("node"), F.col("n"))
    placed = clusters.join(levels, ["root", "level"]).withColumn("block", F.floor(place / BLOCK))
    placed = saved(placed.select("root", "block", "node", "n_shingles"), "jaccard-placed")

    blocks = placed.groupBy("root", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    blocks = saved(blocks, "jaccard-blocks")
    larger = blocks.select("root", F.col("block").alias("other"), F.col("least").alias("other_least"))
    near = (F.col("block") < F.col("other")) & (100 * F.col("most") >= percent * F.col("other_least"))
    pairs = saved(blocks.join(larger, "root").filter(near).select("root", "block", "other"), "jaccard-block-pairs")
    turned = pairs.select("root", F.col("other").alias("block"), F.col("block").alias("other"))
    met = pairs.unionByName(turned)
    alone = blocks.join(met, ["root", "block"], "left_anti").select("root", "block", F.col("block").alias("other"))
    tasks = placed.join(met.unionByName(alone), ["root", "block"])
    return tasks.select(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "node")


def similar_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: ``id, n_shingles, group_id``.

    Texts are lower-cased (A-Z) and split at white space. Two documents are linked when their sets of ``words``-word
    shingles have a Jaccard similarity of at least ``percent`` per cent; ``group_id`` is the smallest id that links reach.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = saved(texts.mapInArrow(_describe(words), f"id {kind}, n_shingles bigint, node bigint"), "jaccard-sets")
    # The keys are many times the result, so they are made again from the texts for their second use instead of being kept.
    shared = texts.select("text").mapInArrow(_keys(words, percent), "key bigint, node bigint").groupBy("key")
    shared = shared.agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot != last").drop("last")
    shared = saved(shared, "jaccard-keys")
    free_shuffles(docs)
    key_filter = spark.sparkContext.broadcast(bit_filter(shared, "key"))
    members = texts.select("text").mapInArrow(_keys(words, percent, key_filter), "key bigint, node bigint")
    meetings = members.join(shared, "key").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    clusters = saved(components(meetings), "jaccard-clusters")
    free_shuffles(docs)

    node_filter = spark.sparkContext.broadcast(bit_filter(clusters, "node"))
    sets = texts.select("text").mapInArrow(_sets(node_filter, words), "node bigint, shingles binary")
    sized = clusters.join(described.select("node", "n_shingles").distinct(), "node")
    tasks = _blocks(sized, percent).join(sets, "node").select("task", "node", "shingles")
    edges = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(percent), "a bigint, b bigint")
    found = saved(components(edges), "jaccard-links")

    labelled = described.select("id", "n_shingles", F.col("node").alias("own")).join(found, F.col("own") == F.col("node"), "left")
    labelled = labelled.select("id", "n_shingles", F.coalesce("root", "own").alias("label"))
    least = labelled.filter("label is not null").groupBy("label").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    least = saved(least.filter("n > 1").drop("n"), "jaccard-groups")
    return labelled.join(least, "label", "left").select("id", "n_shingles", F.coalesce("least", "id").alias("group_id"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents without near copies: of every group the one with the smallest id stays, with all its columns."""
    grouped = similar_groups(docs, id_column, **options)
    return without(docs, id_column, grouped.filter(F.col("id") != F.col("group_id")).select("id"))
