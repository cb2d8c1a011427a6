"""Sums over the common raters of venue pairs, made from blocks of the rating matrix.

Venues are dealt to groups, and every two groups are one block with a task of its own. A block gets the ratings that its users
gave to venues of its two groups, many users to a row. So a rating is sent once per group, not once per rating of
the same user, and what is shuffled grows as the ratings do, though pairs grow as the square of a user's ratings. Pairs are made
and added up within a block, a bounded number at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.config import HOT_USER_ROWS, PAIRS_PER_BLOCK, RATING_SCALE
from tastegraph.session import scratch_root

SUMS = ["n_common", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab", "sum_agreement"]
#: Where the sums of a pair are when its venues change places.
SWAPPED = [0, 2, 1, 4, 3, 5, 6]
ROWS_PER_BATCH = 200_000


def is_listed(matrix: DataFrame) -> bool:
    """Whether a rating matrix is made of ``rating_lists``, one row per user."""
    return "items" in matrix.columns


def _group_pairs(n_groups: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_groups) for j in range(i, n_groups)]


def _row(block: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row with the block's number and an array per column."""
    cells = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *cells], ["block", *columns])


def _deal_lists(n_groups: int, values: list[str]) -> Callable:
    """Send every user's ratings to the blocks in which the user has venues of both groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, *stars = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("items", *values))
            sizes = batch.column("items").value_lengths().to_numpy()
            user, group = np.repeat(np.arange(len(sizes)), sizes), items % n_groups
            has = np.zeros((len(sizes), n_groups), dtype=bool)
            has[user, group] = True
            places = [np.flatnonzero(group == g) for g in range(n_groups)]
            for block, (i, j) in enumerate(_group_pairs(n_groups)):
                sent = places[i] if i == j else np.sort(np.concatenate((places[i], places[j])), kind="stable")
                sent = sent[(has[:, i] & has[:, j])[user[sent]]]
                if len(sent):
                    counts = np.bincount(user[sent])
                    lists = {name: column[sent] for name, column in zip(values, stars, strict=True)}
                    yield _row(block, sizes=counts[counts > 0].astype(np.int32), items=items[sent], **lists)

    return run


def _deal_pairs(n_groups: int) -> Callable:
    """Send the pairs asked for, and the columns beside them, to their blocks."""
    number = np.zeros((n_groups, n_groups), dtype=int)
    for block, (i, j) in enumerate(_group_pairs(n_groups)):
        number[i, j] = number[j, i] = block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(name).to_numpy() for name in ("item_a", "item_b"))
            blocks = number[a % n_groups, b % n_groups]
            for block in np.unique(blocks).tolist():
                sent = batch.filter(pa.array(blocks == block))
                yield _row(block, **dict(zip(sent.schema.names, sent.columns, strict=True)))

    return run


def _added_up(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different keys in rising order and the sums of their rows."""
    if not len(keys):
        return keys, columns
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[begins], [np.add.reduceat(column[order], begins) for column in columns]


def _pair_sums(x: np.ndarray, y: np.ndarray, scale: float) -> list[np.ndarray]:
    """What a rater's two ratings add to ``SUMS``: nothing where one is missing."""
    both = ~np.isnan(x + y)
    x, y = np.where(both, x, 0.0), np.where(both, y, 0.0)
    return [both.astype(float), x, y, x * x, y * y, x * y, np.where(both, (scale - np.abs(x - y)) / scale, 0.0)]


def block_sums(
    sizes: np.ndarray, items: np.ndarray, stars: list[np.ndarray], sides: tuple[np.ndarray, np.ndarray], same_item: bool, pairs_at_once: int, scale: float
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """``(keys, sums)`` of all co-rated pairs of a block, each pair once.

    ``sizes`` has the number of ratings of each user in ``items``. ``sides`` has the places of both groups' ratings; a key is the
    venue of the first side times 2**32 plus that of the second.
    """
    user = np.repeat(np.arange(len(sizes)), sizes)
    first, second = sides
    one_group = first is second
    counts = np.bincount(user[second], minlength=len(sizes))
    starts = np.cumsum(counts) - counts
    first = first[np.argsort(items[first], kind="stable")]
    made = np.cumsum(counts[user[first]])
    kept_keys, kept = np.empty(0, dtype=np.int64), [np.empty(0)] * (len(SUMS) * len(stars))
    begin = 0
    while begin < len(first):
        before = made[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(made, before + pairs_at_once, side="right")))
        own = first[begin:end]
        n = counts[user[own]]
        left = np.repeat(own, n)
        right = second[np.arange(len(left)) + np.repeat(starts[user[own]] - (np.cumsum(n) - n), n)]
        if one_group:
            wanted = items[left] <= items[right] if same_item else items[left] < items[right]
            left, right = left[wanted], right[wanted]
        keys = (items[left].astype(np.int64) << 32) | items[right]
        order = np.argsort(keys)
        left, right = left[order], right[order]
        keys, sums = _added_up(keys[order], [s for values in stars for s in _pair_sums(values[left], values[right], scale)])
        keys, sums = _added_up(np.concatenate((kept_keys, keys)), [np.concatenate(both) for both in zip(kept, sums, strict=True)])
        # More raters of the last venue may follow.
        final = len(keys) if end == len(first) else int(np.searchsorted(keys, int(items[first[end]]) << 32))
        yield keys[:final], [column[:final] for column in sums]
        kept_keys, kept = keys[final:], [column[final:] for column in sums]
        begin = end


def _add_up_block(n_groups: int, values: list[str], kept: list[str] | None, same_item: bool, pairs_at_once: int, scale: float) -> Callable:
    def rows(a: np.ndarray, b: np.ndarray, sums: list[np.ndarray], beside: list[pa.Array]) -> pa.RecordBatch:
        counts = [s.astype(np.int64) if k % len(SUMS) == 0 else s for k, s in enumerate(sums)]
        columns = [a.astype(np.int32), b.astype(np.int32), *beside, *counts]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f"c{k}" for k in range(len(columns))])

    def turned(sums: list[np.ndarray], where: np.ndarray) -> list[np.ndarray]:
        """The sums with the venues of each pair in the other order, where that is wanted."""
        n = len(SUMS)
        return [np.where(where, sums[k - k % n + SWAPPED[k % n]], column) for k, column in enumerate(sums)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        flat = lambda name: pa.concat_arrays([c.flatten() for c in table.column(name).chunks])
        i, j = _group_pairs(n_groups)[table.column("block")[0].as_py()]
        sizes, items = (flat(name).to_numpy() for name in ("sizes", "items"))
        stars = [flat(name).to_numpy(zero_copy_only=False) for name in values]
        left = np.flatnonzero(items % n_groups == i)
        sides = left, left if i == j else np.flatnonzero(items % n_groups == j)
        found = block_sums(sizes, items, stars, sides, same_item, pairs_at_once, scale)
        if kept is None:
            for keys, sums in found:
                for start in range(0, len(keys), ROWS_PER_BATCH):
                    part = slice(start, start + ROWS_PER_BATCH)
                    a, b = keys[part] >> 32, keys[part] & 0xFFFFFFFF
                    yield rows(np.minimum(a, b), np.maximum(a, b), turned([s[part] for s in sums], a > b), [])
            return

        asked_a, asked_b = (flat(name).to_numpy().astype(np.int64) for name in ("item_a", "item_b"))
        # Keys start with the venue of the block's first group, or with the smaller one if there is one group.
        other = asked_a > asked_b if i == j else asked_a % n_groups != i
        wanted, place = np.unique((np.where(other, asked_b, asked_a) << 32) | np.where(other, asked_a, asked_b), return_inverse=True)
        kept_sums = [np.zeros(len(wanted)) for _ in range(len(SUMS) * len(values))]
        for keys, sums in found:
            at = np.searchsorted(wanted, keys)
            hit = np.flatnonzero(np.append(wanted, -1)[at] == keys)
            for total, column in zip(kept_sums, sums, strict=True):
                total[at[hit]] = column[hit]
        beside = [flat(name) for name in kept]
        for start in range(0, len(place), ROWS_PER_BATCH):
            part = slice(start, start + ROWS_PER_BATCH)
            yield rows(asked_a[part], asked_b[part], turned([s[place[part]] for s in kept_sums], other[part]), [c[part] for c in beside])

    return run


def pair_sums(
    matrix: DataFrame,
    pairs: DataFrame | None = None,
    same_item: bool = True,
    values: dict[str, str] | None = None,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
) -> DataFrame:
    """``item_a, item_b`` and the ``SUMS`` of every co-rated pair, ``item_a <= item_b``, or of every row of ``pairs``.

    ``matrix`` has whole numbers as ``business_id``, or is made of ``rating_lists``, which are not shuffled again. ``pairs`` may have its venues in either order and other columns, which are kept;
    the sums are zeros where no user rated both. ``values`` names the rating columns and the prefix of each one's sums; a
    null rating counts as none. The pairs of users above ``hot_user_rows`` ratings are made in several steps.
    """
    spark = matrix.sparkSession
    scratch_root(spark)
    values = values or {"stars": ""}
    names = [f"values_{i}" for i in range(len(values))]
    if is_listed(matrix):
        lists = matrix.select("items", *[F.col(v).cast("array<double>").alias(n) for v, n in zip(values, names)])
    else:
        rated = matrix.filter(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
        rating = F.struct(F.col("business_id").alias("item"), *[F.col(v).cast("double").alias(n) for v, n in zip(values, names)])
        lists = rated.groupBy("user_id").agg(F.sort_array(F.collect_list(rating)).alias("rated"))
        lists = lists.select(F.col("rated.item").alias("items"), *[F.col(f"rated.{n}").alias(n) for n in names]).checkpoint(eager=True)
    size = F.size("items").cast("double")
    n_pairs = lists.agg(F.sum(size * (size + 1) / 2)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, n_pairs / PAIRS_PER_BLOCK)
    n_groups = math.ceil((math.sqrt(8 * tasks + 1) - 1) / 2)

    sent = "block int, sizes array<int>, items array<int>, " + ", ".join(f"{n} array<double>" for n in names)
    dealt = lists.mapInArrow(_deal_lists(n_groups, names), sent)
    kept, beside = None, []
    if pairs is not None:
        beside = [f for f in pairs.schema if f.name not in ("item_a", "item_b")]
        kept = [f"kept_{i}" for i in range(len(beside))]
        asked = pairs.select("item_a", "item_b", *[F.col(f.name).alias(k) for f, k in zip(beside, kept)])
        sent = "block int, " + ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in asked.schema)
        dealt = dealt.unionByName(asked.mapInArrow(_deal_pairs(n_groups), sent), allowMissingColumns=True)

    blocks = dealt.repartitionById(n_groups * (n_groups + 1) // 2, F.col("block"))
    types = ["int", "int", *[f.dataType.simpleString() for f in beside], *(["bigint"] + ["double"] * (len(SUMS) - 1)) * len(values)]
    found = blocks.mapInArrow(
        _add_up_block(n_groups, names, kept, same_item, hot_user_rows**2, scale), ", ".join(f"c{k} {t}" for k, t in enumerate(types))
    )
    return found.toDF("item_a", "item_b", *[f.name for f in beside], *[f"{prefix}{name}" for prefix in values.values() for name in SUMS])
