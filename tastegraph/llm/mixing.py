"""Mix sources to target weights by repeating documents, with native Spark expressions.

Words are added up per source, every source gets a target by its weight, and target divided by
size is the source's repetition rate. A document is then taken ``floor(rate)`` times, and once more
with the probability of the fraction that is left. The draw comes from a hash of the document's id
and a seed, so reruns and recomputed tasks agree and no state is shared between tasks.

With few documents in a source, or a few that hold most of its words, one draw can miss the target by far. Several seeds are
therefore tried, their words are added up in one pass, and every source keeps the seed that comes nearest to its target.

Null texts have no words. Documents without a source form a source of their own. Rows with equal
ids take the same decision. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.frames import packed, saved, text_or_empty, unpacked

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def draw(key: Column, seed: int | Column) -> Column:
    """A number from 0 to below 1 that depends on the key and the seed only."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.pmod(F.xxhash64(seed.cast("int"), key), F.lit(1 << 53)) / F.lit(float(1 << 53))


def source_sizes(sized: DataFrame) -> DataFrame:
    """One row per source: ``source, size``; partial sums are made before the shuffle, so a hot source costs no more."""
    return sized.groupBy("source").agg(F.sum("size").alias("size"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight``: the sources in code-point order, null last, take the given weights in turn.

    Sources are numbered within sorted ranges, and the ranges' counts give the offsets, so no task has to hold
    all sources.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranged = sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = saved(ranged, "mixing-sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1 + F.col("offset")
    choice = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    return ranged.join(offsets, "part").select("source", "size", choice.alias("weight"))


def source_targets(weighted: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` and ``rate`` to ``source, size, weight``.

    The targets add up to the size of all sources and are in proportion to the weights, except that no target is
    above ``max_repeats`` times its source's size; what is cut off there is shared among the others by weight.
    Every round reads one row of sums and fixes the sources that reach their limit at the current share.
    """
    limit = F.col("size") * max_repeats
    share, n_full = 0.0, -1
    while True:
        full = F.col("weight") * share > limit
        sums = weighted.agg(
            F.sum("size").alias("all"),
            F.sum(F.when(full, limit)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count(F.when(full, 1)).alias("n"),
        ).first()
        if sums["n"] == n_full or not sums["open"]:
            break
        n_full, share = sums["n"], (sums["all"] - (sums["given"] or 0.0)) / sums["open"]
    target = F.least(F.col("weight") * share, limit)
    rate = F.when(F.col("size") > 0, target / F.col("size")).otherwise(F.lit(1.0))
    return weighted.withColumns({"target": target, "rate": rate})


def copies(rate: Column, draw_column: Column) -> Column:
    return (F.floor(rate) + (draw_column < rate - F.floor(rate)).cast("int")).cast("int")


def with_nearest_seeds(plan: DataFrame, sized: DataFrame, seed: int, n_seeds: int) -> DataFrame:
    """Add ``seed``: of ``n_seeds`` seeds from ``seed`` on, the one whose copies bring the source's words nearest to its target.

    ``sized`` has one row per document, ``key, source, size``. Words are added up per source and seed before the shuffle. Ties
    go to the smallest seed.
    """
    rates = plan.select(F.col("source").alias("planned"), "rate")
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("planned")))
    seeds = range(seed, seed + n_seeds)
    sums = joined.groupBy("source").agg(*[F.sum(F.col("size") * copies(F.col("rate"), draw(F.col("key"), s))).alias(f"s{s}") for s in seeds])
    tried = sums.select(F.col("source").alias("planned"), F.array(*[F.struct(F.col(f"s{s}").alias("taken"), F.lit(s).alias("seed")) for s in seeds]).alias("tried"))
    nearest = F.array_min(F.transform("tried", lambda t: F.struct(F.abs(t["taken"] - F.col("target")).alias("miss"), t["seed"].alias("seed"))))
    return plan.join(tried, F.col("source").eqNullSafe(F.col("planned"))).select(*plan.columns, nearest["seed"].alias("seed"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], max_repeats: float, seed: int, n_seeds: int) -> DataFrame:
    """``source, source_size, target, rate, seed`` for a table with the columns ``key``, ``source`` and ``size``."""
    weighted = saved(cyclic_weights(source_sizes(sized), weights), "mixing-weights")
    plan = source_targets(weighted, max_repeats).withColumnRenamed("size", "source_size").drop("weight")
    return saved(with_nearest_seeds(saved(plan, "mixing-targets"), sized, seed, n_seeds), "mixing-plan")


def sample_counts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: float = 3.0,
    seed: int = 17,
    n_seeds: int = 64,
) -> DataFrame:
    """One row per document: ``id, size, source_size, target, copies``, without the text.

    The texts are read once; the plan and the result use the written sizes.
    """
    sized = saved(
        docs.select(
            F.col(id_column).alias("key"),
            F.col(source_column).alias("source"),
            word_count(text_or_empty(text_column)).alias("size"),
        ),
        "mixing-sizes",
    )
    plan = mixing_plan(sized, weights, max_repeats, seed, n_seeds).withColumnRenamed("source", "planned_source")
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
    taken = copies(F.col("rate"), draw(F.col("key"), F.col("seed")))
    return joined.select(F.col("key").alias("id"), "size", "source_size", "target", taken.alias("copies"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: float = 3.0,
    seed: int = 17,
    n_seeds: int = 64,
) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate and its draw say, with its ``copy`` number from 1.

    Where the documents have a column ``copy``, the number's name gets an underscore more.
    """
    size = word_count(text_or_empty(text_column)).alias("size")
    sized = saved(docs.select(F.col(id_column).alias("key"), F.col(source_column).alias("source"), size), "mixing-sizes")
    plan = mixing_plan(sized, weights, max_repeats, seed, n_seeds).select(F.col("source").alias("planned_source"), "rate", "seed")
    work = packed(docs, source=F.col(source_column), key=F.col(id_column))
    joined = work.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
    taken = joined.withColumn("copies", copies(F.col("rate"), draw(F.col("key"), F.col("seed")))).filter("copies > 0")
    number = "copy"
    while number in docs.columns:
        number += "_"
    return unpacked(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), **{number: F.col("copy")})
