"""Item-item similarity with the three tiers of the rating job.

For venues ``a`` and ``b``, ``n`` is the number of users who rated both and ``x``, ``y`` their
matrix ratings of ``a`` and ``b``:

* ``n <= 1`` (zero included): ``(5 - |mean_a - mean_b|) / 5`` with the venues' overall means;
* ``n == 2``: the mean over the two raters of ``(5 - |x - y|) / 5``;
* ``n >= 3``: the Pearson correlation of ``x`` and ``y`` over the common raters, 0 when either
  side has zero variance.

With the whole numbers of ``numbered_venues``, co-rating statistics come from blocks of the rating matrix (``rating_blocks``), which
suits large tables. Venue ids of other types need no numbering: every rating is sent to its venue's task together with the rest of
the user's list, and the pairs are made and added up there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

from tastegraph.config import HOT_ITEM_ROWS, HOT_USER_ROWS, PAIRS_PER_TASK, RATING_SCALE, ROUND_PLACES, TOP_K
from tastegraph.functions.scalars import pair_key, rounded
from tastegraph.operators.rating_blocks import is_listed, pair_sums
from tastegraph.operators.ratings import numbered_venues, rating_lists, with_ids, with_numbers
from tastegraph.session import scratch_root


def _salted_sides(matrix: DataFrame, hot_user_rows: int) -> tuple[DataFrame, DataFrame]:
    counts = matrix.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    # Only users above the threshold get more than one salt; this list is at most
    # (matrix rows / hot_user_rows) long, and the join with it becomes a broadcast when small.
    hot = counts.filter(F.col("n_rows") > hot_user_rows).select(
        "user_id", F.ceil(F.col("n_rows") / F.lit(hot_user_rows)).cast("int").alias("n_salts")
    )
    salted = matrix.join(hot, "user_id", "left").withColumn(
        "n_salts", F.coalesce(F.col("n_salts"), F.lit(1))
    )
    left = salted.select(
        "user_id",
        F.col("business_id").alias("item_a"),
        F.col("stars").alias("x"),
        F.pmod(F.xxhash64("business_id"), F.col("n_salts")).cast("int").alias("salt"),
    )
    right = salted.select(
        "user_id",
        F.col("business_id").alias("item_b"),
        F.col("stars").alias("y"),
        F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"),
    )
    return left, right


def co_rated(matrix: DataFrame, same_item: bool = True, hot_user_rows: int = HOT_USER_ROWS) -> tuple[DataFrame, int]:
    """``item_a, item_b, x, y`` of every user's pairs ``item_a <= item_b``, dealt to tasks by ``item_a``, and the number of tasks.

    Statistics per pair need no further shuffle. The list of a user above ``hot_user_rows`` is spread by several tasks. There are
    as many tasks as keep the pairs of each in memory.
    """
    scratch_root(matrix.sparkSession)
    rated = matrix.filter(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    lists = rated.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("business_id", "stars"))).alias("rated"))
    lists = lists.select("user_id", F.col("rated.business_id").alias("items"), F.col("rated.stars").alias("values")).checkpoint(eager=True)
    size = F.size("items").cast("bigint")
    n_pairs = lists.agg(F.sum(size * (size + 1) / 2)).first()[0] or 0
    tasks = max(matrix.sparkSession.sparkContext.defaultParallelism, int(n_pairs // PAIRS_PER_TASK) + 1)

    first = F.explode(F.sequence(F.lit(0), F.size("items") - 1, F.lit(hot_user_rows)))
    parts = lists.select("*", first.alias("first")).repartition("user_id", "first")
    own = parts.select("items", "values", "first", F.posexplode(F.slice("items", F.col("first") + 1, hot_user_rows)).alias("at", "item_a"))
    place = F.col("first") + F.col("at") + 1
    rest = place if same_item else place + 1
    sent = own.select(
        "item_a",
        F.element_at("values", place).alias("x"),
        F.slice("items", rest, F.size("items")).alias("items"),
        F.slice("values", rest, F.size("items")).alias("values"),
    )
    met = sent.repartition(tasks, "item_a").select("item_a", "x", "values", F.posexplode("items").alias("at", "item_b"))
    return met.select("item_a", "item_b", "x", F.get("values", F.col("at")).alias("y")), tasks


def _co_rating_sums(x: Column, y: Column, scale: float, prefix: str = "") -> list[Column]:
    """Statistics of the common raters' ratings ``x`` and ``y``; rows where both are null don't count."""
    sums = {
        "n_common": F.count(x),
        "sum_a": F.sum(x),
        "sum_b": F.sum(y),
        "sum_aa": F.sum(x * x),
        "sum_bb": F.sum(y * y),
        "sum_ab": F.sum(x * y),
        "sum_agreement": F.sum((F.lit(scale) - F.abs(x - y)) / F.lit(scale)),
    }
    return [column.alias(f"{prefix}{name}") for name, column in sums.items()]


def co_rating_stats(
    matrix: DataFrame,
    pairs: DataFrame | None = None,
    same_item: bool = True,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
) -> DataFrame:
    """Co-rating statistics of venue pairs ``item_a <= item_b`` (``<`` when ``same_item`` is off).

    With ``pairs`` (columns ``item_a``, ``item_b``), only those pairs are returned. Pairs without a common rater are absent.
    """
    if is_numbered(matrix):
        asked = None if pairs is None else pairs.select("item_a", "item_b").distinct()
        return pair_sums(matrix, asked, same_item, None, hot_user_rows, scale).filter("n_common > 0")
    if pairs is not None:
        stats = _asked_stats(matrix, pairs, same_item, hot_user_rows, scale)
        return stats.filter("met").drop("met")
    joined, _ = co_rated(matrix, same_item, hot_user_rows)
    return joined.groupBy("item_a", "item_b").agg(*_co_rating_sums(F.col("x"), F.col("y"), scale))


def is_numbered(matrix: DataFrame) -> bool:
    """Whether venues have the whole numbers of ``numbered_venues``."""
    return is_listed(matrix) or isinstance(matrix.schema["business_id"].dataType, IntegerType)


def _asked_stats(matrix: DataFrame, pairs: DataFrame, same_item: bool, hot_user_rows: int, scale: float) -> DataFrame:
    """Co-rating statistics of all given pairs; ``met`` tells whether a pair has a common rater.

    The pairs go to the task of their ``item_a``, like the ratings, and mark the statistics to keep there.
    """
    joined, tasks = co_rated(matrix, same_item, hot_user_rows)
    none = F.lit(None).cast("double")
    asked = pairs.select("item_a", "item_b").repartition(tasks, "item_a")
    asked = asked.select("*", none.alias("x"), none.alias("y"), F.lit(True).alias("asked"))
    stats = joined.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("item_a", "item_b")
    marks = [F.bool_or("asked").alias("asked"), F.bool_or(~F.col("asked")).alias("met")]
    found = stats.agg(*_co_rating_sums(F.col("x"), F.col("y"), scale), *marks)
    return found.filter("asked").drop("asked")


def requested_co_rating_stats(
    matrix: DataFrame,
    pairs: DataFrame,
    hot_item_rows: int = HOT_ITEM_ROWS,
    scale: float = RATING_SCALE,
) -> DataFrame:
    """Co-rating statistics of the given pairs ``item_a <= item_b`` only, from the raters of their less-rated venue.

    Each pair's less-rated venue lists its raters, and the other venue's ratings by the same users are looked up by key. The
    cost is the number of these raters over all pairs, whatever else their users rated, so this suits few pairs on many
    ratings; ``co_rating_stats`` makes all pairs of every user and suits pairs that cover most of them. Results are the same.

    A venue above ``hot_item_rows`` raters is looked up in several parts by user, each in its own task. Repeated pairs
    count once; pairs without a common rater, also those of unknown venues, are absent.
    """
    raters = matrix.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    side = {s: raters.select(F.col("business_id").alias(f"item_{s}"), F.col("n").alias(f"n_{s}")) for s in ("a", "b")}
    sized = pairs.select("item_a", "item_b").distinct().join(side["a"], "item_a").join(side["b"], "item_b")
    from_a = F.col("n_a") <= F.col("n_b")
    parts = F.ceil(F.least("n_a", "n_b") / F.lit(hot_item_rows)).cast("int")
    asked = sized.select(
        from_a.alias("from_a"),
        F.when(from_a, F.col("item_a")).otherwise(F.col("item_b")).alias("business_id"),
        F.when(from_a, F.col("item_b")).otherwise(F.col("item_a")).alias("other_id"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
    )
    hot = raters.filter(F.col("n") > hot_item_rows).select(
        "business_id", F.ceil(F.col("n") / F.lit(hot_item_rows)).cast("int").alias("n_parts")
    )
    part = F.pmod(F.xxhash64("user_id"), F.coalesce(F.col("n_parts"), F.lit(1))).cast("int")
    listed = matrix.join(hot, "business_id", "left").select("business_id", "user_id", F.col("stars").alias("own"), part.alias("part"))
    others = matrix.select(F.col("business_id").alias("other_id"), "user_id", F.col("stars").alias("other"))
    found = asked.join(listed, ["business_id", "part"]).join(others, ["other_id", "user_id"])

    def ordered(a: str, b: str, name: str) -> Column:
        return F.when(F.col("from_a"), F.col(a)).otherwise(F.col(b)).alias(name)

    common = found.select(
        ordered("business_id", "other_id", "item_a"),
        ordered("other_id", "business_id", "item_b"),
        ordered("own", "other", "x"),
        ordered("other", "own", "y"),
    )
    return common.groupBy("item_a", "item_b").agg(*_co_rating_sums(F.col("x"), F.col("y"), scale))


def co_rating_changes(
    matrix: DataFrame,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
) -> DataFrame:
    """What new ratings add to the co-rating statistics of pairs of distinct venues, ``item_a < item_b``.

    ``matrix`` has all ratings of the users who gave new ones: ``business_id, user_id, old, new``, where ``old`` is null for
    a venue the user had not rated. Only pairs with a changed rating are made, each from the changed side (from the smaller id
    if both changed). Adding the result to the former statistics gives those of the new ratings.
    """
    left, right = _salted_sides(matrix.select("business_id", "user_id", F.struct("old", "new").alias("stars")), hot_user_rows)

    def changed(stars: str) -> Column:
        return F.col(f"{stars}.old").isNull() | (F.col(f"{stars}.old") != F.col(f"{stars}.new"))

    left, right = left.filter(changed("x")), right.withColumn("changed", changed("y"))
    joined = left.join(
        right,
        (left["user_id"] == right["user_id"])
        & (left["salt"] == right["salt"])
        & (left["item_a"] != right["item_b"])
        & (~right["changed"] | (left["item_a"] < right["item_b"])),
    )
    first = F.col("item_a") < F.col("item_b")
    pairs = joined.select(
        F.least("item_a", "item_b").alias("item_a"),
        F.greatest("item_a", "item_b").alias("item_b"),
        F.when(first, F.col("x")).otherwise(F.col("y")).alias("x"),
        F.when(first, F.col("y")).otherwise(F.col("x")).alias("y"),
    )
    had_both = F.col("x.old").isNotNull() & F.col("y.old").isNotNull()
    old_x, old_y = F.when(had_both, F.col("x.old")), F.when(had_both, F.col("y.old"))
    sums = pairs.groupBy("item_a", "item_b").agg(
        *_co_rating_sums(F.col("x.new"), F.col("y.new"), scale), *_co_rating_sums(old_x, old_y, scale, "old_")
    )
    names = [c for c in sums.columns[2:] if not c.startswith("old_")]
    return sums.select("item_a", "item_b", *[(F.col(c) - F.coalesce(F.col(f"old_{c}"), F.lit(0))).alias(c) for c in names])


def weigh_stats(stats: DataFrame, means: DataFrame, scale: float = RATING_SCALE) -> DataFrame:
    """``item_a, item_b, n_common, weight`` from co-rating statistics and venue means."""
    full = _with_means(stats, means)
    return full.select(
        "item_a",
        "item_b",
        F.col("n_common").cast("bigint").alias("n_common"),
        tier_weight(scale=scale).alias("weight"),
    )


def mean_gap_weight(mean_a: Column, mean_b: Column, scale: float = RATING_SCALE) -> Column:
    """Similarity from the gap between two venues' mean ratings."""
    return (F.lit(scale) - F.abs(mean_a - mean_b)) / F.lit(scale)


def agreement_weight(sum_agreement: Column, n_common: Column) -> Column:
    """Mean per-rater agreement ``(5 - |x - y|) / 5``."""
    return sum_agreement / n_common


def spread(n: Column, total: Column, total_sq: Column) -> Column:
    """``n`` times the centred sum of squares, ``n * sum(x^2) - sum(x)^2``; 0 when all values are equal.

    What is left of equal decimals such as 3.3 after rounding counts as 0.
    """
    raw = n * total_sq - total * total
    return F.when(raw > F.lit(1e-12) * n * total_sq, raw).otherwise(F.lit(0.0))


def pearson_weight(n: Column, sum_a: Column, sum_b: Column, sum_aa: Column, sum_bb: Column, sum_ab: Column) -> Column:
    """Pearson correlation from plain sums; 0 when either side has zero variance.

    For whole or half stars every sum is an exact integer multiple in double precision, so
    zero covariance and zero variance come out exactly 0, as with centred sums.
    """
    va = spread(n, sum_a, sum_aa)
    vb = spread(n, sum_b, sum_bb)
    num = n * sum_ab - sum_a * sum_b
    return F.when((va > 0) & (vb > 0), F.try_divide(num, F.sqrt(va) * F.sqrt(vb))).otherwise(F.lit(0.0))


def tier_weight(stats_prefix: str = "", scale: float = RATING_SCALE) -> Column:
    """Pick the similarity tier by the number of common raters.

    Reads the columns ``n_common, mean_a, mean_b, sum_agreement, sum_a, sum_b, sum_aa, sum_bb,
    sum_ab`` (optionally prefixed).
    """

    def c(name: str) -> Column:
        return F.col(f"{stats_prefix}{name}")

    n = c("n_common")
    return (
        F.when(n <= 1, mean_gap_weight(c("mean_a"), c("mean_b"), scale))
        .when(n == 2, agreement_weight(c("sum_agreement"), n))
        .otherwise(pearson_weight(n, c("sum_a"), c("sum_b"), c("sum_aa"), c("sum_bb"), c("sum_ab")))
    )


def _with_means(pairs: DataFrame, means: DataFrame) -> DataFrame:
    ma = means.select(F.col("business_id").alias("item_a"), F.col("mean_stars").alias("mean_a"))
    mb = means.select(F.col("business_id").alias("item_b"), F.col("mean_stars").alias("mean_b"))
    return pairs.join(F.broadcast(ma), "item_a", "left").join(F.broadcast(mb), "item_b", "left")


def pair_similarity(
    pairs: DataFrame,
    matrix: DataFrame,
    means: DataFrame,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
    few_pairs: bool = False,
) -> DataFrame:
    """Similarity of every given pair, including pairs without a common rater.

    ``few_pairs`` looks up the raters of the given pairs only, instead of joining all ratings of every user. Otherwise, with
    numbered venues, ``pairs`` can have more columns, which are kept, and its venues in either order.

    Returns ``item_a, item_b, n_common, weight`` plus the statistics behind the weight
    (``sum_a, sum_b, sum_aa, sum_bb, sum_ab, sum_agreement, mean_a, mean_b``).
    """
    keys = pairs.select("item_a", "item_b")
    if few_pairs:
        stats = keys.join(requested_co_rating_stats(matrix, keys, scale=scale), ["item_a", "item_b"], "left")
    elif is_numbered(matrix):
        stats = pair_sums(matrix, pairs, True, None, hot_user_rows, scale)
    else:
        stats = _asked_stats(matrix, keys, True, hot_user_rows, scale).drop("met")
    full = _with_means(stats, means).withColumn("n_common", F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint"))
    return full.withColumn(
        "weight",
        tier_weight(scale=scale),
    )


def co_rated_item_similarity(
    matrix: DataFrame,
    means: DataFrame,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
) -> DataFrame:
    """Similarity of every pair of distinct venues with at least one common rater (a < b)."""
    venues = numbered_venues(means.select("business_id", "mean_stars"))
    numbered = with_numbers(matrix, venues, "business_id")
    return with_ids(numbered_item_similarity(numbered, venues, hot_user_rows, scale), venues, "item_a", "item_b")


def numbered_item_similarity(
    matrix: DataFrame, venues: DataFrame, hot_user_rows: int = HOT_USER_ROWS, scale: float = RATING_SCALE
) -> DataFrame:
    """``co_rated_item_similarity`` with the numbers of ``numbered_venues`` instead of ids, also in ``matrix``."""
    stats = co_rating_stats(matrix, None, False, hot_user_rows, scale)
    return weigh_stats(stats, venues.select(F.col("number").alias("business_id"), "mean_stars"), scale)


def similar_businesses_top_k(similarity: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every venue, its ``k`` most similar co-rated venues.

    Each pair counts for both of its venues. Ranking uses the weight rounded to 9 places, highest
    first, ties to the smaller neighbour id; Spark plans a partial top-k before the shuffle.
    """
    both = similarity.select(
        F.col("item_a").alias("business_id"), F.col("item_b").alias("neighbor_id"), "weight", "n_common"
    ).unionByName(
        similarity.select(
            F.col("item_b").alias("business_id"), F.col("item_a").alias("neighbor_id"), "weight", "n_common"
        )
    )
    w = Window.partitionBy("business_id").orderBy(
        rounded(F.col("weight"), ROUND_PLACES).desc(), F.col("neighbor_id").asc()
    )
    return (
        both.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("business_id", F.col("rank").cast("int"), "neighbor_id", "weight", "n_common")
    )


def pair_keys_of(candidates: DataFrame) -> DataFrame:
    """Distinct unordered (target, neighbour) pairs of neighbour candidates, as ``item_a <= item_b``."""
    a, b = pair_key(F.col("business_id"), F.col("neighbor_id"))
    return candidates.select(a.alias("item_a"), b.alias("item_b")).distinct()


def similarity_drift(
    ratings: DataFrame, cutoff: str, hot_user_rows: int = HOT_USER_ROWS, scale: float = RATING_SCALE
) -> DataFrame:
    """Similarity of every co-rated pair of venues from the ratings before ``cutoff`` and from all ratings.

    Both snapshots come from one set of pairs: a (venue, user) pair carries its rating in either, and the statistics of the older one
    count the raters who had rated both venues by then. Ratings without a time are new. ``weight_old`` and ``drift`` are
    null where no user had rated both. Weights and drift are rounded to 9 places.
    """
    old = F.when(F.col("rated_at") < F.lit(cutoff).cast("timestamp_ntz"), F.col("stars"))
    means = ratings.groupBy("business_id").agg(F.avg("stars").alias("new"), F.avg(old).alias("old"))
    venues = numbered_venues(means)
    lists = rating_lists(ratings.withColumns({"new": F.col("stars"), "old": old}), venues, "new", "old")
    prefixes = {"new": "new_", "old": "old_"}
    stats = pair_sums(lists.select("items", "new", "old").checkpoint(eager=True), None, False, prefixes, hot_user_rows, scale)
    for side in ("a", "b"):
        own = venues.select(
            F.col("number").alias(f"item_{side}"), F.col("new").alias(f"new_mean_{side}"), F.col("old").alias(f"old_mean_{side}")
        )
        stats = stats.join(F.broadcast(own), f"item_{side}", "left")
    weights = stats.withColumns(
        {
            "weight_new": tier_weight("new_", scale),
            "weight_old": F.when(F.col("old_n_common") > 0, tier_weight("old_", scale)),
        }
    )
    drift = weights.select(
        "item_a",
        "item_b",
        F.col("old_n_common").alias("n_common_old"),
        F.col("new_n_common").alias("n_common_new"),
        rounded(F.col("weight_old"), ROUND_PLACES).alias("weight_old"),
        rounded(F.col("weight_new"), ROUND_PLACES).alias("weight_new"),
        rounded(F.col("weight_new") - F.col("weight_old"), ROUND_PLACES).alias("drift"),
    )
    return with_ids(drift, venues, "item_a", "item_b")


def drift_summary(drift: DataFrame) -> DataFrame:
    """One row that tells whether a refresh pays: pairs, new and changed ones, and how far the weights moved."""
    moved = F.abs("drift")
    return drift.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("n_common_old") == 0).alias("n_new_pairs"),
        F.count_if(moved > 0).alias("n_changed"),
        F.avg(moved).alias("mean_move"),
        F.max(moved).alias("largest_move"),
    )
