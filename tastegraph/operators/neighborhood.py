"""Item-based collaborative filtering: classify requests, expand neighbours, rank, score.

The plan for distinct request pairs is::

    requests -> classify (known user? known venue?) -> warm pairs
    warm pairs x rating matrix (by user) -> candidates -> needed pair keys
    needed pairs -> co-rating statistics + venue means -> tiered weight
    candidates + weight -> top-k per request -> weighted mean of neighbour ratings
    cold pairs -> fallback score

Scores are computed once per distinct (user, venue) pair and joined back to the request rows,
so repeated requests get equal scores and never fill a top-k twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.config import DEFAULT_RATING, HOT_USER_ROWS, RATING_SCALE, ROUND_PLACES, TOP_K
from tastegraph.functions.scalars import pair_key, rounded
from tastegraph.operators.rating_blocks import is_listed
from tastegraph.operators.ratings import item_means, numbered_venues, rating_lists
from tastegraph.operators.similarity import is_numbered, pair_keys_of, pair_similarity, spread
from tastegraph.session import scratch_root

# Cold-start segments of a request pair.
SEGMENTS = ["warm", "cold_user", "cold_item", "cold_both"]


def segment_of(user_known, item_known):
    """Segment name from the two membership flags."""
    return (
        F.when(user_known & item_known, F.lit("warm"))
        .when(item_known, F.lit("cold_user"))
        .when(user_known, F.lit("cold_item"))
        .otherwise(F.lit("cold_both"))
    )


def classify_pairs(requests: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct request pairs with flags telling whether the user and the venue have ratings.

    ``users`` and ``items`` are one row per rated user / venue (for example ``user_means`` and
    ``item_means``); their other columns are carried along as ``user_mean`` / ``item_mean``.
    """
    pairs = requests.select("user_id", "business_id").distinct()
    u = users.select("user_id", F.col("mean_stars").alias("user_mean"), F.lit(True).alias("user_known"))
    i = items.select("business_id", F.col("mean_stars").alias("item_mean"), F.lit(True).alias("item_known"))
    flagged = pairs.join(u, "user_id", "left").join(i, "business_id", "left")
    user_known = F.coalesce(F.col("user_known"), F.lit(False))
    item_known = F.coalesce(F.col("item_known"), F.lit(False))
    return flagged.select(
        "user_id",
        "business_id",
        user_known.alias("user_known"),
        item_known.alias("item_known"),
        segment_of(user_known, item_known).alias("segment"),
        "user_mean",
        "item_mean",
    )


def neighbor_candidates(warm_pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Every venue the user of a warm pair rated, with the user's matrix rating; target included."""
    rated = matrix.select(
        "user_id", F.col("business_id").alias("neighbor_id"), F.col("stars").alias("neighbor_stars")
    )
    return warm_pairs.select("user_id", "business_id").join(rated, "user_id", "inner")


def numbered_candidates(classified: DataFrame, venues: DataFrame, matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The warm pairs with a ``request`` number, and their ``neighbor_candidates`` in numbers only.

    ``matrix`` has the venue numbers of ``venues`` or is made of ``rating_lists``. In the candidates the request's number stands for its user, so that each of
    these many rows takes little space.
    """
    warm = classified.filter(F.col("segment") == "warm").select("user_id", "business_id")
    warm = warm.join(venues.select("business_id", "number"), "business_id")
    scratch_root(warm.sparkSession)
    warm = warm.withColumn("request", F.monotonically_increasing_id()).checkpoint(eager=True)
    if is_listed(matrix):
        # Lists are opened after the join, which is the smaller way to send them.
        listed = warm.join(matrix.select("user_id", "items", "stars"), "user_id")
        opened = listed.select("request", "number", "stars", F.posexplode("items").alias("at", "neighbor_id"))
        candidates = opened.withColumn("neighbor_stars", F.get("stars", F.col("at")))
    else:
        rated = matrix.select("user_id", F.col("business_id").alias("neighbor_id"), F.col("stars").alias("neighbor_stars"))
        candidates = warm.join(rated, "user_id")
    return warm, candidates.select(
        F.col("request").alias("user_id"), F.col("number").alias("business_id"), "neighbor_id", "neighbor_stars"
    )


def of_requests(rows: DataFrame, warm: DataFrame) -> DataFrame:
    """Put the ids of user and venue back into rows made from ``numbered_candidates``."""
    named = rows.drop("business_id").withColumnRenamed("user_id", "request").join(warm.drop("number"), "request")
    return named.select(*rows.columns)


def weighted_candidates(
    candidates: DataFrame,
    matrix: DataFrame,
    means: DataFrame,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
    few_pairs: bool = False,
) -> DataFrame:
    """Candidates with the similarity of (target, candidate) and the statistics behind it."""
    if not few_pairs and is_numbered(matrix):
        # The candidates themselves are asked for, so neither pairs nor weights are joined back to them.
        asked = candidates.withColumnsRenamed({"business_id": "item_a", "neighbor_id": "item_b"})
        found = pair_similarity(asked, matrix, means, hot_user_rows, scale)
        return found.withColumnsRenamed({"item_a": "business_id", "item_b": "neighbor_id"})
    sims = pair_similarity(pair_keys_of(candidates), matrix, means, hot_user_rows, scale, few_pairs)
    a, b = pair_key(F.col("business_id"), F.col("neighbor_id"))
    keyed = candidates.withColumn("item_a", a).withColumn("item_b", b)
    return keyed.join(sims, ["item_a", "item_b"], "left").drop("item_a", "item_b")


def top_k_neighbors(weighted: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` candidates with the highest signed weight per request pair.

    Ranked by the weight rounded to 9 places, then the neighbour id; zero and negative weights
    stay eligible. Spark inserts a partial top-k (WindowGroupLimit) before the shuffle.
    """
    w = Window.partitionBy("user_id", "business_id").orderBy(
        rounded(F.col("weight"), ROUND_PLACES).desc(), F.col("neighbor_id").asc()
    )
    return weighted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def neighborhood_score(top_k: DataFrame, default: float = DEFAULT_RATING) -> DataFrame:
    """``sum(w * r) / sum(|w|)`` over the kept neighbours; ``default`` when the denominator is 0."""
    scored = top_k.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbors"),
        F.sum(F.col("weight") * F.col("neighbor_stars")).alias("num"),
        F.sum(F.abs(F.col("weight"))).alias("den"),
    )
    return scored.select(
        "user_id",
        "business_id",
        "n_neighbors",
        F.when(F.col("den") != 0, F.col("num") / F.col("den")).otherwise(F.lit(default)).alias("score"),
    )


def cold_start_score(classified: DataFrame, default: float = DEFAULT_RATING) -> DataFrame:
    """Fallback score of pairs that are not warm.

    An unknown venue gives the user's mean (or ``default`` for an unknown user too); a known venue
    with an unknown user gives ``default``, not the venue's mean.
    """
    cold = classified.filter(~(F.col("user_known") & F.col("item_known")))
    score = F.when(~F.col("item_known"), F.coalesce(F.col("user_mean"), F.lit(default))).otherwise(
        F.lit(default)
    )
    return cold.select("user_id", "business_id", "segment", score.alias("score"))


def cf_training_aggregates(ratings: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``rating_lists``, numbered venues with their means, and user means of the training ratings.

    Each is read several times by the scorer (candidates, blocks of co-ratings, classification). With ``materialize`` the lists
    are computed once and checkpointed to the shared checkpoint folder, so the ratings are shuffled once instead of once per use,
    and a lost executor re-reads the written lists rather than recomputing them.
    """
    venues = numbered_venues(item_means(ratings))
    lists = rating_lists(ratings, venues)
    if materialize:
        scratch_root(ratings.sparkSession)
        lists = lists.checkpoint(eager=True)
    return lists, venues, lists.select("user_id", "mean_stars", "n_ratings")


def item_cf_pair_scores(
    ratings: DataFrame,
    requests: DataFrame,
    k: int = TOP_K,
    default: float = DEFAULT_RATING,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
    materialize: bool = True,
) -> DataFrame:
    """CF score of every distinct request pair: ``user_id, business_id, segment, score``."""
    lists, venues, users = cf_training_aggregates(ratings, materialize)
    return score_numbered(lists, venues, users, requests, k, default, hot_user_rows, scale)


def score_numbered(
    matrix: DataFrame,
    venues: DataFrame,
    users: DataFrame,
    requests: DataFrame,
    k: int = TOP_K,
    default: float = DEFAULT_RATING,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
    few_pairs: bool = False,
) -> DataFrame:
    """CF scores from a rating matrix with venue numbers (or ``rating_lists``) and the ``numbered_venues`` with their means.

    Lets a caller that scores many request batches against fixed ratings prepare them once. ``few_pairs`` suits few requests on
    many ratings, see ``pair_similarity``.
    """
    classified = classify_pairs(requests, users, venues)
    warm, candidates = numbered_candidates(classified, venues, matrix)
    means = venues.select(F.col("number").alias("business_id"), "mean_stars")
    weighted = weighted_candidates(candidates, matrix, means, hot_user_rows, scale, few_pairs)
    warm_scores = of_requests(neighborhood_score(top_k_neighbors(weighted, k), default), warm).select(
        "user_id", "business_id", F.lit("warm").alias("segment"), "score"
    )
    return warm_scores.unionByName(cold_start_score(classified, default))


def predict_item_cf(
    ratings: DataFrame,
    requests: DataFrame,
    k: int = TOP_K,
    default: float = DEFAULT_RATING,
    hot_user_rows: int = HOT_USER_ROWS,
    scale: float = RATING_SCALE,
    materialize: bool = True,
) -> DataFrame:
    """CF prediction for every request row (repeats included): ``user_id, business_id, stars, prediction``."""
    scores = item_cf_pair_scores(ratings, requests, k, default, hot_user_rows, scale, materialize)
    return requests.select("user_id", "business_id", "stars").join(
        scores.select("user_id", "business_id", F.col("score").alias("prediction")),
        ["user_id", "business_id"],
        "left",
    )


def similarity_tier_profile(weighted: DataFrame, top_k: DataFrame) -> DataFrame:
    """Candidates per similarity tier, zero-variance Pearson candidates and kept negative weights."""
    tier = (
        F.when(F.col("n_common") == 0, F.lit("n=0"))
        .when(F.col("n_common") == 1, F.lit("n=1"))
        .when(F.col("n_common") == 2, F.lit("n=2"))
        .otherwise(F.lit("n>=3"))
    )
    n = F.col("n_common")
    zero_var = (n >= 3) & (
        (spread(n, F.col("sum_a"), F.col("sum_aa")) == 0) | (spread(n, F.col("sum_b"), F.col("sum_bb")) == 0)
    )
    counted = weighted.select(tier.alias("tier"), zero_var.alias("zero_var")).groupBy("tier").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("zero_var")).alias("zero_variance")
    )
    negatives = (
        top_k.filter(F.col("weight") < 0)
        .select(tier.alias("tier"))
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("negative_kept"))
    )
    spark = weighted.sparkSession
    tiers = spark.createDataFrame([(t,) for t in ["n=0", "n=1", "n=2", "n>=3"]], "tier string")
    return tiers.join(counted, "tier", "left").join(negatives, "tier", "left").select(
        "tier",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("zero_variance", F.lit(0)).cast("bigint").alias("zero_variance"),
        F.coalesce("negative_kept", F.lit(0)).cast("bigint").alias("negative_kept"),
    )
