"""Aggregates over the ratings table: means, rater sets, the rating matrix and quality reports.

All groupings rely on Spark's partial (map-side) aggregation, so a venue holding a large share of
the ratings is reduced inside every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.session import scratch_root


def item_means(ratings: DataFrame) -> DataFrame:
    """Mean stars and row count per venue, every row counted (repeats and re-ratings included)."""
    return ratings.groupBy("business_id").agg(
        F.avg("stars").alias("mean_stars"), F.count(F.lit(1)).alias("n_ratings")
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Mean stars and row count per user, every row counted."""
    return ratings.groupBy("user_id").agg(
        F.avg("stars").alias("mean_stars"), F.count(F.lit(1)).alias("n_ratings")
    )


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One rating per (venue, user): the largest stars among the pair's rows."""
    return ratings.groupBy("business_id", "user_id").agg(F.max("stars").alias("stars"))


def numbered_venues(venues: DataFrame) -> DataFrame:
    """``venues``, one row per ``business_id``, with ``number``: whole numbers from 0 in the binary order of the ids.

    Tables with very many venue ids take a fraction of the space with numbers, and ties are broken as by the ids.
    """
    scratch_root(venues.sparkSession)
    ordered = venues.filter(F.col("business_id").isNotNull()).orderBy("business_id")
    # The place of a row is its partition times 2**33 plus its place there.
    placed = ordered.withColumn("place", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "part").select(*venues.columns, number.cast("int").alias("number"))


def rating_lists(ratings: DataFrame, venues: DataFrame, *values: str) -> DataFrame:
    """The rating matrix with one row per user: ``items``, the numbers of the rated venues in rising order, and a list for each of ``values``.

    ``venues`` are the ``numbered_venues`` of the ratings. Of a user's rows for a venue the largest value counts, as in ``rating_matrix``.
    ``mean_stars`` and ``n_ratings`` are those of ``user_means``. The ratings are shuffled once, by user and in numbers, and a
    list takes far less space than its ratings as rows.
    """
    values = values or ("stars",)
    rows = ratings.filter(F.col("user_id").isNotNull()).select("user_id", "business_id", *dict.fromkeys(["stars", *values]))
    rows = rows.join(F.broadcast(venues.select("business_id", "number")), "business_id", "left").drop("business_id")
    pairs = rows.repartition("user_id").groupBy("user_id", "number").agg(
        *[F.max(v).alias(f"max_{v}") for v in values],
        F.sum("stars").alias("total"),
        F.count("stars").alias("n_stars"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    rated = F.when(F.col("number").isNotNull(), F.struct("number", *[F.col(f"max_{v}").alias(v) for v in values]))
    lists = pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(rated)).alias("rated"),
        F.try_divide(F.sum("total"), F.sum("n_stars")).alias("mean_stars"),
        F.sum("n_rows").alias("n_ratings"),
    )
    return lists.select("user_id", "mean_stars", "n_ratings", F.col("rated.number").alias("items"), *[F.col(f"rated.{v}").alias(v) for v in values])


def with_numbers(rows: DataFrame, venues: DataFrame, *columns: str) -> DataFrame:
    """Replace the venue ids in ``columns`` by their numbers; rows with an unknown venue are left out."""
    return _exchanged(rows, venues.select(F.col("business_id").alias("_from"), F.col("number").alias("_to")), columns)


def with_ids(rows: DataFrame, venues: DataFrame, *columns: str) -> DataFrame:
    """Replace venue numbers in ``columns`` by the ids."""
    return _exchanged(rows, venues.select(F.col("number").alias("_from"), F.col("business_id").alias("_to")), columns)


def _exchanged(rows: DataFrame, names: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    # There are far fewer venues than rows, so the names go to the rows.
    for column in columns:
        joined = rows.join(F.broadcast(names), rows[column] == names["_from"])
        rows = joined.select(*[F.col("_to").alias(c) if c == column else rows[c] for c in rows.columns])
    return rows


def item_raters(ratings: DataFrame) -> DataFrame:
    """Distinct raters of every venue, sorted in binary order, with their number."""
    return (
        ratings.groupBy("business_id")
        .agg(F.sort_array(F.collect_set("user_id")).alias("raters"))
        .withColumn("n_raters", F.size("raters").cast("bigint"))
    )


def user_items(ratings: DataFrame) -> DataFrame:
    """Distinct venues rated by every user, sorted in binary order, with their number."""
    return (
        ratings.groupBy("user_id")
        .agg(F.sort_array(F.collect_set("business_id")).alias("items"))
        .withColumn("n_items", F.size("items").cast("bigint"))
    )


def duplicate_rating_report(ratings: DataFrame) -> DataFrame:
    """(user, venue) pairs rated more than once, with the rating the matrix keeps (the largest)."""
    return (
        ratings.groupBy("user_id", "business_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("stars").alias("n_distinct_stars"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            "user_id",
            "business_id",
            "n_rows",
            "n_distinct_stars",
            "min_stars",
            "max_stars",
            F.col("max_stars").alias("kept_stars"),
            "first_rated_at",
            "last_rated_at",
        )
    )


def approx_raters_per_business(ratings: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct raters of every venue (fixed memory per venue)."""
    return ratings.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("bigint").alias("approx_raters")
    )


# Quantile levels reported for the number of ratings per user.
ACTIVITY_QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]


def approx_user_activity_quantiles(
    ratings: DataFrame, probabilities: list[float] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ratings per user; the level 1.0 is the exact maximum.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them, so the per-user
    counts are never gathered in one place.
    """
    probs = probabilities or ACTIVITY_QUANTILES
    counts = user_means(ratings).select("n_ratings")
    row = counts.agg(
        F.percentile_approx("n_ratings", probs, accuracy).alias("q"),
        F.max("n_ratings").alias("max_n"),
    )
    exploded = row.select(
        F.posexplode(F.col("q")).alias("i", "n_ratings"), "max_n"
    )
    levels = F.array(*[F.lit(float(p)) for p in probs])
    return exploded.select(
        F.element_at(levels, F.col("i") + 1).alias("p"),
        F.when(F.element_at(levels, F.col("i") + 1) >= 1.0, F.col("max_n"))
        .otherwise(F.col("n_ratings"))
        .cast("bigint")
        .alias("n_ratings"),
    )
