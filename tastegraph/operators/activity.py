"""Per-venue activity aggregates and the current version of repeated entity records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.scalars import checkin_size
from tastegraph.operators.ratings import item_means


def checkin_sizes(checkins: DataFrame) -> DataFrame:
    """Every check-in row with the size of its raw ``time`` value."""
    return checkins.select("business_id", "time", checkin_size(F.col("time")).alias("size"))


def checkin_slots(checkins: DataFrame) -> DataFrame:
    """Summed size of the raw check-in values per venue; null when every value is null."""
    return checkins.groupBy("business_id").agg(
        F.sum(checkin_size(F.col("time"))).cast("bigint").alias("checkin_slots")
    )


def photo_counts(photos: DataFrame) -> DataFrame:
    """Number of photo rows per venue."""
    return photos.groupBy("business_id").agg(F.count(F.lit(1)).alias("photo_count"))


def tip_likes(tips: DataFrame) -> DataFrame:
    """Summed likes per (venue, user); null when all likes are null, 0 when all are 0."""
    return tips.groupBy("business_id", "user_id").agg(F.sum("likes").cast("bigint").alias("tip_likes"))


def latest_records(
    records: DataFrame, key: str, order_cols: list[str] | None = None, drop: list[str] | None = None
) -> DataFrame:
    """The record with the greatest ordering value for every ``key``, all columns unchanged.

    ``order_cols`` (default ``updated_at``) are compared in turn; a null sorts below any value,
    so a later column such as a file position breaks ties and stands in for missing times.
    ``drop`` lists helper columns left out of the result. ``max_by`` over a struct is a partial
    aggregate: each map task keeps one candidate per key, so repeated versions never meet in a
    single group buffer.
    """
    order_cols = order_cols or ["updated_at"]
    order = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*[F.col(c) for c in order_cols])
    columns = [c for c in records.columns if c not in (drop or [])]
    latest = records.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in columns])


def business_activity_summary(
    ratings: DataFrame, venues: DataFrame, checkins: DataFrame, photos: DataFrame, tips: DataFrame
) -> DataFrame:
    """One row per venue id seen in any table: ratings, check-in slots, photos, tips, record flag.

    Every input is first reduced to one row per venue, so the full outer joins only combine
    venue-sized tables.
    """
    means = item_means(ratings)
    slots = checkin_slots(checkins)
    counts = photo_counts(photos)
    n_tips = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_tips"))
    records = venues.select("business_id").distinct().withColumn("has_record", F.lit(True))
    joined = (
        means.join(slots, "business_id", "full")
        .join(counts, "business_id", "full")
        .join(n_tips, "business_id", "full")
        .join(records, "business_id", "full")
    )
    return joined.select(
        "business_id",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        "mean_stars",
        "checkin_slots",
        F.coalesce("photo_count", F.lit(0)).cast("bigint").alias("photo_count"),
        F.coalesce("n_tips", F.lit(0)).cast("bigint").alias("n_tips"),
        F.coalesce("has_record", F.lit(False)).alias("has_record"),
    )
