"""The 20 model features and the joins that attach them to ratings or requests.

Features 0-6 come from the user's current profile record, 7-16 from the venue's current record
(attributes encoded before any join, so a record with no attributes gets the encoders' defaults
while a venue with no record gets nulls), then check-in slots, photo count and the tip likes of
the (venue, user) pair. A missing source gives null, never 0, and the row stays.

The side tables are reduced to one row per key before they meet the large table: all venue-keyed
inputs are merged into one venue table, which is broadcast. The large table is shuffled by pair and by user only, and
Spark's adaptive execution can turn these joins into a broadcast too when the side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.attributes import (
    encode_good_for_groups,
    encode_has_tv,
    encode_noise_level,
    encode_price_range,
    encode_wifi,
)
from tastegraph.functions.scalars import compliment_total, scale_latitude, scale_longitude
from tastegraph.operators.activity import checkin_slots, latest_records, photo_counts, tip_likes
from tastegraph.sources.tables import COMPLIMENT_COLUMNS

# The seven user features, in model order.
USER_FEATURES = [
    "user_avg_stars",
    "user_review_count",
    "user_fans",
    "user_useful",
    "user_funny",
    "user_cool",
    "user_compliments",
]
# The ten venue-record features, in model order.
BUSINESS_FEATURES = [
    "business_stars",
    "business_review_count",
    "has_tv",
    "noise_level",
    "good_for_groups",
    "price_range",
    "wifi",
    "longitude_scaled",
    "latitude_scaled",
    "is_open",
]
# The three activity features, in model order.
ACTIVITY_FEATURES = ["checkin_slots", "photo_count", "tip_likes"]
# Part of a saved model's key; raise it whenever a feature is computed in another way.
FEATURE_VERSION = 1
# All 20 features in model order.
FEATURES = USER_FEATURES + BUSINESS_FEATURES + ACTIVITY_FEATURES


def user_features(reviewers: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """The seven user features from each user's latest profile record (by ``order_cols``)."""
    needed = ["user_id", "average_stars", "review_count", "fans", "useful", "funny", "cool", *COMPLIMENT_COLUMNS]
    current = latest_records(reviewers.select(*needed, *(order_cols or ["updated_at"])), "user_id", order_cols)
    return current.select(
        "user_id",
        F.col("average_stars").cast("double").alias("user_avg_stars"),
        F.col("review_count").cast("double").alias("user_review_count"),
        F.col("fans").cast("double").alias("user_fans"),
        F.col("useful").cast("double").alias("user_useful"),
        F.col("funny").cast("double").alias("user_funny"),
        F.col("cool").cast("double").alias("user_cool"),
        compliment_total().alias("user_compliments"),
    )


def business_features(venues: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """The ten venue features from each venue's latest record (by ``order_cols``), attributes encoded."""
    needed = ["business_id", "stars", "review_count", "attributes", "longitude", "latitude", "is_open"]
    current = latest_records(venues.select(*needed, *(order_cols or ["updated_at"])), "business_id", order_cols)
    attrs = F.col("attributes")
    return current.select(
        "business_id",
        F.col("stars").cast("double").alias("business_stars"),
        F.col("review_count").cast("double").alias("business_review_count"),
        encode_has_tv(attrs).cast("double").alias("has_tv"),
        encode_noise_level(attrs).cast("double").alias("noise_level"),
        encode_good_for_groups(attrs).cast("double").alias("good_for_groups"),
        encode_price_range(attrs).cast("double").alias("price_range"),
        encode_wifi(attrs).cast("double").alias("wifi"),
        scale_longitude(F.col("longitude")).alias("longitude_scaled"),
        scale_latitude(F.col("latitude")).alias("latitude_scaled"),
        F.col("is_open").cast("double").alias("is_open"),
    )


def venue_side(
    venues: DataFrame, checkins: DataFrame, photos: DataFrame, order_cols: list[str] | None = None
) -> DataFrame:
    """One row per venue with its ten record features, check-in slots and photo count.

    The three sources are independent: a venue without a record may still have photos. The
    ``has_business_record`` flag tells a record's nulls from a missing record.
    """
    records = business_features(venues, order_cols).withColumn("has_business_record", F.lit(True))
    slots = checkin_slots(checkins).withColumn("checkin_slots", F.col("checkin_slots").cast("double"))
    counts = photo_counts(photos).withColumn("photo_count", F.col("photo_count").cast("double"))
    return records.join(slots, "business_id", "full").join(counts, "business_id", "full")


def join_user_features(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the seven user features to every row; a user without a record gets nulls."""
    return rows.join(users, "user_id", "left")


def join_business_features(rows: DataFrame, venue_table: DataFrame) -> DataFrame:
    """Attach the venue features, check-in slots and photo count; misses give null, not 0."""
    return rows.join(venue_table, "business_id", "left")


def join_tip_features(rows: DataFrame, likes: DataFrame) -> DataFrame:
    """Attach the tip likes of the same (venue, user) pair; no tip gives null."""
    pair_likes = likes.select("business_id", "user_id", F.col("tip_likes").cast("double").alias("tip_likes"))
    return rows.join(pair_likes, ["business_id", "user_id"], "left")


def feature_table(
    rows: DataFrame,
    reviewers: DataFrame,
    venues: DataFrame,
    checkins: DataFrame,
    photos: DataFrame,
    tips: DataFrame,
    keep: list[str] | None = None,
    with_source_flags: bool = False,
    order_cols: list[str] | None = None,
) -> DataFrame:
    """``rows`` (with ``user_id``, ``business_id``) plus the 20 features in model order.

    The same function builds the training table (rows = ratings) and the scoring table
    (rows = requests). ``keep`` lists the columns of ``rows`` carried in front of the features
    (default ``user_id, business_id, stars``). With ``with_source_flags`` the result also carries
    ``has_user_record`` and ``has_business_record``, which the model uses to tell a missing
    record from a record with null fields. ``order_cols`` decides which repeated record is
    current (default ``updated_at``).
    """
    keep = keep or ["user_id", "business_id", "stars"]
    users = user_features(reviewers, order_cols).withColumn("has_user_record", F.lit(True))
    # The tips come first: their join moves every row by user and venue, which costs least before the other features are attached.
    joined = join_user_features(join_tip_features(rows, tip_likes(tips)), users)
    # There are far fewer venues than rows, so they go to the rows: these stay together by user, also those of a popular venue.
    joined = join_business_features(joined, F.broadcast(venue_side(venues, checkins, photos, order_cols)))
    flags = []
    if with_source_flags:
        flags = [
            F.coalesce(F.col("has_user_record"), F.lit(False)).alias("has_user_record"),
            F.coalesce(F.col("has_business_record"), F.lit(False)).alias("has_business_record"),
        ]
    return joined.select(*keep, *FEATURES, *flags)
