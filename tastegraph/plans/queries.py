"""The published queries, each a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the review-site tables as ``<name>.parquet``. Every function reads the whole
tables it needs and returns a lazy plan (model training, table and file writes run when called).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.config import ALPHA, TOP_K
from tastegraph.functions.attributes import (
    encode_good_for_groups,
    encode_has_tv,
    encode_noise_level,
    encode_price_range,
    encode_wifi,
)
from tastegraph.functions.scalars import compliment_total, scale_latitude, scale_longitude
from tastegraph.operators import activity, backtest, neighborhood, ratings as rating_ops, similarity
from tastegraph.operators.baseline import predict_baseline
from tastegraph.operators.drift import feature_drift
from tastegraph.operators.features import (
    BUSINESS_FEATURES,
    FEATURES,
    USER_FEATURES,
    business_features as business_feature_table,
    feature_table as build_feature_table,
    join_business_features as attach_business_features,
    join_tip_features as attach_tip_features,
    join_user_features as attach_user_features,
    user_features as user_feature_table,
    venue_side,
)
from tastegraph.operators.graph import rating_graph_components as graph_components
from tastegraph.plans.hybrid import align_scores as align, blend_scores as blend, predict_hybrid, venue_mean_scores
from tastegraph.session import new_scratch_dir, scratch_root
from tastegraph.sources.tables import append_new, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- ratings aggregates


def item_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.item_raters(_t(spark, tables_dir, "ratings"))


def user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.user_items(_t(spark, tables_dir, "ratings"))


def item_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.item_means(_t(spark, tables_dir, "ratings"))


def user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.user_means(_t(spark, tables_dir, "ratings"))


def rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.rating_matrix(_t(spark, tables_dir, "ratings"))


def duplicate_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.duplicate_rating_report(_t(spark, tables_dir, "ratings"))


def approx_raters_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.approx_raters_per_business(_t(spark, tables_dir, "ratings"))


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_ops.approx_user_activity_quantiles(_t(spark, tables_dir, "ratings"))


def rating_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_components(_t(spark, tables_dir, "ratings"))


# ---------------------------------------------------------------- activity and records


def checkin_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.checkin_slots(_t(spark, tables_dir, "checkins"))


def checkin_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.checkin_sizes(_t(spark, tables_dir, "checkins"))


def photo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.photo_counts(_t(spark, tables_dir, "photos"))


def tip_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.tip_likes(_t(spark, tables_dir, "tips"))


def latest_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.latest_records(_t(spark, tables_dir, "reviewers"), "user_id")


def latest_business_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.latest_records(_t(spark, tables_dir, "venues"), "business_id")


def business_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.business_activity_summary(
        _t(spark, tables_dir, "ratings"),
        _t(spark, tables_dir, "venues"),
        _t(spark, tables_dir, "checkins"),
        _t(spark, tables_dir, "photos"),
        _t(spark, tables_dir, "tips"),
    )


# ---------------------------------------------------------------- scalar encoders


def _venue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "venues")


def encode_has_tv_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _venue_rows(spark, tables_dir)
    return v.select("business_id", "updated_at", encode_has_tv(F.col("attributes")).alias("has_tv"))


def encode_noise_level_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _venue_rows(spark, tables_dir)
    return v.select("business_id", "updated_at", encode_noise_level(F.col("attributes")).alias("noise_level"))


def encode_good_for_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _venue_rows(spark, tables_dir)
    return v.select(
        "business_id", "updated_at", encode_good_for_groups(F.col("attributes")).alias("good_for_groups")
    )


def encode_price_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _venue_rows(spark, tables_dir)
    return v.select("business_id", "updated_at", encode_price_range(F.col("attributes")).alias("price_range"))


def encode_wifi_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _venue_rows(spark, tables_dir)
    return v.select("business_id", "updated_at", encode_wifi(F.col("attributes")).alias("wifi"))


def scale_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _venue_rows(spark, tables_dir)
    return v.select(
        "business_id",
        "updated_at",
        scale_longitude(F.col("longitude")).alias("longitude_scaled"),
        scale_latitude(F.col("latitude")).alias("latitude_scaled"),
    )


def compliment_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _t(spark, tables_dir, "reviewers")
    return r.select("user_id", "updated_at", compliment_total().alias("compliments"))


# ---------------------------------------------------------------- uploaded lines and records


def _stored(accepted: DataFrame, rejected: DataFrame, folder: str) -> DataFrame:
    """Write both tables of one upload below ``folder``; returns the accepted rows as written."""
    keys = ["file_name", "line_no"]
    append_new(rejected, f"{folder}/quarantine", keys)
    return append_new(accepted, f"{folder}/accepted", keys)


# ---------------------------------------------------------------- collaborative filtering


def _cf_inputs(spark: SparkSession, tables_dir: str):
    ratings = _t(spark, tables_dir, "ratings")
    requests = _t(spark, tables_dir, "requests")
    matrix = rating_ops.rating_matrix(ratings)
    means = rating_ops.item_means(ratings)
    classified = neighborhood.classify_pairs(requests, rating_ops.user_means(ratings), means)
    return ratings, requests, matrix, means, classified


def _candidates(spark: SparkSession, tables_dir: str):
    ratings, requests, matrix, means, classified = _cf_inputs(spark, tables_dir)
    warm = classified.filter(F.col("segment") == "warm")
    return neighborhood.neighbor_candidates(warm, matrix), matrix, means


def _numbered_candidates(spark: SparkSession, tables_dir: str):
    """Warm requests, their candidates, the users' rating lists (all in numbers) and the numbered venues with their means."""
    lists, venues, users = neighborhood.cf_training_aggregates(_t(spark, tables_dir, "ratings"))
    classified = neighborhood.classify_pairs(_t(spark, tables_dir, "requests"), users, venues)
    return *neighborhood.numbered_candidates(classified, venues, lists), lists, venues


def _number_means(venues: DataFrame) -> DataFrame:
    return venues.select(F.col("number").alias("business_id"), "mean_stars")


def _needed_pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, candidates, matrix, venues = _numbered_candidates(spark, tables_dir)
    sims = similarity.pair_similarity(similarity.pair_keys_of(candidates), matrix, _number_means(venues))
    return rating_ops.with_ids(sims.select("item_a", "item_b", "n_common", "weight"), venues, "item_a", "item_b")


def classify_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = _cf_inputs(spark, tables_dir)[4]
    return classified.select("user_id", "business_id", "user_known", "item_known", "segment")


def neighbor_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir)[0]


def pair_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.pair_keys_of(_candidates(spark, tables_dir)[0])


def co_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, candidates, matrix, venues = _numbered_candidates(spark, tables_dir)
    stats = similarity.co_rating_stats(matrix, similarity.pair_keys_of(candidates))
    stats = stats.select("item_a", "item_b", F.col("n_common").cast("bigint"), "sum_a", "sum_b")
    return rating_ops.with_ids(stats, venues, "item_a", "item_b")


def mean_gap_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    sims = _needed_pair_similarity(spark, tables_dir)
    return sims.filter(F.col("n_common") <= 1).select("item_a", "item_b", "n_common", "weight")


def agreement_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    sims = _needed_pair_similarity(spark, tables_dir)
    return sims.filter(F.col("n_common") == 2).select("item_a", "item_b", "weight")


def pearson_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    sims = _needed_pair_similarity(spark, tables_dir)
    return sims.filter(F.col("n_common") >= 3).select("item_a", "item_b", "n_common", "weight")


def item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _needed_pair_similarity(spark, tables_dir).select("item_a", "item_b", "n_common", "weight")


def _top_k(spark: SparkSession, tables_dir: str):
    """All weighted candidates and the kept ones, both in numbers, with the warm requests and venues that name them."""
    warm, candidates, matrix, venues = _numbered_candidates(spark, tables_dir)
    weighted = neighborhood.weighted_candidates(candidates, matrix, _number_means(venues))
    return weighted, neighborhood.top_k_neighbors(weighted, TOP_K), warm, venues


def top_k_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, top, warm, venues = _top_k(spark, tables_dir)
    top = top.select("user_id", "business_id", F.col("rank").cast("int"), "neighbor_id", "weight", "neighbor_stars")
    return rating_ops.with_ids(neighborhood.of_requests(top, warm), venues, "neighbor_id")


def neighborhood_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, top, warm, _ = _top_k(spark, tables_dir)
    return neighborhood.of_requests(neighborhood.neighborhood_score(top), warm)


def similarity_tier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    weighted, top, _, _ = _top_k(spark, tables_dir)
    return neighborhood.similarity_tier_profile(weighted, top)


def cold_start_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighborhood.cold_start_score(_cf_inputs(spark, tables_dir)[4])


def item_cf_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighborhood.predict_item_cf(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "requests"))


def co_rated_item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _t(spark, tables_dir, "ratings")
    return similarity.co_rated_item_similarity(rating_ops.rating_matrix(ratings), rating_ops.item_means(ratings))


def similar_businesses_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _t(spark, tables_dir, "ratings")
    venues = rating_ops.numbered_venues(rating_ops.item_means(ratings))
    lists = rating_ops.rating_lists(ratings, venues).select("items", "stars").checkpoint(eager=True)
    sims = similarity.numbered_item_similarity(lists, venues)
    return rating_ops.with_ids(similarity.similar_businesses_top_k(sims, TOP_K), venues, "business_id", "neighbor_id")


def similarity_drift(spark: SparkSession, tables_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Change of all venue similarities since ``cutoff``, written beside its summary."""
    folder = new_scratch_dir(spark, "similarity_drift")
    similarity.similarity_drift(_t(spark, tables_dir, "ratings"), cutoff).write.parquet(f"{folder}/pairs")
    drift = spark.read.parquet(f"{folder}/pairs")
    similarity.drift_summary(drift).write.json(f"{folder}/summary.json")
    return drift


# ---------------------------------------------------------------- segments and CF evaluation


def _segmented_cf(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, requests = _t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "requests")
    scores = neighborhood.item_cf_pair_scores(ratings, requests)
    return requests.select("user_id", "business_id", "stars").join(
        scores.select("user_id", "business_id", "segment", F.col("score").alias("prediction")),
        ["user_id", "business_id"],
        "left",
    )


def cold_start_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _t(spark, tables_dir, "requests")
    classified = _cf_inputs(spark, tables_dir)[4].select("user_id", "business_id", "segment")
    rows = requests.join(classified, ["user_id", "business_id"], "left")
    per = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id", "business_id").alias("n_pairs"),
        F.count("stars").alias("n_labelled"),
    )
    segments = spark.createDataFrame([(s,) for s in neighborhood.SEGMENTS], "segment string")
    return segments.join(per, "segment", "left").select(
        "segment",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_pairs", "n_labelled")],
    )


# ---------------------------------------------------------------- blends with the venue-mean stand-in


def align_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, requests = _t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "requests")
    cf = neighborhood.item_cf_pair_scores(ratings, requests)
    return align(requests, cf, venue_mean_scores(ratings, requests))


def blend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blend(align_scores(spark, tables_dir), ALPHA).select(
        "user_id", "business_id", "cf", "model", "prediction"
    )


# ---------------------------------------------------------------- features


def _side_tables(spark: SparkSession, tables_dir: str):
    return [_t(spark, tables_dir, n) for n in ("reviewers", "venues", "checkins", "photos", "tips")]


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_feature_table(_t(spark, tables_dir, "reviewers"))


def business_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_feature_table(_t(spark, tables_dir, "venues"))


def join_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _t(spark, tables_dir, "requests").select("user_id", "business_id")
    users = user_feature_table(_t(spark, tables_dir, "reviewers"))
    return attach_user_features(requests, users).select("user_id", "business_id", *USER_FEATURES)


def join_business_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _t(spark, tables_dir, "requests").select("user_id", "business_id")
    venues = venue_side(_t(spark, tables_dir, "venues"), _t(spark, tables_dir, "checkins"), _t(spark, tables_dir, "photos"))
    return attach_business_features(requests, venues).select(
        "user_id", "business_id", *BUSINESS_FEATURES, "checkin_slots", "photo_count"
    )


def join_tip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _t(spark, tables_dir, "requests").select("user_id", "business_id")
    return attach_tip_features(requests, activity.tip_likes(_t(spark, tables_dir, "tips"))).select(
        "user_id", "business_id", "tip_likes"
    )


def training_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_feature_table(_t(spark, tables_dir, "ratings"), *_side_tables(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_feature_table(_t(spark, tables_dir, "requests"), *_side_tables(spark, tables_dir))


def feature_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = feature_table(spark, tables_dir)
    counts = features.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES]
    )
    stack = ", ".join(f"'{f}', {f}" for f in FEATURES)
    return counts.selectExpr("n_rows", f"stack({len(FEATURES)}, {stack}) as (feature, n_null)").select(
        "feature", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint")
    )


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's values differ between the training ratings and the requests."""
    return feature_drift(training_feature_table(spark, tables_dir), feature_table(spark, tables_dir), FEATURES)


# ---------------------------------------------------------------- the boosted-tree model


def _model_sources(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [_t(spark, tables_dir, n) for n in ("ratings", "reviewers", "venues", "checkins", "photos", "tips")]


def _training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_feature_table(
        _t(spark, tables_dir, "ratings"), *_side_tables(spark, tables_dir), with_source_flags=True
    )


# ---------------------------------------------------------------- files
