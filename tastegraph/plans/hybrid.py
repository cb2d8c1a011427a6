"""The hybrid predictor: item-based CF blended with the boosted-tree model.

``prediction = alpha * cf + (1 - alpha) * model`` with alpha 0.07 for every request, cold ones
included. Scores are matched to requests by key, never by position.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.config import ALPHA
from tastegraph.operators.features import feature_table
from tastegraph.operators.neighborhood import classify_pairs, item_cf_pair_scores
from tastegraph.operators.ratings import item_means, user_means
from tastegraph.operators.model import predict_model


def align_scores(requests: DataFrame, cf_scores: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Put the CF and model scores of each request's pair beside every request row.

    ``cf_scores`` and ``model_scores`` hold one row per distinct pair with a ``score`` column;
    the joins are by ``(user_id, business_id)``, so repeated requests get equal values and no
    request is lost or doubled.
    """
    cf = cf_scores.select("user_id", "business_id", F.col("score").alias("cf"))
    model = model_scores.select("user_id", "business_id", F.col("score").alias("model"))
    return (
        requests.select("user_id", "business_id", "stars")
        .join(cf, ["user_id", "business_id"], "left")
        .join(model, ["user_id", "business_id"], "left")
    )


def blend_scores(aligned: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``prediction = alpha * cf + (1 - alpha) * model``."""
    return aligned.withColumn(
        "prediction", F.lit(alpha) * F.col("cf") + F.lit(1.0 - alpha) * F.col("model")
    )


def venue_mean_scores(ratings: DataFrame, requests: DataFrame, default: float = 3.0) -> DataFrame:
    """A simple second score per distinct request pair: the venue's mean stars, or ``default``.

    Useful as a baseline beside the CF score when evaluating blends without the tree model.
    """
    classified = classify_pairs(requests, user_means(ratings), item_means(ratings))
    return classified.select(
        "user_id", "business_id", F.coalesce(F.col("item_mean"), F.lit(default)).alias("score")
    )


def model_pair_scores(model: PipelineModel, request_features: DataFrame) -> DataFrame:
    """Model score per pair from a feature table holding one row per distinct request pair."""
    return predict_model(model, request_features, keep=["user_id", "business_id"]).withColumnRenamed(
        "prediction", "score"
    )


def predict_hybrid(
    ratings: DataFrame,
    requests: DataFrame,
    reviewers: DataFrame,
    venues: DataFrame,
    checkins: DataFrame,
    photos: DataFrame,
    tips: DataFrame,
    model: PipelineModel,
    alpha: float = ALPHA,
    order_cols: list[str] | None = None,
) -> DataFrame:
    """Blended prediction of every request row: ``user_id, business_id, stars, cf, model, prediction``.

    ``model`` is the fitted rating model (see ``operators.model.load_or_fit_rating_model``);
    ``order_cols`` decides which repeated profile or venue record is current.
    """
    cf = item_cf_pair_scores(ratings, requests)
    features = feature_table(
        requests.select("user_id", "business_id").distinct(),
        reviewers,
        venues,
        checkins,
        photos,
        tips,
        keep=["user_id", "business_id"],
        with_source_flags=True,
        order_cols=order_cols,
    )
    scores = model_pair_scores(model, features)
    return blend_scores(align_scores(requests, cf, scores), alpha)
