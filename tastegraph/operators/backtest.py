"""Splits of past ratings into a training and a validation set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hold_out_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(training, validation)``: of every user with two or more rated venues, the one rated last is held out.

    A venue's time is its latest ``rated_at`` by the user; null times are the earliest, ties go to the smaller id. All
    rows of a held-out (user, venue) pair leave the training set. The validation set has one row per
    held-out pair, with its largest ``stars``. Users with one venue train only.
    """
    pairs = ratings.groupBy("user_id", "business_id").agg(F.max("rated_at").alias("rated_at"), F.max("stars").alias("stars"))
    latest = Window.partitionBy("user_id").orderBy(F.col("rated_at").desc_nulls_last(), "business_id")
    # Two venues tell whether a user has a second one, so only two rows per user leave the window.
    last_two = pairs.withColumn("rank", F.row_number().over(latest)).filter("rank <= 2")
    held = last_two.groupBy("user_id").agg(
        F.min_by(F.struct("business_id", "stars"), "rank").alias("last"), F.count(F.lit(1)).alias("n")
    )
    validation = held.filter("n = 2").select("user_id", "last.business_id", "last.stars")
    training = ratings.join(validation.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    return training.select(*ratings.columns), validation
