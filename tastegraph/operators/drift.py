"""How far the distributions of features differ between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.session import scratch_root

SIDES = ("train", "request")


def _counted_values(sides: list[DataFrame], features: list[str]) -> DataFrame:
    """``feature, value, train, request``: how many rows of each side have the value; null is a value too."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    train, request = (
        rows.select(F.inline(values)).select("feature", "value", *[F.lit(int(s == side)).alias(s) for s in SIDES])
        for rows, side in zip(sides, SIDES, strict=True)
    )
    return train.unionByName(request).groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in SIDES])


def feature_drift(training: DataFrame, requests: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: ``feature, train_null_share, request_null_share, distance``.

    ``distance`` is the largest difference between both sides' shares of values up to x, over all x (the two-sample
    Kolmogorov-Smirnov statistic), without nulls. It is null if a side has no values, a null share if a side has no rows.

    Equal values are counted before they are sorted. The counts are then dealt to tasks in ranges of feature and value: each range
    adds up its own counts and starts from the sum of the ranges before it, so a feature with very many values takes many tasks.
    """
    spark = training.sparkSession
    scratch_root(spark)
    ranged = _counted_values([training, requests], features).repartitionByRange("feature", "value")
    counts = ranged.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    present = counts.filter("value IS NOT NULL")

    parts = present.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in SIDES])
    feature = Window.partitionBy("feature")
    before = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "feature",
        "part",
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in SIDES],
        *[F.sum(s).over(feature).alias(f"{s}_all") for s in SIDES],
    )
    up_to = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = present.select("feature", "part", *[F.sum(s).over(up_to).alias(s) for s in SIDES]).join(starts, ["feature", "part"])
    train, request = (F.try_divide(F.col(s) + F.col(f"{s}_before"), F.col(f"{s}_all")) for s in SIDES)
    distances = running.groupBy("feature").agg(F.max(F.abs(train - request)).alias("distance"))

    nulls = counts.groupBy("feature").agg(
        *[
            F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_null_share")
            for s in SIDES
        ]
    )
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    found = names.join(nulls, "feature", "left").join(distances, "feature", "left")
    return found.select("feature", *[f"{s}_null_share" for s in SIDES], "distance")
