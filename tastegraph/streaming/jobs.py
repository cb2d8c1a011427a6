"""Streaming jobs: running aggregates, the incremental similarity table, request scoring, ingestion.

Each ``*_stream`` function starts a query over a streaming DataFrame and returns the
``StreamingQuery``; results land in keyed tables (see ``keyed_table``) below ``table_path`` and
progress in ``checkpoint_path``. Restarting a function with the same paths resumes where the
last committed micro-batch ended. The ``current_*`` readers give the table as of the last batch.

Aggregations keep their running state in Spark's state store and emit only changed keys; no
watermark is used, because late rows must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegraph.config import FEW_REQUESTS
from tastegraph.functions.scalars import checkin_size
from tastegraph.operators.neighborhood import score_numbered
from tastegraph.operators.ratings import item_means, numbered_venues, rating_matrix, user_means, with_ids, with_numbers
from tastegraph.operators.similarity import co_rating_changes, co_rating_stats, weigh_stats
from tastegraph.session import scratch_root
from tastegraph.sources.csv_lines import classify_headed_rating_lines
from tastegraph.sources.tables import RATING_LINES, RATINGS
from tastegraph.streaming.keyed_table import merge_finished, read_appended, read_current, read_summed, write_batch


def _start(frame: DataFrame, checkpoint_path: str, handler, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_path).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _upsert_into(table_path: str, keys: list[str]):
    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_finished(batch.sparkSession, table_path, keys, batch_id)
        write_batch(batch, table_path, batch_id)

    return handler


# ---------------------------------------------------------------- running aggregates


def item_means_stream(
    ratings: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Running row count and star sum per venue, upserted by ``business_id``."""
    agg = ratings.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("stars").alias("sum_stars")
    )
    return _start(agg, checkpoint_path, _upsert_into(table_path, ["business_id"]), available_now)


def current_item_means(spark: SparkSession, table_path: str) -> DataFrame:
    """``business_id, mean_stars, n_ratings`` as of the last committed batch."""
    cur = read_current(spark, table_path, ["business_id"])
    return cur.select("business_id", (F.col("sum_stars") / F.col("n_ratings")).alias("mean_stars"), "n_ratings")


def rating_matrix_stream(
    ratings: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keyed rating matrix: an arriving (venue, user) rating keeps the larger of old and new stars."""
    agg = ratings.groupBy("business_id", "user_id").agg(F.max("stars").alias("stars"))
    return _start(agg, checkpoint_path, _upsert_into(table_path, ["business_id", "user_id"]), available_now)


def current_rating_matrix(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path, ["business_id", "user_id"]).select("business_id", "user_id", "stars")


def tip_likes_stream(tips: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Running likes per (venue, user); null while every like seen is null."""
    agg = tips.groupBy("business_id", "user_id").agg(F.sum("likes").cast("bigint").alias("tip_likes"))
    return _start(agg, checkpoint_path, _upsert_into(table_path, ["business_id", "user_id"]), available_now)


def current_tip_likes(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path, ["business_id", "user_id"]).select("business_id", "user_id", "tip_likes")


def checkin_slots_stream(
    checkins: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Running summed check-in sizes per venue; null while every time value seen is null."""
    agg = checkins.groupBy("business_id").agg(F.sum(checkin_size(F.col("time"))).cast("bigint").alias("checkin_slots"))
    return _start(agg, checkpoint_path, _upsert_into(table_path, ["business_id"]), available_now)


def current_checkin_slots(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path, ["business_id"]).select("business_id", "checkin_slots")


# ---------------------------------------------------------------- similarity table


def item_similarity_stream(
    ratings: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the co-rated venue similarity table current.

    Three tables below ``table_path`` are kept: the rating matrix (``ratings``), sums per venue (``venues``) and co-rating sums
    per pair of venues (``pairs``). A batch only adds what its ratings change: it reads the other ratings of its own users and
    pairs them with the new ones. Weights are worked out from the sums when the table is read. A replayed batch sees the
    batches before it only and replaces its own rows, so no rating counts twice.
    """
    matrix_path, venues_path, pairs_path = (f"{table_path}/{name}" for name in ("ratings", "venues", "pairs"))
    cell, pair = ["business_id", "user_id"], ["item_a", "item_b"]

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_finished(spark, matrix_path, cell, batch_id)
        merge_finished(spark, venues_path, ["business_id"], batch_id, read_summed)
        merge_finished(spark, pairs_path, pair, batch_id, read_summed)
        batch = batch.select(*cell, "stars").persist()
        rated = rating_matrix(batch).select(*cell, F.col("stars").alias("new"))
        if batch_id > 0:
            own = read_current(spark, matrix_path, cell, before=batch_id).join(rated.select("user_id").distinct(), "user_id", "left_semi")
            rated = rated.join(own.withColumnRenamed("stars", "old"), cell, "full")
        else:
            rated = rated.withColumn("old", F.lit(None).cast("double"))
        rated = rated.select(*cell, "old", F.greatest("old", "new").alias("new")).persist()
        try:
            changed = rated.filter(F.col("old").isNull() | (F.col("old") != F.col("new")))
            write_batch(changed.select(*cell, F.col("new").alias("stars")), matrix_path, batch_id)
            totals = batch.groupBy("business_id").agg(F.count("stars").alias("n_ratings"), F.sum("stars").alias("sum_stars"))
            write_batch(totals, venues_path, batch_id)
            write_batch(co_rating_changes(rated) if batch_id > 0 else _first_co_ratings(rated), pairs_path, batch_id)
        finally:
            rated.unpersist()
            batch.unpersist()

    return _start(ratings.select(*RATINGS.fieldNames()), checkpoint_path, handler, available_now, mode="append")


def _first_co_ratings(rated: DataFrame) -> DataFrame:
    """Co-rating sums when all ratings are new: every pair of a user counts, so they are added up from the rating lists."""
    venues = numbered_venues(rated.select("business_id").distinct())
    matrix = with_numbers(rated.select("business_id", "user_id", F.col("new").alias("stars")), venues, "business_id")
    return with_ids(co_rating_stats(matrix, same_item=False), venues, "item_a", "item_b")


def current_item_similarity(spark: SparkSession, table_path: str) -> DataFrame:
    """``item_a, item_b, n_common, weight`` of every co-rated pair as of the last committed batch."""
    venues = read_summed(spark, f"{table_path}/venues", ["business_id"])
    means = venues.select("business_id", (F.col("sum_stars") / F.col("n_ratings")).alias("mean_stars"))
    return weigh_stats(read_summed(spark, f"{table_path}/pairs", ["item_a", "item_b"]), means)


# ---------------------------------------------------------------- request scoring


def request_scores_stream(
    requests: DataFrame,
    ratings: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    few_requests: float = FEW_REQUESTS,
) -> StreamingQuery:
    """Score arriving requests against fixed ratings with the batch CF rules.

    The rating matrix and the means are built once and checkpointed; each micro-batch scores its
    distinct pairs and writes its request rows to its own batch folder, so a replayed batch
    replaces its earlier output and every request is scored exactly once. A batch with less than ``few_requests`` times
    as many requests as ratings looks up the raters of its own venue pairs only, so its cost follows its requests. For a larger
    one this would take longer than adding up all pairs, as the batch job does.
    """
    scratch_root(ratings.sparkSession)
    venues = numbered_venues(item_means(ratings))
    matrix = with_numbers(rating_matrix(ratings), venues, "business_id").checkpoint(eager=True)
    users = user_means(ratings).checkpoint(eager=True)
    few = few_requests * matrix.count()

    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "business_id", "stars").persist()
        try:
            scores = score_numbered(matrix, venues, users, rows, few_pairs=rows.count() < few)
            scored = rows.join(
                scores.select("user_id", "business_id", F.col("score").alias("prediction")),
                ["user_id", "business_id"],
                "left",
            )
            write_batch(scored, table_path, batch_id)
        finally:
            rows.unpersist()

    return _start(requests, checkpoint_path, handler, available_now, mode="append")


def current_request_scores(spark: SparkSession, table_path: str) -> DataFrame:
    return read_appended(spark, table_path).select("user_id", "business_id", "stars", "prediction")


# ---------------------------------------------------------------- rating line ingestion


def rating_ingest_stream(
    lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest uploaded rating CSV lines that may arrive in any order and in several batches.

    A file's header is its line 1. Lines whose header has not arrived yet wait in a pending
    table (``<table_path>/pending``, one snapshot per batch); once it has, they are dropped if
    equal to it, else validated. Valid rows are appended to ``<table_path>/ratings`` and rejected
    lines, with their reason, to ``<table_path>/quarantine``; each batch writes its own folder, so
    a replayed batch replaces its output and no line is appended twice.
    """
    headers_log = f"{table_path}/headers"
    pending_log = f"{table_path}/pending"
    ratings_log = f"{table_path}/ratings"
    quarantine_log = f"{table_path}/quarantine"
    line_cols = RATING_LINES.fieldNames()

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*line_cols).persist()
        joined = None
        try:
            write_batch(
                batch.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header")),
                headers_log,
                batch_id,
            )
            headers = (
                spark.read.schema("file_name string, header string, batch_id bigint")
                .parquet(headers_log)
                .filter(F.col("batch_id") <= batch_id)
                .select("file_name", "header")
            )
            pending = batch
            if batch_id > 0:
                previous = spark.read.schema(RATING_LINES).parquet(f"{pending_log}/batch_id={batch_id - 1}")
                pending = pending.unionByName(previous)
            joined = pending.join(headers, "file_name", "left").persist()
            resolved = classify_headed_rating_lines(joined.filter(F.col("header").isNotNull())).persist()
            write_batch(
                resolved.filter(F.col("reason").isNull()).select(
                    "file_name", "line_no", "user_id", "business_id", "stars"
                ),
                ratings_log,
                batch_id,
            )
            write_batch(
                resolved.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                quarantine_log,
                batch_id,
            )
            resolved.unpersist()
            write_batch(joined.filter(F.col("header").isNull()).select(*line_cols), pending_log, batch_id)
        finally:
            if joined is not None:
                joined.unpersist()
            batch.unpersist()

    return _start(lines, checkpoint_path, handler, available_now, mode="append")


def current_ingested_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """Valid ingested ratings ``file_name, line_no, user_id, business_id, stars``."""
    return read_appended(spark, f"{table_path}/ratings").select(
        "file_name", "line_no", "user_id", "business_id", "stars"
    )


def current_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Rejected lines ``file_name, line_no, line, reason``."""
    return read_appended(spark, f"{table_path}/quarantine").select("file_name", "line_no", "line", "reason")
