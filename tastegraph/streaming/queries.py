"""The streaming queries over a table folder: each reads its table as a stream, runs until every
available file is processed, and returns the resulting keyed table.

Outputs and checkpoints go to a fresh folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.session import new_scratch_dir
from tastegraph.sources.tables import read_table, stream_table
from tastegraph.streaming import jobs


def _run(spark: SparkSession, name: str, start, read) -> DataFrame:
    out = new_scratch_dir(spark, name)
    query = start(f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return read(spark, f"{out}/table")


def stream_item_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_table(spark, tables_dir, "ratings")
    return _run(spark, "stream_item_means", lambda t, c: jobs.item_means_stream(src, t, c), jobs.current_item_means)


def stream_rating_matrix_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_table(spark, tables_dir, "ratings")
    return _run(
        spark, "stream_rating_matrix", lambda t, c: jobs.rating_matrix_stream(src, t, c), jobs.current_rating_matrix
    )


def stream_tip_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_table(spark, tables_dir, "tips")
    return _run(spark, "stream_tip_likes", lambda t, c: jobs.tip_likes_stream(src, t, c), jobs.current_tip_likes)


def stream_checkin_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_table(spark, tables_dir, "checkins")
    return _run(
        spark, "stream_checkin_slots", lambda t, c: jobs.checkin_slots_stream(src, t, c), jobs.current_checkin_slots
    )


def stream_item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_table(spark, tables_dir, "ratings")
    return _run(
        spark, "stream_item_similarity", lambda t, c: jobs.item_similarity_stream(src, t, c), jobs.current_item_similarity
    )


def stream_request_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_table(spark, tables_dir, "requests")
    ratings = read_table(spark, tables_dir, "ratings")
    return _run(
        spark,
        "stream_request_scores",
        lambda t, c: jobs.request_scores_stream(src, ratings, t, c),
        jobs.current_request_scores,
    )


def stream_rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_table(spark, tables_dir, "rating_lines")
    return _run(
        spark, "stream_rating_ingest", lambda t, c: jobs.rating_ingest_stream(src, t, c), jobs.current_ingested_ratings
    )
