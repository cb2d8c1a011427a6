"""Streams processed in several batches, stopped and restarted, end equal to the batch queries."""

import pytest
from pyspark.sql import functions as F

from tastegraph.operators.activity import checkin_slots, tip_likes
from tastegraph.operators.neighborhood import predict_item_cf
from tastegraph.operators.ratings import item_means, rating_matrix
from tastegraph.operators.similarity import co_rated_item_similarity
from tastegraph.sources.tables import SCHEMAS, read_table
from tastegraph.streaming import jobs, keyed_table
from tests.compare import assert_same_rows


def _split_into_files(df, folder, n_files, order_col=None):
    """Write ``df`` as ``n_files`` parquet files; returns their folders in arrival order."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*(order_col or df.columns)), F.lit(n_files)))
    paths = []
    for i in range(n_files):
        path = f"{folder}/part_{i}"
        keyed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_in_two_phases(spark, name, frame_files, landing, start):
    """Land half the files, run to completion, land the rest, restart from the checkpoint."""
    import shutil

    half = len(frame_files) // 2
    for src in frame_files[:half]:
        shutil.copytree(src, f"{landing}/{src.rsplit('/', 1)[1]}")
    stream = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    start(stream).awaitTermination()
    for src in frame_files[half:]:
        shutil.copytree(src, f"{landing}/{src.rsplit('/', 1)[1]}")
    stream = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    start(stream).awaitTermination()


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_item_means_and_matrix_streams(spark, small, tmp_path):
    ratings = read_table(spark, small, "ratings")
    files = _split_into_files(ratings, str(tmp_path / "src"), 4)
    _run_in_two_phases(
        spark, "ratings", files, str(tmp_path / "landing"),
        lambda s: jobs.item_means_stream(s, str(tmp_path / "means"), str(tmp_path / "means_ck")),
    )
    got = jobs.current_item_means(spark, str(tmp_path / "means"))
    assert_same_rows(got.collect(), item_means(ratings).collect(), got.columns)
    _run_in_two_phases(
        spark, "ratings", files, str(tmp_path / "landing2"),
        lambda s: jobs.rating_matrix_stream(s, str(tmp_path / "matrix"), str(tmp_path / "matrix_ck")),
    )
    got = jobs.current_rating_matrix(spark, str(tmp_path / "matrix"))
    assert_same_rows(got.collect(), rating_matrix(ratings).collect(), got.columns)


def test_similarity_stream(spark, small, tmp_path, monkeypatch):
    """Later ratings of the same pair arrive in other batches, and the tables are merged after every second batch."""
    monkeypatch.setattr(keyed_table, "MERGE_EVERY", 2)
    ratings = read_table(spark, small, "ratings")
    again = ratings.filter(F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0).withColumn("stars", F.lit(6.0) - F.col("stars"))
    ratings = ratings.unionByName(again)
    files = _split_into_files(ratings, str(tmp_path / "src"), 5)
    _run_in_two_phases(
        spark, "ratings", files, str(tmp_path / "landing"),
        lambda s: jobs.item_similarity_stream(s, str(tmp_path / "sim"), str(tmp_path / "sim_ck")),
    )
    got = jobs.current_item_similarity(spark, str(tmp_path / "sim"))
    expected = co_rated_item_similarity(rating_matrix(ratings), item_means(ratings))
    assert_same_rows(got.collect(), expected.collect(), got.columns)
    last, later = keyed_table.parts_to_read(spark, str(tmp_path / "sim/pairs"))
    assert last == 3 and later == [4]


def test_merged_tables_survive_crashes(spark, tmp_path):
    """A merge that ended early is ignored and made again; a replayed batch replaces its rows and nothing else."""
    table = str(tmp_path / "table")

    def write(batch_id, rows):
        keyed_table.write_batch(spark.createDataFrame(rows, "k string, v bigint"), table, batch_id)

    for n in range(4):
        write(n, [("a", n), (f"b{n}", 1)])
    (tmp_path / "table/_merged/last_batch=3").mkdir(parents=True)
    assert keyed_table.parts_to_read(spark, table) == (None, [0, 1, 2, 3])
    keyed_table.merge_finished(spark, table, ["k"], 4, every=4)
    assert keyed_table.parts_to_read(spark, table) == (3, [])
    write(4, [("a", 7)])
    write(4, [("a", 9)])
    assert keyed_table.parts_to_read(spark, table) == (3, [4])
    rows = {r.k: r.v for r in keyed_table.read_current(spark, table, ["k"]).collect()}
    assert rows == {"a": 9, "b0": 1, "b1": 1, "b2": 1, "b3": 1}
    assert {r.k: r.v for r in keyed_table.read_summed(spark, table, ["k"]).collect()}["a"] == 12
    assert {r.k: r.v for r in keyed_table.read_current(spark, table, ["k"], before=4).collect()}["a"] == 3


def test_activity_streams(spark, small, tmp_path):
    tips = read_table(spark, small, "tips")
    _run_in_two_phases(
        spark, "tips", _split_into_files(tips, str(tmp_path / "tsrc"), 4), str(tmp_path / "tland"),
        lambda s: jobs.tip_likes_stream(s, str(tmp_path / "tips"), str(tmp_path / "tips_ck")),
    )
    got = jobs.current_tip_likes(spark, str(tmp_path / "tips"))
    assert_same_rows(got.collect(), tip_likes(tips).collect(), got.columns)
    checkins = read_table(spark, small, "checkins")
    _run_in_two_phases(
        spark, "checkins", _split_into_files(checkins, str(tmp_path / "csrc"), 2), str(tmp_path / "cland"),
        lambda s: jobs.checkin_slots_stream(s, str(tmp_path / "slots"), str(tmp_path / "slots_ck")),
    )
    got = jobs.current_checkin_slots(spark, str(tmp_path / "slots"))
    assert_same_rows(got.collect(), checkin_slots(checkins).collect(), got.columns)


def test_request_scores_stream(spark, small, tmp_path):
    ratings = read_table(spark, small, "ratings")
    requests = read_table(spark, small, "requests")
    _run_in_two_phases(
        spark, "requests", _split_into_files(requests, str(tmp_path / "src"), 4), str(tmp_path / "landing"),
        lambda s: jobs.request_scores_stream(s, ratings, str(tmp_path / "scores"), str(tmp_path / "scores_ck")),
    )
    got = jobs.current_request_scores(spark, str(tmp_path / "scores"))
    assert_same_rows(got.collect(), predict_item_cf(ratings, requests).collect(), got.columns)


def test_large_request_batches_do_not_look_up_single_pairs(spark, small, tmp_path, monkeypatch):
    from tastegraph.operators import similarity

    ratings, requests = read_table(spark, small, "ratings"), read_table(spark, small, "requests")
    looked_up = []
    plain = similarity.requested_co_rating_stats
    monkeypatch.setattr(similarity, "requested_co_rating_stats", lambda *a, **k: looked_up.append(1) or plain(*a, **k))
    requests.write.parquet(str(tmp_path / "requests"))
    source = spark.readStream.schema(SCHEMAS["requests"]).parquet(str(tmp_path / "requests"))
    for share, name in ((0.001, "large"), (1000.0, "small")):
        jobs.request_scores_stream(source, ratings, str(tmp_path / name), str(tmp_path / f"{name}_ck"), few_requests=share).awaitTermination()
        assert bool(looked_up) == (name == "small")
    large, few = (jobs.current_request_scores(spark, str(tmp_path / name)) for name in ("large", "small"))
    assert_same_rows(large.collect(), few.collect(), large.columns)
