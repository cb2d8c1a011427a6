"""Laws of the similarity and scoring operators, and plan shape checks."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from tastegraph.operators.neighborhood import predict_item_cf
from tastegraph.operators.ratings import item_means, rating_matrix
from tastegraph.operators.similarity import co_rated_item_similarity
from tastegraph.plans import queries as q
from tastegraph.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_salted_self_join_matches_plain(spark, small):
    ratings = read_table(spark, small, "ratings")
    matrix, means = rating_matrix(ratings), item_means(ratings)
    plain = {(r.item_a, r.item_b): (r.n_common, r.weight) for r in co_rated_item_similarity(matrix, means).collect()}
    salted = {
        (r.item_a, r.item_b): (r.n_common, r.weight)
        for r in co_rated_item_similarity(matrix, means, hot_user_rows=3).collect()
    }
    assert plain.keys() == salted.keys()
    for key, (n, w) in plain.items():
        assert salted[key][0] == n
        assert salted[key][1] == pytest.approx(w, abs=1e-12)


def test_similarity_bounds_and_order(spark, small):
    sims = q.co_rated_item_similarity(spark, small)
    bad = sims.filter((F.col("weight") < -1 - 1e-12) | (F.col("weight") > 1 + 1e-12) | (F.col("item_a") >= F.col("item_b")))
    assert bad.count() == 0


def test_predictions_ignore_partitioning(spark, small):
    ratings = read_table(spark, small, "ratings")
    requests = read_table(spark, small, "requests")
    a = {(r.user_id, r.business_id, r.prediction) for r in predict_item_cf(ratings, requests).collect()}
    b = {
        (r.user_id, r.business_id, r.prediction)
        for r in predict_item_cf(ratings.repartition(5), requests.repartition(3), hot_user_rows=4).collect()
    }
    assert {k[:2] for k in a} == {k[:2] for k in b}
    pa = {k[:2]: k[2] for k in a}
    for u, bz, p in b:
        assert p == pytest.approx(pa[(u, bz)], abs=1e-9)


def test_one_prediction_per_request_row(spark, small):
    requests = read_table(spark, small, "requests")
    preds = q.item_cf_predictions(spark, small)
    assert preds.count() == requests.count()
    assert preds.filter(F.col("prediction").isNull()).count() == 0


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cf_plan_is_jvm_only_without_cartesian_product(spark, small):
    plan = _plan(q.item_cf_predictions(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_feature_plan_is_jvm_only(spark, small):
    plan = _plan(q.training_feature_table(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(q.item_means(spark, small))
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan


def test_top_k_uses_partial_group_limit(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(q.top_k_neighbors(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_needed_pair_stats_combine_before_the_pair_shuffle(spark, small):
    from tastegraph.operators.similarity import co_rating_stats

    ratings = read_table(spark, small, "ratings")
    matrix = rating_matrix(ratings)
    a = matrix.select("user_id", F.col("business_id").alias("item_a"))
    b = matrix.select("user_id", F.col("business_id").alias("item_b"))
    pairs = a.join(b, "user_id").filter(F.col("item_a") <= F.col("item_b")).select("item_a", "item_b").distinct()
    stats = co_rating_stats(matrix, pairs)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    tree = plan.split("\n")
    # Pairs are made in the task that adds them up: nothing above that step is shuffled, neither pairs nor statistics.
    made = next(i for i, line in enumerate(tree) if "Generate posexplode(items" in line)
    above = "\n".join(tree[:made])
    assert "partial_count" in above and "partial_sum" in above
    assert "Exchange" not in above and "Join" not in above
    # The filter to the needed pairs is the last step: no aggregation sits above it.
    last = next(i for i, line in enumerate(tree) if "Filter" in line)
    assert "HashAggregate" not in "\n".join(tree[:last])


def test_shared_raters_of_very_active_users_and_lone_pairs(spark):
    # Made-up ratings: one user with many venues, split over several tasks, and a venue without company.
    rows = [("u", f"v{i:02d}", float(i % 5 + 1)) for i in range(30)] + [("w", "v03", 2.0), ("w", "v07", 5.0), ("x", "alone", 4.0)]
    matrix = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    asked = [("v03", "v07"), ("v03", "v03"), ("alone", "v00"), ("v00", "v29")]
    pairs = spark.createDataFrame(asked, "item_a string, item_b string")
    from tastegraph.operators.similarity import co_rating_stats, pair_similarity

    found = co_rating_stats(matrix, pairs, hot_user_rows=4)
    got = {(r.item_a, r.item_b): (r.n_common, r.sum_a, r.sum_b, r.sum_ab) for r in found.collect()}
    assert got == {("v03", "v07"): (2, 6.0, 8.0, 22.0), ("v03", "v03"): (2, 6.0, 6.0, 20.0), ("v00", "v29"): (1, 1.0, 5.0, 5.0)}
    assert co_rating_stats(matrix, same_item=False, hot_user_rows=4).count() == 30 * 29 // 2
    means = matrix.groupBy("business_id").agg(F.avg("stars").alias("mean_stars"))
    common = {(r.item_a, r.item_b): r.n_common for r in pair_similarity(pairs, matrix, means).collect()}
    assert common == {asked[0]: 2, asked[1]: 2, asked[2]: 0, asked[3]: 1}


def test_venue_numbers_follow_the_order_of_ids(spark):
    from tastegraph.operators.ratings import numbered_venues

    ids = spark.range(1000).selectExpr("concat(char(65 + id % 50), id) AS business_id").repartition(7)
    found = {r.business_id: r.number for r in numbered_venues(ids).collect()}
    assert found == {name: i for i, name in enumerate(sorted(found))} and len(found) == 1000


def test_blocks_of_numbered_venues_give_the_same_statistics(spark, small):
    from tastegraph.operators.ratings import numbered_venues, with_ids, with_numbers
    from tastegraph.operators.similarity import co_rating_stats

    matrix = rating_matrix(read_table(spark, small, "ratings"))
    venues = numbered_venues(matrix.select("business_id").distinct())
    numbered = with_numbers(matrix, venues, "business_id")
    expected = {(r.item_a, r.item_b): r for r in co_rating_stats(matrix).collect()}
    for hot_user_rows in (2000, 5):
        found = with_ids(co_rating_stats(numbered, hot_user_rows=hot_user_rows), venues, "item_a", "item_b").collect()
        assert len(found) == len(expected)
        for row in found:
            assert row == pytest.approx(expected[row.item_a, row.item_b])


def test_ratings_are_sent_by_group_not_by_rating(spark):
    from tastegraph.operators.similarity import co_rating_stats

    # Made-up ratings: 40 users with 300 venues each, 12,000 ratings and 1.8 million pairs.
    users = spark.range(40).withColumnRenamed("id", "user_id")
    matrix = users.crossJoin(spark.range(300).selectExpr("CAST(id AS int) AS business_id", "CAST(id % 5 + 1 AS double) AS stars"))
    stats = co_rating_stats(matrix, same_item=False)
    assert stats.agg(F.count("*"), F.min("n_common"), F.max("n_common")).first() == (300 * 299 // 2, 40, 40)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.split("\n") if "Exchange" in line)
    assert "block" in exchange


def test_rating_lists_hold_the_matrix_and_the_user_means(spark):
    from tastegraph.operators.ratings import numbered_venues, rating_lists, user_means

    # Made-up ratings: repeats, other stars for the same venue, and missing users, venues and stars.
    rows = [("u", "b", 2.0), ("u", "b", 4.0), ("u", "a", 1.0), ("u", "a", 1.0), ("u", None, 5.0), ("w", "c", None), ("x", None, 3.0), (None, "a", 5.0)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    lists = rating_lists(ratings, numbered_venues(item_means(ratings))).collect()
    assert {r.user_id: (r.items, r.stars) for r in lists} == {"u": ([0, 1], [1.0, 4.0]), "w": ([2], [None]), "x": ([], [])}
    means = {r.user_id: (r.mean_stars, r.n_ratings) for r in user_means(ratings).collect() if r.user_id}
    assert {r.user_id: (r.mean_stars, r.n_ratings) for r in lists} == means


def test_ratings_are_shuffled_once_and_as_lists(spark, small):
    from tastegraph.operators.neighborhood import cf_training_aggregates, classify_pairs, numbered_candidates
    from tastegraph.operators.similarity import co_rating_stats

    lists, venues, users = cf_training_aggregates(read_table(spark, small, "ratings"))
    classified = classify_pairs(read_table(spark, small, "requests"), users, venues)
    _, candidates = numbered_candidates(classified, venues, lists)
    plan = candidates._jdf.queryExecution().executedPlan().toString()
    # A user's list is opened after it has met the requests.
    assert 0 <= plan.find("Generate posexplode(items") < plan.find("Join")
    plan = co_rating_stats(lists)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange" in line]
    assert len(exchanges) == 1 and "block" in exchanges[0]


def test_candidates_keep_their_columns_and_order(spark):
    from tastegraph.operators.similarity import pair_similarity

    # Made-up ratings; the pair (2, 1) is asked for twice, and nobody rated both 0 and 3.
    rows = [(u, b, float((u + b * b) % 5 + 1)) for u in range(4) for b in range(3)] + [(9, 3, 2.0)]
    matrix = spark.createDataFrame(rows, "user_id int, business_id int, stars double")
    means = matrix.groupBy("business_id").agg(F.avg("stars").alias("mean_stars"))
    asked = [(2, 1, "x"), (2, 1, "y"), (1, 2, None), (0, 3, "z")]
    found = pair_similarity(spark.createDataFrame(asked, "item_a int, item_b int, request string"), matrix, means).collect()
    assert sorted((r.item_a, r.item_b, r.request or "", r.n_common) for r in found) == [(0, 3, "z", 0), (1, 2, "", 4), (2, 1, "x", 4), (2, 1, "y", 4)]
    sums = {(r.item_a, r.item_b): (r.sum_a, r.sum_b, r.sum_aa, r.sum_bb) for r in found}
    a, b, aa, bb = sums[1, 2]
    assert sums[2, 1] == (b, a, bb, aa) and a == sum(s for _, v, s in rows if v == 1)


def test_venue_features_go_to_the_rows_of_large_tables(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = q.training_feature_table(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The ratings are never shuffled by venue, where a popular one would gather many of them in one task.
    assert any("BroadcastHashJoin [business_id" in line and "LeftOuter" in line for line in plan.split("\n"))
