"""Worked cases of the CF tiers, fallbacks, top-10 tie, encoders, joins, blend and metrics.

All rows are small hand-made inputs; expected values are worked out from the definitions.
"""

import math

import pytest
from pyspark.sql import functions as F

from tastegraph.functions.attributes import (
    encode_good_for_groups,
    encode_has_tv,
    encode_noise_level,
    encode_price_range,
    encode_wifi,
)
from tastegraph.functions.scalars import checkin_size, compliment_total, scale_latitude, scale_longitude
from tastegraph.operators.activity import latest_records, tip_likes
from tastegraph.operators.features import feature_table
from tastegraph.operators.neighborhood import predict_item_cf
from tastegraph.operators.ratings import item_means, item_raters, rating_matrix
from tastegraph.plans.hybrid import blend_scores
from tastegraph.sources.tables import CHECKINS, PHOTOS, RATINGS, REQUESTS, REVIEWERS, TIPS, VENUES

G1_RATINGS = {
    "A": {"u1": 5, "u2": 3, "u3": 1},
    "B": {"u1": 4, "u2": 3, "u3": 2, "u4": 5},
    "C": {"u1": 1, "u2": 3, "u3": 5, "u4": 2, "u5": 4},
    "D": {"u1": 4, "u2": 5, "u4": 3},
    "E": {"u1": 2, "u4": 2},
    "F": {"u1": 4, "u2": 4, "u3": 4, "u6": 4},
    "G": {"u4": 5},
}
G1_REQUESTS = [
    ("u4", "A", 3.0, 9.7 / 4.1),
    ("u5", "A", 1.0, -4.0),
    ("u6", "A", 5.0, 3.0),
    ("u9", "A", 4.0, 3.0),
    ("u4", "Z", 1.0, 3.4),
    ("u9", "Z", 3.0, 3.0),
    ("u5", "C", 4.0, 4.0),
]


def _ratings(spark, table):
    rows = [(u, b, float(s), None) for b, users in table.items() for u, s in users.items()]
    return spark.createDataFrame(rows, RATINGS)


def _requests(spark, rows):
    return spark.createDataFrame([(u, b, s) for u, b, s, *_ in rows], REQUESTS)


def _scores(df):
    return {(r.user_id, r.business_id): r.prediction for r in df.collect()}


def test_g1_tiers_and_fallbacks(spark):
    ratings = _ratings(spark, G1_RATINGS)
    requests = _requests(spark, G1_REQUESTS + [("u9", "D", None, 3.0)])
    got = _scores(predict_item_cf(ratings, requests))
    for u, b, _, expected in G1_REQUESTS + [("u9", "D", None, 3.0)]:
        assert got[(u, b)] == pytest.approx(expected, abs=1e-6), (u, b)


def test_g2_top_ten_tie_goes_to_smaller_id(spark):
    table = {"T": {"w": 3}}
    for i in range(1, 10):
        table[f"I{i:02d}"] = {"v": 3}
    table["I10"] = {"v": 4}
    table["I11"] = {"v": 2}
    table["I12"] = {"v": 5}
    ratings = _ratings(spark, table)
    requests = spark.createDataFrame([("v", "T", 3.0), ("v", "T", 3.0)], REQUESTS)
    rows = predict_item_cf(ratings, requests).collect()
    assert len(rows) == 2
    assert all(r.prediction == pytest.approx(30.2 / 9.8, abs=1e-6) for r in rows)


def test_g3_encoders_and_scalars(spark):
    df = spark.createDataFrame(
        [
            (1, None),
            (2, {}),
            (3, {"HasTV": "True", "NoiseLevel": "very_loud", "RestaurantsGoodForGroups": "False",
                 "RestaurantsPriceRange2": "4", "WiFi": "free"}),
            (4, {"HasTV": "true", "NoiseLevel": "Quiet", "RestaurantsGoodForGroups": "None",
                 "RestaurantsPriceRange2": "5", "WiFi": "paid"}),
            (5, {"NoiseLevel": "u'average'", "RestaurantsPriceRange2": " 2", "WiFi": "no", "HasTV": "False"}),
        ],
        "id int, attributes map<string,string>",
    )
    a = F.col("attributes")
    got = {
        r.id: tuple(r)[1:]
        for r in df.select(
            "id", encode_has_tv(a), encode_noise_level(a), encode_good_for_groups(a), encode_price_range(a), encode_wifi(a)
        ).collect()
    }
    assert got[1] == (0, 2, 0, 2, 0)
    assert got[2] == (0, 2, 0, 2, 0)
    assert got[3] == (1, 4, -1, 4, 1)
    assert got[4] == (0, 2, 0, 2, 0)
    assert got[5] == (-1, 2, 0, 2, -1)
    coords = spark.createDataFrame([(-90.0, 45.0), (None, -90.0)], "lon double, lat double").select(
        scale_longitude(F.col("lon")).alias("x"), scale_latitude(F.col("lat")).alias("y")
    )
    assert [tuple(r) for r in coords.collect()] == [(0.25, 0.75), (0.5, 0.0)]
    comp = spark.createDataFrame([tuple(range(1, 12))], ", ".join(f"c{i} long" for i in range(11)))
    assert comp.select(compliment_total(*[F.col(f"c{i}") for i in range(11)])).first()[0] == 66.0
    sizes = spark.createDataFrame(
        [('{"Mon-1":3,"Tue-2":4}',), ('["x","y","z"]',), ("abcd",), ("{}",), ("",), (None,), ("2012-01-01, 2013-05-05",)],
        "time string",
    ).select(checkin_size(F.col("time")).alias("n"))
    assert [r.n for r in sizes.collect()] == [2, 3, 4, 0, 0, None, 22]


def _side_tables(spark):
    base = {c: 0 for c in REVIEWERS.fieldNames() if c.startswith("compliment_")}
    import datetime as dt

    def reviewer(uid, fans, ts):
        return (uid, "n", 4.0, 10, fans, 1, 2, 3, *base.values(), None, ts)

    reviewers = spark.createDataFrame(
        [reviewer("a", 1, dt.datetime(2020, 1, 1)), reviewer("a", 9, dt.datetime(2021, 1, 1))], REVIEWERS
    )
    venues = spark.createDataFrame(
        [("X", "v", "c", "s", 4.5, 20, 1, 10.0, 20.0, None, None, dt.datetime(2020, 1, 1))], VENUES
    )
    checkins = spark.createDataFrame([("X", '{"a":1,"b":2}')], CHECKINS)
    photos = spark.createDataFrame([("p1", "Y", None, "food"), ("p2", "Y", None, "menu")], PHOTOS)
    tips = spark.createDataFrame(
        [("a", "X", "t", dt.datetime(2020, 1, 1), 1), ("a", "X", "t", dt.datetime(2020, 1, 2), 2),
         ("b", "X", "t", dt.datetime(2020, 1, 1), 0)],
        TIPS,
    )
    return reviewers, venues, checkins, photos, tips


def test_g4_missing_rows_duplicates_and_blend(spark):
    reviewers, venues, checkins, photos, tips = _side_tables(spark)
    requests = spark.createDataFrame([("a", "X", 1.0), ("b", "X", 2.0), ("c", "Y", None), ("a", "Z", None)], REQUESTS)
    rows = {(r.user_id, r.business_id): r for r in feature_table(requests, reviewers, venues, checkins, photos, tips).collect()}
    assert rows[("a", "X")].user_fans == 9.0
    assert rows[("a", "X")].tip_likes == 3.0
    assert rows[("b", "X")].tip_likes == 0.0
    assert rows[("b", "X")].user_avg_stars is None
    assert rows[("c", "Y")].business_stars is None and rows[("c", "Y")].photo_count == 2.0
    assert rows[("a", "Z")].tip_likes is None and rows[("a", "Z")].checkin_slots is None
    assert rows[("a", "X")].has_tv == 0.0 and rows[("a", "X")].noise_level == 2.0
    assert rows[("a", "X")].checkin_slots == 2.0
    ratings = spark.createDataFrame([("a", "X", 1.0, None), ("a", "X", 5.0, None), ("b", "X", 3.0, None)], RATINGS)
    mean = item_means(ratings).first()
    assert (mean.mean_stars, mean.n_ratings) == (3.0, 3)
    assert item_raters(ratings).first().n_raters == 2
    assert {(r.user_id, r.stars) for r in rating_matrix(ratings).collect()} == {("a", 5.0), ("b", 3.0)}
    blended = blend_scores(spark.createDataFrame([(2.0, 4.0)], "cf double, model double")).first()
    assert blended.prediction == pytest.approx(3.86)
    assert {(r.business_id, r.user_id): r.tip_likes for r in tip_likes(tips).collect()} == {("X", "a"): 3, ("X", "b"): 0}


def test_latest_record_keeps_nulls_of_latest(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("u", 1, dt.datetime(2020, 1, 1)), ("u", None, dt.datetime(2021, 1, 1)), ("v", 3, dt.datetime(2020, 1, 1))],
        "user_id string, fans long, updated_at timestamp_ntz",
    )
    got = {r.user_id: r.fans for r in latest_records(df, "user_id").collect()}
    assert got == {"u": None, "v": 3}
