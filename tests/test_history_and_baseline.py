"""Baseline effects, feature drift, blends per segment and the backtest at a past date. All ratings are made up for the tests."""

import datetime as dt
import json
import random
from bisect import bisect_right
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastegraph.operators.baseline import predict_baseline, rating_effects
from tastegraph.operators.drift import feature_drift
from tastegraph.plans import queries
from tastegraph.sources.tables import SCHEMAS


def _ratings(seed: int, n: int = 400) -> list[tuple]:
    """Ratings with a busy venue, repeats, a separate island and some rows without a time."""
    r = random.Random(seed)
    start = dt.datetime(2023, 12, 20)
    rows = []
    for _ in range(n):
        user, venue = f"u{r.randrange(30)}", "b0" if r.random() < 0.4 else f"b{r.randrange(12)}"
        time = None if r.random() < 0.05 else start + dt.timedelta(hours=r.randrange(24 * 20) // 3 * 3, microseconds=r.randrange(2))
        rows.append((user, venue, float(r.randrange(1, 6)), time))
    return [*rows, *rows[:10], ("island", "far", 5.0, start), ("island", "far", 4.0, start)]


def _solved(rows: list[tuple], penalty: float) -> tuple[float, dict]:
    """Mean and effects from the normal equations of all users and venues."""
    names = sorted({(0, r[0]) for r in rows} | {(1, r[1]) for r in rows})
    at = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        design[i, at[0, r[0]]] = design[i, at[1, r[1]]] = 1
    stars = np.array([r[2] for r in rows])
    found = np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), design.T @ (stars - stars.mean()))
    return stars.mean(), dict(zip(names, found))


@pytest.mark.parametrize("penalty", [0.7, 0.01])
def test_baseline_effects_solve_the_normal_equations(spark, penalty):
    rows = _ratings(1)
    mean, effects = _solved(rows, penalty)
    pairs = [("u1", "b0", 2.0), ("u1", "b0", None), ("new", "b3", None), ("u2", "new", 1.0), ("new", "new", None), ("island", "far", None), ("U1", "b0", 1.0)]
    scored = predict_baseline(spark.createDataFrame(rows, SCHEMAS["ratings"]), spark.createDataFrame(pairs, SCHEMAS["requests"]), penalty)
    expected = {(u, b): mean + effects.get((0, u), 0) + effects.get((1, b), 0) for u, b, _ in pairs}
    found = scored.collect()
    assert sorted(map(str, pairs)) == sorted(str((r.user_id, r.business_id, r.stars)) for r in found)
    for r in found:
        assert r.prediction == pytest.approx(expected[r.user_id, r.business_id], abs=1e-9)


def test_baseline_of_equal_stars_and_of_no_ratings(spark):
    ratings = spark.createDataFrame([("a", "x", 4.0, None), ("b", "x", 4.0, None)], SCHEMAS["ratings"])
    requests = spark.createDataFrame([("a", "x", None), ("c", "y", 1.0)], SCHEMAS["requests"])
    assert [r.prediction for r in predict_baseline(ratings, requests).collect()] == [4.0, 4.0]
    mean, users, venues = rating_effects(ratings.limit(0))
    assert (mean, users.count(), venues.count()) == (None, 0, 0)
    assert [r.prediction for r in predict_baseline(ratings.limit(0), requests).collect()] == [None, None]


def test_drift_is_the_largest_gap_between_both_distributions(spark):
    r = random.Random(3)
    train = [(r.choice([None, -1.0, 0.0, 2.5]), r.random(), None, 1.0) for _ in range(3000)]
    asked = [(r.choice([-1.0, 2.5, 7.0]), r.random() ** 1.1, None, None) for _ in range(1000)]
    schema = "a double, b double, c double, d double"
    tables = [spark.createDataFrame(rows, schema).repartition(4) for rows in (train, asked)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {x.feature: x for x in feature_drift(*tables, ["a", "b", "c", "d"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for i, name in enumerate("abcd"):
        sides = [sorted(row[i] for row in rows if row[i] is not None) for rows in (train, asked)]
        gaps = [abs(bisect_right(sides[0], x) / len(sides[0]) - bisect_right(sides[1], x) / len(sides[1])) for x in sides[0] + sides[1]] if all(sides) else []
        assert found[name].distance == (pytest.approx(max(gaps)) if gaps else None)
        assert found[name].train_null_share == pytest.approx(1 - len(sides[0]) / 3000)
        assert found[name].request_null_share == pytest.approx(1 - len(sides[1]) / 1000)
    none = feature_drift(tables[0], tables[1].limit(0), ["a"]).first()
    assert (none.request_null_share, none.distance) == (None, None) and none.train_null_share > 0


def test_baseline_steps_move_no_rated_pairs(spark):
    from tastegraph.operators.baseline import _per_user

    lists = spark.createDataFrame([("u", [0, 1], [1, 2], [0.5, -1.0])], "user_id string, number array<int>, n array<int>, above array<double>")
    venues = spark.createDataFrame([(0, 2.0), (1, 3.0)], "number int, step double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _per_user(lists, venues, F.col("n") * F.col("step"), 0.5)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
        assert found.first().user_value == 8.0 / 3.5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_feature_joins_move_rows_by_pair_before_features_are_attached(spark, data_root):
    from tastegraph.plans import queries

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = queries.training_feature_table(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.split("\n") if "Join LeftOuter" in line]
    assert "user_id" in joins[-1] and "business_id" in joins[-1] and "user_id" not in joins[0]
