"""Ranking accuracy, held-out ratings, the learning curve and prediction files. All ratings and uploads are made up."""

import datetime as dt
import math
import random
from pathlib import Path

import pytest

from tastegraph.operators import backtest
from tastegraph.operators.features import feature_table
from tastegraph.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(2)
    rows = {
        "ratings": [(f"u{i}", f"b{j}", float(r.randrange(1, 6)), None) for i in range(12) for j in range(9) if r.random() < 0.7],
        "checkins": [("b1", '{"Mon-1": 2}')],
        "photos": [("p", "b2", None, "food")],
        "tips": [("u1", "b1", "Fine.", None, 3)],
        "reviewers": [],
        "venues": [],
    }
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}


@pytest.fixture(scope="module")
def side(tables):
    return [tables[name] for name in ("reviewers", "venues", "checkins", "photos", "tips")]


def test_the_latest_venue_is_held_out(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [
        ("a", "x", 1.0, day(1)), ("a", "y", 2.0, day(5)), ("a", "y", 4.0, day(2)), ("a", "z", 3.0, None),
        ("b", "y", 2.0, None), ("b", "x", 5.0, None), ("c", "x", 4.0, day(1)), ("c", "x", 4.0, day(1)),
    ]
    ratings = spark.createDataFrame(rows, SCHEMAS["ratings"])
    training, validation = backtest.hold_out_latest(ratings)
    assert sorted(map(tuple, validation.collect())) == [("a", "y", 4.0), ("b", "x", 5.0)]
    assert sorted((r.user_id, r.business_id) for r in training.collect()) == [("a", "x"), ("a", "z"), ("b", "y"), ("c", "x"), ("c", "x")]
