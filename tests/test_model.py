"""The boosted-tree rating model: fit, score, missing values, importance, saved-model reuse."""

import math

import pytest
from pyspark.sql import functions as F
from tastegraph.operators.features import business_features, feature_table, user_features
from tastegraph.sources.tables import read_table

# Fewer trees than the job's 700 keep these unit tests short; the query functions use 700.
TREES = 15


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = str(data_root / "sf0.01")
    return {n: read_table(spark, d, n) for n in ("ratings", "requests", "reviewers", "venues", "checkins", "photos", "tips")}


@pytest.fixture(scope="module")
def side(tables):
    return [tables[n] for n in ("reviewers", "venues", "checkins", "photos", "tips")]


def _mean_predictor_rmse(tables):
    mean = tables["ratings"].agg(F.avg("stars")).first()[0]
    labelled = tables["requests"].filter(F.col("stars").isNotNull())
    return math.sqrt(labelled.agg(F.avg((F.col("stars") - F.lit(mean)) ** 2)).first()[0])


def test_features_read_only_the_needed_columns(tables):
    for features, unread in ((user_features(tables["reviewers"]), "name"), (business_features(tables["venues"]), "city")):
        plan = features._jdf.queryExecution().executedPlan().toString()
        assert f"{unread}:string" not in plan and "ReadSchema" in plan
