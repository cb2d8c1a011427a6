"""Queries without reference SQL, checked against plain-Python computations on small tables."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tastegraph.operators.graph import venue_components
from tastegraph.operators.ratings import rating_matrix
from tastegraph.operators.similarity import co_rating_stats, requested_co_rating_stats
from tastegraph.plans import queries as q
from tastegraph.session import scratch_root
from tastegraph.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_graph_components_match_union_find(spark, small):
    edges = {(r.user_id, r.business_id) for r in read_table(spark, small, "ratings").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, b in edges:
        ru, rb = find(("user", u)), find(("venue", b))
        if ru != rb:
            parent[ru] = rb
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "venue")
        for kind, node_id in nodes:
            expected[(kind, node_id)] = (label, len(nodes))
    got = {(r.node_type, r.node_id): (r.component, r.n_nodes) for r in q.rating_graph_components(spark, small).collect()}
    assert got == expected


def test_components_of_a_long_chain_take_few_rounds(spark):
    names = [f"v{i:04d}" for i in range(1000)]
    random.Random(3).shuffle(names)
    chain = [(f"u{i}", names[j]) for i in range(999) for j in (i, i + 1)] + [("alone", "w")]
    scratch_root(spark)
    labels, rounds = venue_components(spark.createDataFrame(chain, "user_id string, business_id string"))
    assert {(r.business_id, r.label) for r in labels.collect()} == {(n, "v0000") for n in names} | {("w", "w")}
    assert rounds <= 12


def test_statistics_of_requested_pairs_equal_the_self_join(spark, small):
    matrix = rating_matrix(read_table(spark, small, "ratings"))
    venues = [r.business_id for r in matrix.select("business_id").distinct().orderBy("business_id").limit(60).collect()]
    keys = [(a, b) for a in venues for b in venues if a <= b] + [(venues[0], venues[1]), (venues[0], "unknown")]
    pairs = spark.createDataFrame(keys, "item_a string, item_b string")
    expected = co_rating_stats(matrix, pairs)
    columns = expected.columns
    assert expected.count() > 60
    for hot_item_rows in (20_000, 3):
        got = requested_co_rating_stats(matrix, pairs, hot_item_rows=hot_item_rows)
        assert_same_rows(got.select(columns).collect(), expected.collect(), columns)


def test_approx_raters_within_bounds(spark, data_root):
    d = str(data_root / "sf0.01")
    exact = {r.business_id: r.n_raters for r in q.item_raters(spark, d).collect()}
    approx = {r.business_id: r.approx_raters for r in q.approx_raters_per_business(spark, d).collect()}
    assert approx.keys() == exact.keys()
    errors = sorted(abs(approx[k] - exact[k]) / exact[k] for k in exact)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert sum(e <= 0.15 for e in errors) >= 0.999 * len(errors)


def test_activity_quantiles_are_ranked_values(spark, data_root):
    d = str(data_root / "sf0.01")
    counts = sorted(r.n_ratings for r in q.user_means(spark, d).collect())
    n = len(counts)
    rows = {r.p: r.n_ratings for r in q.approx_user_activity_quantiles(spark, d).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert rows[1.0] == counts[-1]
    for p, value in rows.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks), (p, value)


def _records(spark, d, kind):
    out = []
    for r in read_table(spark, d, "record_lines").filter(F.col("kind") == kind).collect():
        try:
            value = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(value, dict):
            out.append(value)
    return out
