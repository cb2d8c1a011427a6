"""Connected components of the bipartite user-venue rating graph.

Every venue has a label, another venue of its component with a smaller id or itself, so labels form trees. In each round the
smallest label that a venue finds among all venues of its raters is given to the venue and to the root of its tree, and every
label is replaced by its label's label. Whole trees so join others, and their depth halves: the number of rounds grows with the
logarithm of the graph's longest path, not with its length.

Each round's labels are written to the shared checkpoint folder, which keeps the plans short and lets lost executors resume
from the last round. Labels are combined map-side before each shuffle, so hubs cost no single task their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.session import scratch_root


def _least_label(edges: DataFrame, labels: DataFrame, of: str, by: str) -> DataFrame:
    """The smallest ``label`` that each ``of`` finds through its edges to ``by``."""
    return edges.join(labels, by).groupBy(of).agg(F.min("label").alias("label"))


def venue_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """``business_id, label`` with the smallest venue of each venue's component, and the number of rounds.

    ``edges`` are distinct ``user_id, business_id`` pairs, read several times in each round.
    """
    labels = edges.select("business_id").distinct().withColumn("label", F.col("business_id")).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        parents = labels.select(F.col("business_id").alias("label"), F.col("label").alias("top"))
        jumped = labels.join(parents, "label").select("business_id", F.col("label").alias("parent"), F.col("top").alias("label"))
        jumped = jumped.checkpoint(eager=True)
        raters = _least_label(edges, jumped.select("business_id", "label"), "user_id", "business_id").checkpoint(eager=True)
        found = _least_label(edges, raters, "business_id", "user_id")
        hooked = jumped.select("business_id", "parent").join(found, "business_id").select(F.col("parent").alias("business_id"), "label")
        offers = jumped.select("business_id", "label").unionByName(found).unionByName(hooked)
        new = offers.groupBy("business_id").agg(F.min("label").alias("label")).checkpoint(eager=True)
        old = labels.withColumnRenamed("label", "old")
        changed = new.join(old, "business_id").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if not changed:
            return labels, rounds


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """One row per user and venue: ``node_type, node_id, component, n_nodes``.

    ``component`` is the smallest venue id (binary order) of the node's component and ``n_nodes``
    the component's number of users plus venues.
    """
    scratch_root(ratings.sparkSession)
    edges = ratings.select("user_id", "business_id").distinct().checkpoint(eager=True)
    venues, _ = venue_components(edges)
    users = _least_label(edges, venues, "user_id", "business_id")
    nodes = users.select(F.lit("user").alias("node_type"), F.col("user_id").alias("node_id"), "label").unionByName(
        venues.select(F.lit("venue").alias("node_type"), F.col("business_id").alias("node_id"), "label")
    )
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n_nodes"))
    return nodes.join(sizes, "label").select(
        "node_type", "node_id", F.col("label").alias("component"), F.col("n_nodes").cast("bigint")
    )
