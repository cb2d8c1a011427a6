"""The baseline of every recommender: overall mean, how lenient the user is and how good the venue is.

The effects minimise the squared errors plus a penalty on their squares. That is one linear system over all users and venues. The
users' effects follow from the venues', so only the venues' are searched, by conjugate gradients. Each step reads the users' lists of
rated venues, numbered, with the current direction beside them, and adds up per user and per venue. Only lists and sums are
shuffled. Steps are written to the shared checkpoint folder. Their number depends on how well the ratings are connected, hardly on
how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.ratings import numbered_venues, with_numbers
from tastegraph.session import scratch_root

# Weight of the squared effects against the squared errors.
PENALTY = 0.7
# The search ends when the remaining residual is this small a part of the first one.
PRECISION = 1e-12


def _per_user(lists: DataFrame, venues: DataFrame, value: Column, penalty: float) -> DataFrame:
    """``user_id, user_value``: the sum of ``value`` over a user's pairs, divided by their number of ratings plus the penalty."""
    pairs = lists.select("user_id", F.inline(F.arrays_zip("number", "n", "above")))
    of_user = pairs.join(F.broadcast(venues), "number").groupBy("user_id")
    return of_user.agg((F.sum(value) / (F.sum("n") + F.lit(penalty))).alias("user_value"))


def _per_venue(lists: DataFrame, users: DataFrame) -> DataFrame:
    """``number, back``: what the users' values add up to over a venue's ratings."""
    pairs = lists.select("user_id", "number", "n").join(users, "user_id").select("user_value", F.inline(F.arrays_zip("number", "n")))
    return pairs.groupBy("number").agg(F.sum(F.col("n") * F.col("user_value")).alias("back"))


def _total(rows: DataFrame, value: Column) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0.0


def rating_effects(
    ratings: DataFrame, penalty: float = PENALTY, precision: float = PRECISION
) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean of all stars, ``user_id, user_effect`` and ``business_id, venue_effect``. Repeated ratings count each time.

    Without ratings the mean is ``None`` and both tables are empty.
    """
    scratch_root(ratings.sparkSession)
    mean = ratings.agg(F.avg("stars")).first()[0]
    above = F.sum(F.col("stars") - F.lit(mean).cast("double")).alias("above")
    pairs = ratings.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).cast("int").alias("n"), above).checkpoint(eager=True)

    venues = pairs.groupBy("business_id").agg((F.sum("n") + F.lit(penalty)).alias("weight"), F.sum("above").alias("above_all"))
    venues = numbered_venues(venues)
    rated = with_numbers(pairs, venues, "business_id").groupBy("user_id")
    rated = rated.agg(F.collect_list(F.struct(F.col("business_id").alias("number"), "n", "above")).alias("rated"))
    lists = rated.select("user_id", *[F.col(f"rated.{c}").alias(c) for c in ("number", "n", "above")]).checkpoint(eager=True)
    users = _per_user(lists, venues.select("number"), F.col("above"), penalty)
    rest = F.col("above_all") - F.col("back")
    state = venues.join(_per_venue(lists, users), "number").select(
        "business_id",
        "number",
        "weight",
        F.lit(0.0).alias("effect"),
        rest.alias("rest"),
        (rest / F.col("weight")).alias("step"),
    )
    state = state.checkpoint(eager=True)
    error = _total(state, F.col("rest") * F.col("rest") / F.col("weight"))
    goal = error * precision**2
    while error > goal:
        users = _per_user(lists, state.select("number", "step"), F.col("n") * F.col("step"), penalty)
        pull = F.col("weight") * F.col("step") - F.col("back")
        state = state.join(_per_venue(lists, users), "number").withColumn("pull", pull).drop("back").checkpoint(eager=True)
        length = F.lit(error / _total(state, F.col("step") * F.col("pull")))
        rest = F.col("rest") - length * F.col("pull")
        left = _total(state, rest * rest / F.col("weight"))
        state = state.select(
            "business_id",
            "number",
            "weight",
            (F.col("effect") + length * F.col("step")).alias("effect"),
            rest.alias("rest"),
            (rest / F.col("weight") + F.lit(left / error) * F.col("step")).alias("step"),
        )
        error = left
    effects = state.select("business_id", F.col("effect").alias("venue_effect"))
    unexplained = F.col("above") - F.col("n") * F.col("effect")
    users = _per_user(lists, state.select("number", "effect"), unexplained, penalty)
    return mean, users.withColumnRenamed("user_value", "user_effect"), effects


def predict_baseline(ratings: DataFrame, requests: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Every request with ``prediction``: the mean plus both effects. Unknown users and venues have none; nothing is clamped."""
    mean, users, venues = rating_effects(ratings, penalty)
    effects = [F.coalesce(name, F.lit(0.0)) for name in ("user_effect", "venue_effect")]
    return (
        requests.join(users, "user_id", "left")
        .join(venues, "business_id", "left")
        .select("user_id", "business_id", "stars", (F.lit(mean).cast("double") + effects[0] + effects[1]).alias("prediction"))
    )
