"""Identity resolution: link visitor cookies that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.operators.lookups import lookup_join
from clickledger.workspace import materialize, stage

# Sessions with more cookies than this are treated as tracking errors and are not used for linking.
MAX_USERS_PER_SESSION = 10

_STEPS_BY_NAME = 2


def stitch_visitors(
    click_log: DataFrame, max_users_per_session: int = MAX_USERS_PER_SESSION
) -> DataFrame:
    """Map each cookie to a ``visitor_id``: the smallest cookie ID transitively linked to it by shared sessions."""
    user_sessions = materialize(
        click_log.filter(all_not_null("user_id"))
        .select("user_id", "session_id")
        .distinct()
    )
    shared_sessions = (
        user_sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), F.count("*").alias("users"))
        .filter(F.col("users").between(2, max_users_per_session))
    )
    # Link each cookie to one anchor per session to avoid generating all pairwise edges.
    edges = lookup_join(user_sessions, shared_sessions, ["session_id"]).select(
        "user_id", "anchor"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "user_id")
    )
    visitors = components.groupBy("component").agg(
        F.min("user_id").alias("smallest"), F.count("*").alias("size")
    )
    linked_users = lookup_join(components, visitors, ["component"])
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("smallest", "user_id").alias("visitor_id"),
            F.coalesce("size", F.lit(1)).alias("linked_users"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column edge list. A component's ID is one of its node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): in each step, every node merges into the node with
    the smallest hash among itself and its neighbours. The graph shrinks by a constant factor per step regardless of
    topology, so even long chains take O(log n) steps, and adjacency lists are never collected.
    The first steps compare node IDs instead, which immediately resolves the common case of a star graph centred on
    its smallest node.
    """
    # A checkpoint would retain Spark's size estimate, which these joins cube in every step until query planning stalls.
    edges = stage(edges.toDF("a", "b"), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, step=len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]), "edges")

    # Each step has fewer nodes than the previous one, so composing the mappings in reverse keeps the joins small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    if step < _STEPS_BY_NAME:
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("offer")
        )
        return candidates.groupBy("node").agg(F.min("offer").alias("leader"))
    hashed_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(step)).alias("hash"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    mapped_edges = lookup_join(
        lookup_join(edges, representatives.toDF("a", "x"), ["a"]),
        representatives.toDF("b", "y"),
        ["b"],
    )
    return (
        mapped_edges.filter("x != y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
