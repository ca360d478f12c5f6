"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration
every node merges into the lowest-hash node of its neighbourhood. The graph shrinks by a constant factor
each time, so a chain of a million nodes takes about twenty iterations, each cheaper than the last.

The first iteration ranks nodes by id instead, which immediately resolves every star centred on its lowest id.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.primitives.keyed import skew_join
from ledgerhound.sources.scratch import (
    materialize,
    materialize_counted,
    temporary_scratch,
)


def build_star_edges(members: DataFrame, node_col: str) -> DataFrame:
    """Group nodes by all other columns, and build edges ``a, b`` from each group's lowest node to the rest."""
    group_cols = [column for column in members.columns if column != node_col]
    centres = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("a"), F.count("*").alias("size")
    )
    edges = skew_join(members, centres.where("size > 1"), group_cols)
    return edges.select("a", F.col(node_col).alias("b")).where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of the edges ``a, b``. Component ids are arbitrary member nodes."""
    with temporary_scratch(edges.sparkSession) as persist_result:
        return persist_result(_compute_components(materialize(edges)))


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update ``components`` with ``new_edges``, whose endpoints ``a, b`` are component ids or new nodes.

    Only the new edges are contracted, so a few late-arriving edges don't trigger a full recomputation.
    """
    with temporary_scratch(new_edges.sparkSession) as persist_result:
        new_edges, edge_count = materialize_counted(new_edges)
        if not edge_count:
            return components
        merged = materialize(_compute_components(new_edges))
        return persist_result(
            _compose_merges(merged, components).union(
                merged.join(components, "node", "left_anti")
            )
        )


def _compute_components(materialized_edges: DataFrame) -> DataFrame:
    edges = materialized_edges
    edge_count = None
    merge_history = []
    while edge_count != 0:
        merge_history.append(
            materialize(_select_merge_targets(edges, salt=len(merge_history)))
        )
        edges, edge_count = materialize_counted(
            _contract_edges(edges, merge_history[-1])
        )
    # Compose the merges in reverse order to keep each join as small as that iteration's graph.
    return reduce(_compose_merges, reversed(merge_history))


def _select_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    if salt == 0:
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS node", "least(a, b) AS offer"
        )
        return candidates.groupBy("node").agg(F.min("offer").alias("component"))
    rank_exprs = ", ".join(
        f"struct(xxhash64({salt}, {endpoint}) AS rank, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({rank_exprs}) AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _compose_merges(later: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew_join(merges, later.toDF("component", "onward"), "component", "left")
    return joined.select("node", F.coalesce("onward", "component").alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = skew_join(edges, merges.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.where("new_a != new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
