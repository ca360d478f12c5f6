"""Multi-source shortest paths with no distance limit.

Propagating distances between neighbours takes one Spark job per hop, so a long chain would need
thousands. Chains are therefore contracted first, by pointer doubling, and then traversed in one step.
Leaves are excluded until the end, as they would turn every node they are attached to into a junction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.primitives.keyed import mark_key_exists, skew_join, union_all
from ledgerhound.sources.scratch import materialize, materialize_all, temporary_scratch


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, distance, source`` for every node that can reach a source, breaking ties by lowest source.

    ``edges`` has the columns ``a, b, length``, with positive lengths and each pair of nodes at most once.
    ``sources`` has a ``node`` column with unique values.
    """
    with temporary_scratch(edges.sparkSession) as persist_result:
        distances = sources.selectExpr(
            "node", "struct(0L AS distance, node AS source) AS best", "true AS improved"
        )
        distances, edges = materialize_all(distances, edges)
        arcs = edges.selectExpr(
            "inline(array(struct(a AS node, b AS far), struct(b AS node, a AS far)))",
            "bigint(length) AS length",
        )
        leaves = materialize(_find_nodes_by_degree(arcs, 1, distances))
        non_leaf_arcs = skew_join(
            skew_join(arcs, leaves, "node", "left_anti"),
            leaves.toDF("far"),
            "far",
            "left_anti",
        )
        contracted_arcs = _contract_chains(materialize(non_leaf_arcs), distances)
        while not distances.where("improved").isEmpty():
            distances = materialize(_relax_arcs(distances, contracted_arcs))
        leaf_arcs = skew_join(arcs, leaves, "node", "left_semi")
        return persist_result(
            distances.unionByName(
                _compute_candidate_distances(distances, leaf_arcs)
            ).select("node", "best.*")
        )


def _find_nodes_by_degree(
    arcs: DataFrame, degree: int, sources: DataFrame
) -> DataFrame:
    """Return the non-source nodes with the given degree."""
    nodes = arcs.groupBy("node").count().where(F.col("count") == degree)
    return nodes.join(sources, "node", "left_anti").select("node")


def _compute_candidate_distances(distances: DataFrame, arcs: DataFrame) -> DataFrame:
    return skew_join(
        arcs, distances.selectExpr("node AS far", "best"), "far"
    ).selectExpr(
        "node",
        "struct(best.distance + length AS distance, best.source) AS best",
        "true AS improved",
    )


def _relax_arcs(distances: DataFrame, arcs: DataFrame) -> DataFrame:
    """Propagate newly improved distances to adjacent nodes, keeping the minimum per node."""
    propagated = _compute_candidate_distances(distances.where("improved"), arcs)
    # False sorts before true, so a candidate that ties with the current best isn't marked as improved.
    candidates = distances.withColumn("improved", F.lit(False)).unionByName(propagated)
    shortest = candidates.groupBy("node").agg(
        F.min(F.struct("best", "improved")).alias("winner")
    )
    return shortest.select("node", "winner.*")


def _contract_chains(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each outgoing arc to the first junction, leaf or source it reaches. Returns ``node, far, length``.

    While an arc is being extended, ``first`` is its first node after ``node`` and ``last`` its last node
    before ``far``. An inner node is a non-source node of degree 2.
    """
    inner_nodes = _find_nodes_by_degree(arcs, 2, sources)
    arcs = mark_key_exists(arcs, inner_nodes, ["node"], "from_inner")
    arcs = mark_key_exists(arcs, inner_nodes.toDF("far"), ["far"], "unfinished")
    arcs = materialize(arcs.withColumns({"first": F.col("far"), "last": F.col("node")}))

    is_chain_arc = F.col("from_inner") | F.col("unfinished")
    direct_arcs = arcs.where(~is_chain_arc)
    chain_arcs = arcs.where(is_chain_arc)
    # Each iteration finishes some arcs of every open chain. Arcs that never finish lie on a cycle with no source.
    previous_count = None
    while (unfinished_count := chain_arcs.where("unfinished").count()) not in (
        0,
        previous_count,
    ):
        chain_arcs = materialize(_double_arcs(chain_arcs))
        previous_count = unfinished_count
    return union_all([direct_arcs, chain_arcs.where("NOT unfinished")]).select(
        "node", "far", "length"
    )


def _double_arcs(arcs: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each unfinished arc by the next arc in the same direction."""
    next_arcs = arcs.where("from_inner").selectExpr(
        "node AS far", "struct(*) AS onward"
    )
    extended = (
        arcs.where("unfinished")
        .join(next_arcs, "far")
        .where("onward.first != last")
        .selectExpr(
            "node",
            "first",
            "from_inner",
            "onward.far",
            "onward.last",
            "onward.unfinished",
            "length + onward.length AS length",
        )
    )
    return arcs.where("NOT unfinished").unionByName(extended)
