"""K-core decomposition of a bipartite graph.

Trees and chains are pruned first, in a number of iterations logarithmic in their length.
Each remaining node then repeatedly takes the h-index of its neighbours' estimates, which decreases from the
degree to the core number (Lü, Zhou, Zhang and Stanley, Nature Communications 7, 2016).
"""

from itertools import count, cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.primitives.keyed import filter_by_keys, skew_join, union_all
from ledgerhound.sources.scratch import (
    materialize,
    materialize_counted,
    temporary_scratch,
)

_ENDPOINTS_SQL = (
    "inline(array(struct('a' AS side, a AS node), struct('b' AS side, b AS node)))"
)
_FOLD_AFTER_PASSES = 16


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``side, node, degree, core`` for each endpoint of the distinct edges ``a, b``. Side is ``a`` or ``b``."""
    with temporary_scratch(edges.sparkSession) as persist_result:
        edges = materialize(edges.withColumn("strand", F.monotonically_increasing_id()))
        degrees = (
            edges.selectExpr(_ENDPOINTS_SQL)
            .groupBy("side", "node")
            .agg(F.count("*").alias("degree"))
        )
        core_numbers = _converge_core_estimates(_prune_to_two_core(edges))
        return persist_result(
            degrees.join(core_numbers, ["side", "node"], "left").fillna({"core": 1})
        )


def _prune_to_two_core(edges: DataFrame) -> DataFrame:
    """Return the edges of the 2-core by repeatedly removing degree-1 nodes.

    The edges of a degree-2 node are kept or pruned together, so they are merged into one path (``strand``).
    Paths grow geometrically, and a path that ends in a leaf is pruned in a single step.
    """
    for salt in count():
        by_node = edges.selectExpr(_ENDPOINTS_SQL, "strand").groupBy("side", "node")
        node_stats = by_node.agg(
            F.count("*").alias("degree"),
            F.min("strand").alias("x"),
            F.max("strand").alias("y"),
        )
        path_ends = materialize(
            node_stats.where("degree = 1 OR (degree = 2 AND x != y)").selectExpr(
                "x", "y", "degree = 1 AS loose"
            )
        )
        if path_ends.where("loose").isEmpty():
            break
        merge_candidates = path_ends.selectExpr(
            "explode(array(x, y)) AS strand",
            f"if(xxhash64({salt}, x) < xxhash64({salt}, y), x, y) AS target",
            "loose",
        )
        path_updates = merge_candidates.groupBy("strand").agg(
            F.expr(f"min_by(target, xxhash64({salt}, target))").alias("target"),
            F.max("loose").alias("loose"),
        )
        remaining_edges = skew_join(edges, path_updates, "strand", "left").where(
            "loose IS NOT TRUE"
        )
        edges = materialize(
            remaining_edges.select(
                "a", "b", F.coalesce("target", "strand").alias("strand")
            )
        )
    return edges.drop("strand")


def _converge_core_estimates(edges: DataFrame) -> DataFrame:
    """Update the two sides' estimates alternately until convergence, and return ``side, node, core``.

    After each side's first iteration, only neighbours of nodes whose estimate just decreased are recomputed.
    Decreased estimates are appended to their side's log, where a node's minimum entry is its current estimate.
    """
    estimate_logs = {
        side: [materialize(edges.groupBy(side).agg(F.count("*").alias("core")))]
        for side in "ab"
    }
    for iteration, (side, other_side) in enumerate(cycle(["ba", "ab"])):
        active_edges = (
            edges
            if iteration < 2
            else materialize(
                filter_by_keys(
                    edges,
                    filter_by_keys(edges, estimate_logs[other_side][-1], [other_side]),
                    [side],
                )
            )
        )
        current_estimates, neighbour_estimates = (
            _get_min_estimates(
                filter_by_keys(
                    union_all(estimate_logs[endpoint]), active_edges, [endpoint]
                ),
                endpoint,
            )
            for endpoint in (side, other_side)
        )
        new_estimates = _h_index(active_edges, neighbour_estimates, side).join(
            current_estimates.toDF(side, "before"), side
        )
        updates, update_count = materialize_counted(
            new_estimates.where("core < before").drop("before")
        )
        if iteration and not update_count:
            break
        if len(estimate_logs[side]) > _FOLD_AFTER_PASSES:
            estimate_logs[side] = [
                materialize(_get_min_estimates(union_all(estimate_logs[side]), side))
            ]
        estimate_logs[side].append(updates)
    return union_all(
        _get_min_estimates(union_all(log), side).selectExpr(
            f"'{side}' AS side", f"{side} AS node", "core"
        )
        for side, log in estimate_logs.items()
    )


def _get_min_estimates(estimates: DataFrame, side: str) -> DataFrame:
    return estimates.groupBy(side).agg(F.min("core").alias("core"))


def _h_index(edges: DataFrame, neighbours: DataFrame, side: str) -> DataFrame:
    """For each node of ``side``, compute the largest h such that h neighbours have an estimate of at least h.

    The window runs over one row per distinct estimate, not per neighbour, so partitions stay small for
    high-degree nodes.
    """
    histogram = (
        skew_join(edges, neighbours, "a" if side == "b" else "b")
        .groupBy(side, "core")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(side).orderBy(F.desc("core"))
    )
    bounds = histogram.select(side, F.least("core", cumulative_count).alias("core"))
    return bounds.groupBy(side).agg(F.max("core").alias("core"))
