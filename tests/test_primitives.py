"""Tests comparing the primitives with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, count
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhound.primitives import components, cores, distances
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.primitives.ordered import (
    SALT,
    SLICE,
    UNSALTED,
    assign_row_numbers,
    with_running_aggregates,
    slice_by_quantiles,
)
from ledgerhound.primitives.pairs import tiled_join, generate_tiled_pairs
from ledgerhound.primitives.timeline import (
    find_successors_within_span,
    with_trailing_sums,
    sessionize,
)
from ledgerhound.queries.network import dense_sharing_cores
from ledgerhound.sources.scratch import materialize
from tests import support
from tests.support import assert_same_rows, collect_sorted_rows

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

EVENT_SCHEMA = "id long, key string, at long, value long"
events = st.lists(
    st.tuples(st.sampled_from("aab"), st.integers(-60, 60), st.integers(-9, 9)),
    min_size=40,
).map(lambda rows: [(event_id, *row) for event_id, row in enumerate(rows)])


@few_examples
@given(events, st.booleans())
def test_running_aggregates_accumulate_across_slices(spark, rows, strict):
    sliced_df = slice_by_quantiles(
        spark.createDataFrame(rows, EVENT_SCHEMA), "at", "id"
    )
    result_df = with_running_aggregates(
        sliced_df,
        ["key"],
        ["at"],
        sums={"sum": F.col("value")},
        maxima={"max": F.col("value")},
        strict=strict,
    )
    window_values = {
        n: [v for _, k, t, v in rows if k == key and t <= event_time - strict]
        for n, key, event_time, _ in rows
    }
    assert_same_rows(
        result_df.select("id", "sum", "max"),
        [(n, sum(v), max(v, default=None)) for n, v in window_values.items()],
    )


@few_examples
@given(events, st.integers(1, 9))
def test_lookback_windows_cross_time_bucket_boundaries(spark, rows, span):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert_same_rows(
        with_trailing_sums(df, ["key"], "at", span, {"sum": F.col("value")}).select(
            "id", "sum"
        ),
        [
            (
                n,
                sum(
                    v
                    for _, k, t, v in rows
                    if k == key and event_time - span <= t <= event_time
                ),
            )
            for n, key, event_time, _ in rows
        ],
    )
    sorted_events = sorted((key, event_time, n) for n, key, event_time, _ in rows)
    assert_same_rows(
        find_successors_within_span(df, ["key"], ["at", "id"], span, ["id"]).selectExpr(
            "previous.id AS before", "id"
        ),
        [
            (a[2], b[2])
            for a, b in zip(sorted_events, sorted_events[1:])
            if a[0] == b[0] and b[1] - a[1] <= span
        ],
    )


@few_examples
@given(events, st.integers(1, 9))
def test_sessions_split_on_inactivity_gap(spark, rows, gap):
    session_starts, previous = {}, None
    for key, event_time in sorted(
        {(key, event_time) for _, key, event_time, _ in rows}
    ):
        session_starts[key, event_time] = (
            session_starts[previous]
            if previous and previous[0] == key and event_time - previous[1] < gap
            else event_time
        )
        previous = key, event_time
    sessions_df = sessionize(
        spark.createDataFrame(rows, EVENT_SCHEMA), ["key"], "at", "at", gap
    )
    assert_same_rows(
        sessions_df.select("id", "session"),
        [(n, session_starts[key, event_time]) for n, key, event_time, _ in rows],
    )


def test_skewed_timestamps_get_balanced_slices_and_contiguous_row_numbers(spark):
    df = spark.range(6000).selectExpr("id", "if(id < 4000, id, id * id * id) AS at")
    sliced_df = slice_by_quantiles(df, "at")
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE).count().collect()) < 6000 / 12
    )
    numbered_df, row_count = assign_row_numbers(sliced_df, ["at"], "place")
    assert row_count == 6000 and numbered_df.where("place != id").isEmpty()


@pytest.mark.parametrize("strict", [False, True])
def test_hot_timestamp_is_salted_and_ties_are_preserved(spark, strict):
    df = spark.range(6000).selectExpr(
        "id", "'hot' AS key", "if(id BETWEEN 2000 AND 3999, 2000, id) AS at"
    )
    sliced_df = slice_by_quantiles(df, "at", "id")
    assert (
        max(row["count"] for row in sliced_df.groupBy(SLICE, SALT).count().collect())
        < 6000 / 12
    )
    totals_df = with_running_aggregates(
        sliced_df,
        ["key"],
        ["at"],
        sums={"rows": F.lit(1)},
        maxima={"last": F.col("id")},
        strict=strict,
    )
    expected = [
        (2000 if strict else 4000) if 2000 <= n < 4000 else n + (not strict)
        for n in range(6000)
    ]
    assert collect_sorted_rows(totals_df, "id", "rows", "last") == [
        (n, k, k - 1 if k else None) for n, k in enumerate(expected)
    ]


@pytest.mark.parametrize("strict", [False, True])
def test_only_hot_keys_are_sliced_and_aggregates_match_window_functions(spark, strict):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 9 THEN string(id % 1999) END AS key"
    )
    df = spark.range(6000).selectExpr(
        "id", key_expr, "if(id BETWEEN 1000 AND 3999, 1000, id) AS at"
    )
    sliced_df = slice_by_quantiles(df, "at", "id", per="key")
    assert collect_sorted_rows(
        sliced_df.where(F.col(SLICE) != UNSALTED).groupBy("key").count()
    ) == [("hot", 2000)]
    assert (
        max(
            row["count"]
            for row in sliced_df.groupBy("key", SLICE, SALT).count().collect()
        )
        < 2000 / 12
    )
    totals_df = with_running_aggregates(
        sliced_df,
        ["key"],
        ["at"],
        sums={"sum": F.col("id")},
        maxima={"max": F.col("id")},
        strict=strict,
    )
    window_clause = f"OVER (PARTITION BY key ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND {int(strict)} PRECEDING)"
    expected_df = df.dropna().selectExpr(
        "id", f"coalesce(sum(id) {window_clause}, 0)", f"max(id) {window_clause}"
    )
    assert collect_sorted_rows(totals_df, "id", "sum", "max") == collect_sorted_rows(
        expected_df
    )


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with support.settings(spark, skew_conf):
        df = spark.range(60_000).selectExpr(
            "if(id % 3 = 0, 0, id % 999) AS key", "md5(string(id)) AS text"
        )
        joined_df = (
            skew_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("text"), F.max("count"))
        )
        joined_df.collect()
        assert "skew=true" in support.get_query_plan(joined_df)


def test_tiling_generates_each_pair_exactly_once(spark):
    groups = {"kiosk": range(23), "home": (1, 2), "alone": (3,)}
    df = spark.createDataFrame(
        [(key, n) for key, members in groups.items() for n in members],
        "key string, n int",
    )
    assert_same_rows(
        generate_tiled_pairs(df, ["key"], "n", tile_size=4).selectExpr(
            "key", "a.n AS a", "b.n AS b"
        ),
        [
            (key, *pair)
            for key, members in groups.items()
            for pair in combinations(members, 2)
        ],
    )


def generate_graph_edges(seed: int) -> list[tuple[int, int]]:
    """Generate edges for a sparse random graph with an attached 300-node chain and two disconnected cycles."""
    rng = Random(seed)
    edges = {tuple(sorted(rng.sample(range(100), 2))) for _ in range(110)}
    edges |= {(n, n + 1) for n in range(99, 399)}
    edges |= {
        (start + n, start + (n + 1) % 9) for start in (400, 500) for n in range(9)
    }
    return sorted(edges)


def reference_shortest_paths(edges, sources) -> dict[int, tuple[int, int]]:
    nearest = {source: (0, source) for source in sources}
    changed = True
    while changed:
        changed = False
        for a, b, length in [
            *edges,
            *((b, a, length) for a, b, length in reversed(edges)),
        ]:
            if a in nearest and (
                candidate := (nearest[a][0] + length, nearest[a][1])
            ) < nearest.get(b, (10**9,)):
                nearest[b], changed = candidate, True
    return nearest


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per intermediate result materialized by the graph algorithms."""
    materialize_calls = []
    for module in (components, cores, distances):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialize_calls.append(1) or materialize(df),
        )
    return materialize_calls


def test_connected_components_converge_quickly_on_long_chain(spark, passes):
    edges = generate_graph_edges(1)
    nodes_by_component = defaultdict(set)
    for node, component in components.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes
        == set(reference_shortest_paths([(*edge, 1) for edge in edges], [component_id]))
        for component_id, nodes in nodes_by_component.items()
    )
    assert len(passes) < 30


def test_incremental_edges_merge_components_and_add_new_nodes(spark):
    components_df = spark.createDataFrame(
        [(1, 2), (2, 2), (3, 3), (4, 3), (5, 5), (6, 5)], "node int, component int"
    )
    new_edges_df = spark.createDataFrame(
        [(2, 7), (7, 3), (7, 3), (8, 9)], "a int, b int"
    )
    merged_df = (
        components.merge_components(components_df, new_edges_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    actual = sorted(
        sorted(nodes)
        for component_id, nodes in merged_df.collect()
        if component_id in nodes
    )
    assert actual == [[1, 2, 3, 4, 7], [5, 6], [8, 9]]
    assert collect_sorted_rows(
        components.merge_components(components_df, new_edges_df.limit(0))
    ) == collect_sorted_rows(components_df)


def test_shortest_paths_converge_quickly_on_long_chain(spark, passes):
    edges = [(a, b, 1 + (a * b) % 2) for a, b in generate_graph_edges(2)]
    sources = [3, 50, 51, 340, 350, 404, 999]
    nearest_df = distances.find_nearest_sources(
        spark.createDataFrame(edges, "a int, b int, length int"),
        spark.createDataFrame(zip(sources), "node int"),
    )
    assert_same_rows(
        nearest_df,
        [
            (node, *nearest)
            for node, nearest in reference_shortest_paths(edges, sources).items()
        ],
    )
    assert len(passes) < 30


def reference_core_decomposition(edges: list[tuple]) -> list[tuple]:
    """Return ``(side, node, degree, core)`` tuples by iteratively removing nodes of degree below k, for each k."""
    edges = [(("a", a), ("b", b)) for a, b in edges]
    degrees, core_numbers = Counter(node for edge in edges for node in edge), {}
    for k in count(1):
        while (
            current_degrees := Counter(node for edge in edges for node in edge)
        ) and min(current_degrees.values()) < k:
            edges = [
                edge
                for edge in edges
                if all(current_degrees[node] >= k for node in edge)
            ]
        if not edges:
            return [
                (*node, degree, core_numbers[node]) for node, degree in degrees.items()
            ]
        core_numbers |= dict.fromkeys(current_degrees, k)


def test_core_numbers_converge_quickly_on_long_chain(spark, passes):
    rng = Random(3)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(110)}
    edges |= {(a, b) for a in range(5) for b in range(5)}
    edges |= {(n, n + step) for n in range(39, 190) for step in (0, 1)}
    edges |= {(300 + n, 300 + (n + step) % 30) for n in range(30) for step in (0, 1)}
    assert_same_rows(
        cores.compute_core_numbers(
            spark.createDataFrame(sorted(edges), "a int, b int")
        ),
        reference_core_decomposition(edges),
    )
    assert len(passes) < 45


def test_later_core_iterations_skip_converged_subgraphs(spark, monkeypatch):
    input_row_counts = []
    original_h_index = cores._h_index
    monkeypatch.setattr(cores, "_FOLD_AFTER_PASSES", 1)
    monkeypatch.setattr(
        cores,
        "_h_index",
        lambda *args: (
            input_row_counts.append(args[0].count()),
            original_h_index(*args),
        )[1],
    )
    converged_edges = {(a, b) for a in range(100, 120) for b in range(100, 120)}
    active_edges = {(n, n + step) for n in range(7) for step in range(3)}
    edges = converged_edges | active_edges
    assert_same_rows(
        cores.compute_core_numbers(
            spark.createDataFrame(sorted(edges), "a int, b int")
        ),
        reference_core_decomposition(edges),
    )
    assert len(input_row_counts) > 3 and max(input_row_counts[2:]) < len(active_edges)


@pytest.mark.parametrize(
    "folder", ["sample_bank", "awkward_bank", "empty_bank"], indirect=True
)
def test_device_sharing_core_numbers_match_reference(spark, folder):
    valid_links_sql = "FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)"
    node_types = {"a": "Customer", "b": "Device"}
    expected = [
        (node_types[side], *rest)
        for side, *rest in reference_core_decomposition(
            support.connect_duckdb(folder).sql(valid_links_sql).fetchall()
        )
    ]
    assert_same_rows(dense_sharing_cores(spark, folder), expected)


def test_shortest_paths_converge_quickly_on_long_chain_with_leaves(spark, monkeypatch):
    materialize_counter = count()
    monkeypatch.setattr(
        distances,
        "materialize",
        lambda df: (next(materialize_counter), materialize(df))[1],
    )
    edges = [
        (customer_id, f"d{n}", 1)
        for n in range(500)
        for customer_id in (f"c{n}", f"c{n + 1}", f"leaf{n}")
    ]
    edges = spark.createDataFrame(edges, "a string, b string, length int")
    distance_by_node = dict(
        collect_sorted_rows(
            distances.find_nearest_sources(edges, spark.sql("SELECT 'c0' AS node")),
            "node",
            "distance",
        )
    )
    assert (
        len(distance_by_node),
        distance_by_node["c500"],
        distance_by_node["leaf250"],
    ) == (1501, 1000, 502) and next(materialize_counter) < 30


def test_tiled_join_distributes_hot_key_fan_out_across_partitions(spark):
    left_df, right_df = (
        spark.range(601).selectExpr("id DIV 600 AS key", f"id AS {name}")
        for name in ("row", "member")
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with support.settings(spark, shuffle_conf):
        joined_pdf = (
            tiled_join(left_df, right_df, "key", "member")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (
        len(joined_pdf)
        == len(joined_pdf.drop_duplicates(["row", "member"]))
        == 600 * 600 + 1
    )
    assert joined_pdf.task.value_counts().max() < len(joined_pdf) / 5
