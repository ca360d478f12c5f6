"""Tests for graph operators against hand-computed results, and for the jobs that persist the graph."""

from datetime import date, datetime
from itertools import product

import pytest

from ledgerhound.errors import DataQualityError
from ledgerhound.operators import charts, graph
from ledgerhound.operators.graph import EDGES, NODES, Graph, StoredGraph
from ledgerhound.plans.graph_store import export_graph
from ledgerhound.policy import SEVERITIES
from ledgerhound.queries import graph as queries
from ledgerhound.sources.formats import CSV
from ledgerhound.sources.tables import Folder, Frames
from ledgerhound.sources.warehouse import Warehouse
from tests.crashes import crash_at_commit
from tests.support import (
    assert_matches_sql,
    make_customer,
    make_device_link_tables,
    payment,
    collect_sorted_rows,
)


@pytest.fixture
def namesakes(bank) -> str:
    """Build a dataset with two customers named Ann, one sharing a device with Bo. One transaction has no device."""
    alerts = [
        ("l1", "t1", "Critical", datetime(2000, 12, 31)),
        ("l2", "t1", None, datetime(2022, 1, 1)),
        ("l3", "t2", "Moderate", datetime(2022, 1, 2)),
        ("l4", "t3", "High", datetime(2022, 1, 2)),
    ]
    table_overrides = {
        "customers": [
            make_customer("c1", name="Ann"),
            make_customer("c2", name="Ann"),
            make_customer("c3", name="Bo"),
        ]
    }
    return bank(
        **make_device_link_tables(
            [("c1", "d1"), ("c2", "d2"), ("c3", "d1"), ("c3", "d3")]
        )
        | table_overrides,
        bank_transactions=[
            payment("t1", 9000, device_id="d1", merchant="M1", location="NY"),
            payment("t2", 5000, merchant="M1", location="NY"),
            payment("t3", 7000, device_id="d2", merchant="M2", location="CA"),
        ],
        fraud_alerts=[
            dict(zip(("alert_id", "transaction_id", "severity", "created_at"), row))
            for row in alerts
        ],
    )


def test_disjoint_chains_produce_one_path_each(spark, bank):
    input_dir = bank(
        **make_device_link_tables((f"c{n}", f"d{n}") for n in range(3)),
        bank_transactions=[
            payment(
                f"t{n}",
                5000 + 2000 * n,
                device_id=f"d{n}",
                merchant=f"M{n}",
                location=f"L{n}",
            )
            for n in range(3)
        ],
        fraud_alerts=[
            {"alert_id": f"l{n}", "transaction_id": f"t{n}", "severity": SEVERITIES[n]}
            for n in range(3)
        ],
    )
    fraud_graph = Graph(Folder(spark, input_dir))
    assert (
        graph.all_vertices(fraud_graph).count(),
        graph.all_edges(fraud_graph).count(),
    ) == (12, 9)
    assert collect_sorted_rows(
        graph.alert_paths(fraud_graph), "customer_id", "severity"
    ) == list(zip(["c0", "c1", "c2"], SEVERITIES))
    assert collect_sorted_rows(charts.merchant_location_matrix(fraud_graph)) == [
        ("M0", 1, 0, 0),
        ("M1", 0, 1, 0),
        ("M2", 0, 0, 1),
    ]


def test_alerts_are_counted_once_per_device_user(spark, namesakes):
    fraud_graph = Graph(Folder(spark, namesakes))
    assert graph.alert_paths(fraud_graph).count() == 5
    assert graph.most_flagged_customers(fraud_graph).collect() == [
        ("Ann", 3),
        ("Bo", 2),
    ]
    assert collect_sorted_rows(graph.alert_distribution(fraud_graph)) == [
        ("Critical", 1),
        ("High", 1),
        (None, 1),
    ]
    assert charts.severity_counts(fraud_graph).collect() == [
        (1, "Moderate", 0),
        (2, "High", 1),
        (3, "Critical", 2),
    ]
    expected_daily_counts = [
        (date(2000, 12, 31), 2),
        (date(2022, 1, 1), 2),
        (date(2022, 1, 2), 1),
    ]
    assert (
        collect_sorted_rows(charts.daily_alert_trend(fraud_graph))
        == expected_daily_counts
    )
    assert collect_sorted_rows(
        charts.merchant_location_matrix(fraud_graph), "merchant", "CA", "NY"
    ) == [("M1", 0, 2), ("M2", 1, 0)]


def test_refresh_replaces_graph_atomically(spark, namesakes, awkward_bank, output):
    initial_counts = collect_sorted_rows(
        queries.refresh_graph(spark, awkward_bank, output)
    )
    with crash_at_commit(1):
        queries.refresh_graph(spark, namesakes, output)
    assert (
        collect_sorted_rows(graph.element_counts(StoredGraph(Warehouse(spark, output))))
        == initial_counts
    )

    queries.graph_load_and_report(spark, namesakes, output)
    warehouse = Warehouse(spark, output)
    assert_matches_sql(
        graph.all_vertices(StoredGraph(warehouse)), "graph_vertices", namesakes
    )
    assert_matches_sql(
        graph.all_edges(StoredGraph(warehouse)), "graph_edges", namesakes
    )
    assert collect_sorted_rows(warehouse["top_customers"]) == [("Ann", 3), ("Bo", 2)]


def test_incremental_update_recovers_from_crash_without_duplicate_nodes(
    spark, awkward_bank, output
):
    queries.refresh_graph(spark, awkward_bank, output)
    initial_dirs = Warehouse(spark, output).folders("Transaction")
    with crash_at_commit(1):
        queries.incremental_graph_update(spark, awkward_bank, output)
    assert_matches_sql(
        queries.incremental_graph_update(spark, awkward_bank, output),
        "incremental_graph_update",
        awkward_bank,
    )

    rerun_df = queries.incremental_graph_update(spark, awkward_bank, output)
    assert rerun_df.where(
        "transactions_before != transactions_after OR alerts_before != alerts_after"
    ).isEmpty()
    warehouse = Warehouse(spark, output)
    assert warehouse.folders("Transaction")[:1] == initial_dirs
    assert graph.find_dangling_endpoints(StoredGraph(warehouse)).isEmpty()


def test_export_preserves_special_characters_and_overwrites_previous_export(
    spark, bank, namesakes, output
):
    # Synthetic strings that exercise edge cases in the CSV writer and reader.
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\ufeff",
        "\x00",
        "🛒",
        "NULL",
        "",
    ]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=3)})
    input_dir = bank(
        devices=[
            {"device_id": text, "device_type": None, "ip_address": text}
            for text in texts
        ]
    )
    queries.graph_file_export(spark, namesakes, output)
    assert_matches_sql(
        queries.graph_file_export(spark, input_dir, output),
        "graph_file_export",
        input_dir,
    )

    export = Warehouse(spark, f"{output}/graph_export", CSV)
    assert export["Customer"].isEmpty()
    assert (
        spark.read.text(export.folders("USES")).first()[0]
        == ":START_ID(Customer),:END_ID(Device)"
    )


def test_export_with_dangling_edge_is_not_published(spark, namesakes, output):
    valid_graph = Graph(Folder(spark, namesakes))
    tables = {node.label: valid_graph.nodes(node) for node in NODES} | {
        edge.label: valid_graph.edges(edge) for edge in EDGES
    }
    tables["Customer"] = tables["Customer"].where("name != 'Bo'")
    with pytest.raises(DataQualityError, match="c3"):
        export_graph(spark, StoredGraph(Frames(**tables)), output)
    assert "Device" not in Warehouse(spark, output, CSV)
