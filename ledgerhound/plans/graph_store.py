"""Jobs that load, extend, export and report on a stored graph. Nodes and edges are always committed atomically."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.functions.tiers import is_high_amount
from ledgerhound.operators import charts
from ledgerhound.operators import graph as graphs
from ledgerhound.operators.detection import build_alerts
from ledgerhound.operators.graph import (
    ALERT,
    CUSTOMER,
    DEVICE,
    EDGES,
    NODES,
    TRANSACTION,
    TRIGGERED,
    USED_IN,
    USES,
)
from ledgerhound.operators.integrity import require_empty
from ledgerhound.operators.validation import filter_complete_payments
from ledgerhound.primitives.keyed import get_first_per_key, filter_by_keys, union_all
from ledgerhound.sources.formats import CSV
from ledgerhound.sources.scratch import temporary_scratch
from ledgerhound.sources.tables import Frames, Tables
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse

# Maps each graph report to its two key columns and its total column.
_REPORT_COLUMNS = {
    "top_customers": ("name", "NULL", "alerts"),
    "distribution": ("severity", "NULL", "count"),
    "severity_chart": ("severity", "NULL", "count"),
    "daily_chart": ("date", "NULL", "count"),
    "heatmap_chart": ("merchant", "location", "alert_count"),
}


def refresh_graph(
    store: Warehouse,
    tables: Tables,
    with_customers: bool = True,
    alerted: DataFrame | None = None,
) -> graphs.StoredGraph:
    """Overwrite the stored graph with one built from ``tables``.

    Pass materialized ``alerted_payments`` as ``alerted`` to skip the alert-transaction join in the load and reports.
    """
    graph = graphs.Graph(tables, alerted)
    graph_tables = {
        node.label: graph.nodes(node) for node in (DEVICE, TRANSACTION, ALERT)
    }
    if with_customers:
        graph_tables |= {
            CUSTOMER.label: graph.nodes(CUSTOMER),
            USES.label: graph.edges(USES),
        }
    with store.change() as txn:
        txn.replace_all(_build_incoming_edges(txn.replace_all(graph_tables)))
    return graphs.StoredGraph(store.snapshot(), alerted)


def extend_graph(
    store: Warehouse, feed: DataFrame, transactions: DataFrame, run_time: datetime
) -> graphs.StoredGraph:
    """Append the feed's payments on known devices, with alerts for high amounts, leaving existing data unchanged.

    Keeps the first valid record per payment, and skips payments already in ``transactions`` or the graph.
    """
    keys = ["transaction_id"]
    complete_payments = filter_complete_payments(feed)
    payments = get_first_per_key(
        complete_payments.join(store[DEVICE.label], "device_id", "left_semi"),
        keys,
        "delivery_id",
    )
    for existing in (transactions, store[TRANSACTION.label]):
        payments = payments.join(
            filter_by_keys(existing, complete_payments, keys), keys, "left_anti"
        )
    with store.change() as txn:
        new_transactions = txn.append(
            TRANSACTION.label, graphs.as_nodes(payments, TRANSACTION)
        )
        alerts = graphs.as_nodes(
            build_alerts(new_transactions.where(is_high_amount()), run_time), ALERT
        )
        txn.append_all(
            {ALERT.label: alerts}
            | _build_incoming_edges(
                {TRANSACTION.label: new_transactions, ALERT.label: alerts}
            )
        )
    return graphs.StoredGraph(store.snapshot())


def _build_incoming_edges(nodes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        edge.label: graphs.as_edges(nodes[edge.end.label], edge)
        for edge in (USED_IN, TRIGGERED)
    }


def write_reports(store: Warehouse) -> DataFrame:
    """Write the five graph reports and return their union as ``report, key_1, key_2, total``."""
    with temporary_scratch(store.spark), store.change() as txn:
        graph = graphs.StoredGraph(txn)
        reports = txn.replace_all(
            {
                "top_customers": graphs.most_flagged_customers(graph),
                "distribution": graphs.alert_distribution(graph),
                "severity_chart": charts.severity_counts(graph),
                "daily_chart": charts.daily_alert_trend(graph),
                "heatmap_chart": charts.heatmap_cells(graph).where("alert_count > 0"),
            }
        )
    return union_all(
        reports[name].selectExpr(
            f"'{name}' AS report",
            f"string({key_1}) AS key_1",
            f"string({key_2}) AS key_2",
            f"{total} AS total",
        )
        for name, (key_1, key_2, total) in _REPORT_COLUMNS.items()
    )


def export_graph(
    spark: SparkSession, graph: graphs.Graph, output_dir: str
) -> graphs.StoredGraph:
    """Write CSV files for bulk import into a graph database, overwriting any earlier export in ``output_dir``.

    Headers mark the id, start and end columns, as in ``customer_id:ID(Customer)``. The files are read back and
    committed only if both endpoints of every edge exist. Returns the graph read from the export.
    """
    export_tables = {}
    for node in NODES:
        nodes = graph.nodes(node).select(node.key, *node.properties)
        export_tables[node.label] = nodes.withColumnRenamed(
            node.key, f"{node.key}:ID({node.label})"
        )
    for edge in EDGES:
        export_tables[edge.label] = graph.edges(edge).toDF(
            f":START_ID({edge.start.label})", f":END_ID({edge.end.label})"
        )
    with Warehouse(spark, output_dir, CSV).change() as txn:
        txn.replace_all(export_tables)
        exported = _read_export(txn)
        require_empty(
            graphs.find_dangling_endpoints(exported),
            "an exported edge lacks one of its ends",
        )
    return exported


def _read_export(txn: WriteTransaction) -> graphs.StoredGraph:
    nodes = {
        node.label: txn[node.label].toDF(node.key, *node.properties) for node in NODES
    }
    edges = {edge.label: txn[edge.label].toDF("src", "dst") for edge in EDGES}
    return graphs.StoredGraph(Frames(**nodes, **edges))
