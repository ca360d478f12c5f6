"""Queries and chart data for the graph of customers, devices, transactions and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import charts, graph
from ledgerhound.operators.graph import TRANSACTION, Graph, StoredGraph
from ledgerhound.plans import graph_store
from ledgerhound.queries.common import RUN_TIME, load_current_tables, open_warehouse
from ledgerhound.sources.scratch import new_scratch_folder


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer, device, transaction and alert nodes with their properties."""
    return graph.all_vertices(Graph(load_current_tables(spark, data_dir)))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the USES, USED_IN and TRIGGERED edges."""
    return graph.all_edges(Graph(load_current_tables(spark, data_dir)))


def graph_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links, transactions and alerts dropped during the graph load, with the reason for each."""
    return graph.find_dropped_records(load_current_tables(spark, data_dir))


def alert_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each alert back through its transaction and device to every user of that device."""
    return graph.alert_paths(Graph(load_current_tables(spark, data_dir)))


def alert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the severity, time, amount, merchant and location of every path from a customer to an alert."""
    return graph.alert_facts(Graph(load_current_tables(spark, data_dir)))


def most_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer names by number of alerts reachable through their devices."""
    return graph.most_flagged_customers(Graph(load_current_tables(spark, data_dir)))


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts in the graph per severity."""
    return graph.alert_distribution(Graph(load_current_tables(spark, data_dir)))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths to Moderate, High and Critical alerts, for a bar chart."""
    return charts.severity_counts(Graph(load_current_tables(spark, data_dir)))


def daily_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths to alerts per day, for a line chart."""
    return charts.daily_alert_trend(Graph(load_current_tables(spark, data_dir)))


def merchant_location_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths to alerts for every combination of merchant and location, for a heat map."""
    return charts.merchant_location_grid(Graph(load_current_tables(spark, data_dir)))


def merchant_location_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map counts in wide format, with a row per merchant and a column per location."""
    return charts.merchant_location_matrix(Graph(load_current_tables(spark, data_dir)))


def refresh_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the stored graph, and return counts by node and edge type."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return graph.element_counts(
        graph_store.refresh_graph(
            warehouse, load_current_tables(spark, data_dir, output_dir)
        )
    )


def graph_load_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the stored graph, then write and return its top customers, severities and three charts."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    graph_store.refresh_graph(
        warehouse, load_current_tables(spark, data_dir, output_dir)
    )
    return graph_store.write_reports(warehouse)


def incremental_graph_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Incrementally load the feed into the stored graph, and return per-device reachability before and after."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    tables = load_current_tables(spark, data_dir, output_dir)
    if TRANSACTION.label not in warehouse:
        graph_store.refresh_graph(warehouse, tables, with_customers=False)
    graph_before = StoredGraph(warehouse.snapshot())
    graph_after = graph_store.extend_graph(
        warehouse, tables.transaction_feed, tables.bank_transactions, run_time
    )
    return graph.growth_per_device(graph_before, graph_after)


def graph_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph as CSV files for bulk import, and return every property as read back from the files."""
    export_dir = f"{output_dir or new_scratch_folder(spark)}/graph_export"
    tables = load_current_tables(spark, data_dir, output_dir)
    return graph.property_values(
        graph_store.export_graph(spark, Graph(tables), export_dir)
    )
