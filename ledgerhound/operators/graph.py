"""The property graph ``Customer -USES-> Device -USED_IN-> Transaction -TRIGGERED-> Alert``.

The graph attributes an alert to every user of the device rather than to the payer. Orphan rows and their
descendants are excluded from the graph.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.parsing import to_canonical_string
from ledgerhound.functions.text import key_to_string
from ledgerhound.primitives.keyed import (
    filter_join_candidates,
    mark_key_exists,
    skew_join,
    sparse_join,
    union_all,
)
from ledgerhound.primitives.pairs import tiled_join
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables


@dataclass(frozen=True)
class NodeType:
    """A node type's label, key column and property columns."""

    label: str
    key: str
    properties: tuple[str, ...]


@dataclass(frozen=True)
class EdgeType:
    """A directed edge type's label and its source and destination node types."""

    label: str
    start: NodeType
    end: NodeType


CUSTOMER = NodeType("Customer", "customer_id", ("name", "email"))
DEVICE = NodeType("Device", "device_id", ("device_type", "ip_address"))
TRANSACTION = NodeType(
    "Transaction", "transaction_id", ("amount", "merchant", "location", "timestamp")
)
ALERT = NodeType("Alert", "alert_id", ("severity", "description", "created_at"))
NODES = (CUSTOMER, DEVICE, TRANSACTION, ALERT)

USES = EdgeType("USES", CUSTOMER, DEVICE)
USED_IN = EdgeType("USED_IN", DEVICE, TRANSACTION)
TRIGGERED = EdgeType("TRIGGERED", TRANSACTION, ALERT)
EDGES = (USES, USED_IN, TRIGGERED)

_PARENT = {TRANSACTION: DEVICE, ALERT: TRANSACTION}


def as_nodes(df: DataFrame, node: NodeType, keeping: Sequence[str] = ()) -> DataFrame:
    """Select a node type's columns, plus the additional columns in ``keeping``.

    Transactions and alerts have exactly one incoming edge and store their parent's id, so traversals
    avoid joining the two largest edge tables.
    """
    parent_key = [_PARENT[node].key] if node in _PARENT else []
    return df.select(node.key, *parent_key, *node.properties, *keeping)


def as_edges(df: DataFrame, edge: EdgeType) -> DataFrame:
    """Select an edge type's endpoint ids as ``src, dst``."""
    return df.selectExpr(f"{edge.start.key} AS src", f"{edge.end.key} AS dst")


def _links_of_known_customers(tables: Tables) -> DataFrame:
    return tables.customer_devices.join(tables.customers, "customer_id", "left_semi")


def get_valid_links(tables: Tables) -> DataFrame:
    """Return the ``customer_devices`` rows whose customer and device both exist."""
    links = skew_join(
        _links_of_known_customers(tables), tables.devices, "device_id", "left_semi"
    )
    return links.select("customer_id", "device_id")


def count_users_per_device(links: DataFrame) -> DataFrame:
    """Return ``device_id, users`` for every linked device."""
    return links.groupBy("device_id").agg(F.count("*").alias("users"))


def _count_valid_users_per_device(tables: Tables) -> DataFrame:
    """Count users before joining devices: id-only rows for a hot key (e.g. a kiosk) compress too well for skew detection."""
    return count_users_per_device(_links_of_known_customers(tables)).join(
        tables.devices.select("device_id"), "device_id"
    )


def get_valid_links_with_user_counts(tables: Tables) -> DataFrame:
    """Return valid links, each with its device's count of valid ``users``."""
    return skew_join(
        _links_of_known_customers(tables),
        _count_valid_users_per_device(tables),
        "device_id",
    )


def _join_transactions(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    return alerts.join(
        filter_join_candidates(transactions, alerts, ["transaction_id"]),
        "transaction_id",
    )


def alerted_payments(tables: Tables, keeping: Sequence[str] = ()) -> DataFrame:
    """Join each alert to its transaction, including the additional transaction columns in ``keeping``."""
    payments = as_nodes(tables.bank_transactions, TRANSACTION, keeping)
    return _join_transactions(as_nodes(tables.fraud_alerts, ALERT), payments)


class Graph:
    """A graph derived from the stored tables. Pass ``alerted`` to reuse a materialized ``alerted_payments`` result."""

    def __init__(self, tables: Tables, alerted: DataFrame | None = None):
        self._tables = tables
        self._alerted = alerted

    def nodes(self, node: NodeType) -> DataFrame:
        """Return the nodes of the given type."""
        if node in (CUSTOMER, DEVICE):
            return as_nodes(
                self._tables.customers if node == CUSTOMER else self._tables.devices,
                node,
            )
        df = self._tables.bank_transactions if node == TRANSACTION else self.alerted
        return as_nodes(self._on_devices(df), node)

    def _on_devices(self, payments: DataFrame) -> DataFrame:
        """Emulate an inner join with devices by looking up only missing and duplicate device ids."""
        joined = sparse_join(
            payments.where("device_id IS NOT NULL"),
            self._irregular_devices,
            ["device_id"],
            "left",
        )
        return joined.withColumn(
            "_copy", F.expr("explode(array_repeat(0, int(coalesce(listed, 1))))")
        )

    @cached_property
    def _irregular_devices(self) -> DataFrame:
        """``device_id, listed`` for ids that are missing from or duplicated in the devices table."""
        referenced_ids = self._tables.bank_transactions.selectExpr(
            "device_id", "0 AS listed"
        )
        all_ids = referenced_ids.union(
            self._tables.devices.selectExpr("device_id", "1 AS listed")
        ).dropna()
        return materialize(
            all_ids.groupBy("device_id")
            .agg(F.sum("listed").alias("listed"))
            .where("listed != 1")
        )

    def edges(self, edge: EdgeType) -> DataFrame:
        """Return ``src, dst`` for the edges of the given type."""
        return as_edges(
            get_valid_links(self._tables) if edge == USES else self.nodes(edge.end),
            edge,
        )

    @cached_property
    def uses(self) -> DataFrame:
        """``customer_id, device_id`` of every USES edge."""
        return self.edges(USES).toDF("customer_id", "device_id")

    @cached_property
    def users(self) -> DataFrame:
        """``device_id, users``: the number of USES edges for each device with at least one."""
        return _count_valid_users_per_device(self._tables)

    @cached_property
    def alerted(self) -> DataFrame:
        """Alerts joined to their transactions. Unknown devices are left for downstream joins to filter out."""
        return (
            alerted_payments(self._tables) if self._alerted is None else self._alerted
        )


class StoredGraph(Graph):
    """A persisted graph with one table per node and edge type, named by its label."""

    def nodes(self, node: NodeType) -> DataFrame:
        return self._tables[node.label]

    def edges(self, edge: EdgeType) -> DataFrame:
        return self._tables[edge.label]

    @cached_property
    def users(self) -> DataFrame:
        return count_users_per_device(self.uses)

    @cached_property
    def alerted(self) -> DataFrame:
        """Alerts joined to transactions, materialized once because every report needs this join with the largest table.

        The join used to load the graph yields the same paths and can be reused, unless duplicate ids caused fan-out.
        """
        alerts = self.nodes(ALERT)
        if (
            self._alerted is not None
            and alerts.groupBy(ALERT.key).count().where("count > 1").isEmpty()
        ):
            return self._alerted
        return materialize(_join_transactions(alerts, self.nodes(TRANSACTION)))


def all_vertices(graph: Graph) -> DataFrame:
    """Return ``label, id`` and the properties of every node. Properties of other node types are null."""
    vertices = None
    for node in NODES:
        df = graph.nodes(node).selectExpr(
            f"'{node.label}' AS label", f"{node.key} AS id", *node.properties
        )
        vertices = (
            df
            if vertices is None
            else vertices.unionByName(df, allowMissingColumns=True)
        )
    return vertices


def all_edges(graph: Graph) -> DataFrame:
    """Return ``src, dst, relationship`` for every edge."""
    return union_all(
        graph.edges(edge).withColumn("relationship", F.lit(edge.label))
        for edge in EDGES
    )


def property_values(graph: Graph) -> DataFrame:
    """Unpivot all node properties to ``label, id, property, value``, with string values and nulls included."""

    def unpivot_properties(node: NodeType) -> DataFrame:
        df = graph.nodes(node)
        dtypes = dict(df.dtypes)
        string_cols = [
            to_canonical_string(F.col(name), dtypes[name]).alias(name)
            for name in node.properties
        ]
        labelled = df.select(
            F.lit(node.label).alias("label"), F.col(node.key).alias("id"), *string_cols
        )
        return labelled.unpivot(
            ["label", "id"], list(node.properties), "property", "value"
        )

    return union_all(map(unpivot_properties, NODES))


def element_counts(graph: Graph) -> DataFrame:
    """Return the ``total`` per node and edge type, plus distinct source and target counts for edges."""
    node_counts = [
        graph.nodes(node).selectExpr(
            f"'{node.label}' AS element",
            "'node' AS kind",
            "count(*) AS total",
            "bigint(NULL) AS sources",
            "bigint(NULL) AS targets",
        )
        for node in NODES
    ]
    edge_counts = [
        graph.edges(edge).selectExpr(
            f"'{edge.label}' AS element",
            "'edge' AS kind",
            "count(*) AS total",
            "count(DISTINCT src) AS sources",
            "count(DISTINCT dst) AS targets",
        )
        for edge in EDGES
    ]
    return union_all(node_counts + edge_counts)


def find_dangling_endpoints(graph: Graph) -> DataFrame:
    """Return ``relationship, id`` for each edge endpoint with no matching node. A valid graph has none."""
    return union_all(
        graph.edges(edge)
        .selectExpr(f"{endpoint_col} AS id")
        .distinct()
        .join(graph.nodes(node).selectExpr(f"{node.key} AS id"), "id", "left_anti")
        .withColumn("relationship", F.lit(edge.label))
        for edge in EDGES
        for endpoint_col, node in (("src", edge.start), ("dst", edge.end))
    )


def alert_paths(graph: Graph) -> DataFrame:
    """Return every path from a customer to an alert. A device with m users and n alerts produces m * n rows."""
    users = graph.uses.join(graph.nodes(CUSTOMER), "customer_id").join(
        graph.nodes(DEVICE), "device_id"
    )
    paths = tiled_join(graph.alerted, users, "device_id", "customer_id")
    return paths.select(
        *(column for node in NODES for column in (node.key, *node.properties))
    )


def alert_facts(graph: Graph) -> DataFrame:
    """Return the chart columns for each path: alert severity and time, and payment amount, merchant and location."""
    paths = tiled_join(graph.alerted, graph.uses, "device_id", "customer_id")
    return paths.select("severity", "created_at", "amount", "merchant", "location")


def _alerts_per_device(graph: Graph, *group_cols: Column | str) -> DataFrame:
    return graph.alerted.groupBy("device_id", *group_cols).agg(
        F.count("*").alias("alerts")
    )


def path_counts(graph: Graph, *group_cols: Column | str) -> DataFrame:
    """Count paths by ``group_cols``, multiplying alerts by users per device to avoid enumerating the paths."""
    alerts = _alerts_per_device(graph, *group_cols)
    joined = skew_join(alerts, graph.users, "device_id")
    return joined.groupBy(*alerts.drop("device_id", "alerts").columns).agg(
        F.expr("sum(alerts * users) AS count")
    )


def most_flagged_customers(graph: Graph, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` names by path count, breaking ties by name. Customers with the same name are combined."""
    link_alerts = skew_join(graph.uses, _alerts_per_device(graph), "device_id")
    by_name = link_alerts.join(graph.nodes(CUSTOMER), "customer_id").groupBy("name")
    return (
        by_name.agg(F.sum("alerts").alias("alerts"))
        .orderBy(F.desc("alerts"), "name")
        .limit(top_n)
    )


def alert_distribution(graph: Graph) -> DataFrame:
    """Count the graph's alerts by severity. Each alert counts once, even if its device has no users."""
    device_alerts = skew_join(
        _alerts_per_device(graph, "severity"), graph.nodes(DEVICE), "device_id"
    )
    return device_alerts.groupBy("severity").agg(F.sum("alerts").alias("count"))


def growth_per_device(before: Graph, after: Graph) -> DataFrame:
    """Count the transactions and alerts reachable from each device in two graph snapshots, including zero counts."""
    joined = _count_reachable_per_device(before, "before").join(
        _count_reachable_per_device(after, "after"), "device_id"
    )
    return joined.select(
        "device_id",
        "transactions_before",
        "transactions_after",
        "alerts_before",
        "alerts_after",
    )


def _count_reachable_per_device(graph: Graph, suffix: str) -> DataFrame:
    alerted = _join_transactions(
        graph.edges(TRIGGERED).toDF("transaction_id", "alert_id"),
        graph.edges(USED_IN).toDF("device_id", "transaction_id"),
    )
    increments = [
        graph.nodes(DEVICE).selectExpr("device_id", "0 AS transactions", "0 AS alerts"),
        graph.edges(USED_IN).selectExpr(
            "src AS device_id", "1 AS transactions", "0 AS alerts"
        ),
        alerted.selectExpr("device_id", "0 AS transactions", "1 AS alerts"),
    ]
    totals = [
        F.sum(name).alias(f"{name}_{suffix}") for name in ("transactions", "alerts")
    ]
    return union_all(increments).groupBy("device_id").agg(*totals)


def find_dropped_records(tables: Tables) -> DataFrame:
    """Return ``table_name, key, reason`` for each link, transaction and alert excluded from the graph."""

    def select_dropped(
        table_name: str, df: DataFrame, key_cols: list[str], reason: Column
    ) -> DataFrame:
        records = df.select(
            F.lit(table_name).alias("table_name"),
            key_to_string(key_cols).alias("key"),
            reason.alias("reason"),
        )
        return records.where("reason IS NOT NULL")

    links = mark_key_exists(
        tables.customer_devices, tables.customers, ["customer_id"], "has_customer"
    )
    links = mark_key_exists(links, tables.devices, ["device_id"], "has_device")
    payments = tables.bank_transactions.selectExpr(
        "transaction_id", "device_id", "true AS has_transaction"
    )
    alerts = tables.fraud_alerts.join(payments, "transaction_id", "left")
    payments, alerts = (
        mark_key_exists(df, tables.devices, ["device_id"], "has_device")
        for df in (payments, alerts)
    )

    no_device = ~F.col("has_device")
    link_reason = F.when(~F.col("has_customer"), "unknown_customer").when(
        no_device, "unknown_device"
    )
    payment_reason = F.when(F.isnull("device_id"), "null_device").when(
        no_device, "unknown_device"
    )
    alert_reason = (
        F.when(F.isnull("transaction_id"), "null_transaction")
        .when(F.isnull("has_transaction"), "unknown_transaction")
        .when(no_device, "skipped_transaction")
    )
    return union_all(
        [
            select_dropped(
                "customer_devices", links, ["customer_id", "device_id"], link_reason
            ),
            select_dropped(
                "bank_transactions", payments, ["transaction_id"], payment_reason
            ),
            select_dropped("fraud_alerts", alerts, ["alert_id"], alert_reason),
        ]
    )
