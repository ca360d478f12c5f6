"""Analytics on the bipartite graph of customers and devices.

Customers are connected through devices, never directly: a kiosk with a million users produces a million
links instead of half a trillion pairs. Only ``find_shared_device_pairs`` enumerates pairs, because they
are its output. High-degree devices are never excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.text import normalize_text, normalize_email
from ledgerhound.operators.detection import (
    alert_counts,
    filter_critically_alerted,
    with_alert_count,
)
from ledgerhound.operators.graph import (
    CUSTOMER,
    DEVICE,
    get_valid_links,
    get_valid_links_with_user_counts,
)
from ledgerhound.operators.investigation import customer_activity
from ledgerhound.primitives.components import connected_components, build_star_edges
from ledgerhound.primitives.cores import compute_core_numbers
from ledgerhound.primitives.distances import find_nearest_sources
from ledgerhound.primitives.keyed import skew_join, union_all
from ledgerhound.primitives.pairs import generate_tiled_pairs
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables

# Iterations within one plan reuse the shuffle of the links; truncating the lineage keeps query optimisation fast.
_ITERATIONS_PER_CHECKPOINT = 3


def _count_alerts_per_device(tables: Tables) -> DataFrame:
    alerted_transactions = tables.bank_transactions.join(
        alert_counts(tables.fraud_alerts), "transaction_id"
    )
    return alerted_transactions.groupBy("device_id").agg(
        F.sum("alert_count").alias("alerts")
    )


def find_shared_device_pairs(tables: Tables) -> DataFrame:
    """Return customer pairs that share devices, with the count, Jaccard overlap and alert total of those devices."""
    links = materialize(get_valid_links(tables))
    device_counts = links.groupBy("customer_id").agg(F.count("*").alias("devices"))
    enriched_links = skew_join(
        skew_join(links, device_counts, "customer_id"),
        _count_alerts_per_device(tables),
        "device_id",
        "left",
    )
    pairs = generate_tiled_pairs(
        materialize(enriched_links), ["device_id"], "customer_id"
    ).selectExpr(
        "a.customer_id AS customer_a",
        "b.customer_id AS customer_b",
        "a.devices + b.devices AS owned",
        "a.alerts",
    )
    return pairs.groupBy("customer_a", "customer_b").agg(
        F.count("*").alias("shared_devices"),
        F.expr("count(*) / (max(owned) - count(*)) AS overlap"),
        F.expr("coalesce(sum(alerts), 0) AS shared_alerts"),
    )


def compute_shared_address_exposure(tables: Tables) -> DataFrame:
    """Return IP addresses shared by multiple customers, with device, customer, transaction and alert counts."""
    devices = tables.devices.select(
        "device_id", normalize_text("ip_address").alias("ip_address")
    )
    devices = devices.where("ip_address != 'unknown'")
    device_activity = (
        with_alert_count(tables.bank_transactions, tables.fraud_alerts)
        .groupBy("device_id")
        .agg(F.count("*").alias("payments"), F.sum("alert_count").alias("alerts"))
    )
    ip_stats = (
        devices.join(device_activity, "device_id", "left")
        .groupBy("ip_address")
        .agg(
            F.count("*").alias("device_count"),
            F.expr("coalesce(sum(payments), 0) AS transaction_count"),
            F.expr("coalesce(sum(alerts), 0) AS alert_count"),
        )
    )
    links_by_ip = tables.customer_devices.join(devices, "device_id").groupBy(
        "ip_address"
    )
    shared_ips = links_by_ip.agg(
        F.count_distinct("customer_id").alias("customer_count")
    ).where("customer_count >= 2")
    return ip_stats.join(shared_ips, "ip_address").select(
        "ip_address",
        "device_count",
        "customer_count",
        "transaction_count",
        "alert_count",
    )


def find_fraud_rings(tables: Tables) -> DataFrame:
    """Return device-sharing customers with the id, size and alert count of their ring (connected component)."""
    links = materialize(get_valid_links(tables))
    members = connected_components(build_star_edges(links, "customer_id")).toDF(
        "customer_id", "ring"
    )
    # All users of a device belong to the same ring, so the device can be attributed to any one of them.
    devices = links.groupBy("device_id").agg(F.min("customer_id").alias("customer_id"))
    customer_totals = (
        devices.join(_count_alerts_per_device(tables), "device_id", "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("devices"), F.sum("alerts").alias("alerts"))
    )
    rings = (
        members.join(customer_totals, "customer_id", "left")
        .groupBy("ring")
        .agg(
            F.min("customer_id").alias("ring_id"),
            F.count("*").alias("ring_customers"),
            F.sum("devices").alias("ring_devices"),
            F.expr("coalesce(sum(alerts), 0) AS ring_alerts"),
        )
    )
    return skew_join(members, rings, "ring").drop("ring")


def compute_hops_to_critical_alert(tables: Tables) -> DataFrame:
    """For each customer, find the nearest payer with a Critical alert and the distance in shared-device hops."""
    links = materialize(get_valid_links(tables))
    device_users = links.groupBy("device_id").agg(
        F.count("*").alias("users"),
        F.min("customer_id").alias("one"),
        F.max("customer_id").alias("other"),
    )
    # Edge lengths are in half hops. A device with two users becomes an edge; one with more becomes a hub node.
    # The prefixes prevent collisions between customer and device ids.
    direct_edges = device_users.where("users = 2").selectExpr(
        "'c' || one AS a", "'c' || other AS b", "2 AS length"
    )
    hub_edges = skew_join(
        links, device_users.where("users > 2"), "device_id"
    ).selectExpr("'c' || customer_id AS a", "'d' || device_id AS b", "1 AS length")
    payers = filter_critically_alerted(
        tables.bank_transactions.where("customer_id IS NOT NULL"), tables.fraud_alerts
    )
    sources = payers.selectExpr("'c' || customer_id AS node").distinct()
    nearest_sources = find_nearest_sources(
        direct_edges.distinct().unionByName(hub_edges), sources
    )
    return (
        tables.customers.selectExpr("customer_id", "'c' || customer_id AS node")
        .join(nearest_sources, "node", "left")
        .selectExpr(
            "customer_id",
            "int(distance DIV 2) AS hops",
            "substring(source, 2) AS nearest_source",
        )
    )


def propagate_risk(
    tables: Tables, num_iterations: int = 10, base_weight: float = 0.15
) -> DataFrame:
    """Propagate each customer's alert rate through shared devices.

    Each iteration scores a device as the mean of its users' scores. A customer's new score is a weighted average
    of their ``base_score`` (with weight ``base_weight``) and the mean score of their devices.
    """
    activity = customer_activity(tables.bank_transactions, tables.fraud_alerts)
    base_scores = materialize(
        tables.customers.join(activity, "customer_id", "left").selectExpr(
            "customer_id",
            "coalesce(alerted_transactions / transaction_count, 0D) AS base_score",
        )
    )
    # A single-user device just has its user's score. Customers with no shared device therefore keep their score and
    # are excluded from the iterations. For the rest, single-user devices collapse into one, weighted by their count.
    links = materialize(get_valid_links_with_user_counts(tables))
    shared_links = links.where("users > 1").selectExpr(
        "customer_id", "device_id", "1L AS weight"
    )
    private_links = links.groupBy("customer_id").agg(
        F.expr("min(device_id) FILTER (WHERE users = 1) AS device_id"),
        F.expr("count_if(users = 1) AS weight"),
        F.max("users").alias("users"),
    )
    edges = shared_links.unionByName(
        private_links.where("weight > 0 AND users > 1").drop("users")
    )
    edges = materialize(skew_join(edges, base_scores, "customer_id"))

    score_sql = f"{base_weight}D * max(base_score) + {1 - base_weight}D * (sum(weight * value) / sum(weight))"
    scores = base_scores.selectExpr("customer_id", "base_score AS score")
    for iteration in range(num_iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        device_scores = (
            skew_join(edges, scores, "customer_id")
            .groupBy("device_id")
            .agg(F.avg("score").alias("value"))
        )
        scores = (
            skew_join(edges, device_scores, "device_id")
            .groupBy("customer_id")
            .agg(F.expr(score_sql).alias("score"))
        )
    return base_scores.join(scores, "customer_id", "left").withColumn(
        "score", F.coalesce("score", "base_score")
    )


def compute_device_sharing_cores(tables: Tables) -> DataFrame:
    """Compute the degree and k-core number of every linked customer and device.

    Households and kiosks form trees, so their core number is 1 regardless of size. A high core number requires
    many customers who each use many of the same devices.
    """
    cores = compute_core_numbers(
        get_valid_links(tables).selectExpr("customer_id AS a", "device_id AS b")
    )
    return cores.selectExpr(
        f"if(side = 'a', '{CUSTOMER.label}', '{DEVICE.label}') AS label",
        "node AS id",
        "int(degree) AS degree",
        "int(core) AS core",
    )


def resolve_duplicate_customers(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Map each customer to a canonical ``person_id``, the id of that person's oldest registration.

    Registrations match if they have the same normalized email, or the same name and a shared device.
    """
    by_email = customers.select(
        "customer_id", normalize_email().alias("mailbox")
    ).dropna()
    by_name = (
        customers.select("customer_id", normalize_text("name").alias("name"))
        .dropna()
        .join(links, "customer_id")
    )
    match_edges = union_all(
        build_star_edges(match_keys, "customer_id")
        for match_keys in (by_email, by_name)
    )
    components = connected_components(match_edges).toDF("customer_id", "person")
    records = components.join(customers, "customer_id")
    entities = records.groupBy("person").agg(
        F.min(F.struct("join_date", "customer_id"))["customer_id"].alias("oldest"),
        F.count("*").alias("records"),
    )
    return customers.join(
        skew_join(components, entities, "person"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(oldest, customer_id) AS person_id",
        "coalesce(records, 1) AS record_count",
    )


def detect_sharing_communities(tables: Tables, num_iterations: int = 5) -> DataFrame:
    """Group device-sharing customers into communities using label propagation on the customer-device graph."""
    links = materialize(
        get_valid_links_with_user_counts(tables).where("users > 1").drop("users")
    )
    labels = links.selectExpr("customer_id", "customer_id AS label").distinct()
    for iteration in range(1, num_iterations + 1):
        device_labels = _get_most_frequent_label(
            skew_join(links, labels, "customer_id"), "device_id"
        )
        labels = _get_most_frequent_label(
            skew_join(links, device_labels, "device_id"), "customer_id"
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == num_iterations:
            labels = materialize(labels)
    sizes = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    return skew_join(labels, sizes, "label").selectExpr(
        "customer_id", "label AS community_id", "community_size"
    )


def _get_most_frequent_label(labels: DataFrame, node_column: str) -> DataFrame:
    """Return each node's most frequent label (lowest on ties). Avoids ``mode``, which keeps a hub's labels in memory."""
    label_counts = labels.groupBy(node_column, "label").count()
    return label_counts.groupBy(node_column).agg(
        F.expr("min(struct(-count AS rank, label)).label AS label")
    )
