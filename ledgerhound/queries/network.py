"""Graph queries over customers linked by shared devices, IP addresses and identities."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import network
from ledgerhound.queries.common import load_current_tables


def shared_device_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of customers who share devices, with the alerts on those devices."""
    return network.find_shared_device_pairs(load_current_tables(spark, data_dir))


def shared_address_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IP addresses shared by multiple customers, with the payments and alerts for each."""
    return network.compute_shared_address_exposure(load_current_tables(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into rings (connected components of the device-sharing graph), with each ring's alerts."""
    return network.find_fraud_rings(load_current_tables(spark, data_dir))


def hops_to_critical_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each customer to the nearest customer with a Critical alert."""
    return network.compute_hops_to_critical_alert(load_current_tables(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by their own alert rate and that of their neighbours in the device-sharing graph."""
    return network.propagate_risk(load_current_tables(spark, data_dir))


def dense_sharing_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each customer and device. High values indicate dense subgraphs."""
    return network.compute_device_sharing_cores(load_current_tables(spark, data_dir))


def sharing_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split large device-sharing networks into communities small enough for a single investigation."""
    return network.detect_sharing_communities(load_current_tables(spark, data_dir))


def resolve_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify customer IDs that belong to the same person. A matching name alone is not sufficient."""
    tables = load_current_tables(spark, data_dir)
    return network.resolve_duplicate_customers(
        tables.customers, tables.customer_devices
    )
