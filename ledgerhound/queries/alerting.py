"""High-amount detection and related alerting jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import detection, preparation
from ledgerhound.plans import alerting, publishing
from ledgerhound.queries.common import (
    RUN_TIME,
    SEED,
    load_current_tables,
    open_warehouse,
)
from ledgerhound.schema import (
    ACCOUNTS,
    BANK_TRANSACTIONS,
    CUSTOMER_DEVICES,
    CUSTOMERS,
    FRAUD_ALERTS,
)
from ledgerhound.sources.catalog import PublishedWarehouse
from ledgerhound.sources.scratch import new_scratch_folder
from ledgerhound.sources.warehouse import Warehouse


def severity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every transaction with the severity tier of its amount."""
    return detection.with_severity(
        load_current_tables(spark, data_dir).bank_transactions.select(
            "transaction_id", "amount"
        )
    )


def high_amount_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append and return alerts for high-amount transactions that have none, without updating flags."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, BANK_TRANSACTIONS, FRAUD_ALERTS
    )
    return alerting.run_detection(warehouse, run_time, set_flags=False)


def mark_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the transactions as the next detection run would flag them, without writing anything."""
    tables = load_current_tables(spark, data_dir)
    return detection.mark_flagged(tables.bank_transactions, tables.fraud_alerts)


def run_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Alert on and flag high-amount transactions that have no alert, then return every transaction's state."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, BANK_TRANSACTIONS, FRAUD_ALERTS
    )
    return alerting.get_detection_state(
        warehouse, alerting.run_detection(warehouse, run_time)
    )


def publish_views_and_detect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Recreate the four reporting views, run detection, and return the updated view totals."""
    warehouse = PublishedWarehouse(spark, output_dir or new_scratch_folder(spark))
    source_tables = (CUSTOMERS, ACCOUNTS, BANK_TRANSACTIONS, FRAUD_ALERTS)
    publishing.publish_missing_tables(
        warehouse, load_current_tables(spark, data_dir), source_tables
    )
    publishing.publish_views(warehouse)
    alerting.run_detection(warehouse, run_time)
    return publishing.get_view_totals(spark)


def feed_to_alert_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the tables, ingest the feed, run detection, recreate the views, and write and return the report."""
    warehouse = PublishedWarehouse(spark, output_dir or new_scratch_folder(spark))
    return alerting.feed_to_alert_report(
        warehouse, load_current_tables(spark, data_dir), run_time
    )


def report_current_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run ingestion and detection, rebuild the graph and reports from the result, and return a per-customer summary."""
    warehouse = PublishedWarehouse(spark, output_dir or new_scratch_folder(spark))
    return alerting.report_current_tables(
        warehouse, load_current_tables(spark, data_dir), run_time
    )


def store_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run detection, then store an alert for each location mismatch and each high amount in a flagged location."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, BANK_TRANSACTIONS, FRAUD_ALERTS
    )
    return alerting.store_rule_alerts(warehouse, run_time)


def inject_probe_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, seed: int = SEED
) -> DataFrame:
    """Preview the transactions with one synthetic probe added per severity, each on a randomly sampled account."""
    tables = load_current_tables(spark, data_dir)
    probes_df = preparation.generate_probe_transactions(
        tables, list(alerting.PROBE_SEVERITY_BY_AMOUNT), run_time, seed
    )
    return tables.bank_transactions.unionByName(probes_df)


def severity_probe_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    seed: int = SEED,
) -> DataFrame:
    """Verify detection on a pseudonymized copy with one probe transaction per severity, and return its alerts."""
    required_tables = (
        CUSTOMERS,
        ACCOUNTS,
        CUSTOMER_DEVICES,
        BANK_TRANSACTIONS,
        FRAUD_ALERTS,
    )
    tables = load_current_tables(spark, data_dir, output_dir)
    sandbox = Warehouse(
        spark,
        f"{output_dir or new_scratch_folder(spark)}/probe_copies/{run_time:%Y%m%dT%H%M%S.%f}-{seed}",
    )
    sandbox.attach(tables, *required_tables)
    return alerting.run_severity_probes(sandbox, tables.identity_lookup, run_time, seed)
