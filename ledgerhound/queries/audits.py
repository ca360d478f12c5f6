"""Data quality audits: constraint violations and cross-table reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import feeds, integrity, reconciliation
from ledgerhound.primitives.keyed import union_all
from ledgerhound.queries.common import load_current_tables
from ledgerhound.schema import (
    BANK_TRANSACTIONS,
    CUSTOMER_FEED,
    CUSTOMERS,
    STORED_TABLES,
    TRANSACTION_FEED,
)

_FEEDS = {CUSTOMERS: CUSTOMER_FEED.name, BANK_TRANSACTIONS: TRANSACTION_FEED.name}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys and emails that would be duplicated if both feeds were appended without validation."""
    tables = load_current_tables(spark, data_dir)
    df_by_table = {table: tables[table.name] for table in STORED_TABLES}
    for table, feed in _FEEDS.items():
        df_by_table[table] = df_by_table[table].unionByName(
            tables[feed], allowMissingColumns=True
        )
    return union_all(
        integrity.key_violations(df_by_table[table], table) for table in STORED_TABLES
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored tables."""
    return integrity.foreign_key_violations(load_current_tables(spark, data_dir))


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values and strings that exceed their length limit in both feeds."""
    tables = load_current_tables(spark, data_dir)
    return union_all(
        integrity.column_violations(tables[feed], table, feed)
        for table, feed in _FEEDS.items()
    )


def alert_flag_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount, flag and alerts are inconsistent."""
    tables = load_current_tables(spark, data_dir)
    return reconciliation.reconcile_flags(tables.bank_transactions, tables.fraud_alerts)


def alert_severity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts whose severity or quoted amount does not match their transaction."""
    tables = load_current_tables(spark, data_dir)
    return reconciliation.find_stale_alerts(
        tables.fraud_alerts, tables.bank_transactions
    )


def account_owner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who pay from accounts owned by another customer."""
    tables = load_current_tables(spark, data_dir)
    return reconciliation.find_account_owner_mismatches(
        tables.bank_transactions, tables.accounts, tables.customer_devices
    )


def attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose alert attribution differs between the reports and the graph."""
    return reconciliation.find_attribution_gaps(load_current_tables(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily transaction feed metrics for redeliveries and malformed, late or future-dated payments."""
    return feeds.feed_health(load_current_tables(spark, data_dir).transaction_feed)
