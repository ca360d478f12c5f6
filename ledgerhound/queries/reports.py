"""Standard reports, and the tables and views published to SQL users."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import reports
from ledgerhound.plans import publishing
from ledgerhound.queries.common import load_current_tables
from ledgerhound.sources.catalog import PublishedWarehouse
from ledgerhound.sources.scratch import new_scratch_folder


def publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six stored tables in the ``fraud`` namespace, and return a profile of each column."""
    warehouse = PublishedWarehouse(spark, output_dir or new_scratch_folder(spark))
    publishing.publish_tables(warehouse, load_current_tables(spark, data_dir))
    return publishing.profile_columns(warehouse)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four SQL views over the input files in this session, and return their totals."""
    reports.register_views(load_current_tables(spark, data_dir))
    return publishing.get_view_totals(spark)


def flagged_transactions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flagged transactions with their customer, account and any alerts."""
    return reports.summarize_flagged_transactions(load_current_tables(spark, data_dir))


def alerts_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per calendar year and week, with weeks starting on 1 January and on Sundays."""
    return reports.count_alerts_per_week(load_current_tables(spark, data_dir))


def risk_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by risk level (low, medium, high)."""
    return reports.count_customers_by_risk_level(load_current_tables(spark, data_dir))


def suspicious_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions per merchant and location."""
    return reports.build_suspicious_activity_heatmap(
        load_current_tables(spark, data_dir)
    )


def alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all alerts with their transaction and customer, newest first."""
    tables = load_current_tables(spark, data_dir)
    return reports.get_alert_details(
        tables.fraud_alerts, tables.bank_transactions, tables.customers
    )
