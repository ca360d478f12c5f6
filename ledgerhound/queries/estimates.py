"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import lookalikes, sketches
from ledgerhound.plans import summaries
from ledgerhound.queries.common import load_current_tables, open_warehouse


def approx_weekly_alerted_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store weekly sketches of alerted customers, and estimate one-week and four-week distinct counts."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    tables = load_current_tables(spark, data_dir, output_dir)
    return sketches.estimate_weekly_customers(
        summaries.store_weekly_sketches(warehouse, tables)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's median, 90th and 99th percentile amount, to set thresholds per merchant."""
    return sketches.estimate_amount_quantiles(
        load_current_tables(spark, data_dir).bank_transactions
    )


def approx_flagged_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, devices and merchants with at least 0.5% of all flags, using bounded memory."""
    return sketches.find_flagged_heavy_hitters(
        load_current_tables(spark, data_dir).bank_transactions
    )


def approx_device_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a compact watchlist of devices with Critical alerts, and return the feed deliveries that match it."""
    tables = load_current_tables(spark, data_dir, output_dir)
    watchlist = summaries.store_watchlist(
        open_warehouse(spark, data_dir, output_dir), tables
    )
    deliveries_df = tables.transaction_feed.select(
        "delivery_id", "transaction_id", "device_id", "amount"
    )
    return sketches.filter_by_watchlist(deliveries_df, watchlist).distinct()


def approx_lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with nearly identical merchant sets, which suggests one person controls several identities."""
    return lookalikes.find_similar_customers(
        load_current_tables(spark, data_dir).bank_transactions
    )
