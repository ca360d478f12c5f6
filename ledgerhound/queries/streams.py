"""Streaming jobs that process all available input and then terminate.

A feed is a directory to which files are added in delivery order. By default a micro-batch reads all new files;
``files_per_batch`` limits its size. Rerunning a job with the same ``output_dir`` resumes with the new files.
A job fails if files arrive out of order in a way that could change its result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.operators.detection import flag_on_insert
from ledgerhound.operators.validation import ACCEPTED, filter_accepted
from ledgerhound.plans.loading import get_outcomes_table_name
from ledgerhound.queries.common import RUN_TIME, load_current_tables, open_warehouse
from ledgerhound.schema import (
    BANK_TRANSACTIONS,
    CUSTOMER_DEVICES,
    CUSTOMER_FEED,
    CUSTOMERS,
    DEVICES,
    FRAUD_ALERTS,
    STORED_TABLES,
    TRANSACTION_FEED,
)
from ledgerhound.streaming import dashboards, signals, tables


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Raise one alert per high-amount payment, even with late or duplicate deliveries; return the alerts."""
    warehouse = open_warehouse(spark, data_dir, output_dir, FRAUD_ALERTS)
    feed_df = load_current_tables(spark, data_dir).stream(
        TRANSACTION_FEED.name, files_per_batch
    )
    tables.start_alerts(feed_df, warehouse, clock=lambda: run_time).awaitTermination()
    return warehouse[tables.STREAMED_ALERTS].drop("delivery_id")


def stream_validated_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the feed's valid payments and quarantine invalid rows; return the appended rows."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, BANK_TRANSACTIONS, *BANK_TRANSACTIONS.parents
    )
    feed_df = load_current_tables(spark, data_dir).stream(
        TRANSACTION_FEED.name, files_per_batch
    )
    tables.start_ingest(feed_df, warehouse).awaitTermination()
    appended_df = flag_on_insert(
        filter_accepted(warehouse[get_outcomes_table_name(BANK_TRANSACTIONS)])
    )
    return appended_df.select(*BANK_TRANSACTIONS.columns, "delivery_id")


def stream_ingest_and_detect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append valid payments and their alerts in a single stream; return each delivery's outcome."""
    warehouse = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES)
    feed_df = load_current_tables(spark, data_dir).stream(
        TRANSACTION_FEED.name, files_per_batch
    )
    tables.start_ingest(
        feed_df, warehouse, alert_clock=lambda: run_time
    ).awaitTermination()
    is_accepted = F.col("outcome") == ACCEPTED
    flag_cols = [
        F.when(is_accepted, F.col(name)).alias(name)
        for name in ("is_flagged", "reason")
    ]
    outcomes_df = flag_on_insert(warehouse[get_outcomes_table_name(BANK_TRANSACTIONS)])
    deliveries_df = outcomes_df.select(
        "delivery_id",
        "transaction_id",
        "amount",
        is_accepted.alias("accepted"),
        *flag_cols
    )
    alerts_df = warehouse[tables.STREAMED_ALERTS].select(
        "delivery_id", "alert_id", "severity", "description"
    )
    return deliveries_df.join(alerts_df, "delivery_id", "left")


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert sign-ups and profile changes; return the customers table with each row's latest applied delivery."""
    warehouse = open_warehouse(spark, data_dir, output_dir, CUSTOMERS)
    feed_df = load_current_tables(spark, data_dir).stream(
        CUSTOMER_FEED.name, files_per_batch
    )
    tables.start_customer_upsert(feed_df, warehouse).awaitTermination()
    return warehouse.customers.join(
        tables.PROFILE_VERSIONS.read(warehouse), "customer_id", "left"
    )


def stream_hourly_heatmap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the count and sum of high-amount payments per hour, merchant and location."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    feed_df = load_current_tables(spark, data_dir).stream(
        TRANSACTION_FEED.name, files_per_batch
    )
    dashboards.start_hourly_heatmap(feed_df, warehouse).awaitTermination()
    return dashboards.HOURLY_HEATMAP.read(warehouse)


def stream_device_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a running count of high-amount payments on each customer's devices, regardless of who paid."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, CUSTOMERS, DEVICES, CUSTOMER_DEVICES
    )
    feed_df = load_current_tables(spark, data_dir).stream(
        TRANSACTION_FEED.name, files_per_batch
    )
    dashboards.start_device_attribution(feed_df, warehouse).awaitTermination()
    customer_names_df = warehouse.customers.select("customer_id", "name")
    return customer_names_df.join(
        dashboards.DEVICE_ATTRIBUTION.read(warehouse), "customer_id"
    )


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each device's payments using a 30-minute inactivity gap."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    feed_df = load_current_tables(spark, data_dir).stream(
        TRANSACTION_FEED.name, files_per_batch
    )
    dashboards.start_device_sessions(feed_df, warehouse).awaitTermination()
    return dashboards.device_sessions(warehouse)


def stream_daily_limit_crossings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit a signal for the payment that takes a customer's daily spend above 8000."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    feed_df = load_current_tables(spark, data_dir).stream(
        TRANSACTION_FEED.name, files_per_batch
    )
    signals.start_daily_limit_crossings(feed_df, warehouse).awaitTermination()
    return warehouse[signals.LIMIT_CROSSINGS]


def stream_change_then_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect likely account takeovers: an email change followed by a high-amount payment within 24 hours."""
    warehouse = open_warehouse(spark, data_dir, output_dir, CUSTOMERS)
    source = load_current_tables(spark, data_dir)
    feed_dfs = [
        source.stream(feed.name, files_per_batch)
        for feed in (TRANSACTION_FEED, CUSTOMER_FEED)
    ]
    signals.start_takeover_signals(*feed_dfs, warehouse).awaitTermination()
    return warehouse[signals.TAKEOVER_SIGNALS]
