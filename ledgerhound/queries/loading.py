"""Batch ingestion of the incoming feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.operators.detection import flag_on_insert
from ledgerhound.operators.validation import ACCEPTED
from ledgerhound.plans import heatmap, loading, repair
from ledgerhound.primitives.keyed import sparse_join
from ledgerhound.queries.common import RUN_TIME, load_current_tables, open_warehouse
from ledgerhound.schema import (
    ACCOUNTS,
    BANK_TRANSACTIONS,
    CUSTOMER_DEVICES,
    CUSTOMERS,
    DEVICES,
    STORED_TABLES,
)
from ledgerhound.sources.scratch import new_scratch_folder
from ledgerhound.sources.warehouse import Warehouse


def ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's valid payments, flag high amounts and quarantine invalid rows; return each outcome."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, BANK_TRANSACTIONS, *BANK_TRANSACTIONS.parents
    )
    outcomes_df = loading.ingest(
        warehouse,
        BANK_TRANSACTIONS,
        load_current_tables(spark, data_dir).transaction_feed,
    )
    flag_cols = [
        F.when(F.col("outcome") == ACCEPTED, F.col(name)).alias(name)
        for name in ("is_flagged", "reason")
    ]
    return flag_on_insert(outcomes_df).select(
        "delivery_id", "transaction_id", "amount", "outcome", *flag_cols
    )


def release_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed, load late-arriving accounts, devices and links, and revalidate the quarantined rows."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, BANK_TRANSACTIONS, *BANK_TRANSACTIONS.parents
    )
    source = load_current_tables(spark, data_dir)
    loading.ingest(warehouse, BANK_TRANSACTIONS, source.transaction_feed)
    parent_feeds = {
        ACCOUNTS: source.account_feed,
        DEVICES: source.device_feed,
        CUSTOMER_DEVICES: source.link_feed,
    }
    outcomes_df = flag_on_insert(loading.release_quarantine(warehouse, parent_feeds))
    flag_col = F.when(F.col("outcome") == ACCEPTED, F.col("is_flagged")).alias(
        "is_flagged"
    )
    return outcomes_df.select(
        "delivery_id", "transaction_id", "amount", "first_outcome", "outcome", flag_col
    )


def quarantine_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a referentially consistent copy of the tables under ``repaired``; return the quarantined rows."""
    repaired_warehouse = Warehouse(
        spark, f"{output_dir or new_scratch_folder(spark)}/repaired"
    )
    return repair.quarantine_orphans(
        repaired_warehouse, load_current_tables(spark, data_dir, output_dir)
    )


def validated_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the customer feed, enforcing the table's constraints, and return each row's validation outcome."""
    warehouse = open_warehouse(spark, data_dir, output_dir, CUSTOMERS)
    outcomes_df = loading.ingest(
        warehouse, CUSTOMERS, load_current_tables(spark, data_dir).customer_feed
    )
    return outcomes_df.select("delivery_id", "customer_id", "email", "outcome")


def conform_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write raw inserts with the target table's types and defaults, and return how each value was parsed."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return loading.conform_requests(
        warehouse, load_current_tables(spark, data_dir).insert_requests, run_time
    )


def load_insert_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load raw inserts into all six tables, rejecting invalid ones individually; return each request's outcome."""
    warehouse = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES)
    return loading.load_requests(
        warehouse, load_current_tables(spark, data_dir).insert_requests, run_time
    )


def merge_transaction_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's latest version of each payment, and return the table with each row's merge action."""
    warehouse = open_warehouse(spark, data_dir, output_dir, BANK_TRANSACTIONS)
    actions_df = loading.merge_corrections(
        warehouse, load_current_tables(spark, data_dir).transaction_feed
    )
    return sparse_join(
        warehouse.bank_transactions, actions_df, ["transaction_id"], "left"
    ).fillna({"action": "unchanged"})


def incremental_heatmap_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally update a stored heatmap from feed batches, and return its counts before and after."""
    warehouse = open_warehouse(spark, data_dir, output_dir, BANK_TRANSACTIONS)
    heatmap.initialize_heatmap(warehouse)
    for batch_df in heatmap.split_into_batches(
        load_current_tables(spark, data_dir).transaction_feed, batches
    ):
        heatmap.apply_batch(warehouse, batch_df)
    return warehouse[heatmap.HEATMAP]
