"""Customer onboarding and data preparation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import feeds, preparation
from ledgerhound.plans import onboarding
from ledgerhound.primitives.keyed import mark_key_exists
from ledgerhound.queries.common import SEED, load_current_tables, open_warehouse
from ledgerhound.schema import ACCOUNTS, CUSTOMER_DEVICES, CUSTOMERS, DEVICES


def onboard_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Insert new customers, mask placeholders, open missing accounts and link unassigned devices in one run."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, CUSTOMERS, ACCOUNTS, DEVICES, CUSTOMER_DEVICES
    )
    result = onboarding.onboard_customers(
        warehouse, load_current_tables(spark, data_dir).customer_feed, seed
    )
    return result.per_customer(warehouse)


def insert_new_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the sign-ups whose ID and email are both new, and return the table with an ``is_new`` flag."""
    warehouse = open_warehouse(spark, data_dir, output_dir, CUSTOMERS)
    existing_df = warehouse.customers
    with warehouse.change() as change:
        inserted_df = onboarding.add_customers(
            change, load_current_tables(spark, data_dir).customer_feed
        )
    return existing_df.selectExpr("*", "false AS is_new").union(
        inserted_df.selectExpr("*", "true")
    )


def mask_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Replace placeholder names and their emails with tokens, and return the table with a ``masked`` flag."""
    warehouse = open_warehouse(spark, data_dir, output_dir, CUSTOMERS)
    with warehouse.change() as change:
        masked_df = onboarding.mask_placeholders(change, seed)
    return mark_key_exists(warehouse.customers, masked_df, ["customer_id"], "masked")


def backfill_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Open an account for each customer without one, and return the new accounts."""
    with open_warehouse(
        spark, data_dir, output_dir, CUSTOMERS, ACCOUNTS
    ).change() as change:
        new_accounts_df = onboarding.open_missing_accounts(change, seed)
    return new_accounts_df.select(
        "customer_id", "account_id", "account_type", "balance"
    )


def assign_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Link each unassigned device to a random customer, and return the new links."""
    with open_warehouse(
        spark, data_dir, output_dir, CUSTOMERS, DEVICES, CUSTOMER_DEVICES
    ).change() as change:
        links_df = onboarding.link_unassigned_devices(change, seed)
    return links_df.select("device_id", "customer_id")


def sample_account_devices(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Resample accounts with replacement to the original count, each with its owner and one of the owner's devices."""
    tables = load_current_tables(spark, data_dir)
    return preparation.sample_account_devices(
        tables.accounts, tables.customer_devices, seed
    )


def substitute_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Pseudonymize customers with randomly assigned names and emails, and return the table with ``lookup_row``."""
    warehouse = open_warehouse(spark, data_dir, output_dir, CUSTOMERS)
    with warehouse.change() as change:
        mapping_df = onboarding.substitute_identities(
            change, load_current_tables(spark, data_dir).identity_lookup, seed
        )
    return warehouse.customers.join(mapping_df, "customer_id", "left")


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each customer's profile with its validity period (SCD Type 2), for auditing changes."""
    tables = load_current_tables(spark, data_dir)
    return feeds.profile_history(tables.customer_feed, tables.customers)
