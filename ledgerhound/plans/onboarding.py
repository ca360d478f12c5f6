"""Customer onboarding jobs. The steps take an open write transaction, so they can share one commit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators import preparation
from ledgerhound.operators.integrity import require_integrity
from ledgerhound.plans.loading import filter_unprocessed
from ledgerhound.schema import ACCOUNTS, CUSTOMER_DEVICES, CUSTOMERS
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse

ONBOARDED_DELIVERIES = "onboarded_deliveries"


def add_customers(txn: WriteTransaction, feed: DataFrame) -> DataFrame:
    """Append the feed's new customers, and return them."""
    return txn.append(
        CUSTOMERS.name, preparation.filter_new_customers(feed, txn.customers)
    )


def mask_placeholders(txn: WriteTransaction, seed: int) -> DataFrame:
    """Mask placeholder identities, check that their emails are unique, and return the masked rows."""
    masked = _upsert_masked_customers(txn, seed)
    require_integrity(txn, [(CUSTOMERS, masked)])
    return masked


def open_missing_accounts(txn: WriteTransaction, seed: int) -> DataFrame:
    """Append an account for each customer who has none, and return those accounts."""
    return txn.append(ACCOUNTS.name, _generate_missing_accounts(txn, seed))


def link_unassigned_devices(txn: WriteTransaction, seed: int) -> DataFrame:
    """Link each unlinked device to a random customer, and return those links."""
    return txn.append(CUSTOMER_DEVICES.name, _generate_missing_device_links(txn, seed))


def substitute_identities(
    txn: WriteTransaction, lookup: DataFrame, seed: int
) -> DataFrame:
    """Assign substitute identities and check that their emails are unique. Returns ``customer_id, lookup_row``."""
    substituted = materialize(
        preparation.assign_substitute_identities(txn.customers, lookup, seed)
    )
    written = txn.upsert(CUSTOMERS.name, substituted.drop("lookup_row"), "customer_id")
    require_integrity(txn, [(CUSTOMERS, written)])
    return substituted.select("customer_id", "lookup_row")


@dataclass(frozen=True)
class OnboardingResult:
    """The rows that one run of ``onboard_customers`` inserted or updated."""

    added: DataFrame
    masked: DataFrame
    accounts: DataFrame
    links: DataFrame

    def per_customer(self, tables: Tables) -> DataFrame:
        """Return every customer in the updated ``tables`` with a summary of the run's changes."""
        summaries = [
            self.added.selectExpr("customer_id", "true AS is_new"),
            self.masked.selectExpr("customer_id", "true AS masked"),
            tables.accounts.groupBy("customer_id").agg(
                F.count("*").alias("account_count")
            ),
            self.links.groupBy("customer_id").agg(F.count("*").alias("devices_added")),
        ]
        customers = tables.customers
        for summary in summaries:
            customers = customers.join(summary, "customer_id", "left")
        defaults = {
            "is_new": False,
            "masked": False,
            "account_count": 0,
            "devices_added": 0,
        }
        return customers.fillna(defaults).select(
            "customer_id",
            "is_new",
            "masked",
            *CUSTOMERS.columns[1:],
            "account_count",
            "devices_added"
        )


def onboard_customers(
    warehouse: Warehouse, feed: DataFrame, seed: int
) -> OnboardingResult:
    """Atomically add new customers, mask placeholders, open missing accounts and link unassigned devices.

    Masking frees up emails that caused earlier sign-ups to be rejected. Processed deliveries are
    therefore recorded, so that a rerun doesn't accept those sign-ups.
    """
    with warehouse.change() as txn:
        unprocessed = filter_unprocessed(feed, "delivery_id", txn, ONBOARDED_DELIVERIES)
        new_customers = preparation.filter_new_customers(unprocessed, txn.customers)
        delivery_ids = unprocessed.select("delivery_id").distinct()
        written = txn.append_all(
            {CUSTOMERS.name: new_customers, ONBOARDED_DELIVERIES: delivery_ids}
        )
        masked = _upsert_masked_customers(txn, seed)
        written |= txn.append_all(
            {
                ACCOUNTS.name: _generate_missing_accounts(txn, seed),
                CUSTOMER_DEVICES.name: _generate_missing_device_links(txn, seed),
            }
        )
        result = OnboardingResult(
            written[CUSTOMERS.name],
            masked,
            written[ACCOUNTS.name],
            written[CUSTOMER_DEVICES.name],
        )
        changed_customers = result.added.unionByName(result.masked)
        require_integrity(
            txn,
            [
                (CUSTOMERS, changed_customers),
                (ACCOUNTS, result.accounts),
                (CUSTOMER_DEVICES, result.links),
            ],
        )
    return result


def _upsert_masked_customers(txn: WriteTransaction, seed: int) -> DataFrame:
    return txn.upsert(
        CUSTOMERS.name,
        preparation.mask_placeholder_customers(txn.customers, seed),
        "customer_id",
    )


def _generate_missing_accounts(tables: Tables, seed: int) -> DataFrame:
    return preparation.generate_missing_accounts(
        tables.customers, tables.accounts, seed
    )


def _generate_missing_device_links(tables: Tables, seed: int) -> DataFrame:
    return preparation.generate_missing_device_links(
        tables.devices, tables.customers, tables.customer_devices, seed
    )
