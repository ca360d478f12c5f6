"""Jobs that store sketches, so that later queries don't have to rescan the transactions."""

from pyspark.sql import DataFrame

from ledgerhound.operators import sketches
from ledgerhound.operators.detection import filter_critically_alerted
from ledgerhound.sources.scratch import materialize, temporary_scratch
from ledgerhound.sources.tables import Tables
from ledgerhound.sources.warehouse import Warehouse

WEEKLY_SKETCHES = "weekly_alerted_customers"
WATCHLIST = "device_watchlist"


def store_weekly_sketches(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Overwrite and return the weekly sketches of alerted customers."""
    weekly_sketches = sketches.build_weekly_customer_sketches(
        tables.fraud_alerts, tables.bank_transactions
    )
    with warehouse.change() as txn:
        return txn.replace(WEEKLY_SKETCHES, weekly_sketches)


def store_watchlist(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Overwrite and return the watchlist of devices with a Critical alert."""
    alerted = filter_critically_alerted(tables.bank_transactions, tables.fraud_alerts)
    with temporary_scratch(warehouse.spark), warehouse.change() as txn:
        devices = materialize(alerted.select("device_id").dropna().distinct())
        return txn.replace(WATCHLIST, sketches.build_device_watchlist(devices))
