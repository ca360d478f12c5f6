"""Streaming jobs that keep the warehouse tables up to date."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.tiers import is_high_amount
from ledgerhound.operators.detection import build_alerts, find_transactions_to_alert
from ledgerhound.operators.integrity import require_empty
from ledgerhound.operators.validation import filter_accepted, get_column_error
from ledgerhound.plans.loading import (
    append_deliveries,
    get_outcomes_table_name,
    filter_from_min_position,
    filter_unprocessed,
)
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import (
    get_first_per_key,
    get_last_per_key,
    filter_by_keys,
)
from ledgerhound.schema import BANK_TRANSACTIONS, CUSTOMERS, FRAUD_ALERTS
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse
from ledgerhound.streaming import runner
from ledgerhound.streaming.totals import IncrementalAggregate

STREAMED_ALERTS = "streamed_alerts"
PROFILE_QUARANTINE = "customer_profile_quarantine"
PROFILE_VERSIONS = IncrementalAggregate(
    "customer_profile_versions",
    {"customer_id": "string"},
    {"last_delivery_id": ("bigint", "max")},
)

_STREAMED_COLUMNS = {**FRAUD_ALERTS.types, "delivery_id": "bigint"}


def start_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per transaction to ``fraud_alerts``, based on its first high-amount delivery.

    The alerts table is the only state, so an existing manual or batch alert also suppresses a new one.
    ``STREAMED_ALERTS`` stores a copy of each alert raised by a stream, along with its delivery ID.
    """

    def apply_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        first_deliveries = get_first_per_key(batch, ["transaction_id"], "delivery_id")
        if txn.folders(STREAMED_ALERTS):
            existing_alerts = filter_from_min_position(
                txn[STREAMED_ALERTS], batch, "delivery_id"
            ).withColumnRenamed("delivery_id", "used")
            require_empty(
                first_deliveries.join(existing_alerts, "transaction_id").where(
                    "delivery_id < used"
                ),
                runner.OUT_OF_ORDER_MESSAGE,
            )
        _append_alerts(txn, first_deliveries, clock(), thresholds)

    warehouse.declare({STREAMED_ALERTS: _STREAMED_COLUMNS})
    high_payments = feed.where("transaction_id IS NOT NULL").where(
        is_high_amount(thresholds)
    )
    return runner.start(
        "alerts",
        high_payments.select("delivery_id", "transaction_id", "amount"),
        warehouse,
        apply_batch,
        every,
    )


def start_ingest(
    feed: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
    alert_clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Append valid payments to ``bank_transactions`` and quarantine the rest, just as the batch load does.

    If ``alert_clock`` is given, high-amount payments are committed with their alerts, so readers always see both.
    """

    def apply_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        validated = append_deliveries(
            txn, BANK_TRANSACTIONS, batch, thresholds, small_batch=True
        )
        runner.validate_delivery_order(txn, "ingest", validated)
        if alert_clock:
            _append_alerts(
                txn,
                filter_accepted(validated).where(is_high_amount(thresholds)),
                alert_clock(),
                thresholds,
            )

    outcomes_schema = {**dict(feed.dtypes), "outcome": "string"}
    warehouse.declare(
        {
            get_outcomes_table_name(BANK_TRANSACTIONS): outcomes_schema,
            STREAMED_ALERTS: _STREAMED_COLUMNS,
        }
    )
    return runner.start("ingest", feed, warehouse, apply_batch, every)


def _append_alerts(
    txn: WriteTransaction,
    payments: DataFrame,
    run_time: datetime,
    thresholds: Thresholds,
) -> None:
    existing_alerts = filter_by_keys(txn.fraud_alerts, payments, ["transaction_id"])
    to_alert = find_transactions_to_alert(payments, existing_alerts, thresholds)
    new_alerts = txn.append(
        STREAMED_ALERTS,
        build_alerts(to_alert, run_time, thresholds, keeping=["delivery_id"]),
    )
    txn.append(FRAUD_ALERTS.name, new_alerts.drop("delivery_id"))


def start_customer_upsert(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert profiles into ``customers``, keeping the highest delivery ID per customer regardless of arrival order.

    Readers see each batch as soon as it is committed. A batch rewrites the files that contain its customers, so
    a longer trigger interval (``every``) trades freshness for less write amplification.
    """

    def apply_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        invalid_profiles = batch.where("outcome IS NOT NULL").distinct()
        txn.append(
            PROFILE_QUARANTINE,
            filter_unprocessed(
                invalid_profiles, "delivery_id", txn, PROFILE_QUARANTINE
            ),
        )
        updates = materialize(
            _filter_newer_profiles(
                batch.where("outcome IS NULL"), txn[PROFILE_VERSIONS.name]
            )
        )
        txn.upsert(CUSTOMERS.name, updates.select(*CUSTOMERS.columns), "customer_id")
        PROFILE_VERSIONS.add(
            txn, updates.selectExpr("customer_id", "delivery_id AS last_delivery_id")
        )

    PROFILE_VERSIONS.declare(warehouse)
    validated = feed.withColumn("outcome", get_column_error(CUSTOMERS, feed))
    return runner.start("customer_upsert", validated, warehouse, apply_batch, every)


def _filter_newer_profiles(valid_profiles: DataFrame, versions: DataFrame) -> DataFrame:
    join_keys = ["customer_id"]
    applied_versions = PROFILE_VERSIONS.fold(
        filter_by_keys(versions, valid_profiles, join_keys)
    )
    latest = get_last_per_key(valid_profiles, join_keys, "delivery_id").join(
        applied_versions, join_keys, "left"
    )
    return latest.where("last_delivery_id IS NULL OR last_delivery_id < delivery_id")
