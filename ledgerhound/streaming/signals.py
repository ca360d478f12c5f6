"""Append-only signal streams. Each signal is emitted once and never updated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.text import email_key
from ledgerhound.functions.tiers import as_money_total, is_high_amount
from ledgerhound.functions.times import epoch_micros, to_micros
from ledgerhound.operators.validation import filter_complete_payments
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import filter_by_keys, skew_join
from ledgerhound.primitives.ordered import with_running_aggregates, slice_by_quantiles
from ledgerhound.primitives.timeline import floor_to_block
from ledgerhound.schema import MONEY_TYPE, MONEY_TOTAL_TYPE
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse
from ledgerhound.streaming import runner
from ledgerhound.streaming.totals import IncrementalAggregate

LIMIT_CROSSINGS = "daily_limit_crossings"
TAKEOVER_SIGNALS = "takeover_signals"

_EMAIL_CHANGES = "takeover_email_changes"
_HIGH_PAYMENTS = "takeover_high_payments"

_DAILY_SPEND = IncrementalAggregate(
    "daily_spend",
    keys={"customer_id": "string", "date": "date"},
    measures={"payments": ("bigint", "sum"), "spent": (MONEY_TOTAL_TYPE, "sum")},
)

_CROSSING_COLUMNS = {
    **_DAILY_SPEND.keys,
    "transaction_id": "string",
    "running_count": "bigint",
    "running_amount": MONEY_TOTAL_TYPE,
}

_TAKEOVER_COLUMNS = {
    "transaction_id": "string",
    "change_delivery_id": "bigint",
    "customer_id": "string",
    "changed_at": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
    "amount": MONEY_TYPE,
}
_CHANGE_COLUMNS = ["change_delivery_id", "customer_id", "changed_at"]
_PAYMENT_COLUMNS = ["transaction_id", "customer_id", "timestamp", "amount"]


def start_daily_limit_crossings(
    feed: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``LIMIT_CROSSINGS`` each payment that takes a customer's daily spend above the Critical threshold.

    Payments are assigned to days by event time, but running totals are computed in delivery order.
    """
    keys = list(_DAILY_SPEND.keys)

    def apply_batch(txn: WriteTransaction, payments: DataFrame) -> None:
        runner.validate_delivery_order(txn, LIMIT_CROSSINGS, payments)
        prior_totals = _DAILY_SPEND.fold(
            filter_by_keys(txn[_DAILY_SPEND.name], payments, keys)
        )
        sums = {"batch_payments": F.lit(1), "batch_spent": F.col("amount")}
        running = with_running_aggregates(
            slice_by_quantiles(payments, "delivery_id"),
            keys,
            ["delivery_id"],
            sums=sums,
        )
        spent = as_money_total(F.expr("coalesce(spent, 0) + batch_spent"))
        crossings = (
            skew_join(running, prior_totals, keys, "left")
            .where(
                (spent > thresholds.critical)
                & (spent - F.col("amount") <= thresholds.critical)
            )
            .withColumns(
                {
                    "running_count": F.expr("coalesce(payments, 0) + batch_payments"),
                    "running_amount": spent,
                }
            )
        )
        txn.append(LIMIT_CROSSINGS, crossings.select(*_CROSSING_COLUMNS))
        _DAILY_SPEND.add(
            txn, payments.selectExpr(*keys, "1 AS payments", "amount AS spent")
        )

    _DAILY_SPEND.declare(warehouse)
    warehouse.declare({LIMIT_CROSSINGS: _CROSSING_COLUMNS})
    payments = runner.deduplicate_payments(
        feed, ["delivery_id", "customer_id", "amount", "timestamp"]
    )
    spending = payments.where("customer_id IS NOT NULL AND amount > 0").withColumn(
        "date", F.to_date("timestamp")
    )
    return runner.start(LIMIT_CROSSINGS, spending, warehouse, apply_batch, every)


def start_takeover_signals(
    transaction_feed: DataFrame,
    customer_feed: DataFrame,
    warehouse: Warehouse,
    within: timedelta = timedelta(hours=24),
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``TAKEOVER_SIGNALS`` when a high-amount payment follows an email change ``within`` the given window.

    Either feed may lag arbitrarily far behind the other. A stream-stream join would keep all of a customer's
    rows in one state partition indefinitely, so both sides are stored as tables instead. Each batch joins
    its new payments to all email changes, and its new email changes to the payments from previous batches.
    """

    def apply_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        prior_payments = txn[_HIGH_PAYMENTS]
        appended = txn.append_all(
            {
                _HIGH_PAYMENTS: batch.where("transaction_id IS NOT NULL").select(
                    *_PAYMENT_COLUMNS
                ),
                _EMAIL_CHANGES: _detect_email_changes(
                    batch.where("transaction_id IS NULL"), txn.customers
                ),
            }
        )
        payments = appended[_HIGH_PAYMENTS]
        changes = appended[_EMAIL_CHANGES]
        join_keys = ["customer_id"]
        payment_signals = _detect_takeovers(
            filter_by_keys(txn[_EMAIL_CHANGES], payments, join_keys), payments, within
        )
        change_signals = _detect_takeovers(
            changes, filter_by_keys(prior_payments, changes, join_keys), within
        )
        txn.append(TAKEOVER_SIGNALS, payment_signals.union(change_signals))

    tables = {
        TAKEOVER_SIGNALS: _TAKEOVER_COLUMNS,
        _EMAIL_CHANGES: _CHANGE_COLUMNS,
        _HIGH_PAYMENTS: _PAYMENT_COLUMNS,
    }
    warehouse.declare(
        {
            name: {c: _TAKEOVER_COLUMNS[c] for c in columns}
            for name, columns in tables.items()
        }
    )

    payments = filter_complete_payments(transaction_feed).select(
        "delivery_id", *_PAYMENT_COLUMNS
    )
    profiles = customer_feed.dropna(subset=["customer_id", "email"]).selectExpr(
        "delivery_id",
        "delivery_id AS change_delivery_id",
        "customer_id",
        "received_at AS changed_at",
        "email",
    )
    events = runner.deduplicate_deliveries(
        payments.unionByName(profiles, allowMissingColumns=True),
        ["transaction_id", "change_delivery_id"],
        ["customer_id", "timestamp", "amount", "changed_at", "email"],
    )
    relevant_events = events.where(is_high_amount(thresholds) | F.isnotnull("email"))
    return runner.start(
        TAKEOVER_SIGNALS, relevant_events, warehouse, apply_batch, every
    )


def _detect_email_changes(profiles: DataFrame, customers: DataFrame) -> DataFrame:
    stored_emails = customers.selectExpr("customer_id", "email AS stored_email")
    changes = profiles.join(stored_emails, "customer_id").where(
        email_key() != email_key("stored_email")
    )
    return changes.select(*_CHANGE_COLUMNS)


def _detect_takeovers(
    changes: DataFrame, payments: DataFrame, within: timedelta
) -> DataFrame:
    """Range-join email changes to payments, comparing only the same and next time block, not a customer's history."""
    width = to_micros(within)
    block_start = floor_to_block(epoch_micros("changed_at"), width)
    changes = changes.withColumn(
        "block", F.explode(F.array(block_start, block_start + width))
    )
    payments = payments.withColumn(
        "block", floor_to_block(epoch_micros("timestamp"), width)
    )
    delay = epoch_micros("timestamp") - epoch_micros("changed_at")
    return (
        payments.join(changes, ["customer_id", "block"])
        .where(delay.between(0, width))
        .select(*_TAKEOVER_COLUMNS)
    )
