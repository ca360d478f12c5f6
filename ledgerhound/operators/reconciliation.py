"""Reconciliation checks for cross-table inconsistencies that the declared constraints don't cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import (
    described_amount,
    is_high_amount,
    money_sum,
    severity_of_amount,
)
from ledgerhound.operators.detection import alert_counts, with_alert_count
from ledgerhound.operators.graph import get_valid_links
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import mark_key_exists, skew_join
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables


def reconcile_flags(
    transactions: DataFrame, alerts: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return transactions whose amount, flag and alerts are inconsistent, with the first matching ``finding``."""
    is_high = is_high_amount(thresholds)
    is_flagged = F.expr("is_flagged IS TRUE")
    has_alert = F.expr("alert_count > 0")
    finding = (
        F.when(is_high & ~is_flagged & ~has_alert, "missed")
        .when(has_alert & ~is_flagged, "alerted_not_flagged")
        .when(is_flagged & ~has_alert, "flagged_not_alerted")
        .when(has_alert & ~is_high, "alerted_not_high")
        .when(F.col("alert_count") > 1, "several_alerts")
    )
    return (
        with_alert_count(transactions, alerts)
        .select(
            "transaction_id",
            "amount",
            "is_flagged",
            "alert_count",
            finding.alias("finding"),
        )
        .where("finding IS NOT NULL")
    )


def find_stale_alerts(
    alerts: DataFrame, transactions: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return alerts whose severity or described amount doesn't match the current transaction amount."""
    comparison = alerts.join(transactions, "transaction_id").select(
        "alert_id",
        "transaction_id",
        "amount",
        described_amount().alias("described_amount"),
        "severity",
        severity_of_amount(thresholds).alias("expected_severity"),
    )
    return comparison.where(
        "severity IS DISTINCT FROM expected_severity OR described_amount != amount"
    )


def find_account_owner_mismatches(
    transactions: DataFrame, accounts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return totals per payer and account where the payer isn't the owner, and whether the two share a device."""
    # Pre-aggregate so that the join processes one row per payer and account instead of one per payment.
    totals = transactions.groupBy("customer_id", "account_id").agg(
        F.count("*").alias("transaction_count"),
        F.count_if("is_flagged").alias("flagged_count"),
        money_sum().alias("total_amount"),
    )
    owners = accounts.selectExpr("account_id", "customer_id AS owner_id")
    mismatches = materialize(
        totals.join(owners, "account_id").where("customer_id != owner_id")
    )
    join_keys = ["customer_id", "owner_id"]
    sharing_pairs = _find_pairs_sharing_device(
        mismatches.select(*join_keys).distinct(), links
    )
    return mark_key_exists(mismatches, sharing_pairs, join_keys, "share_device").select(
        "customer_id", "account_id", "owner_id", *totals.columns[2:], "share_device"
    )


def _find_pairs_sharing_device(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pairs that share a device, joining from the customer with fewer devices to the other's links."""
    device_counts = links.groupBy("customer_id").count()
    for key in ("customer_id", "owner_id"):
        pairs = skew_join(pairs, device_counts.toDF(key, f"{key}_devices"), key)
    return (
        pairs.selectExpr(
            "customer_id",
            "owner_id",
            "if(customer_id_devices <= owner_id_devices, customer_id, owner_id) AS fewer",
            "if(customer_id_devices <= owner_id_devices, owner_id, customer_id) AS more",
        )
        .join(links.selectExpr("customer_id AS fewer", "device_id"), "fewer")
        .join(
            links.selectExpr("customer_id AS more", "device_id"),
            ["more", "device_id"],
            "left_semi",
        )
        .select("customer_id", "owner_id")
        .distinct()
    )


def find_attribution_gaps(tables: Tables) -> DataFrame:
    """Return customers whose alerts as payer differ from those the graph attributes to them by device."""
    alerts = materialize(
        tables.bank_transactions.join(
            alert_counts(tables.fraud_alerts), "transaction_id"
        )
        .groupBy("customer_id", "device_id")
        .agg(F.sum("alert_count").alias("alerts"))
    )
    device_alerts = alerts.groupBy("device_id").agg(
        F.sum("alerts").alias("device_alerts")
    )
    by_device = (
        skew_join(get_valid_links(tables), device_alerts, "device_id")
        .join(alerts, ["customer_id", "device_id"], "left")
        .selectExpr(
            "customer_id",
            "0 AS payer_alerts",
            "device_alerts",
            "coalesce(alerts, 0) AS both_alerts",
        )
    )
    by_payer = alerts.selectExpr(
        "customer_id",
        "alerts AS payer_alerts",
        "0 AS device_alerts",
        "0 AS both_alerts",
    )
    return (
        by_device.unionByName(by_payer)
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in by_payer.columns[1:]))
        .where("both_alerts < greatest(payer_alerts, device_alerts)")
        .join(tables.customers.select("customer_id"), "customer_id")
    )
