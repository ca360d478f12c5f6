"""Jobs that raise high-amount alerts, from standalone detection to the end-to-end reporting pipeline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.errors import DataQualityError
from ledgerhound.functions.tiers import is_high_amount
from ledgerhound.operators import behaviour, charts, detection, reports
from ledgerhound.operators.graph import alerted_payments
from ledgerhound.operators.investigation import customer_risk_profile
from ledgerhound.operators.preparation import generate_probe_transactions
from ledgerhound.plans import graph_store, loading, onboarding, publishing
from ledgerhound.policy import (
    CRITICAL,
    FLAGGED_LOCATION,
    HIGH,
    LOCATION_MISMATCH,
    MODERATE,
    THRESHOLDS,
    Thresholds,
)
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.schema import BANK_TRANSACTIONS, FRAUD_ALERTS
from ledgerhound.sources.catalog import PublishedWarehouse
from ledgerhound.sources.scratch import materialize, temporary_scratch
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse

ALERT_REPORT = "alert_report"
PROBE_REPORT = "probe_report"
RISK_PROFILE = "customer_risk_profile"
HEATMAP_MATRIX = "heatmap_matrix"
RULE_ALERTS = "stored_rule_alerts"

# Expected alert severity for each probe transaction amount.
PROBE_SEVERITY_BY_AMOUNT = {5000: MODERATE, 7000: HIGH, 9000: CRITICAL}


def detect(
    txn: WriteTransaction,
    run_time: datetime,
    thresholds: Thresholds = THRESHOLDS,
    set_flags: bool = True,
) -> DataFrame:
    """Append and return alerts for pending transactions, also flagging the transactions if ``set_flags`` is true.

    The alerts are derived from the flagged rows as written, so both cover the same transactions.
    """
    if set_flags:
        with temporary_scratch(txn.spark):
            candidates = txn.select(BANK_TRANSACTIONS.name, is_high_amount(thresholds))
            to_alert = detection.find_transactions_to_alert(
                candidates.rows.drop("_file"), txn.fraud_alerts, thresholds
            )
            to_alert = txn.upsert(
                BANK_TRANSACTIONS.name,
                detection.flag_all(to_alert),
                "transaction_id",
                among=candidates,
            )
    else:
        to_alert = detection.find_transactions_to_alert(
            txn.bank_transactions, txn.fraud_alerts, thresholds
        )
    return txn.append(
        FRAUD_ALERTS.name, detection.build_alerts(to_alert, run_time, thresholds)
    )


def run_detection(
    warehouse: Warehouse,
    run_time: datetime,
    thresholds: Thresholds = THRESHOLDS,
    set_flags: bool = True,
) -> DataFrame:
    """Run ``detect`` as a standalone, idempotent job. Flags and alerts are committed atomically."""
    with warehouse.change() as txn:
        return detect(txn, run_time, thresholds, set_flags)


def get_detection_state(warehouse: Warehouse, new_alerts: DataFrame) -> DataFrame:
    """Return each stored transaction's flag, reason and alert count, with its alert from ``new_alerts``, if any."""
    alert_columns = [
        f"{column} AS new_{column}"
        for column in ("severity", "description", "created_at")
    ]
    return (
        detection.with_alert_count(warehouse.bank_transactions, warehouse.fraud_alerts)
        .select("transaction_id", "is_flagged", "reason", "alert_count")
        .join(
            new_alerts.selectExpr("transaction_id", *alert_columns),
            "transaction_id",
            "left",
        )
    )


def store_rule_alerts(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Store high-amount, location mismatch and flagged location alerts in one commit, without duplicates.

    High-amount detection runs first, because any existing alert would suppress the high-amount one. Returns all
    alerts stored by this job, including those from earlier runs.
    """
    with warehouse.change() as txn:
        amount_alerts = detect(txn, run_time)
        payments = txn.bank_transactions
        hits = {
            LOCATION_MISMATCH: behaviour.location_mismatch_alerts(payments),
            FLAGGED_LOCATION: behaviour.flagged_location_alerts(payments),
        }
        rule_alerts = txn.append(
            FRAUD_ALERTS.name,
            detection.build_rule_alerts(hits, txn.fraud_alerts, run_time),
        )
        txn.append(RULE_ALERTS, amount_alerts.unionByName(rule_alerts))
    return warehouse[RULE_ALERTS]


def feed_to_alert_report(
    warehouse: PublishedWarehouse, source: Folder, run_time: datetime
) -> DataFrame:
    """Ingest the feed, run detection, publish the tables, recreate the views and write the alert report.

    Every stage is idempotent, so an interrupted run can simply be restarted.
    ``is_new`` marks the alerts that the rule raised at ``run_time``.
    """

    def ingest_and_detect(txn: WriteTransaction) -> None:
        loading.append_deliveries(txn, BANK_TRANSACTIONS, source.transaction_feed)
        detect(txn, run_time)

    publishing.publish_missing_tables(warehouse, source, after=ingest_and_detect)
    publishing.publish_views(warehouse)
    with warehouse.change() as txn:
        _write_report(
            txn, ALERT_REPORT, detection.is_raised_at(run_time).alias("is_new")
        )
    return reports.newest_first(warehouse[ALERT_REPORT])


def report_current_tables(
    warehouse: PublishedWarehouse, source: Folder, run_time: datetime
) -> DataFrame:
    """Run ``feed_to_alert_report``, then refresh the graph and write the risk profile and heatmap matrix.

    Returns per-customer counts of alerts on their own payments and alerts reachable through their devices, and
    how many of each were raised at ``run_time``.
    """
    feed_to_alert_report(warehouse, source, run_time)
    # Materialize this join because the alert nodes, graph reports and risk profile all reuse it.
    alerted = materialize(alerted_payments(warehouse, keeping=["customer_id"]))
    graph = graph_store.refresh_graph(
        warehouse, warehouse, alerted=alerted.drop("customer_id")
    )
    with warehouse.change() as txn:
        matrix = charts.merchant_location_matrix(graph)
        txn.replace_all(
            {RISK_PROFILE: customer_risk_profile(txn, alerted), HEATMAP_MATRIX: matrix}
        )
    new_alert_counts = (
        warehouse[ALERT_REPORT]
        .groupBy("customer_id")
        .agg(F.count_if("is_new").alias("new_alerts"))
    )
    per_device = graph.alerted.groupBy("device_id").agg(
        F.count("*").alias("alerts"),
        F.count_if(detection.is_raised_at(run_time)).alias("new"),
    )
    devices_by_customer = skew_join(graph.uses, per_device, "device_id").groupBy(
        "customer_id"
    )
    path_counts = devices_by_customer.agg(
        F.sum("alerts").alias("path_count"), F.sum("new").alias("new_paths")
    )
    output_columns = "transaction_count flagged_count alert_count new_alerts worst_severity path_count new_paths".split()
    profile = (
        warehouse[RISK_PROFILE]
        .join(new_alert_counts, "customer_id", "left")
        .join(path_counts, "customer_id", "left")
    )
    return profile.select("customer_id", *output_columns).fillna(0)


def run_severity_probes(
    sandbox: Warehouse, lookup: DataFrame, run_time: datetime, seed: int
) -> DataFrame:
    """Verify on a ``sandbox`` copy of the tables that each severity is raised, and return the alert report.

    Customers are pseudonymized first so that the report can be shared. Nothing is committed unless every
    probe gets its expected severity. No probes are generated if no account has a known owner.
    """
    if PROBE_REPORT not in sandbox:
        with sandbox.change() as txn:
            onboarding.substitute_identities(txn, lookup, seed)
            probes = txn.append(
                BANK_TRANSACTIONS.name,
                generate_probe_transactions(
                    txn, list(PROBE_SEVERITY_BY_AMOUNT), run_time, seed
                ),
            )
            new_alerts = detect(txn, run_time)
            amount_by_id = dict(probes.select("transaction_id", "amount").collect())
            is_probe = F.col("transaction_id").isin(list(amount_by_id))
            actual_severities = {
                amount_by_id[alert.transaction_id]: alert.severity
                for alert in new_alerts.where(is_probe).collect()
            }
            if amount_by_id and actual_severities != PROBE_SEVERITY_BY_AMOUNT:
                raise DataQualityError(
                    f"the probes came out as {actual_severities}, not as {PROBE_SEVERITY_BY_AMOUNT}"
                )
            _write_report(txn, PROBE_REPORT, is_probe.alias("is_probe"))
    return reports.newest_first(sandbox[PROBE_REPORT])


def _write_report(txn: WriteTransaction, table_name: str, flag_column: Column) -> None:
    alerts = txn.fraud_alerts.select(
        "alert_id",
        "transaction_id",
        flag_column,
        "severity",
        "description",
        "created_at",
    )
    txn.replace(
        table_name,
        reports.get_alert_details(alerts, txn.bank_transactions, txn.customers),
    )
