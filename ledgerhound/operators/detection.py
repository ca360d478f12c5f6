"""The high-amount rule: find transactions that need an alert, build their alerts and flag them."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.seeded import derived_uuid
from ledgerhound.functions.tiers import (
    alert_description,
    is_high_amount,
    severity_of_amount,
)
from ledgerhound.functions.times import timestamp_literal
from ledgerhound.policy import (
    CRITICAL,
    REASON_ON_DETECTION,
    REASON_ON_INSERT,
    THRESHOLDS,
    Thresholds,
)
from ledgerhound.primitives.keyed import union_all


def with_severity(
    transactions: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Add the ``severity`` tier of each amount, whether or not it is high enough for an alert."""
    return transactions.withColumn("severity", severity_of_amount(thresholds))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Return ``transaction_id, alert_count``. The result joins one-to-one with transactions, which avoids skew."""
    return alerts.groupBy("transaction_id").agg(F.count("*").alias("alert_count"))


def with_alert_count(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add each transaction's ``alert_count``, defaulting to 0."""
    joined = transactions.join(alert_counts(alerts), "transaction_id", "left")
    return joined.fillna({"alert_count": 0})


def filter_critically_alerted(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return transactions with at least one Critical alert."""
    critical_ids = (
        alerts.where(F.col("severity") == CRITICAL).select("transaction_id").distinct()
    )
    return transactions.join(critical_ids, "transaction_id", "left_semi")


def find_transactions_to_alert(
    transactions: DataFrame, alerts: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return high-amount transactions that have no alert, regardless of their flag or age."""
    alerted_ids = alerts.select("transaction_id").distinct()
    return transactions.where(is_high_amount(thresholds)).join(
        alerted_ids, "transaction_id", "left_anti"
    )


def build_alerts(
    transactions: DataFrame,
    run_time: datetime,
    thresholds: Thresholds = THRESHOLDS,
    keeping: Sequence[str] = (),
) -> DataFrame:
    """Build one ``fraud_alerts`` row per transaction, including the additional columns in ``keeping``.

    The alert id is deterministic and depends only on the transaction id.
    """
    return transactions.select(
        _alert_id().alias("alert_id"),
        "transaction_id",
        severity_of_amount(thresholds).alias("severity"),
        alert_description().alias("description"),
        timestamp_literal(run_time).alias("created_at"),
        *keeping,
    )


def build_rule_alerts(
    matches: Mapping[tuple[str, str], DataFrame], alerts: DataFrame, run_time: datetime
) -> DataFrame:
    """Build new ``fraud_alerts`` rows from rule ``matches``, keyed by description and severity.

    Transactions that already have an alert with the same description are skipped.
    """
    candidates = union_all(
        df.select(
            "transaction_id",
            F.lit(severity).alias("severity"),
            F.lit(description).alias("description"),
        )
        for (description, severity), df in matches.items()
    )
    key_cols = ["transaction_id", "description"]
    existing = (
        alerts.where(
            F.col("description").isin([description for description, _ in matches])
        )
        .select(*key_cols)
        .distinct()
    )
    return candidates.join(existing, key_cols, "left_anti").select(
        derived_uuid("rule", *key_cols).alias("alert_id"),
        *candidates.columns,
        timestamp_literal(run_time).alias("created_at"),
    )


def is_raised_at(run_time: datetime) -> Column:
    """Check whether a ``fraud_alerts`` row was created by ``build_alerts`` at ``run_time``."""
    return F.col("created_at").eqNullSafe(timestamp_literal(run_time)) & (
        F.col("alert_id") == _alert_id()
    )


def _alert_id() -> Column:
    return derived_uuid("alert", "transaction_id")


def flag_all(transactions: DataFrame, reason: str = REASON_ON_DETECTION) -> DataFrame:
    """Set ``is_flagged`` and overwrite ``reason`` on all given transactions."""
    return transactions.withColumns(
        {"is_flagged": F.lit(True), "reason": F.lit(reason)}
    )


def mark_flagged(
    transactions: DataFrame,
    alerts: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    reason: str = REASON_ON_DETECTION,
) -> DataFrame:
    """Return all transactions, flagging those with a high amount and no alert.

    ``alerts`` must be the pre-run snapshot: once the run's alerts are appended, no transaction qualifies.
    """
    is_high = is_high_amount(thresholds)
    has_no_alert = F.col("alert_count") == 0
    updates = {
        "is_flagged": F.when(has_no_alert, True).otherwise(F.col("is_flagged")),
        "reason": F.when(has_no_alert, reason).otherwise(F.col("reason")),
    }
    updated = with_alert_count(transactions.where(is_high), alerts).withColumns(updates)
    return transactions.where(~is_high).unionByName(updated.drop("alert_count"))


def flag_on_insert(
    payments: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Add the initial ``is_flagged`` and ``reason`` values to incoming payments."""
    is_high = is_high_amount(thresholds)
    return payments.withColumns(
        {"is_flagged": is_high, "reason": F.when(is_high, REASON_ON_INSERT)}
    )
