"""Customer and alert analytics for fraud investigations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import as_money_total, money_sum, risk_level
from ledgerhound.functions.times import epoch_micros, to_micros
from ledgerhound.operators.behaviour import customer_timeline
from ledgerhound.operators.detection import with_alert_count
from ledgerhound.policy import CRITICAL, SEVERITIES
from ledgerhound.primitives.keyed import skew_join, sparse_join
from ledgerhound.primitives.ordered import with_running_aggregates, slice_by_quantiles
from ledgerhound.primitives.timeline import sessionize
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables


def customer_risk_profile(
    tables: Tables, customer_alerts: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer with their risk level and account, device, spending and alert metrics.

    Each table is pre-aggregated to one row per customer, so all joins are one-to-one on the same key.
    ``customer_alerts`` is an optional precomputed join of alerts and transactions, with ``customer_id`` and
    ``severity``. If it is provided, the transactions are scanned only once.
    """
    severities = F.lit(list(SEVERITIES))
    severity_rank = F.array_position(severities, F.col("severity"))
    payments = tables.bank_transactions.withColumn("is_payment", F.lit(True))
    if customer_alerts is None:
        alerts = tables.fraud_alerts.groupBy("transaction_id").agg(
            F.count("*").alias("alerts"), F.max(severity_rank).alias("gravity")
        )
        activity = sparse_join(payments, alerts, ["transaction_id"], "left")
    else:
        alerts = customer_alerts.select(
            "customer_id", F.lit(1).alias("alerts"), severity_rank.alias("gravity")
        )
        activity = payments.unionByName(alerts, allowMissingColumns=True)
    activity_stats = activity.groupBy("customer_id").agg(
        F.count("is_payment").alias("transaction_count"),
        F.sum("amount").alias("amount"),
        F.count_if("is_flagged").alias("flagged_count"),
        F.max("timestamp").alias("last_transaction_at"),
        F.sum("alerts").alias("alert_count"),
        F.max("gravity").cast("int").alias("gravity"),
    )
    account_stats = tables.accounts.groupBy("customer_id").agg(
        F.count("*").alias("account_count"), F.sum("balance").alias("balance")
    )
    device_stats = tables.customer_devices.groupBy("customer_id").agg(
        F.count("*").alias("device_count")
    )

    profile = tables.customers
    for stats in (account_stats, device_stats, activity_stats):
        profile = profile.join(stats, "customer_id", "left")
    count_columns = [
        "account_count",
        "device_count",
        "transaction_count",
        "flagged_count",
        "alert_count",
    ]
    return profile.fillna(0, count_columns).select(
        "customer_id",
        risk_level().alias("risk_level"),
        "account_count",
        as_money_total("balance").alias("total_balance"),
        "device_count",
        "transaction_count",
        as_money_total("amount").alias("total_amount"),
        "flagged_count",
        "last_transaction_at",
        "alert_count",
        F.get(severities, F.col("gravity") - 1).alias("worst_severity"),
    )


def customer_activity(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each payer's transactions, in total (``transaction_count``) and with alerts (``alerted_transactions``)."""
    by_customer = with_alert_count(transactions, alerts).groupBy("customer_id")
    return by_customer.agg(
        F.count("*").alias("transaction_count"),
        F.expr("count_if(alert_count > 0) AS alerted_transactions"),
    )


def risk_level_alert_rates(tables: Tables) -> DataFrame:
    """Return alerted customer and transaction counts and the alert rate per risk level and sign-up year."""
    activity = customer_activity(tables.bank_transactions, tables.fraud_alerts)
    return (
        tables.customers.join(activity, "customer_id", "left")
        .fillna(0, ["transaction_count", "alerted_transactions"])
        .groupBy(
            risk_level().alias("risk_level"), F.year("join_date").alias("join_year")
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.expr("count_if(alerted_transactions > 0) AS alerted_customers"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("alerted_transactions").alias("alerted_transactions"),
        )
        .withColumn(
            "alert_rate", F.try_divide("alerted_transactions", "transaction_count")
        )
    )


def _alerts_with_customer(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    return alerts.join(transactions.where("customer_id IS NOT NULL"), "transaction_id")


def alert_cases(
    alerts: DataFrame, transactions: DataFrame, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sessionize each payer's timestamped alerts into cases. A gap longer than ``max_gap`` starts a new case."""
    dated_alerts = materialize(
        _alerts_with_customer(
            alerts.where("created_at IS NOT NULL"), transactions
        ).select("customer_id", "transaction_id", "amount", "severity", "created_at")
    ).withColumn("at", epoch_micros("created_at"))
    sessionized = sessionize(
        dated_alerts, ["customer_id"], "at", "at", pause=to_micros(max_gap) + 1
    )
    per_transaction = sessionized.groupBy(
        "customer_id", "session", "transaction_id", "amount"
    ).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("alerts"),
        F.count_if(F.col("severity") == CRITICAL).alias("critical"),
    )
    cases = per_transaction.groupBy("customer_id", "session").agg(
        F.min("first_at").alias("opened_at"),
        F.max("last_at").alias("last_alert_at"),
        F.sum("alerts").alias("alert_count"),
        F.sum("critical").alias("critical_count"),
        F.count("*").alias("transaction_count"),
        money_sum().alias("total_amount"),
    )
    return cases.drop("session")


def activity_around_alerts(
    alerts: DataFrame, transactions: DataFrame, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """For each alert, count and sum the payer's payments within ``window`` before and after its transaction.

    Each metric is the difference between the payer's running totals at two timestamps. A range join would
    produce a row for every payment near every alert, which is quadratic for a high-volume customer.
    """
    window_us = to_micros(window)
    payments = customer_timeline(transactions).select(
        "transaction_id", "customer_id", "at", "amount"
    )
    alerted_payments = payments.join(
        alerts.select("transaction_id").distinct(), "transaction_id", "left_semi"
    )
    # Emit the four window boundaries, each with the sign its running total takes in the before and after sums.
    boundaries = materialize(alerted_payments.drop("amount")).selectExpr(
        "transaction_id",
        "customer_id",
        f"stack(4, at - {window_us}, -1, 0, at, 1, 0, at + 1, 0, -1, at + {window_us} + 1, 0, 1) AS (at, before, after)",
    )
    events = payments.unionByName(boundaries, allowMissingColumns=True)
    timeline = slice_by_quantiles(events, "at", "transaction_id", per="customer_id")
    sums = {"payments": F.isnotnull("amount").cast("int"), "paid": F.col("amount")}
    totals = with_running_aggregates(
        timeline, ["customer_id"], ["at"], sums=sums, strict=True
    ).where("amount IS NULL")
    metrics = totals.groupBy("transaction_id", "customer_id").agg(
        F.expr("sum(payments * before) AS count_before"),
        money_sum(as_money_total("paid") * F.col("before")).alias("amount_before"),
        F.expr("sum(payments * after) AS count_after"),
        money_sum(as_money_total("paid") * F.col("after")).alias("amount_after"),
    )
    return (
        alerts.select("alert_id", "transaction_id")
        .join(metrics, "transaction_id")
        .drop("transaction_id")
    )


def risk_score_at_transaction(
    transaction_feed: DataFrame, customer_feed: DataFrame, customers: DataFrame
) -> DataFrame:
    """Look up each incoming payment's point-in-time risk score, falling back to the stored score.

    This is an as-of join: profiles and payments are unioned into one timeline and the latest profile is forward-filled.
    """
    payments = transaction_feed.where(
        "customer_id IS NOT NULL AND timestamp IS NOT NULL"
    ).select(
        "delivery_id", "customer_id", "timestamp", epoch_micros("timestamp").alias("at")
    )
    profiles = customer_feed.where("customer_id IS NOT NULL").select(
        "customer_id",
        epoch_micros("received_at").alias("at"),
        F.struct("received_at", "delivery_id", "risk_score").alias("profile"),
    )
    events = payments.unionByName(profiles, allowMissingColumns=True)
    timeline = slice_by_quantiles(events, "at", "delivery_id", per="customer_id")
    as_of = with_running_aggregates(
        timeline.distinct(),
        ["customer_id"],
        ["at"],
        maxima={"latest": F.col("profile")},
    )
    stored_scores = customers.select(
        "customer_id", F.struct("risk_score").alias("stored")
    )
    return (
        skew_join(
            as_of.where("delivery_id IS NOT NULL"), stored_scores, "customer_id", "left"
        )
        .selectExpr(
            "delivery_id",
            "customer_id",
            "timestamp",
            "if(latest IS NOT NULL, latest.risk_score, stored.risk_score) AS risk_score",
            "CASE WHEN latest IS NOT NULL THEN 'feed' WHEN stored IS NOT NULL THEN 'stored' "
            "ELSE 'unknown' END AS origin",
        )
        .withColumn("risk_level", risk_level())
    )
