"""Analytical queries for fraud investigations and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import backlog, investigation, trends
from ledgerhound.queries.common import load_current_tables


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's risk level, accounts, devices, spending and alerts in one row."""
    return investigation.customer_risk_profile(load_current_tables(spark, data_dir))


def risk_level_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert rates by customer risk level and sign-up year."""
    return investigation.risk_level_alert_rates(load_current_tables(spark, data_dir))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's alerts into cases, starting a new case after a gap of more than 72 hours."""
    tables = load_current_tables(spark, data_dir)
    return investigation.alert_cases(tables.fraud_alerts, tables.bank_transactions)


def activity_around_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payer's activity in the 24 hours before and after each alerted transaction."""
    tables = load_current_tables(spark, data_dir)
    return investigation.activity_around_alerts(
        tables.fraud_alerts, tables.bank_transactions
    )


def risk_score_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming payment with the customer's risk score as of the transaction time."""
    tables = load_current_tables(spark, data_dir)
    return investigation.risk_score_at_transaction(
        tables.transaction_feed, tables.customer_feed, tables.customers
    )


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from a high-amount transaction to its first alert, by month and severity."""
    tables = load_current_tables(spark, data_dir)
    return trends.compute_detection_latency(
        tables.bank_transactions, tables.fraud_alerts
    )


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of alerted transactions pending review: count, amount and oldest transaction."""
    return backlog.review_backlog(load_current_tables(spark, data_dir))


def flagged_amount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged transactions by every combination of month, merchant and location."""
    return trends.build_flagged_amount_cube(
        load_current_tables(spark, data_dir).bank_transactions
    )


def weekly_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly alert counts per severity, with week-over-week change and moving average."""
    return trends.compute_weekly_severity_trend(
        load_current_tables(spark, data_dir).fraud_alerts
    )


def top_merchants_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by flagged amount in each location."""
    return trends.get_top_merchants_per_location(
        load_current_tables(spark, data_dir).bank_transactions
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest thresholds from 1000 to 10000, comparing alert volume with confirmed fraud detected."""
    tables = load_current_tables(spark, data_dir)
    return trends.backtest_thresholds(tables.bank_transactions, tables.review_outcomes)


def flagged_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate rules: combinations of merchant, location, device type and account type associated with flags."""
    return trends.mine_flagged_patterns(load_current_tables(spark, data_dir))
