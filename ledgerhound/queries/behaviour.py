"""Detection rules beyond the fixed amount threshold."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import behaviour, scorecard
from ledgerhound.queries.common import load_current_tables


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a customer's fifth and subsequent payments within a ten-minute window."""
    return behaviour.velocity_alerts(
        load_current_tables(spark, data_dir).bank_transactions
    )


def split_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: large totals split into three or more below-threshold payments within a day."""
    return behaviour.split_payment_alerts(
        load_current_tables(spark, data_dir).bank_transactions
    )


def location_mismatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who pay in two different locations within an hour."""
    return behaviour.location_mismatch_alerts(
        load_current_tables(spark, data_dir).bank_transactions
    )


def flagged_location_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-amount transactions in locations whose flag rate is at least 1.5 times the overall rate."""
    return behaviour.flagged_location_alerts(
        load_current_tables(spark, data_dir).bank_transactions
    )


def new_device_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-amount transactions in which an established customer uses a device for the first time."""
    tables = load_current_tables(spark, data_dir)
    return behaviour.new_device_alerts(
        tables.bank_transactions, tables.customer_devices
    )


def amount_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts more than three standard deviations above the customer's historical mean."""
    return behaviour.amount_outlier_alerts(
        load_current_tables(spark, data_dir).bank_transactions
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges duplicated under a new transaction ID within two minutes."""
    return behaviour.duplicate_charges(
        load_current_tables(spark, data_dir).bank_transactions
    )


def merchant_flag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily spikes in a merchant's flagged transactions, which suggest the merchant is compromised."""
    return behaviour.merchant_flag_spikes(
        load_current_tables(spark, data_dir).bank_transactions
    )


def card_testing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: sizeable payments that follow three or more very small ones within an hour."""
    return behaviour.card_testing_alerts(
        load_current_tables(spark, data_dir).bank_transactions
    )


def dormant_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-amount transactions from accounts that had been inactive for at least 60 days."""
    return behaviour.dormant_account_alerts(
        load_current_tables(spark, data_dir).bank_transactions
    )


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule against manual review outcomes to help decide which rules to enable."""
    tables = load_current_tables(spark, data_dir)
    return scorecard.build_rule_scorecard(
        scorecard.find_rule_hits(tables.bank_transactions), tables.review_outcomes
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreviewed transactions that trigger any rule, ranked by descending number of rule hits."""
    tables = load_current_tables(spark, data_dir)
    return scorecard.build_review_queue(
        scorecard.find_rule_hits(tables.bank_transactions), tables.review_outcomes
    )
