"""Behavioural detection rules that evaluate a payment in the context of related transactions.

Data can be heavily skewed towards one customer, so no rule sorts a customer's history in a single task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.ratios import rate_at_least
from ledgerhound.functions.text import normalize_text
from ledgerhound.functions.tiers import as_money_total, is_high_amount
from ledgerhound.functions.times import epoch_micros, to_micros
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import mark_key_exists, skew_join
from ledgerhound.primitives.ordered import with_running_aggregates, slice_by_quantiles
from ledgerhound.primitives.timeline import (
    floor_to_block,
    find_successors_within_span,
    with_trailing_sums,
)
from ledgerhound.sources.scratch import materialize

# Default rule parameters.
VELOCITY_SPAN = timedelta(minutes=10)
VELOCITY_COUNT = 5
SPLIT_SPAN, SPLIT_PIECES = timedelta(hours=24), 3
TRIAL_SPAN = timedelta(hours=1)
TRIALS = 3
TRIAL_LIMIT = 10
STRIKE_ABOVE = 1000
TRAVEL_SPAN = timedelta(hours=1)
DORMANCY_PERIOD = timedelta(days=60)
OUTLIER_HISTORY, OUTLIER_Z_SCORE = 10, 3.0


def customer_timeline(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null ``customer_id``, adding the timestamp in epoch microseconds as ``at``."""
    return transactions.where("customer_id IS NOT NULL").withColumn(
        "at", epoch_micros("timestamp")
    )


def velocity_alerts(
    transactions: DataFrame,
    span: timedelta = VELOCITY_SPAN,
    min_count: int = VELOCITY_COUNT,
) -> DataFrame:
    """Return transactions whose customer has at least ``min_count`` transactions in the trailing ``span``."""
    payments = customer_timeline(transactions).select(
        "transaction_id", "customer_id", "timestamp", "amount", "at"
    )
    sums = {"window_count": F.lit(1), "paid": F.col("amount")}
    return (
        with_trailing_sums(payments, ["customer_id"], "at", to_micros(span), sums)
        .where(F.col("window_count") >= min_count)
        .select(
            "transaction_id",
            "customer_id",
            "timestamp",
            "window_count",
            as_money_total("paid").alias("window_amount"),
        )
    )


def is_split_payment_candidate(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Check whether the amount is above half the alert threshold without exceeding the threshold itself."""
    return ~is_high_amount(thresholds) & (F.col("amount") * 2 > thresholds.alert)


def split_payment_alerts(
    transactions: DataFrame,
    span: timedelta = SPLIT_SPAN,
    min_payments: int = SPLIT_PIECES,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return split-payment candidates whose customer has at least ``min_payments`` of them in the trailing ``span``.

    Each candidate is added to the customer's running totals at its timestamp and expires just after ``span``.
    """
    window_events = customer_timeline(
        transactions.where(is_split_payment_candidate(thresholds))
    ).selectExpr(
        "transaction_id",
        "customer_id",
        "timestamp",
        f"stack(2, at, 1, amount, at + {to_micros(span)} + 1, 0, -amount) AS (at, enters, amount)",
    )
    sums = {
        "entered": F.col("enters"),
        "expired": 1 - F.col("enters"),
        "paid": F.col("amount"),
    }
    timeline = slice_by_quantiles(
        window_events, "at", "transaction_id", per="customer_id"
    )
    candidates = materialize(
        with_running_aggregates(timeline, ["customer_id"], ["at"], sums=sums).where(
            "enters = 1"
        )
    )
    # The oldest candidate in a window is the one whose count of predecessors equals the window's expired count.
    timestamp_counts = candidates.groupBy("customer_id", "timestamp", "entered").count()
    window_starts = timestamp_counts.selectExpr(
        "customer_id", "entered - count AS expired", "timestamp AS first_at"
    )
    matches = candidates.withColumn("piece_count", F.expr("entered - expired")).where(
        F.col("piece_count") >= min_payments
    )
    return skew_join(matches, window_starts, ["customer_id", "expired"]).select(
        "transaction_id",
        "customer_id",
        "first_at",
        "piece_count",
        as_money_total("paid").alias("piece_amount"),
    )


def card_testing_alerts(
    transactions: DataFrame,
    span: timedelta = TRIAL_SPAN,
    min_test_charges: int = TRIALS,
    max_test_amount: int = TRIAL_LIMIT,
    large_amount_threshold: int = STRIKE_ABOVE,
) -> DataFrame:
    """Return payments above ``large_amount_threshold`` that follow the customer's test charges within ``span``.

    Fraudsters test a stolen card with small charges first. A test charge is an amount from 0 to ``max_test_amount``.
    """
    is_test = F.col("amount").between(0, max_test_amount)
    is_large = F.col("amount") > large_amount_threshold
    payments = customer_timeline(transactions.where(is_test | is_large))
    return (
        with_trailing_sums(
            payments,
            ["customer_id"],
            "at",
            to_micros(span),
            {"trial_count": is_test.cast("int")},
        )
        .where(is_large & (F.col("trial_count") >= min_test_charges))
        .select("transaction_id", "customer_id", "amount", "timestamp", "trial_count")
    )


def dormant_account_alerts(
    transactions: DataFrame,
    idle_period: timedelta = DORMANCY_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return high-amount transactions made at least ``idle_period`` after the account's previous transaction."""
    high_amounts = transactions.where(is_high_amount(thresholds))
    buckets = transactions.where("account_id IS NOT NULL").groupBy(
        "account_id", dormancy_time_bucket(idle_period)
    )
    reactivations = find_reactivations(
        buckets.agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        ),
        idle_period,
    )
    return skew_join(high_amounts, reactivations, ["account_id", "timestamp"]).select(
        "transaction_id", "account_id", "amount", "timestamp", "last_used_at"
    )


def dormancy_time_bucket(idle_period: timedelta = DORMANCY_PERIOD) -> Column:
    """Return a payment's time bucket as ``block``, sized so that a gap of ``idle_period`` cannot fit in one bucket."""
    return floor_to_block(
        epoch_micros("timestamp"), max(to_micros(idle_period), 1)
    ).alias("block")


def find_reactivations(
    buckets: DataFrame, idle_period: timedelta = DORMANCY_PERIOD
) -> DataFrame:
    """Return ``account_id, timestamp, last_used_at`` for the first activity after each gap of at least ``idle_period``.

    ``buckets`` holds the ``first`` and ``last`` timestamp per account and time bucket.
    """
    last_used = (
        F.lag("last")
        .over(Window.partitionBy("account_id").orderBy("block"))
        .alias("last_used_at")
    )
    activity = buckets.select(
        "account_id", F.col("first").alias("timestamp"), last_used
    )
    return activity.where(F.col("timestamp") - F.col("last_used_at") >= idle_period)


def location_mismatch_alerts(
    transactions: DataFrame, span: timedelta = TRAVEL_SPAN
) -> DataFrame:
    """Return transactions within ``span`` of the customer's previous one but at a different location.

    The comparison ignores case and leading or trailing spaces. Transactions without a location are skipped.
    """
    output_cols = ["transaction_id", "location", "timestamp"]
    payments = (
        customer_timeline(transactions)
        .where(normalize_text("location").isNotNull())
        .select("customer_id", "at", *output_cols)
    )
    return (
        find_successors_within_span(
            payments,
            ["customer_id"],
            ["at", "transaction_id"],
            to_micros(span),
            output_cols,
        )
        .where(normalize_text("location") != normalize_text("previous.location"))
        .selectExpr(
            "transaction_id",
            "customer_id",
            "location",
            "timestamp",
            *(f"previous.{column} AS previous_{column}" for column in output_cols),
        )
    )


def duplicate_charges(
    transactions: DataFrame,
    span: timedelta = timedelta(minutes=2),
    keeping: Sequence[str] = (),
) -> DataFrame:
    """Return charges with the same account, merchant and amount as one at most ``span`` earlier.

    ``keeping`` lists additional columns to include in the output.
    """
    key_cols = ["account_id", "merchant", "amount"]
    charges = transactions.where(
        "account_id IS NOT NULL AND merchant IS NOT NULL AND amount > 0"
    )
    charges = charges.withColumn("at", epoch_micros("timestamp"))
    duplicates = find_successors_within_span(
        charges, key_cols, ["at", "transaction_id"], to_micros(span), ["transaction_id"]
    )
    return duplicates.selectExpr(
        "transaction_id",
        "previous.transaction_id AS previous_transaction_id",
        *key_cols,
        "timestamp",
        *keeping,
    )


def flagged_location_alerts(
    transactions: DataFrame, thresholds: Thresholds = THRESHOLDS, **risk_options: float
) -> DataFrame:
    """Return high-amount transactions in the locations that ``filter_high_risk_locations`` selects with ``risk_options``."""
    payments = transactions.where("location IS NOT NULL")
    counts = payments.groupBy("location").agg(
        F.count("*").alias("rows"), F.count_if("is_flagged").alias("flagged")
    )
    return skew_join(
        payments.where(is_high_amount(thresholds)),
        filter_high_risk_locations(counts, **risk_options),
        "location",
    ).select("transaction_id", "location", "amount", "location_rate", "overall_rate")


def filter_high_risk_locations(
    counts: DataFrame, min_transactions: int = 20, factor: float = 1.5
) -> DataFrame:
    """Return locations flagged at ``factor`` times the overall rate or more, given ``location, rows, flagged`` counts."""
    overall = counts.selectExpr(
        "struct(sum(rows) AS rows, sum(flagged) AS flagged)"
    ).scalar()
    return (
        counts.withColumn("overall", overall)
        .where((F.col("rows") >= min_transactions) & (F.col("flagged") > 0))
        .where(
            rate_at_least("flagged", "rows", factor, "overall.flagged", "overall.rows")
        )
        .selectExpr(
            "location",
            "flagged / rows AS location_rate",
            "overall.flagged / overall.rows AS overall_rate",
        )
    )


def new_device_alerts(
    transactions: DataFrame, links: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return high-amount transactions in which a customer with earlier payments uses a device for the first time."""
    payments = customer_timeline(transactions)
    link_key = ["customer_id", "device_id"]
    first_uses = (
        payments.where("device_id IS NOT NULL")
        .groupBy(*link_key)
        .agg(F.min("at").alias("at"))
    )
    # Populate the detail columns only for high amounts; other payments are needed only for the running count.
    details = F.when(
        is_high_amount(thresholds), F.struct("transaction_id", "device_id", "amount")
    )
    timeline = slice_by_quantiles(
        payments.withColumn("details", details),
        "at",
        "transaction_id",
        per="customer_id",
    )
    running_counts = with_running_aggregates(
        timeline,
        ["customer_id"],
        ["at"],
        sums={"earlier_transactions": F.lit(1)},
        strict=True,
    )
    candidates = running_counts.where(
        "details IS NOT NULL AND earlier_transactions > 0"
    ).select("customer_id", "at", "earlier_transactions", "details.*")
    return mark_key_exists(
        candidates.join(first_uses, [*link_key, "at"]), links, link_key, "is_linked"
    ).select("transaction_id", *link_key, "amount", "earlier_transactions", "is_linked")


def amount_outlier_alerts(
    transactions: DataFrame,
    min_history: int = OUTLIER_HISTORY,
    min_z_score: float = OUTLIER_Z_SCORE,
) -> DataFrame:
    """Return positive amounts more than ``min_z_score`` sample standard deviations above the customer's prior mean."""
    purchases = customer_timeline(transactions.where("amount > 0"))
    timeline = slice_by_quantiles(purchases, "at", "transaction_id", per="customer_id")
    history = with_running_aggregates(
        timeline, ["customer_id"], ["at"], sums=spending_moments(), strict=True
    )
    mean_expr = "double(total) / n / 100 AS history_mean"
    outliers = with_z_score(history, min_history).where(F.col("z_score") > min_z_score)
    return outliers.selectExpr(
        "transaction_id",
        "customer_id",
        "amount",
        "n AS history_count",
        mean_expr,
        "z_score",
    )


def spending_moments() -> dict[str, Column]:
    """Return each positive amount's contribution to the sums ``n``, ``total`` and ``squares``, in exact cents."""
    cents = F.expr("if(amount > 0, CAST(amount * 100 AS decimal(12,0)), NULL)")
    return {
        "n": cents.isNotNull().cast("int"),
        "total": cents,
        "squares": cents * cents,
    }


def with_z_score(history: DataFrame, min_history: int = OUTLIER_HISTORY) -> DataFrame:
    """Add a ``z_score`` for each positive amount whose summed ``spending_moments`` cover enough earlier payments.

    The sum of squares is centred on the integer part of the mean before the cast to double. This avoids
    catastrophic cancellation for large, nearly equal amounts.
    """
    deviation = (
        spending_moments()["total"]
        - F.col("whole")
        - F.expr("try_divide(double(rest), n)")
    )
    z_score = F.try_divide(deviation, F.expr("sqrt(try_divide(spread, n - 1))"))
    return (
        history.selectExpr(
            "*", "total DIV nullif(n, 0) AS whole", "total % nullif(n, 0) AS rest"
        )
        .withColumn(
            "spread",
            F.expr(
                "double(squares - whole * (total + rest)) - pow(rest, 2) / nullif(n, 0)"
            ),
        )
        .withColumn("z_score", F.when(F.col("n") >= max(min_history, 2), z_score))
    )


def merchant_flag_spikes(
    transactions: DataFrame,
    baseline_days: int = 28,
    factor: int = 4,
    min_flagged: int = 3,
) -> DataFrame:
    """Return days on which a merchant's flagged payment count exceeds ``factor`` times its trailing daily mean."""
    daily_counts = (
        transactions.where("is_flagged AND merchant IS NOT NULL")
        .groupBy("merchant", F.to_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("flagged_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    baseline_window = (
        Window.partitionBy("merchant")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    flagged_count = F.col("flagged_count")
    baseline_total = F.col("recent")
    return (
        daily_counts.withColumn(
            "recent", F.coalesce(F.sum(flagged_count).over(baseline_window), F.lit(0))
        )
        .where(
            (flagged_count >= min_flagged)
            & (flagged_count * baseline_days > baseline_total * factor)
        )
        .select(
            *daily_counts.columns, (baseline_total / baseline_days).alias("baseline")
        )
    )
