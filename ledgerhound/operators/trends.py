"""Metrics for dashboards and for evaluating the amount rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.ratios import rate_at_least
from ledgerhound.functions.tiers import is_high_amount, money_sum, severity_of_amount
from ledgerhound.functions.times import month_start, week_start
from ledgerhound.policy import SEVERITIES, THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.primitives.ordered import with_running_aggregates, slice_by_quantiles
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``transaction_id, is_fraud`` from each transaction's latest review with a non-null verdict."""
    decided_reviews = reviews.where("is_fraud IS NOT NULL").groupBy("transaction_id")
    return decided_reviews.agg(F.max_by("is_fraud", "review_id").alias("is_fraud"))


def compute_detection_latency(
    transactions: DataFrame, alerts: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compute the unalerted count and time to first alert for high-amount transactions, by month and severity.

    The median and 95th percentile are exact, and computed by rank to avoid shuffling a whole group to one task.
    """
    first_alerts = alerts.groupBy("transaction_id").agg(
        F.min("created_at").alias("first_at"), F.lit(True).alias("alerted")
    )
    delay = F.expr("CAST(floor(CAST(first_at - timestamp AS decimal(18,6))) AS bigint)")
    group_keys = ["month", "severity"]
    histogram = materialize(
        transactions.where(is_high_amount(thresholds))
        .join(first_alerts, "transaction_id", "left")
        .groupBy(
            month_start("timestamp").alias("month"),
            severity_of_amount(thresholds).alias("severity"),
            delay.alias("delay"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("alerted")).alias("unalerted"),
        )
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("rows").alias("transaction_count"),
        F.sum("unalerted").alias("unalerted_count"),
        F.expr("sum(rows) FILTER (WHERE delay IS NOT NULL) AS delays"),
    )
    sliced = slice_by_quantiles(histogram.where("delay IS NOT NULL"), "delay")
    ranked = with_running_aggregates(
        sliced, group_keys, ["delay"], sums={"rank": F.col("rows")}
    )

    def percentile(percent: int) -> Column:
        return F.expr(f"min(delay) FILTER (WHERE rank * 100 >= delays * {percent})")

    return (
        skew_join(ranked, totals, group_keys, "right")
        .groupBy(*group_keys, "transaction_count", "unalerted_count")
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def build_flagged_amount_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate flagged transactions over every subset of month, merchant and location.

    ``level`` is the grouping id (bits 4, 2 and 1, respectively), which distinguishes subtotals from null values.
    """
    dimensions = ["month", "merchant", "location"]
    # The cube expands each input row eightfold, so pre-aggregate to one row per cell and customer.
    per_customer = (
        transactions.where("is_flagged")
        .withColumn("month", month_start("timestamp"))
        .groupBy(*dimensions, "customer_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    cube = per_customer.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("payments").alias("flagged_count"),
        money_sum().alias("total_amount"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return cube.select(
        "level", *dimensions, "flagged_count", "total_amount", "customer_count"
    )


def compute_weekly_severity_trend(alerts: DataFrame) -> DataFrame:
    """Return gap-filled weekly alert counts per severity, with week-over-week change and four-week moving average."""
    valid_alerts = alerts.where(
        F.isnotnull("created_at") & F.col("severity").isin(*SEVERITIES)
    )
    counts = valid_alerts.groupBy(
        week_start("created_at").alias("week_start"), "severity"
    ).agg(F.count("*").alias("alert_count"))
    week_starts = counts.selectExpr(
        "explode(sequence(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS week_start"
    )
    date_spine = week_starts.withColumn("severity", F.explode(F.lit(list(SEVERITIES))))
    series = date_spine.join(counts, ["week_start", "severity"], "left").fillna(
        {"alert_count": 0}
    )
    window = Window.partitionBy("severity").orderBy("week_start")
    return series.withColumns(
        {
            "change": F.col("alert_count") - F.lag("alert_count").over(window),
            "mean_4_weeks": F.avg("alert_count").over(
                window.rowsBetween(-3, Window.currentRow)
            ),
        }
    )


def get_top_merchants_per_location(
    transactions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` merchants by flagged amount in each location, breaking ties by name."""
    merchant_totals = (
        transactions.where("merchant IS NOT NULL AND location IS NOT NULL")
        .groupBy("location", "merchant")
        .agg(
            money_sum(F.when(F.col("is_flagged"), F.col("amount"))).alias(
                "flagged_amount"
            ),
            F.count_if("is_flagged").alias("flagged_count"),
            F.expr("count_if(is_flagged) / count(*) AS flagged_share"),
        )
        .where("flagged_count > 0")
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives all rows for a location.
    position = F.row_number().over(
        Window.partitionBy("location").orderBy(F.desc("flagged_amount"), "merchant")
    )
    ranked = merchant_totals.select(
        "location", position.alias("position"), *merchant_totals.columns[1:]
    )
    return ranked.where(F.col("position") <= top_n)


def backtest_thresholds(
    transactions: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = range(1000, 10_001, 500),
) -> DataFrame:
    """Count the alerts that each integer threshold would raise and the confirmed fraud that it would catch."""
    # Count transactions once, bucketed by the highest threshold they exceed, so only the counts are exploded.
    cases = " ".join(
        f"WHEN amount > {value:d} THEN {value:d}"
        for value in sorted(thresholds, reverse=True)
    )
    labeled = transactions.join(get_latest_verdicts(reviews), "transaction_id", "left")
    buckets = labeled.groupBy(F.expr(f"CASE {cases} END AS passed"), "is_fraud").count()
    empty_bucket = transactions.sparkSession.sql("SELECT int(NULL), boolean(NULL), 0L")

    def sum_counts_if(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0))")

    return (
        buckets.union(empty_bucket)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .withColumn("alerted", F.expr("(passed >= threshold) IS TRUE"))
        .groupBy("threshold")
        .agg(
            sum_counts_if("alerted").alias("alert_count"),
            sum_counts_if("alerted AND is_fraud").alias("caught"),
            sum_counts_if("alerted AND NOT is_fraud").alias("false_alarms"),
            sum_counts_if("NOT alerted AND is_fraud").alias("missed"),
        )
        .selectExpr(
            "*",
            "try_divide(caught, caught + false_alarms) AS precision",
            "try_divide(caught, caught + missed) AS recall",
        )
    )


def mine_flagged_patterns(
    tables: Tables,
    min_flagged: int = 5,
    min_support: float = 0.001,
    min_lift: float = 1.5,
) -> DataFrame:
    """Find combinations of merchant, location, device type and account type that are flagged unusually often.

    A pattern needs at least ``min_flagged`` flagged transactions, ``min_support`` of all flagged transactions,
    and a flag rate of ``min_lift`` times the overall rate. Attributes that it doesn't constrain are null.
    """
    attributes = ["merchant", "location", "device_type", "account_type"]
    sums = [F.sum(name).alias(name) for name in ("transaction_count", "flagged_count")]
    # Aggregate before the lookup joins so that a high-volume device or account doesn't become a hot key.
    attribute_counts = materialize(
        tables.bank_transactions.groupBy(
            "merchant", "location", "device_id", "account_id"
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if("is_flagged").alias("flagged_count"),
        )
        .join(tables.devices, "device_id", "left")
        .join(tables.accounts, "account_id", "left")
        .groupBy(*attributes)
        .agg(*sums)
    )
    non_null_keys_sql = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in attributes
    )
    patterns = attribute_counts.cube(*attributes).agg(
        *sums, F.expr(non_null_keys_sql).alias("fixes_values")
    )
    overall_counts = attribute_counts.select(F.struct(*sums)).scalar()
    rate_columns = ("flagged_count", "transaction_count")
    overall_rate_columns = ("overall.flagged_count", "overall.transaction_count")
    return (
        patterns.where(F.col("fixes_values") & F.coalesce(*attributes).isNotNull())
        .where(F.col("flagged_count") >= max(min_flagged, 1))
        .withColumn("overall", overall_counts)
        .where(rate_at_least("flagged_count", "overall.flagged_count", min_support))
        .where(rate_at_least(*rate_columns, min_lift, *overall_rate_columns))
        .selectExpr(
            *attributes,
            "transaction_count",
            "flagged_count",
            "(flagged_count / transaction_count) / (overall.flagged_count / overall.transaction_count) AS lift",
        )
    )
