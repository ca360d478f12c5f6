"""Data quality metrics and change history derived from the incoming feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators.validation import get_column_error, filter_well_formed
from ledgerhound.primitives.ordered import with_running_aggregates, slice_by_quantiles
from ledgerhound.schema import BANK_TRANSACTIONS, CUSTOMERS
from ledgerhound.sources.scratch import materialize


def feed_health(
    feed: DataFrame, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count total, duplicate, malformed, late and future-dated deliveries per day received."""
    delay = F.col("received_at") - F.col("timestamp")
    by_delivery = feed.groupBy(
        F.to_date("received_at").alias("date"),
        "delivery_id",
        get_column_error(BANK_TRANSACTIONS, feed).isNotNull().alias("malformed"),
        (delay > max_delay).alias("late"),
        (delay < timedelta(0)).alias("dated_ahead"),
    )
    by_date = by_delivery.count().groupBy("date")
    return by_date.agg(
        F.count("*").alias("deliveries"),
        F.expr("sum(count - 1) AS extra_copies"),
        *(
            F.count_if(issue).alias(issue)
            for issue in ("malformed", "late", "dated_ahead")
        ),
    )


def profile_history(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer profiles. Each version is valid from its receipt to its successor's.

    The stored profile comes first and has a null ``valid_from``. Well-formed deliveries follow in ``delivery_id``
    order, and the latest version has a null ``valid_to``.
    """
    versions = materialize(filter_well_formed(feed, CUSTOMERS).distinct())
    # In descending delivery order, a version's successor is the running maximum over the preceding rows.
    newest_first = slice_by_quantiles(
        versions.withColumn("age", F.bitwise_not("delivery_id")),
        "age",
        per="customer_id",
    )
    feed_history = with_running_aggregates(
        newest_first,
        ["customer_id"],
        ["age"],
        maxima={"next": F.struct("age", "received_at")},
        strict=True,
    ).selectExpr(
        *CUSTOMERS.columns,
        "delivery_id",
        "received_at AS valid_from",
        "next.received_at AS valid_to",
    )
    first_changes = versions.groupBy("customer_id").agg(
        F.min_by("received_at", "delivery_id").alias("valid_to")
    )
    return feed_history.unionByName(
        customers.join(first_changes, "customer_id", "left"), allowMissingColumns=True
    )
