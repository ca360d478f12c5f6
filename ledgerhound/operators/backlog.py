"""Daily backlog of alerted transactions awaiting a verdict."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import as_money_total, severity_of_amount
from ledgerhound.policy import SEVERITIES
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables


def review_backlog(tables: Tables) -> DataFrame:
    """Return opened and closed counts per severity and day, with the backlog's count, amount and oldest open date.

    A transaction opens with its first dated alert and closes with its first verdict, but not before it opens.
    Transactions are pre-aggregated by open and close date, so each window partition holds only one row per date.
    """
    first_alerts = tables.fraud_alerts.groupBy("transaction_id").agg(
        F.to_date(F.min("created_at")).alias("opening")
    )
    grouped_verdicts = tables.review_outcomes.where("is_fraud IS NOT NULL").groupBy(
        "transaction_id"
    )
    intervals = materialize(
        tables.bank_transactions.join(
            first_alerts.where("opening IS NOT NULL"), "transaction_id"
        )
        .join(
            grouped_verdicts.agg(F.to_date(F.min("reviewed_at")).alias("verdict")),
            "transaction_id",
            "left",
        )
        .withColumn("closing", F.expr("if(verdict < opening, opening, verdict)"))
        .groupBy(severity_of_amount().alias("severity"), "opening", "closing")
        .agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))
    )

    calendar = intervals.selectExpr(
        "explode(sequence(min(opening), max(greatest(opening, closing)))) AS date"
    )
    events = calendar.withColumn("severity", F.explode(F.lit(list(SEVERITIES))))
    # Transactions that are still open get a close event with a null date, which sorts last.
    open_exprs = ["opening AS date", "count AS opened", "amount"]
    close_exprs = ["closing AS date", "count AS closed", "-amount AS amount", "opening"]
    for exprs in (open_exprs, close_exprs):
        events = events.unionByName(
            intervals.selectExpr("severity", *exprs), allowMissingColumns=True
        )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("opened", "closed", "amount")
    ]
    daily = events.groupBy("date", "severity").agg(
        *totals, F.min("opening").alias("opening")
    )

    by_date = Window.partitionBy("severity").orderBy(F.asc_nulls_last("date"))
    by_date_desc = Window.partitionBy("severity").orderBy(F.desc_nulls_first("date"))
    oldest_opened = F.min("opening").over(
        by_date_desc.rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily.select(
        "date",
        "severity",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed")).over(by_date).alias("open_count"),
        as_money_total(F.sum("amount").over(by_date)).alias("open_amount"),
        F.when(oldest_opened <= F.col("date"), oldest_opened).alias("oldest_opened"),
    ).where("date IS NOT NULL")
