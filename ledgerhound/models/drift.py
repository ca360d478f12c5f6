"""Score drift monitoring against the training distribution, using the population stability index (PSI)."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.times import month_start, timestamp_literal

NUM_BINS = 10

# Conventional PSI threshold above which a model should be retrained.
RETRAIN_THRESHOLD = 0.25


def monthly_drift(
    scored: DataFrame, verdicts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return training, monthly and fraud counts per baseline decile, plus PSI, for each month from ``cutoff`` on.

    ``scored`` has ``transaction_id, timestamp, score``. The result is empty if no scores precede ``cutoff``.
    """
    is_post_cutoff = F.col("timestamp") >= timestamp_literal(cutoff)
    # Approximate quantiles depend on partitioning, so rebalance to partition by data size rather than file layout.
    baseline = scored.where(~is_post_cutoff).select("score").hint("rebalance")
    deciles = baseline.approxQuantile(
        "score", [i / NUM_BINS for i in range(1, NUM_BINS)], 0.001
    )
    band = sum(((F.col("score") > decile).cast("int") for decile in deciles), F.lit(1))
    frauds = verdicts.where("is_fraud").select("transaction_id", "is_fraud")
    training_counts = (
        scored.where(~is_post_cutoff)
        .groupBy(band.alias("band"))
        .agg(F.count("*").alias("training_count"))
    )
    monthly_counts = (
        scored.where(is_post_cutoff & F.lit(bool(deciles)))
        .join(frauds, "transaction_id", "left")
        .groupBy(month_start("timestamp").alias("month"), band.alias("band"))
        .agg(
            F.count("*").alias("month_count"), F.count("is_fraud").alias("fraud_count")
        )
    )

    bands = F.posexplode(F.lit([*deciles, 1.0])).alias("band", "upper_score")
    grid = (
        monthly_counts.select("month")
        .distinct()
        .select("month", bands)
        .withColumn("band", F.col("band") + 1)
    )
    month_window = Window.partitionBy("month")
    totals = {
        f"{period}_total": F.sum(f"{period}_count").over(month_window)
        for period in ("training", "month")
    }
    expected, actual = (
        F.expr(f"({period}_count + 0.5D) / ({period}_total + {NUM_BINS / 2}D)")
        for period in ("training", "month")
    )
    return (
        grid.join(training_counts, "band", "left")
        .join(monthly_counts, ["month", "band"], "left")
        .fillna(0)
        .withColumns(totals)
        .withColumn(
            "psi",
            F.sum((actual - expected) * F.ln(actual / expected)).over(month_window),
        )
        .select(
            *"month band upper_score training_count training_total month_count month_total fraud_count psi".split(),
            (F.col("psi") > RETRAIN_THRESHOLD).alias("retrain"),
        )
    )
