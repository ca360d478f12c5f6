"""Daily forecast of high-amount transactions: a linear trend per severity with multiplicative weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import is_high_amount, severity_of_amount
from ledgerhound.policy import SEVERITIES, THRESHOLDS, Thresholds
from ledgerhound.sources.scratch import materialize

# Half-life of the exponential decay applied to each day's weight in the trend.
_HALF_LIFE_DAYS = 120

# Days without high amounts are zero-filled. Beyond this many consecutive days, they are treated as missing data.
_MAX_GAP_DAYS = 28

# Number of reweighted least-squares refits. Each downweights days with large residuals, so that one-off
# spikes, such as an attack on a single merchant, don't distort the trend.
_REFITS = 3

# Regularisation: shrinks the slope towards 0 unless the history's spread is well above this many days.
_SLOPE_DAMPING_DAYS = 14


def forecast_daily_alerts(
    transactions: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return ``date, severity, actual_count, forecast_count`` for ``horizon_days`` days, fitted on earlier days."""
    counts = materialize(
        transactions.where(is_high_amount(thresholds))
        .groupBy(
            F.to_date("timestamp").alias("date"),
            severity_of_amount(thresholds).alias("severity"),
        )
        .agg(F.count("*").alias("actual_count"))
    )
    start = F.lit(start_date)
    end = F.lit(start_date + timedelta(horizon_days - 1))
    covered_dates = counts.select(
        F.explode(F.sequence("date", F.date_add("date", _MAX_GAP_DAYS))).alias("date")
    )
    forecast_dates = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.date_sub(start, 1), end))
    )
    calendar = (
        covered_dates.where(F.col("date") < start).union(forecast_dates).distinct()
    )
    series = (
        calendar.withColumn("severity", F.explode(F.lit(list(SEVERITIES))))
        .join(counts, ["date", "severity"], "left")
        .fillna({"actual_count": 0})
        .withColumn("day", F.datediff("date", start))
        .withColumn("known", F.expr("if(day < 0, actual_count, NULL)"))
    )
    # A single partition is safe: there is one row per day and severity regardless of input size.
    recency_weight = F.expr(f"if(day < 0, pow(2, day / {_HALF_LIFE_DAYS}), NULL)")
    fitted = _with_forecast(series.repartition(1), recency_weight)
    scaled_residual = F.expr(
        "abs(known - forecast_count) / (3 * sqrt(forecast_count + 1) + forecast_count / 4)"
    )
    for _ in range(_REFITS):
        fitted = _with_forecast(
            fitted, recency_weight / F.greatest(scaled_residual, F.lit(1)) ** 2
        )
    return fitted.where("day >= 0").select(
        "date", "severity", "actual_count", "forecast_count"
    )


def _with_forecast(series: DataFrame, weight: Column) -> DataFrame:
    """Add a ``forecast_count`` for every day, fitted only on the ``known`` column with the given ``weight``."""
    by_severity = Window.partitionBy("severity")
    by_weekday = Window.partitionBy(F.dayofweek("date"))

    def weighted_sum(term: str, window: WindowSpec) -> Column:
        return F.sum(F.expr(f"weight * {term}")).over(window)

    series = series.withColumn("weight", weight).withColumn(
        "usual", weighted_sum("known", by_severity) / weighted_sum("1", by_severity)
    )
    # Additive smoothing shrinks the factor towards 1 for weekdays with few transactions.
    series = series.withColumn(
        "factor",
        (weighted_sum("known", by_weekday) + 10)
        / (weighted_sum("usual", by_weekday) + 10),
    )

    # Fit a weighted least-squares line to the seasonally adjusted counts.
    terms = {
        "x": "day",
        "y": "known / factor",
        "xx": "day * day",
        "xy": "day * known / factor",
    }
    means = {
        name: weighted_sum(term, by_severity) / weighted_sum("1", by_severity)
        for name, term in terms.items()
    }
    slope = f"(xy - x * y) / (xx - x * x + {_SLOPE_DAMPING_DAYS**2})"
    forecast = F.expr(f"greatest((y + {slope} * (day - x)) * factor, 0)")
    return series.withColumns(means).withColumn("forecast_count", forecast)
