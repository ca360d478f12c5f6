"""Unsupervised anomaly scoring for transactions.

The model is a set of global and per-customer frequency tables. A transaction's score is the sum of its
features' surprisals (negative log likelihoods). Customer statistics are smoothed towards the global
statistics, so customers with little or no history can still be scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.primitives.keyed import split_by_bloom_filter, skew_join
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables

SHARES_TABLE = "anomaly_shares"
OVERALL_TABLE = "anomaly_overall"
CUSTOMER_SIZES_TABLE = "anomaly_customer_sizes"
CUSTOMER_HABITS_TABLE = "anomaly_customer_habits"

_OVERALL_DIMENSIONS = ["hour", "size_band", "merchant"]
_CUSTOMER_DIMENSIONS = ["location", "device_id"]

# Weight of the global prior, as an equivalent number of the customer's own payments.
_PRIOR_PAYMENTS = 2

# Maximum number of location and device counts to pack into a single lookup row per customer.
_HABITS_PER_ROW = 128

# New merchants and devices are common, so they are downweighted: likelihood alone overstates their signal.
_WEIGHTS = {
    "hour": 1.0,
    "size_band": 0.5,
    "merchant": 0.1,
    "location": 1.0,
    "device_id": 0.25,
}


def _extract_features(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        "transaction_id",
        "customer_id",
        "log1p(abs(amount)) AS size",
        "string(floor(log1p(abs(amount)))) AS size_band",
        "string(hour(timestamp)) AS hour",
        "merchant",
        "location",
        "device_id",
    )


def fit(transactions: DataFrame) -> dict[str, DataFrame]:
    """Fit the model and return its tables, keyed by table name."""
    features = _extract_features(transactions)
    customer_features = features.where("customer_id IS NOT NULL")
    size_aggs = [
        F.count("*").alias("payments"),
        F.avg("size").alias("mean"),
        F.var_pop("size").alias("variance"),
    ]
    overall_values = features.unpivot([], _OVERALL_DIMENSIONS, "dimension", "value")
    customer_values = customer_features.unpivot(
        "customer_id", _CUSTOMER_DIMENSIONS, "dimension", "value"
    )
    return {
        OVERALL_TABLE: features.agg(*size_aggs),
        SHARES_TABLE: overall_values.dropna().groupBy(*overall_values.columns).count(),
        CUSTOMER_SIZES_TABLE: customer_features.groupBy("customer_id").agg(*size_aggs),
        CUSTOMER_HABITS_TABLE: customer_values.dropna()
        .groupBy(*customer_values.columns)
        .count(),
    }


def score(model: Tables, transactions: DataFrame) -> DataFrame:
    """Return ``transaction_id, anomaly_score`` for each transaction, including those not seen in training."""
    rows = _with_counts(
        _extract_features(transactions), model[SHARES_TABLE], _OVERALL_DIMENSIONS
    )
    rows = _join_customer_stats(
        rows, model[CUSTOMER_SIZES_TABLE], model[CUSTOMER_HABITS_TABLE]
    )
    rows = rows.fillna(0, ["size", "payments", "mean", "variance"])
    rows = rows.withColumn(
        "everyone", model[OVERALL_TABLE].fillna(0).select(F.struct("*")).scalar()
    )

    total = _size_surprisal()
    for name, weight in _WEIGHTS.items():
        population = "everyone.payments" if name in _OVERALL_DIMENSIONS else "payments"
        total += F.expr(
            f"if({name}_count IS NULL, 0, {weight} * ln(({population} + 1) / ({name}_count + 1)))"
        )
    return rows.select("transaction_id", total.alias("anomaly_score"))


def _join_customer_stats(
    rows: DataFrame, sizes: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Add customer amount statistics and frequencies in one join, or separate joins for high-cardinality customers."""
    join_keys = ["customer_id"]
    large_customers = materialize(
        frequencies.groupBy(*join_keys).count().where(F.col("count") > _HABITS_PER_ROW)
    )
    (large_rows, rows), (large_sizes, sizes), (large_frequencies, frequencies) = (
        split_by_bloom_filter(table, large_customers, join_keys)
        for table in (rows, sizes, frequencies)
    )
    large_joined = _with_counts(
        skew_join(large_rows, large_sizes, join_keys, "left"),
        large_frequencies,
        _CUSTOMER_DIMENSIONS,
        *join_keys,
    )

    count_maps = [
        F.expr(
            f"map_from_entries(collect_list(struct(value, count)) FILTER (WHERE dimension = '{name}')) AS {name}s"
        )
        for name in _CUSTOMER_DIMENSIONS
    ]
    rows = skew_join(
        rows,
        sizes.join(frequencies.groupBy(*join_keys).agg(*count_maps), join_keys, "left"),
        join_keys,
        "left",
    )
    for name in _CUSTOMER_DIMENSIONS:
        rows = _count_encode(rows, name, F.try_element_at(f"{name}s", name)).drop(
            f"{name}s"
        )
    return rows.unionByName(large_joined)


def _with_counts(
    rows: DataFrame, frequencies: DataFrame, dimensions: list[str], *keys: str
) -> DataFrame:
    for name in dimensions:
        rows = _count_encode(
            skew_join(
                rows, _dimension_counts(frequencies, name), [*keys, name], "left"
            ),
            name,
            F.col(f"{name}_count"),
        )
    return rows


def _count_encode(rows: DataFrame, dimension: str, count: Column) -> DataFrame:
    """Replace the ``dimension`` column with its count: 0 for unseen values and null for null values."""
    return rows.withColumn(
        f"{dimension}_count", F.when(F.isnotnull(dimension), F.zeroifnull(count))
    ).drop(dimension)


def _dimension_counts(frequencies: DataFrame, dimension: str) -> DataFrame:
    counts = frequencies.where(F.col("dimension") == dimension).drop("dimension")
    return counts.withColumnsRenamed(
        {"value": dimension, "count": f"{dimension}_count"}
    )


def _size_surprisal() -> Column:
    """Return the log amount's surprisal, using Student's t (4 degrees of freedom) so one outlier can't dominate."""
    total_weight = f"(payments + {_PRIOR_PAYMENTS})"
    mean = f"(payments * mean + {_PRIOR_PAYMENTS} * everyone.mean) / {total_weight}"
    variance = f"(payments * variance + {_PRIOR_PAYMENTS} * everyone.variance) / {total_weight}"
    return F.expr(
        f"2.5 * log1p(pow(size - {mean}, 2) / (4 * greatest({variance}, 0.01)))"
    )
