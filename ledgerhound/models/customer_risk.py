"""Customer risk scoring, trained on behavioural features and confirmed fraud.

Training uses point-in-time features from a snapshot some months before the cutoff. The label is whether
the customer made a fraudulent transaction between the snapshot and the cutoff.
"""

from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import is_high_amount, risk_level
from ledgerhound.functions.times import timestamp_literal
from ledgerhound.models import logistic
from ledgerhound.operators.graph import count_users_per_device
from ledgerhound.operators.trends import get_latest_verdicts
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.sources.tables import Tables

FEATURES = [
    "(least(greatest(coalesce(risk_score, 50), 0), 100) - 50) / 25",
    "least(ln(1 + payments), 6)",
    "high / (payments + 3)",
    "nightly / (payments + 3)",
    "tiny / (payments + 3)",
    "frauds > 0",
    "least(ln(1 + frauds), 3)",
    "ln(1 + devices)",
    "ln(1 + shared_devices)",
    "ln(least(coalesce(most_users, 1), 10))",
]

# Points to double the odds of fraud (PDO). An average customer scores 50.
_POINTS_PER_DOUBLING = 15


def label_transactions(tables: Tables, as_of: datetime) -> DataFrame:
    """Return transactions before ``as_of`` with the latest ``is_fraud`` verdict known at that time, if any."""
    as_of_ts = timestamp_literal(as_of)
    verdicts = get_latest_verdicts(
        tables.review_outcomes.where(F.col("reviewed_at") < as_of_ts)
    )
    return tables.bank_transactions.where(F.col("timestamp") < as_of_ts).join(
        verdicts, "transaction_id", "left"
    )


def build_customer_features(tables: Tables, as_of: datetime) -> DataFrame:
    """Return ``customer_id, risk_score, inputs`` per customer, using transactions and verdicts before ``as_of``."""
    payments = label_transactions(tables, as_of)
    payment_stats = payments.groupBy("customer_id").agg(
        F.count("*").alias("payments"),
        F.count_if(is_high_amount()).alias("high"),
        F.expr("count_if(hour(timestamp) < 6) AS nightly"),
        F.expr("count_if(amount BETWEEN 0 AND 10) AS tiny"),
        F.count_if("is_fraud").alias("frauds"),
    )
    links = skew_join(
        tables.customer_devices,
        count_users_per_device(tables.customer_devices),
        "device_id",
    )
    device_stats = links.groupBy("customer_id").agg(
        F.count("*").alias("devices"),
        F.expr("count_if(users > 1) AS shared_devices"),
        F.max("users").alias("most_users"),
    )
    customers = tables.customers.join(payment_stats, "customer_id", "left").join(
        device_stats, "customer_id", "left"
    )
    return customers.select(
        "customer_id", "risk_score", logistic.feature_array(FEATURES).alias("inputs")
    )


def build_training_examples(
    tables: Tables, as_of: datetime, cutoff: datetime
) -> DataFrame:
    """Return customer features at ``as_of``, with a ``label`` for confirmed fraud between then and ``cutoff``."""
    outcomes = label_transactions(tables, cutoff).where(
        F.col("timestamp") >= timestamp_literal(as_of)
    )
    positive_labels = (
        outcomes.where("is_fraud").selectExpr("customer_id", "true AS label").distinct()
    )
    return (
        build_customer_features(tables, as_of)
        .join(positive_labels, "customer_id", "left")
        .fillna({"label": False})
    )


def average_log_odds(model: LogisticRegressionModel, features: DataFrame) -> float:
    """Return the log of the customers' mean fraud odds, which is saved with the model as its baseline."""
    scored = logistic.with_log_odds(model, features)
    return scored.selectExpr("coalesce(ln(avg(exp(least(log_odds, 5)))), 0D)").first()[
        0
    ]


def predict_risk_scores(
    model: LogisticRegressionModel, baseline_log_odds: float, features: DataFrame
) -> DataFrame:
    """Return each customer's stored score, predicted score (0 to 100) and predicted risk level."""
    scored = logistic.with_log_odds(model, features)
    points = F.round(
        50 + (F.col("log_odds") - baseline_log_odds) * (_POINTS_PER_DOUBLING / log(2))
    )
    learned_score = F.least(F.greatest(points, F.lit(0)), F.lit(100)).cast("int")
    return scored.select(
        "customer_id", "risk_score", learned_score.alias("learned_score")
    ).withColumn("learned_level", risk_level("learned_score"))
