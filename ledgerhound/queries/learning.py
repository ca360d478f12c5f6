"""Machine learning queries: scoring, segmentation, embeddings and forecasting."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.models import anomaly, embeddings, forecast, fraud
from ledgerhound.operators.trends import get_latest_verdicts
from ledgerhound.plans import learning
from ledgerhound.queries.common import SEED, load_current_tables, open_warehouse
from ledgerhound.sources.scratch import materialize

TRAINING_CUTOFF = datetime(2025, 9, 1)
FIRST_FORECAST_DAY = date(2025, 12, 4)


def fraud_probability_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on review verdicts before the cutoff and predict the fraud probability of each later transaction."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    scored_df = learning.train_and_score(
        warehouse, load_current_tables(spark, data_dir, output_dir), cutoff
    )
    return scored_df.select("transaction_id", "fraud_probability")


def fraud_score_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the top three contributors to the fraud score of each transaction after the cutoff."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    holdout_df = learning.train_fraud_model(
        warehouse, load_current_tables(spark, data_dir, output_dir), cutoff
    )
    model = learning.load_fraud_model(warehouse)
    return fraud.explain(model, fraud.score(model, holdout_df))


def fraud_score_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Measure monthly fraud score drift against the training baseline to indicate when to retrain."""
    tables = load_current_tables(spark, data_dir, output_dir)
    return learning.compute_score_drift(
        open_warehouse(spark, data_dir, output_dir), tables, cutoff
    )


def refit_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return each customer's stored risk score alongside one fitted on behaviour and confirmed fraud."""
    tables = load_current_tables(spark, data_dir, output_dir)
    return learning.refit_risk_scores(
        open_warehouse(spark, data_dir, output_dir), tables, cutoff
    )


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an unsupervised anomaly model with global and per-customer baselines, and score every transaction."""
    tables = load_current_tables(spark, data_dir, output_dir)
    warehouse = open_warehouse(spark, data_dir, output_dir)
    transactions_df = tables.bank_transactions
    learning.fit_anomaly_model(warehouse, transactions_df)
    return anomaly.score(warehouse, transactions_df)


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Cluster customers with payments into six segments by payment frequency, amount and timing."""
    tables = load_current_tables(spark, data_dir, output_dir)
    return learning.segment_customers(
        open_warehouse(spark, data_dir, output_dir), tables, seed
    )


def alert_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast four weeks of daily high-amount alert counts per severity, with actuals, to plan staffing."""
    return forecast.forecast_daily_alerts(
        load_current_tables(spark, data_dir).bank_transactions, first_day
    )


def customer_graph_embeddings(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute customer embeddings that capture similarity in devices, merchants and locations."""
    return embeddings.customer_embeddings(load_current_tables(spark, data_dir), seed)


def known_fraud_resemblance(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Score each customer without confirmed fraud by embedding similarity to customers with confirmed fraud."""
    tables = load_current_tables(spark, data_dir)
    fraud_df = tables.bank_transactions.join(
        get_latest_verdicts(tables.review_outcomes).where("is_fraud"), "transaction_id"
    )
    embeddings_df = materialize(embeddings.customer_embeddings(tables, seed))
    return embeddings.resemblance(
        embeddings_df, fraud_df.select("customer_id").distinct()
    )
