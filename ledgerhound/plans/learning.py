"""Jobs that train a model, commit it to the warehouse, and score with the persisted model."""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.times import timestamp_literal
from ledgerhound.models import anomaly, customer_risk, drift, fraud, logistic, segments
from ledgerhound.operators.trends import get_latest_verdicts
from ledgerhound.primitives.keyed import filter_join_candidates, mark_candidates
from ledgerhound.session import run_in_parallel
from ledgerhound.sources.scratch import materialize, materialize_all
from ledgerhound.sources.tables import Tables
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse

FRAUD_WEIGHTS = "fraud_model"
FRAUD_RECORDS = "fraud_model_records"
FRAUD_BASELINE_FEATURES = "fraud_model_typical_inputs"
FRAUD_QUALITY = "fraud_model_quality"
CUSTOMER_RISK_WEIGHTS = "customer_risk_model"
CUSTOMER_RISK_CENTRE = "customer_risk_model_centre"
SEGMENTATION = "customer_segmentation"

_log = logging.getLogger(__name__)


def train_fraud_model(
    warehouse: Warehouse, tables: Tables, cutoff: datetime, with_earlier: bool = False
) -> DataFrame:
    """Train the fraud model on transactions and reviews before ``cutoff``.

    Returns features for transactions from ``cutoff`` onwards, or for all transactions if ``with_earlier`` is set.
    """
    cutoff_ts = timestamp_literal(cutoff)
    reviews = tables.review_outcomes.where(F.col("reviewed_at") < cutoff_ts)
    join_keys = ["transaction_id"]
    is_holdout = F.col("timestamp") >= cutoff_ts
    transactions = tables.bank_transactions.drop("is_flagged", "reason")
    marked = transactions.withColumn("needed", F.lit(True))
    if not with_earlier:
        marked = mark_candidates(
            transactions.where("timestamp IS NOT NULL"), reviews, join_keys, "reviewed"
        )
        marked = marked.withColumn("needed", is_holdout | F.col("reviewed")).drop(
            "reviewed"
        )
    features = fraud.build_transaction_features(
        tables, marked, transactions.limit(0), with_parties=False, only="needed"
    )

    train_features = features.where(~is_holdout)
    labelled = (
        filter_join_candidates(train_features, reviews, join_keys)
        if with_earlier
        else train_features
    ).join(get_latest_verdicts(reviews), join_keys)
    labelled = materialize(labelled.drop(*join_keys))
    with warehouse.change() as txn:
        model = fraud.train(
            labelled, txn.replace(FRAUD_RECORDS, fraud.compute_fraud_lifts(labelled))
        )
        _save_weights(txn, FRAUD_WEIGHTS, model.weights)
        txn.set_note(FRAUD_BASELINE_FEATURES, model.typical_inputs)
    return features if with_earlier else features.where(is_holdout)


def load_fraud_model(warehouse: Warehouse) -> fraud.FraudModel:
    """Load the most recently committed fraud model."""
    weights = LogisticRegressionModel.load(warehouse.note(FRAUD_WEIGHTS))
    return fraud.FraudModel(
        weights, warehouse[FRAUD_RECORDS], warehouse.note(FRAUD_BASELINE_FEATURES)
    )


def train_and_score(
    warehouse: Warehouse, tables: Tables, cutoff: datetime
) -> DataFrame:
    """Train up to ``cutoff``, score all later transactions with the persisted model, and report its quality."""
    holdout_features = train_fraud_model(warehouse, tables, cutoff)
    scored = fraud.score(load_fraud_model(warehouse), holdout_features)
    scored = materialize(scored.select("transaction_id", "amount", "fraud_probability"))
    report_fraud_quality(warehouse, scored, tables.review_outcomes)
    return scored


def compute_score_drift(
    warehouse: Warehouse, tables: Tables, cutoff: datetime
) -> DataFrame:
    """Train up to ``cutoff``, and compare each later month's scores with those of all pre-cutoff transactions."""
    features = train_fraud_model(warehouse, tables, cutoff, with_earlier=True)
    scored = fraud.score(load_fraud_model(warehouse), features)
    scored = materialize(
        scored.selectExpr("transaction_id", "timestamp", "fraud_probability AS score")
    )
    return drift.monthly_drift(
        scored, get_latest_verdicts(tables.review_outcomes), cutoff
    )


def report_fraud_quality(
    warehouse: Warehouse, scored: DataFrame, reviews: DataFrame
) -> None:
    """Write and log the holdout ROC AUC of the model and of an amount-only baseline."""
    join_keys = ["transaction_id"]
    labelled = materialize(
        filter_join_candidates(scored, reviews, join_keys)
        .join(get_latest_verdicts(reviews), join_keys)
        .drop(*join_keys)
    )
    compute_auc = partial(logistic.area_under_roc, labelled, label="is_fraud")
    model_auc, amount_auc = run_in_parallel(
        warehouse.spark, compute_auc, ["fraud_probability", "amount"]
    )
    _log.info(
        "held-out area under the ROC curve: model %.3f, amount alone %.3f",
        model_auc,
        amount_auc,
    )
    metrics = labelled.selectExpr(
        "count(*) AS verdicts", "count_if(is_fraud) AS frauds"
    )
    has_both_classes = F.expr("frauds BETWEEN 1 AND verdicts - 1")
    auc_columns = {
        "model_auc": F.when(has_both_classes, model_auc),
        "amount_auc": F.when(has_both_classes, amount_auc),
    }
    with warehouse.change() as txn:
        txn.replace(FRAUD_QUALITY, metrics.withColumns(auc_columns))


def refit_risk_scores(
    warehouse: Warehouse,
    tables: Tables,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=120),
) -> DataFrame:
    """Retrain the customer risk model and score customers as of ``cutoff``.

    The model predicts a fraudulent payment within ``horizon``. Stored risk scores are not updated.
    """
    examples, current_features = materialize_all(
        customer_risk.build_training_examples(tables, cutoff - horizon, cutoff),
        customer_risk.build_customer_features(tables, cutoff),
    )
    weights = logistic.fit(examples, len(customer_risk.FEATURES))
    with warehouse.change() as txn:
        _save_weights(txn, CUSTOMER_RISK_WEIGHTS, weights)
        txn.set_note(
            CUSTOMER_RISK_CENTRE,
            customer_risk.average_log_odds(weights, current_features),
        )
    return score_customers(warehouse, current_features)


def score_customers(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Score customer features with the most recently committed risk model."""
    weights = LogisticRegressionModel.load(warehouse.note(CUSTOMER_RISK_WEIGHTS))
    return customer_risk.predict_risk_scores(
        weights, warehouse.note(CUSTOMER_RISK_CENTRE), features
    )


def fit_anomaly_model(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Fit and store the baselines that ``anomaly.score(warehouse, df)`` uses to score these or later transactions."""
    with warehouse.change() as txn:
        txn.replace_all(anomaly.fit(transactions))


def segment_customers(warehouse: Warehouse, tables: Tables, seed: int) -> DataFrame:
    """Fit and store the segmentation, and return each paying customer's features and segment."""
    features = materialize(
        segments.build_segment_features(tables.customers, tables.bank_transactions)
    )
    with warehouse.change() as txn:
        txn.replace(
            SEGMENTATION, segments.fit(features, seed).as_table(warehouse.spark)
        )
    return segments.Segmentation.from_table(warehouse[SEGMENTATION]).assign(features)


def _save_weights(
    txn: WriteTransaction, name: str, weights: LogisticRegressionModel
) -> None:
    model_path = txn.new_folder(name)
    weights.save(model_path)
    txn.set_note(name, model_path)
