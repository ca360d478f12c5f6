"""Tests for holdout performance and data leakage in the machine learning jobs."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhound.functions.times import timestamp_literal
from ledgerhound.models import (
    anomaly,
    customer_risk,
    drift,
    embeddings,
    forecast,
    fraud,
    logistic,
    segments,
)
from ledgerhound.plans import learning as jobs
from ledgerhound.policy import Thresholds
from ledgerhound.queries import learning
from ledgerhound.queries.learning import FIRST_FORECAST_DAY, TRAINING_CUTOFF
from ledgerhound.schema import TABLES
from ledgerhound.sources.scratch import materialize, materialize_counted
from ledgerhound.sources.tables import Folder, Frames
from ledgerhound.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    area_under_roc,
    connect_duckdb,
    make_device_link_tables,
    payment,
    collect_sorted_rows,
)

QUERIES = [
    query
    for query in vars(learning).values()
    if getattr(query, "__module__", "") == learning.__name__
]

_LABELED_TRANSACTIONS_SQL = """
    SELECT transaction_id, customer_id, timestamp, arg_max(is_fraud, review_id) AS is_fraud
    FROM review_outcomes JOIN bank_transactions USING (transaction_id) WHERE is_fraud IS NOT NULL GROUP BY ALL
"""


def compute_auc(scores_df, folder: str) -> float:
    labeled_pdf = (
        connect_duckdb(folder)
        .sql(_LABELED_TRANSACTIONS_SQL)
        .df()
        .merge(scores_df.toPandas())
    )
    return area_under_roc(labeled_pdf[scores_df.columns[1]], labeled_pdf.is_fraud)


def perturb_future_data(spark, folder: str, days_after_cutoff: int) -> Frames:
    """Invert all flags and post-cutoff labels, and truncate transactions at the cutoff plus ``days_after_cutoff``."""
    tables = {name: Folder(spark, folder)[name] for name in TABLES}
    is_future_review = F.col("reviewed_at") >= timestamp_literal(TRAINING_CUTOFF)
    tables["review_outcomes"] = tables["review_outcomes"].withColumn(
        "is_fraud", F.col("is_fraud") != is_future_review
    )
    is_in_range = F.col("timestamp") < timestamp_literal(
        TRAINING_CUTOFF + timedelta(days_after_cutoff)
    )
    tables["bank_transactions"] = (
        tables["bank_transactions"]
        .where(is_in_range)
        .withColumn("is_flagged", ~F.col("is_flagged"))
    )
    return Frames(**tables)


@pytest.fixture(scope="module")
def trained(spark, sample_bank, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    return learning.fraud_probability_model(spark, sample_bank, folder), Warehouse(
        spark, folder
    )


def test_fraud_model_outperforms_amount_baseline_on_holdout(sample_bank, trained):
    scores_df, warehouse = trained
    metrics = warehouse[jobs.FRAUD_QUALITY].first()
    assert metrics.model_auc == pytest.approx(
        compute_auc(scores_df, sample_bank), abs=0.001
    )
    assert metrics.model_auc >= 0.85 > metrics.amount_auc
    holdout_ids = connect_duckdb(sample_bank).sql(
        f"SELECT transaction_id FROM bank_transactions WHERE timestamp >= '{TRAINING_CUTOFF}'"
    )
    assert collect_sorted_rows(
        scores_df.where("fraud_probability BETWEEN 0 AND 1"), "transaction_id"
    ) == sorted(holdout_ids.fetchall())


def test_fraud_scores_ignore_flags_and_future_data(spark, sample_bank, trained, output):
    perturbed_scores_df = jobs.train_and_score(
        Warehouse(spark, output),
        perturb_future_data(spark, sample_bank, 40),
        TRAINING_CUTOFF,
    )
    scores = dict(perturbed_scores_df.drop("amount").collect())
    original_scores = dict(trained[0].collect())
    assert scores and scores == pytest.approx(
        {key: original_scores[key] for key in scores}, abs=2e-6
    )


def test_feature_contributions_and_baseline_sum_to_log_odds(
    spark, sample_bank, trained
):
    model = jobs.load_fraud_model(trained[1])
    tables = Folder(spark, sample_bank)
    scored_df = materialize(
        fraud.score(
            model, fraud.build_transaction_features(tables, tables.bank_transactions)
        )
    )
    explanations_pdf = fraud.explain(
        model, scored_df, top=len(fraud.FEATURES)
    ).toPandas()
    by_transaction = explanations_pdf.sort_values("rank").groupby("transaction_id")
    baseline_log_odds = model.weights.intercept + model.weights.coefficients.dot(
        model.typical_inputs
    )
    log_odds = dict(scored_df.select("transaction_id", "log_odds").collect())
    assert (
        by_transaction.contribution.sum() + baseline_log_odds
    ).to_dict() == pytest.approx(log_odds, abs=1e-4)
    assert by_transaction.contribution.apply(
        lambda contributions: contributions.abs().is_monotonic_decreasing
    ).all()


def test_learned_risk_score_outperforms_stored_score(spark, large_bank, output):
    scores_df = learning.refit_risk_scores(spark, large_bank)
    labeled_pdf = connect_duckdb(large_bank).sql(_LABELED_TRANSACTIONS_SQL).df()
    scores_pdf = scores_df.toPandas()
    labels = scores_pdf.customer_id.isin(
        labeled_pdf[
            labeled_pdf.is_fraud & (labeled_pdf.timestamp >= TRAINING_CUTOFF)
        ].customer_id
    )
    assert (
        area_under_roc(scores_pdf.learned_score, labels)
        >= area_under_roc(scores_pdf.risk_score.fillna(50), labels) + 0.03
    )
    assert (
        scores_pdf.learned_score.between(0, 100).all()
        and scores_pdf.learned_level.nunique() == 3
    )

    perturbed_scores_df = jobs.refit_risk_scores(
        Warehouse(spark, output),
        perturb_future_data(spark, large_bank, 0),
        TRAINING_CUTOFF,
    )
    assert collect_sorted_rows(perturbed_scores_df) == collect_sorted_rows(scores_df)


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_bank, bank, output):
    assert (
        compute_auc(
            learning.transaction_anomaly_scores(spark, sample_bank, output), sample_bank
        )
        >= 0.75
    )

    unseen_rows = [
        payment("usual", 200, customer_id="new"),
        payment("odd", 900_000, timestamp=NOON.replace(hour=3)),
    ]
    unseen_df = Folder(spark, bank(bank_transactions=unseen_rows)).bank_transactions
    scores = dict(anomaly.score(Warehouse(spark, output), unseen_df).collect())
    assert scores["odd"] > scores["usual"]


def test_segments_have_low_within_cluster_variance(spark, sample_bank, output):
    customers_pdf = (
        learning.customer_segments(spark, sample_bank, output)
        .toPandas()
        .sort_values("customer_id")
    )
    expected_features = connect_duckdb(sample_bank).sql("""
        SELECT ln(1 + count(*)), avg(ln(1 + abs(amount))), avg((amount > 4000)::INT), avg((hour(timestamp) < 6)::INT)
        FROM bank_transactions JOIN customers USING (customer_id) GROUP BY customer_id ORDER BY customer_id
    """)
    features_pdf = customers_pdf[segments.MEASURES]
    np.testing.assert_allclose(features_pdf, expected_features.df())

    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    squared_errors = (
        scaled_pdf - scaled_pdf.groupby(customers_pdf.segment).transform("mean")
    ) ** 2
    assert (
        set(customers_pdf.segment) == set(range(6))
        and squared_errors.to_numpy().sum() <= 0.4 * (scaled_pdf**2).to_numpy().sum()
    )
    saved_model = segments.Segmentation.from_table(
        Warehouse(spark, output)[jobs.SEGMENTATION]
    )
    assert (
        saved_model.means == pytest.approx(list(features_pdf.mean()))
        and len(saved_model.centres) == 6
    )


def test_forecast_outperforms_trailing_mean_without_leakage(spark, large_bank):
    forecast_pdf = (
        learning.alert_volume_forecast(spark, large_bank)
        .toPandas()
        .sort_values(["date", "severity"])
    )
    trailing_means = connect_duckdb(large_bank).sql(f"""
        SELECT CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END, count(*) / 28
        FROM bank_transactions WHERE amount > 4000 AND DATE '{FIRST_FORECAST_DAY}' - timestamp::DATE BETWEEN 1 AND 28
        GROUP BY 1
    """)
    baseline = forecast_pdf.severity.map(dict(trailing_means.fetchall()))
    assert len(forecast_pdf) == 84
    assert (forecast_pdf.forecast_count - forecast_pdf.actual_count).abs().sum() < (
        baseline - forecast_pdf.actual_count
    ).abs().sum()

    history_df = Folder(spark, large_bank).bank_transactions.where(
        F.to_date("timestamp") < FIRST_FORECAST_DAY
    )
    history_only_pdf = (
        forecast.forecast_daily_alerts(history_df, FIRST_FORECAST_DAY)
        .toPandas()
        .sort_values(["date", "severity"])
    )
    np.testing.assert_allclose(
        history_only_pdf.forecast_count, forecast_pdf.forecast_count
    )


def test_forecast_captures_trend_and_weekly_seasonality_but_ignores_spike(spark):
    volume_expr = "int((100 + id / 4) * if(id % 7 = 0, 0.5, 1) * if(id = 290, 30, 1))"
    transactions_df = spark.range(328).selectExpr(
        "CAST(DATE '2025-01-01' + int(id) AS timestamp_ntz) AS timestamp",
        f"explode(array_repeat(5000, {volume_expr})) AS amount",
    )
    forecast_pdf = forecast.forecast_daily_alerts(
        transactions_df, date(2025, 1, 1) + timedelta(300)
    ).toPandas()
    np.testing.assert_allclose(
        forecast_pdf.forecast_count, forecast_pdf.actual_count, rtol=0.03
    )


def test_embedding_similarity_identifies_remaining_fraud_ring_members(spark, bank):
    ring_links = [
        (f"{ring}{n}", f"{ring}-device{(n + step) % 6}")
        for ring in "abcde"
        for n in range(6)
        for step in range(3)
    ]
    tables = make_device_link_tables(ring_links)
    tables["customers"].append({"customer_id": "loner"})
    embeddings_df = materialize(
        learning.customer_graph_embeddings(spark, bank(**tables))
    )
    norms = {
        customer_id: np.linalg.norm(vector)
        for customer_id, vector in embeddings_df.collect()
    }
    assert norms.pop("loner") == 0 and list(norms.values()) == pytest.approx([1] * 30)

    known_fraud_df = spark.sql("VALUES 'c0', 'c1' AS t (customer_id)")
    ranked_df = embeddings.resemblance(embeddings_df, known_fraud_df).orderBy(
        F.desc("resemblance")
    )
    assert {row.customer_id for row in ranked_df.take(4)} == {"c2", "c3", "c4", "c5"}


def test_embedding_similarity_identifies_holdout_fraud_cases(spark, large_bank):
    labeled_pdf = connect_duckdb(large_bank).sql(_LABELED_TRANSACTIONS_SQL).df()
    fraud_customer_ids = sorted(
        set(labeled_pdf[labeled_pdf.is_fraud].customer_id.dropna())
    )
    embeddings_df = materialize(learning.customer_graph_embeddings(spark, large_bank))
    similarity_pdf = embeddings.resemblance(
        embeddings_df,
        spark.createDataFrame(zip(fraud_customer_ids[::2]), "customer_id string"),
    ).toPandas()
    assert (
        area_under_roc(
            similarity_pdf.resemblance,
            similarity_pdf.customer_id.isin(fraud_customer_ids),
        )
        >= 0.7
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["awkward_bank", "empty_bank"], indirect=True)
def test_edge_case_input_produces_finite_scores(spark, query, folder, empty_bank):
    result_pdf = query(spark, folder).drop("risk_score").toPandas()
    assert folder == empty_bank or len(result_pdf) > 0
    assert result_pdf.notna().all(axis=None) and np.isfinite(
        result_pdf.select_dtypes("number")
    ).all(axis=None)


def test_forecast_clearly_outperforms_trailing_mean_at_high_volume(spark, large_bank):
    transactions_df = Folder(spark, large_bank).bank_transactions
    low_thresholds = Thresholds(alert=0, high=150, critical=1500)
    prior_period_pdf, forecast_pdf = (
        forecast.forecast_daily_alerts(
            transactions_df,
            FIRST_FORECAST_DAY - timedelta(offset_days),
            28,
            low_thresholds,
        ).toPandas()
        for offset_days in (28, 0)
    )
    baseline = forecast_pdf.severity.map(
        prior_period_pdf.groupby("severity").actual_count.mean()
    )
    errors = [
        (prediction - forecast_pdf.actual_count).abs().sum()
        for prediction in (forecast_pdf.forecast_count, baseline)
    ]
    assert forecast_pdf.actual_count.sum() >= 5000 and errors[0] <= 0.8 * errors[1]


def test_forecast_is_robust_to_old_timestamp_outliers(spark, large_bank):
    transactions_df = Folder(spark, large_bank).bank_transactions.select(
        "timestamp", "amount"
    )
    outliers_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ '1900-01-01', 5000), (TIMESTAMP_NTZ '1970-01-01', 9000)"
    )
    baseline_pdf, perturbed_pdf = (
        forecast.forecast_daily_alerts(df, FIRST_FORECAST_DAY)
        .toPandas()
        .sort_values(["date", "severity"])
        for df in (transactions_df, transactions_df.union(outliers_df))
    )
    np.testing.assert_allclose(
        perturbed_pdf.forecast_count, baseline_pdf.forecast_count, rtol=1e-6
    )


def test_later_training_labels_do_not_leak_into_earlier_features(
    spark, sample_bank, trained
):
    model = jobs.load_fraud_model(trained[1])
    tables = Folder(spark, sample_bank)
    split_predicate = "timestamp >= '2025-04-15'"
    features_df = materialize(
        fraud.build_transaction_features(tables, tables.bank_transactions)
    )

    def collect_model_inputs(label_expr: str) -> list[list[tuple]]:
        fraud_lifts = fraud.compute_fraud_lifts(
            features_df.withColumn("is_fraud", F.expr(label_expr))
        )
        scored_df = fraud.score(replace(model, records=fraud_lifts), features_df)
        return [
            collect_sorted_rows(scored_df.where(predicate), "transaction_id", "inputs")
            for predicate in (f"NOT {split_predicate}", split_predicate)
        ]

    (earlier, later), (earlier_perturbed, later_perturbed) = collect_model_inputs(
        "amount > 4000"
    ), collect_model_inputs(f"(amount > 4000) != ({split_predicate})")
    assert earlier == earlier_perturbed and later != later_perturbed


def test_single_customer_score_matches_batch_score(spark, sample_bank, output):
    highest_risk_row = (
        learning.refit_risk_scores(spark, sample_bank, output)
        .orderBy(F.desc("learned_score"))
        .first()
    )
    features_df = customer_risk.build_customer_features(
        Folder(spark, sample_bank), TRAINING_CUTOFF
    )
    single_customer_df = features_df.where(
        F.col("customer_id") == highest_risk_row.customer_id
    )
    assert jobs.score_customers(
        Warehouse(spark, output), single_customer_df
    ).collect() == [highest_risk_row]


def test_month_with_score_drift_is_flagged_for_retraining(spark):
    scored_df = spark.range(300).selectExpr(
        "string(id) AS transaction_id",
        "CAST(add_months(DATE '2025-08-15', int(id DIV 100)) AS timestamp_ntz) AS timestamp",
        "if(id < 200, (id % 100 + 1) / 100, 0.95D) AS score",
    )
    labels_df = spark.sql("SELECT '250' AS transaction_id, true AS is_fraud")
    rows = collect_sorted_rows(
        drift.monthly_drift(scored_df, labels_df, TRAINING_CUTOFF)
    )
    expected_psi = 9 * (-10 / 105) * np.log(0.5 / 10.5) + 90 / 105 * np.log(
        100.5 / 10.5
    )
    assert rows[:10] == [
        (date(2025, 9, 1), n, n / 10, 10, 100, 10, 100, 0, 0, False)
        for n in range(1, 11)
    ]
    assert rows[19:] == [
        (
            date(2025, 10, 1),
            10,
            1,
            10,
            100,
            100,
            100,
            1,
            pytest.approx(expected_psi),
            True,
        )
    ]


def test_small_table_score_bands_are_independent_of_partitioning(spark):
    def compute_bands(num_partitions: int) -> list[tuple]:
        scored_df = spark.range(7000, numPartitions=num_partitions).selectExpr(
            "string(id) AS transaction_id",
            "CAST(add_months(DATE '2025-08-15', int(id DIV 6900)) AS timestamp_ntz) AS timestamp",
            "pmod(hash(id), 100000) / 100000 AS score",
        )
        labels_df = spark.sql("SELECT '6950' AS transaction_id, true AS is_fraud")
        return collect_sorted_rows(
            drift.monthly_drift(scored_df, labels_df, TRAINING_CUTOFF)
        )

    assert compute_bands(1) == compute_bands(3)


def test_holdout_fraud_is_concentrated_in_top_score_bands(spark, sample_bank):
    bands_pdf = learning.fraud_score_drift(spark, sample_bank).toPandas()
    assert (
        len(bands_pdf) == 40
        and bands_pdf[bands_pdf.band >= 9].fraud_count.sum()
        >= bands_pdf.fraud_count.sum() / 2
        >= 25
    )
    assert (
        bands_pdf.training_total[0] + bands_pdf.month_count.sum()
        == Folder(spark, sample_bank).bank_transactions.count()
    )
    np.testing.assert_allclose(
        bands_pdf.training_count / bands_pdf.training_total, 0.1, atol=0.01
    )


def test_newly_fitted_model_scores_in_session_with_observed_write(spark):
    training_df, _ = materialize_counted(
        spark.range(20).selectExpr(
            "array(id / 10, id % 3) AS inputs", "id > 8 AS label"
        )
    )
    model = logistic.fit(training_df, 2)
    inputs, log_odds = zip(
        *logistic.with_log_odds(model, training_df)
        .select("inputs", "log_odds")
        .collect()
    )
    np.testing.assert_allclose(
        log_odds, np.array(inputs) @ model.coefficients.toArray() + model.intercept
    )
