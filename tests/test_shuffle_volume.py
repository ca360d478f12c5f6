"""Tests for shuffle volume, relative to the transactions table size, when tables are too large to broadcast."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from hashlib import sha256
from itertools import product
from pathlib import Path
from tempfile import mkdtemp

import pytest

from ledgerhound.cli import get_query_registry
from ledgerhound.models import anomaly, fraud
from ledgerhound.operators.graph import USED_IN, Graph
from ledgerhound.primitives import keyed
from ledgerhound.sources.tables import Folder
from tests.support import (
    NOON,
    assert_matches_sql,
    make_delivery,
    connect_duckdb,
    sort_rows,
    make_device_link_tables,
    payment,
    collect_sorted_rows,
    settings,
    write_tables,
)

PAYMENTS, CUSTOMERS, ID_LENGTH = 12_000, 601, 64


def make_synthetic_id(kind: str, index: int) -> str:
    return sha256(f"{kind}{index}".encode()).hexdigest()


def make_synthetic_payment(index: int, amount: int) -> dict:
    ids = {
        f"{kind}_id": make_synthetic_id(kind, index % CUSTOMERS)
        for kind in ("account", "customer", "device")
    }
    timestamp = NOON + timedelta(minutes=15 * index)
    return payment(
        make_synthetic_id("t", index),
        amount,
        merchant="M",
        location=f"L{index % 3}",
        timestamp=timestamp,
        **ids,
    )


@pytest.fixture(scope="module")
def busy_bank(tmp_path_factory) -> str:
    payments = [
        make_synthetic_payment(i, 5000 if i % 20 == 0 else i % 300)
        for i in range(PAYMENTS)
    ]
    first_payments = payments[:CUSTOMERS]
    large_payments = list(enumerate(payments[::20]))
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        **make_device_link_tables(
            (row["customer_id"], row["device_id"]) for row in first_payments
        ),
        accounts=[row | {"account_type": "Savings"} for row in first_payments],
        bank_transactions=payments,
        transaction_feed=[
            make_delivery(i, make_synthetic_payment(i, 7))
            for i in range(PAYMENTS - 300, PAYMENTS + 300)
        ],
        fraud_alerts=[
            row | {"alert_id": make_synthetic_id("alert", i), "severity": "Moderate"}
            for i, row in large_payments
        ],
        review_outcomes=[
            row | {"review_id": i, "is_fraud": i % 3 == 0, "reviewed_at": NOON}
            for i, row in large_payments
        ],
    )


@contextmanager
def event_log(spark, folder: Path) -> Iterator[None]:
    context, jvm = spark._jsc.sc(), spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def run_with_metrics(spark, query_name: str, folder: str):
    """Run a query and return its result and task metrics."""
    log_dir = Path(mkdtemp(dir=Path(folder).parent))
    with event_log(spark, log_dir), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ):
        result_df = get_query_registry()[query_name](spark, folder)
        result_df.write.format("noop").mode("overwrite").save()
    with (log_dir / "events").open() as events:
        task_metrics = [
            json.loads(line).get("Task Metrics")
            for line in events
            if "SparkListenerTaskEnd" in line
        ]
    return result_df, [task for task in task_metrics if task]


def run_with_shuffle_limit(spark, query_name: str, folder: str, times: float):
    """Run a query and assert that shuffle bytes, relative to the four transaction ID columns, are below ``times``."""
    result_df, task_metrics = run_with_metrics(spark, query_name, folder)
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
    assert 0 < shuffle_bytes / (PAYMENTS * 4 * ID_LENGTH) < times
    return result_df


def measure_read_amplification(spark, query_name: str, folder: str) -> float:
    """Run a query and return the ratio of rows read to the number of transactions."""
    _, task_metrics = run_with_metrics(spark, query_name, folder)
    return (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics) / PAYMENTS
    )


@pytest.mark.parametrize(
    "address_bits, kind", [(20, "bigint"), (1, "bigint"), (20, "int")]
)
def test_key_filter_preserves_join_results_even_when_saturated(
    spark, monkeypatch, address_bits, kind
):
    monkeypatch.setattr(keyed, "_ADDRESS_BITS", address_bits)
    left_df = spark.range(400).selectExpr("id AS own", "nullif(id % 300, 7) AS key")
    right_df = spark.range(80).selectExpr(
        f"CAST(nullif(id % 50 * 9, 18) AS {kind}) AS key", "id AS other"
    )
    for how in ("left", "left_anti"):
        assert collect_sorted_rows(
            keyed.sparse_join(left_df, right_df, ["key"], how)
        ) == collect_sorted_rows(left_df.join(right_df, "key", how))
    assert collect_sorted_rows(
        keyed.filter_by_keys(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key", "left_semi"))


def test_merge_does_not_shuffle_unchanged_rows(spark, busy_bank):
    query_name = "merge_transaction_corrections"
    assert_matches_sql(
        run_with_shuffle_limit(spark, query_name, busy_bank, times=0.5),
        query_name,
        busy_bank,
    )


def test_drift_does_not_reshuffle_transactions_per_lookup(spark, busy_bank):
    bands = run_with_shuffle_limit(
        spark, "fraud_score_drift", busy_bank, times=3
    ).toPandas()
    assert bands.training_total[0] + bands.month_count.sum() == PAYMENTS


def test_history_features_count_prior_customer_payments_including_unselected(
    spark, bank
):
    customer_ids = ["c1", "c1", "", None]
    locations = ["here", "there", None]
    payments = [
        payment(
            f"t{i}",
            i,
            customer_id=customer_ids[i % 4],
            location=locations[i % 3],
            timestamp=NOON + timedelta(i // 9),
        )
        for i in range(180)
    ]

    def compute_expected_features(row: dict) -> tuple:
        if row["customer_id"] is None:
            return row["transaction_id"], None, None, None
        history = [
            p
            for p in payments
            if p["customer_id"] == row["customer_id"]
            and p["timestamp"] < row["timestamp"]
        ]
        return (
            row["transaction_id"],
            row["customer_id"],
            len(history),
            sum(p["location"] == row["location"] for p in history),
        )

    tables = Folder(spark, bank(bank_transactions=payments))
    features_df = fraud.build_transaction_features(
        tables, tables.bank_transactions.where("amount % 5 = 0")
    )
    actual = collect_sorted_rows(
        features_df, "transaction_id", "customer_id", "history", "visits"
    )
    assert actual == sorted(map(compute_expected_features, payments[::5]))


def test_reports_do_not_shuffle_transactions_without_alerts(spark, busy_bank):
    query_name = "report_current_tables"
    assert_matches_sql(
        run_with_shuffle_limit(spark, query_name, busy_bank, times=2),
        query_name,
        busy_bank,
    )


def test_alert_pipeline_does_not_rescan_transactions_per_step(spark, bank):
    unalerted_folder = bank(
        bank_transactions=[
            make_synthetic_payment(i, 5000 if i % 20 == 0 else 1)
            for i in range(PAYMENTS)
        ]
    )
    assert (
        measure_read_amplification(spark, "feed_to_alert_report", unalerted_folder) < 4
    )


def test_graph_and_risk_profile_share_alert_transaction_join(spark, busy_bank):
    baseline_amplification = measure_read_amplification(
        spark, "feed_to_alert_report", busy_bank
    )
    assert (
        measure_read_amplification(spark, "report_current_tables", busy_bank)
        - baseline_amplification
        < 8
    )


def test_orphan_quarantine_scans_once_to_copy_and_once_to_check_foreign_keys(
    spark, busy_bank
):
    assert measure_read_amplification(spark, "quarantine_orphans", busy_bank) < 7


def test_payment_has_one_edge_per_matching_device_row(spark, bank):
    payments = [
        payment(f"t{i}", 1, device_id=device_id)
        for i, device_id in enumerate(["once", "twice", "never", None])
    ]
    devices = [
        {"device_id": device_id}
        for device_id in ("once", "twice", "twice", "unused", None)
    ]
    edges_df = Graph(
        Folder(spark, bank(bank_transactions=payments, devices=devices))
    ).edges(USED_IN)
    assert collect_sorted_rows(edges_df) == [
        ("once", "t0"),
        ("twice", "t1"),
        ("twice", "t1"),
    ]


def test_graph_export_shuffle_stays_near_size_of_validated_ids(spark, busy_bank):
    query_name = "graph_file_export"
    assert_matches_sql(
        run_with_shuffle_limit(spark, query_name, busy_bank, times=0.95),
        query_name,
        busy_bank,
    )


def test_incremental_graph_update_does_not_shuffle_all_stored_edges(spark, busy_bank):
    query_name = "incremental_graph_update"
    assert_matches_sql(
        run_with_shuffle_limit(spark, query_name, busy_bank, times=0.6),
        query_name,
        busy_bank,
    )


def test_anomaly_scores_use_one_shuffle_for_customer_lookups(spark, busy_bank):
    assert (
        run_with_shuffle_limit(
            spark, "transaction_anomaly_scores", busy_bank, times=1.2
        ).count()
        == PAYMENTS
    )


def test_anomaly_scores_are_unchanged_when_habits_exceed_per_row_limit(
    spark, bank, monkeypatch
):
    customer_ids = ["settled", "roaming", None]
    device_ids = ["d1", None, "d1", "d2"]
    payments = [
        payment(
            f"t{i}",
            i,
            customer_id=customer_ids[i % 3],
            location=f"L{i % 3 * i % 7}",
            device_id=device_ids[i % 4],
        )
        for i in range(60)
    ]
    query = get_query_registry()["transaction_anomaly_scores"]
    folder = bank(bank_transactions=payments)
    expected = collect_sorted_rows(query(spark, folder))
    monkeypatch.setattr(anomaly, "_HABITS_PER_ROW", 3)
    assert len(expected) == 60 and collect_sorted_rows(query(spark, folder)) == expected


def test_fraud_scores_shuffle_history_once(spark, busy_bank):
    scores_df = run_with_shuffle_limit(
        spark, "fraud_probability_model", busy_bank, times=1.5
    )
    post_cutoff_df = Folder(spark, busy_bank).bank_transactions.where(
        "timestamp >= '2025-09-01'"
    )
    assert collect_sorted_rows(scores_df, "transaction_id") == collect_sorted_rows(
        post_cutoff_df, "transaction_id"
    )


def test_explanations_shuffle_history_once(spark, busy_bank):
    explanations_df = run_with_shuffle_limit(
        spark, "fraud_score_explanations", busy_bank, times=1.3
    )
    post_cutoff_df = Folder(spark, busy_bank).bank_transactions.where(
        "timestamp >= '2025-09-01'"
    )
    assert collect_sorted_rows(explanations_df, "transaction_id") == sorted(
        collect_sorted_rows(post_cutoff_df, "transaction_id") * 3
    )


def test_fraud_scores_do_not_reshuffle_typical_payments(spark, busy_bank):
    scores_df = run_with_shuffle_limit(
        spark, "fraud_probability_model", busy_bank, times=0.9
    )
    assert (
        scores_df.count()
        == scores_df.where("fraud_probability BETWEEN 0 AND 1").count()
        > 0
    )


def test_customer_account_and_device_features_match_sql_joins(spark, bank):
    customers = [
        {"customer_id": customer_id, "risk_score": 9}
        for customer_id in ("other", "busy", "")
    ]
    accounts = [
        {"account_id": "theirs", "customer_id": "other"},
        {"account_id": "ownerless"},
        {"customer_id": ""},
    ]
    links = [("other", "theirs"), ("other", "shared"), (None, "shared"), ("", None)]
    key_pairs = list(
        product(
            ["own", "theirs", "ownerless", "lost", None],
            ["own", "shared", "theirs", "lost", None],
        )
    )
    payment_keys = [
        (customer_id, *key_pair)
        for customer_id in ("busy", None)
        for key_pair in key_pairs
    ] + [("", None, None)]
    row_counts = [(1, 1, 1), (0, 1, 1), (2, 1, 1), (1, 2, 1), (1, 1, 2)]
    for i, (key_pair, (customer_count, account_count, link_count)) in enumerate(
        product(key_pairs, row_counts)
    ):
        customer_id = f"c{i}"
        customers += [
            {"customer_id": customer_id, "risk_score": i % 7 or None}
        ] * customer_count
        accounts += [
            {"account_id": customer_id, "customer_id": customer_id}
        ] * account_count
        links += [(customer_id, customer_id), (customer_id, "shared")] * link_count
        payment_keys += [
            (customer_id, *(customer_id if key == "own" else key for key in key_pair))
        ] * 2
    folder = bank(
        customers=customers,
        accounts=accounts,
        customer_devices=[
            {"customer_id": customer_id, "device_id": device_id}
            for customer_id, device_id in links
        ],
        bank_transactions=[
            payment(
                f"t{i}",
                i,
                customer_id=customer_id,
                account_id=account_id,
                device_id=device_id,
                timestamp=NOON + timedelta(i),
            )
            for i, (customer_id, account_id, device_id) in enumerate(payment_keys)
        ],
    )
    expected = connect_duckdb(folder).sql("""
        SELECT transaction_id, t.customer_id, t.account_id, t.device_id, risk_score, users,
            l.device_id IS NOT NULL AS is_linked, a.customer_id AS owner_id,
            a.customer_id != t.customer_id AS foreign_account, if(t.customer_id IS NULL, NULL, earlier) AS history
        FROM (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY timestamp) - 1 earlier FROM bank_transactions) t
        LEFT JOIN customers c ON c.customer_id = t.customer_id
        LEFT JOIN accounts a ON a.account_id = t.account_id
        LEFT JOIN customer_devices l ON l.customer_id = t.customer_id AND l.device_id = t.device_id
        LEFT JOIN (SELECT device_id, count(*) AS users FROM customer_devices GROUP BY 1) u ON u.device_id = t.device_id
    """)
    tables = Folder(spark, folder)
    features_df = fraud.build_transaction_features(tables, tables.bank_transactions)
    assert collect_sorted_rows(features_df, *expected.columns) == sort_rows(
        expected.fetchall()
    )


def test_explanations_do_not_reshuffle_typical_payments(spark, busy_bank):
    explanations_df = run_with_shuffle_limit(
        spark, "fraud_score_explanations", busy_bank, times=0.9
    )
    assert collect_sorted_rows(explanations_df.select("rank").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_task_count_scales_with_payments_without_changing_explanations(
    spark, busy_bank, monkeypatch
):
    query_name = "fraud_score_explanations"
    payments_per_task = 1000
    expected = collect_sorted_rows(get_query_registry()[query_name](spark, busy_bank))
    monkeypatch.setattr(fraud, "_PAYMENTS_PER_TASK", payments_per_task, raising=False)
    explanations_df, task_metrics = run_with_metrics(spark, query_name, busy_bank)
    shuffle_records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    ]
    assert max(shuffle_records_read) < 2 * payments_per_task
    assert sum(shuffle_records_read) < 2 * PAYMENTS
    assert collect_sorted_rows(explanations_df) == expected


def test_explanations_share_scans_across_post_cutoff_reviewed_and_other_payments(
    spark, busy_bank
):
    _, task_metrics = run_with_metrics(spark, "fraud_score_explanations", busy_bank)
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
        < 11 * PAYMENTS
    )
