"""Tests for alerting job output, crash recovery and idempotency."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerhound.errors import DataQualityError
from ledgerhound.operators.charts import merchant_location_matrix
from ledgerhound.operators.graph import ALERT, Graph, StoredGraph
from ledgerhound.operators.investigation import customer_risk_profile
from ledgerhound.operators.reports import VIEWS
from ledgerhound.plans import alerting as jobs
from ledgerhound.plans.loading import get_quarantine_table_name
from ledgerhound.policy import Thresholds
from ledgerhound.queries import alerting, analysis, graph, loading, reports, streams
from ledgerhound.queries.common import RUN_TIME, open_warehouse
from ledgerhound.schema import BANK_TRANSACTIONS, FRAUD_ALERTS, STORED_TABLES
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import Warehouse
from tests.crashes import crash_at_commit
from tests.support import (
    assert_matches_sql,
    make_delivery,
    make_device_link_tables,
    payment,
    collect_sorted_rows,
)

HIGH_AMOUNT_DESCRIPTION = "Flagged due to high transaction amount"


@pytest.fixture
def small_bank(bank) -> str:
    return bank(
        **make_device_link_tables([("c1", "d1")]),
        accounts=[
            {"account_id": account_id, "customer_id": customer_id}
            for account_id, customer_id in (("a1", "c1"), ("a2", "gone"))
        ],
        bank_transactions=[
            payment("low", "4000.00"),
            payment("due", "4000.01", reason="Staff note"),
            payment("large", "12345.6", is_flagged=True),
            payment("alerted", 9000, is_flagged=False),
        ],
        fraud_alerts=[
            {"alert_id": "l1", "transaction_id": "alerted"},
            {"alert_id": "l2"},
        ],
        identity_lookup=[
            {"row_num": 1, "name": "Stand In", "email": "stand.in@bank.example"}
        ],
    )


def test_high_amount_alerts_does_not_modify_transaction_flags(
    spark, small_bank, output
):
    assert collect_sorted_rows(
        alerting.high_amount_alerts(spark, small_bank, output).drop("alert_id")
    ) == [
        ("due", "Moderate", "Transaction of $4000.01 flagged for review", RUN_TIME),
        ("large", "Critical", "Transaction of $12345.60 flagged for review", RUN_TIME),
    ]
    assert alerting.high_amount_alerts(spark, small_bank, output).isEmpty()
    warehouse = Warehouse(spark, output)
    assert warehouse.fraud_alerts.count() == 4
    assert collect_sorted_rows(warehouse.bank_transactions) == collect_sorted_rows(
        Folder(spark, small_bank).bank_transactions
    )


@pytest.mark.parametrize("after", [False, True])
def test_detection_recovers_from_crash_without_lost_flags_or_duplicate_alerts(
    spark, small_bank, output, after
):
    with crash_at_commit(2, after):
        alerting.run_detection(spark, small_bank, output)
    result_df = alerting.run_detection(
        spark, small_bank, output, RUN_TIME + timedelta(hours=1)
    )
    assert collect_sorted_rows(
        result_df, "transaction_id", "is_flagged", "reason", "alert_count"
    ) == [
        ("alerted", False, None, 1),
        ("due", True, HIGH_AMOUNT_DESCRIPTION, 1),
        ("large", True, HIGH_AMOUNT_DESCRIPTION, 1),
        ("low", None, None, 0),
    ]


def test_detection_accepts_custom_thresholds(spark, small_bank, output):
    warehouse = open_warehouse(
        spark, small_bank, output, BANK_TRANSACTIONS, FRAUD_ALERTS
    )
    alerts_df = jobs.run_detection(
        warehouse, RUN_TIME, Thresholds(Decimal("3999.99"), 4000, 20000)
    )
    assert collect_sorted_rows(alerts_df, "transaction_id", "severity") == [
        ("due", "High"),
        ("large", "High"),
        ("low", "Moderate"),
    ]


def test_alert_report_pipeline_resumes_after_crash_at_each_stage(
    spark, awkward_bank, output
):
    for commit_number, after in ((1, False), (1, True), (2, True)):
        with crash_at_commit(commit_number, after):
            alerting.feed_to_alert_report(spark, awkward_bank, output)
    assert_matches_sql(
        alerting.feed_to_alert_report(spark, awkward_bank, output),
        "feed_to_alert_report",
        awkward_bank,
    )

    warehouse = Warehouse(spark, output)
    source = Folder(spark, awkward_bank)
    appended_count = (
        spark.table("fraud.bank_transactions").count()
        - source.bank_transactions.count()
    )
    quarantined_count = warehouse[get_quarantine_table_name(BANK_TRANSACTIONS)].count()
    assert (
        appended_count + quarantined_count == source.transaction_feed.distinct().count()
    )

    files = sorted(
        Path(uri.removeprefix("file:"))
        for uri in warehouse[jobs.ALERT_REPORT].inputFiles()
    )
    timestamps = [
        ts for file in files for ts in pq.read_table(file)["created_at"].to_pylist()
    ]
    assert timestamps == sorted(filter(None, timestamps), reverse=True) + [
        None
    ] * timestamps.count(None)

    (view_alert_count,) = spark.sql(
        "SELECT sum(total_alerts) FROM fraud.vi_alerts_per_week"
    ).first()
    assert view_alert_count == warehouse.fraud_alerts.count()
    for view in VIEWS:
        report_query = getattr(reports, view.removeprefix("vi_"))
        assert (
            spark.table(f"fraud.{view}").dtypes
            == report_query(spark, awkward_bank).dtypes
        )


def test_probes_cover_all_severities_and_are_isolated_from_main_warehouse(
    spark, small_bank, output
):
    for run_time in (RUN_TIME, RUN_TIME, RUN_TIME + timedelta(1)):
        probes_df = alerting.severity_probe_run(
            spark, small_bank, output, run_time
        ).where("is_probe")
        assert collect_sorted_rows(probes_df, "created_at") == [(run_time,)] * 3
        assert collect_sorted_rows(
            probes_df, "amount", "severity", "customer_name"
        ) == [
            (5000, "Moderate", "Stand In"),
            (7000, "High", "Stand In"),
            (9000, "Critical", "Stand In"),
        ]
    assert "bank_transactions" not in Warehouse(spark, output)


def test_probe_severity_mismatch_fails_the_run(spark, small_bank, monkeypatch):
    monkeypatch.setitem(jobs.PROBE_SEVERITY_BY_AMOUNT, 5000, "Critical")
    with pytest.raises(DataQualityError, match="probes"):
        alerting.severity_probe_run(spark, small_bank)


def test_missing_input_directory_fails_without_side_effects(spark, small_bank, output):
    with pytest.raises(FileNotFoundError):
        alerting.high_amount_alerts(spark, f"{small_bank}-mistyped", output)
    assert alerting.high_amount_alerts(spark, small_bank, output).count() == 2


def test_jobs_share_warehouse_before_and_after_publishing(spark, bank, output):
    input_dir = bank(
        bank_transactions=[payment("stored", 5000)],
        fraud_alerts=[{"alert_id": "by staff"}],
        transaction_feed=[make_delivery(1, payment("incoming", 9000))],
    )
    alerting.run_detection(spark, input_dir, output)
    alerting.publish_views_and_detect(spark, input_dir, output)
    assert collect_sorted_rows(
        streams.stream_alerts(spark, input_dir, output), "transaction_id"
    ) == [("incoming",)]
    loading.ingest_transactions(spark, input_dir, output)
    assert (
        spark.sql("SELECT sum(total_alerts) FROM fraud.vi_alerts_per_week").first()[0]
        == 3
    )
    assert collect_sorted_rows(spark.table("fraud.bank_transactions"), "reason") == [
        (HIGH_AMOUNT_DESCRIPTION,),
        ("High amount",),
    ]


def test_named_reports_reflect_job_output(spark, bank, output):
    incoming = payment("incoming", 9000, customer_id="c1", device_id="d1")
    input_dir = bank(
        **make_device_link_tables([("c1", "d1")]),
        transaction_feed=[make_delivery(1, incoming)],
    )
    loading.ingest_transactions(spark, input_dir, output)
    alerting.run_detection(spark, input_dir, output)
    assert collect_sorted_rows(
        reports.alert_details(spark, output), "transaction_id"
    ) == [("incoming",)]
    assert collect_sorted_rows(
        analysis.customer_risk_profile(spark, output), "worst_severity"
    ) == [("Critical",)]
    assert ("Alert", 1) in collect_sorted_rows(
        graph.refresh_graph(spark, input_dir, output), "element", "total"
    )
    assert collect_sorted_rows(
        analysis.review_backlog(spark, output), "open_count"
    ) == [(0,), (0,), (1,)]


def test_rule_alerts_are_stored_after_detection_without_duplicates(spark, bank, output):
    transactions = [
        payment(f"t{n}", 3000 * n, customer_id="c1", location=f"Town {n}")
        for n in (0, 1, 2)
    ]
    existing_alert = {
        "alert_id": "l1",
        "transaction_id": "t1",
        "description": "Location mismatch",
    }
    input_dir = bank(bank_transactions=transactions, fraud_alerts=[existing_alert])
    with crash_at_commit(2, after=True):
        alerting.store_rule_alerts(spark, input_dir, output)
    assert collect_sorted_rows(
        alerting.store_rule_alerts(spark, input_dir, output),
        "transaction_id",
        "description",
    ) == [
        ("t2", "Location mismatch"),
        ("t2", "Transaction of $6000.00 flagged for review"),
    ]
    assert (
        sum(
            row.total_alerts for row in reports.alerts_per_week(spark, output).collect()
        )
        == 3
    )


def test_reporting_pipeline_writes_transactions_once_and_declares_column_defaults(
    spark, bank, output
):
    locations = ["Leeds", "leeds", "", "merchant", "St. `Ives"]
    transactions = [
        payment(f"t{n}", 5000, device_id="d1", merchant="M", location=location)
        for n, location in enumerate(locations)
    ]
    input_dir = bank(
        **make_device_link_tables([("c1", "d1")]),
        bank_transactions=[*transactions, payment("untouched", 1)],
    )
    alerting.report_current_tables(spark, input_dir, output)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(output, "bank_transactions").rglob("*.parquet")
        )
        == 6
    )

    [pivot_row] = Warehouse(spark, output)[jobs.HEATMAP_MATRIX].collect()
    assert pivot_row.asDict() == {
        "merchant": "M",
        **dict.fromkeys(["#2", "Leeds", "leeds#2", "merchant#2", "St. 'Ives"], 1),
    }
    defaults = [
        (field.name, field.metadata["CURRENT_DEFAULT"])
        for table in STORED_TABLES
        for field in spark.table(f"fraud.{table.name}").schema
        if "CURRENT_DEFAULT" in field.metadata
    ]
    assert defaults == [
        ("risk_score", "50"),
        ("balance", "0.00"),
        ("is_flagged", "false"),
        ("created_at", "localtimestamp()"),
    ]


@pytest.mark.parametrize(
    "repeated, paths",
    [(None, 3), ("bank_transactions", 9), ("devices", 12), ("fraud_alerts", 4)],
)
def test_reporting_pipeline_matches_individual_operators_with_null_and_duplicate_ids(
    spark, bank, output, repeated, paths
):
    customer_device_pairs = [
        ("c1", "d1"),
        (None, "d1"),
        ("c1", None),
        ("c1", "lost"),
        ("gone", "lost"),
    ]
    transactions = [
        payment(
            f"t{n}",
            1,
            customer_id=customer_id,
            device_id=device_id,
            merchant="M",
            location="L",
        )
        for n, (customer_id, device_id) in enumerate(customer_device_pairs)
    ]
    alerts = [
        ("t0", "High"),
        ("t0", "Odd"),
        ("t1", "Moderate"),
        ("t2", None),
        ("t3", "Critical"),
        (None, "High"),
    ]
    tables = make_device_link_tables([("c1", "d1"), ("idle", "d2")]) | {
        "bank_transactions": [
            *transactions,
            payment(None, 1, customer_id="c1", device_id="d1"),
        ],
        "fraud_alerts": [
            {
                "alert_id": f"l{n}",
                "transaction_id": transaction_id,
                "severity": severity,
            }
            for n, (transaction_id, severity) in enumerate(alerts)
        ],
    }
    if repeated:
        tables[repeated].append(tables[repeated][0])
    report_df = alerting.report_current_tables(spark, bank(**tables), output)

    warehouse = Warehouse(spark, output)
    assert collect_sorted_rows(report_df, "customer_id", "path_count") == [
        ("c1", paths),
        ("idle", 0),
    ]
    assert collect_sorted_rows(warehouse[ALERT.label]) == collect_sorted_rows(
        Graph(warehouse).nodes(ALERT)
    )
    assert collect_sorted_rows(warehouse[jobs.RISK_PROFILE]) == collect_sorted_rows(
        customer_risk_profile(warehouse)
    )
    assert collect_sorted_rows(warehouse[jobs.HEATMAP_MATRIX]) == collect_sorted_rows(
        merchant_location_matrix(StoredGraph(warehouse))
    )
