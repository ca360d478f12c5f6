"""Tests for the detection rules, covering hand-computed cases and query plans."""

from datetime import timedelta
from decimal import Decimal
from statistics import mean, stdev

import pytest

from ledgerhound.operators import behaviour, detection
from ledgerhound.queries import network
from ledgerhound.queries.behaviour import review_queue, rule_scorecard
from ledgerhound.queries.common import load_reference_sql
from ledgerhound.sources.tables import Folder
from tests.support import (
    NOON,
    connect_duckdb,
    make_device_link_tables,
    payment,
    get_query_plan,
    get_query_plan,
    collect_sorted_rows,
)


def make_transaction_history(spark, bank, amounts):
    rows = [
        payment(f"t{i:02}", amount, customer_id="c1", timestamp=NOON + timedelta(i))
        for i, amount in enumerate(amounts)
    ]
    return Folder(spark, bank(bank_transactions=rows)).bank_transactions


def test_z_score_is_numerically_stable_for_large_similar_amounts(spark, bank):
    prior_amounts = [Decimal("9999999990.01"), Decimal("9999999990.02")] * 5
    latest_amount = Decimal("9999999990.05")
    (outlier,) = behaviour.amount_outlier_alerts(
        make_transaction_history(spark, bank, [*prior_amounts, latest_amount])
    ).collect()
    assert outlier.z_score == pytest.approx(
        float((latest_amount - mean(prior_amounts)) / stdev(prior_amounts)), rel=1e-12
    )


def test_no_outlier_alert_for_zero_variance_or_z_score_of_three(spark, bank):
    assert behaviour.amount_outlier_alerts(
        make_transaction_history(spark, bank, ["0.10"] * 12 + [9000])
    ).isEmpty()
    assert behaviour.amount_outlier_alerts(
        make_transaction_history(spark, bank, [90, 110] * 5 + [100, 130])
    ).isEmpty()


def test_high_degree_kiosk_has_low_core_number(spark, bank):
    kiosk_links = [(f"visitor{i}", "kiosk") for i in range(20)]
    ring_links = [(f"member{i}", f"phone{j}") for i in range(3) for j in range(3)] + [
        ("member0", "kiosk")
    ]
    cores_df = network.dense_sharing_cores(
        spark, bank(**make_device_link_tables(kiosk_links + ring_links))
    )
    assert collect_sorted_rows(
        cores_df.where("id IN ('kiosk', 'visitor0', 'member0', 'phone0')")
    ) == [
        ("Customer", "member0", 4, 3),
        ("Customer", "visitor0", 1, 1),
        ("Device", "kiosk", 21, 1),
        ("Device", "phone0", 3, 3),
    ]


def test_amount_rule_uses_predicate_pushdown_and_column_pruning(spark, sample_bank):
    tables = Folder(spark, sample_bank)
    plan = get_query_plan(
        detection.build_alerts(
            detection.find_transactions_to_alert(
                tables.bank_transactions, tables.fraud_alerts
            ),
            NOON,
        )
    )
    assert "GreaterThan(amount,4000.00)" in plan
    assert "ReadSchema: struct<transaction_id:string,amount:decimal(12,2)>" in plan


@pytest.mark.parametrize(
    "rule",
    [
        behaviour.velocity_alerts,
        behaviour.location_mismatch_alerts,
        behaviour.duplicate_charges,
    ],
)
def test_short_lookback_rules_shuffle_once_by_key_and_time_block(
    spark, sample_bank, rule
):
    plan = get_query_plan(rule(Folder(spark, sample_bank).bank_transactions))
    (shuffle,) = [line for line in plan.splitlines() if "partitioning(" in line]
    assert "_block" in shuffle


def get_rule_sql() -> dict[str, str]:
    reference_sql = load_reference_sql()
    rules = {
        name.removesuffix("_alerts"): sql
        for name, sql in reference_sql.items()
        if hasattr(behaviour, name)
    }
    rules["duplicate_charge"] = rules.pop("duplicate_charges")
    del rules["merchant_flag_spikes"]
    return {"high_amount": "FROM bank_transactions WHERE amount > 4000", **rules}


def test_review_queue_lists_all_unreviewed_hits_in_priority_order(spark, awkward_bank):
    hits_sql = " UNION ALL ".join(
        f"SELECT transaction_id, '{name}' AS rule FROM ({sql})"
        for name, sql in get_rule_sql().items()
    )
    expected = connect_duckdb(awkward_bank).sql(f"""
        SELECT transaction_id, customer_id, amount, timestamp, count(*) AS rules, string_agg(rule, ',' ORDER BY rule)
        FROM ({hits_sql})
        ANTI JOIN (FROM review_outcomes WHERE is_fraud IS NOT NULL) USING (transaction_id)
        JOIN bank_transactions USING (transaction_id)
        GROUP BY ALL ORDER BY rules DESC, amount DESC, transaction_id
    """).fetchall()
    assert expected and review_queue(spark, awkward_bank).collect() == expected


def test_scorecard_matches_reference_sql_for_each_rule(spark, sample_bank):
    connection = connect_duckdb(sample_bank)
    rule_sql = get_rule_sql()
    scorecard_rows = collect_sorted_rows(rule_scorecard(spark, sample_bank))
    assert len(scorecard_rows) == 10
    for rule, *metrics in scorecard_rows:
        expected = connection.sql(f"""
            SELECT count(*), count(*) FILTER (is_fraud), count(*) FILTER (NOT is_fraud),
                   count(*) FILTER (is_fraud AND t.amount <= 4000), avg(is_fraud::INT)
            FROM ({rule_sql[rule]})
            JOIN bank_transactions t USING (transaction_id)
            LEFT JOIN (
                SELECT transaction_id, arg_max(is_fraud, review_id) AS is_fraud FROM review_outcomes GROUP BY ALL
            ) USING (transaction_id)
        """)
        assert metrics == pytest.approx(list(expected.fetchall()[0]))


def test_rules_count_every_transaction_in_large_burst(spark):
    burst_df = spark.range(200_000).selectExpr(
        "string(id) AS transaction_id",
        "'c1' AS customer_id",
        "CAST(3000 AS decimal(12,2)) AS amount",
        "TIMESTAMP_NTZ '2025-06-02 11:59:00' + make_dt_interval(0, 0, 0, id / 1000) AS timestamp",
    )
    velocity_df = behaviour.velocity_alerts(burst_df).selectExpr(
        "count(*)", "max(window_count)", "max(window_amount)"
    )
    assert velocity_df.first() == (199_996, 200_000, 600_000_000)
    split_alerts_df = behaviour.split_payment_alerts(burst_df)
    assert split_alerts_df.selectExpr(
        "count(*)", "count(DISTINCT first_at)"
    ).first() == (199_998, 1)


def test_rules_share_transaction_scans(spark, sample_bank):
    assert (
        get_query_plan(review_queue(spark, sample_bank)).count(
            "bank_transactions.parquet]"
        )
        == 4
    )
