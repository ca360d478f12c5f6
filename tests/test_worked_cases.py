"""Query tests on small synthetic datasets, with expected results calculated by hand independently of the reference SQL."""

from datetime import date, timedelta

import pytest

from ledgerhound.queries import analysis, audits, behaviour, graph, network
from tests.support import (
    NOON,
    assert_same_rows,
    make_customer,
    make_delivery,
    make_device_link_tables,
    payment,
    collect_sorted_rows,
)

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def make_alerts(*alert_specs: tuple) -> list[dict]:
    """Build alert rows from ``(transaction_id, delay after NOON[, severity])`` tuples."""
    return [
        {
            "alert_id": f"l{i}",
            "transaction_id": txn_id,
            "created_at": None if delay is None else NOON + delay,
        }
        | dict(zip(["severity"], severity))
        for i, (txn_id, delay, *severity) in enumerate(alert_specs)
    ]


def test_alert_cases_split_on_gaps_over_72_hours(spark, bank):
    data_dir = bank(
        bank_transactions=[
            payment("t1", 10, customer_id="c"),
            payment("t2", 5, customer_id="c"),
            payment("t3", 1),
        ],
        fraud_alerts=make_alerts(
            ("t1", DAY, "Critical"),
            ("t1", 4 * DAY),
            ("t2", 4 * DAY),
            ("t2", 7 * DAY + TICK),
            ("t2", None),
            ("t3", DAY),
        ),
    )
    assert collect_sorted_rows(analysis.alert_cases(spark, data_dir)) == [
        ("c", NOON + DAY, NOON + 4 * DAY, 3, 1, 2, 15),
        ("c", NOON + 7 * DAY + TICK, NOON + 7 * DAY + TICK, 1, 0, 1, 5),
    ]


def test_alert_activity_windows_include_only_outer_bounds(spark, bank):
    amounts = {-DAY - TICK: 1, -DAY: 2, -TICK: -4, 0 * DAY: 8, DAY: 16, DAY + TICK: 32}
    txns = [
        payment(f"t{amount}", amount, customer_id="c", timestamp=NOON + offset)
        for offset, amount in amounts.items()
    ]
    data_dir = bank(
        bank_transactions=[*txns, payment("t", 64, customer_id="c")],
        fraud_alerts=make_alerts(("t", None)),
    )
    assert collect_sorted_rows(analysis.activity_around_alerts(spark, data_dir)) == [
        ("l0", "c", 2, -2, 1, 16)
    ]


def test_detection_latency_floors_delays_and_computes_percentiles(spark, bank):
    alerts = make_alerts(
        ("t0", -TICK),
        ("t1", HOUR),
        ("t1", DAY),
        ("t2", 2 * HOUR - TICK),
        ("t3", None),
        ("big", -TICK),
    )
    txns = [
        *(payment(f"t{i}", 5000) for i in range(5)),
        payment("big", 9000),
        payment("low", 4000),
    ]
    assert collect_sorted_rows(
        analysis.detection_latency(
            spark, bank(bank_transactions=txns, fraud_alerts=alerts)
        )
    ) == [
        (date(2025, 6, 1), "Critical", 1, 0, -1, -1, -1),
        (date(2025, 6, 1), "Moderate", 5, 1, 3600, 7199, 7199),
    ]


def test_transaction_gets_point_in_time_risk_score(spark, bank):
    txn_specs = [("c", NOON - TICK), ("c", NOON), ("c", NOON + DAY), ("stranger", NOON)]
    profiles = [
        make_customer("c", risk_score=90),
        make_customer("c", risk_score=60),
        make_customer("c", received_at=NOON + DAY),
    ]
    data_dir = bank(
        customers=[make_customer("c", risk_score=10)],
        customer_feed=[
            make_delivery(*indexed_row) for indexed_row in enumerate(profiles)
        ],
        transaction_feed=[
            make_delivery(i, {"customer_id": payer, "timestamp": ts})
            for i, (payer, ts) in enumerate(txn_specs)
        ],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            analysis.risk_score_at_transaction(spark, data_dir)
        )
    ] == [
        (10, "stored", "Low Risk"),
        (60, "feed", "Medium Risk"),
        (None, "feed", "High Risk"),
        (None, "unknown", "High Risk"),
    ]


def test_backlog_oldest_open_date_advances_when_oldest_case_closes(spark, bank):
    reviews = [
        ("first", None, DAY),
        ("first", True, 2 * DAY),
        ("judged early", False, -DAY),
    ]
    data_dir = bank(
        bank_transactions=[
            payment("first", 10),
            payment("second", 20),
            payment("judged early", 40),
        ],
        fraud_alerts=make_alerts(
            ("first", HOUR), ("first", 9 * DAY), ("second", DAY), ("judged early", DAY)
        ),
        review_outcomes=[
            {
                "review_id": i,
                "transaction_id": txn_id,
                "is_fraud": is_fraud,
                "reviewed_at": NOON + delay,
            }
            for i, (txn_id, is_fraud, delay) in enumerate(reviews)
        ],
    )
    days = [date(2025, 6, day) for day in (2, 3, 4)]
    assert collect_sorted_rows(
        analysis.review_backlog(spark, data_dir)
        .where("severity = 'Moderate'")
        .drop("severity")
    ) == [
        (days[0], 1, 0, 1, 10, days[0]),
        (days[1], 2, 1, 2, 30, days[0]),
        (days[2], 0, 1, 1, 20, days[1]),
    ]


def test_risk_propagation_converges_around_mean_for_customers_sharing_device(
    spark, bank
):
    data_dir = bank(
        **make_device_link_tables([("a", "shared"), ("b", "shared"), ("c", "own")]),
        bank_transactions=[
            payment(f"t{i}", 1, customer_id=payer) for i, payer in enumerate("acc")
        ],
        fraud_alerts=make_alerts(("t0", None), ("t1", None), ("t1", None)),
    )
    scores = dict(
        collect_sorted_rows(
            network.risk_propagation(spark, data_dir), "customer_id", "score"
        )
    )
    assert scores == pytest.approx({"a": 0.15 + 0.85 / 2, "b": 0.85 / 2, "c": 0.5})


def test_label_propagation_stops_after_five_hops(spark, bank):
    data_dir = bank(
        **make_device_link_tables(
            [
                *((f"c{i + offset}", f"d{i}") for i in range(7) for offset in (0, 1)),
                ("loner", "own"),
            ]
        )
    )
    expected = [
        *((f"c{i}", "c0", 6) for i in range(6)),
        ("c6", "c1", 1),
        ("c7", "c2", 1),
    ]
    assert collect_sorted_rows(network.sharing_communities(spark, data_dir)) == expected


def test_duplicate_customers_match_transitively_on_email_or_name_and_device(
    spark, bank
):
    customers = [
        make_customer("a", email="Pat+shop@bank.example "),
        make_customer("b", email="pat@bank.example", name="Pat Doe"),
        make_customer("c", name=" PAT DOE", join_date=date(2019, 1, 1)),
        make_customer("d", name="Pat Doe"),
    ]
    data_dir = bank(
        **make_device_link_tables([("b", "d1"), ("c", "d1"), ("d", "d2")])
        | {"customers": customers}
    )
    resolved_rows = collect_sorted_rows(
        network.resolve_duplicate_customers(spark, data_dir)
    )
    assert resolved_rows == [("a", "c", 3), ("b", "c", 3), ("c", "c", 3), ("d", "d", 1)]


def test_attribution_gap_reports_different_alerts_with_equal_counts(spark, bank):
    txn_specs = [("a", "d2"), ("b", "d1"), ("c", "d3")]
    data_dir = bank(
        **make_device_link_tables([("a", "d1"), ("b", "d1"), ("c", "d3")]),
        bank_transactions=[
            payment(payer, 1, customer_id=payer, device_id=device)
            for payer, device in txn_specs
        ],
        fraud_alerts=make_alerts(("a", None), ("b", None), ("c", None)),
    )
    assert collect_sorted_rows(audits.attribution_gap(spark, data_dir)) == [
        ("a", 1, 1, 0)
    ]


def test_audits_report_key_foreign_key_and_column_violations(spark, bank):
    sign_ups = [
        make_customer("b", email="A@bank.example "),
        make_customer("c", email=" a@bank.example", name="x" * 100 + " "),
    ]
    data_dir = bank(
        customers=[make_customer("a")],
        accounts=[{"account_id": "orphan", "customer_id": "gone"}],
        bank_transactions=[
            payment("t", 1, account_id="orphan", customer_id="a", device_id="d")
        ],
        customer_feed=[
            make_delivery(*indexed_row) for indexed_row in enumerate(sign_ups)
        ],
        transaction_feed=[
            make_delivery(1, payment("t", 1, merchant="🙂" * 100)),
            *[make_delivery(2, payment(None, 1))] * 2,
        ],
    )
    assert collect_sorted_rows(audits.key_violations(spark, data_dir)) == [
        ("bank_transactions", "primary_key", "t", 2),
        ("customers", "unique_email", "a@bank.example", 2),
    ]
    assert collect_sorted_rows(audits.foreign_key_violations(spark, data_dir)) == [
        ("accounts", "customers", "gone", 1),
        ("bank_transactions", "customer_devices", "a|d", 1),
        ("bank_transactions", "devices", "d", 1),
    ]
    assert collect_sorted_rows(audits.column_violations(spark, data_dir)) == [
        ("customer_feed", "name_max_length", "c", 1),
        ("transaction_feed", "transaction_id_not_null", None, 2),
    ]


def test_account_owner_mismatch_reports_payers_using_other_customers_accounts(
    spark, bank
):
    txn_specs = [
        ("a", "b", 10, True),
        ("a", "b", -3, None),
        ("a", "c", 5, False),
        ("a", "a", 1, True),
        (None, "b", 1, True),
    ]
    data_dir = bank(
        **make_device_link_tables(
            [("a", "d1"), ("b", "d1"), ("a", "d2"), ("b", "d2"), ("c", "d3")]
        ),
        accounts=[
            {"account_id": f"of {owner}", "customer_id": owner} for owner in "abc"
        ],
        bank_transactions=[
            payment(
                f"t{i}",
                amount,
                customer_id=payer,
                account_id=f"of {owner}",
                is_flagged=is_flagged,
            )
            for i, (payer, owner, amount, is_flagged) in enumerate(txn_specs)
        ],
    )
    assert collect_sorted_rows(audits.account_owner_mismatch(spark, data_dir)) == [
        ("a", "of b", "b", 2, 1, 7, True),
        ("a", "of c", "c", 1, 0, 5, False),
    ]


def test_reconciliation_reports_first_mismatch_between_amount_flag_and_alerts(
    spark, bank
):
    txn_specs = [
        ("4000.01", None),
        (1, False),
        (1, True),
        (4000, True),
        (5000, True),
        (5000, True),
        (4000, False),
    ]
    data_dir = bank(
        bank_transactions=[
            payment(f"t{i}", amount, is_flagged=is_flagged)
            for i, (amount, is_flagged) in enumerate(txn_specs)
        ],
        fraud_alerts=make_alerts(*((f"t{i}", None) for i in (1, 1, 3, 3, 4, 4, 5, 9))),
    )
    assert collect_sorted_rows(
        audits.alert_flag_reconciliation(spark, data_dir),
        "transaction_id",
        "alert_count",
        "finding",
    ) == [
        ("t0", 0, "missed"),
        ("t1", 2, "alerted_not_flagged"),
        ("t2", 0, "flagged_not_alerted"),
        ("t3", 2, "alerted_not_high"),
        ("t4", 2, "several_alerts"),
    ]


def test_severity_audit_parses_amount_only_from_exact_description_format(spark, bank):
    format_description = "Transaction of ${} flagged for review".format
    alert_specs = [
        ("High", format_description("8000.00")),
        ("High", format_description("7000.00")),
        ("High", format_description("7000.00") + "\n"),
        ("High", format_description("7000.0")),
        ("High ", None),
        (None, format_description("08000.00")),
    ]
    alerts = [
        {
            "alert_id": f"l{i}",
            "transaction_id": "t",
            "severity": severity,
            "description": description,
        }
        for i, (severity, description) in enumerate(alert_specs)
    ]
    data_dir = bank(bank_transactions=[payment("t", 8000)], fraud_alerts=alerts)
    assert collect_sorted_rows(audits.alert_severity_audit(spark, data_dir)) == [
        ("l1", "t", 8000, 7000, "High", "High"),
        ("l4", "t", 8000, None, "High ", "High"),
        ("l5", "t", 8000, 8000, None, "High"),
    ]


def test_cube_distinguishes_null_merchant_from_subtotal(spark, bank):
    txn_specs = [
        (1, "Kiosk", "c", True),
        (2, None, "c", True),
        (4, None, None, True),
        (8, "Kiosk", "d", None),
    ]
    txns = [
        payment(
            f"t{amount}",
            amount,
            merchant=merchant,
            customer_id=payer,
            is_flagged=is_flagged,
        )
        for amount, merchant, payer, is_flagged in txn_specs
    ]
    cube_rows = collect_sorted_rows(
        analysis.flagged_amount_cube(spark, bank(bank_transactions=txns))
    )
    assert len(cube_rows) == 12 and [row for row in cube_rows if row[0] in (3, 5)] == [
        (3, date(2025, 6, 1), None, None, 3, 7, 1),
        (5, None, "Kiosk", None, 1, 1, 1),
        (5, None, None, None, 2, 6, 1),
    ]


def make_partly_flagged_payments(
    column: str, counts_by_value: dict[str | None, tuple[int, int]]
) -> list[dict]:
    """Build payments from ``(flagged, total)`` counts per ``column`` value. Only the last in each group has a high amount."""
    return [
        payment(
            f"{value} {i}",
            4000 + (i == total_count - 1),
            is_flagged=i < flagged_count,
            **{column: value},
        )
        for value, (flagged_count, total_count) in counts_by_value.items()
        for i in range(total_count)
    ]


def test_location_alert_requires_twenty_transactions_and_50_percent_lift(spark, bank):
    txns = make_partly_flagged_payments(
        "location",
        {"Port": (6, 20), "Hamlet": (14, 19), "City": (0, 61), None: (30, 30)},
    )
    alerts_df = behaviour.flagged_location_alerts(spark, bank(bank_transactions=txns))
    assert_same_rows(alerts_df, [("Port 19", "Port", 4001, 0.3, 0.2)])


def test_pattern_rule_requires_five_flagged_transactions_and_50_percent_lift(
    spark, bank
):
    txns = make_partly_flagged_payments(
        "merchant", {"Kiosk": (6, 20), "Stall": (4, 4), "Mall": (5, 71), None: (5, 5)}
    )
    rules_df = analysis.flagged_pattern_rules(spark, bank(bank_transactions=txns))
    assert_same_rows(rules_df, [("Kiosk", None, None, None, 20, 6, 1.5)])


def test_new_device_alerts_include_all_transactions_tied_at_first_use(spark, bank):
    txn_specs = [
        ("d1", 0, 5000),
        (None, 1, 1),
        ("d2", 2, 5000),
        ("d2", 2, 6000),
        ("d2", 3, 5000),
        ("d3", 4, 7000),
    ]
    txns = [
        payment(
            f"t{i}",
            amount,
            customer_id="c",
            device_id=device,
            timestamp=NOON + ticks * TICK,
        )
        for i, (device, ticks, amount) in enumerate(txn_specs)
    ]
    assert collect_sorted_rows(
        behaviour.new_device_alerts(
            spark,
            bank(**make_device_link_tables([("c", "d3")]), bank_transactions=txns),
        )
    ) == [
        ("t2", "c", "d2", 5000, 2, False),
        ("t3", "c", "d2", 6000, 2, False),
        ("t5", "c", "d3", 7000, 5, True),
    ]


def test_risk_level_alert_rates_count_transaction_with_multiple_alerts_once(
    spark, bank
):
    data_dir = bank(
        customers=[
            make_customer(customer_id, risk_score=score)
            for customer_id, score in zip("abcd", (49, 50, 75, None))
        ],
        bank_transactions=[
            payment(f"t{i}", 1, customer_id=payer) for i, payer in enumerate("bbbcdx")
        ],
        fraud_alerts=make_alerts(
            ("t0", None), ("t0", None), ("t1", None), ("t5", None)
        ),
    )
    assert collect_sorted_rows(analysis.risk_level_alert_rates(spark, data_dir)) == [
        ("High Risk", 2020, 1, 0, 1, 0, 0.0),
        ("Low Risk", 2020, 1, 0, 0, 0, None),
        ("Medium Risk", 2020, 2, 1, 4, 2, 0.5),
    ]


def test_shared_ip_address_matching_ignores_case_and_surrounding_spaces(spark, bank):
    addresses = ["2001:DB8::A ", "2001:db8::a", " 2001:db8::a", "Unknown", "192.0.2.1"]
    data_dir = bank(
        **make_device_link_tables(
            [
                ("a", "d0"),
                ("b", "d0"),
                ("a", "d1"),
                ("a", "d3"),
                ("b", "d3"),
                ("a", "d4"),
            ]
        )
        | {
            "devices": [
                {"device_id": f"d{i}", "ip_address": address}
                for i, address in enumerate(addresses)
            ]
        },
        bank_transactions=[
            payment("t0", 1, device_id="d0"),
            payment("t2", 1, device_id="d2"),
        ],
        fraud_alerts=make_alerts(("t0", None), ("t0", None), ("t2", None)),
    )
    assert collect_sorted_rows(network.shared_address_exposure(spark, data_dir)) == [
        ("2001:db8::a", 3, 2, 2, 3)
    ]


def test_backtest_does_not_flag_amount_equal_to_threshold(spark, bank):
    reviews = [
        ("t1000", False),
        ("t1000", True),
        ("t1000", None),
        ("t1500", False),
        ("t2000", True),
        ("gone", True),
    ]
    data_dir = bank(
        bank_transactions=[
            payment(f"t{amount}", amount) for amount in (1000, 1500, 1501, 2000)
        ],
        review_outcomes=[
            {"review_id": i, "transaction_id": txn_id, "is_fraud": is_fraud}
            for i, (txn_id, is_fraud) in enumerate(reviews)
        ],
    )
    assert collect_sorted_rows(analysis.threshold_backtest(spark, data_dir)) == [
        (1000, 3, 1, 1, 1, 0.5, 0.5),
        (1500, 2, 1, 0, 1, 1.0, 0.5),
        *((threshold, 0, 0, 0, 2, None, 0.0) for threshold in range(2000, 10001, 500)),
    ]


def test_tied_merchants_are_ranked_by_code_point(spark, bank):
    txn_specs = [
        ("a", 5, True),
        ("B", 5, True),
        ("c", 4, True),
        ("c", 4, True),
        ("d", 1, True),
        ("a", 99, None),
    ]
    txns = [
        payment(
            f"t{i}", amount, merchant=merchant, location="Port", is_flagged=is_flagged
        )
        for i, (merchant, amount, is_flagged) in enumerate(txn_specs)
    ]
    assert collect_sorted_rows(
        analysis.top_merchants_per_location(spark, bank(bank_transactions=txns))
    ) == [
        ("Port", 1, "c", 8, 2, 1.0),
        ("Port", 2, "B", 5, 1, 1.0),
        ("Port", 3, "a", 5, 1, 0.5),
    ]


def test_moving_average_includes_weeks_without_alerts(spark, bank):
    alert_specs = [
        (5, "High"),
        (5, "High"),
        (6, "High"),
        (28, "Critical"),
        (70, "high"),
    ]
    data_dir = bank(
        fraud_alerts=make_alerts(
            *((None, days * DAY, severity) for days, severity in alert_specs)
        )
    )
    trend_rows = collect_sorted_rows(analysis.weekly_severity_trend(spark, data_dir))
    assert len(trend_rows) == 15 and [
        (week.day, *metrics)
        for week, severity, *metrics in trend_rows
        if severity == "High"
    ] == [
        (1, 2, None, 2.0),
        (8, 1, -1, 1.5),
        (15, 0, -1, 1.0),
        (22, 0, 0, 0.75),
        (29, 0, 0, 0.25),
    ]


@pytest.fixture
def chain_of_three(bank) -> str:
    """Build a dataset where a and b share two devices, b and c share one, and c and d share one missing from ``devices``."""
    tables = make_device_link_tables(
        [
            ("a", "d1"),
            ("a", "d2"),
            ("b", "d1"),
            ("b", "d2"),
            ("b", "d3"),
            ("c", "d3"),
            ("d", "d4"),
        ]
    )
    tables["customer_devices"] += [
        {"customer_id": customer_id, "device_id": "gone"} for customer_id in "cd"
    ]
    txn_specs = [("a", "d1"), ("c", "gone"), ("d", "d3"), ("b", None)]
    return bank(
        **tables,
        bank_transactions=[
            payment(f"t{payer}", 1, customer_id=payer, device_id=device)
            for payer, device in txn_specs
        ],
        fraud_alerts=make_alerts(
            ("ta", None, "Critical"),
            ("ta", None),
            ("tc", None, "Critical"),
            ("td", None),
            ("tx", None),
            (None, None),
        ),
    )


def test_shared_device_pairs_and_fraud_rings_count_device_alerts(spark, chain_of_three):
    pairs_df = network.shared_device_pairs(spark, chain_of_three)
    assert_same_rows(pairs_df, [("a", "b", 2, 2 / 3, 2), ("b", "c", 1, 1 / 3, 1)])
    assert collect_sorted_rows(network.fraud_rings(spark, chain_of_three)) == [
        (member, "a", 3, 3, 3) for member in "abc"
    ]


def test_hops_to_critical_alert_breaks_ties_by_smallest_source_id(
    spark, chain_of_three
):
    hop_rows = collect_sorted_rows(
        network.hops_to_critical_alert(spark, chain_of_three)
    )
    assert hop_rows == [("a", 0, "a"), ("b", 1, "a"), ("c", 0, "c"), ("d", None, None)]


def test_graph_load_losses_include_alerts_of_skipped_transactions(
    spark, chain_of_three
):
    assert collect_sorted_rows(graph.graph_load_losses(spark, chain_of_three)) == [
        ("bank_transactions", "tb", "null_device"),
        ("bank_transactions", "tc", "unknown_device"),
        ("customer_devices", "c|gone", "unknown_device"),
        ("customer_devices", "d|gone", "unknown_device"),
        ("fraud_alerts", "l2", "skipped_transaction"),
        ("fraud_alerts", "l4", "unknown_transaction"),
        ("fraud_alerts", "l5", "null_transaction"),
    ]
