"""Tests that compare approximate query results with exact results."""

from bisect import bisect_left, bisect_right
from math import ceil
from pathlib import Path

import pytest

from ledgerhound.operators import lookalikes, sketches
from ledgerhound.plans.summaries import WEEKLY_SKETCHES
from ledgerhound.queries import estimates
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.warehouse import Warehouse
from tests.support import connect_duckdb, payment, collect_sorted_rows

parametrize_banks = pytest.mark.parametrize(
    "folder", ["large_bank", "awkward_bank", "empty_bank"], indirect=True
)

_SIMILAR_CUSTOMERS_SQL = """
    WITH bought AS (SELECT DISTINCT customer_id, merchant FROM bank_transactions WHERE merchant IS NOT NULL),
    sets AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS size FROM bought QUALIFY size >= 8)
    SELECT a.customer_id, b.customer_id, count(*), count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sets a JOIN sets b USING (merchant) WHERE a.customer_id < b.customer_id
    GROUP BY a.customer_id, b.customer_id, a.size, b.size HAVING similarity >= 0.7
"""


@parametrize_banks
def test_weekly_distinct_customer_estimates_are_within_tolerance(spark, folder, output):
    exact = connect_duckdb(folder).sql("""
        WITH dated AS (
            SELECT customer_id, created_at::DATE - dayofweek(created_at)::INT AS week
            FROM fraud_alerts JOIN bank_transactions USING (transaction_id)
            WHERE created_at IS NOT NULL AND customer_id IS NOT NULL
        )
        SELECT week, count(*), count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM dated e WHERE e.week BETWEEN d.week - 21 AND d.week)
        FROM dated d GROUP BY week ORDER BY week
    """)
    estimated = collect_sorted_rows(
        estimates.approx_weekly_alerted_customers(spark, folder, output)
    )
    for estimated_row, exact_row in zip(estimated, exact.fetchall(), strict=True):
        assert estimated_row[:2] == exact_row[:2] and estimated_row[
            2:
        ] == pytest.approx(exact_row[2:], rel=0.03, abs=1)
    assert Warehouse(spark, output)[WEEKLY_SKETCHES].count() == len(estimated)


@parametrize_banks
def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    exact = connect_duckdb(folder).sql(
        "SELECT merchant, list_sort(list(amount)) FROM bank_transactions WHERE amount > 0 GROUP BY 1"
    )
    amounts_by_merchant = dict(exact.fetchall())
    for merchant, count, *quantiles in estimates.approx_amount_quantiles(
        spark, folder
    ).collect():
        amounts = amounts_by_merchant.pop(merchant)
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= ceil(probability * count)
                <= max_rank + tolerance
            )
    assert not amounts_by_merchant


@parametrize_banks
def test_heavy_hitters_have_full_recall_and_bounded_count_error(spark, folder):
    flagged_pdf = (
        connect_duckdb(folder)
        .sql(
            "SELECT customer_id, device_id, merchant FROM bank_transactions WHERE is_flagged"
        )
        .df()
    )
    exact = flagged_pdf.melt().value_counts().to_dict()
    estimated = {
        (dimension, value): n
        for dimension, value, n in estimates.approx_flagged_heavy_hitters(
            spark, folder
        ).collect()
    }
    assert {key for key, n in exact.items() if n * 200 >= len(flagged_pdf)} <= set(
        estimated
    )
    assert all(
        0 <= n - exact[key] <= 0.0005 * len(flagged_pdf) and n * 200 >= len(flagged_pdf)
        for key, n in estimated.items()
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    customer_id_sql = "CASE WHEN id % 200 = 0 THEN 'on the line' WHEN id % 300 = 1 THEN 'below it' ELSE string(id) END"
    transactions_df = spark.range(300_000).selectExpr(
        f"{customer_id_sql} AS customer_id",
        "string(id) AS device_id",
        "string(NULL) AS merchant",
        "true AS is_flagged",
    )
    ((dimension, value, estimate),) = sketches.find_flagged_heavy_hitters(
        transactions_df
    ).collect()
    assert (dimension, value) == (
        "customer_id",
        "on the line",
    ) and 1500 <= estimate <= 1650


@parametrize_banks
def test_device_watchlist_has_no_false_negatives(spark, folder):
    deliveries = connect_duckdb(folder).sql("""
        SELECT DISTINCT delivery_id, device_id, EXISTS (
            FROM bank_transactions t JOIN fraud_alerts USING (transaction_id)
            WHERE severity = 'Critical' AND t.device_id = f.device_id)
        FROM transaction_feed f WHERE device_id IS NOT NULL ORDER BY 1
    """).fetchall()
    matches = collect_sorted_rows(
        estimates.approx_device_watchlist(spark, folder), "delivery_id", "device_id"
    )
    matched_devices = {device_id for _, device_id in matches}
    unwatched_devices = {
        device_id for _, device_id, is_watched in deliveries if not is_watched
    }
    assert matches == [
        (delivery_id, device_id)
        for delivery_id, device_id, is_watched in deliveries
        if is_watched or device_id in matched_devices
    ]
    assert len(matched_devices & unwatched_devices) <= 0.02 * len(unwatched_devices) + 3


def test_large_watchlist_is_compact_with_low_false_positive_rate(spark):
    devices_df = spark.range(200_000).selectExpr(
        "id < 100000 AS watched", "'d' || id AS device_id"
    )
    watchlist_df = materialize(
        sketches.build_device_watchlist(devices_df.where("watched"))
    )
    assert (
        sum(
            Path(uri.removeprefix("file:")).stat().st_size
            for uri in watchlist_df.inputFiles()
        )
        < 3.5 * 100_000
    )
    match_counts = dict(
        sketches.filter_by_watchlist(devices_df, watchlist_df)
        .groupBy("watched")
        .count()
        .collect()
    )
    assert match_counts[True] == 100_000 and match_counts[False] < 1000


@parametrize_banks
def test_similar_customers_have_no_false_positives_and_high_recall(spark, folder):
    expected_pairs = set(connect_duckdb(folder).sql(_SIMILAR_CUSTOMERS_SQL).fetchall())
    actual_pairs = collect_sorted_rows(
        estimates.approx_lookalike_customers(spark, folder)
    )
    assert set(actual_pairs) <= expected_pairs and len(set(actual_pairs)) == len(
        actual_pairs
    ) >= 0.97 * len(expected_pairs)


def test_customers_with_identical_merchant_sets_are_all_paired(spark, bank):
    merchants_by_customer = {f"copy{n}": range(9) for n in range(12)} | {
        "on the line": range(2, 10),
        "below it": range(3, 11),
    }
    transactions = [
        payment(f"{customer_id}{n}", 1, customer_id=customer_id, merchant=f"m{n}")
        for customer_id, merchants in merchants_by_customer.items()
        for n in merchants
    ]
    input_dir = bank(bank_transactions=transactions)
    actual_pairs = collect_sorted_rows(
        estimates.approx_lookalike_customers(spark, input_dir)
    )
    assert (
        actual_pairs
        == sorted(connect_duckdb(input_dir).sql(_SIMILAR_CUSTOMERS_SQL).fetchall())
        and len(actual_pairs) == 66 + 12 + 1
    )


@pytest.mark.parametrize("band_length", [1, 4, 8, 12])
def test_lsh_band_count_meets_target_recall(band_length):
    assert (
        1
        - (1 - 0.7**band_length) ** lookalikes.compute_num_bands(band_length, 0.7, 0.99)
        >= 0.99
    )


def test_unrelated_customers_do_not_affect_similar_pairs(spark):
    def find_pairs(num_customers: int) -> list[tuple]:
        first_merchant_sql = "if(id < 200, id DIV 2 * 100 + id % 2, id * 100)"
        purchases_df = spark.range(num_customers).selectExpr(
            "string(id)",
            f"explode(sequence({first_merchant_sql}, {first_merchant_sql} + 8))",
        )
        return collect_sorted_rows(
            lookalikes.find_similar_customers(
                purchases_df.toDF("customer_id", "merchant"), recall=0.2
            )
        )

    baseline_pairs = find_pairs(200)
    assert 20 < len(baseline_pairs) < 80 and find_pairs(20_000) == baseline_pairs
