"""Tests for the output and idempotency of feed loads."""

import pytest

from ledgerhound.plans import heatmap
from ledgerhound.plans.loading import get_quarantine_table_name
from ledgerhound.plans.repair import get_orphans_table_name
from ledgerhound.primitives import keyed
from ledgerhound.queries import loading
from ledgerhound.queries.common import open_warehouse
from ledgerhound.schema import BANK_TRANSACTIONS, TRANSACTION_FEED
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import Warehouse
from tests.crashes import crash_at_commit
from tests.support import (
    NOON,
    assert_matches_sql,
    make_customer,
    make_delivery,
    sort_rows,
    make_device_link_tables,
    payment,
    collect_sorted_rows,
)


def test_restarted_ingest_writes_each_delivery_exactly_once(spark, bank, output):
    feed = [
        make_delivery(1, payment("new", 1, account_id="gone")),
        *[make_delivery(2, payment("new", 5000))] * 2,
        make_delivery(3, payment("new", 3)),
        make_delivery(4, payment("stored", 4)),
    ]
    folder = bank(bank_transactions=[payment("stored", 7)], transaction_feed=feed)
    with crash_at_commit(2):
        loading.ingest_transactions(spark, folder, output)
    for expected_outcome in ("accepted", "duplicate_key"):
        outcomes = collect_sorted_rows(
            loading.ingest_transactions(spark, folder, output), "delivery_id", "outcome"
        )
        assert outcomes == [
            (1, "unknown_account"),
            (2, expected_outcome),
            (3, "duplicate_key"),
            (4, "duplicate_key"),
        ]

    warehouse = Warehouse(spark, output)
    stored_rows = collect_sorted_rows(
        warehouse.bank_transactions, "transaction_id", "amount", "is_flagged", "reason"
    )
    assert stored_rows == [
        ("new", 5000, True, "High amount"),
        ("stored", 7, None, None),
    ]
    quarantine_df = warehouse[get_quarantine_table_name(BANK_TRANSACTIONS)]
    assert sorted(quarantine_df.columns) == sorted(
        [*TRANSACTION_FEED.columns, "outcome"]
    )
    assert collect_sorted_rows(quarantine_df, "delivery_id", "outcome") == [
        (1, "unknown_account"),
        (3, "duplicate_key"),
        (4, "duplicate_key"),
    ]


def test_merge_is_atomic_and_idempotent(spark, awkward_bank, output):
    with crash_at_commit(2):
        loading.merge_transaction_corrections(spark, awkward_bank, output)
    assert collect_sorted_rows(
        Warehouse(spark, output).bank_transactions
    ) == collect_sorted_rows(Folder(spark, awkward_bank).bank_transactions)

    first_run_df, second_run_df = (
        loading.merge_transaction_corrections(spark, awkward_bank, output)
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df.drop("action")) == collect_sorted_rows(
        second_run_df.drop("action")
    )
    assert second_run_df.where("action != 'unchanged'").isEmpty()


def test_heatmap_handles_duplicate_and_out_of_order_batches(
    spark, awkward_bank, output
):
    warehouse = open_warehouse(spark, awkward_bank, output, BANK_TRANSACTIONS)
    batches = heatmap.split_into_batches(
        Folder(spark, awkward_bank).transaction_feed, 3
    )
    heatmap.initialize_heatmap(warehouse)
    for batch_index in (0, 2, 1, 2):
        heatmap.apply_batch(warehouse, batches[batch_index])
    assert_matches_sql(
        warehouse[heatmap.HEATMAP], "incremental_heatmap_refresh", awkward_bank
    )


def test_merge_rewrites_only_affected_partition_and_ignores_stale_deliveries(
    spark, bank, output
):
    def make_monthly_payment(month: int, amount: int) -> dict:
        return payment(f"t{month}", amount, timestamp=NOON.replace(month=month))

    def merge_and_list_files(*feed: dict) -> set[str]:
        folder = bank(
            bank_transactions=[
                make_monthly_payment(month, 100) for month in range(1, 7)
            ],
            transaction_feed=feed,
        )
        loading.merge_transaction_corrections(spark, folder, output)
        return set(Warehouse(spark, output).bank_transactions.inputFiles())

    files_before = merge_and_list_files(
        make_delivery(1, make_monthly_payment(6, 100)),
        make_delivery(2, make_monthly_payment(6, 200)),
    )
    files_after = merge_and_list_files(
        make_delivery(1, make_monthly_payment(6, 100)),
        make_delivery(3, make_monthly_payment(2, 300)),
    )
    assert ["month=2025-02-01" in file for file in files_before - files_after] == [True]
    amounts = collect_sorted_rows(
        Warehouse(spark, output).bank_transactions, "transaction_id", "amount"
    )
    assert amounts == [
        ("t1", 100),
        ("t2", 300),
        ("t3", 100),
        ("t4", 100),
        ("t5", 100),
        ("t6", 200),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_restarted_quarantine_release_loads_eligible_rows_exactly_once(
    spark, bank, output, after
):
    feed = [
        payment("blocked", 1, account_id="late"),
        payment("blocked", 2),
        payment("freed", 5000, account_id="late", customer_id="c1", device_id="d1"),
        payment("unlinked", 4, customer_id="c1", device_id="d2"),
    ]
    folder = bank(
        customers=[make_customer("c1")],
        transaction_feed=[
            make_delivery(*indexed_row) for indexed_row in enumerate(feed)
        ],
        account_feed=[
            make_delivery(1, {"account_id": "late", "account_type": "Savings"})
        ],
        device_feed=[make_delivery(n, {"device_id": f"d{n}"}) for n in (1, 2)],
        link_feed=[make_delivery(1, {"customer_id": "c1", "device_id": "d1"})],
    )
    with crash_at_commit(3, after):
        loading.release_quarantine(spark, folder, output)
    assert collect_sorted_rows(loading.release_quarantine(spark, folder, output)) == [
        (0, "blocked", 1, "unknown_account", "duplicate_key", None),
        (2, "freed", 5000, "unknown_account", "accepted", True),
        (3, "unlinked", 4, "unknown_device", "unlinked_device", None),
    ]
    warehouse = Warehouse(spark, output)
    assert collect_sorted_rows(warehouse.bank_transactions, "amount", "reason") == [
        (2, None),
        (5000, "High amount"),
    ]
    assert collect_sorted_rows(
        warehouse[get_quarantine_table_name(BANK_TRANSACTIONS)], "delivery_id"
    ) == [(0,), (3,)]


def test_orphan_quarantine_cascades_and_restores_referential_integrity(
    spark, bank, output
):
    folder = bank(
        accounts=[
            {"account_id": "a1", "customer_id": "gone"},
            {"account_id": "ownerless"},
        ],
        bank_transactions=[
            payment("t1", 1, account_id="a1", reason="Note"),
            payment("t2", 1, account_id="ownerless"),
        ],
        fraud_alerts=[
            {"alert_id": f"l{n}", "transaction_id": f"t{n}"} for n in (1, 2, 3)
        ],
    )
    assert collect_sorted_rows(loading.quarantine_orphans(spark, folder, output)) == [
        ("accounts", "a1", "unknown_parent"),
        ("bank_transactions", "t1", "removed_parent"),
        ("fraud_alerts", "l1", "removed_parent"),
        ("fraud_alerts", "l3", "unknown_parent"),
    ]
    repaired = Warehouse(spark, f"{output}/repaired")
    combined_df = repaired.bank_transactions.unionByName(
        repaired[get_orphans_table_name(BANK_TRANSACTIONS)].drop("orphan_reason")
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        Folder(spark, folder).bank_transactions
    )
    assert loading.quarantine_orphans(spark, repaired.root).isEmpty()


@pytest.mark.parametrize("address_bits, bits_per_key", [(20, 4), (1, 1)])
def test_repair_preserves_null_and_duplicate_ids_regardless_of_bloom_filter_saturation(
    spark, bank, output, monkeypatch, address_bits, bits_per_key
):
    monkeypatch.setattr(keyed, "_ADDRESS_BITS", address_bits)
    monkeypatch.setattr(keyed, "_BITS_PER_KEY", bits_per_key)
    valid_rows = [
        payment(f"s{n}", 1, customer_id=f"c{n}", device_id=f"d{n}" if n % 2 else None)
        for n in range(40)
    ]
    valid_rows += [valid_rows[0], payment("bare", 1), payment(None, 1)]
    orphan_rows = [payment(f"t{n}", 1, account_id=f"gone{n}") for n in range(80)]
    orphan_rows += [
        orphan_rows[0],
        payment("unlinked", 1, customer_id="c1", device_id="d2"),
    ]
    folder = bank(
        **make_device_link_tables((f"c{n}", f"d{n}") for n in range(40)),
        bank_transactions=valid_rows + orphan_rows,
    )
    quarantine_df = loading.quarantine_orphans(spark, folder, output)

    expected = [
        ("bank_transactions", row["transaction_id"], "unknown_parent")
        for row in orphan_rows
    ]
    assert collect_sorted_rows(quarantine_df) == sort_rows(expected)
    repaired_df = Warehouse(spark, f"{output}/repaired").bank_transactions
    assert collect_sorted_rows(repaired_df, "transaction_id") == sort_rows(
        (row["transaction_id"],) for row in valid_rows
    )
    assert spark.read.load(
        f"{output}/repaired/bank_transactions", recursiveFileLookup=True
    ).count() == len(valid_rows)
