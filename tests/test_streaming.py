"""Tests that streaming results are unaffected by micro-batch boundaries, redeliveries, crashes and restarts."""

import os
from datetime import timedelta
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.errors import StreamingQueryException
from ledgerhound.queries import streams
from ledgerhound.queries.common import open_warehouse
from ledgerhound.schema import CUSTOMERS
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import Warehouse
from ledgerhound.streaming import dashboards, runner, tables, totals
from tests.support import (
    NOON,
    assert_matches_sql,
    make_customer,
    make_delivery,
    payment,
    collect_sorted_rows,
    write_rows,
)

FEEDS = ("transaction_feed", "customer_feed")


def write_feed_file(folder: str, feed_name: str, rows: list[dict]) -> None:
    """Atomically add a file to a feed, with a later modification time than all existing files."""
    feed_dir = Path(folder) / f"{feed_name}.parquet"
    mtimes = [file.stat().st_mtime for file in feed_dir.iterdir()]
    staging_path = feed_dir / "_incoming"
    write_rows(staging_path, feed_name, rows)
    os.utime(staging_path, (max(mtimes) + 1, max(mtimes) + 1))
    staging_path.rename(feed_dir / f"{len(mtimes)}.parquet")


def test_late_payment_merges_two_sessions(spark, bank, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_AFTER_BATCHES", 1)

    def make_feed_row(delivery_id: int, minutes: int, customer_id: str) -> dict:
        timestamp = NOON + timedelta(minutes=minutes)
        return make_delivery(
            delivery_id,
            payment(
                f"t{delivery_id}",
                5000,
                device_id="d1",
                customer_id=customer_id,
                timestamp=timestamp,
            ),
        )

    folder = bank(
        transaction_feed=[
            make_feed_row(1, 0, "c1"),
            make_feed_row(2, 50, "c1"),
            make_feed_row(3, 80, "c1"),
        ]
    )
    write_feed_file(
        folder,
        "transaction_feed",
        [make_feed_row(4, 25, "c2"), make_feed_row(1, 0, "c1")],
    )
    sessions_df = streams.stream_device_sessions(spark, folder, files_per_batch=1)
    assert collect_sorted_rows(
        sessions_df, "started_at", "transaction_count", "customer_count"
    ) == [
        (NOON, 3, 2),
        (NOON + timedelta(minutes=80), 1, 1),
    ]


def test_batch_rebuilds_only_sessions_adjacent_to_new_payments(
    spark, bank, monkeypatch
):
    input_counts = []
    build_sessions = dashboards._sessions_of
    monkeypatch.setattr(
        dashboards,
        "_sessions_of",
        lambda *args: (input_counts.append(args[0].count()), build_sessions(*args))[1],
    )
    minute_offsets = [*range(0, 6000, 300), 320, 340, 271]
    feed_rows = [
        make_delivery(
            i,
            payment(
                f"t{i}", 10, device_id="d1", timestamp=NOON + timedelta(minutes=offset)
            ),
        )
        for i, offset in enumerate(minute_offsets)
    ]
    folder = bank(transaction_feed=feed_rows[:-1])
    write_feed_file(folder, "transaction_feed", feed_rows[-1:])
    sessions_df = streams.stream_device_sessions(spark, folder, files_per_batch=1)
    assert assert_matches_sql(
        sessions_df, "stream_device_sessions", folder
    ) == 20 and input_counts == [21, 3]


def test_stale_profile_does_not_overwrite_newer_version(spark, bank, output):
    folder = bank(
        customers=[make_customer("c1", risk_score=5)],
        customer_feed=[make_delivery(9, make_customer("c1", name="New"))],
    )
    write_feed_file(
        folder,
        "customer_feed",
        [make_delivery(2, make_customer("c1", name="Old", risk_score=80))],
    )
    warehouse = open_warehouse(spark, folder, output, CUSTOMERS)
    feed_df = Folder(spark, folder).stream("customer_feed", 1)
    tables.start_customer_upsert(feed_df, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.customers, "name", "risk_score") == [
        ("New", None)
    ]
    assert collect_sorted_rows(tables.PROFILE_VERSIONS.read(warehouse)) == [("c1", 9)]


def test_batch_output_folders_are_compacted(spark, bank, output, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_AFTER_BATCHES", 2)
    folder = bank(
        fraud_alerts=[{"alert_id": "old"}],
        transaction_feed=[make_delivery(1, payment("t1", 5000))],
    )
    write_feed_file(folder, "transaction_feed", [make_delivery(2, payment("t2", 5000))])
    streams.stream_alerts(spark, folder, output, files_per_batch=1)
    warehouse = Warehouse(spark, output)
    assert warehouse.folders("fraud_alerts")[:-1] == Folder(
        spark, folder
    ).existing_paths("fraud_alerts")
    assert collect_sorted_rows(warehouse.fraud_alerts, "transaction_id") == [
        ("t1",),
        ("t2",),
        (None,),
    ]


def test_late_arriving_profile_change_still_matches_payment(spark, bank, output):
    offsets = {
        "on time": timedelta(hours=24),
        "too late": timedelta(hours=24, microseconds=1),
    }
    feed_rows = [
        make_delivery(
            i, payment(txn_id, 5000, customer_id="c1", timestamp=NOON + offsets[txn_id])
        )
        for i, txn_id in enumerate(offsets)
    ]
    folder = bank(customers=[make_customer("c1")], transaction_feed=feed_rows)
    assert streams.stream_change_then_spend(spark, folder, output).isEmpty()
    write_feed_file(
        folder,
        "customer_feed",
        [make_delivery(7, make_customer("c1", email="other@bank.example"))],
    )
    matches_df = streams.stream_change_then_spend(spark, folder, output)
    assert collect_sorted_rows(matches_df, "transaction_id", "change_delivery_id") == [
        ("on time", 7)
    ]


def test_running_stream_processes_new_files(spark, bank, output):
    folder = bank(transaction_feed=[make_delivery(1, payment("t1", 5000))])
    warehouse = Warehouse(spark, output)
    query = dashboards.start_hourly_heatmap(
        Folder(spark, folder).stream("transaction_feed"), warehouse, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_feed_file(
            folder,
            "transaction_feed",
            [
                make_delivery(2, payment("t1", 9000)),
                make_delivery(3, payment("t2", 6000)),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(dashboards.HOURLY_HEATMAP.read(warehouse)) == [
        (NOON, None, None, 2, 11000)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_with_missing_checkpoint_fails_instead_of_double_counting(
    spark, bank, output, tmp_path
):
    folder = bank(transaction_feed=[make_delivery(1, payment("t1", 5000))])
    streams.stream_hourly_heatmap(spark, folder, output)
    write_feed_file(folder, "transaction_feed", [make_delivery(2, payment("t2", 5000))])
    copytree(f"{output}/_commits", tmp_path / "restored" / "_commits")
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        streams.stream_hourly_heatmap(spark, folder, str(tmp_path / "restored"))


def test_streaming_upsert_is_visible_after_one_batch(spark, bank, output):
    folder = bank(
        customers=[make_customer("c1")],
        customer_feed=[make_delivery(1, make_customer("c1", name="New"))],
    )
    warehouse = open_warehouse(spark, folder, output, CUSTOMERS)
    feed_df = Folder(spark, folder).stream("customer_feed")
    query = tables.start_customer_upsert(feed_df, warehouse, every="1 second")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(Warehouse(spark, output).customers, "name") == [
            ("New",)
        ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "query, late_id",
    [
        (streams.stream_daily_limit_crossings, "t2"),
        (streams.stream_validated_ingest, "t2"),
        (streams.stream_hourly_heatmap, "t1"),
        (streams.stream_alerts, "t1"),
    ],
)
def test_stream_fails_on_out_of_order_deliveries(spark, bank, query, late_id):
    folder = bank(
        transaction_feed=[make_delivery(2, payment("t1", 5000, customer_id="c1"))]
    )
    write_feed_file(
        folder,
        "transaction_feed",
        [make_delivery(1, payment(late_id, 7000, customer_id="c1"))],
    )
    with pytest.raises(StreamingQueryException, match=runner.OUT_OF_ORDER_MESSAGE):
        query(spark, folder, files_per_batch=1)
