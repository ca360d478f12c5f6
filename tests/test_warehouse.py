from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerhound.errors import SchemaMismatchError, WriteConflictError
from ledgerhound.queries.alerting import publish_views_and_detect
from ledgerhound.queries.reports import publish_tables
from ledgerhound.schema import CUSTOMERS, STORED_TABLES
from ledgerhound.sources.catalog import PublishedWarehouse
from ledgerhound.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    temporary_scratch,
)
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import Warehouse
from tests.support import make_customer, collect_sorted_rows


def make_ids_df(spark, *ids, label="old"):
    return spark.sql(
        "SELECT explode(:ids) AS id, :label AS label",
        {"ids": list(ids), "label": label},
    )


def get_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


def test_failed_transaction_rolls_back_all_tables(spark, output):
    with Warehouse(spark, output).change() as txn:
        txn.append_all({"one": make_ids_df(spark, 1), "two": make_ids_df(spark, 2)})
    with pytest.raises(ZeroDivisionError), Warehouse(spark, output).change() as txn:
        txn.append("one", make_ids_df(spark, 3))
        txn.replace("two", make_ids_df(spark, 4))
        assert collect_sorted_rows(txn["one"], "id") == [(1,), (3,)]
        raise ZeroDivisionError
    reopened = Warehouse(spark, output)
    assert (
        collect_sorted_rows(reopened["one"]),
        collect_sorted_rows(reopened["two"]),
    ) == ([(1, "old")], [(2, "old")])


def test_stale_writer_raises_write_conflict(spark, output):
    first_writer = Warehouse(spark, output)
    second_writer = Warehouse(spark, output)
    with first_writer.change() as txn:
        txn.set_note("by", "first")
    with pytest.raises(WriteConflictError), second_writer.change() as txn:
        txn.set_note("by", "second")
    second_writer.refresh()
    assert second_writer.note("by") == "first"


def test_upsert_rewrites_only_folders_with_matching_keys(spark, output):
    warehouse = Warehouse(spark, output)
    with warehouse.change() as txn:
        txn.append("t", make_ids_df(spark, 1, 2))
        txn.append("t", make_ids_df(spark, 3, 4))
    snapshot_df, (unmatched_folder, matched_folder) = warehouse["t"], warehouse.folders(
        "t"
    )
    with warehouse.change() as txn:
        txn.upsert("t", make_ids_df(spark, 4, 5, label="new"), "id")

    expected = [(1, "old"), (2, "old"), (3, "old"), (4, "new"), (5, "new")]
    assert collect_sorted_rows(warehouse["t"]) == expected
    assert unmatched_folder in warehouse.folders(
        "t"
    ) and matched_folder not in warehouse.folders("t")
    assert collect_sorted_rows(snapshot_df) == [(i, "old") for i in (1, 2, 3, 4)]

    with warehouse.change() as txn:
        txn.compact("t", newest=2)
    assert collect_sorted_rows(warehouse["t"]) == expected
    assert warehouse.folders("t")[:-1] == [unmatched_folder]


def test_filtered_upsert_does_not_drop_or_duplicate_other_rows(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/out put")
    with warehouse.change() as txn:
        txn.append("t", make_ids_df(spark, 1, 2, label="open"))
        mixed_rows = [
            (3, "open"),
            (3, "open"),
            (3, "closed"),
            (3, None),
            (4, "open"),
            (4, "open"),
            (None, "open"),
        ]
        txn.append(
            "t", spark.createDataFrame(mixed_rows, "id int, label string").coalesce(1)
        )
        txn.register("empty", dict(txn["t"].dtypes))
    unmatched_folder, matched_folder = warehouse.folders("t")
    with warehouse.change() as txn:
        for table_name in ("t", "empty"):
            selection = txn.select(table_name, F.col("label") == "open")
            txn.upsert(
                table_name, make_ids_df(spark, 3, label="new"), "id", among=selection
            )

    expected = [
        (1, "open"),
        (2, "open"),
        (3, "closed"),
        (3, "new"),
        (3, None),
        (4, "open"),
        (4, "open"),
        (None, "open"),
    ]
    assert collect_sorted_rows(warehouse["t"]) == expected
    assert unmatched_folder in warehouse.folders(
        "t"
    ) and matched_folder not in warehouse.folders("t")
    assert collect_sorted_rows(warehouse["empty"]) == [(3, "new")]


def test_append_rejects_schema_mismatch(spark, output):
    with pytest.raises(SchemaMismatchError), Warehouse(spark, output).change() as txn:
        txn.append("t", make_ids_df(spark, 1))
        txn.append("t", make_ids_df(spark, "1"))


def test_upsert_does_not_modify_attached_files(spark, bank, output):
    source = Folder(spark, bank(customers=[make_customer("c1"), make_customer("c2")]))
    warehouse = Warehouse(spark, output)
    original_contents = {
        path: path.read_bytes() for path in Path(source.path("customers")).iterdir()
    }
    warehouse.attach(source, CUSTOMERS)
    with warehouse.change() as txn:
        txn.upsert(
            "customers",
            txn.customers.where("customer_id = 'c1'").fillna(7),
            "customer_id",
        )
    assert collect_sorted_rows(warehouse.customers, "customer_id", "risk_score") == [
        ("c1", 7),
        ("c2", None),
    ]
    assert original_contents == {
        path: path.read_bytes() for path in Path(source.path("customers")).iterdir()
    }


def test_partitioned_input_can_be_attached_and_appended_to(
    spark, bank, output, tmp_path
):
    customers_df = Folder(spark, bank(customers=[make_customer("c1")])).customers
    customers_df.selectExpr("*", "7 AS region").write.parquet(
        f"{tmp_path}/customers.parquet", partitionBy=["region", "name"]
    )
    source = Folder(spark, str(tmp_path))
    warehouse = Warehouse(spark, output)
    warehouse.attach(source, CUSTOMERS)
    with warehouse.change() as txn:
        txn.append("customers", source.customers)
    assert (
        collect_sorted_rows(warehouse.customers)
        == collect_sorted_rows(customers_df) * 2
    )


def test_upsert_keeps_unaffected_input_partitions_attached(
    spark, bank, output, tmp_path
):
    names = ["A: b", "A: b", "50% c/d"]
    customers_df = Folder(
        spark,
        bank(
            customers=[
                make_customer(f"c{i}", name=name) for i, name in enumerate(names)
            ]
        ),
    ).customers
    customers_df.write.parquet(
        f"{tmp_path}/in put/customers.parquet", partitionBy="name"
    )
    warehouse = Warehouse(spark, output)
    warehouse.attach(Folder(spark, f"{tmp_path}/in put"), CUSTOMERS)
    with warehouse.change() as txn:
        txn.upsert("customers", customers_df.where("customer_id = 'c0'"), "customer_id")
    assert collect_sorted_rows(warehouse.customers) == collect_sorted_rows(customers_df)
    assert [Path(path).name for path in warehouse.attached("customers")] == [
        "name=50%25 c%2Fd"
    ]


def test_temporary_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = materialize(make_ids_df(spark, 1))
    with temporary_scratch(spark):
        temp_files = get_input_files(materialize(make_ids_df(spark, 2)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in temp_files + get_input_files(retained_df)
    )
    assert temp_files and not any(path.exists() for path in temp_files)
    assert retained_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_is_idempotent(spark, awkward_bank, output):
    assert collect_sorted_rows(
        publish_tables(spark, awkward_bank, output)
    ) == collect_sorted_rows(publish_tables(spark, awkward_bank, output))
    for table in STORED_TABLES:
        published_df = spark.table(f"fraud.{table.name}")
        source_df = Folder(spark, awkward_bank)[table.name]
        assert published_df.dtypes == source_df.dtypes and collect_sorted_rows(
            published_df
        ) == collect_sorted_rows(source_df)


def test_schema_mismatch_in_one_table_aborts_entire_publish(spark, bank, output):
    folder = bank()
    pq.write_table(
        pa.table({"customer_id": ["c1"], "device_id": [7]}),
        f"{folder}/customer_devices.parquet/0.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="customer_devices"):
        publish_tables(spark, folder, output)
    assert "customers" not in Warehouse(spark, output)


def test_publish_does_not_overwrite_unrelated_catalog_table(spark, bank, output):
    spark.sql("CREATE SCHEMA taken")
    spark.sql("CREATE TABLE taken.customers (number int) USING parquet")
    with pytest.raises(SchemaMismatchError), PublishedWarehouse(
        spark, output, "taken"
    ).change() as txn:
        txn.replace("customers", Folder(spark, bank()).customers)
    assert spark.table("taken.customers").columns == ["number"]


def test_publish_replaces_catalog_entries_of_deleted_warehouse(spark, bank, output):
    with temporary_scratch(spark):
        publish_views_and_detect(
            spark, bank(customers=[make_customer("old")])
        ).collect()
    publish_views_and_detect(spark, bank(customers=[make_customer("new")]), output)
    assert collect_sorted_rows(spark.table("fraud.customers"), "customer_id") == [
        ("new",)
    ]
