"""Shared helpers and defaults for the named queries. The defaults are fixed to keep results deterministic."""

from datetime import datetime
from importlib import resources

from pyspark.sql import SparkSession

from ledgerhound.schema import Table
from ledgerhound.sources.catalog import reopen_warehouse
from ledgerhound.sources.scratch import new_scratch_folder
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import OverlayTables, Warehouse, open_tables

RUN_TIME = datetime(2026, 3, 1)
SEED = 42


def load_current_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Folder:
    """Load the tables in ``data_dir`` (raw input or job output), overlaid with any written to ``output_dir``."""
    tables = open_tables(spark, data_dir)
    return (
        OverlayTables(tables, Warehouse(spark, output_dir).snapshot())
        if output_dir
        else tables
    )


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: Table
) -> Warehouse:
    """Open the warehouse in ``output_dir``, initializing any missing ``tables`` from ``data_dir``."""
    warehouse = reopen_warehouse(spark, output_dir or new_scratch_folder(spark))
    warehouse.attach(open_tables(spark, data_dir), *tables)
    return warehouse


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference SQL, keyed by query name. The SQL assumes default query parameters."""
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(files, key=str)
    }
