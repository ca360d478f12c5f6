"""Jobs that publish the stored tables and reporting views to the SQL catalog."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.operators.reports import VIEWS
from ledgerhound.schema import STORED_TABLES, Table
from ledgerhound.session import run_in_parallel
from ledgerhound.sources.catalog import PublishedWarehouse
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import WriteTransaction

_VIEW_TOTALS_SQL = """
    SELECT 'vi_alerts_per_week' AS view_name, string(year) AS key_1, string(week) AS key_2,
           total_alerts AS total
    FROM vi_alerts_per_week
    UNION ALL
    SELECT 'vi_risk_score_buckets', risk_level, NULL, customer_count FROM vi_risk_score_buckets
    UNION ALL
    SELECT 'vi_suspicious_activity_heatmap', merchant, location, flagged_count
    FROM vi_suspicious_activity_heatmap
    UNION ALL
    SELECT 'vi_flagged_transactions_summary', account_type, severity, count(*)
    FROM vi_flagged_transactions_summary GROUP BY account_type, severity
"""


def publish_tables(
    warehouse: PublishedWarehouse,
    source: Folder,
    tables: Sequence[Table] = STORED_TABLES,
) -> None:
    """Copy tables into the namespace, overwriting earlier versions. Any schema mismatch aborts the whole job."""
    _check_schemas(source, tables)
    with warehouse.change() as txn:
        for table in tables:
            txn.attach(source, table)
        run_in_parallel(warehouse.spark, txn.copy_in, [table.name for table in tables])


def publish_missing_tables(
    warehouse: PublishedWarehouse,
    source: Folder,
    tables: Sequence[Table] = STORED_TABLES,
    after: Callable[[WriteTransaction], object] | None = None,
) -> None:
    """Publish the tables missing from the namespace, preserving other jobs' changes to existing tables.

    The ``after`` callback runs before the copy, in the same commit, so the rows it rewrites aren't written twice.
    """
    missing_tables = [table for table in tables if table.name not in warehouse]
    _check_schemas(source, missing_tables)
    with warehouse.change() as txn:
        for table in missing_tables:
            txn.attach(source, table)
        if after:
            after(txn)
        run_in_parallel(warehouse.spark, txn.copy_in, [table.name for table in tables])


def _check_schemas(source: Folder, tables: Sequence[Table]) -> None:
    run_in_parallel(source.spark, source.checked, [table.name for table in tables])


def publish_views(warehouse: PublishedWarehouse) -> None:
    """Recreate the reporting views in the namespace, and register unqualified temporary views for this session."""
    namespace = warehouse.namespace
    sql = warehouse.spark.sql
    qualified_names = {
        table.name: f"{namespace}.{table.name}" for table in STORED_TABLES
    }
    for name, template in VIEWS.items():
        sql(
            f"CREATE OR REPLACE VIEW {namespace}.{name} AS {template.format(**qualified_names)}"
        )
        sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {namespace}.{name}"
        )


def get_view_totals(spark: SparkSession) -> DataFrame:
    """Query the four views by name and return their current totals as ``view_name, key_1, key_2, total``."""
    return spark.sql(_VIEW_TOTALS_SQL)


def profile_columns(warehouse: PublishedWarehouse) -> DataFrame:
    """Return row, null and distinct counts for every published column, including those of empty tables."""
    declared_columns = [
        (table.name, name, n)
        for table in STORED_TABLES
        for n, name in enumerate(table.columns, 1)
    ]
    # One scan per column: the files are columnar, and partial aggregation works best with one column per task.
    scans = [
        f"SELECT '{table}', '{name}', {n}, string(`{name}`), 1 FROM {warehouse.namespace}.{table}"
        for table, name, n in declared_columns
    ]
    placeholder_rows = ", ".join(
        f"('{table}', '{name}', {n}, NULL, 0)" for table, name, n in declared_columns
    )
    group_cols = ["table_name", "column_name", "position"]
    unpivoted = warehouse.spark.sql(
        " UNION ALL ".join([*scans, f"VALUES {placeholder_rows}"])
    ).toDF(*group_cols, "value", "count")
    return (
        unpivoted.groupBy(*group_cols, "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
