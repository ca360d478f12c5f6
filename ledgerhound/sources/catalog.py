"""A warehouse that registers its stored tables in the Spark catalog for SQL access."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession

from ledgerhound.errors import SchemaMismatchError
from ledgerhound.schema import NOW, STORED_TABLES, Field, Table
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse

NAMESPACE = "fraud"

_NAMESPACE_METADATA_KEY = "namespace"


class PublishedWarehouse(Warehouse):
    """Maintains an external catalog table in ``namespace`` over each stored table's current folders.

    The catalog is synced after every commit. It is also synced when the warehouse is opened, to recover
    from a job that stopped between its commit and the catalog update.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = NAMESPACE):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"{namespace!r} is not a plain SQL name")
        super().__init__(spark, root)
        self.namespace = namespace
        self._locations: dict[Table, str] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(f'{self.root}/_namespace')}"
        )
        self._update_catalog()

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        with super().change() as transaction:
            transaction.set_note(_NAMESPACE_METADATA_KEY, self.namespace)
            yield transaction
        self._update_catalog()

    def is_published(self, table: Table) -> bool:
        """Return whether the table is in the catalog. Tables that still depend on attached input files are not."""
        return table.name in self and not self.attached(table.name)

    def _parent(self, table: Table) -> str:
        return f"{self.root}/{table.name}/"

    def _update_catalog(self) -> None:
        for table in filter(self.is_published, STORED_TABLES):
            # A catalog table has a single location, so combine multiple folders into a glob pattern.
            folders = [
                path.removeprefix(self._parent(table))
                for path in self.folders(table.name)
            ]
            location = self._parent(table) + (
                folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
            )
            if location != self._locations.get(table):
                self._point(table, location)
                self._locations[table] = location

    def _point(self, table: Table, location: str) -> None:
        name = f"{self.namespace}.{table.name}"
        sql = self.spark.sql
        if not self.spark.catalog.tableExists(name):
            columns_ddl = ", ".join(map(_build_column_ddl, table.fields))
            options = f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(location)}"
            sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet {options}")
            return
        column_rows = takewhile(
            lambda row: row.col_name, sql(f"DESCRIBE {name}").collect()
        )
        actual_schema = [(row.col_name, row.data_type) for row in column_rows]
        if actual_schema != list(table.types.items()):
            raise SchemaMismatchError(
                f"the catalog already has a table {name} with other columns: {actual_schema}"
            )
        sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")


def reopen_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root``, keeping its catalog tables in sync if it was ever published."""
    warehouse = Warehouse(spark, root)
    namespace = warehouse.note(_NAMESPACE_METADATA_KEY)
    return PublishedWarehouse(spark, root, namespace) if namespace else warehouse


def _build_column_ddl(field: Field) -> str:
    """Build a column's DDL with its default. Length limits are left to loads, as stored rows may exceed them."""
    if field.default is None:
        return f"`{field.name}` {field.type}"
    return f"`{field.name}` {field.type} DEFAULT {'localtimestamp()' if field.default == NOW else field.default}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
