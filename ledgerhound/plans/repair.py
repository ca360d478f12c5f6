"""Jobs that write a copy of the stored tables with referential integrity restored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.text import key_to_string
from ledgerhound.operators.integrity import foreign_key_violations, require_empty
from ledgerhound.primitives.keyed import mark_candidates, skew_join, union_all
from ledgerhound.schema import STORED_TABLES, Table
from ledgerhound.sources.scratch import materialize, temporary_scratch
from ledgerhound.sources.tables import Tables
from ledgerhound.sources.warehouse import WriteTransaction, Snapshot, Warehouse

UNKNOWN_PARENT = "unknown_parent"
REMOVED_PARENT = "removed_parent"


def get_orphans_table_name(table: Table) -> str:
    """Return the name of the table that holds the full orphan rows of ``table`` with their ``orphan_reason``."""
    return f"{table.name}_orphans"


def quarantine_orphans(target: Warehouse, tables: Tables) -> DataFrame:
    """Copy ``tables`` to ``target``, quarantining orphan rows. Returns ``table_name, key, reason`` per orphan.

    Parents are repaired before their children, so one pass handles all cascading removals. All tables share
    one commit, which is only made if the written rows have no foreign key violations.
    """
    child_tables = [table for table in STORED_TABLES if table.references]
    with temporary_scratch(target.spark), target.change() as txn:
        txn.replace_all(
            {
                table.name: tables[table.name]
                for table in STORED_TABLES
                if table not in child_tables
            }
        )
        for table in child_tables:
            _repair_table(txn, table, tables[table.name])
        require_empty(
            foreign_key_violations(txn), "the repaired tables still break a reference"
        )
    return union_all(
        target[get_orphans_table_name(table)].select(
            F.lit(table.name).alias("table_name"),
            key_to_string(table.key).alias("key"),
            F.expr("orphan_reason AS reason"),
        )
        for table in child_tables
    )


def _repair_table(txn: WriteTransaction, table: Table, df: DataFrame) -> None:
    """Copy a table and quarantine its orphans. Only candidate orphans are joined or reread."""
    fk_cols = sorted(
        {column for foreign_key in table.references for column in foreign_key.columns}
    )
    # Wrap the foreign keys in a struct to make the joins null-safe.
    fk_struct = F.struct(*fk_cols).alias("pointers")
    orphan_keys = _find_broken_references(df.select(*fk_cols).distinct(), table, txn)
    orphan_keys = materialize(orphan_keys.select(fk_struct, "orphan_reason"))
    marked = mark_candidates(
        df.select("*", fk_struct), orphan_keys, ["pointers"], "doubtful"
    ).drop("pointers")
    with txn.replace_holding_back(table.name, marked, "doubtful") as withheld:
        candidates = withheld.select("*", fk_struct)
        txn.append(
            table.name,
            skew_join(candidates, orphan_keys, "pointers", "left_anti").drop(
                "pointers"
            ),
        )
        txn.replace(
            get_orphans_table_name(table),
            skew_join(candidates, orphan_keys, "pointers").drop("pointers"),
        )


def _find_broken_references(
    fk_values: DataFrame, table: Table, repaired: Snapshot
) -> DataFrame:
    unknown_parent_checks = []
    removed_parent_checks = []
    for foreign_key in table.references:
        parent, join_keys = foreign_key.parent, foreign_key.columns
        parent_status = union_all(
            repaired[name].select(
                *join_keys, F.lit(name == parent.name).alias(parent.name)
            )
            for name in (parent.name, get_orphans_table_name(parent))
            if name in repaired
        )
        fk_values = skew_join(fk_values, parent_status, join_keys, "left")
        unknown_parent_checks.append(
            F.when(
                key_to_string(join_keys).isNotNull() & F.isnull(parent.name),
                UNKNOWN_PARENT,
            )
        )
        removed_parent_checks.append(F.when(~F.col(parent.name), REMOVED_PARENT))
    return fk_values.withColumn(
        "orphan_reason", F.coalesce(*unknown_parent_checks, *removed_parent_checks)
    ).dropna(subset="orphan_reason")
