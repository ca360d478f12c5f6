"""Integrity checks for the declared constraints. Each returns ``table_name, constraint_name, key, row_count``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.errors import DataQualityError
from ledgerhound.functions.text import email_key, key_to_string
from ledgerhound.operators.validation import build_length_checks, build_null_checks
from ledgerhound.primitives.keyed import mark_key_exists, filter_by_keys, union_all
from ledgerhound.schema import STORED_TABLES, Table
from ledgerhound.sources.tables import Tables


def _count_rows_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Count rows per key. Keys with a null in any column are exempt from all key constraints."""
    non_null_rows = df.where(
        " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    )
    return non_null_rows.groupBy(*key_cols).agg(F.count("*").alias("row_count"))


def _count_rows_by_foreign_key(df: DataFrame, table: Table) -> list[DataFrame]:
    """Return the ``_count_rows_by_key`` result for each foreign key of ``table``.

    Multiple foreign keys share one scan that pre-aggregates by all their columns, unless those cover the primary key.
    """
    foreign_keys = [reference.columns for reference in table.references]
    group_cols = list(
        dict.fromkeys(column for key_cols in foreign_keys for column in key_cols)
    )
    if len(foreign_keys) < 2 or set(table.key) <= set(group_cols):
        return [_count_rows_by_key(df, key_cols) for key_cols in foreign_keys]
    combination_counts = df.groupBy(*group_cols).count()

    def sum_counts_by_key(key_cols: list[str]) -> DataFrame:
        # Exclude null keys inside the aggregation. Filtering first would require a separate scan per foreign key.
        non_null_count = F.when(key_to_string(key_cols).isNotNull(), F.col("count"))
        return (
            combination_counts.groupBy(*key_cols)
            .agg(F.sum(non_null_count).alias("row_count"))
            .dropna(subset="row_count")
        )

    return [sum_counts_by_key(key_cols) for key_cols in foreign_keys]


def _format_violations(
    counts: DataFrame, table_name: str, constraint_name: str, key_cols: list[str]
) -> DataFrame:
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(constraint_name).alias("constraint_name"),
        key_to_string(key_cols).alias("key"),
        "row_count",
    )


def key_violations(
    df: DataFrame, table: Table, involving: DataFrame | None = None
) -> DataFrame:
    """Return duplicate primary keys and emails, optionally limited to values present in ``involving``."""
    constraints = {"primary_key": list(table.key)}
    if table.unique_email:
        constraints["unique_email"] = ["email"]
        df = df.withColumn("email", email_key())
        involving = (
            None if involving is None else involving.withColumn("email", email_key())
        )

    def find_duplicates(name: str, key_cols: list[str]) -> DataFrame:
        candidates = (
            df if involving is None else filter_by_keys(df, involving, key_cols)
        )
        return _format_violations(
            _count_rows_by_key(candidates, key_cols).where("row_count > 1"),
            table.name,
            name,
            key_cols,
        )

    return union_all(
        find_duplicates(name, key_cols) for name, key_cols in constraints.items()
    )


def find_orphans(df: DataFrame, table: Table, parents: Tables) -> list[DataFrame]:
    """For each foreign key of ``table``, return the values in ``df`` that are missing from the parent table."""
    violations = []
    for reference, counts in zip(
        table.references, _count_rows_by_foreign_key(df, table)
    ):
        parent_name = reference.parent.name
        key_cols = reference.columns
        checked_keys = mark_key_exists(counts, parents[parent_name], key_cols, "found")
        violations.append(
            _format_violations(
                checked_keys.where("NOT found"), table.name, parent_name, key_cols
            )
        )
    return violations


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Return orphaned foreign keys across all stored tables, using the parent table's name as the constraint name."""
    return union_all(
        orphans
        for table in STORED_TABLES
        for orphans in find_orphans(tables[table.name], table, tables)
    )


def column_violations(
    df: DataFrame, table: Table, source_name: str | None = None
) -> DataFrame:
    """Return not-null and maximum-length violations in stored or incoming rows of ``table``."""
    checks: dict[str, Column] = {
        f"{name}_not_null": failed for name, failed in build_null_checks(table).items()
    }
    checks |= {
        f"{name}_max_length": failed
        for name, failed in build_length_checks(table, df).items()
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    violations = df.select(
        F.lit(source_name or table.name).alias("table_name"),
        F.explode(failed_checks).alias("constraint_name"),
        key_to_string(table.key).alias("key"),
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))


def require_integrity(
    tables: Tables, written: Iterable[tuple[Table, DataFrame]]
) -> None:
    """Raise if newly written rows violate a unique or foreign key constraint. Pre-existing violations are ignored."""
    violations = []
    for table, df in written:
        violations += [
            key_violations(tables[table.name], table, involving=df),
            *find_orphans(df, table, tables),
        ]
    require_empty(union_all(violations), "the new rows break a declared rule")


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    if examples := violations.orderBy(*violations.columns).take(3):
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
