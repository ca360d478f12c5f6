"""Row-level validation of inserts against database-style constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.text import email_key
from ledgerhound.primitives.keyed import mark_key_exists, filter_by_keys, sparse_join
from ledgerhound.schema import Table
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables

ACCEPTED = "accepted"
MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"
DUPLICATE_EMAIL = "duplicate_email"


def build_null_checks(table: Table) -> Mapping[str, Column]:
    """Map each required column to a condition that is true when its value is null."""
    return {
        field.name: F.isnull(field.name) for field in table.fields if field.required
    }


def build_length_checks(table: Table, df: DataFrame) -> Mapping[str, Column]:
    """Map each length-limited column in ``df`` to a condition that is true when its value is too long."""
    limited_fields = [
        field for field in table.fields if field.max_length and field.name in df.columns
    ]
    return {
        field.name: F.length(field.name) > field.max_length for field in limited_fields
    }


def get_column_error(table: Table, df: DataFrame) -> Column:
    """Return ``missing_value``, ``too_long``, or null if the row satisfies all column-level constraints."""
    return F.coalesce(
        *(
            F.when(is_invalid, MISSING_VALUE)
            for is_invalid in build_null_checks(table).values()
        ),
        *(
            F.when(is_invalid, TOO_LONG)
            for is_invalid in build_length_checks(table, df).values()
        ),
    )


def filter_well_formed(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that satisfy all not-null and length constraints."""
    return df.where(get_column_error(table, df).isNull())


def filter_complete_payments(feed: DataFrame) -> DataFrame:
    """Return the feed records with a transaction id, an amount and a timestamp. Lengths are not checked."""
    return feed.dropna(subset=["transaction_id", "amount", "timestamp"])


def validate_inserts(
    df: DataFrame, table: Table, stored_tables: Tables, order_column: str
) -> DataFrame:
    """Add an ``outcome`` column with the first constraint of ``table`` that the row violates, or ``accepted``.

    Constraints are checked in this order: not null, length, foreign keys, primary key, unique email.
    Among rows with the same key, the one with the lowest ``order_column`` value is accepted. Rows that share
    an ``order_column`` value are copies and get the same outcome.

    Each check selects only the columns it needs, and only the violations are joined back to the rows.
    """
    validated = df.withColumn("outcome", get_column_error(table, df))
    if table.references:
        validated = _reject_orphans(validated, table, stored_tables)
    primary_key, existing = list(table.key), stored_tables[table.name]
    validated = _reject_duplicates(
        validated,
        filter_by_keys(existing, df, primary_key),
        primary_key,
        order_column,
        DUPLICATE_KEY,
    )
    if table.unique_email:
        validated, existing = (
            frame.withColumn("_email", email_key()) for frame in (validated, existing)
        )
        validated = _reject_duplicates(
            validated, existing, ["_email"], order_column, DUPLICATE_EMAIL
        )
    return validated.select(
        *df.columns, F.coalesce("outcome", F.lit(ACCEPTED)).alias("outcome")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation and can be inserted."""
    return validated.where(F.col("outcome") == ACCEPTED)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return validated.where(F.col("outcome") != ACCEPTED)


def _reject_orphans(
    validated: DataFrame, table: Table, stored_tables: Tables
) -> DataFrame:
    fk_columns = list(
        dict.fromkeys(
            column for reference in table.references for column in reference.columns
        )
    )
    foreign_keys = validated.select(*fk_columns).distinct()
    error_exprs = []
    for reference in table.references:
        foreign_keys = mark_key_exists(
            foreign_keys,
            stored_tables[reference.parent.name],
            reference.columns,
            reference.parent.name,
        )
        not_null_sql = " AND ".join(
            f"{column} IS NOT NULL" for column in reference.columns
        )
        error_exprs.append(
            F.when(
                F.expr(f"{not_null_sql} AND NOT {reference.parent.name}"),
                reference.fault,
            )
        )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*fk_columns).alias("_pointers")
    violations = foreign_keys.select(
        join_key, F.coalesce(*error_exprs).alias("_fault")
    ).where("_fault IS NOT NULL")
    joined = sparse_join(
        validated.select("*", join_key), materialize(violations), ["_pointers"], "left"
    )
    return joined.withColumn("outcome", F.coalesce("outcome", "_fault")).select(
        *validated.columns
    )


def _reject_duplicates(
    validated: DataFrame,
    existing: DataFrame,
    keys: list[str],
    order_column: str,
    outcome: str,
) -> DataFrame:
    # Existing rows get a null order value, which causes all incoming rows with the same key to be rejected.
    all_keys = (
        validated.where("outcome IS NULL")
        .select(*keys, order_column)
        .union(existing.select(*keys, F.lit(None)))
    )
    key_stats = all_keys.groupBy(*keys).agg(
        F.count("*").alias("_claims"),
        F.when(F.count(order_column) == F.count("*"), F.min(order_column)).alias(
            "_winner"
        ),
    )
    joined = sparse_join(
        validated, materialize(key_stats.where("_claims > 1")), keys, "left"
    )
    is_duplicate = F.isnotnull("_claims") & ~F.col(order_column).eqNullSafe(
        F.col("_winner")
    )
    return joined.withColumn(
        "outcome", F.coalesce("outcome", F.when(is_duplicate, outcome))
    ).select(*validated.columns)
