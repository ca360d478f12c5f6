"""Idempotent ingestion of incoming logs into the stored tables.

A load records the outcome of every log offset in the same commit as the rows themselves. Processed offsets
aren't written again, so a redelivery or a rerun neither appends nor quarantines anything twice.
They are still reported: with their recorded error, or as ``duplicate_key`` if they were previously accepted.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators import requests as request_parsing
from ledgerhound.operators.corrections import get_latest_deliveries, build_upsert_rows
from ledgerhound.operators.detection import flag_on_insert
from ledgerhound.operators.validation import (
    ACCEPTED,
    DUPLICATE_KEY,
    filter_accepted,
    validate_inserts,
    filter_rejected,
)
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import filter_by_keys, union_all
from ledgerhound.schema import BANK_TRANSACTIONS, STORED_TABLES, Table
from ledgerhound.session import run_in_parallel
from ledgerhound.sources.scratch import materialize, temporary_scratch
from ledgerhound.sources.tables import Frames
from ledgerhound.sources.warehouse import WriteTransaction, Snapshot, Warehouse

REQUEST_OUTCOMES = "insert_request_outcomes"
REQUEST_QUARANTINE = "insert_request_quarantine"
RELEASED = "bank_transactions_released"
MERGED_DELIVERIES = "bank_transactions_merged_deliveries"

_TRANSACTION_KEY = ["transaction_id"]


def get_outcomes_table_name(table: Table) -> str:
    """Return the name of the table that records every delivery for ``table`` with its outcome."""
    return f"{table.name}_outcomes"


def get_quarantine_table_name(table: Table) -> str:
    """Return the name of the table that holds the full rejected deliveries for ``table`` with their outcome."""
    return f"{table.name}_quarantine"


def filter_from_min_position(
    processed: DataFrame, log: DataFrame, offset_col: str
) -> DataFrame:
    """Filter ``processed`` to offsets at or above the minimum in ``log``, so older Parquet files can be skipped."""
    (min_offset,) = log.agg(F.min(offset_col)).first()
    return processed.where(F.col(offset_col) >= F.lit(min_offset))


def filter_unprocessed(
    log: DataFrame, offset_col: str, snapshot: Snapshot, processed_table: str
) -> DataFrame:
    """Return the rows of ``log`` whose offset isn't yet in ``processed_table``."""
    if processed_table not in snapshot:
        return log
    return log.join(
        filter_by_keys(
            filter_from_min_position(snapshot[processed_table], log, offset_col),
            log,
            [offset_col],
        ),
        offset_col,
        "left_anti",
    )


def append_deliveries(
    txn: WriteTransaction,
    table: Table,
    feed: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    small_batch: bool = False,
) -> DataFrame:
    """Append the feed's new deliveries that satisfy the constraints of ``table``, and quarantine the rest.

    High-amount transactions are flagged on insert. Returns the new deliveries with their ``outcome``.
    If ``small_batch`` is set, parent tables are first filtered to the rows that the feed references.
    """
    existing = {table.name: txn[table.name]}
    for parent in table.parents:
        existing[parent.name] = (
            filter_by_keys(txn[parent.name], feed, parent.key)
            if small_batch
            else txn[parent.name]
        )
    unprocessed = filter_unprocessed(
        feed, "delivery_id", txn, get_outcomes_table_name(table)
    )
    with temporary_scratch(txn.spark):
        validated = validate_inserts(
            unprocessed, table, Frames(**existing), "delivery_id"
        )
        validated = txn.append(get_outcomes_table_name(table), validated.distinct())
    accepted = (
        flag_on_insert(filter_accepted(validated), thresholds)
        if table == BANK_TRANSACTIONS
        else filter_accepted(validated)
    )
    txn.append_all(
        {
            table.name: accepted.select(*table.columns),
            get_quarantine_table_name(table): filter_rejected(validated),
        }
    )
    return validated


def ingest(
    warehouse: Warehouse,
    table: Table,
    feed: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Run ``append_deliveries`` as a standalone job. Returns every delivery in the feed with its ``outcome``."""
    previous_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        validated = append_deliveries(txn, table, feed, thresholds)
    return _union_recorded_outcomes(
        validated,
        feed,
        "delivery_id",
        previous_snapshot,
        get_outcomes_table_name(table),
    )


def _union_recorded_outcomes(
    validated: DataFrame,
    log: DataFrame,
    offset_col: str,
    previous_snapshot: Snapshot,
    outcomes_table: str,
) -> DataFrame:
    if outcomes_table not in previous_snapshot:
        return validated
    return validated.unionByName(
        filter_by_keys(previous_snapshot[outcomes_table], log, [offset_col]).replace(
            ACCEPTED, DUPLICATE_KEY, "outcome"
        )
    )


def release_quarantine(
    warehouse: Warehouse,
    feeds: Mapping[Table, DataFrame],
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Load the parent table ``feeds`` in order, then revalidate all quarantined transactions, in one commit.

    Returns every delivery that was ever quarantined, with its ``first_outcome`` and its current ``outcome``.
    """
    table = BANK_TRANSACTIONS
    quarantine_table = get_quarantine_table_name(BANK_TRANSACTIONS)
    with temporary_scratch(warehouse.spark), warehouse.change() as txn:
        for parent, feed in feeds.items():
            append_deliveries(txn, parent, feed)
        validated = materialize(
            validate_inserts(
                txn[quarantine_table].drop("outcome"), table, txn, "delivery_id"
            )
        )
        released = flag_on_insert(filter_accepted(validated), thresholds).select(
            *table.columns
        )
        txn.append_all({table.name: released, RELEASED: filter_accepted(validated)})
        txn.replace(quarantine_table, filter_rejected(validated))
    first_outcomes = filter_rejected(
        warehouse[get_outcomes_table_name(table)]
    ).selectExpr("delivery_id", "outcome AS first_outcome")
    return (
        warehouse[quarantine_table]
        .unionByName(warehouse[RELEASED])
        .join(first_outcomes, "delivery_id")
    )


def merge_corrections(
    warehouse: Warehouse, feed: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Upsert each transaction's latest valid delivery. Returns ``transaction_id, action`` for the changed rows.

    The applied delivery ids are stored, so that replaying an older delivery can't undo a correction.
    """
    applied = warehouse[MERGED_DELIVERIES] if MERGED_DELIVERIES in warehouse else None
    latest = get_latest_deliveries(feed, applied)
    upsert_rows = materialize(
        build_upsert_rows(
            latest,
            filter_by_keys(warehouse.bank_transactions, feed, _TRANSACTION_KEY),
            thresholds,
        )
    )
    changed = upsert_rows.where("action IS NOT NULL")
    with warehouse.change() as txn:
        txn.upsert(
            BANK_TRANSACTIONS.name,
            changed.select(*BANK_TRANSACTIONS.columns),
            "transaction_id",
        )
        txn.append(
            MERGED_DELIVERIES, upsert_rows.select("transaction_id", "delivery_id")
        )
    return changed.select("transaction_id", "action")


def conform_requests(
    warehouse: Warehouse, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Write typed but unvalidated requests to ``<table>_conformed``. Returns the parse result of each cell."""
    parsed = materialize(
        request_parsing.parse_requests(requests.distinct(), run_time).drop("payload")
    )
    with warehouse.change() as txn:
        txn.replace_all(
            {
                f"{t.name}_conformed": request_parsing.extract_typed_rows(parsed, t)
                for t in STORED_TABLES
            }
        )
    return request_parsing.explode_cells(parsed)


def load_requests(
    warehouse: Warehouse, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Load single-row inserts into all six tables. Returns the ``outcome`` of each request.

    Parent tables are loaded before their children. A row may therefore arrive before the row it references,
    and rejecting a parent row cascades to its dependent rows.
    """
    previous_snapshot = warehouse.snapshot()
    with temporary_scratch(warehouse.spark), warehouse.change() as txn:
        unprocessed = filter_unprocessed(
            requests, "request_id", txn, REQUEST_OUTCOMES
        ).distinct()
        parsed = materialize(
            request_parsing.parse_requests(unprocessed, run_time).drop("cells")
        )
        validated = _validate_requests(parsed.where("fault IS NULL"), txn)

        fk_errors = [
            foreign_key.fault
            for table in STORED_TABLES
            for foreign_key in table.references
        ]
        fk_outcome = F.when(
            F.col("outcome").isin(fk_errors), request_parsing.UNKNOWN_PARENT
        )
        validation_results = union_all(
            df.select("request_id", "outcome") for df in validated.values()
        )
        outcomes = parsed.join(validation_results, "request_id", "left").select(
            *requests.columns,
            F.coalesce("fault", fk_outcome, "outcome").alias("outcome"),
        )
        written = txn.append_all(
            {
                REQUEST_OUTCOMES: outcomes.select(
                    "request_id", "target_table", "outcome"
                ),
                REQUEST_QUARANTINE: filter_rejected(outcomes),
                **{
                    table.name: filter_accepted(df).select(*table.columns)
                    for table, df in validated.items()
                },
            }
        )
    return _union_recorded_outcomes(
        written[REQUEST_OUTCOMES],
        requests,
        "request_id",
        previous_snapshot,
        REQUEST_OUTCOMES,
    )


def _validate_requests(parsed: DataFrame, snapshot: Snapshot) -> dict[Table, DataFrame]:
    tables = {table.name: snapshot[table.name] for table in STORED_TABLES}

    def validate_table(table: Table) -> DataFrame:
        typed_rows = request_parsing.extract_typed_rows(parsed, table)
        return materialize(
            validate_inserts(typed_rows, table, Frames(**tables), "request_id")
        )

    validated = {}
    for level in _iter_dependency_levels():
        validated |= zip(level, run_in_parallel(snapshot.spark, validate_table, level))
        for table in level:
            tables[table.name] = tables[table.name].union(
                filter_accepted(validated[table]).select(*table.columns)
            )
    return validated


def _iter_dependency_levels() -> Iterator[tuple[Table, ...]]:
    """Yield the stored tables in topological levels, each of which references only earlier levels."""
    sorter = TopologicalSorter({table: table.parents for table in STORED_TABLES})
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)
