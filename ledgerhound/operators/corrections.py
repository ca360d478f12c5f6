"""Upsert logic for deliveries that supersede an earlier version of a transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import is_high_amount
from ledgerhound.operators.detection import flag_on_insert
from ledgerhound.operators.validation import filter_well_formed
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import get_last_per_key, filter_by_keys
from ledgerhound.schema import BANK_TRANSACTIONS, PAYMENT_COLUMNS

_KEY = ["transaction_id"]


def get_latest_deliveries(
    feed: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return each transaction's latest well-formed delivery, unless ``applied`` has that or a later ``delivery_id`` for it."""
    latest = get_last_per_key(
        filter_well_formed(feed, BANK_TRANSACTIONS), _KEY, "delivery_id"
    )
    if applied is None:
        return latest
    max_applied_ids = (
        filter_by_keys(applied, feed, _KEY)
        .groupBy(*_KEY)
        .agg(F.max("delivery_id").alias("applied_id"))
    )
    return (
        latest.join(max_applied_ids, _KEY, "left")
        .where("applied_id IS NULL OR applied_id < delivery_id")
        .drop("applied_id")
    )


def build_upsert_rows(
    deliveries: DataFrame, stored: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Build upsert rows from one delivery per transaction, with ``delivery_id`` and ``action`` (null if unchanged).

    An ``inserted`` row is flagged based on its amount. An ``updated`` row keeps its existing flag and reason.
    """
    values = F.struct(*PAYMENT_COLUMNS)
    existing = stored.select(
        *_KEY,
        values.alias("old_values"),
        F.struct("is_flagged", "reason").alias("old_flag")
    )
    action = F.when(F.isnull("old_values"), "inserted").when(
        values != F.col("old_values"), "updated"
    )
    return (
        flag_on_insert(deliveries, thresholds)
        .join(existing, _KEY, "left")
        .withColumn("flag", F.coalesce("old_flag", F.struct("is_flagged", "reason")))
        .select(*PAYMENT_COLUMNS, "flag.*", "delivery_id", action.alias("action"))
    )


def get_heatmap_changes(
    batch: DataFrame,
    applied: DataFrame,
    stored: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return the heatmap ``cell`` and ``old_cell`` of each transaction that has a newer version in the batch.

    A cell is a merchant and location, or null for an unflagged version. ``applied`` holds the
    ``transaction_id, delivery_id, cell`` of earlier batches, which take precedence over ``stored`` rows.
    """
    cell = F.struct("merchant", "location")
    valid_rows = batch.where(
        "transaction_id IS NOT NULL AND amount IS NOT NULL"
    ).select(
        "transaction_id",
        "delivery_id",
        F.when(is_high_amount(thresholds), cell).alias("cell"),
    )
    previous_versions = get_last_per_key(
        filter_by_keys(applied, valid_rows, _KEY), _KEY, "delivery_id"
    ).selectExpr("transaction_id", "delivery_id AS earlier_id", "cell AS earlier_cell")
    stored_cells = filter_by_keys(stored.where("is_flagged"), valid_rows, _KEY).select(
        *_KEY, cell.alias("stored_cell")
    )
    return (
        get_last_per_key(valid_rows, _KEY, "delivery_id")
        .join(previous_versions, _KEY, "left")
        .where("earlier_id IS NULL OR earlier_id < delivery_id")
        .join(stored_cells, _KEY, "left")
        .selectExpr(
            *valid_rows.columns,
            "if(earlier_id IS NULL, stored_cell, earlier_cell) AS old_cell"
        )
    )


def apply_heatmap_changes(heatmap: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``get_heatmap_changes``, decrementing each old cell and incrementing each new one."""
    cell_changes = changes.selectExpr(
        "inline(array(struct(cell, 1 AS step), struct(old_cell AS cell, -1 AS step)))"
    )
    deltas = cell_changes.where("cell IS NOT NULL").selectExpr(
        "cell.*", "0 AS flagged_before", "step AS flagged_count"
    )
    totals = [F.sum(name).alias(name) for name in ("flagged_before", "flagged_count")]
    cells = heatmap.unionByName(deltas).groupBy("merchant", "location").agg(*totals)
    return cells.where("flagged_before > 0 OR flagged_count > 0")
