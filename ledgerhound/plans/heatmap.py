"""Incrementally maintain a stored heatmap of flagged transactions from batches of new and corrected payments."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators.corrections import apply_heatmap_changes, get_heatmap_changes
from ledgerhound.operators.reports import build_suspicious_activity_heatmap
from ledgerhound.sources.warehouse import Warehouse

HEATMAP = "flagged_heatmap"
VERSIONS = "flagged_heatmap_versions"

_CELL_TYPE = "struct<merchant:string,location:string>"
_VERSION_COLUMNS = {
    "transaction_id": "string",
    "delivery_id": "bigint",
    "cell": _CELL_TYPE,
    "old_cell": _CELL_TYPE,
}


def initialize_heatmap(warehouse: Warehouse) -> None:
    """Build the heatmap from stored transactions if it doesn't exist. This is the only full-history aggregation."""
    if HEATMAP not in warehouse:
        counts = build_suspicious_activity_heatmap(warehouse)
        with warehouse.change() as txn:
            txn.register(VERSIONS, _VERSION_COLUMNS)
            txn.replace(
                HEATMAP,
                counts.selectExpr(
                    "merchant",
                    "location",
                    "flagged_count AS flagged_before",
                    "flagged_count",
                ),
            )


def apply_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Idempotently add a batch's transaction versions to the counts and retract the versions they supersede."""
    with warehouse.change() as txn:
        versions = txn.append(
            VERSIONS, get_heatmap_changes(batch, txn[VERSIONS], txn.bank_transactions)
        )
        txn.replace(HEATMAP, apply_heatmap_changes(txn[HEATMAP], versions))


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into ``num_batches`` ascending ranges of ``delivery_id``."""
    min_id, max_id = feed.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        feed.where(F.col("delivery_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
