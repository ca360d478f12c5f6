"""Size-based broadcast hints for joining small tables to a corpus without shuffling its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20

_ROW_BYTES = 32


def broadcast_if_small(rows: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if their estimated size is at most ``BROADCAST_BYTES``.

    Larger inputs use a shuffle join, with the same result. ``payload_bytes`` is the row size excluding ids.
    """
    (estimated_bytes,) = rows.agg(F.sum(F.lit(_ROW_BYTES) + payload_bytes)).first()
    return F.broadcast(rows) if (estimated_bytes or 0) <= BROADCAST_BYTES else rows
