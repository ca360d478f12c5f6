"""Shared streaming utilities: delivery deduplication and exactly-once batch processing.

Payments may arrive more than a year late and must still be counted, so no watermarks are used.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.errors import DataQualityError
from ledgerhound.operators.validation import filter_complete_payments
from ledgerhound.sources.scratch import materialize, temporary_scratch
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse

# Each batch adds a small directory to every table it appends to. Each group of this many is compacted once.
COMPACT_AFTER_BATCHES = 64

OUT_OF_ORDER_MESSAGE = "the files of the feed have come out of delivery order"

# State is never evicted, so it must be stored on executor disks rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_deliveries(
    stream: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with the ``columns`` of its lowest ``delivery_id``.

    ``dropDuplicates`` would keep an arbitrary delivery within a batch. An aggregation picks the lowest but re-emits
    a key whenever it recurs, so only keys with a single batch timestamp are treated as new. The stream fails if a
    later batch contains a lower ``delivery_id`` for a key, because the wrong delivery has already been counted.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    aggregated = timestamped.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), "delivery_id").alias("first"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
        F.expr(
            "min(batch_time) = min(struct(delivery_id, batch_time)).batch_time AS in_order"
        ),
    )
    is_new = F.when(F.col("in_order"), F.col("is_new")).otherwise(
        F.raise_error(OUT_OF_ORDER_MESSAGE)
    )
    return aggregated.where(is_new).select(*keys, "first.*")


def validate_delivery_order(
    change: WriteTransaction, name: str, deliveries: DataFrame
) -> None:
    """Raise if any delivery ID is below the high-water mark of stream ``name``; otherwise advance the mark."""
    min_id, max_id = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if min_id is not None:
        last_applied_id = change.note(f"highest_delivery:{name}")
        if last_applied_id is not None and min_id < last_applied_id:
            raise DataQualityError(
                f"{OUT_OF_ORDER_MESSAGE}: {min_id} is new, but {last_applied_id} has been applied"
            )
        change.set_note(f"highest_delivery:{name}", max_id)


def deduplicate_payments(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first complete delivery of each transaction. Only the given ``columns`` are kept as state."""
    return deduplicate_deliveries(
        filter_complete_payments(feed), ["transaction_id"], columns
    )


def start(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[WriteTransaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``stream`` to the warehouse exactly once.

    The batch ID is committed with the batch's writes, so a batch that Spark replays after a crash is skipped.
    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes available data and stops.
    """
    spark = warehouse.spark

    def apply_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            # Materialize first, because a batch must be read exactly once for its state to be committed. Read it
            # back outside the stream's own session, which has adaptive query execution disabled.
            batch_df = materialize(batch, into=spark)
            position = {
                "query": spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                "batch": batch_id,
            }
            warehouse.refresh()
            if _should_apply_batch(position, warehouse.note(f"stream:{name}")):
                with warehouse.change() as txn:
                    apply_batch(txn, batch_df)
                    txn.set_note(f"stream:{name}", position)
                    if (batch_id + 1) % COMPACT_AFTER_BATCHES == 0:
                        for table in txn.changed_since(warehouse):
                            txn.compact(table, COMPACT_AFTER_BATCHES)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        apply_batch_idempotently
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")


def _should_apply_batch(position: dict, last_applied: dict | None) -> bool:
    """Return True for the next batch and False for a replay of the last. Raise otherwise, to avoid miscounting rows."""
    last_applied = last_applied or {"query": position["query"], "batch": -1}
    if position["query"] != last_applied["query"] or position["batch"] - last_applied[
        "batch"
    ] not in (0, 1):
        raise DataQualityError(
            f"the stream's checkpoint is at {position}, but its tables are at {last_applied}"
        )
    return position != last_applied


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set RocksDB state store defaults, which a query copies at startup. User settings take precedence."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
