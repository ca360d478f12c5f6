"""Streaming aggregates of incoming payments. Late-arriving payments update them, with no limit on lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.tiers import is_high_amount, money_sum
from ledgerhound.functions.times import epoch_micros, hour_start, to_micros
from ledgerhound.operators.graph import get_valid_links
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.primitives.keyed import filter_by_keys, skew_join
from ledgerhound.primitives.timeline import floor_to_block, sessionize
from ledgerhound.schema import MONEY_TOTAL_TYPE
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Frames, Tables
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse
from ledgerhound.streaming import runner
from ledgerhound.streaming.totals import IncrementalAggregate

_COUNT = ("bigint", "sum")
_MONEY = (MONEY_TOTAL_TYPE, "sum")
_EARLIEST = ("timestamp_ntz", "min")
_LATEST = ("timestamp_ntz", "max")

HOURLY_HEATMAP = IncrementalAggregate(
    "hourly_heatmap",
    keys={"hour_start": "timestamp_ntz", "merchant": "string", "location": "string"},
    measures={"flagged_count": _COUNT, "flagged_amount": _MONEY},
)

DEVICE_ATTRIBUTION = IncrementalAggregate(
    "device_attribution",
    keys={"customer_id": "string"},
    measures={
        "high_count": _COUNT,
        "critical_count": _COUNT,
        "paid_by_others": _COUNT,
        "latest_at": _LATEST,
    },
)

# Partial aggregates per device, customer and time block. A block is too short to contain a session gap.
_SESSION_PARTS = IncrementalAggregate(
    "device_session_parts",
    keys={"device_id": "string", "customer_id": "string", "block": "bigint"},
    measures={
        "first_at": _EARLIEST,
        "last_at": _LATEST,
        "payments": _COUNT,
        "high": _COUNT,
        "amount": _MONEY,
    },
)

# A session is inserted with weight 1. When it grows, its previous version is retracted with weight -1.
_SESSIONS = IncrementalAggregate(
    "device_sessions",
    keys={
        "device_id": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "transaction_count": "bigint",
        "customer_count": "bigint",
        "high_count": "bigint",
        "total_amount": MONEY_TOTAL_TYPE,
    },
    measures={"weight": _COUNT},
    keep="weight != 0",
)


def start_hourly_heatmap(
    feed: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``HOURLY_HEATMAP``: the count and sum of high-amount payments per clock hour, merchant and location."""

    def apply_batch(txn: WriteTransaction, payments: DataFrame) -> None:
        columns = {
            "hour_start": hour_start("timestamp"),
            "flagged_count": F.lit(1),
            "flagged_amount": F.col("amount"),
        }
        HOURLY_HEATMAP.add(txn, payments.withColumns(columns))

    HOURLY_HEATMAP.declare(warehouse)
    payments = runner.deduplicate_payments(
        feed, ["timestamp", "merchant", "location", "amount"]
    )
    return runner.start(
        HOURLY_HEATMAP.name,
        payments.where(is_high_amount(thresholds)),
        warehouse,
        apply_batch,
        every,
    )


def start_device_attribution(
    feed: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``DEVICE_ATTRIBUTION``: counts of high-amount payments made on each customer's linked devices."""

    def apply_batch(txn: WriteTransaction, payments: DataFrame) -> None:
        DEVICE_ATTRIBUTION.add(
            txn, _attribute_payments_to_customers(payments, txn, thresholds)
        )

    DEVICE_ATTRIBUTION.declare(warehouse)
    payments = runner.deduplicate_payments(
        feed, ["customer_id", "device_id", "amount", "timestamp"]
    )
    high_payments = payments.where(is_high_amount(thresholds))
    return runner.start(
        DEVICE_ATTRIBUTION.name, high_payments, warehouse, apply_batch, every
    )


def _attribute_payments_to_customers(
    payments: DataFrame, tables: Tables, thresholds: Thresholds
) -> DataFrame:
    """Return one row per customer-device link whose device has payments, pre-aggregating to limit join fan-out."""
    device_stats = payments.groupBy("device_id").agg(
        F.count("*").alias("high_count"),
        F.count_if(F.col("amount") > thresholds.critical).alias("critical_count"),
        F.max("timestamp").alias("latest_at"),
    )
    own_counts = payments.groupBy("customer_id", "device_id").agg(
        F.count("*").alias("own_count")
    )
    links = filter_by_keys(tables.customer_devices, payments, ["device_id"])
    valid_links = get_valid_links(
        Frames(
            customer_devices=links, customers=tables.customers, devices=tables.devices
        )
    )
    joined = skew_join(valid_links, device_stats, "device_id").join(
        own_counts, ["customer_id", "device_id"], "left"
    )
    return joined.withColumn(
        "paid_by_others", F.expr("high_count - coalesce(own_count, 0)")
    )


def start_device_sessions(
    feed: DataFrame,
    warehouse: Warehouse,
    pause: timedelta = timedelta(minutes=30),
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each device's payments. An inactivity gap of at least ``pause`` ends a session.

    A late payment may merge two sessions, so each batch rebuilds only the sessions adjacent to its payments from
    stored partial aggregates, and writes only those that changed. Use ``device_sessions`` to read the result.
    """
    gap_micros = to_micros(pause)

    def apply_batch(txn: WriteTransaction, payments: DataFrame) -> None:
        part_columns = {
            "block": floor_to_block(epoch_micros("timestamp"), gap_micros),
            "first_at": F.col("timestamp"),
            "last_at": F.col("timestamp"),
            "payments": F.lit(1),
            "high": is_high_amount(thresholds).cast("int"),
        }
        parts = payments.withColumns(part_columns)
        _SESSION_PARTS.add(txn, parts)
        blocks = parts.select("device_id", "block").distinct()
        old_sessions = materialize(
            _SESSIONS.fold(
                _find_affected_sessions(txn[_SESSIONS.name], blocks, gap_micros)
            )
        )
        affected_parts = filter_by_keys(
            txn[_SESSION_PARTS.name],
            blocks.union(_explode_session_blocks(old_sessions, gap_micros)),
            blocks.columns,
        )
        new_sessions = _sessions_of(affected_parts, gap_micros).withColumn(
            "weight", F.lit(1)
        )
        _SESSIONS.add(
            txn,
            new_sessions.unionByName(
                old_sessions.withColumn("weight", -F.col("weight"))
            ),
        )

    _SESSION_PARTS.declare(warehouse)
    _SESSIONS.declare(warehouse)
    payments = runner.deduplicate_payments(
        feed, ["customer_id", "device_id", "amount", "timestamp"]
    )
    return runner.start(
        _SESSIONS.name,
        payments.where("device_id IS NOT NULL"),
        warehouse,
        apply_batch,
        every,
    )


def device_sessions(tables: Tables) -> DataFrame:
    """Return the sessions computed so far by ``start_device_sessions``, including open sessions."""
    return _SESSIONS.read(tables).drop("weight")


def _find_affected_sessions(
    sessions: DataFrame, blocks: DataFrame, pause: int
) -> DataFrame:
    """Return the sessions that a payment in one of the ``blocks`` could fall into or extend."""
    in_range = F.col("block").between(
        epoch_micros("started_at") - 2 * pause, epoch_micros("ended_at") + pause
    )
    same_device = F.col("device") == F.col("device_id")
    return sessions.join(
        blocks.toDF("device", "block"), same_device & in_range, "left_semi"
    )


def _explode_session_blocks(sessions: DataFrame, pause: int) -> DataFrame:
    """Return a ``device_id, block`` row for each time block a session spans. Sessions never share a block."""
    first, last = (
        floor_to_block(epoch_micros(column), pause)
        for column in ("started_at", "ended_at")
    )
    return sessions.select(
        "device_id", F.explode(F.sequence(first, last, F.lit(pause))).alias("block")
    )


def _sessions_of(parts: DataFrame, pause: int) -> DataFrame:
    intervals = parts.withColumns(
        {"first": epoch_micros("first_at"), "last": epoch_micros("last_at")}
    )
    sessions = sessionize(intervals, ["device_id"], "first", "last", pause).groupBy(
        "device_id", "session"
    )
    return sessions.agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        F.sum("payments").alias("transaction_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("high").alias("high_count"),
        money_sum().alias("total_amount"),
    ).drop("session")
