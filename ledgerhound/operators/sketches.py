"""Approximate queries using sketches whose size is independent of the number of transactions."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.ratios import rate_at_least
from ledgerhound.functions.times import week_start
from ledgerhound.primitives.keyed import skew_join

_MERGE_GROUPS = 256

# A Bloom filter word and its index take 16 bytes. Five devices per word keep the false positive rate under 1%.
_DEVICES_PER_WORD = 5
_BITS_PER_DEVICE = 6


def build_weekly_customer_sketches(
    alerts: DataFrame, transactions: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Return each week's exact ``alert_count`` and a HyperLogLog ``sketch`` of its alerted customers.

    At the default size, a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    dated_alerts = alerts.where("created_at IS NOT NULL")
    return (
        dated_alerts.join(
            transactions.where("customer_id IS NOT NULL"), "transaction_id"
        )
        .groupBy(week_start("created_at").alias("week_start"))
        .agg(
            F.count("*").alias("alert_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), log2_buckets).alias("sketch"),
        )
    )


def estimate_weekly_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per week and per trailing four-week window, using only the weekly sketches."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 3)) AS age")
    weekly_estimates = exploded.groupBy(
        F.expr("date_add(week_start, 7 * age) AS week_start")
    ).agg(
        F.expr("max(alert_count) FILTER (WHERE age = 0) AS alert_count"),
        F.expr(
            "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS customers_week"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_4_weeks"),
    )
    return weekly_estimates.where("alert_count IS NOT NULL")


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive amounts per merchant, within ``rank_error``."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], ceil(1 / rank_error))
    return (
        transactions.where("amount > 0")
        .groupBy("merchant")
        .agg(F.count("*").alias("transaction_count"), quantiles.alias("q"))
        .selectExpr(
            "merchant", "transaction_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_flagged_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find customers, devices and merchants that each account for at least ``min_share`` of flagged transactions.

    Builds fixed-size frequent-items sketches in a single scan. They never undercount, so there are no false
    negatives, and they overcount by at most ``error`` times the number of flagged transactions.
    """
    max_items_tracked = ceil(3.5 / error)
    top_k = ceil(1 / (min_share - error))
    dimensions = ["customer_id", "device_id", "merchant"]
    unpivoted = transactions.where("is_flagged").unpivot(
        [], dimensions, "dimension", "value"
    )
    # Merge in two stages so that no single task receives the sketches of all input partitions.
    grouped = unpivoted.withColumn(
        "group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("dimension", "group")
    partial_sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_sketches.selectExpr(
            "dimension", "rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(F.isnotnull("item") & rate_at_least("count", "rows", min_share))
        .selectExpr("dimension", "item AS value", "count AS estimated_count")
    )


def _get_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("device_id"), num_words)


def _build_device_bitmask() -> Column:
    positions = [
        f"int(shiftright(xxhash64('bits', device_id), {6 * i}) & 63)"
        for i in range(_BITS_PER_DEVICE)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def build_device_watchlist(devices: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of distinct device ids as a ``word, bits, words`` table that exposes no ids.

    All bits for a device fall in one 64-bit word (Putze, Sanders and Singler, 2007). Building the filter is
    therefore an aggregation and probing it an equi-join, so it never has to fit on one machine.
    """
    num_words = max(ceil(devices.count() / _DEVICES_PER_WORD), 64)
    bloom_filter = devices.groupBy(_get_word_index(num_words).alias("word")).agg(
        F.bit_or(_build_device_bitmask()).alias("bits")
    )
    return bloom_filter.withColumn("words", F.lit(num_words).cast("bigint"))


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose ``device_id`` matches the watchlist, with no false negatives and under 1% false positives."""
    size_row = watchlist.select("words").first()
    indexed = df.where("device_id IS NOT NULL").withColumn(
        "word", _get_word_index(size_row[0] if size_row else 1)
    )
    joined = skew_join(indexed, watchlist, "word").withColumn(
        "wanted", _build_device_bitmask()
    )
    return joined.where("bits & wanted = wanted").select(*df.columns)
