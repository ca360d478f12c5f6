"""Skew-tolerant joins and deduplication by key."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most 2 ** 20 64-bit words. With ten million keys, the false positive rate is about 5%.
_ADDRESS_BITS = 20
_BITS_PER_KEY = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from their own shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the join key, before or after the join,
    silently disables this optimization. ``greatest(key, key)`` preserves the key's value but hides its
    partitioning from the planner. A side that turns out to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_exprs = {key: F.greatest(key, key) for key in keys}
    return (
        left.withColumns(key_exprs)
        .join(right.withColumns(key_exprs), keys, how)
        .withColumns(key_exprs)
    )


def mark_candidates(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to a large table, without shuffling it, to mark records whose keys may occur in ``rows``.

    The keys of ``rows`` are broadcast as a Bloom filter of bounded size, so false positives increase as it
    fills. Equal keys always get the same flag, regardless of the table.
    """
    if table.select(*keys).dtypes != rows.select(*keys).dtypes:
        # Equal values of different types hash differently.
        return table.withColumn(flag_col, F.lit(True))
    key_hash = F.xxhash64(*keys).alias("_hash")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    address_exprs = (
        f"shiftrightunsigned(_hash, {64 - _ADDRESS_BITS}) AS _word",
        f"{bitmask} AS _bits",
    )
    bloom_df = (
        rows.select(key_hash)
        .selectExpr(*address_exprs)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    probed_df = (
        table.select("*", key_hash)
        .selectExpr("*", *address_exprs)
        .join(F.broadcast(bloom_df), "_word", "left")
    )
    is_candidate = F.expr("(coalesce(_set, 0L) & _bits) = _bits")
    return probed_df.withColumn(flag_col, is_candidate).drop(
        "_hash", "_word", "_bits", "_set"
    )


def split_by_bloom_filter(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large table, without shuffling it, into possible matches for ``rows`` and definite non-matches."""
    marked_df = mark_candidates(table, rows, keys, "_passes")
    return marked_df.where("_passes").drop("_passes"), marked_df.where(
        "NOT _passes"
    ).drop("_passes")


def filter_join_candidates(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table for an inner join with ``rows``, without shuffling it. False positives may remain."""
    return split_by_bloom_filter(table, rows, keys)[0]


def sparse_join(
    table: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "left_anti"],
) -> DataFrame:
    """Left- or anti-join a large table in which few rows match. Most unmatched rows bypass the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(table, rows, keys)
    return candidates_df.join(rows, list(keys), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_by_keys(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to the records whose keys occur in ``rows``.

    An outer or anti join from a batch to a large table shuffles the table. Filtering first means the table is
    only scanned, even when the batch has too many keys to broadcast.
    """
    return skew_join(
        filter_join_candidates(table, rows, keys),
        rows.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def mark_key_exists(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` indicating whether each row's keys exist in ``table``, which must be unique on ``keys``."""
    lookup_df = table.select(*keys, F.lit(True).alias(flag_col))
    return skew_join(rows, lookup_df, keys, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], pick: str, order_col: str
) -> DataFrame:
    value_cols = ", ".join(
        f"`{column}`" for column in rows.columns if column not in keys
    )
    deduplicated_df = rows.groupBy(*keys).agg(
        F.expr(f"{pick}(struct({value_cols}), `{order_col}`)").alias("_row")
    )
    return deduplicated_df.select(
        *(column if column in keys else f"_row.{column}" for column in rows.columns)
    )


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, keys, "min_by", order_col)


def get_last_per_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` per key."""
    return _deduplicate_by_key(rows, keys, "max_by", order_col)
