"""Tiled self-joins and many-to-many joins for jobs that output pairs of rows sharing a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.primitives.keyed import skew_join
from ledgerhound.session import get_shuffle_partitions
from ledgerhound.sources.scratch import materialize


def generate_tiled_pairs(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_size: int = 500
) -> DataFrame:
    """Return every pair of members per key as structs ``a`` and ``b``, with the lower ``member_col`` in ``a``.

    Large groups are hashed into tiles of about ``tile_size`` members, and each pair of tiles gets its own join
    key. This distributes a group's pairs across the cluster without dropping any.
    """
    value_cols = [column for column in df.columns if column not in keys]
    group_sizes_df = df.groupBy(*keys).count().where("count > 1")
    tiles_df = group_sizes_df.select(
        *keys, F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    members_df = materialize(skew_join(df, tiles_df, keys))
    tile = F.pmod(F.xxhash64(member_col), "tiles")
    join_keys = [*keys, "low_tile", "high_tile"]

    low_df = members_df.select(
        *keys,
        tile.alias("low_tile"),
        F.explode(F.sequence(tile, F.col("tiles") - 1)).alias("high_tile"),
        F.struct(*value_cols).alias("low"),
    )
    high_df = members_df.select(
        *keys,
        F.explode(F.sequence(F.lit(0), tile)).alias("low_tile"),
        tile.alias("high_tile"),
        F.struct(*value_cols).alias("high"),
    )
    # Fix the partition count: the input is small relative to the output, and AQE would coalesce it by size.
    pairs_df = low_df.repartition(
        get_shuffle_partitions(df.sparkSession), *join_keys
    ).join(high_df, join_keys)
    is_ordered = F.col(f"low.{member_col}") < F.col(f"high.{member_col}")
    return pairs_df.where(
        is_ordered | (F.col("low_tile") != F.col("high_tile"))
    ).select(
        *keys,
        F.when(is_ordered, F.col("low")).otherwise(F.col("high")).alias("a"),
        F.when(is_ordered, F.col("high")).otherwise(F.col("low")).alias("b"),
    )


def tiled_join(
    df: DataFrame, members_df: DataFrame, key: str, member_col: str, tile_size: int = 32
) -> DataFrame:
    """Inner-join on ``key``, keeping tasks balanced even when a key has many rows on both sides.

    Spark splits a join by input size, which does not reflect many-to-many fan-out. Each key's members are hashed
    into tiles and its rows in ``df`` are replicated to every tile, limiting each copy to about ``tile_size`` matches.
    """
    tiles_df = members_df.groupBy(key).agg(
        F.ceil(F.count("*") / tile_size).alias("_tiles")
    )
    df, members_df = (
        skew_join(side, tiles_df.where("_tiles > 1"), key, "left")
        for side in (df, members_df)
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    df = df.withColumn("_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))).drop(
        "_tiles"
    )
    members_df = members_df.withColumn(
        "_tile", F.pmod(F.xxhash64(member_col), num_tiles)
    ).drop("_tiles")
    return skew_join(df, members_df, [key, "_tile"]).drop("_tile")
