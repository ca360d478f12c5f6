"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` and ``uuid()`` depend on partitioning, so a task retry or job restart can produce different
values. Hashing the key gives each row the same value on every run. Each caller salts the hash with its
own ``purpose``, so values generated for different purposes are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANDOM_BITS = 60


def _digest(label: str, keys: tuple[Column | str, ...]) -> Column:
    return F.md5(F.concat_ws(":", F.lit(label), *keys))


def draw(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed integer of ``RANDOM_BITS`` bits."""
    hex_digits = F.substring(_digest(f"{seed}:{purpose}", keys), 1, RANDOM_BITS // 4)
    return F.conv(hex_digits, 16, 10).cast("bigint")


def seeded_hex_token(
    seed: int, purpose: str, *keys: Column | str, width: int
) -> Column:
    """Return a deterministic token of ``width`` uppercase hexadecimal digits."""
    if not 1 <= width <= 32:
        raise ValueError(f"a token has 1 to 32 digits, not {width}")
    return F.upper(F.substring(_digest(f"{seed}:{purpose}", keys), 1, width))


def derived_uuid(purpose: str, *keys: Column | str) -> Column:
    """Return a deterministic ID formatted as a name-based (version 3) UUID."""
    return F.regexp_replace(
        _digest(purpose, keys), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
