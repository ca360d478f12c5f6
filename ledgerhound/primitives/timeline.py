"""Short lookback windows and sessionization, partitioned by key and time block.

Positions and spans are integers, usually microseconds. Keys must be non-null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.primitives.keyed import skew_join

_BLOCK = "_block"
_SPANS_PER_BLOCK = 4


def floor_to_block(position: Column | str, width: int) -> Column:
    """Round ``position`` down to a multiple of ``width``."""
    position = F.col(position) if isinstance(position, str) else position
    return position - F.pmod(position, width)


class LookbackWindow:
    """Partition rows into overlapping time blocks so that all lookbacks of up to ``span`` share one shuffle.

    Each row is assigned to its own block and replicated to the next if it is within that block's lookback range.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], position_col: str, span: int
    ):
        width = max(span, 1) * _SPANS_PER_BLOCK
        row_block = floor_to_block(position_col, width)
        end_block = floor_to_block(F.col(position_col) + span, width)
        blocks = F.when(row_block == end_block, F.array(row_block)).otherwise(
            F.array(row_block, end_block)
        )
        self._rows = rows.withColumn(_BLOCK, F.explode(blocks))
        self._is_original = F.col(_BLOCK) == row_block
        self._blocks = Window.partitionBy(*keys, _BLOCK)
        self._position = position_col

    def total(self, value: Column, span: int) -> Column:
        """Return the rolling sum of ``value`` per key over the trailing ``span``, with both bounds inclusive.

        Spark recomputes a sliding frame for each row, which takes quadratic time in a burst of events.
        Subtracting two cumulative sums takes linear time.
        """
        window = self._blocks.orderBy(self._position)
        cumulative, expired = (
            window.rangeBetween(Window.unboundedPreceding, end)
            for end in (0, -span - 1)
        )
        return F.sum(value).over(cumulative) - F.coalesce(
            F.sum(value).over(expired), F.lit(0)
        )

    def previous(self, value: Column, *tie_breakers: str) -> Column:
        """Return the last non-null ``value`` before the current row. It may be older than the lookback span."""
        window = self._blocks.orderBy(self._position, *tie_breakers).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last(value, ignorenulls=True).over(window)

    def rows_with(self, columns: Mapping[str, Column]) -> DataFrame:
        """Return the original rows with added ``columns`` built from ``total`` and ``previous`` expressions."""
        return (
            self._rows.withColumns(dict(columns)).where(self._is_original).drop(_BLOCK)
        )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    span: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums per key over the trailing ``span``, with both bounds inclusive."""
    lookback = LookbackWindow(rows, keys, position_col, span)
    return lookback.rows_with(
        {name: lookback.total(value, span) for name, value in sums.items()}
    )


def find_successors_within_span(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    span: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return rows within ``span`` of their key's previous row, with that row's ``columns`` in a ``previous`` struct.

    ``order_cols`` is the position column followed by any tie-breakers.
    """
    position_col, *tie_breakers = order_cols
    lookback = LookbackWindow(rows, keys, position_col, span)
    lagged_df = lookback.rows_with(
        {"previous": lookback.previous(F.struct(position_col, *columns), *tie_breakers)}
    )
    return lagged_df.where(
        F.col(position_col) - F.col(f"previous.{position_col}") <= span
    )


def sessionize(
    rows: DataFrame, keys: Sequence[str], start_col: str, end_col: str, pause: int
) -> DataFrame:
    """Add ``session``, the start position of each row's session. A gap of at least ``pause`` ends a session.

    Each row's interval, ``start_col`` to ``end_col``, must lie within one block of width ``pause``. A session
    gap cannot fit inside such a block, so only one summary row per block has to be sorted.
    """
    rows = rows.withColumn(_BLOCK, floor_to_block(start_col, pause))
    blocks_df = rows.groupBy(*keys, _BLOCK).agg(
        F.min(start_col).alias("_first"), F.max(end_col).alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy(_BLOCK)
    is_same_session = F.col("_first") - F.lag("_last").over(window) < pause
    starts_df = blocks_df.withColumn(
        "_opened", F.when(is_same_session, None).otherwise(F.col("_first"))
    )
    sessions_df = starts_df.select(
        *keys, _BLOCK, F.max("_opened").over(window).alias("session")
    )
    return skew_join(rows, sessions_df, [*keys, _BLOCK]).drop(_BLOCK)
