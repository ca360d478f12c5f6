"""Running aggregates and row numbers without sorting all rows of a key in one task.

Rows are first range-partitioned into slices of roughly equal size. Windows are then computed per key and slice,
and the aggregates of earlier slices are joined in from a carry-over table with one row per key and slice. Keys
with few rows can stay unsliced and need no carry-over. The slice boundaries and the choice of keys to slice only
affect load balancing, never the result.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.seeded import RANDOM_BITS
from ledgerhound.session import get_shuffle_partitions
from ledgerhound.sources.scratch import materialize

SLICE = "_slice"

# Nonzero only in slices where all rows are tied. These rows need no ordering and can be distributed arbitrarily.
SALT = "_salt"

# Sentinel slice ID for rows whose key is not sliced.
UNSALTED = -1

_MIN_SLICES = 32
_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 20

# A key large enough to fill a slice has a 1 in 60,000 chance of being sampled fewer times than this.
_HOT_KEY_SAMPLE_THRESHOLD = 5


def _get_slice_count(df: DataFrame, min_tasks: int = 1) -> int:
    return min(
        max(get_shuffle_partitions(df.sparkSession), min_tasks, _MIN_SLICES),
        _MAX_SLICES,
    )


def slice_by_quantiles(
    df: DataFrame,
    position_col: str,
    salt_col: str | None = None,
    per: str | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Slice rows on a non-null integer ``position_col``, using the quantiles of a fixed-size sample as boundaries.

    A single position that fills several slices is salted with a hash of ``salt_col``. If ``per`` is set, only its
    hot keys in the sample are sliced; it must be one of the keys passed to ``with_running_aggregates``.
    ``min_tasks`` should match the value passed to that function, since more tasks need smaller slices.
    """
    num_slices = _get_slice_count(df, min_tasks)
    fraction = min(num_slices * _SAMPLES_PER_SLICE / max(df.count(), 1), 1.0)
    key = F.xxhash64(per) if per else F.lit(0)
    sample = df.select(position_col, key).sample(fraction, seed=0).collect()
    bound_counts = Counter(
        sorted(value for value, _ in sample)[:: max(len(sample) // num_slices, 1)]
        or [0]
    )
    # Boundaries are compared as doubles, which only distinguish consecutive integers up to 2 ** 53.
    hot_positions = [
        bound
        for bound, count in bound_counts.items()
        if salt_col and count > 1 and abs(bound) < 2**53
    ]
    splits = sorted(
        {
            -inf,
            inf,
            *map(float, bound_counts),
            *(bound + 1.0 for bound in hot_positions),
        }
    )
    salt = F.lit(0)
    if hot_positions:
        salt = F.when(
            F.col(position_col).isin(hot_positions),
            F.pmod(F.hash(salt_col), num_slices) + 1,
        ).otherwise(salt)
    sliced_df = Bucketizer(
        splits=splits, inputCol=position_col, outputCol=SLICE
    ).transform(df)
    if not per:
        return sliced_df.withColumn(SALT, salt)
    key_counts = Counter(key_hash for _, key_hash in sample)
    is_hot_key = key.isin(
        [
            key_hash
            for key_hash, count in key_counts.items()
            if count >= _HOT_KEY_SAMPLE_THRESHOLD
        ]
    )
    return sliced_df.withColumns(
        {
            SLICE: F.when(is_hot_key, F.col(SLICE)).otherwise(UNSALTED),
            SALT: F.when(is_hot_key, salt).otherwise(0),
        }
    )


def slice_by_uniform_position(df: DataFrame, position_col: str) -> DataFrame:
    """Slice rows on a seeded random ``position_col``. Its distribution is uniform, so no data has to be read."""
    width = 2**RANDOM_BITS // _get_slice_count(df) + 1
    return df.selectExpr(
        "*", f"`{position_col}` DIV {width} AS {SLICE}", f"0 AS {SALT}"
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    sums_by: Mapping[str, Mapping[str, Column]] | None = None,
    strict: bool = False,
    keep_slices: bool = False,
    min_tasks: int = 1,
) -> DataFrame:
    """Add running sums and maxima per key, including the current row and its ties. Rows with null keys are dropped.

    ``order_cols`` must start with the position column used for slicing. With ``strict``, that must be the only
    order column, and the current row and its ties are excluded. An empty sum is 0 and an empty maximum is null.

    ``sums_by`` maps additional non-null columns to sums partitioned by the keys and that column. These need no
    extra shuffle as long as their carry-over tables are small enough to broadcast.
    With ``keep_slices``, the caller can add windows over the keys, ``SLICE`` and ``SALT`` in the same shuffle.
    That shuffle uses ``min_tasks`` partitions if the session's shuffle partition count is lower.
    """
    needs_repartition = min_tasks > get_shuffle_partitions(sliced_df.sparkSession)
    if needs_repartition:
        # Joins and windows normalize double-typed keys, which would shuffle the repartitioned rows again.
        sliced_df = sliced_df.withColumn(SLICE, F.col(SLICE).cast("int"))
    measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
    measures += [(name, F.max, value) for name, value in (maxima or {}).items()]
    df = keyed_df = sliced_df.dropna(subset=list(keys))
    subtotals = {}
    for column, group_sums in (sums_by or {}).items():
        group_measures = [(name, F.sum, value) for name, value in group_sums.items()]
        carry_df, exprs = _build_carry_and_measures(
            keyed_df, [*keys, column], order_cols, group_measures, strict
        )
        df = df.join(materialize(carry_df), [*keys, column, SLICE, SALT], "left")
        subtotals |= exprs
    if needs_repartition:
        df = df.repartition(min_tasks, *keys, SLICE, SALT)
    carry_df, totals = _build_carry_and_measures(
        keyed_df, keys, order_cols, measures, strict
    )
    df = df.join(carry_df, [*keys, SLICE, SALT], "left").withColumns(totals)
    if subtotals:
        df = df.withColumns(subtotals)
    df = df.drop(*(f"_{name}" for name in totals | subtotals))
    return df if keep_slices else df.drop(SLICE, SALT)


def _build_carry_and_measures(
    keyed_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[tuple[str, Callable[[Column], Column], Column]],
    strict: bool,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the per-slice carry-over table and the running aggregate expressions to apply after joining it."""
    group_cols = [*keys, SLICE, SALT]
    is_salted = F.col(SALT) > 0
    start = Window.unboundedPreceding
    end = -1 if strict else Window.currentRow
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    prior_slices = slice_window.rangeBetween(start, -1)
    running_slices = slice_window.rangeBetween(start, end)
    row_window = (
        Window.partitionBy(*group_cols).orderBy(*order_cols).rangeBetween(start, end)
    )

    carry_exprs, exprs = {}, {}
    for name, agg_fn, value in measures:
        merged = agg_fn(agg_fn(value))
        carry_exprs[f"_{name}"] = F.when(
            is_salted, merged.over(running_slices)
        ).otherwise(merged.over(prior_slices))
        parts = F.col(f"_{name}"), F.when(~is_salted, agg_fn(value).over(row_window))
        exprs[name] = (
            F.greatest(*parts)
            if agg_fn is F.max
            else F.zeroifnull(parts[0]) + F.zeroifnull(parts[1])
        )
    sliced_df = keyed_df.where(F.col(SLICE) != UNSALTED)
    return (
        sliced_df.groupBy(*group_cols).agg(
            *(column.alias(name) for name, column in carry_exprs.items())
        ),
        exprs,
    )


def assign_row_numbers(
    sliced_df: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively from 0, and the row count. Only one count per slice is collected."""
    sizes = {
        int(slice_id): size
        for slice_id, size in sliced_df.groupBy(SLICE).count().collect()
    }
    offsets = list(
        accumulate(
            (sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[CAST({SLICE} AS int)]"
    )
    row_number = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order_cols))
    return (
        sliced_df.withColumn(output_col, offset + row_number - 1).drop(SLICE, SALT),
        offsets[-1],
    )
