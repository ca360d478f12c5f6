"""Exact rate comparisons that avoid floating-point rounding errors at the threshold."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_at_least(
    hit_count: str,
    row_count: str,
    factor: float,
    overall_hit_count: str = "1",
    overall_row_count: str = "1",
) -> Column:
    """Check whether ``hit_count / row_count >= factor * overall_hit_count / overall_row_count``.

    Counts are SQL expressions. The overall rate defaults to 1, which makes ``factor`` an absolute threshold.
    """
    ratio = Fraction(str(factor))
    return F.expr(
        f"CAST({hit_count} AS decimal(38,0)) * ({overall_row_count}) * {ratio.denominator} "
        f">= CAST({overall_hit_count} AS decimal(38,0)) * ({row_count}) * {ratio.numerator}"
    )
