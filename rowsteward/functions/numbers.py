"""Exact decimal arithmetic. Results are rounded once, with ties away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum scale that Spark retains in decimal division.
_MIN_QUOTIENT_SCALE = 6
# Digits of precision that Spark's decimal sum adds to its input type.
_SUM_EXTRA_PRECISION = 10


def exact_sum(column: str, precision: int, scale: int) -> Column:
    """Sum the non-null values, accumulating in ``decimal(precision, scale)``."""
    return F.sum(
        F.col(column).cast(f"decimal({precision - _SUM_EXTRA_PRECISION},{scale})")
    )


def rounded_ratio(amount: Column, count: Column, places: int = 2) -> Column:
    """Return ``amount / count`` rounded to ``places``, or null when the count is zero.

    Spark reduces a high-precision quotient to six decimal places, so double rounding would turn
    0.0049999 into 0.01. Subtracting the remainder first makes the division exact and preserves the
    digit that determines the rounding.
    """
    if not 0 <= places < _MIN_QUOTIENT_SCALE:
        raise ValueError(f"places must be from 0 to {_MIN_QUOTIENT_SCALE - 1}")
    divisor = F.nullif(count, F.lit(0))
    remainder = amount % (divisor * Decimal(1).scaleb(-places - 1))
    return F.round((amount - remainder) / divisor, places)


def rounded_mean(column: str, places: int = 2) -> Column:
    """Return the rounded mean of a decimal or integer column, or null if it has no non-null values.

    Nulls are ignored. Spark's ``avg`` adds only four digits to the input scale, and returns a
    double for integers. This division retains a scale of at least 16 for columns with up to 12
    integer digits.
    """
    count = F.nullif(F.count(column), F.lit(0)).cast("decimal(20,0)")
    return F.round(F.sum(column) / count, places)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, using a ``tinyint`` literal to avoid widening the input type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def approx_distinct_count(value: Column) -> Column:
    """Estimate the number of distinct non-null values with a 4096-entry Theta sketch.

    The count is exact up to 4096 values and has a standard error of 1.6% above that. Small groups
    use small sketches, and neither duplicates nor row order affect the estimate.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, 12))
