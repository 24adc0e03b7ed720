"""Numeric expressions for the rating scale, finite values and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, when

from starsift.functions.expressions import ColumnOrName, as_column

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5

# The last digits of a floating-point sum depend on summation order. Score comparisons and zero checks use this
# precision so that results do not depend on partitioning.
SCORE_DECIMALS = 9
SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


def on_scale(rating: ColumnOrName = "rating") -> Column:
    """Return true for a rating within the valid range, false for any other number or NaN, and null for null."""
    return as_column(rating).between(MIN_RATING, MAX_RATING)


def clip_to_scale(value: ColumnOrName) -> Column:
    """Clip a value to the valid rating range, preserving nulls."""
    value = as_column(value)
    return (
        when(value < MIN_RATING, MIN_RATING)
        .when(value > MAX_RATING, MAX_RATING)
        .otherwise(value)
    )


def finite(value: ColumnOrName) -> Column:
    """Cast a value to double, replacing NaN and infinity with null."""
    value = as_column(value).cast("double")
    return when(F.abs(value) < float("inf"), value)


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within ``SCORE_TOLERANCE`` of zero with zero, to absorb floating-point summation error."""
    value = as_column(value)
    return when(F.abs(value) <= SCORE_TOLERANCE, 0.0).otherwise(value)


def rmse(
    predicted: ColumnOrName = "prediction", actual: ColumnOrName = "rating"
) -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null, or null if there are none."""
    error = as_column(predicted) - as_column(actual)
    return sqrt(avg(error * error))
