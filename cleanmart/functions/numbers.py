"""Guards for floating-point columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def snap_to_zero(value: Column, tolerance: float = 1e-6) -> Column:
    """Set values within `tolerance` of zero to 0.0, removing floating-point cancellation error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)
