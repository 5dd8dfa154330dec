"""Number rows in key order without shuffling them into a single partition.

The key space is split into ranges of roughly equal size. Each range is numbered in its own task,
offset by the row count of all earlier ranges. The range boundaries are literals in the plan, so a
retried task produces the same numbers.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cleanmart.operators.frames import array_literal
from cleanmart.operators.skew import lookup_join
from cleanmart.runtime.scratch import stage
from cleanmart.runtime.session import task_slots

RANGE_COLUMN = "_range"

# Use one range per task slot, as long as the rows per range stay within these bounds.
MIN_ROWS_PER_RANGE = 10_000
MAX_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 50_000

# The sample only sets the range boundaries. It is capped because it is collected to the driver.
SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000


def with_ranges(rows: DataFrame, key: str, n_rows: int | None = None) -> DataFrame:
    """Add `RANGE_COLUMN`, the zero-based index of each row's key range, in ascending key order.

    The key must be numeric or a string. Nulls go to range 0. Pass `n_rows` to skip the row count.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    boundaries = _range_boundaries(rows, key, n_rows)
    key_type = rows.schema[key].dataType

    # Binary search over the boundaries, unrolled into one projection per step to allow codegen.
    bucketed = rows.withColumn(RANGE_COLUMN, F.lit(0))
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        midpoints = array_literal(boundaries[step - 1 :: 2 * step], ArrayType(key_type))
        upper_half = F.when(
            F.get(midpoints, F.col(RANGE_COLUMN)) <= F.col(key), 1
        ).otherwise(0)
        bucketed = bucketed.withColumn(
            RANGE_COLUMN, 2 * F.col(RANGE_COLUMN) + upper_half
        )
    return bucketed


def number_rows(
    rows: DataFrame,
    order_by: str,
    name: str,
    start: int = 1,
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Prepend a column `name` of consecutive row numbers from `start`, by ascending `order_by`.

    `order_by` must be unique. That column is read several times, so pass a stored or staged table.
    Ranges already assigned on it by `with_ranges` are reused, and each range ends up in one
    partition. If the row count of each range is known, pass it as `sizes` to save a scan.
    """
    bucketed = rows if RANGE_COLUMN in rows.columns else with_ranges(rows, order_by)
    if sizes is None:
        sizes = dict(bucketed.groupBy(RANGE_COLUMN).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = list(accumulate(ordered_sizes, initial=start - 1))
    position = F.row_number().over(Window.partitionBy(RANGE_COLUMN).orderBy(order_by))
    row_number = (
        F.get(array_literal(offsets, "array<bigint>"), F.col(RANGE_COLUMN)) + position
    )
    return bucketed.repartitionById(len(offsets), RANGE_COLUMN).select(
        row_number.alias(name), *rows.columns
    )


def number_groups(rows: DataFrame, key: str, name: str, start: int = 0) -> DataFrame:
    """Add a column `name` that numbers the distinct values of `key` in order; null stays null."""
    distinct_keys = stage(rows.select(key).dropna().distinct())
    return lookup_join(rows, number_rows(distinct_keys, key, name, start), key).select(
        *rows.columns, name
    )


def _range_boundaries(rows: DataFrame, key: str, n_rows: int) -> list:
    """Return the lower bound of every range except the first, in ascending order."""
    usable_slots = min(task_slots(rows.sparkSession), n_rows // MIN_ROWS_PER_RANGE)
    n_ranges = min(max(2, usable_slots, n_rows // MAX_ROWS_PER_RANGE), MAX_RANGES)
    fraction = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES, n_rows) / max(n_rows, 1)
    sample = sorted(
        row[0] for row in rows.select(key).dropna().sample(fraction, seed=0).collect()
    )
    return [
        sample[len(sample) * index // n_ranges]
        for index in range(1, n_ranges)
        if sample
    ]
