"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which a freshly aggregated or deduplicated lookup table does not. Hot keys are salted here instead.
"""

import logging
import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cleanmart.operators.frames import quote_columns, small_frame, unique_column_name
from cleanmart.runtime.files import count_input_files, input_files, total_bytes
from cleanmart.runtime.session import task_slots

log = logging.getLogger(__name__)

# Maps each hot key (possibly None) to its number of salt buckets.
HotKeys = Mapping[Hashable, int]

# A key is hot if its row count exceeds the average rows per task, clamped to these bounds.
ROWS_PER_PIECE = 50_000
ALWAYS_HOT_ROWS = 2_000_000
TASKS_PER_SLOT = 2

SAMPLES_PER_SALT_BUCKET = 50
MAX_HOT_KEYS = 2_000
MAX_SALT_BUCKETS = 50_000

# Input this small is read by a single task anyway, so skew is not a concern.
SMALL_INPUT_BYTES = 4 << 20
SMALL_INPUT_FILES = 64

_HOT_KEY = "_hot_key"


def hot_keys(rows: DataFrame, key: Column | str) -> HotKeys:
    """Estimate from a sample which keys have too many rows for one task.

    The estimate only affects partitioning. A key that is missed, or that is not among the
    `MAX_HOT_KEYS` largest, is processed without salting and gives the same result.
    """
    return hot_keys_by_column(rows, [key])[0]


def hot_keys_by_column(rows: DataFrame, keys: Sequence[Column | str]) -> list[HotKeys]:
    """Compute `hot_keys` for several columns in a single scan."""
    hot = [{} for _ in keys]
    aliases = [f"key{index}" for index in range(len(keys))]
    if not keys or _is_small(rows):
        return hot
    fraction = min(1.0, SAMPLES_PER_SALT_BUCKET / ROWS_PER_PIECE)
    sample = rows.sample(fraction, seed=0).select(*keys).toDF(*aliases)
    index_exprs = (
        F.when(F.grouping(name) == 0, index) for index, name in enumerate(aliases)
    )
    key_counts = sample.groupingSets([[], *([name] for name in aliases)], *aliases).agg(
        F.coalesce(*index_exprs).alias("place"), (F.count("*") / fraction).alias("size")
    )
    candidates = key_counts.filter(F.col("size") > ROWS_PER_PIECE).orderBy(
        F.desc("size"), "place"
    )
    total_and_keys = candidates.take(1 + MAX_HOT_KEYS)
    for row in total_and_keys[1:]:
        rows_per_task = total_and_keys[0].size / (
            TASKS_PER_SLOT * task_slots(rows.sparkSession)
        )
        if row.size > min(rows_per_task, ALWAYS_HOT_ROWS):
            n_buckets = math.ceil(row.size / ROWS_PER_PIECE) * TASKS_PER_SLOT
            hot[row.place][row[row.place]] = min(n_buckets, MAX_SALT_BUCKETS)
    log.info("Found %d hot keys", sum(map(len, hot)))
    return hot


def is_hot(key: Column, hot: HotKeys) -> Column:
    """Return a non-null boolean column indicating whether `key` is a hot key."""
    non_null_keys = [value for value in hot if value is not None]
    if not non_null_keys:
        return key.isNull() & F.lit(None in hot)
    return F.coalesce(key.isin(non_null_keys), F.lit(None in hot))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table that has at most one row per `key`, salting hot keys.

    `how` is left, inner, semi or anti. Rows with a hot key are spread across salt buckets, and only
    the matching `lookup` row is replicated to each. Spark still broadcasts `lookup` if it is small
    enough.

    Hot key detection requires an extra scan of `rows`. If that is expensive, compute `hot` from the
    persisted upstream table and pass it in.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    joined = (
        _salted_join(rows, lookup, key, how, hot)
        if hot
        else rows.join(lookup, key, how)
    )
    return joined.select(
        *quote_columns(dict.fromkeys([*rows.columns, *joined.columns]))
    )


def remap_values(
    rows: DataFrame, column: str, mapping: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace values in `column` using an `(old, new)` mapping; unmapped values are unchanged."""
    joined = lookup_join(rows, mapping.toDF(column, "_replacement"), column, hot=hot)
    return joined.withColumn(column, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, hot: HotKeys
) -> DataFrame:
    salt_col, buckets_col, hot_key_col = (
        unique_column_name(rows, name) for name in ("_salt", "_pieces", _HOT_KEY)
    )
    schema = (
        StructType()
        .add(hot_key_col, rows.schema[key].dataType)
        .add(buckets_col, "integer")
    )
    # Safe to broadcast: at most `MAX_HOT_KEYS` rows, regardless of input size.
    bucket_counts = F.broadcast(small_frame(rows.sparkSession, schema, hot.items()))
    n_buckets = F.coalesce(buckets_col, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_buckets = df.join(
            bucket_counts, F.col(key).eqNullSafe(F.col(hot_key_col)), "left"
        )
        return with_buckets.select(*quote_columns(df.columns), salt.alias(salt_col))

    # Hash the first non-key column (usually an id) to spread distinct rows, and the partition id to
    # spread exact duplicates. Unlike a random salt, both are stable across task retries.
    hash_cols = quote_columns(name for name in rows.columns if name != key)[:1]
    salted_rows = add_salt(
        rows, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), n_buckets)
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_rows.join(replicated_lookup, [key, salt_col], how).drop(salt_col)


def _is_small(rows: DataFrame) -> bool:
    if not 0 < count_input_files(rows) <= SMALL_INPUT_FILES:
        return False
    return total_bytes(rows.sparkSession, input_files(rows)) <= SMALL_INPUT_BYTES
