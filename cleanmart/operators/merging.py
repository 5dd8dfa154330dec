"""Merge source records into a target table with surrogate keys. Existing keys never change.

The source must have one row per natural key, as validated rows do.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.numbering import number_rows
from cleanmart.runtime.parallel import run_concurrently
from cleanmart.runtime.scratch import stage


def find_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose `key` is not in `target`. `source` is read several times.

    An anti join alone would shuffle every target key. Instead, Parquet statistics skip target rows
    outside the source key range, and a semi join filters the rest without a shuffle whenever the
    source keys are small enough for Spark to broadcast.
    """
    min_key, max_key = source.agg(F.min(key), F.max(key)).first()
    keys_in_range = target.select(key).filter(F.col(key).between(min_key, max_key))
    return source.join(keys_in_range.join(source.select(key), key, "semi"), key, "anti")


def not_in(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter `df` with the semantics of SQL's `key NOT IN (SELECT key FROM other)`.

    Any null key in `other` makes the result empty, and rows with a null key are kept only if
    `other` is empty. Spark's own plan for `NOT IN` would broadcast `other` regardless of its size.
    """
    n_other_rows, n_non_null = other.agg(F.count("*"), F.count(key)).first()
    if not n_other_rows:
        return df
    candidates = df.filter(F.isnotnull(key) & F.lit(n_non_null == n_other_rows))
    return candidates.join(other.select(key), key, "anti").select(*df.columns)


def new_rows_with_surrogate_keys(
    target: DataFrame, source: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the source rows not in `target`, with surrogate keys continuing from its maximum."""

    def get_max_key() -> int:
        # Keys are unique and start at 1, so this filter only lets Parquet skip the earlier rows.
        latest_rows = target.filter(F.col(surrogate_key) >= target.count())
        return latest_rows.agg(F.max(surrogate_key)).first()[0] or 0

    max_key, new_rows = run_concurrently(
        target.sparkSession,
        get_max_key,
        lambda: stage(find_new_rows(target, source, natural_key)),
    )
    return number_rows(new_rows, natural_key, surrogate_key, max_key + 1)


def upsert(
    target: DataFrame,
    source: DataFrame,
    natural_key: str,
    surrogate_key: str,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the merged table, with an `outcome` of inserted, updated or unchanged per row.

    A source row replaces the target row only if they differ in one of `compare_columns`, so a load
    timestamp outside those columns is updated only on a real change. No rows are deleted.
    """
    value_columns = [name for name in source.columns if name != natural_key]
    updates = source.select(natural_key, F.struct(*value_columns).alias("_offer"))
    source_values = F.struct(*(f"_offer.{name}" for name in compare_columns))
    is_changed = F.col("_offer").isNotNull() & (
        source_values != F.struct(*compare_columns)
    )
    existing_rows = target.join(updates, natural_key, "left").select(
        surrogate_key,
        natural_key,
        *(
            F.when(is_changed, F.col(f"_offer.{c}")).otherwise(F.col(c)).alias(c)
            for c in value_columns
        ),
        F.when(is_changed, "updated").otherwise("unchanged").alias("outcome"),
    )
    new_rows = new_rows_with_surrogate_keys(target, source, natural_key, surrogate_key)
    merged = existing_rows.unionByName(
        new_rows.withColumn("outcome", F.lit("inserted"))
    )
    return merged.select(*target.columns, "outcome")
