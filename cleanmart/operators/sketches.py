"""Approximate aggregations for large tables. Each scans once and shuffles only small sketches."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.dates import month_key, month_label
from cleanmart.operators.frames import small_frame

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A large scan can produce a million partial sketches, too many for one task to merge, so they are
# pre-aggregated into this many groups.
MERGE_GROUPS = 1_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (`n_filled`) and its `approx_distinct` count."""
    approx_distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "approx_distinct"
    )
    estimates = _sketch_columns(df, df.columns, distinct_sketch, approx_distinct)
    column_names_df = small_frame(
        df.sparkSession, "column_name string", zip(df.columns)
    )
    return column_names_df.join(estimates, "column_name", "left").fillna(0)


def estimate_users_by_period(
    df: DataFrame, event_time: Column, user_col: str
) -> DataFrame:
    """Return exact `n_events` and estimated `approx_users` per month, per year and for `all`.

    Rows with a null timestamp or user are ignored. Yearly and overall estimates are rolled up from
    the monthly sketches.
    """
    monthly_sketches = (
        df.dropna(subset=user_col)
        .groupBy(month_key(event_time).alias("month"))
        .agg(
            F.count("*").alias("n_events"),
            distinct_sketch(F.col(user_col)).alias("users"),
        )
    )
    label = month_label(F.col("month"))
    periods = F.array(label, F.substring_index(label, "-", 1), F.lit("all"))
    return (
        monthly_sketches.select(
            "*", F.explode(F.when(label.isNotNull(), periods)).alias("period")
        )
        .groupBy("period")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return `n_values`, the exact min and max, and approximate quantiles for each group.

    `rank_error` bounds the relative rank error of each quantile.
    """
    estimates = F.percentile_approx(
        column, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(*by).agg(
        F.count(column).alias("n_values"),
        F.min(column).alias(f"min_{column}"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(column).alias(f"max_{column}"),
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find values that account for at least a `support` fraction of a column's non-null rows.

    All `columns` must have the same type. Returns `(column_name, value, n_filled, approx_rows)`.
    There are no false negatives, and no value with a frequency below `support / 2` is returned.
    """
    # A sketch tracking k items has a count error of at most 3.5 / k of the rows: under support / 4.
    max_tracked = F.lit(math.ceil(16 / support))
    max_returned = F.lit(math.ceil(2 / support))

    def build_top_k_sketch(value: Column) -> Column:
        return F.call_function("approx_top_k_accumulate", value, max_tracked)

    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, max_returned).alias(
        "top"
    )
    return (
        _sketch_columns(df, columns, build_top_k_sketch, top_k)
        .select(
            "column_name", "n_filled", F.inline("top").alias("value", "approx_rows")
        )
        .filter(
            F.isnotnull("value")
            & (F.col("approx_rows") >= 0.75 * support * F.col("n_filled"))
        )
        .select("column_name", "value", "n_filled", "approx_rows")
    )


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    sketch_fn: Callable[[Column], Column],
    merge_expr: Column,
) -> DataFrame:
    """Sketch all `columns` in one scan and return `(column_name, n_filled, <merge_expr>)`.

    `merge_expr` must be an aggregate expression over the column named `sketch`.
    """
    column_sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_filled"),
            sketch_fn(F.col(name)).alias("sketch"),
        )
        for name in columns
    )
    return (
        df.select(*columns)
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.array(*column_sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("n_filled").alias("n_filled"), merge_expr)
    )
