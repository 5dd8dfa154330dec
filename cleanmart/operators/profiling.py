"""Exact column statistics for data profiling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.functions.numbers import finite_or_null, snap_to_zero
from cleanmart.operators.frames import (
    aggregate_to_rows,
    null_safe_key,
    small_frame,
    stack_columns,
)
from cleanmart.operators.numbering import RANGE_COLUMN, with_ranges
from cleanmart.operators.ranking import rank_by_count
from cleanmart.operators.skew import lookup_join
from cleanmart.runtime.scratch import stage

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and its total, non-null, null and distinct counts."""
    cells = _unpivot_cells(df)
    frequencies = cells.groupBy(*cells.columns).count()
    counts = frequencies.groupBy("position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("filled"), F.col("count"))).alias("n_filled"),
        F.count_if("filled").alias("n_distinct"),
    )
    column_metadata = ((position, *column) for position, column in enumerate(df.dtypes))
    schema = "position int, column_name string, data_type string"
    n_null = F.col("n_rows") - F.col("n_filled")
    return (
        small_frame(df.sparkSession, schema, column_metadata)
        .join(counts, "position", "left")
        .fillna(0)
        .select(
            "column_name",
            "data_type",
            "n_rows",
            "n_filled",
            n_null.alias("n_null"),
            F.bround(F.try_divide(100 * n_null, "n_rows"), 2).alias("null_pct"),
            "n_distinct",
        )
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column `position`, non-null flag `filled` and value.

    Columns of the same type share a value column. Counting these rows is three times as fast as
    counting the full-width rows Spark generates for a `count_distinct` on every column.
    """
    types = sorted({data_type for _, data_type in df.dtypes})
    fields = []
    for position, (name, column_type) in enumerate(df.dtypes):
        values = (
            F.col(name) if dtype == column_type else F.lit(None).cast(dtype)
            for dtype in types
        )
        fields += [F.lit(position), F.isnotnull(name), *values]
    names = ["position", "filled", *(f"value_{index}" for index in range(len(types)))]
    return df.select(F.stack(F.lit(len(df.columns)), *fields).alias(*names))


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `(column_name, value, n_rows, frequency_rank)` for every distinct non-null value."""
    values = stack_columns(df, {name: F.col(name).cast("string") for name in columns})
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    ranked = rank_by_count(counts, "n_rows", within=["column_name"])
    return ranked.select(*counts.columns, F.col("rank").alias("frequency_rank"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of the finite values."""
    finite_values = {
        name: finite_or_null(F.col(name).cast("double")) for name in columns
    }
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        for name, value in finite_values.items()
    )
    summary = aggregate_to_rows(df, column_stats)
    quartiles = exact_quantiles(stack_columns(df, finite_values), QUARTILES)
    return summary.join(quartiles, "column_name", "left").select(
        "column_name", "n_values", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def exact_quantiles(values: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute linearly interpolated quantiles of `(column_name, value)` rows, one column each.

    Spark's `percentile` collects all distinct values of a column in one task. This instead counts
    values per range and sorts only the few ranges that contain a quantile position.
    """
    histogram = stage(
        values.groupBy("column_name", "value").agg(F.count("*").alias("size"))
    )
    bucketed = with_ranges(histogram, "value")
    positions = {
        name: quantile * (F.col("total") - 1) for name, quantile in quantiles.items()
    }

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("size")

    def contains(index: Column) -> Column:
        return (index - F.col("start")).between(0, F.col("size") - 1)

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(contains(F.floor(position)), F.col("value")))
        upper = F.max(F.when(contains(F.ceil(position)), F.col("value")))
        return lower + (upper - lower) * (position - F.floor(position))

    # At most two ranges per column and quantile, so this is safe to broadcast.
    quantile_ranges = (
        bucketed.groupBy("column_name", RANGE_COLUMN)
        .agg(F.sum("size").alias("size"))
        .withColumn("start", count_preceding(["column_name"], RANGE_COLUMN))
        .withColumn("total", F.sum("size").over(Window.partitionBy("column_name")))
        .filter(
            reduce(
                or_,
                (
                    contains(F.floor(pos)) | contains(F.ceil(pos))
                    for pos in positions.values()
                ),
            )
        )
        .drop("size")
    )
    return (
        bucketed.join(F.broadcast(quantile_ranges), ["column_name", RANGE_COLUMN])
        .withColumn(
            "start",
            F.col("start") + count_preceding(["column_name", RANGE_COLUMN], "value"),
        )
        .groupBy("column_name", "total")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .drop("total")
    )


def correlate(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation of each feature with `target`.

    Returns `(*by, feature, n_pairs, correlation)`, using only rows where both values are finite.
    The correlation is null if either side is constant.
    """
    finite_values = {
        name: finite_or_null(F.col(name).cast("double")) for name in (*features, target)
    }
    pairs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.when(finite_values[target].isNotNull(), finite_values[name]).alias("_x"),
            F.when(finite_values[name].isNotNull(), finite_values[target]).alias("_y"),
        )
        for name in features
    )
    both_vary = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    corr = finite_or_null(
        F.try_divide(F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop("_y"))
    )
    clamped = corr / F.greatest(F.abs(corr), F.lit(1.0))
    return (
        df.select(*by, F.inline(F.array(*pairs)))
        .groupBy(*by, "feature")
        .agg(
            F.count("_x").alias("n_pairs"),
            F.when(both_vary, snap_to_zero(clamped)).alias("correlation"),
        )
    )


def fill_with_mean(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Impute null, NaN and infinite values with the group mean, and flag them in `was_missing`.

    Null group keys form their own group. Without `by`, the mean of the whole column is used. Only
    rows with a missing value are joined; the others are never shuffled.
    """
    value = finite_or_null(F.col(column).cast("double"))
    group_key = null_safe_key(by).alias("_group")
    means = df.groupBy(*by).agg(F.avg(value).alias(column)).select(group_key, column)
    missing = df.filter(value.isNull()).select("*", group_key).drop(column)
    imputed = lookup_join(missing, means, "_group").select(
        *df.columns, F.lit(True).alias("was_missing")
    )
    return (
        df.filter(value.isNotNull())
        .withColumn("was_missing", F.lit(False))
        .unionByName(imputed)
    )
