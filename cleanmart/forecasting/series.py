"""Aggregate raw rows into monthly histories, and pack histories into one row per series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.functions.dates import month_index, month_start
from cleanmart.functions.numbers import finite_or_null

HORIZON = 12
MIN_MONTHS = 24

# Rows outside this year range are treated as invalid. This also caps a series at 3,600 months.
FIRST_YEAR, LAST_YEAR = 1900, 2199


def series_keys(history_df: DataFrame) -> list[str]:
    return [name for name in history_df.columns if name not in ("ds", "y")]


def build_monthly_history(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Average `value_col` by series, `year` and `month`. Dropped invalid rows may leave gaps."""
    return _aggregate_by_month(df, keys, value_col, F.avg(value_col).alias("y"))


def describe_gaps(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Summarize each series' date range, missing months and months with conflicting values."""
    months_df = _aggregate_by_month(
        df, keys, value_col, (F.min(value_col) < F.max(value_col)).alias("conflicting")
    )
    time_index = month_index(F.col("ds"))
    gap = (
        time_index - 1 - F.lag(time_index).over(Window.partitionBy(*keys).orderBy("ds"))
    )
    return (
        months_df.withColumn("gap", F.coalesce(gap, F.lit(0)))
        .groupBy(*keys)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").alias("n_months"),
            F.sum("gap").alias("n_missing"),
            F.max("gap").alias("longest_gap"),
            F.count_if("conflicting").alias("n_conflicting"),
        )
    )


def fill_gaps_with_zero(
    history_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Reindex each series to the months from `start` through `end`, filling gaps with zero.

    Intended for counts, where a missing row means zero. If `start` is None, each series starts at
    its own first month.
    """
    keys = series_keys(history_df)
    start_ds = F.lit(start) if start else F.array_min(F.map_keys("known"))
    month_range = _month_sequence(start_ds, F.lit(end).cast("date"))
    series_df = pack_series(history_df).select(
        *keys, F.map_from_entries("history").alias("known")
    )
    y = F.coalesce(F.try_element_at("known", F.col("ds")), F.lit(0.0))
    return series_df.withColumn("ds", F.explode(month_range)).select(
        *keys, "ds", y.alias("y")
    )


def months_after(ds: Column, horizon: int = HORIZON) -> Column:
    """Return the start dates of the `horizon` months after the month starting on `ds`."""
    return _month_sequence(F.add_months(ds, 1), F.add_months(ds, horizon))


def pack_series(history_df: DataFrame) -> DataFrame:
    """Collect each series into one row with a sorted `history` array of `(ds, y)` structs.

    A series has one entry per calendar month regardless of raw row count, so the array is small.
    """
    months = F.sort_array(F.collect_list(F.struct("ds", "y")))
    return history_df.groupBy(*series_keys(history_df)).agg(months.alias("history"))


def extended_history(horizon: int = HORIZON) -> Column:
    """Return the packed `history` array extended with future months, whose `y` is null."""
    null_y = F.lit(None).cast("double").alias("y")
    future = months_after(F.array_max("history.ds"), horizon)
    return F.concat(
        "history", F.transform(future, lambda ds: F.struct(ds.alias("ds"), null_y))
    )


def extend_with_future_months(
    history_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Append `horizon` months after each series' last month, flagged by `is_future`."""
    months_df = pack_series(history_df).select(
        *series_keys(history_df), F.inline(extended_history(horizon))
    )
    return months_df.withColumn("is_future", F.isnull("y"))


def _aggregate_by_month(
    df: DataFrame, keys: Sequence[str], value_col: str, agg_expr: Column
) -> DataFrame:
    """Return `(*keys, ds, agg_expr)` over rows with non-null keys, a valid month and a finite value."""
    year, month = F.col("year"), F.col("month")
    in_range_df = df.filter(year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12))
    valid_df = in_range_df.withColumn(
        value_col, finite_or_null(F.col(value_col).cast("double"))
    )
    for name in (*keys, value_col):
        valid_df = valid_df.filter(F.isnotnull(name))
    months_df = valid_df.groupBy(*keys, year, month).agg(agg_expr)
    return months_df.select(
        *keys, month_start(year, month).alias("ds"), months_df.columns[-1]
    )


def _month_sequence(first_ds: Column, last_ds: Column) -> Column:
    return F.sequence(first_ds, last_ds, F.expr("INTERVAL 1 MONTH"))
