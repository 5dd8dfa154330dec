"""Rank rows by count and select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(
    counts: DataFrame, count_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `rank` and `percent_rank` by descending `count_column`; ties get the same values.

    Only the histogram of the counts is sorted, never the rows. Counts that sum to N have at most
    sqrt(2N) distinct values (1.4 million for a trillion), so the histogram is safe to window and
    broadcast. The bound is per group, so `within` must name non-null, low-cardinality columns.
    """
    histogram = counts.groupBy(*within, count_column).agg(F.count("*").alias("_tied"))
    window = Window.partitionBy(*within)
    n_preceding = F.sum("_tied").over(window.orderBy(F.desc(count_column))) - F.col(
        "_tied"
    )
    n_others = F.greatest(F.sum("_tied").over(window) - 1, F.lit(1))
    ranks = histogram.select(
        *within,
        count_column,
        (n_preceding + 1).alias("rank"),
        (n_preceding / n_others).alias("percent_rank")
    )
    return counts.join(F.broadcast(ranks), [*within, count_column])


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in a new `place` column.

    Spark applies the limit in every task before the shuffle, so a large group is never sent to
    one task in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for `measure` descending, then `tie_breakers` ascending, nulls last."""
    return [F.desc(measure), *map(F.asc_nulls_last, tie_breakers)]
