"""Data profiling jobs: exact statistics, plus low-cost approximations for the largest tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.parsing import to_double, to_time
from cleanmart.operators import profiling, sketches
from cleanmart.operators.duplicates import distinct_rows
from cleanmart.operators.frames import union_all
from cleanmart.quality.validation import null_placeholders
from cleanmart.retail.rules import SOURCES
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.sources.inputs import Inputs, read_input

LARGEST_TABLES = ("shop_orders", "shop_payments", "shop_events", "listening_logs")


def profile_sources(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile every column of the five sources after nullifying placeholders and deduplicating.

    The result has one row per column with its data type and exact null and distinct counts. Use it
    to decide which validation rules a source can satisfy.
    """

    def profile_source(source: str) -> DataFrame:
        deduplicated = distinct_rows(
            null_placeholders(read_input(spark, data, f"shop_{source}"))
        )
        return profiling.profile_columns(deduplicated).select(
            F.lit(source).alias("source"), "*"
        )

    return union_all(map_concurrently(spark, profile_source, SOURCES))


def value_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build complete, ranked frequency tables for event type, customer ID and event timestamp.

    Raw values are counted, which exposes misspellings and placeholders. Tied values have the same
    `frequency_rank`.
    """
    events = read_input(spark, data, "shop_events")
    return profiling.count_values(
        events, ["event_type", "customer_id", "event_timestamp"]
    )


def describe_numeric(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the numeric usage columns.

    Null, NaN and infinite values are excluded per column, and quartiles are interpolated.
    """
    usage = read_input(spark, data, "monthly_usage")
    return profiling.describe_columns(usage, ["year", "month", "c1", "cat1", "target"])


def correlation_matrix(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the per-series correlation of the indicator and the season code with monthly users.

    This shows whether either would be a useful forecasting feature. The correlation is null when a
    series has too few values or either variable is constant.
    """
    usage = read_input(spark, data, "monthly_usage").dropna(subset="series_id")
    return profiling.correlate(usage, ["c1", "cat1"], "target", by=["series_id"])


def impute_mean(spark: SparkSession, data: Inputs) -> DataFrame:
    """Impute missing indicator values with the mean of their series.

    All rows are kept, and `was_missing` flags the imputed ones. If a series has no indicator
    values, they remain missing.
    """
    usage = read_input(spark, data, "monthly_usage")
    return profiling.fill_with_mean(usage, "c1", by=["series_id"])


def profile_distinct_approx(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count values and estimate cardinality for each column of the largest tables.

    This needs a single scan and shuffles no input rows, whereas `profile_sources` shuffles every
    distinct value. Estimates are typically within 2%.
    """

    def profile_table(table: str) -> DataFrame:
        estimates = sketches.estimate_distinct(read_input(spark, data, table))
        return estimates.select(F.lit(table).alias("table_name"), "*")

    return union_all(map_concurrently(spark, profile_table, LARGEST_TABLES))


def amount_quartiles_approx(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate quantiles of all parseable payment amounts per currency, to review amount limits.

    Negative amounts and outliers are included. Each estimate is an observed amount with a rank
    error of at most 0.1% of the currency's payment count.
    """
    payments = read_input(spark, data, "shop_payments")
    amounts = payments.select("currency", to_double(F.col("amount")).alias("amount"))
    quantiles = {**profiling.QUARTILES, "p99": 0.99}
    estimates = sketches.estimate_quantiles(
        amounts, "amount", quantiles, by=["currency"]
    )
    return estimates.filter(F.col("n_values") > 0)


def frequent_values_approx(
    spark: SparkSession, data: Inputs, share: float = 0.001
) -> DataFrame:
    """Find the songs, customers and products that account for at least `share` of their log.

    These heavy hitters include popular items, bots and placeholder IDs. There are no false
    negatives, and values with a relative frequency below `share / 2` are never returned.
    """
    columns_by_table = {
        "listening_logs": ["song_id"],
        "shop_events": ["customer_id", "product_id"],
    }
    return union_all(
        sketches.estimate_frequent_values(
            read_input(spark, data, table), columns, share
        )
        for table, columns in columns_by_table.items()
    )


def monthly_users_approx(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the number of distinct active customers per month, per year and overall.

    A customer active in multiple months is counted once per year. `n_events` is exact.
    """
    events = read_input(spark, data, "shop_events")
    event_time = to_time(F.col("event_timestamp"))
    return sketches.estimate_users_by_period(events, event_time, "customer_id")
