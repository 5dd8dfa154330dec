"""Data quality reports on the source data. Only the last two check foreign keys."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.operators.duplicates import describe_duplicate_keys
from cleanmart.operators.frames import union_all
from cleanmart.quality import Verdicts, missing_parents
from cleanmart.quality.validation import null_placeholders
from cleanmart.retail.load import write_metrics
from cleanmart.retail.losses import losses_by_root_cause
from cleanmart.retail.rules import DEFAULT_RUN_TIME, SOURCES
from cleanmart.retail.shop import Shop
from cleanmart.runtime.parallel import map_concurrently
from cleanmart.sources.inputs import Inputs, read_inputs
from cleanmart.sources.store import Store

# Foreign keys between source tables, as (child table, column, parent table, parent column).
DELIVERED_FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_orders", "product_id", "shop_products", "product_id"),
    ("shop_events", "customer_id", "shop_customers", "customer_id"),
    ("shop_events", "product_id", "shop_products", "product_id"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
    ("listening_logs", "song_id", "songs", "song_id"),
    ("song_artists", "song_id", "songs", "song_id"),
    ("song_artists", "artist_id", "artists", "artist_id"),
    ("songs", "album_artist_id", "artists", "artist_id"),
)


def quality_summary(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Count input, distinct, accepted and rejected rows per source, and write the metrics.

    Returns one row per source, as a first check on a new batch. A row is counted once regardless of
    how many rules it fails, and `is_valid` is true if no rows were rejected.
    """
    summary = _union_source_reports(Shop(spark, data, run_time), Verdicts.summary)
    return write_metrics(Store(spark, output), "quality_summary", summary, run_time)


def failure_cases(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List every failed check for each rejected row, with the original value.

    Source owners can use this to fix individual records. `check_name` is type, not_null, unique,
    range, allowed, length or pattern. A null or unparseable value fails no further checks.
    """
    return _union_source_reports(Shop(spark, data, run_time), Verdicts.failure_cases)


def distinct_failures(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count failures by column, rule and distinct invalid value.

    A frequent value, such as a new status code, suggests an upstream export change or an outdated
    rule rather than typos.
    """
    return _union_source_reports(
        Shop(spark, data, run_time), Verdicts.distinct_failures
    )


def rule_scorecard(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the rows that fail each rule, and the rows that fail only that rule.

    Shows which upstream fix would recover the most rows, and which rules never fail.
    """
    return _union_source_reports(Shop(spark, data, run_time), Verdicts.check_counts)


def before_after_report(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each column's type and null count before and after validation.

    Shows which columns have values nulled by normalisation and which nulls remain in the clean
    rows. "Before" counts distinct rows, with contacts normalised and timestamps parsed.
    """
    return _union_source_reports(Shop(spark, data, run_time), Verdicts.column_report)


def repeated_keys(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find duplicate keys in each source, and the columns in which their rows conflict.

    A key with one version has only harmless exact duplicates. With multiple versions, validation
    rejects all of them, and `differing` lists the conflicting columns.
    """
    shop = Shop(spark, data)

    def report_duplicates(source: str) -> DataFrame:
        df = null_placeholders(shop.delivered(source))
        duplicates = describe_duplicate_keys(df, shop.rules[source].read_key(df))
        return duplicates.select(F.lit(source).alias("source"), "*")

    return union_all(map_concurrently(spark, report_duplicates, SOURCES))


def fk_violations(spark: SparkSession, data: Inputs) -> DataFrame:
    """List foreign key values with no matching parent row, before any cleaning.

    Covers the shop and music tables, with one row per foreign key and `missing_id`. These parents
    are absent from the source data; `fk_cascade` also counts parents that were rejected.
    """
    names = {
        name
        for child, _, parent, _ in DELIVERED_FOREIGN_KEYS
        for name in (child, parent)
    }
    tables = dict(zip(names, read_inputs(spark, data, *names)))
    return union_all(
        missing_parents(
            tables[child], fk_column, tables[parent].select(parent_column)
        ).select(
            F.lit(child).alias("child_table"), F.lit(fk_column).alias("fk_column"), "*"
        )
        for child, fk_column, parent, parent_column in DELIVERED_FOREIGN_KEYS
    )


def cascade_impact(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the clean orders, events and payments dropped as orphans, by root cause.

    Rejecting a few customers can cascade to far more orders and payments. Each dropped row is
    counted once, under the `root_source` where the cascade started and the `reason` at that source.
    """
    return losses_by_root_cause(Shop(spark, data, run_time))


def _union_source_reports(
    shop: Shop, report: Callable[[Verdicts], DataFrame]
) -> DataFrame:
    reports = map_concurrently(
        shop.spark, lambda source: report(shop.verdicts(source)), SOURCES
    )
    return union_all(reports)
