"""Run the streaming pipelines over stored tables in micro-batches and return their final results.

Each job is a backfill: it reads its input table as a stream and checkpoints progress in `output`,
so rerunning with the same `output` resumes from the checkpoint and processes new input. For live
input, pass your own stream to the `start` method of the pipelines in `cleanmart.streaming`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cleanmart.retail.feeds import FEEDS
from cleanmart.retail.rules import DEFAULT_RUN_TIME, shop_rules
from cleanmart.sources.inputs import Inputs, read_input
from cleanmart.sources.landing import LandingFolder
from cleanmart.sources.store import Store
from cleanmart.streaming.backfill import backfill, backfill_files
from cleanmart.streaming.music import GenreRegionListens, MonthlyListens
from cleanmart.streaming.shop import (
    RowValidation,
    CustomerKeys,
    FileIngestion,
    OrderQuality,
    PaymentMatching,
)


def stream_clean_events(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate incoming events, maintaining a clean table that converges to the batch job's output.

    Duplicates are dropped no matter how late they arrive. A conflicting record for an event ID
    retracts the original, and both are quarantined.
    """
    pipeline = RowValidation(
        Store(spark, output), shop_rules(run_time)["events"], FEEDS["events"].schema
    )
    return backfill(pipeline, data, "shop_events")


def stream_payment_files(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    landing: str | None = None,
) -> DataFrame:
    """Ingest each payment file exactly once, and count its valid and invalid records.

    If `landing` is set, each run processes the files added there since the previous run.
    """
    pipeline = FileIngestion(
        Store(spark, output), FEEDS["payments"], shop_rules(run_time)["payments"]
    )
    if landing:
        return pipeline.catch_up(LandingFolder(spark, landing).watch())
    return backfill_files(pipeline, read_input(spark, data, "source_files"), "payments")


def stream_order_quality(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Monitor the validation failure rate of incoming orders per order date.

    Every row is counted and validated independently, so duplicate IDs are not failures here. Orders
    without a parseable timestamp form a separate group.
    """
    pipeline = OrderQuality(Store(spark, output), run_time)
    return backfill(pipeline, data, "shop_orders")


def stream_customer_keys(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Assign a stable surrogate key to each incoming customer.

    The first valid row for an ID is inserted into `dim_customer` with the next available key, and
    later rows never update it. `n_rows` counts all valid rows for the ID.
    """
    pipeline = CustomerKeys(Store(spark, output), run_time)
    return backfill(pipeline, data, "shop_customers")


def stream_match_payments(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Match incoming payments to incoming orders, buffering each payment until its order arrives.

    A payment that arrives before its order is stored in `held_payments` and emitted no matter how
    late the order arrives. Neither stream is validated.
    """
    return backfill(
        PaymentMatching(Store(spark, output)), data, "shop_payments", "shop_orders"
    )


def stream_monthly_listens(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly play counts. Late plays count toward their event-time month."""
    return backfill(MonthlyListens(Store(spark, output)), data, "listening_logs")


def stream_genre_region_listens(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Incrementally update play counts per genre and region, using the song catalogue's genres."""
    pipeline = GenreRegionListens(
        Store(spark, output), read_input(spark, data, "songs")
    )
    return backfill(pipeline, data, "listening_logs")
