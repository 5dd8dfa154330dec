"""Jobs that build the star schema, in full or per table, and load it incrementally.

Every job writes its tables to `output` and returns a result read back from there. A row is loaded
only if it passes validation and the customer, product or order it references is also loaded.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.operators.components import connected_components
from cleanmart.operators.frames import small_frame
from cleanmart.operators.skew import lookup_join, remap_values
from cleanmart.quality import validate
from cleanmart.retail.feeds import FEEDS, Delivery, load_source_files, open_landing
from cleanmart.retail.increment import (
    IncrementalLoad,
    incremental_quarantine,
    has_full_load,
)
from cleanmart.retail.load import LOADED_TABLES, RetailLoad, row_counts, write_metrics
from cleanmart.retail.reports import period_reports
from cleanmart.retail.rules import DEFAULT_RUN_TIME, SOURCES, shop_rules
from cleanmart.retail.shop import Shop
from cleanmart.retail.warehouse import (
    DIMENSION_BY_SOURCE,
    MONTH_KEY,
    Warehouse,
    calendar_keys,
    date_dimension,
    dimension_rows,
    status_dimension,
    time_dimension,
    unkeyed_facts,
)
from cleanmart.runtime.parallel import map_concurrently, run_concurrently
from cleanmart.runtime.scratch import scratch_folder, stage, temporary_stages
from cleanmart.runtime.session import counting_session
from cleanmart.sources.inputs import Inputs, read_input
from cleanmart.sources.landing import LandingFolder
from cleanmart.sources.publishing import Publication
from cleanmart.sources.store import Store

# Incremental loads are assumed to run one day after the full load, unless `run_time` is given.
UPDATE_DELAY = timedelta(days=1)
DEFAULT_UPDATE_TIME = DEFAULT_RUN_TIME + UPDATE_DELAY


@temporary_stages()
def retail_etl(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    min_clean_pct: float = 0.0,
) -> DataFrame:
    """Run a full load of the five sources into raw tables, quarantine tables and the star schema.

    Each distinct input row is written to `raw_<source>` or `<source>_quarantine`. Validation
    results go to `quality_summary`, `distinct_failures` and `column_report`. Returns the row count
    of each raw, quarantine and warehouse table.

    Readers see the previous load until this one completes. To stop a bad export from emptying the
    warehouse, the load fails if less than `min_clean_pct` of a source is valid, or if a source is
    missing and the threshold is above 0. An interrupted load can be rerun.
    """
    return RetailLoad(
        Shop(spark, data, run_time), Store(spark, output), min_clean_pct
    ).run()


@temporary_stages()
def retail_etl_from_files(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    landing: str | None = None,
    min_clean_pct: float = 0.0,
) -> DataFrame:
    """Run a full load from a landing folder of CSV, JSON, XML and workbook files.

    Files that are empty, corrupt or missing a column are skipped entirely and listed in the
    `files_set_aside` table. If `landing` is omitted, the folder is restored from `source_files`.
    """
    store = Store(spark, output)
    batch = Delivery(open_landing(spark, data, landing).files())
    write_metrics(store, "files_set_aside", batch.set_aside(), run_time)
    return RetailLoad(
        Shop(spark, batch.shop_tables(), run_time), store, min_clean_pct
    ).run()


@temporary_stages()
def load_flat_folder(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    landing: str | None = None,
    min_clean_pct: float = 0.0,
) -> DataFrame:
    """Run a full load from a flat landing folder and report record counts per file.

    The feed is the file name up to the first underscore or dot, as in `orders.json` and
    `orders_12.json`; `feed` is null for unrecognised names. Returns the `file_counts` table, with
    each file's status and its loaded, rejected and orphaned record counts, including duplicates.
    If `landing` is omitted, the folder is restored from `inbox_files`.
    """
    if landing:
        folder = LandingFolder(spark, landing)
    else:
        folder = LandingFolder.restore(read_input(spark, data, "inbox_files"))
    store = Store(spark, output)
    batch = Delivery(folder.files())
    load = RetailLoad(Shop(spark, batch.shop_tables(), run_time), store, min_clean_pct)
    load.run()
    return write_metrics(store, "file_counts", batch.fates(load.verdicts), run_time)


def publish_warehouse(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    landing: str | None = None,
    publish_to: str | None = None,
) -> DataFrame:
    """Load and publish from the source tables, then reload from the landing files and republish.

    This shows the cutover from table exports to files as downstream consumers see it: all 18 tables
    stay available at `<publish_to>/<table>`, quarantines as CSV and the rest as Parquet, and the
    first load is cleaned up. Returns each table's published `row_count` for `run_number` 1 and 2.
    Use the `publish` command to publish existing output without running a load.
    """
    store = Store(spark, output)
    publication = Publication(
        store, publish_to or scratch_folder(spark, "published").path
    )
    read_table = partial(publication.read, reader=counting_session(spark))
    counts = []
    for run_number, job in enumerate(
        [retail_etl, partial(retail_etl_from_files, landing=landing)], 1
    ):
        job(spark, data, store.path, run_time)
        publication.publish(LOADED_TABLES, without=[MONTH_KEY])
        published = dict(
            zip(LOADED_TABLES, map_concurrently(spark, read_table, LOADED_TABLES))
        )
        counts += [(run_number, *row) for row in row_counts(spark, published).collect()]
    return small_frame(
        spark, "run_number int, table_name string, row_count bigint", counts
    )


@temporary_stages()
def retail_etl_increment(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_UPDATE_TIME,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally load a batch of files into the raw tables and the star schema.

    A record may reference an existing parent or one in the same batch. Records whose id already
    exists are skipped, so the load is idempotent. Rejected and orphaned rows accumulate in
    `new_<source>_quarantine`. Orphans, including those from the full load, are retried with every
    batch. Skipped files are listed in `new_files_set_aside`.

    Files are read from `landing`, falling back to `source_files`. Runs `retail_etl` first if
    `output` has no full load. Returns each table's resulting `row_count` and `n_added`.
    """
    store = Store(spark, output)
    if not has_full_load(store):
        retail_etl(spark, data, store.path, run_time - UPDATE_DELAY)
    batch = Delivery(load_source_files(spark, data, landing))
    write_metrics(store, "new_files_set_aside", batch.set_aside(), run_time)
    return IncrementalLoad(Shop(spark, batch.shop_tables(), run_time), store).run()


@temporary_stages()
def rebuild_warehouse(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the five dimension and three fact tables, and return their row counts and key ranges.

    All eight tables are published together and registered as SQL views. Facts are partitioned by
    month so that date range queries can prune partitions.
    """
    warehouse = Warehouse(Store(spark, output))
    warehouse.rebuild(Shop(spark, data, run_time).staged, run_time)
    return warehouse.key_ranges()


def audit_warehouse(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Count violations of each unique and foreign key constraint of the warehouse in `output`.

    A fresh load has no violations, but tables updated individually can become inconsistent. Builds
    the warehouse first if it does not exist.
    """
    return _stored_warehouse(spark, data, output, run_time).audit()


def warehouse_period_reports(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 12, 31),
) -> DataFrame:
    """Return five sales reports for a date range, using only the star schema in `output`.

    `report` is top_customers, monthly_revenue, popular_products, top_buyers_last_order or
    customers_without_orders. `item_key` is a customer key, a product key or a month as yyyyMM.
    Only the month partitions in range are read. If any order in the range has no customer,
    customers_without_orders is empty, since that order could belong to any of them. Builds the
    warehouse first if it does not exist.
    """
    return period_reports(
        _stored_warehouse(spark, data, output, run_time), first_day, last_day
    )


def merge_warehouse_customers(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Deduplicate customers by connected component of `id_links` and reassign their facts.

    The row with the smallest customer id is retained with its surrogate key. Returns the retained
    customers with `new_id` (the component's smallest id), `n_merged` (the number of rows each
    represents), `n_orders` and `n_events`. The merge is idempotent. Raw tables are not modified, and
    later batches must use the retained ids. Builds the warehouse first if it does not exist.
    """
    warehouse, components = run_concurrently(
        spark,
        lambda: _stored_warehouse(spark, data, output, run_time),
        lambda: connected_components(read_input(spark, data, "id_links")),
    )
    customers = warehouse.read("dim_customer").select("customer_key", "customer_id")
    unresolved = customers.withColumn("new_id", F.col("customer_id"))
    # Customer ids are unique in the dimension, so there are no hot keys to skew the join.
    resolved = stage(remap_values(unresolved, "new_id", components, hot={}))
    survivor_key = F.min_by("customer_key", "customer_id").alias("kept_key")
    survivors = stage(
        resolved.groupBy("new_id").agg(survivor_key, F.count("*").alias("n_merged"))
    )
    key_map = lookup_join(resolved, survivors, "new_id").filter(
        F.col("customer_key") != F.col("kept_key")
    )
    warehouse.merge_customers(stage(key_map.select("customer_key", "kept_key")))

    result = warehouse.read("dim_customer").select(*customers.columns)
    result = result.join(
        survivors.withColumnRenamed("kept_key", "customer_key"), "customer_key"
    )
    for source in ("orders", "events"):
        counts = warehouse.read(f"fact_{source}").groupBy("customer_key").count()
        result = result.join(
            counts.toDF("customer_key", f"n_{source}"), "customer_key", "left"
        )
    return result.fillna(0, ["n_orders", "n_events"])


@temporary_stages()
def dim_customer(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the customer dimension, with surrogate keys assigned from 1 in customer id order."""
    return _build_dimension(
        Shop(spark, data, run_time), "customers", Store(spark, output)
    )


@temporary_stages()
def dim_product(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the product dimension, with surrogate keys assigned from 1 in product id order."""
    return _build_dimension(
        Shop(spark, data, run_time), "products", Store(spark, output)
    )


def dim_order_status(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the order status dimension from the statuses of valid orders."""
    statuses = status_dimension(Shop(spark, data, run_time).surviving("orders"))
    return Warehouse(Store(spark, output)).replace("dim_order_status", statuses)


@temporary_stages()
def dim_date(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the date dimension from the dates in valid events, orders and payments.

    This is not a full calendar. Facts reference it by `date_key`, an integer in yyyyMMdd format.
    """
    dates = date_dimension(
        calendar_keys(_fact_time_keys(Shop(spark, data, run_time)), "date")
    )
    return Warehouse(Store(spark, output)).replace("dim_date", dates)


@temporary_stages()
def dim_time(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the time dimension, at one-second grain, from the times in the three fact tables.

    `time_key` is an integer in HHmmss format, so 00:05:09 is 509.
    """
    times = time_dimension(
        calendar_keys(_fact_time_keys(Shop(spark, data, run_time)), "time")
    )
    return Warehouse(Store(spark, output)).replace("dim_time", times)


@temporary_stages()
def fact_orders(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the order fact table, including totals, and the three dimensions it references."""
    shop = Shop(spark, data, run_time)
    warehouse = Warehouse(Store(spark, output))
    with warehouse.store.publishing_together():
        dimension_keys = warehouse.load_dimensions(shop.staged, run_time)
        return warehouse.load_orders(shop.staged("orders", dimension_keys))


@temporary_stages()
def fact_events(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the event fact table and the two dimensions it references.

    `product_key` is null for an event without a product.
    """
    shop = Shop(spark, data, run_time)
    warehouse = Warehouse(Store(spark, output))
    with warehouse.store.publishing_together():
        dimension_keys = warehouse.load_dimensions(shop.staged, run_time)
        return warehouse.load_events(shop.staged("events", dimension_keys))


@temporary_stages()
def fact_payments(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the payment fact table for valid orders.

    Payments reference orders by the natural key `order_id`. An order may have multiple payments.
    """
    payments = Shop(spark, data, run_time).staged("payments")
    return Warehouse(Store(spark, output)).load_payments(payments)


@temporary_stages()
def insert_new_customers(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_UPDATE_TIME,
    landing: str | None = None,
) -> DataFrame:
    """Insert new customers into `dim_customer`, leaving existing rows and keys unchanged.

    Files are read from `landing`, falling back to `source_files`. Rejected rows go to
    `new_customers_quarantine`. Builds the dimension first if it does not exist in `output`.
    """
    store = Store(spark, output)
    incoming = _prepare_update(store, data, landing, "customers", run_time)
    return Warehouse(store).insert_absent("dim_customer", incoming)


def upsert_products(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_UPDATE_TIME,
    landing: str | None = None,
) -> DataFrame:
    """Upsert products from incoming workbooks into `dim_product`, preserving surrogate keys.

    Files are read from `landing`, falling back to `source_files`. Rejected rows go to
    `new_products_quarantine`. Builds the dimension first if it does not exist in `output`. Returns
    the dimension with each row's `outcome`: inserted, updated or unchanged.
    """
    store = Store(spark, output)
    incoming = _prepare_update(store, data, landing, "products", run_time)
    return Warehouse(store).upsert("dim_product", incoming)


@temporary_stages()
def append_fact_orders(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_load_before: date = date(2026, 7, 1),
    second_load_from: date = date(2026, 6, 1),
) -> DataFrame:
    """Load order facts in two overlapping batches, as when allowing for late-arriving data.

    Each load inserts only new orders, continues the surrogate key sequence, and tags the rows with
    its `load_number`. Loads are idempotent.
    """
    shop = Shop(spark, data, run_time)
    warehouse = Warehouse(Store(spark, output))
    stage_source = partial(shop.staged, ranged=False)
    dimension_keys = warehouse.load_dimensions(stage_source, run_time, extend=True)
    facts = warehouse.key_orders(stage_source("orders", dimension_keys))
    day = F.to_date("order_timestamp")
    for load_number, in_batch in enumerate(
        [day < first_load_before, day >= second_load_from], start=1
    ):
        batch = facts.filter(in_batch).withColumn("load_number", F.lit(load_number))
        warehouse.insert_absent("fact_orders", batch, extra_columns="load_number int")
    return warehouse.read("fact_orders")


@temporary_stages()
def _stored_warehouse(
    spark: SparkSession, data: Inputs, output: str | None, run_time: datetime
) -> Warehouse:
    warehouse = Warehouse(Store(spark, output))
    if not warehouse.exists():
        warehouse.rebuild(Shop(spark, data, run_time).staged, run_time)
    return warehouse


def _build_dimension(shop: Shop, source: str, store: Store) -> DataFrame:
    dimension_df = dimension_rows(shop.staged(source), shop.run_time)
    return Warehouse(store).replace(DIMENSION_BY_SOURCE[source], dimension_df)


def _fact_time_keys(shop: Shop) -> dict[str, DataFrame]:
    """Return the date and time keys of the three fact tables without assigning surrogate keys."""
    shop.prepare(*SOURCES)
    ids = map_concurrently(
        shop.spark, lambda name: stage(shop.surviving_ids(name)), DIMENSION_BY_SOURCE
    )
    parent_ids = dict(zip(DIMENSION_BY_SOURCE, ids))
    orders = stage(
        shop.surviving("orders", parent_ids).select("order_id", "order_timestamp")
    )
    events = shop.surviving("events", parent_ids)
    payments = shop.surviving("payments", {"orders": orders.select("order_id")})
    return unkeyed_facts({"orders": orders, "events": events, "payments": payments})


def _prepare_update(
    store: Store, data: Inputs, landing: str | None, source: str, run_time: datetime
) -> DataFrame:
    """Ensure the source's dimension exists and return the valid incoming rows for it."""

    def ensure_dimension() -> None:
        if not store.table(DIMENSION_BY_SOURCE[source]).exists():
            _build_dimension(
                Shop(store.spark, data, run_time - UPDATE_DELAY), source, store
            )

    def validate_batch() -> DataFrame:
        raw_df, _ = FEEDS[source].load(load_source_files(store.spark, data, landing))
        records = raw_df.drop("file_path")
        results = validate(records, shop_rules(run_time)[source]).staged()
        incremental_quarantine(store, source, records).accumulate(results)
        return dimension_rows(results.accepted(), run_time)

    _, incoming = run_concurrently(store.spark, ensure_dimension, validate_batch)
    return incoming
