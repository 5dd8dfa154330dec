"""End-to-end ETL and star schema tests: reruns, partitioning, SQL access and incremental loads."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cleanmart.plans import sales, warehousing
from cleanmart.plans.ingestion import check_source_files
from cleanmart.plans.sql import sql_for
from cleanmart.retail.feeds import FEEDS
from cleanmart.retail.warehouse import SCHEMAS, Warehouse
from cleanmart.runtime.scratch import stage
from cleanmart.sources.inputs import read_input, read_inputs
from cleanmart.sources.store import Store
from tests.support import assert_same_rows, physical_plan, query, stop

NEXT_DAY = datetime(2027, 1, 2)


@pytest.fixture(scope="module")
def loaded(spark, sample_data, tiny_data, tmp_path_factory) -> Store:
    """Return a store loaded with sample data after an ETL run on other data failed midway."""
    output = str(tmp_path_factory.mktemp("loaded"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "load_payments", stop)
        warehousing.retail_etl(spark, tiny_data, output)
    warehousing.retail_etl(spark, sample_data, output)
    return Store(spark, output)


@pytest.fixture(scope="module")
def delivered_tables(spark, sample_data, tmp_path_factory) -> str:
    """Write records from valid source files as Parquet shop tables and return their directory."""
    folder = tmp_path_factory.mktemp("delivered")
    files_df = read_input(spark, sample_data, "source_files")
    valid_df = (
        check_source_files(spark, sample_data)
        .filter("status = 'ok'")
        .select("file_path")
    )
    for name, feed in FEEDS.items():
        records_df = feed.read(files_df).join(valid_df, "file_path").drop("file_path")
        records_df.write.parquet(str(folder / f"shop_{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("table", SCHEMAS)
def test_rerun_after_failure_leaves_no_stale_rows(loaded, sample_data, table):
    assert_same_rows(Warehouse(loaded).read(table), query(sample_data, sql_for(table)))


@pytest.mark.parametrize(
    "table, statement",
    [
        ("raw_customers", "clean_customers"),
        ("raw_events", "surviving_events"),
        ("raw_payments", "surviving_payments"),
        ("orders_quarantine", "append_quarantine"),
        ("quality_summary", "quality_summary"),
        ("distinct_failures", "distinct_failures"),
        ("column_report", "before_after_report"),
    ],
)
def test_raw_quarantine_and_quality_tables_match_sql(
    loaded, sample_data, table, statement
):
    stored_df = loaded.table(table).read().drop("run_time", "failed_checks")
    assert_same_rows(stored_df, query(sample_data, sql_for(statement)))


@pytest.mark.parametrize(
    "report, star_query",
    [
        (
            "monthly_revenue",
            """SELECT year, month, sum(total_amount)
            FROM fact_orders JOIN dim_date ON date_key = order_date_key GROUP BY year, month""",
        ),
        (
            "customers_without_orders",
            """SELECT customer_key, full_name FROM dim_customer
            WHERE customer_key NOT IN (SELECT customer_key FROM fact_orders)""",
        ),
    ],
    ids=["join", "subquery"],
)
def test_star_schema_queries_match_reports(
    spark, loaded, sample_data, report, star_query
):
    Warehouse(loaded).register_views()
    assert_same_rows(spark.sql(star_query), query(sample_data, sql_for(report)))


@pytest.mark.parametrize(
    "report",
    [
        sales.top_customers,
        sales.popular_products,
        sales.customers_without_orders,
        sales.revenue_breakdown,
        sales.event_activity,
        sales.reconcile_payments,
    ],
)
def test_reports_run_on_etl_output(spark, loaded, sample_data, report):
    assert_same_rows(
        report(spark, loaded.path), query(sample_data, sql_for(report.__name__))
    )


def test_read_period_prunes_month_partitions(loaded, capsys):
    warehouse = Warehouse(loaded)
    period_df = warehouse.read_period(
        "fact_orders", date(2024, 2, 10), date(2024, 3, 5)
    )
    assert "PartitionFilters: [isnotnull(month_key" in physical_plan(period_df, capsys)
    all_orders_df = warehouse.read("fact_orders")
    assert_same_rows(
        period_df, all_orders_df.filter("order_date_key BETWEEN 20240210 AND 20240305")
    )


def test_audit_reports_only_actual_constraint_violations(
    spark, loaded, sample_data, output
):
    source = Warehouse(loaded)
    target = Warehouse(Store(spark, output))
    for name in SCHEMAS:
        target.store.table(name).replace(source.read(name))
    statuses_df = source.read("dim_order_status")
    corrupted_statuses_df = statuses_df.withColumn(
        "status_key", F.greatest("status_key", F.lit(2))
    )
    target.replace("dim_order_status", corrupted_statuses_df)

    n_orphans = source.read("fact_orders").filter("status_key = 1").count()
    assert_same_rows(
        warehousing.audit_warehouse(spark, sample_data, output).filter(
            "n_violations > 0"
        ),
        [
            ("dim_order_status", "status_key", "unique", 2),
            ("fact_orders", "status_key", "exists in dim_order_status", n_orphans),
        ],
    )


def test_etl_from_files_matches_etl_from_tables(
    spark, sample_data, delivered_tables, output
):
    counts_df = warehousing.retail_etl_from_files(spark, sample_data, output)
    assert_same_rows(counts_df, query(delivered_tables, sql_for("retail_etl")))
    rejected_df = Store(spark, output).table("files_set_aside").read()
    assert {row.status for row in rejected_df.collect()} == {
        "empty",
        "broken",
        "missing_columns",
    }


def test_customer_insert_extends_keys_idempotently(
    spark, sample_data, delivered_tables, output
):
    stored = query(sample_data, sql_for("dim_customer"))
    existing_ids = {row[1] for row in stored}
    incoming = query(delivered_tables, sql_for("clean_customers"))
    new_rows = sorted(row for row in incoming if row[0] not in existing_ids)
    assert 0 < len(new_rows) < len(incoming)
    expected = stored + [
        (key, *row, NEXT_DAY) for key, row in enumerate(new_rows, len(stored) + 1)
    ]
    for _ in range(2):
        assert_same_rows(
            warehousing.insert_new_customers(spark, sample_data, output), expected
        )


def test_product_upsert_keeps_keys_and_is_idempotent(
    spark, sample_data, delivered_tables, output
):
    expected = {
        row[1]: (*row, "unchanged")
        for row in query(sample_data, sql_for("dim_product"))
    }
    for *values, is_active in sorted(
        query(delivered_tables, sql_for("clean_products"))
    ):
        product = (*values, int(is_active))
        existing = expected.get(values[0])
        if existing is None:
            expected[values[0]] = (len(expected) + 1, *product, NEXT_DAY, "inserted")
        elif existing[1:-2] != product:
            expected[values[0]] = (existing[0], *product, NEXT_DAY, "updated")
    assert {row[-1] for row in expected.values()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(
        warehousing.upsert_products(spark, sample_data, output), expected.values()
    )

    rerun_df = warehousing.upsert_products(
        spark, sample_data, output, datetime(2027, 1, 3)
    )
    assert_same_rows(rerun_df, [(*row[:-1], "unchanged") for row in expected.values()])


def test_incremental_load_appends_facts_after_full_load(spark, tiny_data, output):
    table_names = "shop_customers", "shop_products", "shop_orders"
    initial_inputs = dict(zip(table_names, read_inputs(spark, tiny_data, *table_names)))
    initial_inputs["shop_customers"] = initial_inputs["shop_customers"].filter(
        "customer_id % 2 = 0"
    )
    initial_rows = warehousing.fact_orders(spark, initial_inputs, output).collect()

    result_df = warehousing.append_fact_orders(spark, tiny_data, output)
    assert_same_rows(
        result_df.filter("load_number IS NULL").drop("load_number"), initial_rows
    )
    n_orders = len(query(tiny_data, sql_for("fact_orders")))
    assert 0 < len(initial_rows) < n_orders
    assert sorted(row.order_key for row in result_df.collect()) == list(
        range(1, n_orders + 1)
    )


def test_incremental_order_load_is_idempotent(spark, tiny_data, output):
    warehousing.append_fact_orders(spark, tiny_data, output)
    rerun_df = warehousing.append_fact_orders(spark, tiny_data, output)
    assert_same_rows(rerun_df, query(tiny_data, sql_for("append_fact_orders")))


def test_large_fact_partitions_are_written_by_key_assignment_task(
    spark, output, monkeypatch
):
    monkeypatch.setattr("cleanmart.retail.warehouse.MIN_ROWS_PER_FILE", 100)
    events_df = spark.range(1, 1_001).selectExpr(
        "2 * id AS event_id",
        "id AS customer_key",
        "id AS product_key",
        "'view' AS event_type",
        "make_timestamp_ntz(2024, if(id % 50 = 0, 2, 1), 1 + id % 28, 0, 0, 0) AS event_timestamp",
    )
    warehouse = Warehouse(Store(spark, output))
    keys = warehouse.load_events(stage(events_df)).select(
        "event_key", "event_id", "customer_key"
    )
    assert_same_rows(keys, [(n, 2 * n, n) for n in range(1, 1_001)])

    # Each of the two range partitions writes a January file; the few February rows share one file.
    months = [
        path.split("/")[-2] for path in warehouse.read("fact_events").inputFiles()
    ]
    assert sorted(months) == [
        "month_key=202401",
        "month_key=202401",
        "month_key=202402",
    ]
