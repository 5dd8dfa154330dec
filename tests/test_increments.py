"""Tests for incremental loads after a full load. All shop data and files are synthetic."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cleanmart.plans import cleaning, sales, warehousing
from cleanmart.quality import TooManyRejects
from cleanmart.retail.feeds import FEEDS
from cleanmart.retail.warehouse import Warehouse
from cleanmart.sources.store import Store
from tests.support import assert_same_rows, frame, stop

STORED = {
    "customers": [
        (20, "Boris", None, None, None, None),
        (30, "Vera", None, None, None, None),
    ],
    "products": [(1, "Lamp", "Home", "5", "EUR", "yes")],
    "orders": [(100, 20, 1, "1", "5", "EUR", "2026-01-05 10:00:00", "shipped")],
    "payments": [],
    "events": [("7", 20, "login", "2026-01-05 10:00:00", None)],
}

INCREMENTAL_ORDERS = [
    (100, 30, 1, 9, 5, "EUR", "2026-09-09 09:09:09", "shipped"),
    (50, 10, 1, 2, 5, "EUR", "2026-02-01 10:00:00", "cancelled"),
    (50, 10, 1, 2, 5, "EUR", "2026-02-01 10:00:00", "cancelled"),
    (51, 11, 1, 2, 5, "EUR", "2026-02-02 10:00:00", "shipped"),
    (None, None, None, None, None, None, None, None),
]
CUSTOMER_HEADER = "customer_id,full_name,email,phone,city,created_at\n"
DELIVERY = {
    "customers/a.csv": f"{CUSTOMER_HEADER}10,anna\n11,x\n20,Renamed\n5,Dina\n",
    "orders/a.json": json.dumps(
        [dict(zip(FEEDS["orders"].columns, o)) for o in INCREMENTAL_ORDERS]
    ),
    "payments/a.csv": (
        "payment_id^order_id^payment_method^amount^currency^payment_timestamp\n"
        "1^100^card^5^EUR^2026-02-01\n2^50^card^10^EUR^2026-02-01\n3^51^card^10^EUR^2026-03-03\n"
    ),
    "events/cut_off.xml": "<events><event>",
}


def shop_tables(spark, **overrides: list[tuple]) -> dict:
    records = {**STORED, **overrides}
    return {
        f"shop_{name}": frame(spark, FEEDS[name].schema, records[name])
        for name in FEEDS
    }


def published_folders(spark, output: str) -> dict[str, list[str]]:
    return {table.name: table.folders() for table in Store(spark, output).tables()}


@pytest.fixture(scope="module")
def full_load(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("full_load"))
    warehousing.retail_etl(spark, shop_tables(spark), output_dir, min_clean_pct=100)
    return output_dir


@pytest.fixture
def loaded(full_load, output) -> str:
    return shutil.copytree(full_load, output)


def deliver(landing_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_text(text)
    return str(landing_dir)


def added_rows(counts: list) -> dict[str, int]:
    return {row.table_name: row.n_added for row in counts if row.n_added}


def test_incremental_load_is_idempotent_and_reprocesses_orphans(
    spark, loaded, tmp_path
):
    landing = deliver(tmp_path / "monday", DELIVERY)
    counts = warehousing.retail_etl_increment(
        spark, {}, loaded, landing=landing
    ).collect()
    assert added_rows(counts) == {
        "raw_customers": 2,
        "raw_orders": 1,
        "raw_payments": 2,
        "dim_customer": 2,
        "dim_order_status": 1,
        "dim_date": 1,
        "dim_time": 1,
        "fact_orders": 1,
        "fact_payments": 2,
    }
    rerun_df = warehousing.retail_etl_increment(spark, {}, loaded, landing=landing)
    assert_same_rows(rerun_df, [(name, row_count, 0) for name, row_count, _ in counts])

    store = Store(spark, loaded)
    warehouse = Warehouse(store)
    assert_same_rows(
        warehouse.read("fact_orders"),
        [
            (1, 100, 1, 1, 1, 1, 5.0, 5.0, "EUR", 20260105, 100000),
            (2, 50, 4, 1, 2, 2, 5.0, 10.0, "EUR", 20260201, 100000),
        ],
    )
    assert warehouse.audit().filter("n_violations > 0").collect() == []
    assert_same_rows(
        sales.top_customers(spark, loaded), [(10, "Anna", 10.0), (20, "Boris", 5.0)]
    )
    assert_same_rows(
        sales.customers_without_orders(spark, loaded), [(2, "Vera"), (3, "Dina")]
    )

    def read_first_column(table: str) -> set:
        return {row[0] for row in store.table(table).read().collect()}

    assert read_first_column("new_customers_quarantine") == {11}
    assert read_first_column("new_orders_quarantine") == {51, None}
    assert read_first_column("new_payments_quarantine") == {3}
    assert read_first_column("new_files_set_aside") == {"cut_off.xml"}

    landing = deliver(
        tmp_path / "tuesday", {"customers/b.csv": f"{CUSTOMER_HEADER}11,Xenia\n"}
    )
    counts = warehousing.retail_etl_increment(
        spark, {}, loaded, landing=landing
    ).collect()
    assert added_rows(counts) == {
        "raw_customers": 1,
        "raw_orders": 1,
        "raw_payments": 1,
        "dim_customer": 1,
        "dim_date": 2,
        "fact_orders": 1,
        "fact_payments": 1,
    }
    assert read_first_column("new_orders_quarantine") == {None}
    assert read_first_column("new_payments_quarantine") == set()
    assert store.table("new_customers_quarantine").read().count() == 1


def test_interrupted_load_leaves_published_tables_unchanged(spark, loaded, monkeypatch):
    before = published_folders(spark, loaded)
    monkeypatch.setattr(Warehouse, "load_facts", stop)
    with pytest.raises(InterruptedError):
        warehousing.retail_etl(spark, shop_tables(spark, customers=[]), loaded)
    assert published_folders(spark, loaded) == before


def test_load_below_quality_threshold_does_not_overwrite_warehouse(spark, loaded):
    before = published_folders(spark, loaded)
    blank_name_rows = [(row[0], "", *row[2:]) for row in STORED["customers"]]
    with pytest.raises(TooManyRejects, match="0.00% of the customers"):
        warehousing.retail_etl(
            spark,
            shop_tables(spark, customers=blank_name_rows),
            loaded,
            min_clean_pct=50,
        )
    assert published_folders(spark, loaded) == before


def test_missing_landing_directory_does_not_overwrite_warehouse(
    spark, loaded, tmp_path
):
    before = published_folders(spark, loaded)
    missing_dir = str(tmp_path / "lnading")
    with pytest.raises(TooManyRejects, match="No customers"):
        warehousing.retail_etl_from_files(
            spark, {}, loaded, landing=missing_dir, min_clean_pct=60
        )
    assert published_folders(spark, loaded).items() >= before.items()


def test_jobs_sharing_output_keep_each_row_loaded_or_quarantined(
    spark, output, tmp_path
):
    def make_order(order_id, customer_id=20, price="5", time="2026-01-05 10:00:00"):
        return order_id, customer_id, 1, "1", price, "EUR", time, "shipped"

    orders = [
        make_order(100),
        make_order(101, 21),
        make_order(102, 20, "5,5"),
        make_order(103, time="never"),
    ]
    orders.append(make_order(104, 21, "7,5", "05.01.2026"))
    payments = [(1 + n, 100 + n, "card", "5", "EUR", "2026-01-06") for n in range(5)]
    data = shop_tables(spark, orders=orders, payments=payments)

    def assert_loaded(*indices: int) -> None:
        def read_indices(table: str) -> list[int]:
            df = Store(spark, output).table(table).read()
            return sorted(row.order_id - 100 for row in df.collect())

        for source in ("orders", "payments"):
            assert (
                read_indices(f"raw_{source}")
                == read_indices(f"fact_{source}")
                == list(indices)
            )
            assert read_indices(f"{source}_quarantine") == [
                n for n in range(5) if n not in indices
            ]

    warehousing.retail_etl(spark, data, output)
    for job in (
        cleaning.clean_orders,
        cleaning.custom_checks,
        cleaning.append_quarantine,
    ):
        job(spark, data, output)
    assert_loaded(0)
    replayed_df = cleaning.replay_quarantine(spark, data, output)
    assert_same_rows(
        replayed_df.select("order_id", "unit_price"), [(102, 5.5), (104, 7.5)]
    )
    assert_loaded(0, 2)
    warehousing.append_fact_orders(spark, data, output)
    assert_loaded(0, 2)
    landing = deliver(
        tmp_path / "monday", {"customers.csv": f"{CUSTOMER_HEADER}21,Xenia\n"}
    )
    warehousing.retail_etl_increment(spark, {}, output, landing=landing)
    assert_loaded(0, 1, 2, 4)
    assert (
        warehousing.audit_warehouse(spark, {}, output)
        .filter("n_violations > 0")
        .isEmpty()
    )


def test_date_dimension_is_extended_from_new_facts_only(spark, loaded, tmp_path):
    warehouse = Warehouse(Store(spark, loaded))
    warehouse.replace("dim_date", warehouse.read("dim_date").limit(0))
    warehousing.retail_etl_increment(
        spark, {}, loaded, landing=deliver(tmp_path / "in", DELIVERY)
    )
    assert_same_rows(warehouse.read("dim_date").select("date_key"), [(20260201,)])


def test_flat_folder_load_reconciles_record_counts(spark, tiny_data, output, tmp_path):
    inbox_df = spark.read.parquet(f"{tiny_data}/inbox_files.parquet")
    (workbook,) = (
        inbox_df.filter("file_path = 'products.xlsx'").select("content").first()
    )
    event = "<event_id>{}</event_id><customer_id>{}</customer_id><event_type>login</event_type>"
    event = f"<event>{event}<event_timestamp>2026-01-05</event_timestamp><product_id/></event>"
    text_files = {
        "customers.csv": f"{CUSTOMER_HEADER}10,anna\n10,anna\n11,x\n12,Vera\n",
        "customers_2 (1).csv": f"{CUSTOMER_HEADER}12,Other\n,Nobody\n",
        "orders.json": "[",
        "payments.csv": DELIVERY["payments/a.csv"],
        "events.xml": f'<all xmlns="urn:x">{event.format("07", 10)}{event.format(8, 11)}</all>',
        "Events.xml": "<events/>",
        "ordersheet.json": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in {"products.xlsx": workbook, **text_files}.items():
        (tmp_path / "in" / name).write_bytes(
            content if name not in text_files else content.encode()
        )

    result = warehousing.load_flat_folder(
        spark, {}, output, landing=str(tmp_path / "in")
    ).collect()
    assert_same_rows(
        [row for row in result if row.feed != "products"],
        [
            ("customers.csv", "customers", "ok", 4, 2, 2, 0),
            ("customers_2 (1).csv", "customers", "ok", 2, 0, 2, 0),
            ("orders.json", "orders", "broken", 0, 0, 0, 0),
            ("payments.csv", "payments", "ok", 3, 0, 0, 3),
            ("events.xml", "events", "ok", 2, 1, 0, 1),
            ("Events.xml", None, "broken", 0, 0, 0, 0),
            ("ordersheet.json", None, "empty", 0, 0, 0, 0),
        ],
    )
    (product_counts,) = (row for row in result if row.feed == "products")
    assert (
        0
        < product_counts.n_loaded
        == product_counts.n_records - product_counts.n_rejected
    )


def test_quarantine_replay_loads_raw_tables_without_star_schema(spark, output):
    repairable_order = (101, 20, 1, "1", "5,5", "EUR", "2026-01-05 10:00:00", "shipped")
    data = shop_tables(spark, orders=[*STORED["orders"], repairable_order])
    data = {name: df.withColumn("origin", F.lit("export")) for name, df in data.items()}
    cleaning.fk_cascade(spark, data, output)
    for _ in range(2):
        cleaning.replay_quarantine(spark, {}, output)
    store = Store(spark, output)
    loaded_df = store.table("raw_orders").read().select("order_id", "origin")
    assert_same_rows(loaded_df, [(100, "export"), (101, "export")])
    assert (
        store.table("orders_quarantine").read().isEmpty()
        and not Warehouse(store).exists()
    )
