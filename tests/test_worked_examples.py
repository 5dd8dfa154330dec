"""Tests that compare job output on small synthetic datasets with hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cleanmart.plans import (
    auditing,
    cleaning,
    forecasts,
    identity,
    listening,
    sales,
    warehousing,
)
from cleanmart.quality import validate_each
from cleanmart.retail.feeds import FEEDS
from cleanmart.retail.rules import shop_rules
from cleanmart.retail.warehouse import Warehouse
from cleanmart.sources.store import Store, Table
from tests.support import assert_same_rows, frame, stop

JANUARY = datetime(2026, 1, 31, 23, 59)
FEBRUARY = datetime(2026, 2, 1)
MONDAY = "2026-01-05 10:00:00"
SUNDAY = "2026-02-01 23:59:59"

# Artists 1 and 2 share a name and 3 has a null name. Song 10 lists Rock twice, song 13 has an
# unknown album artist, and song 99 is not in the catalogue. Songs 11 and 12 tie with four plays.
MUSIC = {
    "artists": (
        "artist_id bigint, name string",
        [(1, "Ada"), (2, "Ada"), (3, None), (4, "Bo")],
    ),
    "songs": (
        "song_id bigint, album_title string, album_artist_id bigint, genres array<string>",
        [
            (10, "Zinc", 1, ["Rock", "Rock", None]),
            (11, None, 3, ["Rock"]),
            (12, "Arc", 4, ["rock", "Pop"]),
            (13, "Arc", 9, ["Pop"]),
            (14, "Zinc", 2, ["Rock"]),
        ],
    ),
    "song_artists": (
        "song_id bigint, artist_id bigint",
        [
            (10, 1),
            (10, 8),
            (14, 2),
            (14, 4),
            (11, 1),
            (11, 1),
            (12, 2),
            (12, 4),
            (13, 1),
            (13, 4),
        ],
    ),
    "listening_logs": (
        "song_id bigint, listen_time timestamp_ntz, region string",
        [(11, JANUARY, "North")] * 4
        + [(12, FEBRUARY, None)] * 4
        + [(10, JANUARY, "North"), (14, FEBRUARY, ""), (13, None, None)]
        + [(99, FEBRUARY, "North"), (None, JANUARY, "North")],
    ),
}

# Customers 1 and 2 share a name and tie with a total spend of 30. Customer 4 and product 8 fail
# validation, and customers 5 and 9 are referenced but missing from the source.
SHOP = {
    "customers": [
        (1, "anna", "old@example.com", None, "Тверь", "2024-01-01"),
        (2, "ANNA", "new@example.com", None, None, "2025-01-01"),
        (3, "Vera", None, None, None, None),
        (4, "x", None, None, None, None),
    ],
    "products": [
        (6, "Lamp", "Home", "5", "EUR", "yes"),
        (7, "Lamp", "Toys", "5", "EUR", "no"),
        (8, "Desk", "Home", "0", "EUR", "yes"),
    ],
    "orders": [
        (1, 2, 6, "1", "10", "EUR", MONDAY, "shipped"),
        (1, 2, 6, "1", "10", "EUR", MONDAY, "shipped"),
        (2, 2, 6, "2", "10", "EUR", SUNDAY, "cancelled"),
        (3, 1, 7, "3", "10", "USD", MONDAY, "shipped"),
        (4, 4, 8, "1", "10", "EUR", MONDAY, "shipped"),
        (5, 3, 8, "1", "10", "EUR", MONDAY, "shipped"),
        (6, 9, 6, "4", "10", "EUR", MONDAY, "shipped"),
        (7, 3, 6, "0", "10", "EUR", MONDAY, "shipped"),
    ],
    "payments": [
        (1, 1, "card", "4", "EUR", MONDAY),
        (2, 1, "card", "6.004", "EUR", MONDAY),
        (3, 3, "card", "30", "EUR", MONDAY),
        (4, 4, "card", "10", "EUR", MONDAY),
        (5, 2, None, "20", "EUR", MONDAY),
        (6, 2, "card", "-1", "EUR", MONDAY),
    ],
    "events": [
        ("1", 2, "view", SUNDAY, 6),
        ("2", 2, "view", SUNDAY, 7),
        ("3", 1, "login", MONDAY, None),
        ("4", 5, "login", MONDAY, None),
    ],
}
OTHER_TABLES = {
    "id_links": (
        "id1 bigint, id2 bigint, linked_at timestamp_ntz",
        [
            (1, 9, None),
            (9, 1, None),
            (9, 2, None),
            (2, 1, None),
            (9, 0, datetime(2026, 7, 1)),
        ]
        + [(3, 3, None), (20, 21, None), (3, None, None)],
    ),
    "monthly_usage": (
        "series_id bigint, year int, month int, target bigint",
        [
            (1, 2025, 11, 5),
            (1, 2026, 2, 5),
            (1, 2026, 2, 6),
            (1, 2026, 3, None),
            (1, 2026, 4, 5),
        ]
        + [(1, 2026, 13, 5)],
    ),
}

EXPECTED_RESULTS = {
    listening.monthly_listens: [("2026-01", 5), ("2026-02", 6), (None, 1)],
    listening.genre_region_listens: [
        ("Rock", "North", 6),
        ("Rock", "", 1),
        ("rock", None, 4),
        ("Pop", None, 5),
    ],
    listening.hit_songs: [(11, 4, 0.0), (12, 4, 0.0)],
    listening.top_album_in_genre: [(None, None, 4)],
    listening.top_albums_per_genre: [
        ("Rock", 1, None, None, 4),
        ("Rock", 2, "Zinc", "Ada", 3),
        ("rock", 1, "Arc", "Bo", 4),
        ("Pop", 1, "Arc", "Bo", 4),
    ],
    listening.top_artist_by_hits: [("Ada", 2)],
    listening.top_collab_album: [("Zinc", "Ada", 2)],
    sales.top_customers: [(1, "Anna", 30.0), (2, "Anna", 30.0)],
    sales.top_buyers_last_order: [
        (2, "Anna", 2, date(2026, 2, 1)),
        (1, "Anna", 1, date(2026, 1, 5)),
    ],
    sales.customers_without_orders: [(3, "Vera")],
    sales.popular_products: [("Lamp", 3), ("Lamp", 3)],
    sales.monthly_revenue: [(2026, 1, 40.0), (2026, 2, 20.0)],
    sales.revenue_breakdown: [
        ("2026-01", "Home", "shipped", "EUR", 1, 1, 1, 10.0),
        ("2026-01", "Toys", "shipped", "USD", 1, 1, 3, 30.0),
        ("2026-02", "Home", "cancelled", "EUR", 1, 1, 2, 20.0),
    ],
    sales.event_activity: [
        ("Sunday", 23, "view", 2, 1, 2),
        ("Monday", 10, "login", 1, 1, 0),
    ],
    sales.reconcile_payments: [
        (1, 10.0, 2, 10.004, "paid"),
        (2, 20.0, 0, 0.0, "unpaid"),
        (3, 30.0, 1, 0.0, "other_currency"),
    ],
    cleaning.fk_cascade: [
        ("orders", 4, "customer_id", 4, 2),
        ("orders", 6, "customer_id", 9, 2),
        ("orders", 5, "product_id", 8, 1),
        ("payments", 4, "order_id", 4, 1),
        ("events", 4, "customer_id", 5, 1),
    ],
    auditing.cascade_impact: [
        ("orders", "customers", "full_name:length", 1),
        ("orders", "customers", "never delivered", 1),
        ("orders", "products", "price:range", 1),
        ("payments", "customers", "full_name:length", 1),
        ("events", "customers", "never delivered", 1),
    ],
    identity.id_chain_audit: [(0, 4, 4, 3, True), (20, 2, 1, 1, False)],
    identity.relink_orphan_orders: [(6, 9, 1, 40.0, "EUR")],
    identity.merge_customer_records: [
        (0, "Anna", "new@example.com", None, "Тверь", datetime(2024, 1, 1), 2),
        (3, "Vera", None, None, None, None, 1),
    ],
    forecasts.series_gaps: [(1, date(2025, 11, 1), date(2026, 4, 1), 3, 3, 2, 1)],
}

# For each bounded column: valid boundary values, and invalid values just outside the bounds.
BOUNDARY_CASES = {
    ("customers", "full_name"): (["Ева"], ["Ли"]),
    ("customers", "city"): (["Ош"], ["О"]),
    ("products", "product_name"): (["TV", "USB"], [" x ", "HDMI"]),
    ("products", "price"): (["0.01", "10000000"], ["0", "10000000.01"]),
    ("orders", "quantity"): (["1"], ["0", "1.5"]),
    ("orders", "unit_price"): (["0", "1000000"], ["-0.01", "1000000.01"]),
    ("orders", "order_timestamp"): (
        ["2020-01-01", "2027-01-02"],
        ["2019-12-31 23:59:59", "2027-01-02 00:00:01"],
    ),
    ("payments", "amount"): (["0.01", "50000000"], ["0", "50000000.01"]),
    ("payments", "payment_timestamp"): (
        ["2010-01-01", "2028-01-01"],
        ["2009-12-31 23:59:59", "2028-01-01 00:00:01"],
    ),
    ("events", "event_timestamp"): (
        ["1970-01-01", "2027-01-02"],
        ["2027-01-02 00:00:01"],
    ),
}


@pytest.fixture(scope="module")
def data(spark) -> dict:
    shop = {f"shop_{name}": (FEEDS[name].schema, rows) for name, rows in SHOP.items()}
    return {
        name: frame(spark, *table)
        for name, table in (MUSIC | shop | OTHER_TABLES).items()
    }


def stored(spark, output: str, table_name: str):
    return Store(spark, output).table(table_name).read().drop("run_time")


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, data, job):
    assert_same_rows(job(spark, data), EXPECTED_RESULTS[job])


def test_ties_break_by_ascending_id_or_name_with_nulls_last(spark, data):
    assert sales.top_customers(spark, data, limit=1).first().customer_id == 1
    logs_df = data["listening_logs"]
    tied_inputs = {
        **data,
        "listening_logs": logs_df.union(logs_df.filter("song_id = 14")),
    }
    assert_same_rows(
        listening.top_album_in_genre(spark, tied_inputs), [("Zinc", "Ada", 4)]
    )


@pytest.mark.parametrize("source, column", BOUNDARY_CASES)
def test_validation_rules_at_boundary_values(spark, source, column):
    (valid_values, invalid_values), feed = BOUNDARY_CASES[source, column], FEEDS[source]
    valid_record = dict(zip(feed.columns, SHOP[source][0]))
    records = [
        (valid_record | {column: value}).values()
        for value in valid_values + invalid_values
    ]
    df = frame(spark, feed.schema, records)
    rejected_df = validate_each(df, shop_rules()[source]).rejected()
    assert_same_rows(rejected_df.select(column), zip(invalid_values))


def test_jobs_write_quality_counts_and_column_profiles(spark, data, output):
    cleaning.clean_orders(spark, data, output)
    counts_df = stored(spark, output, "orders_quality")
    assert_same_rows(counts_df, [("orders", 8, 7, 6, 1, 600 / 7, False)])

    def read_profile(table_name: str) -> dict:
        rows = stored(spark, output, table_name).collect()
        return {row.column_name: (row.n_null, row.n_distinct) for row in rows}

    assert_same_rows(
        cleaning.triage_quarantine(spark, data, output).select("payment_id"), [(6,)]
    )
    expected = {"payment_method": (1, 1), "amount": (0, 2), "order_id": (0, 1)}
    assert read_profile("payments_quarantine_profile").items() >= expected.items()
    forecasts.forecast_monthly_users(spark, data, output)
    expected = {"series_id": (0, 1), "year": (0, 2), "month": (0, 5), "target": (1, 2)}
    assert read_profile("usage_profile") == expected


def test_incremental_id_resolution_recovers_after_failure(
    spark, data, output, monkeypatch
):
    identity.resolve_ids_incremental(
        spark, {"id_links": data["id_links"].filter("id2 > 0")}, output
    )
    initial_mapping = stored(spark, output, "id_mapping").collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish", stop)
        identity.resolve_ids_incremental(spark, data, output)
    assert_same_rows(stored(spark, output, "id_mapping"), initial_mapping)
    remapped_df = identity.resolve_ids_incremental(spark, data, output)
    assert_same_rows(remapped_df, [(0, None, 0), (1, 1, 0), (2, 1, 0), (9, 1, 0)])


def test_period_reports_depend_only_on_star_schema(spark, data, output):
    def reports(first_day: date, last_day: date):
        period = {"first_day": first_day, "last_day": last_day}
        return warehousing.warehouse_period_reports(spark, {}, output, **period)

    def no_orders(*customers: tuple) -> list[tuple]:
        return [
            ("customers_without_orders", *customer, None, None)
            for customer in customers
        ]

    warehousing.rebuild_warehouse(spark, data, output)
    sunday = date(2026, 2, 1)
    totals = [
        ("monthly_revenue", 202602, None, 20.0, None),
        ("popular_products", 1, "Lamp", 2.0, None),
    ]
    buyers = [
        ("top_customers", 2, "Anna", 20.0, None),
        ("top_buyers_last_order", 2, "Anna", 1.0, sunday),
    ]
    assert_same_rows(
        reports(sunday, sunday), totals + buyers + no_orders((1, "Anna"), (3, "Vera"))
    )
    empty_period_rows = no_orders((1, "Anna"), (2, "Anna"), (3, "Vera"))
    assert_same_rows(reports(date.min, date(2026, 1, 4)), empty_period_rows)

    warehouse = Warehouse(Store(spark, output))
    anonymous = warehouse.read("fact_orders").withColumn(
        "customer_key", F.lit(None).cast("bigint")
    )
    warehouse.replace("fact_orders", anonymous)
    assert_same_rows(reports(sunday, sunday), totals)


def test_customer_merge_preserves_facts_after_failure(spark, data, output, monkeypatch):
    warehousing.rebuild_warehouse(spark, data, output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace", stop)
        warehousing.merge_warehouse_customers(spark, data, output)
    assert (
        warehousing.audit_warehouse(spark, {}, output)
        .filter("n_violations > 0")
        .isEmpty()
    )

    merged_df = warehousing.merge_warehouse_customers(spark, data, output)
    assert_same_rows(merged_df, [(1, 1, 0, 2, 3, 3), (3, 3, 3, 1, 0, 0)])
    monkeypatch.setattr(Table, "replace", stop)
    rerun_df = warehousing.merge_warehouse_customers(spark, data, output)
    assert_same_rows(rerun_df, [(1, 1, 0, 1, 3, 3), (3, 3, 3, 1, 0, 0)])
