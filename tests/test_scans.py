"""Test that row counts are computed once and redundant table scans are avoided."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cleanmart.operators import skew
from cleanmart.operators.numbering import with_ranges
from cleanmart.plans import warehousing
from cleanmart.quality import (
    Field,
    ForeignKey,
    TableRules,
    Verdicts,
    in_range,
    validate,
)
from cleanmart.retail.load import count_rows, row_counts
from cleanmart.retail.shop import Shop
from cleanmart.retail.warehouse import SCHEMAS, Warehouse, dimension_rows
from cleanmart.runtime.scratch import stage
from cleanmart.runtime.session import counting_session
from cleanmart.sources.publishing import Publication
from cleanmart.sources.store import Store
from tests.support import assert_same_rows, frame

RULES = TableRules(
    "boxes",
    "id",
    [
        Field("id", "bigint"),
        Field("size", "double", [in_range(above=0)]),
        Field("shelf", "bigint", required=False),
        Field("room", "bigint", required=False),
    ],
)
# Synthetic data: duplicate rows, conflicting and null IDs, an unparseable size and orphan rows.
EDGE_CASE_BOXES = [
    ("1", "1", 1, 1),
    ("1", "1", 1, 1),
    ("2", "1", None, None),
    ("3", "1", 1, 1),
    ("3", "2", 9, 1),
    ("4", "big", 1, None),
    ("5", "1", 9, 9),
    ("6", "1", 9, 1),
    ("7", "1", 1, 9),
    (None, "1", 1, 1),
    (None, None, None, None),
]


def count_rows_read(spark, action: Callable) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stages
    )


def validate_boxes(boxes_df) -> Verdicts:
    parent_df = boxes_df.sparkSession.range(3)
    keys = [
        ForeignKey(name, f"known_{name}", parent_df.toDF(name))
        for name in ("shelf", "room")
    ]
    return validate(boxes_df, RULES).with_foreign_keys(keys)


def make_valid_sales(spark, n_rows: int) -> dict:
    """Stage orders, events and payments with two dates, three times and one null timestamp."""
    timestamp_expr = (
        "if(id = 1, NULL, make_timestamp_ntz(2024, 1, 1 + id % 2, 0, 0, id % 3))"
    )
    entities = ("order", "event", "payment")
    df = spark.range(1, n_rows + 1).selectExpr(
        *(f"id AS {entity}_id" for entity in entities),
        *(f"{timestamp_expr} AS {entity}_timestamp" for entity in entities),
        *(f"1L AS {name}" for name in ("customer_key", "product_key", "quantity")),
        *(f"1D AS {name}" for name in ("unit_price", "amount")),
        *(
            f"'x' AS {name}"
            for name in ("currency", "status", "event_type", "payment_method")
        ),
    )
    return {
        f"{entity}s": with_ranges(stage(df), f"{entity}_id", n_rows)
        for entity in entities
    }


def shop_with_customers(spark, customer_ids: list) -> Shop:
    # The customer is fictitious.
    customers_df = frame(spark, "customer_id bigint", zip(customer_ids)).selectExpr(
        "customer_id",
        "'Anna Example' AS full_name",
        *(
            f"string(NULL) AS {name}"
            for name in ("email", "phone", "city", "created_at")
        ),
    )
    return Shop(spark, {"shop_customers": customers_df})


@pytest.mark.parametrize(
    "boxes", [EDGE_CASE_BOXES, EDGE_CASE_BOXES[-2:], []], ids=["odd", "rejects", "none"]
)
def test_totals_computed_during_staging_produce_same_reports_without_scan(spark, boxes):
    result = validate_boxes(
        frame(spark, "id string, size string, shelf bigint, room bigint", boxes)
    )
    without_totals = result.staged()
    with_totals = result.staged(with_totals=True)
    for report in (Verdicts.summary, Verdicts.column_report):
        assert report(with_totals).inputFiles() == []
        assert report(with_totals).schema == report(without_totals).schema
        assert_same_rows(report(with_totals), report(without_totals))
    expected_orphans = [(5, 2), (6, 2), (7, 1)] if boxes == EDGE_CASE_BOXES else []
    assert_same_rows(with_totals.orphans().select("id", "n_records"), expected_orphans)
    assert with_totals.totals["n_accepted"] == without_totals.accepted().count()
    assert_same_rows(
        with_totals.refused().summary(), without_totals.refused().summary()
    )


def test_filtering_by_validation_status_skips_reading_other_rows(spark):
    boxes_df = spark.range(90_000).selectExpr(
        "id", "id % 3 AS size", "2 * (id % 3) AS shelf"
    )
    result = validate_boxes(boxes_df.selectExpr("*", "1L AS room"))
    coalesced_result = Verdicts(RULES, result.rows.coalesce(1), (), result.foreign_keys)
    staged_result = coalesced_result.staged(with_totals=True)
    for df in (
        staged_result.accepted(),
        staged_result.rejected(),
        staged_result.orphans(),
    ):
        assert df.count() == 30_000
        assert (
            30_000
            <= count_rows_read(spark, df.write.format("noop").mode("append").save)
            < 45_000
        )


def test_load_facts_scans_once_each_for_range_sizes_calendar_and_write(spark, output):
    warehouse = Warehouse(Store(spark, output))
    valid_sales = make_valid_sales(spark, 1_000)
    n_scans = count_rows_read(spark, lambda: warehouse.load_facts(valid_sales)) // 1_000
    # Orders need one extra scan to extract their statuses.
    assert n_scans == 3 * 3 + 1

    keys_df = warehouse.read("fact_events").select("event_key", "event_id")
    assert_same_rows(keys_df, [(n, n) for n in range(1, 1_001)])
    dates_df, times_df = (
        warehouse.read(f"dim_{d}").select(f"{d}_key") for d in ("date", "time")
    )
    assert_same_rows(dates_df, [(None,), (20240101,), (20240102,)])
    assert_same_rows(times_df, [(None,), (0,), (1,), (2,)])


def test_count_rows_uses_parquet_footer_metadata(spark, output):
    store = Store(spark, output)
    original_conf = spark.conf.getAll
    df = spark.range(0, 5_000, numPartitions=2).selectExpr(
        "nullif(id, id) AS id", "id % 2 AS p"
    )
    store.table("plain").replace(df)
    store.table("extended").append(df, partition_by=["p"])
    store.table("extended").append(df, partition_by=["p"])
    store.table("empty").replace(df.limit(0))
    store.table("no_files").replace(df.limit(0), partition_by=["p"])
    store.table("notes").replace(frame(spark, "note string", [("a\nb",)] * 2), "csv")
    expected = {
        "plain": 5_000,
        "extended": 10_000,
        "empty": 0,
        "no_files": 0,
        "notes": 2,
    }

    counts_df = count_rows(store, list(expected))
    store.table("plain").append(df)
    assert (
        0
        < count_rows_read(spark, lambda: assert_same_rows(counts_df, expected.items()))
        < 50
    )
    assert counts_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_publish_scans_parquet_rows_only_to_copy_them(spark, output, monkeypatch):
    store = Store(spark, output)
    nulls_df = spark.range(1_000).selectExpr("nullif(id, id) AS id")
    store.table("nulls").replace(nulls_df)
    store.table("empty").replace(nulls_df.limit(0))
    store.table("notes").replace(frame(spark, "note string", [("a\nb",)] * 2), "csv")
    counts_by_table = {"nulls": 1_000, "empty": 0, "notes": 2}
    monkeypatch.setattr(warehousing, "LOADED_TABLES", list(counts_by_table))
    for loader_name in ("retail_etl", "retail_etl_from_files"):
        monkeypatch.setattr(warehousing, loader_name, lambda *args, **kwargs: None)

    def publish_twice() -> None:
        expected = [
            (run, *entry) for run in (1, 2) for entry in counts_by_table.items()
        ]
        assert_same_rows(warehousing.publish_warehouse(spark, {}, output), expected)

    assert count_rows_read(spark, publish_twice) // 1_000 == 2


def test_footer_counts_include_each_published_row_group_once(spark, output, tmp_path):
    publication = Publication(Store(spark, output), tmp_path / "public")
    publication.store.table("ids").replace(spark.range(10))
    publication.publish(["ids"])
    (subdir := tmp_path / "public/ids/deeper").mkdir()
    pq.write_table(
        pa.table({"id": range(5_000)}), subdir / "more.parquet", row_group_size=500
    )
    session = counting_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    assert_same_rows(
        row_counts(spark, {"ids": publication.read("ids", session)}), [("ids", 5_010)]
    )


@pytest.mark.parametrize("n_rows", [100, 0])
def test_dimension_surrogate_keys_are_assigned_without_extra_count_scan(
    spark, output, n_rows
):
    ids = [10 * n for n in range(1, n_rows + 1)]
    shop = shop_with_customers(spark, [*ids, *ids, None] if ids else [])
    warehouse = Warehouse(Store(spark, output))

    def build_dimension() -> None:
        warehouse.replace(
            "dim_customer", dimension_rows(shop.staged("customers"), shop.run_time)
        )

    # One scan each for the range boundaries, the range sizes and the table write.
    assert count_rows_read(spark, build_dimension) == 3 * n_rows
    keys_df = warehouse.read("dim_customer").select("customer_key", "customer_id")
    assert_same_rows(keys_df, enumerate(ids, 1))


def test_customer_merge_samples_hot_keys_in_facts_but_not_dimension(
    spark, output, monkeypatch
):
    shop = shop_with_customers(spark, [5, 6, 7, 7, None])
    warehouse = Warehouse(Store(spark, output))
    warehouse.replace(
        "dim_customer", dimension_rows(shop.staged("customers"), shop.run_time)
    )
    warehouse.replace("dim_product", frame(spark, SCHEMAS["dim_product"], []))
    sales = make_valid_sales(spark, 10).items()
    warehouse.load_facts({name: df.replace(1, 2, "customer_key") for name, df in sales})
    links_df = frame(
        spark, "id1 bigint, id2 bigint", [(6, 1), (6, 1), (1, 5), (7, 7), (7, None)]
    )
    sampled_path_parts = set()
    original_hot_keys = skew.hot_keys

    def spy_hot_keys(df, key):
        sampled_path_parts.update(
            part for path in df.inputFiles() for part in path.split("/")
        )
        return original_hot_keys(df, key)

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    merged_df = warehousing.merge_warehouse_customers(
        spark, {"id_links": links_df}, output
    )
    assert_same_rows(merged_df, [(1, 5, 1, 2, 10, 10), (3, 7, 7, 1, 0, 0)])
    assert {
        "fact_orders",
        "fact_events",
    } <= sampled_path_parts and "dim_customer" not in sampled_path_parts
