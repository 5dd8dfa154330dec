"""Tests for streaming loads across micro-batches, restarts and failures, using synthetic data."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cleanmart.plans import ingestion, streams
from cleanmart.plans.sql import sql_for
from cleanmart.quality import validate, validate_each
from cleanmart.retail.rules import shop_rules
from cleanmart.sources.store import Store, Table
from cleanmart.streaming import sinks
from cleanmart.streaming.music import GenreRegionListens, MonthlyListens
from cleanmart.streaming.shop import RowValidation, CustomerKeys, PaymentMatching
from tests.support import assert_same_rows, frame, query, stop


class StreamInputFolder:
    """A Parquet streaming source directory that receives one new file per delivery."""

    def __init__(self, spark, folder, schema: str):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, *rows: tuple):
        frame(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def expect_stop():
    return pytest.raises(StreamingQueryException, match="stopped by the test")


def fail_after_storing(monkeypatch, load_class, failing_batch_id: int) -> None:
    """Inject a failure after a batch is written but before Spark commits it to the checkpoint."""
    original_apply = load_class.apply

    def apply_then_fail(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        if batch_id == failing_batch_id:
            stop()

    monkeypatch.setattr(load_class, "apply", apply_then_fail)


def fail_before_appending(monkeypatch, table_name: str) -> None:
    original_append = Table.append

    def append_or_fail(self, *args, **kwargs):
        (stop if self.name == table_name else original_append)(self, *args, **kwargs)

    monkeypatch.setattr(Table, "append", append_or_fail)


def test_merge_on_read_compacts_loads_and_ignores_replayed_batches(
    spark, output, monkeypatch
):
    monkeypatch.setattr(sinks, "LOADS_PER_MERGE", 3)
    table = Store(spark, output).table("totals")
    schema = "key int, n bigint"
    totals = sinks.MergeOnReadTable(table, schema, ["key"], F.sum)
    for batch_id in [0, 1, 2, 2, *range(3, 10)]:
        totals.add(frame(spark, schema, [(batch_id % 2, 1)]), batch_id)
    assert_same_rows(totals.read(), [(0, 5), (1, 5)])
    assert len(table.folders()) == 2 and not table.unused_folders()


def test_running_stream_counts_late_listens_by_event_time(spark, tmp_path, output):
    source = StreamInputFolder(
        spark, tmp_path / "log", "song_id bigint, listen_time timestamp_ntz"
    )
    load = MonthlyListens(Store(spark, output))
    source.deliver((1, datetime(2020, 1, 31)), (1, datetime(2026, 5, 1)))
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    stream_query = load.start(load.watch(source.folder), every="100 milliseconds")
    try:
        stream_query.processAllAvailable()
        source.deliver((2, datetime(2020, 1, 1)), (None, None))
        stream_query.processAllAvailable()
    finally:
        stream_query.stop()
    assert_same_rows(load.result(), [("2020-01", 2), ("2026-05", 1), (None, 0)])
    assert (
        stream_query.lastProgress.stateOperators[0].numShufflePartitions
        == load.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == session_partitions


def test_late_conflict_retracts_accepted_event(spark, tmp_path, output, monkeypatch):
    schema = """event_id string, customer_id bigint, event_type string, event_timestamp string,
        product_id bigint"""
    source = StreamInputFolder(spark, tmp_path / "events", schema)
    rules = shop_rules()["events"]

    def event(event_id, customer_id=5, event_type="view"):
        return event_id, customer_id, event_type, "2024-01-01", None

    def restart(stream_df) -> RowValidation:
        load = RowValidation(Store(spark, output), rules, schema)
        load.catch_up(stream_df)
        return load

    early = (
        event("1"),
        event("2"),
        event("3"),
        event("4", 5, "?"),
        event("x"),
        event("6", 5, ""),
    )
    assert restart(source.deliver(*early)).result().count() == 3

    late = (
        event("1"),
        event("2", 4),
        event("2", 6),
        event("3.0"),
        event("4"),
        event("6", 5, "N/A"),
    )
    with monkeypatch.context() as patch, expect_stop():
        fail_after_storing(patch, RowValidation, 1)
        restart(source.deliver(*late))
    load = restart(source.deliver(event("2"), event("x"), event("5")))

    batch_result = validate(spark.read.parquet(source.folder), rules)
    assert_same_rows(load.result(), batch_result.accepted())
    assert_same_rows(load.quarantine.read(), batch_result.rejected())
    assert sorted(row.event_id for row in load.result().collect()) == [1, 5]


def test_payments_match_late_orders_after_failure(spark, tmp_path, output, monkeypatch):
    payments = StreamInputFolder(
        spark, tmp_path / "payments", "payment_id bigint, order_id bigint"
    )
    orders = StreamInputFolder(spark, tmp_path / "orders", "order_id bigint")

    def restart(*stream_dfs):
        return PaymentMatching(Store(spark, output)).catch_up(*stream_dfs)

    first = payments.deliver((1, 10), (2, 20), (3, 30), (None, 10)), orders.deliver(
        (10,), (10,)
    )
    assert_same_rows(
        restart(*first), [(1, 10, 1, True), (2, 20, 1, False), (3, 30, 1, False)]
    )
    initial_folders = Store(spark, output).table("held_payments").folders()

    second = payments.deliver((1, 10), (3, 30), (4, 10), (5, None)), orders.deliver(
        (20,), (None,)
    )
    with monkeypatch.context() as patch, expect_stop():
        fail_before_appending(patch, "held_payments")
        restart(*second)
    expected = [(1, 10, 2, True), (2, 20, 1, True), (3, 30, 2, False), (4, 10, 1, True)]
    assert_same_rows(restart(*second), expected)

    *existing_folders, new_folder = (
        Store(spark, output).table("held_payments").folders()
    )
    assert existing_folders == initial_folders
    assert_same_rows(spark.read.parquet(new_folder), [(3, 30, 1)])


def test_customer_keys_and_names_are_stable_across_restarts(
    spark, tmp_path, output, monkeypatch
):
    schema = """customer_id bigint, full_name string, email string, phone string, city string,
        created_at string"""
    source = StreamInputFolder(spark, tmp_path / "customers", schema)

    def restart(*customers):
        stream_df = source.deliver(
            *[(*customer, None, None, None, None) for customer in customers]
        )
        return CustomerKeys(Store(spark, output)).catch_up(stream_df)

    with monkeypatch.context() as patch, expect_stop():
        fail_after_storing(patch, CustomerKeys, 0)
        restart((9, "zoya"), (9, "zoya"), (4, "x"))
    result_df = restart((9, "anna"), (4, "boris"), (None, "vera"))
    assert_same_rows(result_df, [(9, 1, "Zoya", 3), (4, 2, "Boris", 1)])


def test_streamed_customer_keys_have_no_gaps(spark, sample_data):
    sql = f"""SELECT customer_id, list(full_name) FROM ({sql_for("judged_customers")})
        WHERE len([f FOR f IN failures IF f.check_name <> 'unique']) = 0 GROUP BY customer_id"""
    valid_names = dict(query(sample_data, sql))
    result = streams.stream_customer_keys(spark, sample_data).collect()
    assert sorted(row.customer_key for row in result) == list(
        range(1, len(valid_names) + 1)
    )
    assert all(row.full_name in valid_names[row.customer_id] for row in result)


def test_failed_backfill_resumes_without_double_counting(
    spark, tiny_data, output, monkeypatch
):
    with monkeypatch.context() as patch, expect_stop():
        fail_after_storing(patch, GenreRegionListens, 1)
        streams.stream_genre_region_listens(spark, tiny_data, output)
    resumed_df = streams.stream_genre_region_listens(spark, tiny_data, output)
    assert_same_rows(resumed_df, query(tiny_data, sql_for("genre_region_listens")))


def test_multi_file_table_is_streamed_incrementally_in_place(spark, tmp_path, output):
    schema = "song_id bigint, listen_time timestamp_ntz, region string"
    source = StreamInputFolder(spark, tmp_path / "listening_logs.parquet", schema)
    for month in (1, 2, 1):
        source.deliver((1, datetime(2026, month, 9), None))

    def backfill():
        return streams.stream_monthly_listens(spark, str(tmp_path), output)

    assert_same_rows(backfill(), [("2026-01", 2), ("2026-02", 1)])
    source.deliver((1, datetime(2026, 2, 1), None))
    assert_same_rows(backfill(), [("2026-01", 2), ("2026-02", 2)])
    assert [table.name for table in Store(spark, output).tables()] == [
        "monthly_listens"
    ]


def test_dataframe_input_ingests_only_new_rows(spark, output):
    schema = "song_id bigint, listen_time timestamp_ntz"
    play = (1, datetime(2026, 1, 9))
    for n_plays in (2, 6, 6):
        log = {"listening_logs": frame(spark, schema, [play] * n_plays)}
        assert_same_rows(
            streams.stream_monthly_listens(spark, log, output), [("2026-01", n_plays)]
        )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, output):
    def restart():
        return streams.stream_payment_files(
            spark, {}, output, landing=str(tmp_path / "landing")
        )

    assert restart().isEmpty()
    folder = tmp_path / "landing" / "payments"
    folder.mkdir()
    header = "payment_id^order_id^payment_method^amount^currency^payment_timestamp\n"
    (folder / "a.csv").write_text(
        header + "1^1^card^5^EUR^2026-01-01\n" * 2 + "2^1^card^?\n"
    )
    (folder / "unreadable.csv").write_bytes(b"\xff")
    assert_same_rows(restart(), [("a.csv", 3, 2, 1)])
    (folder / "b.csv").write_text("payment_id\n3\n")
    assert_same_rows(restart(), [("a.csv", 3, 2, 1), ("b.csv", 1, 0, 1)])


def test_streamed_payment_files_match_batch_read(spark, sample_data):
    raw_df = ingestion.read_payment_delimited(spark, sample_data)
    validate_each(raw_df, shop_rules()["payments"]).rows.createOrReplaceTempView(
        "judged_records"
    )
    expected_df = spark.sql(
        """SELECT file_path, count(*), count_if(failed_checks IS NULL), count(failed_checks)
        FROM judged_records GROUP BY file_path"""
    )
    assert_same_rows(streams.stream_payment_files(spark, sample_data), expected_df)
