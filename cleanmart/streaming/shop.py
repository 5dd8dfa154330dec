"""Streaming loads for the shop's events, orders, customers and payments."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.duplicates import min_record
from cleanmart.operators.frames import union_all
from cleanmart.operators.skew import hot_keys, lookup_join
from cleanmart.quality import TableRules, validate, validate_each
from cleanmart.quality.validation import FAILED_CHECKS, Verdicts, has_failed
from cleanmart.retail.feeds import FEEDS
from cleanmart.retail.rules import DEFAULT_RUN_TIME, shop_rules
from cleanmart.retail.warehouse import SCHEMAS, Warehouse, dimension_rows
from cleanmart.runtime.parallel import run_concurrently
from cleanmart.runtime.scratch import stage
from cleanmart.sources.feeds import Feed
from cleanmart.sources.landing import FILE_SCHEMA
from cleanmart.sources.store import Store
from cleanmart.streaming.base import (
    SMALL_PARTITION_COUNT,
    ROCKSDB_STATE_SETTINGS,
    StreamingLoad,
)
from cleanmart.streaming.sinks import MergeOnReadTable, append_once, compact_small_loads


class RowValidation(StreamingLoad):
    """Validate rows incrementally, with the same final results as the batch job.

    Uniqueness checks span micro-batches, so the state store retains a row per key, and each batch
    is validated together with the retained rows for its keys. One earlier row is enough: either
    it was the key's only version, or the key has already been permanently rejected.

    A row is appended to `accepted` on first arrival and never rewritten. A conflicting version
    quarantines both rows, and `result` excludes the keys that were rejected this way.
    """

    default_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, store: Store, rules: TableRules, input_schema: str):
        super().__init__(store)
        self.name = f"live_clean_{rules.source}"
        self.input_schemas = (input_schema,)
        self.rules = rules
        self.accepted = store.table(f"live_accepted_{rules.source}")
        self.quarantine = MergeOnReadTable(
            store.table(f"live_{rules.source}_quarantine"),
            f"{input_schema}, {FAILED_CHECKS} string",
            rules.names,
            # Failed checks only grow (when a key conflict is found), so the longest is the latest.
            lambda failed_checks: F.max_by(failed_checks, F.length(failed_checks)),
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        incoming_df = raw_df.select(*self.rules.names)
        row = F.struct(*incoming_df.columns)
        batch_time = F.col("_batch_time")
        # One of these two rows is from an earlier batch, even if the clock moved backwards.
        first_and_last = F.array(F.min_by(row, batch_time), F.max_by(row, batch_time))
        state_df = (
            incoming_df.withColumn("_batch_time", F.current_timestamp())
            .groupBy(self.rules.read_key(incoming_df))
            .agg(
                F.when(F.min(batch_time) < F.max(batch_time), first_and_last).alias(
                    "seen_before"
                )
            )
        )
        retained_df = state_df.select(
            F.inline("seen_before"), F.lit(True).alias("_remembered")
        )
        return union_all([incoming_df, retained_df])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        verdicts = validate(batch_df.drop("_remembered"), self.rules).staged()
        first_seen_df = self._without_keys_of(
            verdicts.accepted(), batch_df.filter("_remembered")
        )
        run_concurrently(
            self.store.spark,
            lambda: self.quarantine.add(verdicts.rejected(), batch_id),
            lambda: append_once(self.accepted, first_seen_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the accepted rows, excluding keys that later failed the uniqueness check."""
        schema = ", ".join(
            f"{field.name} {field.data_type}" for field in self.rules.fields
        )
        conflicts_df = self.quarantine.stored_changes().filter(
            has_failed(self.rules.key, "unique")
        )
        return self._without_keys_of(self.accepted.read_or_empty(schema), conflicts_df)

    def _without_keys_of(self, valid_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        keys_df = raw_df.select(
            self.rules.read_key(raw_df).alias(self.rules.key)
        ).distinct()
        return valid_df.join(keys_df, self.rules.key, "anti").select(*valid_df.columns)


class FileIngestion(StreamingLoad):
    """Load each landing file of a feed once, splitting its records into accepted and rejected.

    Only row-level checks apply: duplicates are retained and keys are not checked for uniqueness.
    """

    input_schemas = (FILE_SCHEMA,)

    # Cap file listing parallelism: by default Spark launches one task per file in a batch.
    default_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
    }

    def __init__(self, store: Store, feed: Feed, rules: TableRules):
        super().__init__(store)
        self.name = f"incoming_{feed.name}"
        self.feed = feed
        self.rules = rules
        self.accepted = store.table(self.name)
        self.quarantine = store.table(f"{self.name}_quarantine")

    def changes(self, files_df: DataFrame) -> DataFrame:
        return validate_each(self.feed.read(files_df), self.rules).slim().rows

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        verdicts = Verdicts(self.rules, batch_df, extra=["file_path"])
        run_concurrently(
            self.store.spark,
            lambda: append_once(self.accepted, verdicts.accepted(), batch_id),
            lambda: append_once(self.quarantine, verdicts.rejected(), batch_id),
        )

    def result(self) -> DataFrame:
        """Return `n_records`, `n_passed` and `n_rejected` for each file that had records."""
        records_df = union_all(
            table.read_or_empty("file_path string").select(
                "file_path", F.lit(passed).alias("ok")
            )
            for table, passed in ((self.accepted, True), (self.quarantine, False))
        )
        return records_df.groupBy("file_path").agg(
            F.count("*").alias("n_records"),
            F.count_if("ok").alias("n_passed"),
            F.count_if(~F.col("ok")).alias("n_rejected"),
        )


class OrderQuality(StreamingLoad):
    """Count incoming orders and those that fail row-level validation, per order date."""

    name = "order_quality"
    input_schemas = (FEEDS["orders"].schema,)
    state_partitions = SMALL_PARTITION_COUNT

    def __init__(self, store: Store, run_time: datetime = DEFAULT_RUN_TIME):
        super().__init__(store)
        self.rules = shop_rules(run_time)["orders"]
        table = store.table(self.name)
        schema = "order_date date, n_rows bigint, n_failed bigint"
        # Running counts only grow, so the largest is the latest.
        self.metrics = MergeOnReadTable(
            table, schema, ["order_date"], F.max, small=True
        )

    def changes(self, orders_df: DataFrame) -> DataFrame:
        validated_df = validate_each(orders_df, self.rules).rows
        return validated_df.groupBy(
            F.to_date("order_timestamp").alias("order_date")
        ).agg(F.count("*").alias("n_rows"), F.count(FAILED_CHECKS).alias("n_failed"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.metrics.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        failed_pct = 100 * F.col("n_failed") / F.col("n_rows")
        return self.metrics.read().withColumn("failed_pct", failed_pct)


class CustomerKeys(StreamingLoad):
    """Insert the first valid row per customer id into `dim_customer`. Rows are never updated.

    The state store keeps a running row count per id, which identifies the ids first seen in a
    batch. Only those are inserted, and only if absent, since another job may have loaded them.
    """

    name = "customer_keys"
    input_schemas = (FEEDS["customers"].schema,)
    default_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, store: Store, run_time: datetime = DEFAULT_RUN_TIME):
        super().__init__(store)
        self.run_time = run_time
        self.sightings = MergeOnReadTable(
            store.table("customer_sightings"),
            "customer_id bigint, n_rows bigint",
            ["customer_id"],
            F.sum,
        )

    def changes(self, customers_df: DataFrame) -> DataFrame:
        valid_df = validate_each(
            customers_df, shop_rules(self.run_time)["customers"]
        ).accepted()
        totals_df = valid_df.groupBy("customer_id").agg(F.count("*").alias("_total"))
        return union_all([valid_df, totals_df])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.filter(F.isnull("_total")).drop("_total")
        per_customer_df = incoming_df.groupBy("customer_id").agg(
            min_record(incoming_df.columns).alias("record"),
            F.count("*").alias("n_rows"),
        )
        totals_df = batch_df.select("customer_id", F.col("_total").alias("n_rows"))
        first_seen_df = per_customer_df.join(
            totals_df, totals_df.columns, "semi"
        ).select("record.*")
        candidates_df = dimension_rows(stage(first_seen_df), self.run_time)
        run_concurrently(
            self.store.spark,
            lambda: Warehouse(self.store).insert_absent("dim_customer", candidates_df),
            lambda: self.sightings.add(per_customer_df.drop("record"), batch_id),
        )
        compact_small_loads(self.store.table("dim_customer"), batch_id)

    def result(self) -> DataFrame:
        """Return each customer's key, name and number of valid rows seen (`n_rows`)."""
        dimension_df = self.store.table("dim_customer").read_or_empty(
            SCHEMAS["dim_customer"]
        )
        keys_df = dimension_df.select("customer_id", "customer_key", "full_name")
        return keys_df.join(self.sightings.read(), "customer_id")


class PaymentMatching(StreamingLoad):
    """Match payments to orders, with no limit on the delay between their arrivals.

    The state store keeps two flags per order id: order seen and payment seen. Each batch contains
    its own payments and the flags of the ids it references. Writes are append-only: a payment goes
    to `matched_payments`, or to `held_payments` if its order has not arrived, and an id with both
    flags goes to `paid_orders`, which resolves its held payments. Cost therefore scales with batch
    size. A stream-stream join would keep all payments for an order in a single task's state.
    """

    name = "payment_matching"
    input_schemas = ("payment_id bigint, order_id bigint", "order_id bigint")
    default_settings = ROCKSDB_STATE_SETTINGS
    schema = "payment_id bigint, order_id bigint, n_rows bigint"

    def __init__(self, store: Store):
        super().__init__(store)
        self.matched = store.table("matched_payments")
        self.held = store.table("held_payments")
        self.paid_orders = store.table("paid_orders")

    def changes(self, payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        incoming_df = payments_df.select("payment_id", "order_id").dropna()
        events_df = incoming_df.select(
            "order_id", F.lit(False).alias("is_order")
        ).unionByName(
            orders_df.select("order_id", F.lit(True).alias("is_order")).dropna()
        )
        is_matched = (F.max("is_order") & ~F.min("is_order")).alias("matched")
        return union_all(
            [
                incoming_df,
                events_df.groupBy("order_id").agg(is_matched).filter("matched"),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.filter(F.isnotnull("payment_id")).withColumn(
            "n_rows", F.lit(1)
        )
        paid_df = batch_df.filter("matched").select("order_id")
        skewed_keys = hot_keys(incoming_df, "order_id")
        rows_by_table = {
            self.matched: lookup_join(
                _sum_payment_counts(incoming_df),
                paid_df,
                "order_id",
                "semi",
                skewed_keys,
            ),
            self.held: lookup_join(
                _sum_payment_counts(incoming_df),
                paid_df,
                "order_id",
                "anti",
                skewed_keys,
            ),
            self.paid_orders: paid_df,
        }
        appends = (
            partial(append_once, table, df, batch_id)
            for table, df in rows_by_table.items()
        )
        run_concurrently(self.store.spark, *appends)

    def result(self) -> DataFrame:
        """Return one row per payment and order id, with its `n_rows` and `matched` flag."""
        paid_df = self.paid_orders.read_or_empty("order_id bigint").distinct()
        matched_df, held_df = (
            table.read_or_empty(self.schema) for table in (self.matched, self.held)
        )
        reconciled_df = lookup_join(
            held_df, paid_df.withColumn("matched", F.lit(True)), "order_id"
        ).fillna(False)
        payments_df = reconciled_df.unionByName(
            matched_df.withColumn("matched", F.lit(True))
        )
        return _sum_payment_counts(payments_df, F.max("matched").alias("matched"))


def _sum_payment_counts(payments_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return payments_df.groupBy("payment_id", "order_id").agg(
        F.sum("n_rows").alias("n_rows"), *extra_aggs
    )
