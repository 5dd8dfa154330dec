"""The star schema: five dimensions and three fact tables with gapless surrogate keys.

Keys are assigned in natural key order, so they don't depend on input ordering or partitioning.
"""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.dates import (
    date_key,
    is_weekend,
    time_key,
    time_literal,
    weekday_name,
)
from cleanmart.operators.frames import (
    as_struct_type,
    conform_to_schema,
    small_frame,
    union_all,
)
from cleanmart.operators.merging import new_rows_with_surrogate_keys, upsert
from cleanmart.operators.numbering import RANGE_COLUMN, number_rows, with_ranges
from cleanmart.operators.skew import remap_values
from cleanmart.quality import missing_parents
from cleanmart.retail.shop import RowFilter, Parents, filter_child_tables, order_value
from cleanmart.runtime.parallel import map_concurrently, run_concurrently
from cleanmart.runtime.scratch import stage, temporary_stages
from cleanmart.sources.store import Store

# The first column is the primary key. If it is a surrogate key, the natural key comes second.
SCHEMAS = {
    "dim_customer": """customer_key bigint, customer_id bigint, full_name string, email string,
        phone string, city string, created_at timestamp_ntz, loaded_at timestamp_ntz""",
    "dim_product": """product_key bigint, product_id bigint, product_name string, category string,
        price double, currency string, is_active int, loaded_at timestamp_ntz""",
    "dim_order_status": "status_key bigint, status_name string",
    "dim_date": """date_key int, full_date date, year int, month int, day int, day_of_week string,
        is_weekend int""",
    "dim_time": "time_key int, hour int, minute int, second int",
    "fact_orders": """order_key bigint, order_id bigint, customer_key bigint, product_key bigint,
        status_key bigint, quantity bigint, unit_price double, total_amount double,
        currency string, order_date_key int, order_time_key int""",
    "fact_events": """event_key bigint, event_id bigint, customer_key bigint, product_key bigint,
        event_type string, event_date_key int, event_time_key int""",
    "fact_payments": """payment_key bigint, payment_id bigint, order_id bigint,
        payment_method string, amount double, currency string, payment_date_key int,
        payment_time_key int""",
}
COLUMNS = {
    name: [field.split()[0] for field in ddl.split(",")]
    for name, ddl in SCHEMAS.items()
}

DIMENSION_BY_SOURCE = {"customers": "dim_customer", "products": "dim_product"}

# Maps each fact table to the prefix of its date and time columns.
FACTS = {"fact_orders": "order", "fact_events": "event", "fact_payments": "payment"}

# Each foreign key as (table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("fact_orders", "customer_key", "dim_customer", "customer_key"),
    ("fact_orders", "product_key", "dim_product", "product_key"),
    ("fact_orders", "status_key", "dim_order_status", "status_key"),
    ("fact_events", "customer_key", "dim_customer", "customer_key"),
    ("fact_events", "product_key", "dim_product", "product_key"),
    ("fact_payments", "order_id", "fact_orders", "order_id"),
    *(
        (fact, f"{prefix}_{part}_key", f"dim_{part}", f"{part}_key")
        for fact, prefix in FACTS.items()
        for part in ("date", "time")
    ),
)

MONTH_KEY = "month_key"

# A task with at least this many fact rows for one month writes them without another shuffle.
MIN_ROWS_PER_FILE = 50_000


def dimension_rows(clean_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build customer or product dimension rows without surrogate keys, casting booleans to 0/1."""
    flags = {
        name: F.col(name).cast("int")
        for name, dtype in clean_df.dtypes
        if dtype == "boolean"
    }
    return clean_df.withColumns({**flags, "loaded_at": time_literal(loaded_at)})


def fact_rows(fact: str, valid_df: DataFrame) -> DataFrame:
    """Add date and time keys derived from the source's timestamp column."""
    prefix = FACTS[fact]
    timestamp = F.col(f"{prefix}_timestamp")
    key_exprs = {
        f"{prefix}_date_key": date_key(timestamp),
        f"{prefix}_time_key": time_key(timestamp),
    }
    return valid_df.withColumns(key_exprs)


def unkeyed_facts(valid_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return `fact_rows` for the valid orders, events and payments, by fact table name."""
    return {
        fact: fact_rows(fact, valid_dfs[fact.removeprefix("fact_")]) for fact in FACTS
    }


def order_fact_rows(orders_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Build `fact_rows` for orders, adding the order total and status key."""
    status_lookup_df = statuses_df.withColumnRenamed("status_name", "status")
    joined_df = orders_df.join(F.broadcast(status_lookup_df), "status", "left")
    return fact_rows("fact_orders", joined_df).withColumn("total_amount", order_value())


def status_dimension(orders_df: DataFrame) -> DataFrame:
    """Assign keys to the distinct statuses in alphabetical order. Validation allows only a few."""
    names_df = orders_df.agg(F.sort_array(F.collect_set("status")).alias("names"))
    numbered_df = names_df.select(
        F.posexplode("names").alias("position", "status_name")
    )
    return numbered_df.select(
        (F.col("position") + 1).alias("status_key"), "status_name"
    )


def calendar_keys(fact_dfs: Mapping[str, DataFrame], *parts: str) -> DataFrame:
    """Return the facts' distinct `(part, key)` pairs in one scan. `parts` are date, time or both."""
    keys_df = union_all(
        df.select(*(F.col(f"{FACTS[fact]}_{part}_key").alias(part) for part in parts))
        for fact, df in fact_dfs.items()
    )
    return keys_df.unpivot([], list(parts), "part", "key").distinct()


def date_dimension(keys_df: DataFrame) -> DataFrame:
    """Build the date dimension from `calendar_keys` output. This is not a full calendar."""
    key = F.col("date_key")
    full_date = F.make_date(F.floor(key / 10_000), F.floor(key / 100) % 100, key % 100)
    return _keys_in_use(keys_df, "date").select(
        key,
        full_date.alias("full_date"),
        F.year(full_date).alias("year"),
        F.month(full_date).alias("month"),
        F.dayofmonth(full_date).alias("day"),
        weekday_name(full_date).alias("day_of_week"),
        is_weekend(full_date).cast("int").alias("is_weekend"),
    )


def time_dimension(keys_df: DataFrame) -> DataFrame:
    """Build the time dimension from `calendar_keys` output, at one-second grain."""
    key = F.col("time_key")
    return _keys_in_use(keys_df, "time").select(
        key,
        F.floor(key / 10_000).alias("hour"),
        (F.floor(key / 100) % 100).alias("minute"),
        (key % 100).alias("second"),
    )


def _keys_in_use(keys_df: DataFrame, part: str) -> DataFrame:
    return keys_df.filter(F.col("part") == part).select(
        F.col("key").alias(f"{part}_key")
    )


class Warehouse:
    """The persisted star schema. Each table written is registered as a SQL view of the same name.

    Fact tables are partitioned by month and sorted by date within each file.
    """

    def __init__(self, store: Store):
        self.store = store

    def exists(self) -> bool:
        return all(self.store.table(name).exists() for name in SCHEMAS)

    def read(self, name: str) -> DataFrame:
        return self.store.table(name).read().drop(MONTH_KEY)

    def read_period(self, fact: str, start_date: date, end_date: date) -> DataFrame:
        """Read fact rows in an inclusive date range, using partition pruning to skip other months."""
        start_key = int(f"{start_date:%Y%m%d}")
        end_key = int(f"{end_date:%Y%m%d}")
        partition_filter = F.col(MONTH_KEY).between(start_key // 100, end_key // 100)
        date_filter = F.col(f"{FACTS[fact]}_date_key").between(start_key, end_key)
        return (
            self.store.table(fact)
            .read()
            .filter(partition_filter & date_filter)
            .drop(MONTH_KEY)
        )

    def register_views(self) -> None:
        """Register SQL views so that a warehouse built by another session can be queried."""
        for name in SCHEMAS:
            self._register(name)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return it as stored.

        If `rows` lacks the key column, surrogate keys are assigned. Stage it first in that case.
        """
        key, natural_key = COLUMNS[name][:2]
        if key not in rows.columns and name in FACTS:
            output_df, partition_by = _assign_keys_and_partition(name, rows)
        else:
            keyed_df = (
                rows if key in rows.columns else number_rows(rows, natural_key, key)
            )
            output_df, partition_by = _apply_storage_layout(
                name, conform_to_schema(keyed_df, SCHEMAS[name])
            )
        self.store.table(name).replace(output_df, partition_by=partition_by)
        return self._register(name)

    def insert_absent(
        self, name: str, rows: DataFrame, extra_columns: str = ""
    ) -> DataFrame:
        """Insert rows with new natural keys and return the full table.

        Existing rows keep their keys and values, so the insert is idempotent.
        `extra_columns` is DDL for columns to keep in addition to the table's schema.
        """
        with temporary_stages():
            return self._append(name, self._absent(name, rows, extra_columns))

    def merge_customers(self, key_mapping_df: DataFrame) -> None:
        """Remap facts using `(old, new)` customer key pairs, then delete the old customers.

        The fact tables are published first, so they never reference a missing customer.
        """

        def remap_customer_keys(fact: str) -> None:
            remapped_df = remap_values(self.read(fact), "customer_key", key_mapping_df)
            output_df, partition_by = _apply_storage_layout(fact, remapped_df)
            self.store.table(fact).replace(output_df, partition_by=partition_by)
            self._register(fact)

        if not key_mapping_df.isEmpty():
            map_concurrently(
                self.store.spark, remap_customer_keys, ["fact_orders", "fact_events"]
            )
            merged_keys_df = key_mapping_df.toDF("customer_key", "kept_key")
            remaining_df = self.read("dim_customer").join(
                merged_keys_df, "customer_key", "anti"
            )
            self.replace("dim_customer", remaining_df)

    def upsert(self, dimension: str, rows: DataFrame) -> DataFrame:
        """Update changed rows and insert new ones. Return the table with each row's `outcome`."""
        key, natural_key, *value_columns = COLUMNS[dimension]
        compare_columns = [name for name in value_columns if name != "loaded_at"]
        merged_df = stage(
            upsert(self.read(dimension), rows, natural_key, key, compare_columns)
        )
        self.replace(dimension, merged_df)
        return merged_df

    def rebuild(self, row_filter: RowFilter, loaded_at: datetime) -> None:
        """Rebuild all eight tables and publish them together. `row_filter` should return staged rows.

        Orders and events are checked against the new dimensions, so the same join both detects
        orphans and looks up surrogate keys for the matched rows.
        """
        with self.store.publishing_together():
            dimension_keys = self.load_dimensions(row_filter, loaded_at)
            self.load_facts(
                filter_child_tables(self.store.spark, row_filter, dimension_keys)
            )

    def load_dimensions(
        self, row_filter: RowFilter, loaded_at: datetime, extend: bool = False
    ) -> Parents:
        """Write the customer and product dimensions and return their surrogate and natural keys.

        With `extend`, existing rows keep their keys so that existing facts stay valid.
        """
        write = self.insert_absent if extend else self.replace

        def load_dimension(source: str) -> DataFrame:
            name = DIMENSION_BY_SOURCE[source]
            dimension_df = write(
                name, dimension_rows(row_filter(source, {}), loaded_at)
            )
            return dimension_df.select(*COLUMNS[name][:2])

        return dict(
            zip(
                DIMENSION_BY_SOURCE,
                map_concurrently(self.store.spark, load_dimension, DIMENSION_BY_SOURCE),
            )
        )

    def load_facts(self, valid_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite the three fact tables and their derived dimensions concurrently."""
        run_concurrently(
            self.store.spark,
            lambda: self.load_orders(valid_dfs["orders"]),
            lambda: self.load_events(valid_dfs["events"]),
            lambda: self.load_payments(valid_dfs["payments"]),
            lambda: self._load_calendar(unkeyed_facts(valid_dfs)),
        )

    def extend_facts(self, valid_dfs: Mapping[str, DataFrame]) -> None:
        """Append orders, events and payments with new IDs, along with their derived dimension rows."""
        incoming_dfs = {
            **unkeyed_facts(valid_dfs),
            "fact_orders": self.key_orders(valid_dfs["orders"]),
        }
        spark = self.store.spark
        new_dfs = map_concurrently(
            spark, lambda fact: self._absent(fact, incoming_dfs[fact]), FACTS
        )
        new_rows_by_fact = dict(zip(FACTS, new_dfs))
        calendar_dfs = {
            "dim_date": date_dimension(calendar_keys(new_rows_by_fact, "date")),
            "dim_time": time_dimension(calendar_keys(new_rows_by_fact, "time")),
        }

        def append_calendar_rows(name: str) -> None:
            new_df = calendar_dfs[name].join(self.read(name), COLUMNS[name][0], "anti")
            self._append(name, conform_to_schema(new_df, SCHEMAS[name]))

        # Write the calendar dimensions first: a retry after a failure skips facts already stored.
        map_concurrently(spark, append_calendar_rows, calendar_dfs)
        map_concurrently(
            spark, lambda fact: self._append(fact, new_rows_by_fact[fact]), FACTS
        )

    def key_orders(self, orders_df: DataFrame) -> DataFrame:
        """Insert any new statuses, then return `order_fact_rows` for the valid orders."""
        statuses_df = orders_df.select(F.col("status").alias("status_name")).distinct()
        return order_fact_rows(
            orders_df, self.insert_absent("dim_order_status", statuses_df)
        )

    def load_orders(self, orders_df: DataFrame) -> DataFrame:
        statuses_df = self.replace("dim_order_status", status_dimension(orders_df))
        return self.replace("fact_orders", order_fact_rows(orders_df, statuses_df))

    def load_events(self, events_df: DataFrame) -> DataFrame:
        return self.replace("fact_events", fact_rows("fact_events", events_df))

    def load_payments(self, payments_df: DataFrame) -> DataFrame:
        return self.replace("fact_payments", fact_rows("fact_payments", payments_df))

    def key_ranges(self) -> DataFrame:
        """Return `table_name`, `row_count`, `min_key` and `max_key` for each stored table."""
        return union_all(
            self.read(name).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.min(columns[0]).cast("bigint").alias("min_key"),
                F.max(columns[0]).cast("bigint").alias("max_key"),
            )
            for name, columns in COLUMNS.items()
        )

    def audit(self) -> DataFrame:
        """Count the rows that violate each key constraint, since Parquet can't enforce constraints."""
        tables = {name: self.read(name) for name in SCHEMAS}

        def count_violations(
            name: str, column: str, constraint: str, violations_df: DataFrame
        ) -> DataFrame:
            return violations_df.agg(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(constraint).alias("constraint"),
                F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_violations"),
            )

        reports = []
        for name, columns in COLUMNS.items():
            for key in columns[:1] if name == "dim_time" else columns[:2]:
                counts_df = tables[name].groupBy(key).agg(F.count("*").alias("n_rows"))
                violations_df = counts_df.filter(F.isnull(key) | (F.col("n_rows") > 1))
                reports.append(count_violations(name, key, "unique", violations_df))
        for name, column, parent, parent_column in FOREIGN_KEYS:
            violations_df = missing_parents(
                tables[name], column, tables[parent].select(parent_column)
            )
            reports.append(
                count_violations(name, column, f"exists in {parent}", violations_df)
            )
        return union_all(reports)

    def _absent(self, name: str, rows: DataFrame, extra_columns: str = "") -> DataFrame:
        """Return the new rows with surrogate keys, filling any stored columns they lack with null."""
        schema = ", ".join(filter(None, [SCHEMAS[name], extra_columns]))
        key, natural_key, *value_columns = as_struct_type(schema).names
        existing_df = self.store.table(name).read_or_empty(schema).drop(MONTH_KEY)
        new_df = new_rows_with_surrogate_keys(
            existing_df, rows.select(natural_key, *value_columns), natural_key, key
        )
        return union_all([existing_df.limit(0), conform_to_schema(new_df, schema)])

    def _append(self, name: str, rows: DataFrame) -> DataFrame:
        self.store.table(name).append(*_apply_storage_layout(name, rows))
        return self._register(name)

    @temporary_stages()
    def _load_calendar(self, fact_dfs: Mapping[str, DataFrame]) -> None:
        keys_df = stage(calendar_keys(fact_dfs, "date", "time"))
        run_concurrently(
            self.store.spark,
            lambda: self.replace("dim_date", date_dimension(keys_df)),
            lambda: self.replace("dim_time", time_dimension(keys_df)),
        )

    def _register(self, name: str) -> DataFrame:
        df = self.read(name)
        self.store.publish(partial(df.createOrReplaceTempView, name))
        return df


def _assign_keys_and_partition(
    fact: str, rows: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Assign surrogate keys to fact rows, then pass them to `_apply_storage_layout`.

    Numbering shuffles each ID range into one task. If a range has enough rows for a month to fill
    a file, that task writes them directly. Only the remaining rows are shuffled a second time.
    """
    key, natural_key = COLUMNS[fact][:2]
    ranged_df = _with_month(
        fact, rows if RANGE_COLUMN in rows.columns else with_ranges(rows, natural_key)
    )
    month_counts_df = ranged_df.groupBy(RANGE_COLUMN, MONTH_KEY).count()
    large_months = F.collect_list(
        F.when(F.col("count") >= MIN_ROWS_PER_FILE, F.col(MONTH_KEY))
    )
    range_stats = (
        month_counts_df.groupBy(RANGE_COLUMN)
        .agg(F.sum("count"), large_months)
        .collect()
    )
    range_sizes = {range_id: size for range_id, size, _ in range_stats}
    large_groups = [
        (range_id, month) for range_id, _, months in range_stats for month in months
    ]
    keyed_df = number_rows(ranged_df, natural_key, key, sizes=range_sizes)
    if not large_groups:
        return _apply_storage_layout(fact, conform_to_schema(keyed_df, SCHEMAS[fact]))
    large_groups_df = F.broadcast(
        small_frame(rows.sparkSession, "_ids int, _month int", large_groups)
    )
    # Null-safe equality adds no filter to either branch, so both reuse the same numbering shuffle.
    join_condition = F.equal_null(RANGE_COLUMN, "_ids") & F.equal_null(
        MONTH_KEY, "_month"
    )
    split_dfs = (
        keyed_df.join(large_groups_df, join_condition, how) for how in ("anti", "semi")
    )
    return _apply_storage_layout(
        fact, *(conform_to_schema(df, SCHEMAS[fact]) for df in split_dfs)
    )


def _apply_storage_layout(
    name: str, rows: DataFrame, *prepartitioned_dfs: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return a table's rows in their storage layout, along with its partition columns.

    `prepartitioned_dfs` hold additional fact rows that keep their current partitioning.
    """
    if name not in FACTS:
        return rows, []
    date_column = f"{FACTS[name]}_date_key"
    time_column = f"{FACTS[name]}_time_key"
    # Rebalancing splits skewed months across several tasks and coalesces small ones.
    rebalanced_df = _with_month(name, rows).hint("rebalance", MONTH_KEY)
    combined_df = union_all(
        [rebalanced_df, *(_with_month(name, df) for df in prepartitioned_dfs)]
    )
    return combined_df.sortWithinPartitions(MONTH_KEY, date_column, time_column), [
        MONTH_KEY
    ]


def _with_month(fact: str, rows: DataFrame) -> DataFrame:
    date_key_column = F.col(f"{FACTS[fact]}_date_key")
    return rows.withColumn(MONTH_KEY, F.floor(date_key_column / 100).cast("int"))
