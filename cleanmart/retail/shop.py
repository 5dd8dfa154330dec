"""Retail source tables at each stage of cleaning."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.operators.numbering import number_rows, with_ranges
from cleanmart.operators.skew import HotKeys, hot_keys_by_column
from cleanmart.quality import ForeignKey, Verdicts, drop_orphans, validate
from cleanmart.retail.rules import DEFAULT_RUN_TIME, PARENTS, shop_rules
from cleanmart.runtime.parallel import map_concurrently, run_concurrently
from cleanmart.runtime.scratch import stage, stage_and_count
from cleanmart.sources.inputs import Inputs, read_input
from cleanmart.sources.store import Store

# Parent DataFrames by source name. Each contains the source's primary key, which must be unique,
# and any columns to join onto the child rows.
Parents = Mapping[str, DataFrame]

# Returns a source's valid, non-orphan rows, enriched with the extra columns of its parents.
RowFilter = Callable[[str, Parents], DataFrame]


def order_value() -> Column:
    """Return the order total in the order's own currency."""
    return F.col("quantity") * F.col("unit_price")


def filter_child_tables(
    spark: SparkSession, row_filter: RowFilter, parents: Parents
) -> dict[str, DataFrame]:
    """Return the valid orders, payments and events, given the valid customers and products."""

    def filter_orders_and_payments() -> dict[str, DataFrame]:
        orders_df = row_filter("orders", parents)
        payments_df = row_filter("payments", {"orders": orders_df.select("order_id")})
        return {"orders": orders_df, "payments": payments_df}

    sales_dfs, events_df = run_concurrently(
        spark, filter_orders_and_payments, lambda: row_filter("events", parents)
    )
    return {**sales_dfs, "events": events_df}


class Shop:
    """Reads and validates the `shop_<source>` input tables."""

    def __init__(
        self, spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
    ):
        self.spark = spark
        self.run_time = run_time
        self.rules = shop_rules(run_time)
        self._data = data
        self._delivered: dict[str, DataFrame] = {}
        self._verdicts: dict[str, Verdicts] = {}
        self._hot: dict[str, dict[str, HotKeys]] = {}

    def delivered(self, source: str) -> DataFrame:
        """Return the source table before any cleaning."""
        if source not in self._delivered:
            self._delivered[source] = read_input(
                self.spark, self._data, f"shop_{source}"
            )
        return self._delivered[source]

    def verdicts(self, source: str) -> Verdicts:
        """Validate the source's distinct rows against its own rules."""
        if source not in self._verdicts:
            hot_keys = self._hot_keys(source).get(self.rules[source].key)
            self._verdicts[source] = validate(
                self.delivered(source), self.rules[source], hot_keys
            )
        return self._verdicts[source]

    def final_verdicts(
        self, source: str, parents: Parents, all_columns: bool = False
    ) -> Verdicts:
        """Return `verdicts` with the valid rows' foreign keys also checked against `parents`.

        With `all_columns`, rows keep their partitioning from validation and only IDs are shuffled.
        This does not apply to sources with a skewed primary key, which aren't partitioned by key.
        """
        reuse_partitioning = all_columns and not self._hot_keys(source).get(
            self.rules[source].key
        )
        return self.verdicts(source).with_foreign_keys(
            self.foreign_keys(source, parents), reuse_partitioning
        )

    def clean(self, source: str) -> DataFrame:
        """Return the rows that pass the source's rules, without checking foreign keys."""
        return self.verdicts(source).accepted()

    def surviving(self, source: str, parents: Parents | None = None) -> DataFrame:
        """Return the clean rows without orphans, cascading rejections from parents to children.

        If `parents` is given, only those are checked, and their extra columns are joined on.
        """
        if parents is None:
            self.prepare(source, *PARENTS[source])
            parents = {name: self.surviving_ids(name) for name in PARENTS[source]}
        return drop_orphans(self.clean(source), self.foreign_keys(source, parents))

    def surviving_ids(self, source: str) -> DataFrame:
        return self.surviving(source).select(self.rules[source].key)

    def staged(
        self, source: str, parents: Parents | None = None, ranged: bool = True
    ) -> DataFrame:
        """Materialize the valid, non-orphan rows in a staging table.

        If `ranged`, count the rows during the write and apply `with_ranges` to their key, which
        saves a scan when all of them are numbered.
        """
        valid_df = self.surviving(source, parents)
        if not ranged:
            return stage(valid_df)
        staged_df, metrics = stage_and_count(valid_df, [F.count("*").alias("n_rows")])
        return with_ranges(staged_df, self.rules[source].key, metrics["n_rows"])

    def customer_keys(self) -> DataFrame:
        """Return `(customer_key, customer_id, full_name)` for clean customers, as in the warehouse."""
        customers_df = stage(self.clean("customers").select("customer_id", "full_name"))
        return number_rows(customers_df, "customer_id", "customer_key")

    def orders_with_known(self, parent: str) -> DataFrame:
        """Return clean orders checked against one parent, for reports that join the other one."""
        self.prepare("orders", *PARENTS["orders"])
        return self.surviving("orders", {parent: self.surviving_ids(parent)})

    def orders_with_category(self) -> DataFrame:
        """Return the valid, non-orphan orders with their product's `category`."""
        orders_df = self.orders_with_known("customers")
        categories_df = self.clean("products").select("product_id", "category")
        return drop_orphans(
            orders_df, self.foreign_keys("orders", {"products": categories_df})
        )

    def prepare(self, *sources: str) -> None:
        """Open the sources and sample them for hot keys concurrently, before they are needed."""
        map_concurrently(self.spark, self.verdicts, set(sources) - set(self._verdicts))

    def foreign_keys(self, source: str, parents: Parents) -> list[ForeignKey]:
        """Build the source's foreign keys to `parents`, each named after its parent's primary key."""
        key_columns = {parent: self.rules[parent].key for parent in parents}
        return [
            ForeignKey(
                column, parent, parents[parent], self._hot_keys(source).get(column, {})
            )
            for parent, column in key_columns.items()
        ]

    def _hot_keys(self, source: str) -> dict[str, HotKeys]:
        """Detect hot keys in the primary and foreign key columns with one scan of the input table."""
        if source not in self._hot:
            source_df = self.delivered(source)
            rules = self.rules[source]
            key_columns = (self.rules[name].key for name in (source, *PARENTS[source]))
            present_columns = [
                name for name in key_columns if name in source_df.columns
            ]
            key_exprs = [rules.field(name).read(source_df) for name in present_columns]
            self._hot[source] = dict(
                zip(present_columns, hot_keys_by_column(source_df, key_exprs))
            )
        return self._hot[source]


class LoadedShop(Shop):
    """A `Shop` backed by a load's `raw_<source>` tables, which hold only valid, non-orphan rows."""

    def __init__(self, store: Store):
        super().__init__(store.spark, {})
        self.store = store

    def clean(self, source: str) -> DataFrame:
        return self.store.table(f"raw_{source}").read()

    def delivered(self, source: str) -> DataFrame:
        return self.clean(source)

    def surviving(self, source: str, parents: Parents | None = None) -> DataFrame:
        return (
            self.clean(source)
            if parents is None
            else super().surviving(source, parents)
        )

    def customer_keys(self) -> DataFrame:
        """Read keys from the dimension, since incremental loads assign them in arrival order."""
        dimension = self.store.table("dim_customer")
        if not dimension.exists():
            return super().customer_keys()
        return dimension.read().select("customer_key", "customer_id", "full_name")

    def orders_with_known(self, parent: str) -> DataFrame:
        return self.clean("orders")

    def prepare(self, *sources: str) -> None:
        """Do nothing, since the loaded tables are already validated."""


def shop_for_reports(spark: SparkSession, data: Inputs, run_time: datetime) -> Shop:
    """Build a `Shop` from `data`: either input tables or a load's output directory (much cheaper)."""
    if (
        not isinstance(data, Mapping)
        and Store(spark, data).table("raw_orders").exists()
    ):
        return LoadedShop(Store(spark, data))
    return Shop(spark, data, run_time)
