"""Entity resolution and deduplication for customers and products."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.contacts import normalize_email, normalize_phone
from cleanmart.functions.dates import time_literal
from cleanmart.functions.text import fold_homoglyphs
from cleanmart.operators.components import connected_components, undirected_links
from cleanmart.operators.distances import hops_to_min_id
from cleanmart.operators.duplicates import (
    latest_value,
    matching_groups,
    matching_pairs,
    min_record,
)
from cleanmart.operators.id_mapping import (
    linked_ids,
    match_on_values,
    merge_links,
    build_id_mapping,
    map_to_current_ids,
)
from cleanmart.operators.numbering import number_groups
from cleanmart.operators.skew import lookup_join, remap_values
from cleanmart.quality import drop_orphans
from cleanmart.retail.rules import DEFAULT_RUN_TIME
from cleanmart.retail.shop import Shop, order_value, shop_for_reports
from cleanmart.runtime.scratch import stage
from cleanmart.sources.inputs import Inputs, read_input, read_inputs
from cleanmart.sources.store import Store


def resolve_ids(spark: SparkSession, data: Inputs) -> DataFrame:
    """Map every customer id, including retired ids, to the smallest id in its connected component.

    Links are undirected and may form chains of any length, cycles and hubs. An id without links
    maps to itself. The job fails rather than return a mapping that has not converged.
    """
    customers, links = read_inputs(spark, data, "shop_customers", "id_links")
    return build_id_mapping(links, customers.select("customer_id"))


def id_chain_hops(spark: SparkSession, data: Inputs) -> DataFrame:
    """Traverse links recursively to find each id's canonical id and shortest-path distance to it.

    `hops` is 0 for a canonical id. The larger it is, the more links must be correct for the merge
    to be valid.
    """
    customers, links = read_inputs(spark, data, "shop_customers", "id_links")
    ids = linked_ids(links).union(customers.select("customer_id")).dropna().distinct()
    return ids.join(hops_to_min_id(links), "id", "left").withColumns(
        {"new_id": F.coalesce("new_id", "id"), "hops": F.coalesce("hops", F.lit(0))}
    )


def id_chain_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile each connected component of ids to detect oversized merges, hubs and cycles.

    Run this before deduplicating, since one incorrect link merges two users. Duplicate, reversed
    and self-links are ignored, and `max_links` is the maximum degree in the component.
    """
    links = stage(undirected_links(read_input(spark, data, "id_links")))
    degrees = linked_ids(links).groupBy("id").agg(F.count("*").alias("degree"))
    return (
        degrees.join(connected_components(links), "id")
        .groupBy("new_id")
        .agg(
            F.count("*").alias("n_ids"),
            F.expr("sum(degree) div 2").alias("n_links"),
            F.max("degree").alias("max_links"),
        )
        .withColumn("has_cycle", F.col("n_links") >= F.col("n_ids"))
    )


def resolve_ids_incremental(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    since: datetime = datetime(2026, 7, 1),
) -> DataFrame:
    """Merge links created at or after `since` into the stored `id_mapping`, and return the changes.

    If `output` has no mapping, it is first built from the earlier links. Returns the ids that are
    new or whose canonical id changed, with their `previous_id`.
    """
    links = read_input(spark, data, "id_links")
    is_recent = (F.col("linked_at") >= time_literal(since)).eqNullSafe(True)
    mapping_table = Store(spark, output).table("id_mapping")
    if not mapping_table.exists():
        mapping_table.replace(build_id_mapping(links.filter(~is_recent)))
    merged = stage(merge_links(mapping_table.read(), links.filter(is_recent)))
    mapping_table.replace(merged.select("id", "new_id"))
    return merged.filter(~F.col("previous_id").eqNullSafe(F.col("new_id")))


def dedupe_by_resolved_id(spark: SparkSession, data: Inputs) -> DataFrame:
    """Deduplicate source customer records by resolved id, keeping the smallest customer id's row.

    Values are not cleaned and all come from a single row. `n_records` is the row count before
    deduplication. See `merge_customer_records` for column-level survivorship.
    """
    customers, links = read_inputs(spark, data, "shop_customers", "id_links")
    records = customers.dropna(subset="customer_id").withColumn(
        "new_id", F.col("customer_id")
    )
    return (
        remap_values(records, "new_id", connected_components(links))
        .groupBy("new_id")
        .agg(
            min_record(customers.columns).alias("record"),
            F.count("*").alias("n_records"),
        )
        .select("new_id", "record.*", "n_records")
    )


def merge_customer_records(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge each user's clean customer records into a golden record, preserving contact details.

    Each field takes its latest non-null value. Records with a null `created_at` are treated as the
    oldest, and ties are broken by the highest id.
    """
    customers = Shop(spark, data, run_time).clean("customers")
    id_mapping = connected_components(read_input(spark, data, "id_links"))
    latest_values = (
        latest_value(name, order_by=["created_at", "customer_id"]).alias(name)
        for name in ("full_name", "email", "phone", "city")
    )
    return (
        customers.join(id_mapping, F.col("customer_id") == F.col("id"), "left")
        .groupBy(F.coalesce("new_id", "customer_id").alias("new_id"))
        .agg(
            *latest_values,
            F.min("created_at").alias("first_created_at"),
            F.count("*").alias("n_records")
        )
    )


def relink_orphan_orders(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the orders that are orphaned only because their customer's id has changed.

    `relinked_id` is the same user's smallest id among the clean customers. Using it in place of
    `customer_id` would allow the order to be loaded into the warehouse.
    """
    shop = Shop(spark, data, run_time)
    orders = shop.orders_with_known("products")
    id_mapping = map_to_current_ids(
        read_input(spark, data, "id_links"), shop.surviving_ids("customers")
    )
    foreign_keys = shop.foreign_keys(
        "orders", {"customers": id_mapping.toDF("customer_id", "relinked_id")}
    )
    return drop_orphans(orders, foreign_keys).select(
        "order_id",
        "customer_id",
        "relinked_id",
        order_value().alias("total_amount"),
        "currency",
    )


def resolved_customer_spend(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate clean orders by resolved customer id and currency.

    Includes orders placed under retired ids, which the warehouse drops as orphans. This gives total
    spend per user, whereas `top_customers` gives spend per id.
    """
    orders = Shop(spark, data, run_time).clean("orders")
    spend_by_id = orders.groupBy(F.col("customer_id").alias("id"), "currency").agg(
        F.count("*").alias("total_orders"),
        F.sum(order_value()).alias("buy_sum"),
        F.max("order_timestamp").alias("last_order"),
    )
    return (
        spend_by_id.join(
            connected_components(read_input(spark, data, "id_links")), "id", "left"
        )
        .groupBy(F.coalesce("new_id", "id").alias("new_id"), "currency")
        .agg(
            F.count("*").alias("n_ids"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("buy_sum").alias("buy_sum"),
            F.to_date(F.max("last_order")).alias("last_order_date"),
        )
    )


def match_customers_by_contact(spark: SparkSession, data: Inputs) -> DataFrame:
    """Group the customer ids that are connected by a shared email address or phone number.

    A placeholder address merges all customers who share it; use `group_size` to spot these cases.
    """
    customers = read_input(spark, data, "shop_customers").dropna(subset="customer_id")
    contacts = F.array(normalize_email(F.col("email")), normalize_phone(F.col("phone")))
    groups = stage(
        match_on_values(customers.select("customer_id", F.explode(contacts)))
    )
    group_sizes = groups.groupBy("new_id").agg(F.count("*").alias("group_size"))
    return lookup_join(groups, group_sizes, "new_id").select(
        F.col("id").alias("customer_id"), "new_id", "group_size"
    )


def homoglyph_groups(spark: SparkSession, data: Inputs) -> DataFrame:
    """Normalise Cyrillic homoglyphs in product names, and assign a group id to each distinct name.

    Visually identical names share a `new_id`, numbered from 0 in name order. All rows are returned,
    sorted by normalised name, and null names get a null `new_id`.
    """
    products = read_input(spark, data, "shop_products")
    normalized = products.select(
        F.col("product_id").alias("id"),
        fold_homoglyphs(F.col("product_name")).alias("name"),
    )
    # The extra sort keys let range partitioning split a skewed name, even among exact duplicates.
    sort_keys = F.asc_nulls_last("name"), "id", F.spark_partition_id()
    return number_groups(normalized, "name", "new_id").orderBy(*sort_keys)


def duplicate_groups(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the products that share a name and category, each with its group's smallest id.

    Reports the same matches as `duplicate_pairs`, in one row per product regardless of group size.
    """
    products = read_input(spark, data, "shop_products")
    return matching_groups(products, "product_id", ["product_name", "category"])


def duplicate_pairs(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the unique pairs of different products with the same name and category.

    Matching is exact and null-safe, and `id1` is the smaller id. A group of k products produces
    k(k - 1)/2 rows, so prefer `duplicate_groups` when groups can be large.
    """
    products = read_input(spark, data, "shop_products")
    return matching_pairs(
        products, "product_id", ["product_name", "category"], report=["category"]
    )


def get_merged_product_sales(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Sum units ordered by homoglyph-normalised product name and category.

    A product listed under several ids would otherwise have its sales split. Each merged product is
    identified by its smallest `product_id`, and is included even if it has no sales.
    """
    shop = shop_for_reports(spark, data, run_time)
    orders = shop.orders_with_known("customers")
    units = orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        shop.clean("products")
        .join(units, "product_id", "left")
        .groupBy(fold_homoglyphs(F.col("product_name")).alias("name"), "category")
        .agg(
            F.min("product_id").alias("product_id"),
            F.count("*").alias("n_products"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        )
        .select("product_id", "name", "category", "n_products", "units")
    )
