"""Sales and activity reports over the rows loaded into the warehouse.

`data` may be the output directory of `retail_etl`, which avoids cleaning the data again.

Orders of every status are included, even cancelled and refunded ones. Amounts in different
currencies are summed without conversion unless a report groups by currency.

Reports that group by customer or product aggregate the orders before joining to the dimension
table. That single join both drops orphaned records and looks up the names.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.dates import month_key, month_label, weekday_name
from cleanmart.operators.ranking import descending_order
from cleanmart.retail.rules import DEFAULT_RUN_TIME, PAYMENT_CURRENCIES
from cleanmart.retail.shop import Shop, order_value, shop_for_reports
from cleanmart.sources.inputs import Inputs

# Amounts that differ by less than half a cent are treated as equal.
PAYMENT_TOLERANCE = 0.005


def top_customers(
    spark: SparkSession,
    data: Inputs,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int = 10,
) -> DataFrame:
    """Return the customers with the highest total order value.

    Totals are rounded to four decimals for sorting, so floating-point error does not break ties.
    """
    shop = shop_for_reports(spark, data, run_time)
    totals = _aggregate_by_customer(shop, F.sum(order_value()).alias("buy_sum"))
    return totals.orderBy(F.round("buy_sum", 4).desc(), "customer_id").limit(limit)


def top_buyers_last_order(
    spark: SparkSession,
    data: Inputs,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int = 5,
) -> DataFrame:
    """Return the customers with the most orders, along with their latest order dates.

    This shows whether the most loyal customers are still active. Ties are broken by lowest ID.
    """
    totals = _aggregate_by_customer(
        shop_for_reports(spark, data, run_time),
        F.count("*").alias("total_orders"),
        F.to_date(F.max("order_timestamp")).alias("last_order_date"),
    )
    return totals.orderBy(descending_order("total_orders", "customer_id")).limit(limit)


def customers_without_orders(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the surrogate key and name of each customer with no valid, non-orphaned orders.

    Customers whose orders were all rejected are included; those with only cancelled orders are not.
    """
    shop = shop_for_reports(spark, data, run_time)
    buyers = shop.orders_with_known("products").select("customer_id").distinct()
    non_buyers = shop.customer_keys().join(buyers, "customer_id", "anti")
    return non_buyers.select("customer_key", "full_name")


def popular_products(
    spark: SparkSession,
    data: Inputs,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int = 15,
) -> DataFrame:
    """Return the products with the most units ordered, grouped by ID rather than name."""
    shop = shop_for_reports(spark, data, run_time)
    orders = shop.orders_with_known("customers")
    units = orders.groupBy("product_id").agg(F.sum("quantity").alias("count"))
    return (
        units.join(shop.clean("products"), "product_id")
        .orderBy(descending_order("count", "product_id"))
        .select("product_name", "count")
        .limit(limit)
    )


def monthly_revenue(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the total order value for each month that has orders."""
    order_time = F.col("order_timestamp")
    orders = shop_for_reports(spark, data, run_time).surviving("orders")
    by_month = orders.groupBy(
        F.year(order_time).alias("year"), F.month(order_time).alias("month")
    )
    return by_month.agg(F.sum(order_value()).alias("revenue"))


def revenue_breakdown(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate orders, customers, units and revenue by month, category, status and currency.

    Unlike `monthly_revenue`, this lets consumers exclude cancelled orders and separate currencies.
    """
    year_month = month_key(F.col("order_timestamp")).alias("year_month")
    return (
        shop_for_reports(spark, data, run_time)
        .orders_with_category()
        .groupBy(year_month, "category", "status", "currency")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.sum("quantity").alias("units"),
            F.sum(order_value()).alias("revenue"),
        )
        .withColumn("year_month", month_label(F.col("year_month")))
    )


def event_activity(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count events, customers and products by weekday, hour and event type.

    This shows when site traffic peaks and which events drive it. Timestamps are used as recorded,
    and the distinct counts are exact.
    """
    ts = F.col("event_timestamp")
    events = shop_for_reports(spark, data, run_time).surviving("events")
    group_cols = (
        weekday_name(ts).alias("day_of_week"),
        F.hour(ts).alias("hour"),
        "event_type",
    )
    return events.groupBy(*group_cols).agg(
        F.count("*").alias("n_events"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("product_id").alias("n_products"),
    )


def reconcile_payments(
    spark: SparkSession, data: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reconcile each valid, non-orphaned order against its validated payments.

    The `outcome` is unpaid, other_currency, paid, underpaid or overpaid. `paid_amount` sums only
    the payments in the order's currency.
    """
    shop = shop_for_reports(spark, data, run_time)
    shop.prepare("customers", "products", "orders", "payments")
    currency = F.col("currency")

    # Pivot on the allowed currencies to get one row per order, regardless of its payment count.
    sums = (
        F.sum(F.when(currency == c, F.col("amount"))).alias(c)
        for c in PAYMENT_CURRENCIES
    )
    by_order = shop.clean("payments").groupBy("order_id")
    payments = by_order.agg(F.count("*").alias("n_payments"), *sums)

    paid = F.coalesce(
        *(F.when(currency == c, F.col(c)) for c in PAYMENT_CURRENCIES), F.lit(0.0)
    )
    other_currency_paid = F.coalesce(
        *(F.when(currency != c, F.col(c)) for c in PAYMENT_CURRENCIES)
    )
    outcome = (
        F.when(F.isnull("n_payments"), "unpaid")
        .when(other_currency_paid.isNotNull(), "other_currency")
        .when(F.abs(paid - order_value()) < PAYMENT_TOLERANCE, "paid")
        .when(paid < order_value(), "underpaid")
        .otherwise("overpaid")
    )
    return (
        shop.surviving("orders")
        .join(payments, "order_id", "left")
        .select(
            "order_id",
            order_value().alias("total_amount"),
            F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
            paid.alias("paid_amount"),
            outcome.alias("outcome"),
        )
    )


def _aggregate_by_customer(shop: Shop, *measures: Column) -> DataFrame:
    totals = shop.orders_with_known("products").groupBy("customer_id").agg(*measures)
    return (
        shop.clean("customers")
        .select("customer_id", "full_name")
        .join(totals, "customer_id")
    )
