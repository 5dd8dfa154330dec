"""Sales reports over the stored star schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.frames import conform_to_schema, union_all
from cleanmart.operators.merging import not_in
from cleanmart.retail.warehouse import Warehouse
from cleanmart.runtime.scratch import stage

SCHEMA = (
    "report string, item_key bigint, name string, value double, last_order_date date"
)


def period_reports(warehouse: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Return the union of five sales reports for orders in an inclusive date range.

    Orders are aggregated before joining to avoid skew from high-volume customers or products.
    """
    orders = warehouse.read_period("fact_orders", start_date, end_date)
    customers = warehouse.read("dim_customer").withColumnRenamed("full_name", "name")
    products = warehouse.read("dim_product").withColumnRenamed("product_name", "name")
    revenue = F.sum("total_amount").alias("revenue")

    customer_totals = stage(
        orders.groupBy("customer_key").agg(
            revenue,
            F.count("*").alias("n_orders"),
            F.max("order_date_key").alias("last_day"),
        )
    )
    buyers = customer_totals.join(customers, "customer_key")
    units_sold = orders.groupBy("product_key").agg(F.sum("quantity").alias("units"))
    monthly_revenue = orders.groupBy(
        F.floor(F.col("order_date_key") / 100).alias("month")
    ).agg(revenue)
    top_by_revenue = buyers.orderBy(F.round("revenue", 4).desc(), "customer_id").limit(
        10
    )
    top_by_order_count = buyers.orderBy(F.desc("n_orders"), "customer_id").limit(5)
    top_products = (
        units_sold.join(products, "product_key")
        .orderBy(F.desc("units"), "product_id")
        .limit(15)
    )
    last_order_date = F.to_date(F.col("last_day").cast("string"), "yyyyMMdd")

    def build_report(
        name: str, df: DataFrame, key: str, **columns: Column
    ) -> DataFrame:
        return df.withColumns(
            {"report": F.lit(name), "item_key": F.col(key), **columns}
        )

    reports = [
        build_report(
            "top_customers", top_by_revenue, "customer_key", value=F.col("revenue")
        ),
        build_report(
            "monthly_revenue", monthly_revenue, "month", value=F.col("revenue")
        ),
        build_report(
            "popular_products", top_products, "product_key", value=F.col("units")
        ),
        build_report(
            "top_buyers_last_order",
            top_by_order_count,
            "customer_key",
            value=F.col("n_orders"),
            last_order_date=last_order_date,
        ),
        build_report(
            "customers_without_orders",
            not_in(customers, customer_totals, "customer_key"),
            "customer_key",
        ),
    ]
    return conform_to_schema(union_all(reports), SCHEMA)
