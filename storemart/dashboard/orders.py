"""The order-level dataset for the dashboard, and its CSV export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import line_cents, euros_or_zero, sum_as_euros
from storemart.functions.tiers import recency_segment
from storemart.models.graph import Models
from storemart.operators.joins import lookup_join
from storemart.sources.csv_files import CSV_OPTIONS
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec

EXPORT_TABLE = TableSpec(
    "exports", "orders_enriched", file_format="csv", options=CSV_OPTIONS
)


def with_amount_and_category(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each staged order's `total_amount` and the `category` of its highest-value line.

    The category is chosen from lines with both an amount and a category. Ties are broken
    alphabetically.
    """
    categories = (
        products.filter(F.col("category") != "")
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )
    is_eligible = line_cents().isNotNull() & F.col("category").isNotNull()
    top_line = F.min(F.when(is_eligible, F.struct(-line_cents(), "category")))
    per_order = (
        lookup_join(items, categories, "product_id")
        .groupBy("order_id")
        .agg(
            sum_as_euros(line_cents()).alias("total_amount"),
            top_line["category"].alias("category"),
        )
    )
    joined = lookup_join(orders, per_order, "order_id")
    return joined.withColumn("total_amount", euros_or_zero(F.col("total_amount")))


def with_segment(
    orders: DataFrame, order_history: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Add `customer_segment`, based on each customer's latest order in `order_history`.

    The segment is null for customers missing from `customers`.
    """
    segment = recency_segment(F.datediff(F.lit(as_of), F.max("order_date")))
    segments = (
        order_history.groupBy("customer_id")
        .agg(segment.alias("customer_segment"))
        .join(customers.select("customer_id").distinct(), "customer_id")
    )
    return lookup_join(orders, segments, "customer_id")


def orders_enriched(models: Models) -> DataFrame:
    """Return one row per staged order with all columns the dashboard displays or filters on.

    Enrichment uses left joins to lookups with unique keys, so Catalyst eliminates any join whose
    columns a panel does not use.
    """
    orders = models["stg_orders"]
    orders_with_amounts = with_amount_and_category(
        orders, models["stg_order_items"], models["stg_products"]
    )
    return with_segment(
        orders_with_amounts, orders, models["stg_customers"], models.as_of
    ).select(
        "order_id",
        "order_date",
        "region",
        "status",
        "category",
        "customer_id",
        "total_amount",
        "customer_segment",
    )


def export_orders(warehouse: Warehouse, models: Models) -> DataFrame:
    """Overwrite the CSV export and read it back. Empty strings are read back as null."""
    return warehouse.publish(EXPORT_TABLE, orders_enriched(models))
