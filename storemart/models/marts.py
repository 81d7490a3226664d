"""Fact and dimension tables of the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import euros_or_zero
from storemart.functions.tiers import lifetime_value_tier, recency_segment
from storemart.models.intermediate import aggregate_order_totals
from storemart.operators.joins import lookup_join
from storemart.schemas import COMPLETED

# Sentinel recency for customers who have no dated order.
NEVER_ORDERED_DAYS = 9999


def fct_orders(
    orders: DataFrame, items: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per staged order with its line totals, or 0 if it has no lines.

    `carry` lists additional columns of `orders` to pass through.
    """
    return lookup_join(orders, aggregate_order_totals(items), "order_id").select(
        "order_id",
        "customer_id",
        "order_date",
        "order_year",
        "order_month",
        "region",
        "status",
        "currency",
        euros_or_zero(F.col("total_amount")).alias("total_amount"),
        F.zeroifnull("item_count").alias("item_count"),
        F.zeroifnull("line_item_count").alias("line_item_count"),
        F.col("status").eqNullSafe(COMPLETED).alias("is_completed"),
        *carry,
    )


def fct_order_items(enriched: DataFrame) -> DataFrame:
    """Return one row per order line. Revenue is recognised once the order is completed."""
    return enriched.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "product_price_tier",
        "quantity",
        "unit_price_cents",
        "unit_price",
        "line_total",
        "order_date",
        "order_year",
        "order_month",
        "order_status",
        "region",
        "currency",
        F.col("order_status").eqNullSafe(COMPLETED).alias("is_revenue_recognized"),
    )


def dim_customers(customers: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Build the customer dimension with order history, recency segment and lifetime value tier.

    Customers with no orders are in the `new` segment, regardless of signup date.
    """
    recency = F.col("days_since_last_order")
    segment = F.when(F.col("total_orders").isNull(), "new").otherwise(
        recency_segment(recency)
    )
    return lookup_join(customers, customer_orders, "customer_id").select(
        *customers.columns,
        F.zeroifnull("total_orders").alias("total_orders"),
        euros_or_zero(F.col("total_revenue")).alias("total_revenue"),
        F.zeroifnull("avg_order_value").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.coalesce(recency, F.lit(NEVER_ORDERED_DAYS)).alias("days_since_last_order"),
        F.zeroifnull("completed_orders").alias("completed_orders"),
        F.zeroifnull("failed_orders").alias("failed_orders"),
        segment.alias("customer_segment"),
        lifetime_value_tier(F.col("total_revenue")).alias("lifetime_value_tier"),
    )


def dim_products(products: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build the product dimension. A product is active if it was ever ordered, in any status."""
    activity = enriched.groupBy("product_id").agg(
        F.count("*").alias("times_ordered"),
        F.sum("quantity").alias("total_units_sold"),
        F.max("order_date").alias("last_order_date"),
    )
    return products.join(activity, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "price_tier",
        "unit_price_cents",
        "unit_price",
        F.zeroifnull("times_ordered").alias("times_ordered"),
        F.zeroifnull("total_units_sold").alias("total_units_sold"),
        "last_order_date",
        F.col("times_ordered").isNotNull().alias("is_active"),
    )
