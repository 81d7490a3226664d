"""Intermediate models: joins and aggregations shared by several marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import EURO_TYPE, line_cents, ratio, sum_as_euros
from storemart.models.staging import stg_order_items, stg_orders
from storemart.operators.joins import lookup_join
from storemart.schemas import COMPLETED, FAILED_STATUSES


def aggregate_order_totals(items: DataFrame) -> DataFrame:
    """Aggregate amount, units and line count per `order_id`. Sums of all-null inputs are null."""
    return items.groupBy("order_id").agg(
        sum_as_euros(line_cents()).alias("total_amount"),
        F.sum("quantity").alias("item_count"),
        F.count("*").alias("line_item_count"),
    )


def int_order_items_enriched(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich order lines with order and product attributes.

    Lines without a matching staged order or product are dropped. Orders are joined first to keep
    the catalog's string columns out of that shuffle. Spark broadcasts the catalog only if it is
    small enough; otherwise adaptive query execution (AQE) splits partitions skewed by best sellers.
    Euro amounts, year and month are derived after the joins to reduce shuffle size.
    """
    catalog = products.select(
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"),
        F.col("price_tier").alias("product_price_tier"),
        F.col("unit_price").alias("current_catalog_price"),
    )
    items = stg_order_items.without_derived(items)
    orders = stg_orders.without_derived(orders)
    items_with_orders = lookup_join(items, orders, "order_id", "inner")
    joined = lookup_join(items_with_orders, catalog, "product_id", "inner")
    return stg_orders.derive(stg_order_items.derive(joined)).select(
        "order_item_id",
        "order_id",
        "quantity",
        "unit_price_cents",
        "unit_price",
        "line_total",
        "customer_id",
        "order_date",
        "order_year",
        "order_month",
        F.col("status").alias("order_status"),
        "region",
        "currency",
        *catalog.columns,
    )


def int_customer_orders(orders: DataFrame, items: DataFrame, as_of: date) -> DataFrame:
    """Aggregate order counts, revenue, first and last order dates, and recency per customer.

    Orders are deduplicated first to avoid three distinct counts, which would quadruple the
    shuffled rows. Revenue covers all statuses and still includes duplicate rows.
    """
    distinct_orders = orders.groupBy("order_id", "customer_id").agg(
        F.count("*").alias("copies"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.bool_or(F.col("status") == COMPLETED).alias("completed"),
        F.bool_or(F.col("status").isin(*FAILED_STATUSES)).alias("failed"),
    )
    amount = F.col("total_amount")
    has_id = F.col("order_id").isNotNull()
    revenue = F.sum(amount * F.col("copies"))
    priced_row_count = F.sum(F.when(amount.isNotNull(), F.col("copies")))
    return (
        distinct_orders.join(aggregate_order_totals(items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            revenue.cast(EURO_TYPE).alias("total_revenue"),
            ratio(revenue, priced_row_count).alias("avg_order_value"),
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
            F.datediff(F.lit(as_of), F.max("last_date")).alias("days_since_last_order"),
            F.count_if(has_id & F.col("completed")).alias("completed_orders"),
            F.count_if(has_id & F.col("failed")).alias("failed_orders"),
        )
    )
