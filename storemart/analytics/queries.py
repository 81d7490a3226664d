"""Predefined analytics queries over the raw tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from storemart.analytics import baskets, customers, estimates, products, revenue, rollup
from storemart.defaults import AS_OF
from storemart.models.graph import Models
from storemart.warehouse.layers import Warehouse


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and customers by month, region and category, with all subtotals."""
    return rollup.build_revenue_cube(
        Models.in_folder(spark, data_dir)["fct_order_items"]
    )


def rolling_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region, with rolling 7-day totals and 90-day active customers."""
    return revenue.compute_rolling_metrics_by_region(
        Models.in_folder(spark, data_dir)["fct_order_items"]
    )


def failed_order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of cancelled or refunded orders by year, category and price tier."""
    return revenue.compute_order_failure_rates(
        Models.in_folder(spark, data_dir)["fct_order_items"]
    )


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per region and month."""
    return products.get_top_products_by_region_and_month(
        Models.in_folder(spark, data_dir)["fct_order_items"]
    )


def product_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prices paid for each product against its catalog price."""
    return products.compute_price_drift(
        Models.in_folder(spark, data_dir)["int_order_items_enriched"]
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and add the cumulative revenue share."""
    return products.compute_revenue_concentration(
        Models.in_folder(spark, data_dir)["fct_order_items"]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-order cohort."""
    return customers.compute_cohort_retention(
        Models.in_folder(spark, data_dir)["fct_orders"]
    )


def segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customer transitions between recency segments over the 365 days up to `as_of`."""
    models = Models.in_folder(spark, data_dir, as_of)
    start = as_of - timedelta(365)
    return customers.count_segment_transitions(
        models["stg_customers"], models["fct_orders"], start, as_of
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most frequent co-purchases in completed orders."""
    return baskets.get_top_co_purchases(_load_basket_items(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four products found in at least ten completed orders."""
    return baskets.find_frequent_itemsets(_load_basket_items(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per day and region, then estimate distinct customers from them."""
    sketches = estimates.build_daily_customer_sketches(
        Models.in_folder(spark, data_dir)["stg_orders"]
    )
    return estimates.estimate_distinct_customers(
        Warehouse.scratch(spark).publish(estimates.DAILY_CUSTOMER_SKETCHES, sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of completed order values per region and year."""
    return estimates.estimate_order_value_quantiles(
        Models.in_folder(spark, data_dir)["fct_orders"]
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently ordered products, based on the raw order lines."""
    return estimates.get_best_sellers(
        Models.in_folder(spark, data_dir)["raw_order_items"]
    )


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    models = Models.in_folder(spark, data_dir)
    return baskets.get_basket_items(models["stg_orders"], models["stg_order_items"])
