"""Predefined prediction queries over the raw tables in a data directory.

The default cutoffs are in the past, so each prediction can be backtested against actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storemart.defaults import AS_OF
from storemart.learning.categories import predict_categories
from storemart.learning.churn import predict_churn
from storemart.learning.clusters import cluster_customers, compute_rfm_metrics
from storemart.learning.forecast import count_daily_orders, forecast_orders
from storemart.learning.recommendations import get_purchases_until, recommend
from storemart.models.graph import Models

CHURN_CUTOFF = date(2025, 3, 31)
RECOMMENDATION_CUTOFF = date(2025, 9, 30)
FORECAST_HISTORY = (date(2023, 1, 1), date(2026, 2, 28))


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into four segments by recency, order count and revenue."""
    orders = Models.in_folder(spark, data_dir)["fct_orders"]
    return cluster_customers(compute_rfm_metrics(orders, as_of))


def churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Predict each current customer's risk of placing no orders in the year after `cutoff`."""
    return predict_churn(Models.in_folder(spark, data_dir)["fct_orders"], cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer that they had not purchased by `cutoff`."""
    models = Models.in_folder(spark, data_dir)
    return recommend(
        get_purchases_until(models["fct_order_items"], cutoff), models["stg_products"]
    )


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a valid category for every product from its name."""
    return predict_categories(Models.in_folder(spark, data_dir)["stg_products"])


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, history: tuple[date, date] = FORECAST_HISTORY
) -> DataFrame:
    """Forecast each region's daily orders for the four weeks after the `history` date range."""
    counts = count_daily_orders(Models.in_folder(spark, data_dir)["stg_orders"])
    return forecast_orders(counts, *history)
