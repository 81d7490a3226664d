"""Entry points that build one model from a folder of raw tables, publish it and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storemart.defaults import AS_OF
from storemart.models import reports
from storemart.models.build import BuildOptions, build_models
from storemart.models.graph import MODELS, Models
from storemart.sources.tables import RawTables
from storemart.warehouse.layers import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders with year and month, excluding test and sample orders."""
    return _read_published_model(spark, data_dir, "stg_orders")


def stg_customers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return customers with standardised names and codes, and their account age."""
    return _read_published_model(spark, data_dir, "stg_customers", as_of)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product catalog with euro prices and price tiers."""
    return _read_published_model(spark, data_dir, "stg_products")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with euro prices and exact totals."""
    return _read_published_model(spark, data_dir, "stg_order_items")


def int_order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched with order and product attributes."""
    return _read_published_model(spark, data_dir, "int_order_items_enriched")


def int_customer_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return order counts, revenue and recency per customer."""
    return _read_published_model(spark, data_dir, "int_customer_orders", as_of)


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table, built with a full refresh."""
    return _read_published_model(spark, data_dir, "fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line fact table."""
    return _read_published_model(spark, data_dir, "fct_order_items")


def dim_customers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the customer dimension with segments and lifetime value tiers."""
    return _read_published_model(spark, data_dir, "dim_customers", as_of)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with order activity."""
    return _read_published_model(spark, data_dir, "dim_products")


def rpt_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue report, sorted by date descending."""
    return reports.sort_by_date_desc(
        _read_published_model(spark, data_dir, "rpt_daily_revenue")
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region with growth and rank. This analysis is not materialized."""
    return reports.revenue_by_region(
        Models.in_folder(spark, data_dir)["fct_order_items"]
    )


def _read_published_model(
    spark: SparkSession, data_dir: str, name: str, as_of: date = AS_OF
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    model = MODELS[name]
    options = BuildOptions(select=[name], full_refresh=True, compute_upstream=True)
    models = build_models(
        warehouse, RawTables.in_folder(spark, data_dir), as_of, options
    )
    return (
        warehouse.read_view(model.table)
        if model.materialized == "view"
        else models[name]
    )
