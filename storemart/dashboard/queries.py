"""Predefined dashboard queries over the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storemart.dashboard import panels
from storemart.dashboard.orders import EXPORT_TABLE, export_orders, orders_enriched
from storemart.dashboard.panels import NO_FILTER, Selection
from storemart.dashboard.quality_page import build_quality_page
from storemart.ingest.seeds import load_seeds, seeded_tables
from storemart.models.graph import Models
from storemart.quality.results import FAILED_CHECKS
from storemart.sources import landing
from storemart.sources.tables import read_table
from storemart.warehouse.layers import Warehouse

MAIN_REGIONS_2025 = Selection(
    date(2025, 1, 1), date(2025, 12, 31), ("Valdorena", "Puerto Almirel", "Brezoña")
)


def dashboard_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the dashboard's order-level CSV export and read it back."""
    return export_orders(
        warehouse or Warehouse.scratch(spark), Models.in_folder(spark, data_dir)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    filters: Selection = MAIN_REGIONS_2025,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute all business panels for `filters` from a single version of the CSV export.

    An existing export in `warehouse` is reused as is, so changing the filters only costs a read.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    export = warehouse.table(EXPORT_TABLE)
    orders = (
        export.read()
        if export.exists()
        else dashboard_export(spark, data_dir, warehouse)
    )
    return panels.build_panels(filters.apply(orders))


def quality_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality metrics and publish the failed checks to `tests.failed_checks`."""
    warehouse = Warehouse.scratch(spark)
    load_seeds(warehouse, landing.csv_lines(spark, data_dir))
    page = build_quality_page(
        seeded_tables(warehouse).frames, read_table(spark, data_dir, "check_runs")
    )
    warehouse.publish(FAILED_CHECKS, page.failed_checks)
    return page.figures


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and date range available in the dashboard filter."""
    return panels.get_filter_options(Models.in_folder(spark, data_dir)["stg_orders"])


def dashboard_kpis(
    spark: SparkSession, data_dir: str, filters: Selection = NO_FILTER
) -> DataFrame:
    """Return revenue, order count, average order value and active customer count."""
    return panels.kpis(_load_filtered_orders(spark, data_dir, filters))


def dashboard_revenue_by_month(
    spark: SparkSession, data_dir: str, filters: Selection = NO_FILTER
) -> DataFrame:
    """Return revenue per calendar month."""
    return panels.revenue_by_month(_load_filtered_orders(spark, data_dir, filters))


def dashboard_orders_by_region(
    spark: SparkSession, data_dir: str, filters: Selection = NO_FILTER
) -> DataFrame:
    """Count orders per region and rank the regions by descending count."""
    return panels.orders_by_region(_load_filtered_orders(spark, data_dir, filters))


def dashboard_top_categories(
    spark: SparkSession, data_dir: str, filters: Selection = NO_FILTER
) -> DataFrame:
    """Return the top ten product categories by order revenue."""
    return panels.top_categories(_load_filtered_orders(spark, data_dir, filters))


def dashboard_segment_breakdown(
    spark: SparkSession, data_dir: str, filters: Selection = NO_FILTER
) -> DataFrame:
    """Return the count and percentage of orders per customer recency segment."""
    return panels.segment_breakdown(_load_filtered_orders(spark, data_dir, filters))


def dashboard_status_distribution(
    spark: SparkSession, data_dir: str, filters: Selection = NO_FILTER
) -> DataFrame:
    """Return the count and percentage of orders per status."""
    return panels.status_distribution(_load_filtered_orders(spark, data_dir, filters))


def _load_filtered_orders(
    spark: SparkSession, data_dir: str, filters: Selection
) -> DataFrame:
    return filters.apply(orders_enriched(Models.in_folder(spark, data_dir)))
