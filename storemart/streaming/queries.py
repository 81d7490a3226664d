"""Queries that run a stream over the available input in a data directory and return its table.

A stream starts in a new scratch warehouse, or resumes in the `warehouse` of an earlier call.
"""

from pyspark.sql import DataFrame, SparkSession

from storemart.ingest.outbox import Outbox
from storemart.models.graph import Models
from storemart.sources.landing import stream_batch_files
from storemart.sources.tables import stream_table
from storemart.streaming import batches, orders, polls
from storemart.streaming.runner import AVAILABLE_NOW
from storemart.warehouse.layers import Warehouse


def stream_api_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the API polls as JSON batches and return the hourly ingestion totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    outbox = Outbox(spark, warehouse.folder("landing", "outbox"))
    polls.ingest_polls(
        warehouse, stream_table(spark, data_dir, "api_fetches"), outbox, AVAILABLE_NOW
    )
    return warehouse.table(polls.HOURLY_INTAKE).read()


def stream_batch_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the batch files into the raw tables and return the resulting order fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    batches.load_batch_files(
        warehouse, stream_batch_files(spark, data_dir), AVAILABLE_NOW
    )
    fact = warehouse.table(batches.LANDED_ORDERS).read()
    return fact.drop("order_year", "order_month", "is_completed")


def stream_batch_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the validation status of each batch file."""
    warehouse = warehouse or Warehouse.scratch(spark)
    batches.validate_batch_files(
        warehouse, stream_batch_files(spark, data_dir), AVAILABLE_NOW
    )
    return warehouse.table(batches.BATCH_STATUSES).read().drop("landed_at")


def stream_customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of the customers in the batch files."""
    warehouse = warehouse or Warehouse.scratch(spark)
    batches.track_customers(
        warehouse, stream_batch_files(spark, data_dir), AVAILABLE_NOW
    )
    return warehouse.table(batches.CUSTOMER_HISTORY).read()


def stream_fct_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the order fact table built from the latest version of each order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    items = Models.in_folder(spark, data_dir)["stg_order_items"]
    orders.maintain_order_fact(
        warehouse, _stream_order_feed(spark, data_dir), items, AVAILABLE_NOW
    )
    return warehouse.table(orders.LIVE_ORDERS).read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the daily revenue report built from the latest version of each order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = Models.in_folder(spark, data_dir)
    items = models["stg_order_items"]
    products = models["stg_products"]
    orders.maintain_daily_revenue(
        warehouse, _stream_order_feed(spark, data_dir), items, products, AVAILABLE_NOW
    )
    return (
        warehouse.table(orders.LIVE_DAILY_REVENUE)
        .read()
        .drop("order_year", "order_month")
    )


def stream_order_intake(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the order feed's delivery counts per five-minute window and region."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders.monitor_intake(warehouse, _stream_order_feed(spark, data_dir), AVAILABLE_NOW)
    return warehouse.table(orders.ORDER_INTAKE).read()


def stream_status_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the status transitions of each order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders.track_status_changes(
        warehouse, _stream_order_feed(spark, data_dir), AVAILABLE_NOW
    )
    return warehouse.table(orders.STATUS_CHANGES).read()


def _stream_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_feed")
