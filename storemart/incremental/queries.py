"""Entry points for incremental loads and audits of the input tables in a data directory.

Each load writes to a new scratch warehouse, or resumes from an existing `warehouse` if given.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storemart.defaults import START_DATE
from storemart.incremental.feed import (
    compute_arrival_lateness,
    compute_fact_drift,
    merge_feed_runs,
    get_orders_before,
    repair_drift,
)
from storemart.incremental.lines import LineFeeds, refresh_lines, with_report_revenue
from storemart.incremental.merge import MergeWindow, merge_unambiguous_orders
from storemart.models.graph import FCT_ORDERS, Models
from storemart.models.marts import fct_orders
from storemart.sources.tables import read_table
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import LOADED_AT, with_load_timestamp

MONTHLY_CUTOFFS = tuple(datetime(2026, month, 1) for month in (1, 2, 3, 4))
LINE_CUTOFFS = (
    datetime(2026, 1, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 30),
    datetime.max,
)


def fct_orders_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the order fact table after four monthly merges, each from the high-water mark."""
    return fct_orders_lookback(spark, data_dir, 0, warehouse)


def fct_orders_lookback(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 30,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the order fact table after four monthly merges with a lookback for late changes."""
    fact = (warehouse or Warehouse.scratch(spark)).table(FCT_ORDERS)
    feed = read_table(spark, data_dir, "order_feed")
    items = Models.in_folder(spark, data_dir)["stg_order_items"]
    merge_feed_runs(fact, feed, items, MONTHLY_CUTOFFS, MergeWindow(lookback_days))
    return fact.read().drop(LOADED_AT)


def fct_orders_start_date(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill an empty order fact table from `start_date`, quarantining ambiguous orders."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = Models.in_folder(spark, data_dir)
    fact = warehouse.table(FCT_ORDERS)
    if not fact.exists():
        fact.overwrite(with_load_timestamp(models["fct_orders"]).filter("false"))
    window = MergeWindow(start_date=start_date)
    merge_unambiguous_orders(
        warehouse, models["stg_orders"], models["stg_order_items"], window
    )
    return fact.read().drop(LOADED_AT)


def fct_order_items_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = LINE_CUTOFFS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh only changed days of the line item fact table and return it with report revenue."""
    warehouse = warehouse or Warehouse.scratch(spark, grain="day")
    feeds = LineFeeds(
        read_table(spark, data_dir, "order_feed"),
        read_table(spark, data_dir, "order_item_feed"),
        Models.in_folder(spark, data_dir)["stg_products"],
    )
    for cutoff in cutoffs:
        refresh_lines(warehouse, feeds, cutoff)
    return with_report_revenue(warehouse)


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that differ between the monthly merges and a full rebuild."""
    return compute_fact_drift(
        fct_orders_incremental(spark, data_dir), _rebuild_order_fact(spark, data_dir)
    )


def fct_orders_repaired(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the order fact table after running the monthly merges and repairing any drift."""
    warehouse = warehouse or Warehouse.scratch(spark)
    fct_orders_incremental(spark, data_dir, warehouse)
    fact = warehouse.table(FCT_ORDERS)
    repair_drift(fact, _rebuild_order_fact(spark, data_dir))
    return fact.read().drop(LOADED_AT)


def order_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, for use in choosing a lookback period."""
    return compute_arrival_lateness(read_table(spark, data_dir, "order_feed"))


def _rebuild_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = get_orders_before(
        read_table(spark, data_dir, "order_feed"), MONTHLY_CUTOFFS[-1]
    )
    return fct_orders(orders, Models.in_folder(spark, data_dir)["stg_order_items"])
