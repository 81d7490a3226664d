"""Incremental loads of the order line fact table and the daily revenue report.

Each run processes only orders with a new feed record or an added, removed or updated line since the
last run. It rebuilds their rows, compares them with the stored rows, and restates only the dates
that differ. Both tables then match a full refresh, provided the product catalog is unchanged.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import moment_literal
from storemart.incremental.feed import get_latest_records_before, get_orders_before
from storemart.models.graph import MODELS
from storemart.models.intermediate import int_order_items_enriched
from storemart.models.marts import fct_order_items
from storemart.models.reports import rpt_daily_revenue
from storemart.models.staging import stg_order_items
from storemart.operators.joins import (
    IdRanges,
    symmetric_difference,
    fetch_by_keys,
    lookup_join,
    semi_join,
    anti_join,
)
from storemart.session import materialized
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import LOADED_AT, with_load_timestamp

LINE_FACT = replace(
    MODELS["fct_order_items"].table,
    layer="incremental",
    dated_by="order_date",
    sorted_by="order_id",
)
DAILY_REPORT = replace(
    MODELS["rpt_daily_revenue"].table, layer="incremental", dated_by="report_date"
)


@dataclass(frozen=True)
class LineFeeds:
    """The full order and order line change feeds, plus the staged product catalog."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame

    def fact_at(self, cutoff: datetime) -> DataFrame:
        """Build the order line fact from the latest records before `cutoff`."""
        items = stg_order_items(
            get_latest_records_before(self.items, "order_item_id", cutoff)
        )
        orders = get_orders_before(self.orders, cutoff)
        return fct_order_items(int_order_items_enriched(items, orders, self.products))

    def touched_orders(self, since: datetime, cutoff: datetime) -> DataFrame:
        """Return IDs of orders with a record, or any current or past line, loaded in the period."""
        loaded_at = F.col("loaded_at")
        is_new = (loaded_at >= moment_literal(since)) & (
            loaded_at < moment_literal(cutoff)
        )
        lines = fetch_by_keys(
            self.items,
            _materialize_distinct(self.items.filter(is_new), "order_item_id"),
        )
        order_ids = (
            self.orders.filter(is_new)
            .select("order_id")
            .union(lines.select("order_id"))
        )
        return _materialize_distinct(order_ids.dropna(), "order_id")

    def of_orders(self, order_ids: DataFrame, ids: IdRanges) -> "LineFeeds":
        """Filter the feeds to the given orders, including lines reassigned to other orders."""
        line_ids = _materialize_distinct(
            fetch_by_keys(self.items, order_ids, ids), "order_item_id"
        )
        orders = fetch_by_keys(self.orders, order_ids, ids)
        items = fetch_by_keys(self.items, line_ids)
        return LineFeeds(orders, items, self.products)


def get_last_cutoff(warehouse: Warehouse) -> datetime:
    """Return the cutoff of the last completed run, or `datetime.min` if there is none."""
    last_cutoff = warehouse.table(LINE_FACT).notes().get("cutoff")
    return datetime.fromisoformat(last_cutoff) if last_cutoff else datetime.min


def refresh_lines(warehouse: Warehouse, feeds: LineFeeds, cutoff: datetime) -> None:
    """Refresh both tables up to `cutoff`, setting `last_run` to the run number on restated dates.

    A cutoff at or before the previous one is a no-op. The report is written first and the fact
    write completes the run; a run interrupted in between is finished before the next one starts.
    """
    report_cutoff = warehouse.table(DAILY_REPORT).notes().get("cutoff")
    for run_cutoff in (
        [datetime.fromisoformat(report_cutoff), cutoff] if report_cutoff else [cutoff]
    ):
        if run_cutoff > get_last_cutoff(warehouse):
            _run(warehouse, feeds, run_cutoff)


def with_report_revenue(warehouse: Warehouse) -> DataFrame:
    """Join the stored order lines to the stored report's revenue on date, region and category."""
    lines, report = (warehouse.table(spec).read() for spec in (LINE_FACT, DAILY_REPORT))
    join_key = F.struct("order_date", "region", "product_category").alias("group")
    revenue = report.withColumnRenamed("report_date", "order_date").select(
        join_key, F.col("total_revenue").alias("report_revenue")
    )
    return lookup_join(lines.select("*", join_key), revenue, "group").drop(
        "group", LOADED_AT
    )


def _run(warehouse: Warehouse, feeds: LineFeeds, cutoff: datetime) -> None:
    fact = warehouse.table(LINE_FACT)
    report = warehouse.table(DAILY_REPORT)
    run = int(fact.notes().get("run", 0)) + 1
    metadata = {"run": str(run), "cutoff": cutoff.isoformat()}
    if not fact.exists():
        lines = feeds.fact_at(cutoff).withColumn("last_run", F.lit(run))
        with fact.restating(with_load_timestamp(lines), **metadata) as written:
            report.overwrite(
                with_load_timestamp(rpt_daily_revenue(written)), **metadata
            )
        return

    order_ids = feeds.touched_orders(get_last_cutoff(warehouse), cutoff)
    id_ranges = IdRanges.of(order_ids)
    rebuilt = materialized(feeds.of_orders(order_ids, id_ranges).fact_at(cutoff))
    stored = fact.fetch(order_ids, id_ranges).select(rebuilt.columns)
    changed_dates = _materialize_distinct(
        symmetric_difference(rebuilt, stored), "order_date"
    )
    unchanged_lines = anti_join(fact.fetch(changed_dates), order_ids).select(
        rebuilt.columns
    )
    lines = unchanged_lines.union(semi_join(rebuilt, changed_dates)).withColumn(
        "last_run", F.lit(run)
    )
    with fact.restating(
        with_load_timestamp(lines), changed_dates, **metadata
    ) as written:
        report.restate(
            with_load_timestamp(rpt_daily_revenue(written)),
            changed_dates.toDF("report_date"),
            **metadata
        )


def _materialize_distinct(df: DataFrame, column: str) -> DataFrame:
    """Materialize a column's distinct values so that Spark has accurate size statistics."""
    return materialized(df.select(column).distinct())
