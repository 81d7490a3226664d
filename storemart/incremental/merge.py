"""Incremental loads of the order fact table.

A run selects orders dated on or after the stored high-water mark and merges them by `order_id`.
Cost scales with the increment: the high-water mark is read from the latest partition only, only the
increment's line items are aggregated, and only partitions that gain or lose a row are rewritten.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.defaults import START_DATE
from storemart.models.graph import FCT_ORDERS
from storemart.models.marts import fct_orders
from storemart.operators.joins import IdRanges, fetch_by_keys, semi_join, anti_join
from storemart.session import cached
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import (
    UNDATED,
    StoredTable,
    TableSpec,
    with_load_timestamp,
)

AMBIGUOUS_ORDERS = TableSpec("quarantine", "ambiguous_orders")


@dataclass(frozen=True)
class MergeWindow:
    """The range of order dates that an incremental run processes.

    Without a lookback, orders that arrive or change after a later-dated one has been stored are
    missed. `start_date` applies when the table exists but contains no dated orders.
    """

    lookback_days: int = 0
    start_date: date = START_DATE

    def condition(self, fact: StoredTable) -> Column:
        """Return the filter for orders to merge, matching all rows if `fact` does not exist."""
        if not fact.exists():
            return F.lit(True)
        high_water_date = get_high_water_date(fact)
        lower_bound = (
            self.start_date
            if high_water_date is None
            else high_water_date - timedelta(self.lookback_days)
        )
        return F.col("order_date") >= F.lit(lower_bound)


def get_high_water_date(fact: StoredTable) -> date | None:
    """Return the maximum stored `order_date`, or None if there are no dated orders."""
    dated_periods = [period for period in fact.periods() if period != UNDATED]
    return (
        fact.read(dated_periods[-1:]).agg(F.max("order_date")).first()[0]
        if dated_periods
        else None
    )


@contextmanager
def rows_of_orders(rows: DataFrame, condition: Column) -> Iterator[DataFrame]:
    """Yield all rows of the orders that have at least one row matching `condition`.

    The order ids are cached within the context, so Spark knows their size before planning the join.
    """
    with cached(rows.filter(condition).select("order_id").distinct()) as order_ids:
        yield fetch_by_keys(rows, order_ids)


def merge_orders(
    fact: StoredTable,
    orders: DataFrame,
    items: DataFrame,
    carry: Sequence[str] = (),
    **notes: str
) -> None:
    """Upsert the staged `orders` and their totals into `fact` by `order_id`."""
    if not fact.periods():
        fact.overwrite(with_load_timestamp(fct_orders(orders, items, carry)), **notes)
        return
    with cached(orders):
        order_ids = orders.select("order_id")
        id_ranges = IdRanges.of(order_ids)
        matched_items = semi_join(items.filter(id_ranges.condition()), order_ids)
        fact.merge(
            with_load_timestamp(fct_orders(orders, matched_items, carry)),
            order_ids,
            id_ranges,
            **notes
        )


def refresh_orders(
    fact: StoredTable, orders: DataFrame, items: DataFrame, window: MergeWindow
) -> None:
    """Merge orders, preserving duplicate ids so that data quality checks can detect them.

    An order in the window is replaced by all its source rows, regardless of date, so merging an
    unchanged source produces the same table as a full rebuild.
    """
    if not fact.exists():
        merge_orders(fact, orders, items)
        return
    with rows_of_orders(orders, window.condition(fact)) as increment:
        merge_orders(fact, increment, items)


def merge_unambiguous_orders(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, window: MergeWindow
) -> None:
    """Merge orders while keeping `order_id` unique.

    Identical rows are deduplicated. An id with conflicting rows cannot be resolved safely, so its
    rows are quarantined and the fact table is left unchanged for that id.
    """
    fact = warehouse.table(FCT_ORDERS)
    with cached(orders.filter(window.condition(fact)).distinct()) as distinct_orders:
        duplicate_ids = (
            distinct_orders.groupBy("order_id")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        with cached(duplicate_ids) as ambiguous_ids:
            warehouse.table(AMBIGUOUS_ORDERS).merge(
                semi_join(distinct_orders, ambiguous_ids), ambiguous_ids
            )
            merge_orders(fact, anti_join(distinct_orders, ambiguous_ids), items)
