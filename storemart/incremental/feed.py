"""Incremental loads from the order change feed, which emits a record whenever an order changes."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.dates import moment_literal
from storemart.functions.money import EURO_TYPE, euros_or_zero, percent
from storemart.incremental.merge import MergeWindow, merge_orders, rows_of_orders
from storemart.models.staging import stg_orders
from storemart.operators.joins import union_all, semi_join
from storemart.operators.sequences import with_adjacent_value
from storemart.session import cached
from storemart.warehouse.table import StoredTable, with_load_timestamp

ORDER_ATTRIBUTES = ("customer_id", "order_date", "status", "region", "currency")


def get_latest_records_before(feed: DataFrame, key: str, cutoff: datetime) -> DataFrame:
    """Return the latest record per key before `cutoff`. Ties on `loaded_at` are exact duplicates.

    `max_by` is applied per column because aggregating a struct forces Spark to sort all rows.
    """
    latest_cols = [
        F.max_by(name, "loaded_at").alias(name) for name in feed.columns if name != key
    ]
    before_cutoff = feed.filter(F.col("loaded_at") < moment_literal(cutoff))
    return before_cutoff.groupBy(key).agg(*latest_cols).select(feed.columns)


def get_orders_before(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return staged orders built from each order's latest feed record before `cutoff`."""
    return stg_orders(get_latest_records_before(feed, "order_id", cutoff))


def merge_feed_run(
    fact: StoredTable,
    feed: DataFrame,
    items: DataFrame,
    cutoff: datetime,
    window: MergeWindow,
    run: int,
) -> None:
    """Run one incremental load from the feed, setting `last_run` to `run` on the merged rows."""
    in_window = window.condition(fact)
    # Orders with no record in the merge window cannot qualify, so skip reading their history.
    with (
        rows_of_orders(feed, in_window) if fact.exists() else nullcontext(feed)
    ) as records:
        orders = get_orders_before(records, cutoff).filter(in_window)
        updates = orders.withColumn("last_run", F.lit(run))
        merge_orders(fact, updates, items, carry=["last_run"], run=str(run))


def merge_feed_runs(
    fact: StoredTable,
    feed: DataFrame,
    items: DataFrame,
    cutoffs: Sequence[datetime],
    window: MergeWindow,
) -> None:
    """Run one load per cutoff, resuming after the last run recorded in the table metadata."""
    last_run = int(fact.notes().get("run", 0))
    for run, cutoff in enumerate(cutoffs[last_run:], last_run + 1):
        merge_feed_run(fact, feed, items, cutoff, window, run)


def compute_fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return orders that differ between the merged and rebuilt fact tables, with the revenue gap.

    `drift` is `missing` if the order was never merged, `obsolete` if it no longer qualifies,
    and `stale` if an update was missed. Both inputs have one row per order.
    """

    def select_for_comparison(fact: DataFrame, name: str) -> DataFrame:
        revenue = F.when(F.col("is_completed"), F.col("total_amount"))
        attributes = F.struct(*ORDER_ATTRIBUTES)
        return fact.select(
            "order_id", attributes.alias(name), revenue.alias(f"{name}_revenue")
        )

    actual = F.col("stored")
    expected = F.col("rebuilt")
    drift = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "obsolete")
        .otherwise("stale")
    )
    revenue_gap = euros_or_zero(F.col("rebuilt_revenue")) - euros_or_zero(
        F.col("stored_revenue")
    )
    return (
        select_for_comparison(stored, "stored")
        .join(select_for_comparison(rebuilt, "rebuilt"), "order_id", "full")
        .filter(~actual.eqNullSafe(expected))
        .select(
            "order_id",
            drift.alias("drift"),
            actual["status"].alias("stored_status"),
            expected["status"].alias("rebuilt_status"),
            actual["order_date"].alias("stored_date"),
            expected["order_date"].alias("rebuilt_date"),
            revenue_gap.cast(EURO_TYPE).alias("revenue_gap"),
        )
    )


def repair_drift(fact: StoredTable, rebuilt: DataFrame) -> None:
    """Reconcile the merged order fact table with a rebuild, replacing only orders that differ.

    Unlike a full refresh, this leaves partitions without drift untouched. Stored columns missing
    from `rebuilt`, such as `last_run`, are null in the repaired rows.
    """
    stored = fact.read()
    with cached(compute_fact_drift(stored, rebuilt).select("order_id")) as drifted_ids:
        repaired = union_all(
            [
                stored.filter("false"),
                with_load_timestamp(semi_join(rebuilt, drifted_ids)),
            ]
        )
        fact.merge(repaired, replacing=drifted_ids, **fact.notes())


def compute_arrival_lateness(feed: DataFrame) -> DataFrame:
    """Build a histogram of days from order date to arrival for new, changed and resent orders.

    `covered_pct` is the percentage of records per `kind` that a `days_late` lookback would cover.
    """
    attributes = F.struct(*ORDER_ATTRIBUTES)
    records = stg_orders.clean(feed).distinct()
    with_previous = with_adjacent_value(
        records, ["order_id"], "loaded_at", attributes, "before"
    )
    days_late = F.datediff(F.col("loaded_at").cast("date"), "order_date")
    histogram = (
        with_previous.filter(F.col("order_date").isNotNull())
        .groupBy(
            _change_type(attributes, F.col("before")).alias("kind"),
            days_late.alias("days_late"),
        )
        .agg(F.count("*").alias("deliveries"))
    )
    kind_window = Window.partitionBy("kind")
    running_total = F.sum("deliveries").over(kind_window.orderBy("days_late"))
    return histogram.withColumn(
        "covered_pct", percent(running_total, F.sum("deliveries").over(kind_window))
    )


def _change_type(current: Column, previous: Column) -> Column:
    return (
        F.when(previous.isNull(), "new")
        .when(current == previous, "resent")
        .otherwise("changed")
    )
