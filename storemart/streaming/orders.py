"""Streaming jobs over the order feed, which redelivers an order whenever it changes.

Events may be duplicated or arrive out of order. Each job has its own state table, so the jobs
can be started, stopped and restarted independently.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import seconds_between, window_start
from storemart.ingest.batches import BATCH_MINUTES
from storemart.models.intermediate import int_order_items_enriched
from storemart.models.marts import fct_order_items, fct_orders
from storemart.models.reports import rpt_daily_revenue
from storemart.models.staging import stg_orders
from storemart.operators.joins import IdRanges, fetch_by_keys, anti_join
from storemart.operators.sequences import (
    drop_consecutive_duplicates,
    with_adjacent_value,
)
from storemart.schemas import COMPLETED, FAILED_STATUSES
from storemart.session import cached
from storemart.streaming.runner import EVERY_FIVE_MINUTES, Schedule, run_stream
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.logged import Table
from storemart.warehouse.table import TableSpec
from storemart.warehouse.upserts import filter_newer_records, union_with_stored

_ORDER_LAYOUT = {"sorted_by": "order_id", "logged_by": ("order_id",)}
_EVENT_KEY = ("order_id", "loaded_at")

LIVE_ORDERS = TableSpec("live", "fct_orders", "order_date", **_ORDER_LAYOUT)
LIVE_DAILY_REVENUE = TableSpec(
    "live", "rpt_daily_revenue", "report_date", logged_by=["report_date"]
)
STATUS_CHANGES = TableSpec(
    "live", "order_status_changes", "changed_at", **_ORDER_LAYOUT
)
ORDER_INTAKE = TableSpec(
    "monitoring", "order_intake", "window_start", logged_by=["window_start"]
)

_FACT_ORDER_STATE = TableSpec("state", "fact_orders", "order_date", **_ORDER_LAYOUT)
_REPORT_ORDER_STATE = TableSpec("state", "report_orders", "order_date", **_ORDER_LAYOUT)
_STATUS_LOG = TableSpec(
    "state", "status_log", "loaded_at", "order_id", logged_by=_EVENT_KEY
)
_INTAKE_LOG = TableSpec(
    "state", "intake_log", "window_start", logged_by=("window_start", *_EVENT_KEY)
)


def maintain_order_fact(
    warehouse: Warehouse,
    feed: DataFrame,
    items: DataFrame,
    schedule: Schedule = EVERY_FIVE_MINUTES,
) -> None:
    """Upsert each order's latest version into the fact table, deleting those staging now excludes."""
    restate = partial(_upsert_orders, warehouse.table(LIVE_ORDERS), items)
    process_batch = partial(
        _apply_latest_changes, warehouse.table(_FACT_ORDER_STATE), restate
    )
    run_stream(warehouse, "order_fact", feed, process_batch, schedule)


def maintain_daily_revenue(
    warehouse: Warehouse,
    feed: DataFrame,
    items: DataFrame,
    products: DataFrame,
    schedule: Schedule = EVERY_FIVE_MINUTES,
) -> None:
    """Maintain the daily revenue report by recomputing the dates affected by changed orders."""
    state = warehouse.table(_REPORT_ORDER_STATE)
    restate = partial(
        _recompute_daily_revenue,
        warehouse.table(LIVE_DAILY_REVENUE),
        state,
        items,
        products,
    )
    run_stream(
        warehouse,
        "daily_revenue",
        feed,
        partial(_apply_latest_changes, state, restate),
        schedule,
    )


def monitor_intake(
    warehouse: Warehouse, feed: DataFrame, schedule: Schedule = EVERY_FIVE_MINUTES
) -> None:
    """Maintain deduplicated delivery counts per five-minute window and region."""
    deliveries = stg_orders(feed).select(
        window_start(F.col("loaded_at"), BATCH_MINUTES).alias("window_start"),
        "order_id",
        "loaded_at",
        "order_date",
        "region",
        "status",
    )
    run_stream(
        warehouse,
        "order_intake",
        deliveries,
        partial(_update_intake_counts, warehouse),
        schedule,
    )


def track_status_changes(
    warehouse: Warehouse, feed: DataFrame, schedule: Schedule = EVERY_FIVE_MINUTES
) -> None:
    """Maintain each order's status transitions, placing late events in `loaded_at` order."""
    statuses = stg_orders.clean(feed.select("order_id", "loaded_at", "status")).dropna()
    run_stream(
        warehouse,
        "status_changes",
        statuses,
        partial(_update_status_changes, warehouse),
        schedule,
    )


def intake_counts(deliveries: DataFrame) -> DataFrame:
    """Count total, completed, failed and backdated deliveries per `window_start` and region."""
    return deliveries.groupBy("window_start", "region").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("status") == COMPLETED).alias("completed"),
        F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failed"),
        F.count_if(F.col("order_date") < F.col("loaded_at").cast("date")).alias(
            "backdated"
        ),
    )


def status_transitions(statuses: DataFrame) -> DataFrame:
    """Return the status changes in deduplicated events, with the time spent in the prior status."""
    key_cols, time_col = ["order_id"], "loaded_at"
    changes = drop_consecutive_duplicates(statuses, key_cols, time_col, ["status"])
    with_previous = with_adjacent_value(
        changes, key_cols, time_col, F.struct("status", time_col), "before"
    )
    previous = F.col("before")
    return with_previous.filter(previous.isNotNull()).select(
        "order_id",
        F.col(time_col).alias("changed_at"),
        previous["status"].alias("from_status"),
        F.col("status").alias("to_status"),
        previous[time_col].alias("since"),
        seconds_between(previous[time_col], F.col(time_col)).alias("seconds_in_status"),
    )


def _apply_latest_changes(
    state: Table, restate: Callable[[DataFrame], None], batch: DataFrame
) -> None:
    """Pass each order's latest event to `restate` if newer than `state`, then upsert it there.

    The state is written last, so a retried batch finds the same changes before that write and
    none after it. The state includes test orders, so a stale event cannot reinsert one.
    """
    with cached(
        filter_newer_records(state, batch, ["order_id"], ["loaded_at"])
    ) as changes:
        restate(changes)
        state.upsert(changes, ["order_id"])


def _upsert_orders(fact: Table, items: DataFrame, changes: DataFrame) -> None:
    order_ids = changes.select("order_id")
    fact.merge(
        fct_orders(stg_orders(changes), fetch_by_keys(items, order_ids), ["loaded_at"]),
        order_ids,
    )


def _recompute_daily_revenue(
    report: Table,
    state: Table,
    items: DataFrame,
    products: DataFrame,
    changes: DataFrame,
) -> None:
    """Recompute the old and new dates of the changed orders, using all orders on those dates."""
    order_ids = changes.select("order_id")
    with cached(
        union_with_stored(state, changes, order_ids).select("order_date").distinct()
    ) as affected_dates:
        current_orders = changes
        if state.exists():
            current_orders = current_orders.unionByName(
                anti_join(state.fetch(affected_dates), order_ids)
            )
        with cached(stg_orders(current_orders)) as orders:
            pruned_items = items.filter(
                IdRanges.of(orders.select("order_id")).condition()
            )
            order_lines = fct_order_items(
                int_order_items_enriched(pruned_items, orders, products)
            )
            report.merge(
                rpt_daily_revenue(order_lines),
                replacing=affected_dates.toDF("report_date"),
            )


def _update_intake_counts(warehouse: Warehouse, deliveries: DataFrame) -> None:
    log = warehouse.table(_INTAKE_LOG)
    log.upsert(deliveries.distinct(), _INTAKE_LOG.logged_by)
    windows = deliveries.select("window_start").distinct()
    warehouse.table(ORDER_INTAKE).merge(intake_counts(log.fetch(windows)), windows)


def _update_status_changes(warehouse: Warehouse, statuses: DataFrame) -> None:
    log = warehouse.table(_STATUS_LOG)
    log.upsert(statuses.distinct(), _EVENT_KEY)
    order_ids = statuses.select("order_id").distinct()
    warehouse.table(STATUS_CHANGES).merge(
        status_transitions(log.fetch(order_ids)), order_ids
    )
