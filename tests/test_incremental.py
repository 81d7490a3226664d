"""Tests for incremental loads of the order and order line fact tables."""

from datetime import date, datetime

import pytest

from storemart.incremental import lines
from storemart.incremental.feed import merge_feed_run, merge_feed_runs
from storemart.incremental.merge import (
    AMBIGUOUS_ORDERS,
    MergeWindow,
    merge_unambiguous_orders,
)
from storemart.models.graph import FCT_ORDERS
from storemart.models.reports import rpt_daily_revenue
from storemart.models.staging import stg_orders, stg_products
from storemart.warehouse.files import Folder
from storemart.warehouse.table import LOADED_AT
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    stop_at,
)

CUTOFFS = [datetime(2026, 2, 1), datetime(2026, 3, 1)]
EARLY = datetime(2026, 1, 31)
LATE = datetime(2026, 2, 2)
FEED = [
    (order_id, loaded_at, 1, day and date(2026, 1, day), status, "North", "EUR")
    for order_id, loaded_at, day, status in [
        (1, EARLY, 10, "pending"),
        (1, LATE, 10, "completed"),
        (2, EARLY, 20, "pending"),
        (2, LATE, 20, "completed"),
        (3, LATE, 15, "pending"),
        (4, LATE, 25, "pending"),
        (5, EARLY, None, "pending"),
        (5, LATE, None, "completed"),
    ]
]


@pytest.fixture
def items(spark):
    return create_df(spark, "raw_order_items", [(1, 2, 1, 3, 250)])


def outcome(fact):
    return {row.order_id: (row.status, row.last_run) for row in fact.read().collect()}


def test_crashed_run_preserves_table_and_can_be_restarted(spark, open_warehouse, items):
    def run_merge():
        fact = open_warehouse().table(FCT_ORDERS)
        merge_feed_runs(
            fact, create_df(spark, "order_feed", FEED), items, CUTOFFS, MergeWindow()
        )
        return outcome(fact)

    with stop_at(Folder, "create_text", call=2), pytest.raises(SimulatedCrash):
        run_merge()
    first_run_state = {1: ("pending", 1), 2: ("pending", 1), 5: ("pending", 1)}
    assert outcome(open_warehouse().table(FCT_ORDERS)) == first_run_state
    assert (
        run_merge()
        == run_merge()
        == first_run_state | {2: ("completed", 2), 4: ("pending", 2)}
    )


def test_rerun_changes_only_load_timestamps(spark, warehouse, items):
    fact = warehouse.table(FCT_ORDERS)
    feed = create_df(spark, "order_feed", FEED)
    merge_feed_runs(fact, feed, items, CUTOFFS, MergeWindow())
    before = fact.read()
    merge_feed_run(fact, feed, items, CUTOFFS[-1], MergeWindow(), run=2)
    assert collect_sorted_rows(fact.read().drop(LOADED_AT)) == collect_sorted_rows(
        before.drop(LOADED_AT)
    )
    assert collect_sorted_rows(fact.read().exceptAll(before), "order_id") == [(4,)]


def test_lookback_window_includes_late_arriving_orders(spark, warehouse, items):
    fact = warehouse.table(FCT_ORDERS)
    merge_feed_runs(
        fact, create_df(spark, "order_feed", FEED), items, CUTOFFS, MergeWindow(5)
    )
    assert outcome(fact)[3] == ("pending", 2)
    assert outcome(fact)[1] == ("pending", 1)


def test_merge_quarantines_ambiguous_orders_and_preserves_existing_row(
    spark, warehouse, items
):
    def merge_orders(*rows):
        orders = [
            (order_id, 1, day, status, "North", "EUR") for order_id, day, status in rows
        ]
        staged = stg_orders(create_df(spark, "raw_orders", orders))
        merge_unambiguous_orders(
            warehouse, staged, items, MergeWindow(start_date=date(2025, 1, 1))
        )

    day = date(2025, 1, 1)
    merge_orders((1, None, "pending"))
    merge_orders(
        (1, day, "completed"),
        (1, day, "refunded"),
        (2, day, "pending"),
        (2, day, " PENDING"),
        (3, date(2024, 12, 31), "pending"),
    )
    fact, quarantined = (
        warehouse.table(spec).read() for spec in (FCT_ORDERS, AMBIGUOUS_ORDERS)
    )
    fact_rows = collect_sorted_rows(fact, "order_id", "status", "item_count")
    assert fact_rows == [(1, "pending", 0), (2, "pending", 3)]
    assert collect_sorted_rows(quarantined, "order_id", "status") == [
        (1, "completed"),
        (1, "refunded"),
    ]


def test_refresh_rewrites_only_changed_partitions_after_crash(spark, open_warehouse):
    last_loaded_at = datetime(2026, 3, 2)
    orders = [
        (n, EARLY, 1, date(2026, 1, n), "completed", "North", "EUR")
        for n in range(1, 7)
    ]
    orders += [
        (4, LATE, *orders[3][2:]),
        (5, LATE, 1, date(2026, 1, 5), "test", "North", "EUR"),
    ]
    items = [(n, EARLY, n, 1, 1, 100) for n in range(1, 7)]
    items += [
        (1, LATE, 2, 1, 1, 100),
        (6, LATE, 6, 1, 9, 100),
        (6, last_loaded_at, 6, 1, 1, 100),
    ]
    products = stg_products(
        create_df(spark, "raw_products", [(1, "Vela", "Home", "Luz", 100)])
    )
    feeds = lines.LineFeeds(
        create_df(spark, "order_feed", orders),
        create_df(spark, "order_item_feed", items),
        products,
    )
    warehouse = open_warehouse(grain="day")
    fact = warehouse.table(lines.LINE_FACT)
    report = warehouse.table(lines.DAILY_REPORT)

    lines.refresh_lines(warehouse, feeds, CUTOFFS[0])
    initial_paths = set(fact.locations() + report.locations())
    with stop_at(Folder, "create_text", call=2), pytest.raises(SimulatedCrash):
        lines.refresh_lines(warehouse, feeds, CUTOFFS[1])
    assert fact.read().count() == 6
    lines.refresh_lines(open_warehouse(), feeds, datetime.max)

    lines_with_revenue = lines.with_report_revenue(warehouse)
    assert collect_sorted_rows(
        lines_with_revenue, "order_item_id", "order_id", "last_run", "report_revenue"
    ) == [
        (1, 2, 2, 2),
        (2, 2, 2, 2),
        (3, 3, 1, 1),
        (4, 4, 1, 1),
        (6, 6, 3, 1),
    ]
    assert_same_rows(
        fact.read().drop("last_run", LOADED_AT), feeds.fact_at(datetime.max)
    )
    assert_same_rows(
        report.read().drop(LOADED_AT), rpt_daily_revenue(feeds.fact_at(datetime.max))
    )
    final_paths = set(fact.locations() + report.locations())
    assert sorted(path[-2:] for path in initial_paths & final_paths) == [
        "03",
        "03",
        "04",
        "04",
    ]
    lines.refresh_lines(warehouse, feeds, datetime.max)
    assert set(fact.locations() + report.locations()) == final_paths


def test_restated_lines_are_written_once_and_reused_for_report(
    spark, warehouse, monkeypatch
):
    order_dates = {1: date(2026, 1, 1), 2: date(2026, 1, 1), 3: date(2026, 1, 2)}
    orders = [
        (n, EARLY, 1, day, "completed", "North", "EUR")
        for n, day in order_dates.items()
    ]
    items = [(n, EARLY, n, 1, 1, 100) for n in order_dates] + [(1, LATE, 1, 1, 5, 100)]
    products = stg_products(
        create_df(spark, "raw_products", [(1, "Vela", "Home", "Luz", 100)])
    )
    feeds = lines.LineFeeds(
        create_df(spark, "order_feed", orders),
        create_df(spark, "order_item_feed", items),
        products,
    )
    original_materialized = lines.materialized
    materialized_ids = []

    def spy_materialized(df):
        result = original_materialized(df)
        materialized_ids.extend(
            collect_sorted_rows(result, "order_item_id")
            if "line_total" in df.columns
            else []
        )
        return result

    monkeypatch.setattr(lines, "materialized", spy_materialized)
    for cutoff in CUTOFFS:
        lines.refresh_lines(warehouse, feeds, cutoff)

    report = warehouse.table(lines.DAILY_REPORT).read()
    assert collect_sorted_rows(report, "report_date", "total_revenue") == [
        (order_dates[1], 6),
        (order_dates[3], 1),
    ]
    assert materialized_ids == [(1,)]
