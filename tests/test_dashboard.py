"""Tests for dashboard filtering and export."""

from datetime import date

import pytest

from storemart.dashboard.orders import EXPORT_TABLE, export_orders
from storemart.dashboard.panels import Selection
from storemart.dashboard.queries import (
    dashboard_export,
    dashboard_kpis,
    dashboard_refresh,
)
from storemart.models.graph import Models
from tests.support import collect_sorted_rows, write_data_folder

ORDERS = [
    (n, n % 2, date(2025, n, 1), "completed", region, "EUR")
    for n, region in enumerate(["North", " North", "South", "north", " "], 1)
]


@pytest.fixture
def data_dir(tmp_path):
    items = [(n, n, 1, 1, 100 * n) for n in range(1, 6)]
    return write_data_folder(
        tmp_path / "data", raw_orders=ORDERS, raw_order_items=items
    )


@pytest.mark.parametrize(
    ("selection", "kpis"),
    [
        (Selection(), (10, 4, 2.5, 2)),
        (Selection(date(2025, 2, 1), date(2025, 3, 1)), (5, 2, 2.5, 2)),
        (Selection(end=date(2025, 1, 31), regions=["North"]), (1, 1, 1, 1)),
        (Selection(regions=[]), (0, 0, 0, 0)),
    ],
)
def test_filter_uses_inclusive_dates_and_exact_region_match(
    spark, data_dir, selection, kpis
):
    assert collect_sorted_rows(dashboard_kpis(spark, data_dir, selection)) == [kpis]


def test_empty_selection_returns_only_kpi_panel(spark, data_dir):
    panels = dashboard_refresh(spark, data_dir, Selection(regions=[]))
    assert (
        collect_sorted_rows(panels, "panel", "value", "share_pct")
        == [("kpi", 0, None)] * 4
    )


def test_export_overwrites_previous_export(spark, warehouse, data_dir, tmp_path):
    export_orders(warehouse, Models.in_folder(spark, data_dir))
    subset_dir = write_data_folder(tmp_path / "smaller", raw_orders=ORDERS[:1])
    export_orders(warehouse, Models.in_folder(spark, subset_dir))
    exported = spark.table(warehouse.table(EXPORT_TABLE).relation)
    assert collect_sorted_rows(exported, "order_id", "order_date") == [
        (1, date(2025, 1, 1))
    ]


def test_refresh_reuses_stored_export(spark, warehouse, data_dir, tmp_path):
    dashboard_export(spark, data_dir, warehouse)
    panels = dashboard_refresh(
        spark, str(tmp_path / "no tables"), Selection(), warehouse
    )
    assert panels.filter("label = 'total_orders'").first().value == 4
