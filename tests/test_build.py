"""Tests for building and publishing models."""

import time
from dataclasses import replace
from datetime import date

import pytest

from storemart.models import build
from storemart.models.build import (
    BuildError,
    BuildOptions,
    build_models,
    summarise_build,
)
from storemart.models.graph import FCT_ORDERS, MODELS, resolve_model_selection
from storemart.models.queries import revenue_by_region, rpt_daily_revenue, stg_orders
from storemart.plans.documentation import MODEL_CATALOG, write_catalog
from storemart.plans.runs import rebuild_and_check, summarise_selection
from storemart.quality.verdicts import RunFailedError
from storemart.sources.tables import RawTables, SourceSchemaError
from storemart.warehouse.table import LOADED_AT
from tests.support import create_df, collect_sorted_rows, write_data_folder, write_table

AS_OF = date(2026, 3, 31)
ORDERS = [
    (1, 1, date(2026, 1, 1), "completed", "North", "EUR"),
    (2, 1, date(2026, 1, 9), "pending", "North", "EUR"),
    (2, 1, date(2026, 3, 1), "completed", "South", "EUR"),
    (3, 1, date(2026, 3, 1), "completed", "North", "EUR"),
    (3, 1, date(2026, 3, 1), "completed", "North", "EUR"),
]


def shop(data_dir, orders=ORDERS):
    return write_data_folder(
        data_dir,
        raw_orders=orders,
        raw_order_items=[(n, n, 1, 1, 100 * n) for n in (1, 2, 3, 4)],
        raw_customers=[(1, "Ana", "ana@x.example", "ES", date(2026, 3, 1), "es")],
        raw_products=[(1, "Vela", "Home", "Luz", 100)],
    )


@pytest.fixture
def raw(spark, tmp_path):
    return RawTables.in_folder(spark, shop(tmp_path / "raw"))


def test_build_publishes_models_by_layer_and_is_idempotent(spark, open_warehouse, raw):
    warehouse = open_warehouse()
    first_summary = collect_sorted_rows(
        summarise_build(warehouse, build_models(warehouse, raw, AS_OF))
    )
    for name, model in MODELS.items():
        relation = f"{warehouse.schema_name(model.table.layer)}.{name}"
        assert (
            spark.catalog.getTable(relation).tableType == "VIEW"
        ) == name.startswith("stg_")
        has_loaded_at = LOADED_AT in spark.table(relation).columns
        assert has_loaded_at == name.startswith(("fct", "dim", "rpt"))

    reopened = open_warehouse()
    assert (
        collect_sorted_rows(
            summarise_build(reopened, build_models(reopened, raw, AS_OF))
        )
        == first_summary
    )


def test_failed_model_skips_downstream_models_and_preserves_table(
    spark, warehouse, raw, tmp_path, monkeypatch
):
    options = BuildOptions(["int_customer_orders", "dim_customers", "fct_orders"])
    build_models(warehouse, raw, AS_OF, options)
    updated_dir = shop(
        tmp_path / "more",
        [*ORDERS, (4, 1, date(2026, 3, 2), "pending", "North", "EUR")],
    )
    model = MODELS["int_customer_orders"]
    monkeypatch.setitem(
        MODELS, "int_customer_orders", replace(model, compute=lambda *_: 1 / 0)
    )

    with pytest.raises(BuildError) as exc_info:
        build_models(warehouse, RawTables.in_folder(spark, updated_dir), AS_OF, options)

    assert list(exc_info.value.failed) == ["int_customer_orders"]
    assert exc_info.value.skipped == ["dim_customers"]
    assert collect_sorted_rows(warehouse.table(model.table).read(), "total_orders") == [
        (3,)
    ]
    assert warehouse.table(FCT_ORDERS).read().count() == len(ORDERS) + 1


def test_changes_before_high_water_mark_require_full_refresh(
    spark, warehouse, raw, tmp_path
):
    def build_and_get_status(source, full_refresh=False):
        models = build_models(
            warehouse, source, AS_OF, BuildOptions(["fct_orders"], full_refresh)
        )
        return models["fct_orders"].where("order_id = 1").first().status

    updated_orders = [(1, 1, date(2026, 1, 1), "refunded", "North", "EUR"), *ORDERS[1:]]
    updated_raw = RawTables.in_folder(spark, shop(tmp_path / "changed", updated_orders))
    assert build_and_get_status(raw) == build_and_get_status(updated_raw) == "completed"
    assert build_and_get_status(updated_raw, full_refresh=True) == "refunded"


def test_layer_rebuild_uses_stored_tables_and_checks_only_that_layer(
    spark, warehouse, raw, tmp_path
):
    with pytest.raises(FileNotFoundError, match="int_"):
        build_models(warehouse, raw, AS_OF, BuildOptions(["marts"]))
    assert warehouse.stored_tables() == []

    build_models(warehouse, raw, AS_OF, BuildOptions(["intermediate"]))
    upstream_paths = {table: table.locations() for table in warehouse.stored_tables()}
    updated_dir = shop(
        tmp_path / "more",
        [*ORDERS, (4, 1, date(2026, 3, 2), "pending", "North", "EUR")],
    )
    run = rebuild_and_check(
        warehouse, RawTables.in_folder(spark, updated_dir), AS_OF, ["marts"]
    )

    summary = summarise_selection(warehouse, run, ["marts"])
    assert collect_sorted_rows(
        summary.where("selected OR checks > 0"), "model", "row_count", "checks"
    ) == [
        ("dim_customers", 1, 16),
        ("dim_products", 1, 13),
        ("fct_order_items", 5, 25),
        ("fct_orders", 6, 20),
        ("rpt_daily_revenue", 4, 10),
    ]
    assert len(upstream_paths) == 2 and all(
        table.locations() == paths for table, paths in upstream_paths.items()
    )
    with pytest.raises(RunFailedError):
        run.checks.raise_if_failed()


def test_order_items_fact_is_rebuilt_unpartitioned(warehouse, raw):
    options = BuildOptions(["fct_order_items"], compute_upstream=True)
    order_items = build_models(warehouse, raw, AS_OF, options)["fct_order_items"]
    assert collect_sorted_rows(order_items, "order_id", "order_date") == [
        (row[0], row[2]) for row in ORDERS
    ]
    assert len(warehouse.table(MODELS["fct_order_items"].table).locations()) == 1


def test_selection_accepts_only_layer_or_model_names():
    assert resolve_model_selection(["reporting", "stg_orders"]) == [
        "stg_orders",
        "rpt_daily_revenue",
    ]
    with pytest.raises(ValueError, match="mart, raw"):
        resolve_model_selection(["raw", "mart"])


def test_thread_count_limits_build_concurrency(warehouse, raw, monkeypatch):
    running, running_counts = [], []

    def fake_publish(model, *_):
        running.append(model)
        time.sleep(0.2)
        running_counts.append(len(running))
        running.remove(model)

    assert warehouse.threads == 4
    monkeypatch.setattr(build, "_publish", fake_publish)
    monkeypatch.setattr(warehouse, "threads", 2)
    build_models(warehouse, raw, AS_OF)
    assert len(running_counts) == len(MODELS) and max(running_counts) == 2


def test_catalog_includes_descriptions_after_merge(open_warehouse, raw):
    build_models(open_warehouse(), raw, AS_OF, BuildOptions(["fct_orders"]))
    warehouse = open_warehouse()
    write_catalog(warehouse, build_models(warehouse, raw, AS_OF))
    rows = {row[:2]: row for row in warehouse.table(MODEL_CATALOG).read().collect()}

    assert len(rows) == 8 + 7 + 7 + 7 + 19 + 9 + 12 + 19 + 17 + 11 + 10
    assert all(
        row.model_description and row.column_description for row in rows.values()
    )
    assert sum(row.checks for row in rows.values()) == 42 + 29 + 20
    assert rows["fct_orders", "total_amount"][2:8] == (
        "decimal(30,2)",
        warehouse.schema_name("marts"),
        "incremental",
        len(ORDERS),
        2,
        "stg_order_items,stg_orders",
    )
    assert "catalog price" in rows["dim_products", "unit_price"].column_description
    assert "price paid" in rows["stg_order_items", "unit_price"].column_description


def test_model_requires_only_its_source_tables(spark, tmp_path):
    write_table(tmp_path / "raw_orders.parquet", "raw_orders", ORDERS)
    assert stg_orders(spark, str(tmp_path)).count() == len(ORDERS)


def test_views_compute_account_age_using_as_of_date(warehouse, raw):
    models = build_models(
        warehouse, raw, date(2026, 2, 27), BuildOptions(["stg_customers"])
    )
    assert collect_sorted_rows(models["stg_customers"], "account_age_days") == [(-2,)]


def test_source_schema_mismatch_fails_build(spark, warehouse, raw, tmp_path):
    invalid_products = create_df(
        spark, "product_id string, category string", [("1", "Home")]
    ).toPandas()
    invalid_products.to_parquet(tmp_path / "raw" / "raw_products.parquet")
    with pytest.raises(
        SourceSchemaError, match="product_id is string.*product_name is missing"
    ):
        build_models(warehouse, raw, AS_OF)
    assert not warehouse.table(FCT_ORDERS).exists()


def test_reports_are_sorted_by_date_descending(spark, tmp_path):
    data_dir = shop(tmp_path)
    report = rpt_daily_revenue(spark, data_dir).collect()
    month_regions = [(row.report_date.month, row.region) for row in report]
    assert month_regions == [(3, "North"), (3, "South"), (1, "North"), (1, "North")]
    monthly_ranks = revenue_by_region(spark, data_dir).select(
        "order_month", "region_revenue_rank"
    )
    assert monthly_ranks.collect() == [(3, 1), (3, 2), (1, 1)]
