"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, datetime

import pytest

from storemart.dashboard.queries import dashboard_kpis, dashboard_orders_by_region
from storemart.incremental.feed import get_latest_records_before
from storemart.ingest.queries import (
    batch_cadence_gaps,
    ingest_order_items,
    ingest_products,
)
from storemart.models import reports
from storemart.models.graph import Models
from storemart.models.queries import revenue_by_region
from storemart.operators.joins import fetch_by_keys
from storemart.quality import queries as quality
from storemart.quality.checks import accepted_values, find_failing_rows
from storemart.schemas import BIGINT, DATE, INT, RAW_SCHEMAS, TEXT
from storemart.sources.tables import read_table
from tests.support import create_df, collect_sorted_rows, settings

# Makes small test tables behave like ones that are too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
PLACEHOLDER_EXPRS_BY_TYPE = {
    BIGINT: "id",
    INT: "int(id)",
    TEXT: "md5(string(id))",
    DATE: "current_date()",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("model", "hot_table", "hot_column"),
    [
        ("fct_orders", "raw_orders", "order_id"),
        ("fct_order_items", "raw_order_items", "order_id"),
        ("fct_order_items", "raw_order_items", "product_id"),
        ("dim_customers", "raw_customers", "customer_id"),
        ("dim_products", "raw_order_items", "product_id"),
    ],
)
def test_hot_key_triggers_skew_join_optimization(
    spark, capsys, model, hot_table, hot_column
):
    def build_table(name):
        exprs = {
            column.name: PLACEHOLDER_EXPRS_BY_TYPE[column.dataType]
            for column in RAW_SCHEMAS[name]
        }
        if name == hot_table:
            exprs[hot_column] = "if(id % 3 = 0, 0, id)"
        columns = [f"{expr} AS {column}" for column, expr in exprs.items()]
        return spark.range(0, 9000, 1, 4).selectExpr(*columns)

    with settings(spark, LARGE_DATA_CONF):
        df = Models(build_table, date(2026, 3, 31))[model]
        df.collect()
    assert "skew=true" in get_query_plan(df, capsys)


def test_reports_prune_unused_columns(spark, mixed_dir, capsys):
    plan = get_query_plan(revenue_by_region(spark, mixed_dir), capsys)
    assert "ReadSchema: struct<product_id:bigint>" in plan
    assert "order_item_id" not in plan and "currency" not in plan


@pytest.mark.parametrize(
    "report", [reports.rpt_daily_revenue, reports.revenue_by_region]
)
def test_distinct_counts_do_not_expand_unaggregated_order_items(
    spark, mixed_dir, capsys, report
):
    plan = get_query_plan(
        report(Models.in_folder(spark, mixed_dir)["fct_order_items"]), capsys
    )
    expected_expand_inputs = (
        [] if report is reports.rpt_daily_revenue else ["HashAggregate"]
    )
    assert re.findall(r"Expand \(\d+\)\n.*?(\w+) \(", plan) == expected_expand_inputs


def test_daily_report_computes_exact_counts_in_one_shuffle(spark, capsys):
    day = date(2026, 1, 5)
    order_items = create_df(
        spark,
        "order_date date, region string, product_category string, order_id bigint, "
        "customer_id bigint, quantity int, unit_price_cents int, is_revenue_recognized boolean",
        [
            (day, "North", "Home", 1, 7, 1, 100, True),
            (day, "North", "Home", 1, 8, 2, 100, False),
            (day, "North", "Home", 2, 7, 1, 50, True),
            (day, "North", "Home", None, 9, 1, 50, False),
            (None, None, None, None, None, None, 50, False),
        ],
    )
    report = reports.rpt_daily_revenue(order_items)
    assert get_query_plan(report, capsys).count(") Exchange") == 1
    assert collect_sorted_rows(report) == [
        (None, None, None, None, None, 0, None, 0, None, 0),
        (day, "North", "Home", 2026, 1, 2, 5, 1.5, 2.0, 3),
    ]


def test_derived_order_item_columns_are_not_shuffled(spark, mixed_dir, capsys):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(
            Models.in_folder(spark, mixed_dir)["int_order_items_enriched"], capsys
        )
    shuffled_columns = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\n(.*)", plan)))
    )
    assert "unit_price_cents" in shuffled_columns
    assert shuffled_columns.isdisjoint(
        {"unit_price", "line_total", "order_year", "order_month"}
    )


def test_latest_order_item_records_are_selected_without_a_sort(spark, capsys):
    jan_1, jan_2, jan_3 = (datetime(2026, 1, day) for day in (1, 2, 3))
    expected_row = (1, jan_2, None, 4, None, 50)
    feed_rows = [
        (1, jan_3, 9, 9, 9, 9),
        expected_row,
        (1, jan_1, 2, 3, 1, 100),
        expected_row,
    ]
    latest = get_latest_records_before(
        create_df(spark, "order_item_feed", feed_rows), "order_item_id", jan_3
    )
    assert "Sort" not in get_query_plan(latest, capsys)
    assert collect_sorted_rows(latest) == [expected_row]


def test_relationship_checks_share_one_order_items_join(
    spark, mixed_dir, monkeypatch, capsys
):
    monkeypatch.setattr(quality, "_stored", lambda rule, failures_df: failures_df)
    assert "raw_order_items" not in get_query_plan(
        quality.relationship_failures(spark, mixed_dir), capsys
    )


def test_accepted_values_checks_share_one_table_scan(spark, mixed_dir, capsys):
    checks = [
        accepted_values("raw_orders", column, ["x"]) for column in ("status", "region")
    ]
    plan = get_query_plan(
        find_failing_rows(checks, Models.in_folder(spark, mixed_dir)), capsys
    )
    assert (
        plan.count("ReadSchema") == 1 and "struct<status:string,region:string>" in plan
    )


def test_dashboard_queries_skip_unneeded_joins(spark, mixed_dir, capsys):
    assert "Join" not in get_query_plan(
        dashboard_orders_by_region(spark, mixed_dir), capsys
    )
    plan = get_query_plan(dashboard_kpis(spark, mixed_dir), capsys)
    assert "raw_products" not in plan and "raw_customers" not in plan


def test_key_range_filter_is_pushed_down_to_scan(spark, mixed_dir, capsys):
    items = read_table(spark, mixed_dir, "raw_order_items")
    plan = get_query_plan(
        fetch_by_keys(items, create_df(spark, "order_id bigint", [(5,), (9,)])), capsys
    )
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,9)" in plan


@pytest.mark.parametrize("query", [ingest_order_items, ingest_products])
def test_api_responses_are_flattened_once_without_a_shuffle(
    spark, mixed_dir, capsys, query
):
    plan = get_query_plan(query(spark, mixed_dir), capsys)
    assert "Exchange" not in plan and plan.count("flatten(") == 1


def test_batch_file_is_parsed_once(spark, mixed_dir, capsys):
    assert (
        get_query_plan(batch_cadence_gaps(spark, mixed_dir), capsys).count("from_json(")
        == 1
    )
