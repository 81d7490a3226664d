"""Test scheduled runs against the same runs executed sequentially in DuckDB."""

from datetime import timedelta

import pytest

from storemart.defaults import AS_OF
from storemart.definitions import build_sql
from storemart.plans import schedule
from storemart.plans.queries import MONTHLY_RUNS, scheduled_warehouse_runs
from storemart.quality.runner import read_check_results
from storemart.quality.verdicts import read_run_statuses
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    duckdb_over,
    collect_sorted_rows,
    stop_at,
)

INIT_EXTRACT_TABLES_SQL = """
CREATE TABLE all_extracts AS FROM customer_extracts;
CREATE TABLE applied_extracts AS FROM all_extracts LIMIT 0;
CREATE OR REPLACE VIEW customer_extracts AS FROM applied_extracts;
"""
DELIVERED_DATA_SQL = """
CREATE OR REPLACE VIEW raw_orders AS SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_feed
    WHERE loaded_at < '{at}' QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id);
CREATE OR REPLACE VIEW raw_order_items AS SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_item_feed
    WHERE loaded_at < '{at}' QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_item_id);
INSERT INTO applied_extracts FROM all_extracts
    WHERE extracted_at < '{at}' QUALIFY extracted_at = max(extracted_at) OVER ();
CREATE OR REPLACE VIEW raw_customers AS SELECT DISTINCT * EXCLUDE (extracted_at)
    FROM customer_extracts QUALIFY extracted_at = max(extracted_at) OVER ();
"""
MERGE_SQL = f"""
CREATE TABLE IF NOT EXISTS fct_orders AS {build_sql("fct_orders")};
CREATE OR REPLACE TABLE taken AS FROM ({build_sql("fct_orders")})
    WHERE order_date >= (SELECT ifnull(max(order_date), '2024-01-01') FROM fct_orders);
DELETE FROM fct_orders WHERE order_id IN (SELECT order_id FROM taken);
INSERT INTO fct_orders FROM taken;
"""


def compute_expected_rows(data_dir):
    with duckdb_over(data_dir) as conn:
        conn.execute(INIT_EXTRACT_TABLES_SQL)
        for run_no, run_at in enumerate(MONTHLY_RUNS, 1):
            conn.execute(DELIVERED_DATA_SQL.format(at=run_at) + MERGE_SQL)
            models, check_results, history = (
                conn.sql(
                    build_sql(name, ["fct_orders"]).replace(
                        str(AS_OF), str(run_at.date())
                    )
                )
                for name in ("warehouse_run", "check_suite_run", "scd2_customers")
            )
            stats_by_model = {row[0]: row[3:] for row in models.fetchall()}
            for (
                table,
                check_count,
                _,
                failed_check_count,
                failure_count,
                _,
            ) in check_results.fetchall():
                stats = stats_by_model.get(table) or (len(conn.view(table)), None)
                yield run_no, table, *stats, check_count, failed_check_count, failure_count
            yield run_no, "scd2_customers", len(history), None, 0, 0, 0


def test_runs_continue_after_failed_checks_and_resume_after_crash(
    spark, open_warehouse, colliding_dir
):
    def run_schedule():
        warehouse = open_warehouse(grain="year")
        return scheduled_warehouse_runs(spark, colliding_dir, warehouse=warehouse)

    with stop_at(schedule, "with_check_totals", call=2), pytest.raises(SimulatedCrash):
        run_schedule()
    assert_same_rows(run_schedule(), compute_expected_rows(colliding_dir))

    warehouse = open_warehouse()
    assert (
        collect_sorted_rows(
            read_check_results(warehouse).groupBy("run_id").count(), "count"
        )
        == [(125,)] * 3
    )
    statuses = [
        row[1:]
        for row in collect_sorted_rows(
            read_run_statuses(warehouse), "run_id", "subject", "status"
        )
    ]
    assert statuses == [("data_checks", "fail"), ("freshness", "pass")] * 3
    sources = schedule.Sources.in_folder(spark, colliding_dir)
    with pytest.raises(ValueError, match="older"):
        schedule.execute_scheduled_run(
            warehouse, sources, MONTHLY_RUNS[-1] - timedelta(1)
        )
