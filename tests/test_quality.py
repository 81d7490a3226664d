"""Tests for data quality checks and source freshness."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from storemart.quality import checks, results, suite
from storemart.quality.freshness import is_stale, order_freshness
from storemart.quality.queries import source_freshness
from storemart.quality.runner import failures_table_spec, read_check_results, run_checks
from storemart.quality.verdicts import RunFailedError, read_run_statuses
from tests.support import create_df, collect_sorted_rows, write_data_folder


@pytest.fixture
def tables(spark):
    rows = [(1, "a", 5), (1, "x", 11), (2, "x", -1), (2, None, None)]
    rows += [(None, "a", 10), (None, "a", 0)]
    child = create_df(spark, "id int, code string, n int", rows)
    parent = create_df(spark, "id int", [(1,)])
    return {"t": child, "p": parent}


def test_suite_has_unique_ids_and_expected_check_counts(spark):
    check_suite = suite.all_checks(date(2026, 3, 31))
    assert len({check.id for check in check_suite}) == len(check_suite) == 125
    counts_by_type = Counter(check.name for check in check_suite)
    assert [
        counts_by_type[name] for name in ("not_null", "unique", "accepted_values")
    ] == [91, 12, 13]


def test_each_check_type_counts_and_stores_failures(warehouse, tables):
    check_suite = [
        checks.not_null("t", "id"),
        checks.unique("t", "id"),
        checks.accepted_values("t", "code", ["a"]),
        checks.between("t", "n", 0, 10),
        checks.relationships("t", "id", "p"),
        checks.between("p", "id", high=1),
    ]
    run = run_checks(warehouse, tables, check_suite, store_failures=True)

    assert run.failed
    assert collect_sorted_rows(run.results, "unique_id", "failures", "status") == [
        ("accepted_values_t_code", 1, "fail"),
        ("between_p_id", 0, "pass"),
        ("between_t_n", 2, "fail"),
        ("not_null_t_id", 2, "fail"),
        ("relationships_t_id", 2, "fail"),
        ("unique_t_id", 2, "fail"),
    ]
    failures_df = warehouse.table(failures_table_spec("t")).read()
    assert collect_sorted_rows(
        failures_df.filter("check_id = 'between_t_n'"), "id", "n"
    ) == [(1, 11), (2, -1)]
    assert collect_sorted_rows(
        failures_df.filter("check_id LIKE 'accepted%'"), "code", "row_count"
    ) == [("x", 2)]


def test_check_error_does_not_block_other_checks(warehouse, tables):
    check_suite = [checks.not_null("p", "missing"), checks.unique("p", "id")]
    run = run_checks(warehouse, tables, check_suite, store_failures=True)
    assert run.failed
    statuses = collect_sorted_rows(run.results, "check_name", "status")
    assert statuses == [("not_null", "error"), ("unique", "pass")]


def test_warnings_do_not_fail_a_run_and_every_run_is_logged(warehouse, tables):
    check = checks.not_null("t", "code")
    assert not run_checks(warehouse, tables, [replace(check, severity="warn")]).failed
    assert run_checks(warehouse, tables, [check]).failed

    assert [
        status
        for _, status in collect_sorted_rows(
            read_run_statuses(warehouse), "run_id", "status"
        )
    ] == [
        "pass",
        "fail",
    ]
    log = results.to_run_log(read_check_results(warehouse))
    assert collect_sorted_rows(results.summarise_runs(log), "total", "failed") == [
        (1, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(
        results.failed_checks(results.get_latest_run(log)), "unique_id", "message"
    ) == [("not_null_t_code", "t.code breaks not_null: 1 found")]


@pytest.mark.parametrize(
    ("checked_at", "status"),
    [
        (datetime(2026, 3, 2), "pass"),
        (datetime(2026, 3, 2, 0, 1), "warn"),
        (datetime(2026, 3, 3), "warn"),
        (datetime(2026, 3, 3, 0, 1), "error"),
    ],
)
def test_staleness_depends_only_on_table_level_status(spark, checked_at, status):
    orders = [
        (1, 1, date(2026, 3, 1), "test", None, None),
        (2, 1, date(2025, 1, 1), None, "Old", None),
    ]
    report = order_freshness(create_df(spark, "raw_orders", orders), checked_at)
    assert collect_sorted_rows(report, "scope", "status") == [
        ("region", "error"),
        ("table", status),
    ]
    assert is_stale(report) == (status == "error")


def test_stale_source_raises_in_strict_mode(spark, warehouse, tmp_path):
    data_dir = write_data_folder(
        tmp_path, raw_orders=[(1, 1, date(2026, 3, 1), None, None, None)]
    )
    source_freshness(spark, data_dir, datetime(2026, 3, 2), warehouse, strict=True)
    with pytest.raises(RunFailedError):
        source_freshness(spark, data_dir, datetime(2026, 3, 9), warehouse, strict=True)
    statuses = collect_sorted_rows(
        read_run_statuses(warehouse), "run_id", "subject", "status"
    )
    assert [row[1:] for row in statuses] == [
        ("freshness", "pass"),
        ("freshness", "error"),
    ]
