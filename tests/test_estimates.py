"""Check that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from storemart.analytics import queries
from storemart.analytics.estimates import (
    QUANTILES,
    get_best_sellers,
    estimate_order_value_quantiles,
)
from storemart.quality.queries import approx_table_profile
from tests.support import create_df, collect_sorted_rows, query_sql_definition


@pytest.fixture(params=["mixed", "large"])
def data_dir(request, samples, mixed_dir):
    return mixed_dir if request.param == "mixed" else str(samples / "sf0.1")


def assert_estimates_close(estimated, exact):
    """Assert that the last column is within 5% or 2 of the exact value and all others match."""
    estimated, exact = collect_sorted_rows(estimated), collect_sorted_rows(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*key, estimate), (*_, expected) in zip(estimated, exact):
        assert abs(estimate - expected) <= max(0.05 * expected, 2), key


def test_customer_reach(spark, data_dir):
    exact_sql = """SELECT region, strftime(order_date, '%Y-%m') AS month,
        count(*), count(DISTINCT customer_id)
        FROM stg_orders WHERE region IS NOT NULL AND month IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY CUBE (region, month)"""
    assert_estimates_close(
        queries.approx_customer_reach(spark, data_dir),
        query_sql_definition(data_dir, "stg_orders", exact_sql),
    )


def test_table_profile(spark, data_dir):
    exact_sql = """SELECT table_name, column_name, count(*), count(cell), count(DISTINCT cell)
        FROM raw_cells GROUP BY ALL"""
    assert_estimates_close(
        approx_table_profile(spark, data_dir),
        query_sql_definition(data_dir, "raw_cells", exact_sql),
    )


def test_order_value_quantiles(spark, data_dir):
    exact_sql = """SELECT region, order_year, list(total_amount ORDER BY total_amount)
        FROM fct_orders WHERE is_completed GROUP BY ALL"""
    groups = {
        row[:2]: row[2]
        for row in query_sql_definition(data_dir, "fct_orders", exact_sql)
    }
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.region, row.order_year]
        assert row.orders == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amount = Decimal("46116860141324206.09")
    schema = "region string, order_year int, is_completed boolean, total_amount decimal(30,2)"
    orders = create_df(spark, schema, [(None, None, True, amount)])
    assert collect_sorted_rows(estimate_order_value_quantiles(orders)) == [
        (None, None, 1, amount, amount, amount)
    ]


def test_best_sellers(spark, data_dir):
    exact_sql = "SELECT product_id, count(product_id) AS n FROM stg_order_items GROUP BY 1 HAVING n > 0"
    counts = dict(query_sql_definition(data_dir, "stg_order_items", exact_sql))
    total = sum(counts.values())
    tolerance = max(total / 100_000, 1)
    rows = queries.approx_best_sellers(spark, data_dir).collect()

    top_ids = {row.product_id for row in rows}
    assert len(top_ids) == len(rows) == min(100, len(counts))
    assert all(abs(row.est_lines - counts[row.product_id]) <= tolerance for row in rows)
    assert {row.total_lines for row in rows} == {total}
    max_excluded_count = max(
        (n for product, n in counts.items() if product not in top_ids), default=0
    )
    assert (
        max_excluded_count
        <= min(counts[product] for product in top_ids) + 2 * tolerance
    )


def test_best_sellers_ignores_null_product_ids(spark):
    assert get_best_sellers(
        create_df(spark, "raw_order_items", [(1, 1, None, 1, 1)])
    ).isEmpty()
