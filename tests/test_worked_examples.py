"""Tests for analyses and reports, using synthetic data and hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from storemart.catalogue import discover_queries
from tests.support import assert_same_rows, write_data_folder

JAN, FEB = date(2026, 1, 31), date(2026, 2, 1)
COMPLETED = "completed"
CATALOG = [(1, "Vela", "Home", "Luz", 1499), (2, "Atlas", None, None, 1500)]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, **tables):
        return discover_queries()[query_name](
            spark, write_data_folder(tmp_path, **tables)
        )

    return run_query


def shop(orders, items, products=CATALOG):
    """Build the raw order, order item and product input tables.

    Orders are (order ID, customer ID, date, status, region) tuples.
    Items are (order ID, product ID, quantity, unit price in euros) tuples.
    """
    return {
        "raw_orders": [(*order, "EUR") for order in orders],
        "raw_order_items": [
            (n, *item[:3], item[3] * 100) for n, item in enumerate(items)
        ],
        "raw_products": products,
    }


def test_revenue_rollup(result):
    orders = [
        (1, 7, JAN, COMPLETED, "N"),
        (2, 7, FEB, " Completed", " N"),
        (3, None, FEB, COMPLETED, None),
    ]
    orders += [orders[2], (4, 8, JAN, "pending", "N")]
    items = [
        (1, 1, 1, 1),
        (1, 2, 1, 2),
        (2, 1, 2, 2),
        (2, 1, None, 9),
        (3, 1, 1, 4),
        (4, 1, 1, 9),
    ]
    jan = "2026-01"
    feb = "2026-02"
    rolled_up = False
    grouped = True
    expected = [
        (rolled_up, rolled_up, rolled_up, None, None, None, 15, 3, 1),
        (grouped, rolled_up, rolled_up, jan, None, None, 3, 1, 1),
        (grouped, rolled_up, rolled_up, feb, None, None, 12, 2, 1),
        (rolled_up, grouped, rolled_up, None, "N", None, 7, 2, 1),
        (rolled_up, grouped, rolled_up, None, None, None, 8, 1, 0),
        (rolled_up, rolled_up, grouped, None, None, "Home", 13, 3, 1),
        (rolled_up, rolled_up, grouped, None, None, None, 2, 1, 1),
        (grouped, grouped, rolled_up, jan, "N", None, 3, 1, 1),
        (grouped, grouped, rolled_up, feb, "N", None, 4, 1, 1),
        (grouped, grouped, rolled_up, feb, None, None, 8, 1, 0),
        (grouped, rolled_up, grouped, jan, None, "Home", 1, 1, 1),
        (grouped, rolled_up, grouped, jan, None, None, 2, 1, 1),
        (grouped, rolled_up, grouped, feb, None, "Home", 12, 2, 1),
        (rolled_up, grouped, grouped, None, "N", "Home", 5, 2, 1),
        (rolled_up, grouped, grouped, None, "N", None, 2, 1, 1),
        (rolled_up, grouped, grouped, None, None, "Home", 8, 1, 0),
        (grouped, grouped, grouped, jan, "N", "Home", 1, 1, 1),
        (grouped, grouped, grouped, jan, "N", None, 2, 1, 1),
        (grouped, grouped, grouped, feb, "N", "Home", 4, 1, 1),
        (grouped, grouped, grouped, feb, None, "Home", 8, 1, 0),
    ]
    assert_same_rows(result("revenue_rollup", **shop(orders, items)), expected)


def test_rolling_revenue_at_window_boundaries(result):
    def day(offset):
        return JAN + timedelta(offset)

    sales = [(0, 1), (6, 2), (7, 2), (13, None), (14, 2), (90, 3), (91, 3), (200, 1)]
    orders = [
        (n, customer_id, day(offset), COMPLETED, "N")
        for n, (offset, customer_id) in enumerate(sales)
    ]
    orders += [(8, 1, day(6), COMPLETED, None), (9, 1, None, COMPLETED, "N")]
    items = [(n, 1, 1, 2**n) for n in range(8)] + [(8, 1, None, 1), (9, 1, 1, 1)]
    expected = [
        ("N", day(0), 1, 1, 0, 1),
        ("N", day(6), 2, 3, 0, 2),
        ("N", day(7), 4, 6, 1, 2),
        ("N", day(13), 8, 12, 3, 2),
        ("N", day(14), 16, 24, 6, 2),
        ("N", day(90), 32, 32, 0, 3),
        ("N", day(91), 64, 96, 0, 2),
        ("N", day(200), 128, 128, 0, 1),
        (None, day(6), 0, 0, 0, 1),
    ]
    assert_same_rows(result("rolling_region_revenue", **shop(orders, items)), expected)


RANKING_INPUTS = shop(
    [
        (1, 1, JAN, COMPLETED, "N"),
        (2, 1, JAN, COMPLETED, None),
        (3, 1, None, COMPLETED, "N"),
    ],
    [
        *((1, n, 1, 5) for n in range(1, 6)),
        (1, 6, 3, 25),
        (2, 7, -1, 1),
        (3, 5, 1, 100),
    ],
    [(product_id, "Vela", "Home", "Luz", 1) for product_id in range(1, 8)],
)


def test_top_products_breaks_ties_and_computes_share_of_monthly_total(result):
    expected = [("N", 2026, 1, 1, 6, 75, 3, 75.0), (None, 2026, 1, 1, 7, -1, -1, None)]
    expected += [
        ("N", 2026, 1, product_id + 1, product_id, 5, 1, 5.0)
        for product_id in (1, 2, 3, 4)
    ]
    assert_same_rows(result("top_products_by_region_month", **RANKING_INPUTS), expected)


def test_revenue_concentration(result):
    expected = [(5, 105, 1, 105, 52.5), (6, 75, 2, 180, 90.0), (1, 5, 3, 185, 92.5)]
    expected += [(2, 5, 4, 190, 95.0), (3, 5, 5, 195, 97.5), (4, 5, 6, 200, 100.0)]
    assert_same_rows(
        result("product_revenue_concentration", **RANKING_INPUTS), expected
    )


def test_price_drift(result):
    products = [
        (1, "Vela", "Home", "Luz", price_cents) for price_cents in (200, 300, None)
    ]
    orders = [(1, 1, JAN, "refunded", "N"), (2, 1, JAN, "test", "N")]
    items = [(1, 1, 2, 1), (1, 1, -1, 2), (1, 1, 0, 3), (1, 1, None, 9), (2, 1, 1, 9)]
    assert_same_rows(
        result("product_price_drift", **shop(orders, items, products)),
        [(1, 200, 3, 1, 1, 100, 300, -2), (1, 300, 3, 2, 0, 100, 300, -3)],
    )


def test_failed_order_rates(result):
    orders = [
        (1, 1, JAN, COMPLETED, "N"),
        (1, 1, JAN, " Refunded", "N"),
        (2, 1, JAN, "pending", "N"),
    ]
    orders += [(3, 1, None, "cancelled", "N"), (4, 1, JAN, "sample", "N")]
    items = [
        (1, 1, 1, 3),
        (1, 1, 1, 4),
        (2, 1, 1, 9),
        (2, 2, 1, 9),
        (3, 2, None, 9),
        (4, 1, 1, 9),
    ]
    expected = [
        (2026, "Home", "budget", 2, 1, 50.0, 7),
        (2026, None, "standard", 1, 0, 0.0, 0),
        (None, None, "standard", 1, 1, 100.0, 0),
    ]
    assert_same_rows(result("failed_order_rates", **shop(orders, items)), expected)


def test_cohort_retention(result):
    purchases = [
        (1, JAN),
        (1, FEB),
        (1, FEB),
        (2, JAN),
        (2, date(2027, 1, 1)),
        (3, FEB),
    ]
    purchases += [(None, JAN), (3, None)]
    orders = [
        (n, customer_id, day, "pending", "N")
        for n, (customer_id, day) in enumerate(purchases)
    ]
    orders += [orders[0], (9, 3, JAN, "test", "N")]
    tables = shop(orders, [(n, 9, 1, 2**n) for n in range(5)])
    expected = [("2026-01", 0, 2, 2, 100.0, 10), ("2026-01", 1, 1, 2, 50.0, 6)]
    expected += [("2026-01", 12, 1, 2, 50.0, 16), ("2026-02", 0, 1, 1, 100.0, 0)]
    assert_same_rows(result("cohort_retention", **tables), expected)


def test_segment_migration_at_thresholds(result):
    recency_days = [-1, 90, 91, 365, 366, 456, 731]
    amounts_eur = [7, 99, 100, 500, 2000, -1, 0]
    orders = [
        (n, n, date(2026, 3, 31) - timedelta(d), COMPLETED, "N")
        for n, d in enumerate(recency_days)
    ]
    tables = shop(orders, [(n, 1, 1, amount) for n, amount in enumerate(amounts_eur)])
    customers = [(n, None, None, None, None, None) for n in (*range(8), 1)]
    expected = [
        ("new", "new", "no_orders", 2, 0),
        ("new", "active", "bronze", 1, 99),
        ("new", "returning", "silver", 1, 100),
        ("active", "returning", "gold", 1, 500),
        ("active", "churned", "platinum", 1, 2000),
        ("returning", "churned", "bronze", 1, -1),
        ("churned", "churned", "no_orders", 1, 0),
    ]
    assert_same_rows(
        result("segment_migration", raw_customers=customers, **tables), expected
    )


def test_order_feed_lateness(result):
    def make_feed_row(order_id, offset_days, order_date, status):
        loaded_at = datetime(2026, 1, 31, 23, 59) + timedelta(offset_days)
        return order_id, loaded_at, None, order_date, status, "N", None

    feed = [make_feed_row(1, 0, JAN, "pending")] * 2 + [
        make_feed_row(1, 1, JAN, " PENDING")
    ]
    feed += [
        make_feed_row(1, 5, JAN, "test"),
        make_feed_row(2, 0, None, None),
        make_feed_row(2, 2, JAN, None),
    ]
    feed += [make_feed_row(3, 0, FEB, COMPLETED)]
    expected = [("new", -1, 1, 50.0), ("new", 0, 1, 100.0), ("resent", 1, 1, 100.0)]
    expected += [("changed", 2, 1, 50.0), ("changed", 5, 1, 100.0)]
    assert_same_rows(result("order_feed_lateness", order_feed=feed), expected)


OLD = date(2025, 12, 1)
NEWEST = date(2025, 12, 20)
DRIFT_INPUTS = {
    "order_feed": [
        (
            order_id,
            datetime(2025, 12, 21) + timedelta(offset_days),
            None,
            order_date,
            status,
            "N",
            "EUR",
        )
        for order_id, offset_days, order_date, status in [
            (1, 0, NEWEST, "pending"),
            (1, 30, NEWEST, COMPLETED),
            (2, 0, OLD, "pending"),
            (2, 30, OLD, COMPLETED),
            (3, 30, OLD, COMPLETED),
            (4, 0, OLD, COMPLETED),
            (4, 30, OLD, "test"),
            (5, 0, None, COMPLETED),
            (5, 30, None, " Completed"),
            (5, 101, None, "refunded"),
        ]
    ],
    "raw_order_items": [
        (order_id, order_id, 1, 1, 100 * order_id) for order_id in range(1, 6)
    ],
}


def test_drift_audit(result):
    expected = [
        (2, "stale", "pending", COMPLETED, OLD, OLD, 2),
        (3, "missing", None, COMPLETED, None, OLD, 3),
        (4, "obsolete", COMPLETED, None, OLD, None, -4),
    ]
    assert_same_rows(result("incremental_drift_audit", **DRIFT_INPUTS), expected)


def test_drift_repair(result):
    repaired_df = result("fct_orders_repaired", **DRIFT_INPUTS)
    assert_same_rows(
        repaired_df.select("order_id", "status", "total_amount", "last_run"),
        [
            (1, COMPLETED, 1, 4),
            (2, COMPLETED, 2, None),
            (3, COMPLETED, 3, None),
            (5, COMPLETED, 5, 1),
        ],
    )


RUN_TIMESTAMPS = [datetime(2026, month, 1) for month in (1, 2, 3)]
CUSTOMER_EXTRACTS = [
    (customer_id, RUN_TIMESTAMPS[run_index], name, email, country, signup_date, None)
    for customer_id, run_index, name, email, country, signup_date in [
        (1, 0, "Ana", "a@x.example", "ES", JAN),
        (1, 0, "Ana", "a@x.example", "ES", JAN),
        (1, 1, " Ana", "A@X.example", " fr", FEB),
        (1, 2, "ana", None, "FR", FEB),
        (2, 0, "Bo", None, "ES", None),
        (2, 2, "Other", None, None, None),
        (3, 1, None, None, None, None),
        (3, 2, "Cy", None, None, FEB),
    ]
]


def test_customer_drift(result):
    expected = [
        (2, 2, 0, 0, 0, 0, 0, 0),
        (2, 1, 0, 1, 0, 0, 1, 0),
        (3, 0, 1, 0, 2, 1, 0, 2),
    ]
    assert_same_rows(
        result("customer_drift_report", customer_extracts=CUSTOMER_EXTRACTS),
        [
            (run_timestamp, *counts)
            for run_timestamp, counts in zip(RUN_TIMESTAMPS, expected, strict=True)
        ],
    )


def test_revenue_by_country_at_order_time(result):
    march = date(2026, 3, 1)
    purchases = [
        (1, OLD),
        (1, JAN),
        (1, FEB),
        (2, FEB),
        (None, FEB),
        (2, march),
        (1, None),
    ]
    orders = [
        (n, customer_id, day, COMPLETED, "N")
        for n, (customer_id, day) in enumerate(purchases)
    ]
    tables = shop([*orders, orders[1]], [(n, 1, 1, 2**n) for n in range(7)])
    expected = [
        (2025, False, None, 1, 1, 1),
        (2026, True, "ES", 2, 1, 4),
        (2026, True, "FR", 1, 1, 4),
        (2026, False, None, 2, 1, 24),
        (2026, True, None, 1, 1, 32),
    ]
    actual_df = result(
        "revenue_by_country_at_order_time",
        customer_extracts=CUSTOMER_EXTRACTS,
        **tables
    )
    assert_same_rows(actual_df, expected)


def test_duplicate_keys(result):
    emails = [
        (1, ""),
        (2, ""),
        (3, None),
        (3, None),
        (4, "a@x.example"),
        (5, "A@x.example"),
    ]
    customers = [
        (customer_id, "Ana", email, None, None, None) for customer_id, email in emails
    ]
    orders = [
        (9, 1, JAN, status, None, None)
        for status in (COMPLETED, COMPLETED, "completed ")
    ]
    expected = [
        ("raw_customers", "customer_id", "3", 2, 1, "copies"),
        ("raw_customers", "email", "", 2, 2, "conflict"),
        ("raw_orders", "order_id", "9", 3, 2, "conflict"),
    ]
    actual_df = result(
        "duplicate_key_report", raw_customers=customers, raw_orders=orders
    )
    assert_same_rows(actual_df, expected)


def test_unaccepted_values(result):
    statuses = [COMPLETED, None, " Pending", " Pending", "TEST", "pending\t", ""]
    actual_df = result(
        "unaccepted_value_report",
        raw_orders=[(1, 1, JAN, status, None, None) for status in statuses],
        raw_customers=[(1, None, None, "es ", None, "test")],
        raw_products=[
            (1, None, category, None, None) for category in (" Home", "home")
        ],
    )
    expected = [
        ("raw_orders", "status", " Pending", 2, "pending", "repaired"),
        ("raw_orders", "status", "TEST", 1, "test", "dropped"),
        ("raw_orders", "status", "pending\t", 1, "pending\t", "passed_on"),
        ("raw_orders", "status", "", 1, "", "passed_on"),
        ("raw_customers", "country", "es ", 1, "ES", "repaired"),
        ("raw_customers", "preferred_language", "test", 1, "test", "passed_on"),
        ("raw_products", "category", " Home", 1, "Home", "repaired"),
        ("raw_products", "category", "home", 1, "home", "passed_on"),
    ]
    assert_same_rows(actual_df, expected)


def test_null_rates_use_half_even_rounding(result):
    products = (
        [(0, None, None, None, 1)]
        + [(0, "", " ", None, 1)] * 2
        + [(0, "", "", "", 1)] * 29
    )
    expected = [
        ("raw_products", "subcategory", 32, 5, 3, Decimal("9.38"), 1),
        ("raw_products", "category", 32, 5, 1, Decimal("3.12"), 2),
        ("raw_products", "product_name", 32, 5, 1, Decimal("3.12"), 3),
    ]
    assert_same_rows(result("profile_null_rates", raw_products=products), expected)


def test_check_reliability(result):
    outcomes = ["a:fail b:pass c:warn", "a:fail a:pass b:pass", "a:pass b:fail b:fail"]
    runs = [
        (
            n,
            RUN_TIMESTAMPS[n],
            [
                dict(zip(("unique_id", "status"), check.split(":")))
                for check in checks.split()
            ],
        )
        for n, checks in enumerate(outcomes)
    ]
    expected = [
        ("a", 3, 2, 200 / 3, RUN_TIMESTAMPS[2], RUN_TIMESTAMPS[1], False),
        ("b", 3, 1, 100 / 3, RUN_TIMESTAMPS[1], RUN_TIMESTAMPS[2], True),
        ("c", 1, 0, 0.0, None, None, False),
    ]
    assert_same_rows(
        result("check_reliability", check_runs=[*runs, (9, RUN_TIMESTAMPS[2], None)]),
        expected,
    )


def test_api_polls_populate_product_dimension(result):
    first_cart = [
        {"id": 1, "title": "Old", "price": 9.0, "quantity": 2},
        {"id": 2},
        {"price": 5.0},
    ]
    second_cart = [
        {"id": 1, "title": " New", "category": "Home", "price": 15.0},
        {"id": 1, "price": 1.0},
    ]
    polls = [
        (n, RUN_TIMESTAMPS[n], None, [{"products": cart}])
        for n, cart in enumerate([first_cart, second_cart])
    ]
    expected = [
        (1, "New", "Home", "General", "standard", 1500, 15, 3, 4, FEB, True),
        (
            2,
            "Product 2",
            "Other",
            "General",
            "budget",
            0,
            0,
            1,
            1,
            date(2026, 1, 1),
            True,
        ),
    ]
    assert_same_rows(result("api_polls_to_marts", api_fetches=polls), expected)
