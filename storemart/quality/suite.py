"""Data quality check definitions for sources and models."""

from collections.abc import Collection
from datetime import date

from storemart.quality import assertions
from storemart.quality.checks import (
    Check,
    QueryCheck,
    accepted_values,
    between,
    no_future_dates,
    not_null,
    relationships,
    unique,
)
from storemart.schemas import (
    CATEGORIES,
    COUNTRIES,
    LANGUAGES,
    ORDER_STATUSES,
    RAW_KEYS,
    RAW_SCHEMAS,
)

UNIQUE_RAW_COLUMNS = (*RAW_KEYS.items(), ("raw_customers", "email"))
ACCEPTED_RAW_VALUES = {
    ("raw_orders", "status"): ORDER_STATUSES,
    ("raw_customers", "country"): COUNTRIES,
    ("raw_customers", "preferred_language"): LANGUAGES,
    ("raw_products", "category"): CATEGORIES,
}

# The `unknown` segment is deliberately excluded: it means that a customer's orders have no dates.
SEGMENTS = ("new", "active", "returning", "churned")
VALUE_TIERS = ("no_orders", "bronze", "silver", "gold", "platinum")
PRICE_TIERS = ("budget", "standard", "premium")


def source_checks() -> list[Check]:
    """Return the checks for the raw tables, applied before any cleaning."""
    return [
        *(
            not_null(table, name)
            for table, schema in RAW_SCHEMAS.items()
            for name in schema.names
        ),
        *(unique(table, column) for table, column in UNIQUE_RAW_COLUMNS),
        *(
            accepted_values(*column, values)
            for column, values in ACCEPTED_RAW_VALUES.items()
        ),
    ]


def intermediate_checks() -> list[Check]:
    """Return the checks for the intermediate tables."""
    items = "int_order_items_enriched"
    customers = "int_customer_orders"
    return [
        *_primary_key_checks(items, "order_item_id"),
        *_not_null_checks(items, "order_id customer_id product_id line_total"),
        *_primary_key_checks(customers, "customer_id"),
        *_not_null_checks(customers, "total_orders total_revenue"),
    ]


def relationship_checks() -> list[Check]:
    """Return the foreign key checks for the star schema."""
    return [
        relationships("fct_orders", "customer_id", "dim_customers"),
        relationships("fct_order_items", "order_id", "fct_orders"),
        relationships("fct_order_items", "customer_id", "dim_customers"),
        relationships("fct_order_items", "product_id", "dim_products"),
    ]


def fact_checks(as_of: date) -> list[Check]:
    """Return the checks for the fact tables."""
    orders, items = "fct_orders", "fct_order_items"
    return [
        *_primary_key_checks(orders, "order_id"),
        *_not_null_checks(
            orders,
            "customer_id order_date order_year order_month region status currency",
        ),
        *_not_null_checks(
            orders, "total_amount item_count line_item_count is_completed"
        ),
        accepted_values(orders, "order_month", range(1, 13)),
        accepted_values(orders, "status", ORDER_STATUSES),
        no_future_dates(orders, "order_date", as_of),
        between(orders, "total_amount", low=0),
        *_primary_key_checks(items, "order_item_id"),
        *_not_null_checks(items, "order_id customer_id product_id"),
        *_not_null_checks(
            items,
            "product_name product_category product_subcategory product_price_tier",
        ),
        *_not_null_checks(
            items,
            "quantity unit_price_cents unit_price line_total is_revenue_recognized",
        ),
        *_not_null_checks(
            items, "order_date order_year order_month order_status region"
        ),
        accepted_values(items, "product_category", CATEGORIES),
        accepted_values(items, "product_price_tier", PRICE_TIERS),
        *relationship_checks(),
    ]


def dimension_checks() -> list[Check]:
    """Return the checks for the dimension tables."""
    customers = "dim_customers"
    products = "dim_products"
    return [
        *_primary_key_checks(customers, "customer_id"),
        *_primary_key_checks(customers, "email"),
        *_not_null_checks(
            customers, "customer_name country signup_date preferred_language"
        ),
        *_not_null_checks(customers, "account_age_days total_orders total_revenue"),
        *_not_null_checks(customers, "customer_segment lifetime_value_tier"),
        accepted_values(customers, "country", COUNTRIES),
        accepted_values(customers, "customer_segment", SEGMENTS),
        accepted_values(customers, "lifetime_value_tier", VALUE_TIERS),
        *_primary_key_checks(products, "product_id"),
        *_not_null_checks(products, "product_name category subcategory price_tier"),
        *_not_null_checks(
            products,
            "unit_price_cents unit_price times_ordered total_units_sold is_active",
        ),
        accepted_values(products, "category", CATEGORIES),
        accepted_values(products, "price_tier", PRICE_TIERS),
    ]


def report_checks() -> list[Check]:
    """Return the checks for the daily revenue report."""
    report = "rpt_daily_revenue"
    return [
        *_not_null_checks(
            report, "report_date region product_category order_year order_month"
        ),
        *_not_null_checks(report, "total_orders total_items_sold total_revenue"),
        *_not_null_checks(report, "avg_order_value unique_customers"),
    ]


def business_checks(as_of: date) -> list[Check]:
    """Return the business rule checks for the fact tables."""
    orders, items = "fct_orders", "fct_order_items"
    return [
        QueryCheck(
            orders,
            "order_date",
            "plausible",
            lambda tables: assertions.implausible_order_dates(tables[orders], as_of),
        ),
        QueryCheck(
            orders,
            "total_amount",
            "consistent",
            lambda tables: assertions.inconsistent_totals(
                tables[orders], tables[items]
            ),
        ),
        QueryCheck(
            items,
            "quantity",
            "positive",
            lambda tables: assertions.non_positive_quantities(tables[items]),
        ),
    ]


def column_checks(as_of: date) -> list[Check]:
    """Return the column-level checks for all sources and models."""
    return [
        *source_checks(),
        *intermediate_checks(),
        *fact_checks(as_of),
        *dimension_checks(),
        *report_checks(),
    ]


def all_checks(as_of: date) -> list[Check]:
    """Return all column-level and business rule checks."""
    return column_checks(as_of) + business_checks(as_of)


def checks_for_tables(tables: Collection[str], as_of: date) -> list[Check]:
    """Return the checks for the given models or raw tables."""
    return [check for check in all_checks(as_of) if check.table in tables]


def _primary_key_checks(table: str, column: str) -> list[Check]:
    return [not_null(table, column), unique(table, column)]


def _not_null_checks(table: str, columns: str) -> list[Check]:
    return [not_null(table, column) for column in columns.split()]
