"""Model and column descriptions, published with the tables."""

MODEL_DESCRIPTIONS = {
    "stg_orders": "Real orders with tidied codes; test, sample and status-less ones are left out.",
    "stg_order_items": "Order lines with their amounts in euros.",
    "stg_customers": "Open accounts with tidied names and codes.",
    "stg_products": "The current catalog with euro prices and price tiers.",
    "int_order_items_enriched": "Order lines beside their order and product; others drop out.",
    "int_customer_orders": "One row per ordering customer, summing up orders of any status.",
    "fct_orders": "One row per order with the totals of its lines; merged from a high-water date.",
    "fct_order_items": "One row per order line that has an order and a known product.",
    "dim_customers": "One row per account with its order history, segment and value tier.",
    "dim_products": "One row per catalog entry with how much of it was ordered.",
    "rpt_daily_revenue": "Sales figures per day, region and product category.",
}

# Descriptions apply to all models unless overridden in `_COLUMN_DESCRIPTION_OVERRIDES`.
_COLUMN_DESCRIPTIONS = {
    "order_id": "The order's id in the shop.",
    "order_item_id": "The order line's id in the shop.",
    "customer_id": "The account's id in the shop.",
    "product_id": "The product's id in the catalog.",
    "order_date": "The day on which the order was placed.",
    "order_year": "The calendar year of the order date.",
    "order_month": "The month of the order date, from 1 to 12.",
    "status": "Where the order stands: pending, completed, cancelled or refunded.",
    "order_status": "The status of the line's order.",
    "region": "The sales region of the order.",
    "currency": "The order's currency code, in capitals.",
    "is_completed": "Whether the status is completed.",
    "is_revenue_recognized": "Whether the line counts as revenue, which takes a completed order.",
    "quantity": "The units on the line; zero and negative values are kept.",
    "unit_price_cents": "The price paid for one unit, in cents.",
    "unit_price": "The price paid for one unit, in euros.",
    "line_total": "Quantity times the price paid, in euros.",
    "total_amount": "The sum of the order's lines in euros; 0 without lines.",
    "item_count": "The units over all lines of the order.",
    "line_item_count": "The number of lines of the order.",
    "customer_name": "The account holder's name.",
    "email": "The account's e-mail address, in lower case.",
    "country": "The account's country code, in capitals.",
    "signup_date": "The day on which the account was opened.",
    "preferred_language": "The account's language code, in lower case.",
    "account_age_days": "The days from signup to the as-of date.",
    "total_orders": "The number of different orders, whatever their status.",
    "total_revenue": "The value of the customer's orders in euros, whatever their status.",
    "avg_order_value": "The mean value of an order in euros, whatever its status.",
    "first_order_date": "The day of the earliest order.",
    "last_order_date": "The day of the latest order.",
    "days_since_last_order": "The days from the latest order to the as-of date.",
    "completed_orders": "The number of completed orders.",
    "failed_orders": "The number of cancelled or refunded orders.",
    "customer_segment": "New without orders; else active up to 90 idle days, returning up to 365, "
    "then churned.",
    "lifetime_value_tier": "Bronze, then silver from 100 euros, gold from 500 and platinum from "
    "2000; no_orders at 0.",
    "product_name": "The product's name in the catalog.",
    "category": "The product's department.",
    "subcategory": "The product's shelf within its department.",
    "price_tier": "Budget, then standard from 15 euros and premium from 150.",
    "product_category": "The product's department.",
    "product_subcategory": "The product's shelf within its department.",
    "product_price_tier": "The tier of the product's catalog price.",
    "current_catalog_price": "What one unit costs in the catalog today, in euros.",
    "times_ordered": "The number of order lines with the product.",
    "total_units_sold": "The units on those lines, whatever their order's status.",
    "is_active": "Whether the product was ever ordered.",
    "report_date": "The order date that the row sums up.",
    "total_items_sold": "The units ordered, whatever the status.",
    "unique_customers": "The number of different customers who ordered.",
}
_CATALOG_PRICE_DESCRIPTIONS = {
    "unit_price_cents": "The catalog price of one unit, in cents.",
    "unit_price": "The catalog price of one unit, in euros.",
}
_COLUMN_DESCRIPTION_OVERRIDES = {
    "stg_products": _CATALOG_PRICE_DESCRIPTIONS,
    "dim_products": _CATALOG_PRICE_DESCRIPTIONS,
    "dim_customers": {
        "days_since_last_order": "The days since the latest order; 9999 if none."
    },
    "rpt_daily_revenue": {
        "total_revenue": "The value of completed orders' lines, in euros."
    },
}


def column_descriptions(model_name: str) -> dict[str, str]:
    """Return descriptions by column name, with the model's overrides applied."""
    return _COLUMN_DESCRIPTIONS | _COLUMN_DESCRIPTION_OVERRIDES.get(model_name, {})
