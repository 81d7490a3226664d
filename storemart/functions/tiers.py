"""Customer recency segments and lifetime value tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE_DAYS = 90
RETURNING_DAYS = 365


def recency_segment(days_since_last_order: Column, undated: str = "unknown") -> Column:
    """Classify recency as `active`, `returning` or `churned`, using `undated` for null input."""
    return (
        F.when(days_since_last_order.isNull(), undated)
        .when(days_since_last_order <= ACTIVE_DAYS, "active")
        .when(days_since_last_order <= RETURNING_DAYS, "returning")
        .otherwise("churned")
    )


def lifetime_value_tier(revenue: Column) -> Column:
    """Map a customer's lifetime revenue in euros to a tier."""
    return (
        F.when(revenue.isNull() | (revenue == 0), "no_orders")
        .when(revenue < 100, "bronze")
        .when(revenue < 500, "silver")
        .when(revenue < 2000, "gold")
        .otherwise("platinum")
    )
