"""Business rules for the two fact tables. Each function returns the rows that violate its rule."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import EURO_TYPE
from storemart.operators.joins import lookup_join

EARLIEST_ORDER_DATE = date(2020, 1, 1)
TOLERANCE = Decimal("0.01")


def implausible_order_dates(
    orders: DataFrame, as_of: date, min_date: date = EARLIEST_ORDER_DATE
) -> DataFrame:
    """Return orders dated after `as_of` (`future`) or before `min_date` (`too_old`)."""
    future = F.col("order_date") > F.lit(as_of)
    too_old = F.col("order_date") < F.lit(min_date)
    reason = F.when(future, "future").otherwise("too_old")
    return orders.filter(future | too_old).select(
        "order_id", "order_date", reason.alias("reason")
    )


def non_positive_quantities(order_items: DataFrame) -> DataFrame:
    """Return order items with a quantity of zero or less."""
    failing_rows = order_items.filter(F.col("quantity") <= 0)
    return failing_rows.select("order_item_id", "order_id", "product_id", "quantity")


def inconsistent_totals(
    orders: DataFrame, order_items: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return orders whose total differs from the sum of their items by more than `tolerance`.

    This happens when an item's product is unknown, or when an order or product is duplicated.
    """
    computed = order_items.groupBy("order_id").agg(
        F.sum("line_total").alias("computed_total")
    )
    reported = orders.select("order_id", F.col("total_amount").alias("reported_total"))
    difference = F.abs(F.col("reported_total") - F.col("computed_total")).cast(
        EURO_TYPE
    )
    return (
        lookup_join(reported, computed, "order_id", "inner")
        .withColumn("difference", difference)
        .filter(F.col("difference") > F.lit(tolerance))
    )
