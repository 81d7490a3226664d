"""Customer cohort retention and segment transitions, computed from the order fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.dates import month_label
from storemart.functions.money import euros_or_zero, percent
from storemart.functions.tiers import lifetime_value_tier, recency_segment


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-order month and months since the first order.

    Orders are pre-aggregated by customer and month to avoid skew: each customer's window
    partition has at most one row per month.
    """
    customer_months = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_months = customer_months.groupBy("cohort", "month").agg(
        F.count("*").alias("customers"),
        euros_or_zero(F.sum("revenue")).alias("revenue"),
    )
    # Every customer orders in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohort_months.withColumn("cohort_size", cohort_size).select(
        month_label(F.col("cohort")).alias("cohort_month"),
        (_month_number("month") - _month_number("cohort")).alias("months_since"),
        "customers",
        "cohort_size",
        percent(F.col("customers"), F.col("cohort_size")).alias("retention_pct"),
        "revenue",
    )


def count_segment_transitions(
    customers: DataFrame, orders: DataFrame, start: date, end: date
) -> DataFrame:
    """Count customer transitions between recency segments from `start` to `end`, by value tier.

    Each segment is based on the orders up to its date. The tier is computed as of `end`.
    """
    order_date = F.col("order_date")
    customer_stats = (
        orders.filter(order_date <= F.lit(end))
        .groupBy("customer_id")
        .agg(
            F.datediff(
                F.lit(start), F.max(F.when(order_date <= F.lit(start), order_date))
            ).alias("idle_then"),
            F.datediff(F.lit(end), F.max(order_date)).alias("idle_now"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(customer_stats, "customer_id", "left")
        .groupBy(
            recency_segment(F.col("idle_then"), undated="new").alias("from_segment"),
            recency_segment(F.col("idle_now"), undated="new").alias("to_segment"),
            lifetime_value_tier(F.col("revenue")).alias("lifetime_value_tier"),
        )
        .agg(
            F.count("*").alias("customers"),
            euros_or_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
