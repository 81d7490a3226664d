"""Revenue metrics by date, region and category, computed from the order line fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.money import line_cents, euros_or_zero, percent, sum_as_euros
from storemart.functions.tiers import ACTIVE_DAYS
from storemart.schemas import FAILED_STATUSES


def recognised_sales(order_lines: DataFrame) -> DataFrame:
    """Return the lines of completed orders with their amount in `cents`, defaulting nulls to 0."""
    return order_lines.filter("is_revenue_recognized").withColumn(
        "cents", F.zeroifnull(line_cents())
    )


def compute_rolling_metrics_by_region(
    order_lines: DataFrame, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute daily revenue, current and previous 7-day totals, and active customers per region.

    The sliding-window distinct count is exact and avoids exploding each purchase across the window.
    A purchase emits +1 on its date and -1 when it expires or the customer next buys; the running
    sum of these deltas is the active count. Window partitions have at most one row per day.
    """
    purchases = (
        recognised_sales(order_lines)
        .filter(F.col("order_date").isNotNull())
        .groupBy("region", "customer_id", F.unix_date("order_date").alias("day"))
        .agg(sum_as_euros(F.col("cents")).alias("revenue"))
    )
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("region", "customer_id").orderBy("day")
    )
    delta = F.col("customer_id").isNotNull().cast("int")
    events = F.array(
        F.struct("day", delta.alias("step"), "revenue"),
        F.struct(
            F.col("ends").alias("day"),
            (-delta).alias("step"),
            F.lit(None).alias("revenue"),
        ),
    )
    daily_totals = (
        purchases.withColumn(
            "ends", F.least(next_purchase_day, F.col("day") + active_days + 1)
        )
        .select("region", F.inline(events))
        .groupBy("region", "day")
        .agg(F.sum("step").alias("step"), F.sum("revenue").alias("sold"))
    )
    window = Window.partitionBy("region").orderBy("day")
    rolling_metrics = daily_totals.select(
        "region",
        F.date_from_unix_date("day").alias("report_date"),
        "sold",
        euros_or_zero(F.col("sold")).alias("revenue"),
        euros_or_zero(F.sum("sold").over(window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        euros_or_zero(F.sum("sold").over(window.rangeBetween(-13, -7))).alias(
            "revenue_prev_7d"
        ),
        F.sum("step").over(window).alias("active_customers"),
    )
    return rolling_metrics.filter(F.col("sold").isNotNull()).drop("sold")


def compute_order_failure_rates(order_lines: DataFrame) -> DataFrame:
    """Compute cancelled/refunded order rates and lost revenue by year, category and price tier."""
    group_cols = ["order_year", "product_category", "price_tier"]
    is_failed = F.col("order_status").isin(*FAILED_STATUSES)
    per_order = (
        order_lines.withColumnRenamed("product_price_tier", "price_tier")
        .groupBy(*group_cols, "order_id")
        .agg(
            F.bool_or(is_failed).alias("failed"),
            sum_as_euros(F.when(is_failed, line_cents())).alias("lost"),
        )
    )
    order_count = F.count("order_id")
    failed_count = F.count(F.when(F.col("failed"), F.col("order_id")))
    return per_order.groupBy(*group_cols).agg(
        order_count.alias("orders"),
        failed_count.alias("failed_orders"),
        percent(failed_count, order_count).alias("failed_pct"),
        euros_or_zero(F.sum("lost")).alias("lost_revenue"),
    )
