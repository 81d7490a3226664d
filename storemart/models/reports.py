"""Revenue reports built on the order line fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.money import (
    EURO_TYPE,
    growth_pct,
    line_cents,
    ratio,
    sum_as_euros,
)


def rpt_daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and customers by day, region and product category.

    `total_revenue` counts completed orders only, whereas `avg_order_value` measures demand and
    includes all statuses.

    Lines are shuffled once by the grouping columns, and distinct orders are counted with
    `dense_rank`. A second distinct count would shuffle every order two more times.
    """
    group_cols = ("order_date", "region", "product_category")
    window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last("order_id"))
    order_no = F.when(
        F.col("order_id").isNotNull(), F.dense_rank().over(window)
    ).otherwise(0)
    order_count = F.max("order_no").cast("bigint")
    recognised_cents = F.when(F.col("is_revenue_recognized"), line_cents()).otherwise(0)
    ranked_lines = lines.withColumn("order_no", order_no)
    daily = ranked_lines.groupBy(*group_cols).agg(
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        order_count.alias("total_orders"),
        F.sum("quantity").alias("total_items_sold"),
        sum_as_euros(recognised_cents).alias("total_revenue"),
        ratio(sum_as_euros(line_cents()), order_count).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return daily.withColumnRenamed("order_date", "report_date")


def sort_by_date_desc(report: DataFrame) -> DataFrame:
    """Sort the daily report by date descending, then by region and product category."""
    return report.orderBy(
        F.desc_nulls_last("report_date"),
        F.asc_nulls_last("region"),
        F.asc_nulls_last("product_category"),
    )


def revenue_by_region(lines: DataFrame) -> DataFrame:
    """Return monthly recognised revenue per region with growth and rank, latest month first.

    Growth is relative to the region's previous month with sales. Both windows run on the
    monthly aggregates, not on order lines.
    """
    group_cols = ("region", "order_year", "order_month")
    monthly = (
        _aggregate_per_order(lines.filter("is_revenue_recognized"), *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("amount").cast(EURO_TYPE).alias("monthly_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("total_items"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    by_region = Window.partitionBy("region").orderBy(
        F.asc_nulls_last("order_year"), "order_month"
    )
    by_month = Window.partitionBy("order_year", "order_month")
    rank = F.dense_rank().over(by_month.orderBy(F.desc_nulls_last("monthly_revenue")))
    growth = growth_pct(F.col("monthly_revenue"), F.col("prev_month_revenue"))
    return (
        monthly.withColumn(
            "prev_month_revenue", F.lag("monthly_revenue").over(by_region)
        )
        .select(
            "region",
            "order_year",
            "order_month",
            "monthly_revenue",
            "prev_month_revenue",
            growth.alias("mom_growth_pct"),
            rank.alias("region_revenue_rank"),
            "total_orders",
            "total_items",
            "unique_customers",
        )
        .orderBy(
            F.desc("order_year"), F.desc("order_month"), "region_revenue_rank", "region"
        )
    )


def _aggregate_per_order(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate lines by group and order, since two distinct counts triple their input rows."""
    return lines.groupBy(*group_cols, "order_id", "customer_id").agg(
        sum_as_euros(line_cents()).alias("amount"), F.sum("quantity").alias("quantity")
    )
