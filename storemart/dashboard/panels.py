"""Aggregations for the dashboard's business panels.

Each panel takes enriched orders filtered by a `Selection`. The `orders` column holds the
number of orders a row represents, so the panels also work on pre-aggregated rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.dates import month_label
from storemart.functions.money import euros_or_zero, percent, ratio
from storemart.operators.joins import union_all
from storemart.session import materialized

TOP_CATEGORIES = 10


@dataclass(frozen=True)
class Selection:
    """Filter orders by an inclusive date range and a list of regions.

    A field set to `None` applies no restriction, but an empty region list matches nothing. Orders
    without a date or a region are always excluded.
    """

    start: date | None = None
    end: date | None = None
    regions: Sequence[str] | None = None

    def apply(self, orders: DataFrame) -> DataFrame:
        """Return the matching orders, with an `orders` count of 1 on each row."""
        condition = F.col("order_date").isNotNull() & (F.col("region") != "")
        if self.start is not None:
            condition &= F.col("order_date") >= F.lit(self.start)
        if self.end is not None:
            condition &= F.col("order_date") <= F.lit(self.end)
        if self.regions is not None:
            condition &= F.col("region").isin(list(self.regions))
        return orders.filter(condition).withColumn("orders", F.lit(1))


NO_FILTER = Selection()


def get_filter_options(orders: DataFrame) -> DataFrame:
    """Return the selectable regions with their sort order and the overall order date range."""
    regions = orders.groupBy("region").agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")
    )
    with_date_range = regions.withColumns(
        {
            "min_date": _overall(F.min("min_date")),
            "max_date": _overall(F.max("max_date")),
        }
    )
    valid_regions = with_date_range.filter(F.col("region") != "")
    return valid_regions.select(
        "region", _row_number(F.col("region")), "min_date", "max_date"
    )


def kpis(df: DataFrame) -> DataFrame:
    """Return one row with revenue, order count, average order value and active customer count."""
    revenue = euros_or_zero(F.sum("revenue"))
    order_count = F.zeroifnull(F.sum("orders"))
    per_customer = df.groupBy("customer_id").agg(_revenue(), _sum_orders())
    return per_customer.agg(
        revenue.alias("total_revenue"),
        order_count.alias("total_orders"),
        F.zeroifnull(ratio(revenue, order_count)).alias("avg_order_value"),
        F.count("customer_id").alias("active_customers"),
    )


def revenue_by_month(df: DataFrame) -> DataFrame:
    """Sum revenue for each calendar month that has orders."""
    return df.groupBy(month_label(F.col("order_date")).alias("month")).agg(_revenue())


def orders_by_region(df: DataFrame) -> DataFrame:
    """Count orders per region and rank the regions by descending count."""
    return _order_counts(df, "region").select(
        "*", _row_number(F.desc("orders"), F.col("region"))
    )


def top_categories(df: DataFrame, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by revenue, attributing each order's total to its category."""
    sort_cols = F.desc("revenue"), F.col("category")
    revenues = (
        df.filter(F.col("category").isNotNull()).groupBy("category").agg(_revenue())
    )
    return (
        revenues.orderBy(*sort_cols).limit(limit).select("*", _row_number(*sort_cols))
    )


def segment_breakdown(df: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per customer recency segment."""
    return _order_shares(df.withColumnRenamed("customer_segment", "segment"), "segment")


def status_distribution(df: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per status."""
    return _order_shares(df, "status")


def build_panels(df: DataFrame) -> DataFrame:
    """Return all panels as rows of `panel`, `label`, `value` and, for the pie charts, `share_pct`.

    Grouping sets aggregate the orders per customer and per dimension combination in a single scan.
    """
    dimensions = ["order_date", "region", "status", "category", "customer_segment"]
    totals = materialized(
        df.withColumn("order_date", F.trunc("order_date", "month"))
        .groupingSets([dimensions, ["customer_id"]], *dimensions, "customer_id")
        .agg(
            _sum_orders(),
            _revenue().alias("total_amount"),
            (F.grouping("customer_id") == 0).alias("per_customer"),
        )
    )
    kpi_df = kpis(totals.filter("per_customer"))
    dimension_totals = totals.filter("NOT per_customer")
    kpi_values = kpi_df.select(*(F.col(name).cast("double") for name in kpi_df.columns))
    panels = {
        "kpi": kpi_values.unpivot([], None, "label", "value"),
        "revenue_by_month": revenue_by_month(dimension_totals),
        "top_categories": top_categories(dimension_totals),
        "orders_by_region": orders_by_region(dimension_totals),
        "segment_breakdown": segment_breakdown(dimension_totals),
        "status_distribution": status_distribution(dimension_totals),
    }

    def to_long_format(name: str, panel: DataFrame) -> DataFrame:
        label_col, value_col, *share_cols = panel.drop("sort_order").columns
        return panel.select(
            F.lit(name).alias("panel"),
            F.col(label_col).alias("label"),
            F.col(value_col).cast("double").alias("value"),
            *share_cols,
        )

    return union_all(to_long_format(name, panel) for name, panel in panels.items())


def _revenue() -> Column:
    return euros_or_zero(F.sum("total_amount")).alias("revenue")


def _sum_orders() -> Column:
    return F.sum("orders").alias("orders")


def _order_counts(df: DataFrame, group_col: str) -> DataFrame:
    return df.filter(F.col(group_col) != "").groupBy(group_col).agg(_sum_orders())


def _order_shares(df: DataFrame, group_col: str) -> DataFrame:
    share = percent(F.col("orders"), _overall(F.sum("orders")))
    return _order_counts(df, group_col).withColumn("share_pct", share)


def _overall(aggregate: Column) -> Column:
    """Aggregate over an unpartitioned window. A panel has only one row per bar or slice."""
    return aggregate.over(Window.partitionBy())


def _row_number(*sort_cols: Column) -> Column:
    """Return the 1-based row number within a panel as `sort_order`."""
    return F.row_number().over(Window.orderBy(*sort_cols)).alias("sort_order")
