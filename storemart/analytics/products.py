"""Product sales and pricing analytics, computed from the order line fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.analytics.revenue import recognised_sales
from storemart.functions.money import EURO_TYPE, percent, sum_as_euros
from storemart.operators.ranking import top_n_per_group, with_running_totals
from storemart.session import materialized


def get_top_products_by_region_and_month(
    order_lines: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per region and month, with their revenue share.

    Totals use an aggregation rather than a window, so only the top-N candidates of a large
    region are ever sorted in a single partition.
    """
    market_key = F.struct("region", "order_year", "order_month").alias("market")
    sales = materialized(
        recognised_sales(order_lines)
        .filter(F.col("order_date").isNotNull())
        .groupBy("region", "order_year", "order_month", "product_id")
        .agg(
            sum_as_euros(F.col("cents")).alias("revenue"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
        )
    )
    market_cols = ["region", "order_year", "order_month"]
    totals = (
        sales.groupBy(market_cols)
        .agg(F.sum("revenue").alias("total"))
        .select(market_key, "total")
    )
    top_products = top_n_per_group(
        sales, market_cols, [F.desc("revenue"), F.col("product_id")], top_n
    )
    # A struct join key makes the join null-safe, so rows with a null region still match.
    return (
        top_products.withColumn("market", market_key)
        .join(totals, "market")
        .select(
            *market_cols,
            "sort_order",
            "product_id",
            "revenue",
            "units",
            percent(F.col("revenue"), F.col("total")).alias("share_pct"),
        )
    )


def compute_price_drift(enriched_lines: DataFrame) -> DataFrame:
    """The prices paid for each product against today's catalog price.

    A negative `revenue_gap` means that it sold for less than it would today.
    """
    paid_price = F.col("unit_price_cents")
    catalog_price = F.col("catalog_cents")
    catalog_cents = (F.col("current_catalog_price") * 100).cast("int")
    priced_lines = enriched_lines.withColumn("catalog_cents", catalog_cents)
    gap_cents = F.col("quantity") * (paid_price.cast("bigint") - catalog_price)
    return (
        priced_lines.dropna(
            subset=["quantity", "unit_price_cents", "current_catalog_price"]
        )
        .groupBy("product_id", "catalog_cents")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(paid_price < catalog_price).alias("lines_below"),
            F.count_if(paid_price > catalog_price).alias("lines_above"),
            F.min(paid_price).alias("min_paid_cents"),
            F.max(paid_price).alias("max_paid_cents"),
            sum_as_euros(gap_cents).alias("revenue_gap"),
        )
    )


def compute_revenue_concentration(order_lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and add the cumulative revenue share."""
    product_revenue = materialized(
        recognised_sales(order_lines)
        .groupBy("product_id")
        .agg(sum_as_euros(F.col("cents")).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranked = with_running_totals(
        product_revenue,
        [F.desc("revenue"), F.col("product_id")],
        sort_order=F.lit(1),
        cumulative=F.col("revenue"),
    )
    return ranked.select(
        "product_id",
        "revenue",
        "sort_order",
        F.col("cumulative").cast(EURO_TYPE).alias("cumulative_revenue"),
        percent(F.col("cumulative"), F.col("cumulative_overall")).alias(
            "cumulative_pct"
        ),
    )
