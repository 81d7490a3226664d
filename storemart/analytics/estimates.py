"""Metrics built from mergeable partial aggregates: sketches and per-product counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import month_label
from storemart.operators.joins import lookup_join
from storemart.quality.profiling import SKETCH_BITS
from storemart.session import materialized
from storemart.warehouse.table import TableSpec

DAILY_CUSTOMER_SKETCHES = TableSpec("reporting", "daily_customer_sketches")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customer ids per day and region."""
    return (
        orders.dropna(subset=["customer_id", "order_date", "region"])
        .groupBy("order_date", "region")
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customer_sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region and month by merging the daily sketches.

    A null region or month marks a total over that dimension. Customers count once per row.
    """
    order_count = F.sum("order_rows").alias("order_rows")
    merged_sketch = F.hll_union_agg("customer_sketch")
    monthly_sketches = sketches.groupBy(
        "region", month_label(F.col("order_date")).alias("month")
    ).agg(order_count, merged_sketch.alias("customer_sketch"))
    estimate = F.hll_sketch_estimate(merged_sketch).alias("customers")
    return monthly_sketches.cube("region", "month").agg(order_count, estimate)


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of completed order values per region and year.

    The sketch stores doubles, so each estimate is mapped back to an order's exact value.
    """
    group_key = F.struct("region", "order_year").alias("group")
    amounts = materialized(
        orders.filter("is_completed").select(group_key, "total_amount")
    )
    amount_double = F.col("total_amount").cast("double")
    approx_quantiles = F.percentile_approx(
        amount_double, list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    estimates = materialized(
        amounts.groupBy("group").agg(approx_quantiles.alias("estimates"))
    )
    quantile_cols = (
        F.min(
            F.when(amount_double == F.col("estimates")[i], F.col("total_amount"))
        ).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    grouped = lookup_join(amounts, estimates, "group").groupBy(
        "group.region", "group.order_year"
    )
    return grouped.agg(F.count("*").alias("orders"), *quantile_cols)


def get_best_sellers(items: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top products by order line count, breaking ties by smallest product id.

    The lines are scanned once. Each task emits one partial count per product, so the result is
    exact and costs no more than a frequent-items sketch of the same accuracy would.
    """
    line_count = F.count("*").alias("est_lines")
    product_counts = materialized(
        items.dropna(subset=["product_id"]).groupBy("product_id").agg(line_count)
    )
    total_lines = product_counts.agg(F.sum("est_lines")).scalar()
    top_products = product_counts.orderBy(F.desc("est_lines"), "product_id").limit(
        top_n
    )
    return top_products.withColumn("total_lines", total_lines)
