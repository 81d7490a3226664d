"""Revenue with exact distinct counts for every grouping set of month, region and category.

A plain `cube` with two distinct counts expands each line 24 times before the shuffle. Instead, each
entity (order or customer) is pre-aggregated to the cube cells it occurs in, and those cells are
sorted in three ways. Every grouping set is a prefix of one of these sort orders, so a cell is the
entity's first occurrence in a group if that prefix differs from the previous cell's. Counts of
first occurrences are additive, so only the small table of counts is expanded to the eight sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.analytics.revenue import recognised_sales
from storemart.functions.dates import month_label
from storemart.functions.money import euros_or_zero, sum_as_euros

# Maps each dimension to the flag column indicating whether a row is grouped by it.
_GROUPING_FLAGS = {
    "month": "by_month",
    "region": "by_region",
    "product_category": "by_category",
}
_SORT_ORDERS = {
    "month_first": ("month", "region", "product_category"),
    "region_first": ("region", "product_category", "month"),
    "category_first": ("product_category", "month", "region"),
}
# The eight grouping sets, as (sort order, prefix length) pairs.
_GROUPING_SETS = [
    ("month_first", 0),
    ("month_first", 3),
    *((s, n) for s in _SORT_ORDERS for n in (1, 2)),
]

_EXPLODE_ENTITIES_SQL = """inline(array(
    struct(true AS is_order, order_id AS owner, cents),
    struct(false AS is_order, customer_id AS owner, CAST(NULL AS BIGINT) AS cents)))"""


def build_revenue_cube(order_lines: DataFrame) -> DataFrame:
    """Aggregate recognised revenue, distinct orders and distinct customers with all subtotals."""
    entity_cells = (
        recognised_sales(order_lines)
        .withColumn("month", F.trunc("order_date", "month"))
        .selectExpr(*_GROUPING_FLAGS, _EXPLODE_ENTITIES_SQL)
        .groupBy("is_order", "owner", *_GROUPING_FLAGS)
        .agg(sum_as_euros(F.col("cents")).alias("revenue"))
    )
    partial_aggregates = (
        entity_cells.withColumns({name: _previous_cell(name) for name in _SORT_ORDERS})
        .withColumns({name: _common_prefix_length(name) for name in _SORT_ORDERS})
        .groupBy("is_order", *_GROUPING_FLAGS, *_SORT_ORDERS)
        .agg(F.count("owner").alias("owners"), F.sum("revenue").alias("revenue"))
        .withColumn("month", month_label(F.col("month")))
    )
    grouping_sets = F.inline(
        F.array(
            *(
                _grouping_set_key(sort_order, prefix_length)
                for sort_order, prefix_length in _GROUPING_SETS
            )
        )
    )
    return (
        partial_aggregates.select("is_order", "revenue", grouping_sets)
        .groupBy(*_GROUPING_FLAGS.values(), *_GROUPING_FLAGS)
        .agg(
            euros_or_zero(F.sum("revenue")).alias("revenue"),
            F.sum(F.when(F.col("is_order"), F.col("firsts")).otherwise(0)).alias(
                "orders"
            ),
            F.sum(F.when(F.col("is_order"), 0).otherwise(F.col("firsts"))).alias(
                "customers"
            ),
        )
    )


def _previous_cell(sort_order: str) -> Column:
    sort_cols = _SORT_ORDERS[sort_order][:2]
    return F.lag(F.struct(*sort_cols)).over(
        Window.partitionBy("owner", "is_order").orderBy(*sort_cols)
    )


def _common_prefix_length(sort_order: str) -> Column:
    """Count leading dimensions shared with the entity's previous cell; -1 if there is none."""
    (first_dim, second_dim, _), previous = _SORT_ORDERS[sort_order], F.col(sort_order)
    return (
        F.when(previous.isNull(), -1)
        .when(~previous[first_dim].eqNullSafe(F.col(first_dim)), 0)
        .when(~previous[second_dim].eqNullSafe(F.col(second_dim)), 1)
        .otherwise(2)
    )


def _grouping_set_key(sort_order: str, prefix_length: int) -> Column:
    group_cols = _SORT_ORDERS[sort_order][:prefix_length]
    return F.struct(
        *(
            F.lit(name in group_cols).alias(flag)
            for name, flag in _GROUPING_FLAGS.items()
        ),
        *(
            (F.col(name) if name in group_cols else F.lit(None)).alias(name)
            for name in _GROUPING_FLAGS
        ),
        F.when(F.col(sort_order) < prefix_length, F.col("owners"))
        .otherwise(0)
        .alias("firsts"),
    )
