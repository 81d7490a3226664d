"""Raw table profiling: nulls, duplicate keys, unaccepted values and orphaned rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.models.staging import STAGING_SPECS
from storemart.operators.joins import lookup_join, union_all, find_orphan_keys
from storemart.quality.checks import Tables, value_counts
from storemart.quality.suite import ACCEPTED_RAW_VALUES, UNIQUE_RAW_COLUMNS
from storemart.schemas import RAW_SCHEMAS, TEST_STATUSES
from storemart.session import run_concurrently, materialized

# Relationship name -> (child table, parent table, join key).
RAW_FOREIGN_KEYS = {
    "orders_customers": ("raw_orders", "raw_customers", "customer_id"),
    "items_orders": ("raw_order_items", "raw_orders", "order_id"),
    "items_products": ("raw_order_items", "raw_products", "product_id"),
}

# 2^14 HyperLogLog registers estimate distinct counts with a standard error of about 0.8%.
SKETCH_BITS = 14


def column_counts(tables: Tables, **metrics: Callable[[Column], Column]) -> DataFrame:
    """Return one row per raw column with its table size, non-null count and any extra `metrics`.

    Each table is scanned once for all its columns.
    """

    def profile_table(table: str) -> DataFrame:
        column_names = RAW_SCHEMAS[table].names
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.lit(len(column_names)).alias("column_count"),
                F.count(name).alias("filled_count"),
                *(
                    metric(F.col(name)).alias(label)
                    for label, metric in metrics.items()
                ),
            )
            for name in column_names
        ]
        table_stats = tables[table].agg(F.array(*column_stats).alias("columns"))
        return table_stats.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return union_all(map(profile_table, RAW_SCHEMAS))


def null_rates(tables: Tables) -> DataFrame:
    """Return the null rate of each column that has nulls, ranked highest first per table."""
    null_count = F.col("row_count") - F.col("filled_count")
    null_pct = (null_count * 100).cast("decimal(18,0)") / F.col("row_count").cast(
        "decimal(16,0)"
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        null_count.desc(), "column_name"
    )
    return (
        column_counts(tables)
        .filter(null_count > 0)
        .select(
            "table_name",
            "column_name",
            "row_count",
            "column_count",
            null_count.alias("null_count"),
            F.bround(null_pct, 2).cast("decimal(12,2)").alias("null_rate_pct"),
            F.row_number().over(rank_window).alias("sort_order"),
        )
    )


def distinct_value_estimates(tables: Tables) -> DataFrame:
    """Return the approximate distinct count of each raw column, using one pass per table."""

    def estimate_distinct_count(value: Column) -> Column:
        # Hash first to support every data type and prevent the sketch from skipping empty strings.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.least(
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)), F.count(value)
        )

    return column_counts(tables, distinct_values=estimate_distinct_count).drop(
        "column_count"
    )


def orphan_counts(tables: Tables) -> DataFrame:
    """Count orphaned child rows for each raw foreign key. Null keys count as orphans."""
    orphan_count = F.zeroifnull(F.sum("row_count"))
    return union_all(
        find_orphan_keys(tables[child], tables[parent], join_key).agg(
            F.lit(relationship).alias("check_name"),
            orphan_count.alias("orphaned"),
            F.when(orphan_count == 0, "OK").otherwise("ISSUE").alias("status"),
        )
        for relationship, (child, parent, join_key) in RAW_FOREIGN_KEYS.items()
    )


def duplicate_keys(tables: Tables) -> DataFrame:
    """Return duplicate values in unique columns, as `copies` (identical rows) or a `conflict`."""

    def find_duplicates(table: str, column: str) -> DataFrame:
        df = tables[table]
        # Duplicate keys are rare. Find them first to avoid shuffling all columns of every row.
        duplicates = materialized(
            value_counts(df, column).filter(F.col("row_count") > 1)
        )
        distinct_rows = lookup_join(df, duplicates, column, "inner").distinct()
        return (
            distinct_rows.groupBy(column, "row_count")
            .count()
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("key_value"),
                F.col("row_count").alias("occurrences"),
                F.col("count").alias("variants"),
                F.when(F.col("count") == 1, "copies")
                .otherwise("conflict")
                .alias("kind"),
            )
        )

    return union_all(
        run_concurrently(
            [partial(find_duplicates, *column) for column in UNIQUE_RAW_COLUMNS]
        )
    )


def unaccepted_values(tables: Tables) -> DataFrame:
    """Return unaccepted raw values and whether staging repairs, drops or passes them through."""

    def find_unaccepted(
        table: str, column: str, accepted: tuple[str, ...]
    ) -> DataFrame:
        staged_value = F.expr(STAGING_SPECS[table].cleaned[column])
        is_dropped = (
            staged_value.isin(*TEST_STATUSES) if column == "status" else F.lit(False)
        )
        effect = F.when(staged_value.isin(*accepted), "repaired").when(
            is_dropped, "dropped"
        )
        return value_counts(
            tables[table].filter(~F.col(column).isin(*accepted)), column
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
            "row_count",
            staged_value.alias("staged_value"),
            effect.otherwise("passed_on").alias("effect"),
        )

    return union_all(
        find_unaccepted(*column, values)
        for column, values in ACCEPTED_RAW_VALUES.items()
    )
