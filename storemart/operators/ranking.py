"""Ranking operators that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.session import materialized


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `sort_order`.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("sort_order", row_number).filter(F.col("sort_order") <= n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], **measures: Column
) -> DataFrame:
    """Add each measure's global running total as `<name>` and grand total as `<name>_overall`.

    A running total of 1 gives the row's rank. Rows are range-partitioned by `order_by` and summed
    per partition, so only one subtotal per partition goes to a single task. Range boundaries come
    from sampling, so the partitions are materialized to keep them stable if a task is recomputed.
    """
    partitioned = materialized(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets = subtotals.select(
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in measures),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(expr).over(running_window)
        for name, expr in measures.items()
    }
    # `offsets` is safe to broadcast: it has one row per shuffle partition.
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(totals)
        .drop("_range")
    )
