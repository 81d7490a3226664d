"""Validate each landed batch independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each orphan count to its (foreign key, referenced key) pair within a batch.
_FOREIGN_KEYS = {
    "orders_without_customer": ("orders.customer_id", "customers.customer_id"),
    "items_without_order": ("order_items.order_id", "orders.order_id"),
    "items_without_product": ("order_items.product_id", "products.product_id"),
}


def validate_batches(batches: DataFrame) -> DataFrame:
    """Classify each file as `unreadable`, `issue` or `ok`, and include the supporting counts.

    A batch has an issue if its declared order count is wrong, a foreign key has no match within
    the batch, or a quantity is not positive. All checks are computed within the file's row.
    """
    violation_columns = [*_FOREIGN_KEYS, "bad_quantities"]
    missing_ids = {
        name: F.array_except(foreign_key, F.array_compact(referenced_key))
        for name, (foreign_key, referenced_key) in _FOREIGN_KEYS.items()
    }
    metrics = {
        "orders": F.size("orders").cast("bigint"),
        "order_items": F.size("order_items").cast("bigint"),
        "count_matches": F.col("order_count").eqNullSafe(F.size("orders")),
        **{
            name: _count_orphans(F.col(name), F.col(foreign_key))
            for name, (foreign_key, _) in _FOREIGN_KEYS.items()
        },
        "bad_quantities": F.size(
            F.filter("order_items.quantity", lambda q: q <= 0)
        ).cast("bigint"),
    }
    is_readable = F.col("problem").isNull()
    batch_metrics = batches.withColumns(missing_ids).select(
        "file_id",
        "landed_at",
        *(F.when(is_readable, metric).alias(name) for name, metric in metrics.items()),
    )
    verdict = (
        F.when(F.col("orders").isNull(), "unreadable")
        .when(F.col("count_matches") & (F.greatest(*violation_columns) == 0), "ok")
        .otherwise("issue")
    )
    return batch_metrics.select(
        "file_id", "landed_at", verdict.alias("verdict"), *metrics
    )


def _count_orphans(missing_ids: Column, ids: Column) -> Column:
    """Count the `ids` that are null or in `missing_ids`, which is usually empty."""
    orphans = F.filter(
        ids, lambda value: value.isNull() | F.array_contains(missing_ids, value)
    )
    return F.when(F.size(missing_ids) == 0, 0).otherwise(F.size(orphans)).cast("bigint")
