"""Source freshness checks for raw orders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import moment_literal, seconds_between
from storemart.operators.joins import union_all
from storemart.quality.verdicts import FRESHNESS, record_verdict, run_id_at
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec

FRESHNESS_LOG = TableSpec("tests", "source_freshness", dated_by="checked_at")

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48


def order_freshness(
    raw_orders: DataFrame,
    checked_at: datetime,
    warn_after_hours: int = WARN_AFTER_HOURS,
    error_after_hours: int = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the latest order's age and freshness status, for the whole table and per region.

    Future-dated orders make a stale source look fresh, so their count is also reported.
    """
    region_stats = raw_orders.groupBy(F.trim("region").alias("region")).agg(
        F.max("order_date").alias("max_order_date"),
        F.count_if(F.col("order_date") > F.lit(checked_at.date())).alias("future_rows"),
    )
    # The placeholder row guarantees a table-level status even when there are no orders.
    placeholder = raw_orders.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0).alias("future_rows")
    )
    scope_stats = (
        union_all([region_stats, placeholder])
        .rollup("region")
        .agg(
            F.when(F.grouping("region") == 1, "table")
            .otherwise("region")
            .alias("scope"),
            F.max("max_order_date").alias("max_order_date"),
            F.sum("future_rows").alias("future_rows"),
        )
        .filter((F.col("scope") == "table") | F.col("region").isNotNull())
    )
    latest_order_ts = F.col("max_order_date").cast("timestamp_ntz")
    age_hours = seconds_between(latest_order_ts, moment_literal(checked_at)) / 3600
    status = (
        F.when(age_hours <= warn_after_hours, "pass")
        .when(age_hours <= error_after_hours, "warn")
        .otherwise("error")
    )
    return scope_stats.select(
        "scope",
        "region",
        "max_order_date",
        age_hours.cast("bigint").alias("age_hours"),
        status.alias("status"),
        "future_rows",
    )


def check_freshness(
    warehouse: Warehouse, raw_orders: DataFrame, checked_at: datetime
) -> DataFrame:
    """Log the `order_freshness` report and its table-level status, and return the stored report."""
    log_table = warehouse.table(FRESHNESS_LOG)
    checked_ts = moment_literal(checked_at)
    freshness = order_freshness(raw_orders, checked_at)
    log_table.upsert(freshness.withColumn("checked_at", checked_ts), ["checked_at"])
    log_entries = log_table.read([log_table.period_of(checked_at.date())])
    report = log_entries.filter(F.col("checked_at") == checked_ts).drop("checked_at")
    status = report.filter(F.col("scope") == "table").first().status
    record_verdict(warehouse, run_id_at(checked_at), FRESHNESS, status)
    return report


def is_stale(freshness: DataFrame) -> bool:
    """Return whether staleness should fail the run. Uses the table-level status, not regions."""
    return not freshness.filter(
        (F.col("scope") == "table") & (F.col("status") == "error")
    ).isEmpty()
