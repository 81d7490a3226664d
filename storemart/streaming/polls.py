"""Continuous ingestion of API polls."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import window_start
from storemart.ingest.outbox import HOUR, Outbox
from storemart.ingest.polls import total_cents
from storemart.operators.joins import semi_join
from storemart.streaming.runner import EVERY_FIVE_MINUTES, Schedule, run_stream
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec

HOURLY_INTAKE = TableSpec(
    "monitoring", "hourly_api_intake", "hour_start", logged_by=["hour_start"]
)


def ingest_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    outbox: Outbox,
    schedule: Schedule = EVERY_FIVE_MINUTES,
) -> None:
    """Write a JSON batch for each incoming poll and maintain hourly totals of those batches."""
    run_stream(
        warehouse,
        "api_ingest",
        polls,
        partial(_ingest_micro_batch, warehouse, outbox),
        schedule,
    )


def hourly_totals(batches: DataFrame) -> DataFrame:
    """Aggregate batches, orders, order items, distinct customers and amount per `hour_start`."""
    metrics = {
        "batches": F.lit(1),
        "orders": F.col("order_count"),
        "order_items": F.size("order_items"),
        "total_cents": total_cents(),
    }
    batch_metrics = batches.select(
        "hour_start",
        F.array_distinct("orders.customer_id").alias("buyers"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    exploded = batch_metrics.select(
        "*", F.posexplode_outer("buyers").alias("place", "buyer")
    )
    # Exploding yields one row per buyer; sum only each batch's first row to avoid double counting.
    is_first_row = F.zeroifnull("place") == 0
    *counts, total_amount = (
        F.sum(F.when(is_first_row, F.col(name))).alias(name) for name in metrics
    )
    customer_count = F.count_distinct("buyer").alias("customers")
    return exploded.groupBy("hour_start").agg(*counts, customer_count, total_amount)


def _ingest_micro_batch(warehouse: Warehouse, outbox: Outbox, polls: DataFrame) -> None:
    outbox.ingest(polls, HOUR)
    affected_hours = polls.select(
        window_start(F.col("fetched_at"), 60).alias("hour_start")
    ).distinct()
    batch_timestamp = F.col("batch_timestamp").cast("timestamp_ntz")
    batches = outbox.batches(around=polls).withColumn(
        "hour_start", window_start(batch_timestamp, 60)
    )
    warehouse.table(HOURLY_INTAKE).merge(
        hourly_totals(semi_join(batches, affected_hours)), affected_hours
    )
