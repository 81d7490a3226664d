"""Streaming jobs for incoming batch files. Each takes the output of `stream_batch_folder`."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import moment_literal
from storemart.history.snapshots import TRACKED_COLUMNS
from storemart.ingest.batches import (
    RAW_TABLES,
    RECENCY_COLUMNS,
    get_records_with_id,
    upsert_records,
)
from storemart.ingest.validation import validate_batches
from storemart.models.marts import fct_orders
from storemart.models.staging import stg_customers, stg_orders
from storemart.operators.joins import union_all
from storemart.operators.sequences import (
    drop_consecutive_duplicates,
    get_latest_records,
    with_adjacent_value,
)
from storemart.session import cached
from storemart.sources.batch_files import parse_batches
from storemart.streaming.runner import EVERY_FIVE_MINUTES, Schedule, run_stream
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec
from storemart.warehouse.upserts import upsert_newest, union_with_stored

_OBSERVATION_KEY = ("customer_id", "batch_timestamp")

LANDED_ORDERS = TableSpec(
    "live",
    "fct_landed_orders",
    "order_date",
    sorted_by="order_id",
    logged_by=["order_id"],
)
BATCH_STATUSES = TableSpec(
    "monitoring", "batch_verdicts", "landed_at", logged_by=["landed_at", "file_id"]
)
CUSTOMER_HISTORY = TableSpec(
    "live",
    "customer_history",
    "valid_from",
    sorted_by="customer_id",
    logged_by=["customer_id"],
)
_CUSTOMER_OBSERVATIONS = TableSpec(
    "state",
    "customer_sightings",
    "batch_timestamp",
    sorted_by="customer_id",
    logged_by=_OBSERVATION_KEY,
)


def load_batch_files(
    warehouse: Warehouse, files: DataFrame, schedule: Schedule = EVERY_FIVE_MINUTES
) -> None:
    """Upsert incoming files into the raw tables and update the order fact table."""
    run_stream(
        warehouse,
        "batch_load",
        parse_batches(files),
        partial(_load_batches, warehouse),
        schedule,
    )


def validate_batch_files(
    warehouse: Warehouse, files: DataFrame, schedule: Schedule = EVERY_FIVE_MINUTES
) -> None:
    """Validate each incoming file and upsert its status into the results table."""
    upsert_statuses = partial(
        warehouse.table(BATCH_STATUSES).upsert, key=BATCH_STATUSES.logged_by
    )
    run_stream(
        warehouse,
        "batch_validation",
        validate_batches(parse_batches(files)),
        upsert_statuses,
        schedule,
    )


def track_customers(
    warehouse: Warehouse, files: DataFrame, schedule: Schedule = EVERY_FIVE_MINUTES
) -> None:
    """Maintain SCD Type 2 customer history, applying late-arriving files in event-time order."""
    records = get_records_with_id(parse_batches(files), "customers")
    observations = stg_customers.clean(
        records.select("customer_id", *TRACKED_COLUMNS, *RECENCY_COLUMNS)
    )
    run_stream(
        warehouse,
        "customer_history",
        observations,
        partial(_update_customer_history, warehouse),
        schedule,
    )


def build_customer_versions(sightings: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from observations that are unique per customer and batch time."""
    key = ["customer_id"]
    time_column = "batch_timestamp"
    tracked_df = sightings.select(*key, time_column, *TRACKED_COLUMNS)
    changes = drop_consecutive_duplicates(tracked_df, key, time_column, TRACKED_COLUMNS)
    versions = with_adjacent_value(
        changes, key, time_column, F.col(time_column), "valid_to", later=True
    )
    return versions.select(
        *key, F.col(time_column).alias("valid_from"), "valid_to", *TRACKED_COLUMNS
    )


def _load_batches(warehouse: Warehouse, batches: DataFrame) -> None:
    """Recompute the fact rows for affected orders, then upsert the raw records.

    The fact table must be updated first because upserting an item overwrites its old `order_id`.
    """
    stored_orders = warehouse.table(RAW_TABLES["orders"])
    stored_items = warehouse.table(RAW_TABLES["order_items"])
    new_orders = get_records_with_id(batches, "orders")
    new_items = get_records_with_id(batches, "order_items")

    item_versions = union_with_stored(
        stored_items, new_items, new_items.select("order_item_id").distinct()
    )
    affected_ids = new_orders.select("order_id").union(item_versions.select("order_id"))
    with cached(item_versions), cached(affected_ids.dropna().distinct()) as order_ids:
        orders = get_latest_records(
            union_with_stored(stored_orders, new_orders, order_ids),
            ["order_id"],
            RECENCY_COLUMNS,
        )
        items = get_latest_records(
            union_with_stored(stored_items, item_versions, order_ids),
            ["order_item_id"],
            RECENCY_COLUMNS,
        )
        updated_facts = fct_orders(stg_orders(orders), items, carry=["batch_timestamp"])
        warehouse.table(LANDED_ORDERS).merge(updated_facts, replacing=order_ids)
    upsert_records(warehouse, batches)


def _update_customer_history(warehouse: Warehouse, sightings: DataFrame) -> None:
    """Rebuild the affected customers' history from the earliest new observation onward.

    Stored versions are used in place of earlier observations. Unchanged observations are logged
    too, because a late-arriving file can turn any of them into a change.
    """
    observation_log = warehouse.table(_CUSTOMER_OBSERVATIONS)
    history = warehouse.table(CUSTOMER_HISTORY)
    upsert_newest(observation_log, sightings, _OBSERVATION_KEY, RECENCY_COLUMNS)

    customer_ids = sightings.select("customer_id").distinct()
    (min_timestamp,) = sightings.agg(F.min("batch_timestamp")).first()
    in_rebuild_range = F.col("batch_timestamp") >= moment_literal(
        min_timestamp or datetime.max
    )
    input_dfs = [observation_log.fetch(customer_ids).filter(in_rebuild_range)]
    if history.exists():
        stored_versions = history.fetch(customer_ids).withColumnRenamed(
            "valid_from", "batch_timestamp"
        )
        input_dfs.append(stored_versions.filter(~in_rebuild_range))
    history.merge(build_customer_versions(union_all(input_dfs)), replacing=customer_ids)
