"""Predefined customer history queries over the input tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storemart.history import snapshots
from storemart.history.identity import resolve_identities
from storemart.history.reports import (
    summarize_extract_changes,
    compute_revenue_by_historical_country,
)
from storemart.models.graph import Models
from storemart.operators.joins import union_all
from storemart.operators.versions import (
    apply_scd2_snapshots,
    get_versions_as_of,
    with_version_numbers,
)
from storemart.schemas import RAW_SCHEMAS
from storemart.sources.tables import read_table
from storemart.warehouse.layers import Warehouse

NEW_YEAR_2025 = datetime(2025, 1, 1, 2)


def scd2_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build SCD2 customer history, adding a version when the signup date advances."""
    return _build_history(spark, data_dir, snapshots.BY_SIGNUP_DATE, warehouse)


def scd2_customers_tracked(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build SCD2 customer history, adding a version when name, email or country changes."""
    return _build_history(spark, data_dir, snapshots.BY_TRACKED_COLUMNS, warehouse)


def customers_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = NEW_YEAR_2025
) -> DataFrame:
    """Return each customer's name, email and country as of the given timestamp."""
    columns = ["customer_id", *snapshots.TRACKED_COLUMNS]
    extracts = read_table(spark, data_dir, "customer_extracts").select(
        "extracted_at", *columns
    )
    history = apply_scd2_snapshots(
        None,
        snapshots.clean_extracts(extracts),
        snapshots.get_extract_times(extracts),
        "customer_id",
        snapshots.BY_TRACKED_COLUMNS.strategy,
    )
    return get_versions_as_of(history, as_of).select(*columns, "valid_from", "valid_to")


def revenue_by_country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue from completed orders by the customer's country at order time."""
    extracts = read_table(spark, data_dir, "customer_extracts")
    return compute_revenue_by_historical_country(
        Models.in_folder(spark, data_dir)["fct_orders"], extracts
    )


def customer_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers added, re-added, deleted and updated between consecutive extracts."""
    return summarize_extract_changes(read_table(spark, data_dir, "customer_extracts"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by current or historical email addresses."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_customers", "customer_extracts")
    )
    return resolve_identities(union_all(tables))


def _build_history(
    spark: SparkSession,
    data_dir: str,
    snapshot: snapshots.Snapshot,
    warehouse: Warehouse | None,
) -> DataFrame:
    """Create the history table from the first extract, then apply the rest incrementally."""
    warehouse = warehouse or Warehouse.scratch(spark)
    extracts = read_table(spark, data_dir, "customer_extracts")
    runs = snapshots.get_extract_times(extracts)
    snapshots.apply_extracts(warehouse, snapshot, extracts, runs[:1])
    snapshots.apply_extracts(warehouse, snapshot, extracts, runs[1:])
    key, *value_cols = RAW_SCHEMAS["raw_customers"].names
    history = with_version_numbers(warehouse.table(snapshot.table).read(), key)
    return history.select(key, "version_no", *value_cols, "valid_from", "valid_to")
