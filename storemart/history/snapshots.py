"""Persisted SCD Type 2 customer history, built from full extracts of the customer table.

History tables are partitioned by the run that closed each version. Open versions have their own
partition, so a run reads and rewrites those without touching older closed partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from storemart.functions.dates import moment_literal
from storemart.models.staging import stg_customers
from storemart.operators.sequences import get_latest_records
from storemart.operators.versions import (
    CheckColumnsStrategy,
    TimestampStrategy,
    Strategy,
    apply_scd2_snapshots,
)
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import UNDATED, TableSpec

TRACKED_COLUMNS = ("customer_name", "email", "country")


class LateExtractError(ValueError):
    """Raised when an unprocessed extract is older than the latest one applied to the history."""


@dataclass(frozen=True)
class Snapshot:
    """A customer history table and its change detection strategy."""

    name: str
    strategy: Strategy

    @property
    def table(self) -> TableSpec:
        """The spec of the table that stores the history."""
        return TableSpec(
            "snapshots", self.name, dated_by="closed_at", sorted_by="customer_id"
        )


BY_SIGNUP_DATE = Snapshot("scd2_customers", TimestampStrategy("signup_date"))
BY_TRACKED_COLUMNS = Snapshot(
    "scd2_customers_tracked", CheckColumnsStrategy(TRACKED_COLUMNS)
)


def get_extract_times(extracts: DataFrame) -> list[datetime]:
    """Return the extract timestamps, oldest first. Only one value per extract is collected."""
    return sorted(
        time for (time,) in extracts.select("extracted_at").distinct().collect()
    )


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """Clean and deduplicate extracts to one row per customer and extract."""
    return stg_customers.clean(extracts).distinct()


def build_customer_extract(customers: DataFrame, extracted_at: datetime) -> DataFrame:
    """Build an extract from the raw customer table, keeping the latest signup per customer ID."""
    deduplicated = get_latest_records(
        customers, ["customer_id"], ["signup_date", *customers.columns]
    )
    return deduplicated.withColumn("extracted_at", moment_literal(extracted_at))


def apply_extracts(
    warehouse: Warehouse,
    snapshot: Snapshot,
    extracts: DataFrame,
    runs: Sequence[datetime] | None = None,
) -> None:
    """Apply the extracts for `runs` (all by default) to a history table.

    The first call creates the table. Applied runs are committed together with the versions, so
    retries and restarts are idempotent. Customers missing from a run have their version closed.
    An unprocessed extract older than the last applied one would modify closed versions, so it
    raises `LateExtractError` and leaves the history unchanged.
    """
    table = warehouse.table(snapshot.table)
    applied = list(
        map(datetime.fromisoformat, table.notes().get("applied", "").split())
    )
    pending = sorted(
        set(get_extract_times(extracts) if runs is None else runs).difference(applied)
    )
    if applied and pending and pending[0] < applied[-1]:
        raise LateExtractError(
            f"{snapshot.name} is at {applied[-1]} and has not seen {pending[0]}"
        )
    if table.exists() and not pending:
        return

    pending_records = clean_extracts(
        extracts.filter(
            extracts.extracted_at.isin([moment_literal(run) for run in pending])
        )
    )
    open_versions = table.read([UNDATED]) if table.exists() else None
    versions = apply_scd2_snapshots(
        open_versions, pending_records, pending, "customer_id", snapshot.strategy
    )
    affected_partitions = {table.period_of(run.date()) for run in pending}
    if table.exists():
        versions = versions.unionByName(table.read(affected_partitions))
    all_runs = " ".join(run.isoformat() for run in applied + pending)
    table.overwrite_periods([UNDATED, *affected_partitions], versions, applied=all_runs)
