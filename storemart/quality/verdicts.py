"""Persist the overall status of each check run so that callers and schedulers can query it."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from storemart.schemas import BIGINT, TEXT, TIMESTAMP, record
from storemart.session import create_small_df
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec

RUN_STATUSES = TableSpec("tests", "run_verdicts")
DATA_CHECKS = "data_checks"
FRESHNESS = "freshness"

_SCHEMA = record(run_id=BIGINT, subject=TEXT, status=TEXT, finished_at=TIMESTAMP)


class RunFailedError(RuntimeError):
    """Raised when a run completes and saves its results, but has a failing status."""


def run_id_at(scheduled_at: datetime | None = None) -> int:
    """Return the run ID (epoch microseconds) for a scheduled UTC time, defaulting to now."""
    if scheduled_at is None:
        return time.time_ns() // 1000
    return round(scheduled_at.replace(tzinfo=UTC).timestamp() * 1_000_000)


def record_verdict(
    warehouse: Warehouse, run_id: int, subject: str, status: str
) -> None:
    """Upsert a run's status by `run_id` and `subject`, so a rerun replaces its previous status."""
    row = (run_id, subject, status, datetime.now(UTC).replace(tzinfo=None))
    status_df = create_small_df(warehouse.spark, [row], _SCHEMA)
    warehouse.table(RUN_STATUSES).upsert(status_df, ["run_id", "subject"])


def read_run_statuses(warehouse: Warehouse) -> DataFrame:
    """Read all run statuses: `pass`/`fail` for data checks, `pass`/`warn`/`error` for freshness."""
    table = warehouse.table(RUN_STATUSES)
    return (
        table.read()
        if table.exists()
        else create_small_df(warehouse.spark, [], _SCHEMA)
    )
