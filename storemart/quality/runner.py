"""Run data checks and store their results in the `tests` schema."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from storemart.quality.checks import Check, Tables, find_failing_rows
from storemart.quality.verdicts import (
    DATA_CHECKS,
    RunFailedError,
    record_verdict,
    run_id_at,
)
from storemart.schemas import BIGINT, TEXT, TIMESTAMP, record
from storemart.session import run_concurrently, create_small_df
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec

_LOG = logging.getLogger(__name__)

CHECK_RESULTS = TableSpec("tests", "check_results", dated_by="finished_at")
_RESULT_SCHEMA = record(
    run_id=BIGINT,
    finished_at=TIMESTAMP,
    unique_id=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    check_name=TEXT,
    severity=TEXT,
    failures=BIGINT,
    status=TEXT,
    message=TEXT,
)


@dataclass(frozen=True)
class CheckRun:
    """One result row per check, and whether any check of severity `error` failed or errored."""

    results: DataFrame
    failed: bool

    def raise_if_failed(self) -> None:
        """Raise `RunFailedError` if the run failed."""
        if self.failed:
            raise RunFailedError(f"data checks failed; see {CHECK_RESULTS.name}")


def failures_table_spec(name: str) -> TableSpec:
    """Return the spec of the table that stores failing rows for a checked table or single rule."""
    return TableSpec("tests", f"{name}_failures")


def read_check_results(warehouse: Warehouse) -> DataFrame:
    """Read the check results of all runs, or return an empty DataFrame if there are none."""
    log = warehouse.table(CHECK_RESULTS)
    return (
        log.read()
        if log.exists()
        else create_small_df(warehouse.spark, [], _RESULT_SCHEMA)
    )


def run_checks(
    warehouse: Warehouse,
    tables: Tables,
    checks: Sequence[Check],
    store_failures: bool = False,
    run_id: int | None = None,
) -> CheckRun:
    """Run `checks` on `tables`, one Spark query per table, and log the results and run status.

    A check's status is `pass`, `fail`, `warn` (failed with severity `warn`) or `error` (could not
    be run); none of them stops the other checks. With `store_failures`, each table's failing rows
    overwrite those of the previous run, and counts are computed from the stored rows. Rerunning
    with the same `run_id` replaces that run's log entries.
    """
    checks_by_table: dict[str, list[Check]] = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)
    store = warehouse if store_failures else None
    jobs = [
        partial(_count_failures, group, tables, store)
        for group in checks_by_table.values()
    ]
    table_counts = run_concurrently(jobs, warehouse.threads)
    outcomes = {
        check: outcome for counts in table_counts for check, outcome in counts.items()
    }

    run_id = run_id_at() if run_id is None else run_id
    run = (run_id, datetime.now(UTC).replace(tzinfo=None))
    rows = [
        (
            *run,
            check.id,
            check.table,
            check.column,
            check.name,
            check.severity,
            *_evaluate_outcome(check, outcome),
        )
        for check, outcome in outcomes.items()
    ]
    results = create_small_df(warehouse.spark, rows, _RESULT_SCHEMA)
    fatal = [
        check for check in checks if check.severity == "error" and outcomes[check] != 0
    ]
    run_concurrently(
        [
            partial(warehouse.table(CHECK_RESULTS).upsert, results, ["run_id"]),
            partial(
                record_verdict,
                warehouse,
                run_id,
                DATA_CHECKS,
                "fail" if fatal else "pass",
            ),
        ]
    )
    if fatal:
        _LOG.warning(
            "the run failed: %d of %d data checks did not pass", len(fatal), len(checks)
        )
    return CheckRun(results, failed=bool(fatal))


def _count_failures(
    checks: Sequence[Check], tables: Tables, store: Warehouse | None
) -> dict[Check, int | Exception]:
    """Return the failure count for each check on one table, or the exception it raised."""
    try:
        return _count_failures_batched(checks, tables, store)
    except Exception as error:
        if len(checks) == 1:
            _LOG.error("check %s could not be run: %s", checks[0].id, error)
            return {checks[0]: error}
    # An error in one check fails the whole batched query. Retry each check individually to
    # isolate it, then store the failing rows of the others.
    outcomes = {
        check: _count_failures([check], tables, None)[check] for check in checks
    }
    runnable = [
        check
        for check, outcome in outcomes.items()
        if not isinstance(outcome, Exception)
    ]
    return outcomes | (
        _count_failures_batched(runnable, tables, store) if store and runnable else {}
    )


def _count_failures_batched(
    checks: Sequence[Check], tables: Tables, store: Warehouse | None
) -> dict[Check, int]:
    failing_rows = find_failing_rows(checks, tables)
    if store:
        failing_rows = store.publish(failures_table_spec(checks[0].table), failing_rows)
    failure_counts = dict(failing_rows.groupBy("check_id").sum("failures").collect())
    return {check: failure_counts.get(check.id, 0) for check in checks}


def _evaluate_outcome(
    check: Check, outcome: int | Exception
) -> tuple[int | None, str, str | None]:
    """Return the failure count, status and message for a check's outcome."""
    if isinstance(outcome, Exception):
        return None, "error", f"{type(outcome).__name__}: {outcome}".splitlines()[0]
    if outcome == 0:
        return 0, "pass", None
    status = "fail" if check.severity == "error" else "warn"
    return (
        outcome,
        status,
        f"{check.table}.{check.column} breaks {check.name}: {outcome} found",
    )
