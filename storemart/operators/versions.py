"""Slowly changing dimension (SCD) Type 2 versioning from full table snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storemart.functions.dates import moment_literal


@dataclass(frozen=True)
class TimestampStrategy:
    """Open a new version when the timestamp in `column` increases, valid from that timestamp."""

    column: str

    def changed(self, window: WindowSpec) -> Column:
        """Flag rows newer than the open version. A null on either side is never a change."""
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        has_initial_ts = F.first(self.column).over(preceding_window).isNotNull()
        return has_initial_ts & (
            F.col(self.column) > F.max(self.column).over(preceding_window)
        )

    def valid_from(self, extracted_at: Column) -> Column:
        """Return the row's own timestamp from `column`."""
        return F.col(self.column).cast("timestamp_ntz")


@dataclass(frozen=True)
class CheckColumnsStrategy:
    """Open a new version when any of `columns` changes, valid from the snapshot time."""

    columns: tuple[str, ...]

    def changed(self, window: WindowSpec) -> Column:
        """Flag rows whose tracked columns differ from the previous row (null-safe comparison)."""
        tracked = F.struct(*self.columns)
        return ~tracked.eqNullSafe(F.lag(tracked).over(window))

    def valid_from(self, extracted_at: Column) -> Column:
        """Return the time of the snapshot in which the change was detected."""
        return extracted_at


type Strategy = TimestampStrategy | CheckColumnsStrategy


def run_number(timestamp: Column, runs: Sequence[datetime]) -> Column:
    """Count the `runs` (sorted ascending) at or before `timestamp`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        is_at_or_before = F.try_element_at(_run_times(runs), index + step) <= timestamp
        return F.when(is_at_or_before, index + step).otherwise(index)

    steps = [2**power for power in range(len(runs).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def latest_run_time(timestamp: Column, runs: Sequence[datetime]) -> Column:
    """Return the latest of `runs` (sorted ascending) at or before `timestamp`, or null if none."""
    return F.get(_run_times(runs), run_number(timestamp, runs) - 1)


def apply_scd2_snapshots(
    open_versions: DataFrame | None,
    snapshots: DataFrame,
    runs: Sequence[datetime],
    key: str,
    strategy: Strategy,
) -> DataFrame:
    """Merge `snapshots`, taken at the ascending times in `runs`, into the open SCD2 versions.

    `snapshots` has an `extracted_at` column and one row per key and run. The result contains the
    previously open versions, closed where necessary, and all new versions. Each has the source
    columns plus `scd_id`, `valid_from`, `valid_to`, and the run times `opened_at` and `closed_at`.

    A backlog of any number of runs takes one shuffle and produces the same versions as applying
    the runs sequentially. Each key's window partition has at most one row per run.
    """
    source_cols = [name for name in snapshots.columns if name != "extracted_at"]
    extracted_at = F.col("extracted_at")
    records = snapshots.select(
        *source_cols,
        strategy.valid_from(extracted_at).alias("valid_from"),
        extracted_at.alias("opened_at"),
        run_number(extracted_at, runs).alias("_run"),
    )
    if open_versions is not None:
        existing = open_versions.select(
            *source_cols, "valid_from", "opened_at", F.lit(0).alias("_run")
        )
        records = records.unionByName(existing)

    # Gaps and islands: run number minus row number is constant across a key's consecutive runs.
    island_id = F.col("_run") - F.row_number().over(
        Window.partitionBy(key).orderBy("_run")
    )
    island_window = Window.partitionBy(key, "_stretch")
    run_window = island_window.orderBy("_run")
    versions = (
        records.withColumn("_stretch", island_id)
        .withColumns(
            {
                "_opens": (F.row_number().over(run_window) == 1)
                | strategy.changed(run_window),
                "_last_run": F.max("_run").over(island_window),
            }
        )
        .filter("_opens")
    )
    deleted_at = F.try_element_at(_run_times(runs), F.col("_last_run") + 1)
    version_key = F.concat_ws(
        "|", F.col(key).cast("string"), F.col("opened_at").cast("string")
    )
    return versions.select(
        F.md5(version_key).alias("scd_id"),
        *source_cols,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(run_window), deleted_at).alias("valid_to"),
        "opened_at",
        F.coalesce(F.lead("opened_at").over(run_window), deleted_at).alias("closed_at"),
    )


def with_version_numbers(versions: DataFrame, key: str) -> DataFrame:
    """Add `version_no`, numbering each key's versions from 1 in `opened_at` order."""
    window = Window.partitionBy(key).orderBy("opened_at")
    return versions.withColumn("version_no", F.row_number().over(window))


def get_versions_as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at `timestamp`."""
    as_of = moment_literal(timestamp)
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return versions.filter((F.col("valid_from") <= as_of) & still_valid)


def _run_times(runs: Sequence[datetime]) -> Column:
    return F.lit([run.isoformat() for run in runs]).cast("array<timestamp_ntz>")
