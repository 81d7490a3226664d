"""Summaries of check results.

A run log has one row per run, with its results in an array; `to_run_log` builds one from the
stored results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import percent
from storemart.warehouse.table import TableSpec

FAILED_CHECKS = TableSpec("tests", "failed_checks")


def summarise_tables(results: DataFrame) -> DataFrame:
    """Return one run's total, passed and failed check counts and total failures per table."""
    failed_count = F.count_if(F.col("status") != "pass")
    return results.groupBy("table_name").agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        failed_count.alias("failed"),
        F.zeroifnull(F.sum("failures")).alias("failures"),
        F.when(failed_count > 0, "fail").otherwise("pass").alias("status"),
    )


def to_run_log(results: DataFrame) -> DataFrame:
    """Convert stored check results to a run log. Each run has one entry per declared check."""
    entry = F.struct("unique_id", "status", "message", "failures")
    return results.groupBy("run_id", "finished_at").agg(
        F.collect_list(entry).alias("results")
    )


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Return each run's total, passed and failed check counts, pass rate and failed check IDs."""
    total_count = F.size(_filter_entries()).cast("bigint")
    passed_count = F.size(_filter_entries("pass")).cast("bigint")
    failed_ids = F.sort_array(F.array_distinct(_filter_entries("fail")["unique_id"]))
    return runs.select(
        "run_id",
        "finished_at",
        total_count.alias("total"),
        passed_count.alias("passed"),
        F.size(_filter_entries("fail")).cast("bigint").alias("failed"),
        percent(passed_count, total_count).alias("pass_pct"),
        F.array_join(failed_ids, ",").alias("failed_checks"),
    )


def failed_checks(runs: DataFrame) -> DataFrame:
    """Return each run's failed checks with their ID, status and message."""
    failed_entries = runs.select(
        "run_id", "finished_at", F.inline(_filter_entries("fail"))
    )
    return failed_entries.select(
        "run_id", "finished_at", "unique_id", "status", "message"
    )


def summarise_check_reliability(runs: DataFrame) -> DataFrame:
    """Return each check's total and failed run counts, and when it last passed and failed.

    This distinguishes persistent failures from new ones. A check listed twice in a run counts once.
    """
    failed = F.bool_or(F.col("status").eqNullSafe("fail"))
    passed = F.bool_or(F.col("status").eqNullSafe("pass")) & ~failed
    outcomes = (
        runs.select("run_id", "finished_at", F.inline("results"))
        .dropna(subset=["unique_id"])
        .groupBy("unique_id", "run_id", "finished_at")
        .agg(
            F.when(passed, F.col("finished_at")).alias("passed_at"),
            F.when(failed, F.col("finished_at")).alias("failed_at"),
        )
    )
    last_passed = F.max("passed_at")
    last_failed = F.max("failed_at")
    return outcomes.groupBy("unique_id").agg(
        F.count("*").alias("runs"),
        F.count("failed_at").alias("failed_runs"),
        percent(F.count("failed_at"), F.count("*")).alias("failed_pct"),
        last_passed.alias("last_passed_at"),
        last_failed.alias("last_failed_at"),
        F.coalesce(last_failed >= last_passed, last_failed.isNotNull()).alias(
            "is_failing"
        ),
    )


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently finished run, breaking ties by highest `run_id`."""
    return runs.orderBy(F.desc("finished_at"), F.desc("run_id")).limit(1)


def _filter_entries(status: str | None = None) -> Column:
    entries = F.coalesce("results", F.array())
    return (
        entries
        if status is None
        else F.filter(entries, lambda entry: entry["status"] == status)
    )
