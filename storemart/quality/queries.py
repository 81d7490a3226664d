"""Entry points for data checks and profiling on the input tables in a data directory."""

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.defaults import AS_OF
from storemart.models.graph import MODELS, Models
from storemart.operators.joins import union_all
from storemart.quality import assertions, profiling, results, suite
from storemart.quality.checks import Check, RowCheck
from storemart.quality.freshness import check_freshness, is_stale
from storemart.quality.runner import failures_table_spec, run_checks
from storemart.quality.verdicts import RunFailedError
from storemart.session import run_concurrently, materialized
from storemart.sources.tables import read_table
from storemart.warehouse.layers import Warehouse

CHECKED_AT = datetime.combine(AS_OF, time(12))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each declared check on the four raw tables."""
    return _compute_check_results(spark, data_dir, suite.source_checks())


def fact_checks(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the result of each declared check on the two fact tables."""
    return _compute_check_results(spark, data_dir, suite.fact_checks(as_of), as_of)


def dimension_checks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the result of each declared check on the two dimension tables."""
    return _compute_check_results(spark, data_dir, suite.dimension_checks(), as_of)


def intermediate_and_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each declared check on the intermediate tables and the daily report."""
    return _compute_check_results(
        spark, data_dir, suite.intermediate_checks() + suite.report_checks()
    )


def relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact tables' orphaned foreign keys to the `tests` schema and return them."""
    models = Models.in_folder(spark, data_dir)
    checks = suite.relationship_checks()
    # Materialize only the order items' key columns, so the model's joins run once for all checks.
    items_table = "fct_order_items"
    foreign_keys = [check.column for check in checks if check.table == items_table]
    models[items_table] = materialized(models[items_table].select(foreign_keys))
    orphan_keys = union_all(
        check.offenders(models).select(
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("missing_id"),
            "row_count",
        )
        for check in checks
    )
    return _stored("relationship", orphan_keys)


def order_date_failures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write orders with an out-of-range date to the `tests` schema and return them."""
    orders = Models.in_folder(spark, data_dir)["fct_orders"]
    return _stored("order_date", assertions.implausible_order_dates(orders, as_of))


def quantity_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order items with a non-positive quantity to the `tests` schema and return them."""
    order_items = Models.in_folder(spark, data_dir)["fct_order_items"]
    return _stored("quantity", assertions.non_positive_quantities(order_items))


def revenue_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order total mismatches between fact tables to the `tests` schema and return them."""
    models = Models.in_folder(spark, data_dir)
    mismatches = assertions.inconsistent_totals(
        models["fct_orders"], models["fct_order_items"]
    )
    return _stored("revenue_consistency", mismatches)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = CHECKED_AT,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the freshness of the raw orders at `checked_at`, overall and per region.

    The status is stored in the warehouse. With `strict`, a stale source also raises.
    """
    orders = read_table(spark, data_dir, "raw_orders")
    report = check_freshness(warehouse or Warehouse.scratch(spark), orders, checked_at)
    if strict and is_stale(report):
        raise RunFailedError(f"raw_orders is stale at {checked_at}")
    return report


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw keys, distinguishing exact duplicates from conflicting rows."""
    return profiling.duplicate_keys(Models.in_folder(spark, data_dir))


def unaccepted_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unaccepted raw values and how staging handles them."""
    return profiling.unaccepted_values(Models.in_folder(spark, data_dir))


def profile_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table size and null rate for each raw column that has nulls."""
    return profiling.null_rates(Models.in_folder(spark, data_dir))


def profile_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned row count for each foreign key between the raw tables."""
    return profiling.orphan_counts(Models.in_folder(spark, data_dir))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, non-null and approximate distinct counts for each raw column."""
    return profiling.distinct_value_estimates(Models.in_folder(spark, data_dir))


def check_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and pass rate per logged run; write failed checks to `tests.failed_checks`."""
    runs = read_table(spark, data_dir, "check_runs")
    Warehouse.scratch(spark).publish(results.FAILED_CHECKS, results.failed_checks(runs))
    return results.summarise_runs(runs)


def check_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed checks of every logged run, with their messages."""
    return results.failed_checks(read_table(spark, data_dir, "check_runs"))


def check_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's failure rate across logged runs and whether it is still failing."""
    return results.summarise_check_reliability(
        read_table(spark, data_dir, "check_runs")
    )


def _compute_check_results(
    spark: SparkSession, data_dir: str, checks: Sequence[Check], as_of: date = AS_OF
) -> DataFrame:
    """Run checks on unpublished models, materializing those that are scanned repeatedly."""
    models = Models.in_folder(spark, data_dir, as_of)
    scan_counts = Counter(
        check.table for check in checks if not isinstance(check, RowCheck)
    )
    reused = [name for name in MODELS if scan_counts[name] > 1]
    models |= zip(
        reused,
        run_concurrently([partial(materialized, models[name]) for name in reused]),
    )
    run = run_checks(Warehouse.scratch(spark), models, checks)
    return run.results.select(
        "table_name", "column_name", "check_name", "failures", "status"
    )


def _stored(rule_name: str, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).publish(
        failures_table_spec(rule_name), df
    )
