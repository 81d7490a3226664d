"""End-to-end pipeline entry points that read their input from a data directory.

Each writes to a new scratch warehouse, or reruns against the `warehouse` of an earlier run.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.defaults import AS_OF
from storemart.functions.dates import moment_literal
from storemart.ingest.outbox import Outbox
from storemart.models.build import BuildOptions, build_models, summarise_build
from storemart.operators.versions import run_number
from storemart.plans import documentation, runs, schedule
from storemart.quality.results import summarise_tables
from storemart.session import new_scratch_dir
from storemart.sources import landing
from storemart.sources.tables import RawTables, read_table
from storemart.warehouse.layers import Warehouse

MONTHLY_RUNS = tuple(datetime(2026, month, 1) for month in (2, 3, 4))


def warehouse_run(
    spark: SparkSession,
    data_dir: str,
    target: str = "dev",
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish all eleven models to the schemas of `target` and return a build summary."""
    warehouse = Warehouse(spark, warehouse_dir or new_scratch_dir(spark), target)
    models = build_models(warehouse, RawTables.in_folder(spark, data_dir), as_of)
    return summarise_build(warehouse, models)


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str = "dev",
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the models with their descriptions and write the column catalog."""
    warehouse = Warehouse(spark, warehouse_dir or new_scratch_dir(spark), target)
    models = build_models(warehouse, RawTables.in_folder(spark, data_dir), as_of)
    return documentation.write_catalog(warehouse, models)


def scheduled_warehouse_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Execute pending scheduled runs and return per-table metrics for each run."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sources = schedule.Sources.in_folder(spark, data_dir)
    for run_time in run_times:
        if run_time > schedule.last_run_time(warehouse):
            schedule.execute_scheduled_run(warehouse, sources, run_time)
    run_no = run_number(F.col("run_time"), run_times).alias("run_no")
    summaries = warehouse.table(schedule.RUN_SUMMARIES).read().select(run_no, "*")
    return summaries.filter(
        F.col("run_time").isin(*map(moment_literal, run_times))
    ).drop("run_time")


def check_suite_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the models, run all data checks, and summarise the results per table.

    The run status is stored in the warehouse. With `strict`, a failed run also raises.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = RawTables.in_folder(spark, data_dir)
    run = runs.build_and_check(warehouse, raw, as_of, BuildOptions(full_refresh=True))
    if strict:
        run.checks.raise_if_failed()
    return summarise_tables(run.checks.results)


def seed_run_test(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the CSV seeds, build and check the models, and return a per-table summary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run = runs.seed_build_and_check(
        warehouse, landing.csv_lines(spark, data_dir), as_of
    )
    return runs.summarise_seeded_run(warehouse, run)


def batch_files_to_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the JSON batch files, build the marts, and return the daily revenue report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = landing.batch_files(spark, data_dir)
    return runs.load_batches_and_build(warehouse, files, as_of)["rpt_daily_revenue"]


def api_polls_to_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write API poll results as JSON batches, build the marts, and return the product dimension."""
    warehouse = warehouse or Warehouse.scratch(spark)
    outbox = Outbox(spark, warehouse.folder("landing", "outbox"))
    outbox.ingest(read_table(spark, data_dir, "api_fetches"))
    return runs.load_batches_and_build(warehouse, outbox.as_files(), as_of)[
        "dim_products"
    ]
