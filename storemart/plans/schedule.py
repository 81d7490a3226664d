"""Scheduled refresh of a persistent warehouse from changing sources.

A run is identified by its run time and reads only data delivered before that time. Every step is
idempotent and the summary is written last, so an interrupted run can be restarted. Stale sources
and failed checks are recorded; they neither roll back the run nor block the next one.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions.dates import moment_literal
from storemart.history.snapshots import BY_SIGNUP_DATE, apply_extracts
from storemart.incremental.feed import get_latest_records_before
from storemart.models.build import build_models, summarise_build
from storemart.models.graph import MODELS, Models
from storemart.operators.joins import union_all
from storemart.plans.runs import with_check_totals
from storemart.quality.freshness import check_freshness, is_stale
from storemart.quality.runner import run_checks
from storemart.quality.suite import all_checks
from storemart.quality.verdicts import run_id_at
from storemart.schemas import RAW_SCHEMAS
from storemart.session import run_concurrently
from storemart.sources.tables import RawTables, read_table
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec

RUN_SUMMARIES = TableSpec("monitoring", "run_summaries", dated_by="run_time")
_SOURCE_TABLES = {name: TableSpec("sources", name) for name in RAW_SCHEMAS}


@dataclass(frozen=True)
class Sources:
    """All source data received from the shop to date."""

    order_feed: DataFrame
    order_item_feed: DataFrame
    customer_extracts: DataFrame
    raw_products: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read each field from the table of the same name in `data_dir`."""
        return cls(*(read_table(spark, data_dir, name) for name in cls.__annotations__))


@dataclass(frozen=True)
class ScheduledRunResult:
    """Freshness and check status of one run. See `quality.verdicts` for the full run history."""

    stale: bool
    checks_failed: bool


def last_run_time(warehouse: Warehouse) -> datetime:
    """Return the run time of the latest completed run, or `datetime.min` if there is none."""
    stored_run_time = warehouse.table(RUN_SUMMARIES).notes().get("run_time")
    return datetime.fromisoformat(stored_run_time) if stored_run_time else datetime.min


def execute_scheduled_run(
    warehouse: Warehouse, sources: Sources, run_time: datetime
) -> ScheduledRunResult:
    """Check freshness, snapshot customers, merge the order fact, and rebuild and check models."""
    if run_time < (last_run_at := last_run_time(warehouse)):
        raise ValueError(
            f"the run at {run_time} is older than the one at {last_run_at}"
        )
    as_of = run_time.date()
    run_ts = moment_literal(run_time)
    extracts = sources.customer_extracts.filter(F.col("extracted_at") < run_ts)
    (extracted_at,) = extracts.agg(F.max("extracted_at")).first()
    extract = extracts.filter(
        F.col("extracted_at") == moment_literal(extracted_at or run_time)
    )
    raw = _store_raw_tables(warehouse, sources, extract, run_time)

    freshness, _, models = run_concurrently(
        [
            partial(check_freshness, warehouse, raw.frames["raw_orders"], run_time),
            partial(apply_extracts, warehouse, BY_SIGNUP_DATE, extract),
            partial(build_models, warehouse, raw, as_of),
        ]
    )
    check_run = run_checks(
        warehouse, models, all_checks(as_of), True, run_id_at(run_time)
    )

    summary = with_check_totals(
        _summarise_table_sizes(warehouse, models), "table_name", check_run
    )
    run_key = warehouse.spark.range(1).select(run_ts.alias("run_time"))
    warehouse.table(RUN_SUMMARIES).merge(
        summary.withColumn("run_time", run_ts),
        replacing=run_key,
        run_time=run_time.isoformat(),
    )
    return ScheduledRunResult(is_stale(freshness), check_run.failed)


def _store_raw_tables(
    warehouse: Warehouse,
    sources: Sources,
    customer_extract: DataFrame,
    run_time: datetime,
) -> RawTables:
    current_tables = {
        "raw_orders": get_latest_records_before(
            sources.order_feed, "order_id", run_time
        ),
        "raw_order_items": get_latest_records_before(
            sources.order_item_feed, "order_item_id", run_time
        ),
        "raw_customers": customer_extract.distinct(),
        "raw_products": sources.raw_products,
    }
    run_concurrently(
        [
            partial(
                warehouse.publish,
                spec,
                current_tables[name].select(RAW_SCHEMAS[name].names),
            )
            for name, spec in _SOURCE_TABLES.items()
        ]
    )
    return RawTables.stored([warehouse.table(spec) for spec in _SOURCE_TABLES.values()])


def _summarise_table_sizes(warehouse: Warehouse, models: Models) -> DataFrame:
    """Return row counts for the raw, snapshot and materialized model tables, plus model amounts."""
    materialized_models = [
        name for name, model in MODELS.items() if model.materialized != "view"
    ]
    other_tables = {name: models[name] for name in RAW_SCHEMAS}
    other_tables[BY_SIGNUP_DATE.name] = warehouse.table(BY_SIGNUP_DATE.table).read()
    row_counts = (
        df.agg(F.lit(name).alias("model"), F.count("*").alias("row_count"))
        for name, df in other_tables.items()
    )
    sizes = union_all(
        [summarise_build(warehouse, models, materialized_models), *row_counts]
    )
    return sizes.select(F.col("model").alias("table_name"), "row_count", "amount")
