"""Pipelines that load landing files, build the marts and run data checks.

A stage that errors raises, so later stages are skipped. Invalid input is quarantined and failed
checks are reported; neither aborts the run. Every stage is idempotent, so an interrupted run can
be restarted.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.ingest.batches import upsert_records, upserted_tables
from storemart.ingest.seeds import REJECTED_LINES, load_seeds, seeded_tables
from storemart.models.build import (
    BuildOptions,
    PublishedModels,
    build_models,
    summarise_build,
)
from storemart.models.graph import MODELS, Models, resolve_model_selection
from storemart.operators.joins import union_all
from storemart.quality.results import summarise_tables
from storemart.quality.runner import CheckRun, run_checks
from storemart.quality.suite import all_checks, checks_for_tables
from storemart.schemas import RAW_SCHEMAS
from storemart.session import cached
from storemart.sources.batch_files import parse_batches
from storemart.sources.tables import RawTables
from storemart.warehouse.layers import Warehouse


@dataclass(frozen=True)
class CheckedBuild:
    """The published models and their check results."""

    models: Models
    checks: CheckRun


def build_and_check(
    warehouse: Warehouse,
    raw: RawTables,
    as_of: date,
    options: BuildOptions | None = None,
) -> CheckedBuild:
    """Publish the models, run the full check suite, and store the failing rows."""
    models = build_models(warehouse, raw, as_of, options)
    check_run = run_checks(warehouse, models, all_checks(as_of), store_failures=True)
    return CheckedBuild(models, check_run)


def check_published(
    warehouse: Warehouse,
    raw: RawTables,
    as_of: date,
    selection: Collection[str] | None = None,
) -> CheckRun:
    """Check the selected published layers or models, defaulting to all models and sources."""
    tables = (
        [*RAW_SCHEMAS, *MODELS]
        if selection is None
        else resolve_model_selection(selection)
    )
    models = PublishedModels(warehouse, raw, as_of)
    return run_checks(
        warehouse, models, checks_for_tables(tables, as_of), store_failures=True
    )


def rebuild_and_check(
    warehouse: Warehouse, raw: RawTables, as_of: date, selection: Collection[str]
) -> CheckedBuild:
    """Fully refresh the selected layers or models from stored upstream tables and check them."""
    models = build_models(
        warehouse, raw, as_of, BuildOptions(selection, full_refresh=True)
    )
    return CheckedBuild(models, check_published(warehouse, raw, as_of, selection))


def seed_build_and_check(
    warehouse: Warehouse,
    csv_lines: DataFrame,
    as_of: date,
    options: BuildOptions | None = None,
) -> CheckedBuild:
    """Load the CSV lines into the raw tables, then build and check the models."""
    load_seeds(warehouse, csv_lines)
    return build_and_check(warehouse, seeded_tables(warehouse), as_of, options)


def load_batches_and_build(
    warehouse: Warehouse, files: DataFrame, as_of: date
) -> Models:
    """Upsert batch files into the raw tables and rebuild the models from them.

    The order fact is also fully refreshed, because a file may correct an order of any age.
    """
    with cached(parse_batches(files)) as batches:
        upsert_records(warehouse, batches)
    options = BuildOptions(full_refresh=True)
    return build_models(warehouse, upserted_tables(warehouse), as_of, options)


def with_check_totals(summary: DataFrame, join_key: str, run: CheckRun) -> DataFrame:
    """Add check, failed check and failure counts to a per-table summary."""
    metrics = ("checks", "failed", "failures")
    totals = summarise_tables(run.results).select(
        F.col("table_name").alias(join_key), *metrics
    )
    return summary.join(totals, join_key, "left").fillna(0, metrics)


def summarise_selection(
    warehouse: Warehouse, run: CheckedBuild, selection: Collection[str]
) -> DataFrame:
    """Return each model's selection flag, stored row count, amount and check totals."""
    is_selected = (
        F.col("model").isin(resolve_model_selection(selection)).alias("selected")
    )
    build_summary = summarise_build(warehouse, run.models)
    sizes = build_summary.select(
        "model", "schema_name", is_selected, "row_count", "amount"
    )
    return with_check_totals(sizes, "model", run.checks)


def summarise_seeded_run(warehouse: Warehouse, run: CheckedBuild) -> DataFrame:
    """Return the row count, rejected CSV line count and check totals per raw table and model."""
    row_counts = [
        run.models[name].select(
            F.lit(name).alias("table_name"), F.lit(1).alias("row_count")
        )
        for name in (*RAW_SCHEMAS, *MODELS)
    ]
    table_names = warehouse.spark.range(0, 1, 1, 1).select(
        F.explode(F.lit([*RAW_SCHEMAS, *MODELS])).alias("table_name")
    )
    rejected_lines = warehouse.table(REJECTED_LINES).read()
    rejected_counts = rejected_lines.select(
        F.col("dataset").alias("table_name"), F.lit(1).alias("rejected_lines")
    )
    metrics = ("row_count", "rejected_lines", "checks", "failed", "failures")
    return (
        union_all(
            [
                table_names,
                *row_counts,
                rejected_counts,
                summarise_tables(run.checks.results),
            ]
        )
        .groupBy("table_name")
        .agg(*(F.zeroifnull(F.sum(metric)).alias(metric) for metric in metrics))
    )
