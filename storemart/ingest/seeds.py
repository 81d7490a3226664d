"""Load the CSV datasets into the four raw tables."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.joins import union_all
from storemart.schemas import RAW_COLUMNS, RAW_SCHEMAS, TEXT
from storemart.session import cached, run_concurrently
from storemart.sources.csv_files import LOADED, parse_csv_lines, write_csv
from storemart.sources.tables import RawTables
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import TableSpec

_LOG = logging.getLogger(__name__)

SEED_TABLES = {name: TableSpec("seeds", name) for name in RAW_SCHEMAS}
REJECTED_LINES = TableSpec("quarantine", "rejected_csv_lines")
SKIPPED_FILES = TableSpec("quarantine", "skipped_csv_files")


def load_seeds(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite the raw tables with the CSV lines that match their schema and quarantine the rest.

    Loaded rows retain their source file and line. Rejected lines also retain their raw text, with
    the reason in `outcome`. Files that match no raw table are recorded in `SKIPPED_FILES`.
    """
    is_loaded = F.col("outcome") == LOADED
    with ExitStack() as stack:
        parsed = {
            spec: stack.enter_context(cached(parse_csv_lines(lines, name)))
            for name, spec in SEED_TABLES.items()
        }
        outputs = {
            spec: df.filter(is_loaded).select(
                *RAW_SCHEMAS[spec.name].names,
                *lines.drop("dataset", "csv_text").columns,
            )
            for spec, df in parsed.items()
        }
        outputs[REJECTED_LINES] = union_all(
            df.filter(~is_loaded).drop(*RAW_COLUMNS) for df in parsed.values()
        )
        writes = [partial(warehouse.publish, spec, df) for spec, df in outputs.items()]
        run_concurrently([*writes, partial(_report_skipped, warehouse, lines)])


def get_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the last load's stored and quarantined records, with `dataset` and `outcome`."""
    loaded = [
        warehouse.table(spec)
        .read()
        .withColumns({"dataset": F.lit(name), "outcome": F.lit(LOADED)})
        for name, spec in SEED_TABLES.items()
    ]
    return union_all([*loaded, warehouse.table(REJECTED_LINES).read()])


def write_seeds(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each raw table as CSV to a new subdirectory of `output_dir` named after the table."""
    run_concurrently(
        [
            partial(write_csv, tables[name], f"{output_dir}/{name}")
            for name in RAW_SCHEMAS
        ]
    )


def compare_with_seeds(tables: Mapping[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Reconcile each raw table with its CSV seed, counting source, loaded and changed rows.

    CSV does not distinguish empty strings from null, so `nulled_rows` counts rows whose empty
    strings load as null. `lost_rows` counts rows otherwise missing or changed after the round trip.
    """

    def reconcile_table(name: str) -> DataFrame:
        columns = RAW_SCHEMAS[name].names
        string_columns = [
            field.name for field in RAW_SCHEMAS[name] if field.dataType == TEXT
        ]
        has_empty_string = F.coalesce(
            F.lit("").isin(*map(F.col, string_columns)), F.lit(False)
        )
        expected = {
            col_name: F.nullif(col_name, F.lit("")) for col_name in string_columns
        } | {"nulled": has_empty_string}
        loaded = parse_csv_lines(lines, name).filter(F.col("outcome") == LOADED)
        combined = union_all(
            [tables[name].withColumns(expected), loaded.select(*columns, "outcome")]
        )
        row_counts = combined.groupBy(columns).agg(
            F.count("nulled").alias("held"),
            F.count_if("nulled").alias("nulled"),
            F.count("outcome").alias("loaded"),
        )
        missing_count = F.greatest(F.col("held") - F.col("loaded"), F.lit(0))
        return row_counts.agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("held")).alias("row_count"),
            F.zeroifnull(F.sum("loaded")).alias("loaded_rows"),
            F.zeroifnull(F.sum("nulled")).alias("nulled_rows"),
            F.zeroifnull(F.sum(missing_count)).alias("lost_rows"),
        )

    return union_all(map(reconcile_table, RAW_SCHEMAS))


def seeded_tables(warehouse: Warehouse) -> RawTables:
    """Return the raw tables written by `load_seeds`."""
    return RawTables.stored([warehouse.table(spec) for spec in SEED_TABLES.values()])


def _report_skipped(warehouse: Warehouse, lines: DataFrame) -> None:
    dataset = F.col("dataset")
    unmatched_lines = lines.filter(dataset.isNull() | ~dataset.isin(*RAW_SCHEMAS))
    skipped_files = unmatched_lines.groupBy("file_name").agg(
        F.count("*").alias("records")
    )
    if count := warehouse.publish(SKIPPED_FILES, skipped_files).count():
        _LOG.warning(
            "%d CSV files belong to no raw table; see %s", count, SKIPPED_FILES.name
        )
