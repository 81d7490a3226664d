"""Load landed JSON batches into the warehouse.

These functions take the output of `parse_batches` and read it several times, so callers should
cache it. Every write replaces rows by key, so reprocessing a file is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import seconds_between, window_start
from storemart.operators.joins import union_all
from storemart.operators.sequences import with_adjacent_value
from storemart.schemas import RAW_KEYS, RAW_SCHEMAS
from storemart.session import run_concurrently
from storemart.sources.batch_files import DATASETS, extract_batch_records
from storemart.sources.tables import RawTables
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.logged import Table
from storemart.warehouse.table import TableSpec
from storemart.warehouse.upserts import upsert_newest

BATCH_MINUTES = 5

# Ordering columns for records with the same id; the highest values identify the latest record.
RECENCY_COLUMNS = ("batch_timestamp", "file_id", "record_pos")

RECORD_KEYS = {dataset: RAW_KEYS[table] for dataset, table in DATASETS.items()}
RECORD_TABLES = {
    dataset: TableSpec(
        "landing", dataset, dated_by="batch_timestamp", sorted_by="file_id"
    )
    for dataset in DATASETS
}
RAW_TABLES = {
    dataset: TableSpec(
        "raw", DATASETS[dataset], "batch_timestamp", sorted_by=key, logged_by=[key]
    )
    for dataset, key in RECORD_KEYS.items()
}
REJECTED_FILES = TableSpec(
    "quarantine", "rejected_batch_files", "landed_at", logged_by=["file_id"]
)
RECORDS_WITHOUT_ID = TableSpec(
    "quarantine",
    "records_without_id",
    "batch_timestamp",
    logged_by=["batch_timestamp", "file_id"],
)


def get_records_with_id(batches: DataFrame, dataset: str) -> DataFrame:
    """Return the records of `dataset` that have a non-null id."""
    return extract_batch_records(batches, dataset).filter(
        F.col(RECORD_KEYS[dataset]).isNotNull()
    )


def load_records(warehouse: Warehouse, batches: DataFrame) -> None:
    """Load all records with file lineage into the four landing tables; quarantine rejected files."""
    writes = [
        partial(
            _replace_by_file,
            warehouse.table(spec),
            extract_batch_records(batches, dataset),
            batches,
        )
        for dataset, spec in RECORD_TABLES.items()
    ]
    run_concurrently([*writes, partial(_quarantine_files, warehouse, batches)])


def upsert_records(warehouse: Warehouse, batches: DataFrame) -> None:
    """Upsert the latest record per id into the four raw tables and quarantine invalid input."""
    quarantine_table = warehouse.table(RECORDS_WITHOUT_ID)
    writes = [
        partial(_quarantine_files, warehouse, batches),
        partial(
            _replace_by_file, quarantine_table, _records_without_id(batches), batches
        ),
    ]
    for dataset, spec in RAW_TABLES.items():
        records = get_records_with_id(batches, dataset)
        key_columns = [RECORD_KEYS[dataset]]
        writes.append(
            partial(
                upsert_newest,
                warehouse.table(spec),
                records,
                key_columns,
                RECENCY_COLUMNS,
            )
        )
    run_concurrently(writes)


def upserted_tables(warehouse: Warehouse) -> RawTables:
    """Return the raw tables written by `upsert_records`."""
    return RawTables.stored([warehouse.table(spec) for spec in RAW_TABLES.values()])


def find_cadence_gaps(batches: DataFrame, minutes: int = BATCH_MINUTES) -> DataFrame:
    """Find runs of consecutive tumbling windows, each `minutes` long, with no valid batch."""
    batch_timestamp = F.col("batch_timestamp")
    batch_windows = (
        batches.filter(batch_timestamp.isNotNull())
        .groupBy(window_start(batch_timestamp, minutes).alias("window"))
        .agg(
            F.min(batch_timestamp).alias("first_batch"),
            F.max(batch_timestamp).alias("last_batch"),
        )
    )
    lagged = with_adjacent_value(
        batch_windows, [], "window", F.col("last_batch"), "last_batch_before"
    )
    window_duration = F.make_dt_interval(mins=F.lit(minutes))
    gap_start = window_start(F.col("last_batch_before"), minutes) + window_duration
    missed_batches = seconds_between(gap_start, F.col("window")) / (60 * minutes)
    return lagged.filter(gap_start < F.col("window")).select(
        gap_start.alias("gap_start"),
        F.col("window").alias("gap_end"),
        missed_batches.cast("bigint").alias("missed_batches"),
        "last_batch_before",
        F.col("first_batch").alias("first_batch_after"),
    )


def _replace_by_file(table: Table, records: DataFrame, batches: DataFrame) -> None:
    """Replace records by source file. The timestamp in the merge key enables partition pruning."""
    table.merge(records, replacing=batches.select("batch_timestamp", "file_id"))


def _quarantine_files(warehouse: Warehouse, batches: DataFrame) -> None:
    """Record rejected files in the quarantine table and remove any that have since been fixed."""
    files = batches.select("file_id", "file_name", "landed_at", "problem")
    rejected = files.filter(F.col("problem").isNotNull())
    warehouse.table(REJECTED_FILES).merge(rejected, replacing=files.select("file_id"))


def _records_without_id(batches: DataFrame) -> DataFrame:
    return union_all(
        extract_batch_records(batches, dataset)
        .filter(F.col(RECORD_KEYS[dataset]).isNull())
        .select(
            *RECENCY_COLUMNS,
            F.lit(dataset).alias("dataset"),
            F.to_json(F.struct(*RAW_SCHEMAS[table].names)).alias("record"),
        )
        for dataset, table in DATASETS.items()
    )
