"""Entry points for loading the CSV files, API polls and batch files in a data directory.

Each load writes to a new scratch warehouse, or to an existing `warehouse` if given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.ingest import batches, seeds
from storemart.ingest.outbox import Outbox
from storemart.ingest.polls import (
    explode_poll_records,
    preview_batches,
    polls_to_batches,
)
from storemart.operators.joins import union_all
from storemart.schemas import RAW_COLUMNS, RAW_SCHEMAS
from storemart.session import cached, new_scratch_dir
from storemart.sources import landing
from storemart.sources.batch_files import parse_batches
from storemart.sources.csv_files import read_csv_lines
from storemart.sources.tables import read_table
from storemart.warehouse.layers import Warehouse


def seed_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the CSV datasets and return every loaded or quarantined record with its outcome."""
    warehouse = warehouse or Warehouse.scratch(spark)
    seeds.load_seeds(warehouse, landing.csv_lines(spark, data_dir))
    outcomes = seeds.get_load_outcomes(warehouse)
    return outcomes.select("line_id", "dataset", "outcome", *RAW_COLUMNS)


def seed_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw tables as CSV seeds for another environment, and verify that they load."""
    tables = {name: read_table(spark, data_dir, name) for name in RAW_SCHEMAS}
    export_dir = output_dir or new_scratch_dir(spark)
    seeds.write_seeds(tables, export_dir)
    return seeds.compare_with_seeds(tables, read_csv_lines(spark, export_dir))


def ingest_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON batch per API poll to `output_dir` and return a summary of each batch."""
    outbox = Outbox(spark, output_dir or new_scratch_dir(spark))
    outbox.ingest(read_table(spark, data_dir, "api_fetches"))
    return outbox.summary()


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's record counts and first two orders without writing anything."""
    return preview_batches(read_table(spark, data_dir, "api_fetches"))


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records derived from the polled users."""
    return explode_poll_records(_load_poll_batches(spark, data_dir), "customers")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders derived from the polled carts."""
    return explode_poll_records(
        _load_poll_batches(spark, data_dir), "orders", position="cart_pos"
    )


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items derived from the polled cart entries."""
    return explode_poll_records(
        _load_poll_batches(spark, data_dir), "order_items", position="item_pos"
    )


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's products, deduplicated by keeping the first cart entry per product."""
    return explode_poll_records(_load_poll_batches(spark, data_dir), "products")


def batch_file_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the batch files into the four landing tables and return all their records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    with cached(_load_landed_batches(spark, data_dir)) as landed_batches:
        batches.load_records(warehouse, landed_batches)
    records = union_all(
        warehouse.table(spec).read().withColumn("dataset", F.lit(dataset))
        for dataset, spec in batches.RECORD_TABLES.items()
    )
    return records.select(
        "file_id", "dataset", "record_pos", "batch_timestamp", *RAW_COLUMNS
    )


def batch_file_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the batch files into the raw tables and return the latest record for each id."""
    warehouse = warehouse or Warehouse.scratch(spark)
    with cached(_load_landed_batches(spark, data_dir)) as landed_batches:
        batches.upsert_records(warehouse, landed_batches)
    records = union_all(
        warehouse.table(spec)
        .read()
        .withColumns(
            {
                "dataset": F.lit(dataset),
                "record_id": F.col(batches.RECORD_KEYS[dataset]),
            }
        )
        for dataset, spec in batches.RAW_TABLES.items()
    )
    return records.select(
        "dataset", "record_id", "batch_timestamp", "file_id", *RAW_COLUMNS
    )


def batch_cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the five-minute ingestion produced no valid batch."""
    return batches.find_cadence_gaps(_load_landed_batches(spark, data_dir))


def _load_poll_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls_to_batches(read_table(spark, data_dir, "api_fetches"))


def _load_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_batches(landing.batch_files(spark, data_dir))
