"""Readers for the landed CSV and JSON files in a data directory.

Files are read from the `seeds` and `batches` subdirectories. If one is missing, the reader falls
back to the `csv_lines` or `batch_files` table, where small files are archived at scale. Both
sources return the same rows, so downstream jobs work with either.
"""

from pyspark.sql import DataFrame, SparkSession

from storemart.sources.batch_files import read_batch_folder, stream_batch_folder
from storemart.sources.csv_files import read_csv_lines
from storemart.sources.tables import read_table, stream_table
from storemart.warehouse.files import Folder

SEED_FOLDER = "seeds"
BATCH_FOLDER = "batches"


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the four CSV datasets."""
    if Folder(spark, data_dir).has(SEED_FOLDER):
        return read_csv_lines(spark, f"{data_dir}/{SEED_FOLDER}")
    return read_table(spark, data_dir, "csv_lines")


def batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON batch files that have landed so far."""
    if Folder(spark, data_dir).has(BATCH_FOLDER):
        return read_batch_folder(spark, f"{data_dir}/{BATCH_FOLDER}")
    return read_table(spark, data_dir, "batch_files")


def stream_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream existing and newly arriving JSON batch files."""
    if Folder(spark, data_dir).has(BATCH_FOLDER):
        return stream_batch_folder(spark, f"{data_dir}/{BATCH_FOLDER}")
    return stream_table(spark, data_dir, "batch_files")
