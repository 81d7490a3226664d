"""Readers for input tables stored as `<table>.parquet` files or directories in a data directory."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storemart.schemas import INPUT_SCHEMAS, RAW_SCHEMAS
from storemart.warehouse.catalog import sql_name
from storemart.warehouse.files import Folder
from storemart.warehouse.logged import Table

# Limits the micro-batch size when a stream starts with a large backlog.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


class SourceSchemaError(ValueError):
    """Raised when a raw table is missing a declared column or has a type mismatch."""


class _LazyTables(dict[str, DataFrame]):
    """Mapping of table names to DataFrames, read from the data directory on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark, self._data_dir = spark, data_dir

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_table(self._spark, self._data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw tables, as DataFrames and as SQL relation names for use in views."""

    frames: Mapping[str, DataFrame]
    relations: dict[str, str]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Lazily read the raw tables from a data directory. Unused tables may be missing."""
        root = Folder(spark, data_dir).path
        relations = {
            name: sql_name("parquet", f"{root}/{name}.parquet") for name in RAW_SCHEMAS
        }
        return cls(_LazyTables(spark, data_dir), relations)

    @classmethod
    def stored(cls, tables: list[Table]) -> "RawTables":
        """Register and read a warehouse's raw tables, excluding load metadata columns."""
        for table in tables:
            table.register()
        return cls(
            {
                t.spec.name: t.read().select(RAW_SCHEMAS[t.spec.name].names)
                for t in tables
            },
            {t.spec.name: t.relation for t in tables},
        )

    def verify(self, name: str) -> None:
        """Raise `SourceSchemaError` unless the stored table has its declared columns and types."""
        spark = self.frames[name].sparkSession
        actual_types = dict(spark.sql(f"SELECT * FROM {self.relations[name]}").dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')}, not {expected_type}"
            for column in RAW_SCHEMAS[name]
            if actual_types.get(column.name)
            != (expected_type := column.dataType.simpleString())
        ]
        if mismatches:
            raise SourceSchemaError(f"{name}: {'; '.join(mismatches)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's existing and newly added files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    escaped_dir = re.sub(r"[*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
