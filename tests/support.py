"""Helpers for building small inputs and comparing results."""

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storemart.definitions import build_sql
from storemart.schemas import INPUT_SCHEMAS
from storemart.session import create_small_df


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame using the schema of a named input table or a DDL string."""
    schema = INPUT_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return create_small_df(spark, rows, schema)


def write_table(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows of an input table to a Parquet file."""
    schema = INPUT_SCHEMAS[table]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for table in INPUT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


@contextmanager
def duckdb_over(data_dir: Path | str) -> Iterator:
    """Yield an in-process DuckDB connection with a view for each input table in `data_dir`."""
    # Import lazily: held in a global, DuckDB outlives interpreter cleanup and prints a long leak report.
    with import_module("duckdb").connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        yield connection


def query_sql_definition(data_dir: Path | str, name: str, query: str) -> list[tuple]:
    """Run `query` in DuckDB with the SQL definition `name` as a CTE and return the rows."""
    with duckdb_over(data_dir) as connection:
        return connection.sql(f"WITH {name} AS ({build_sql(name)}) {query}").fetchall()


def collect_sorted_rows(
    rows: DataFrame | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(
    result: DataFrame, name: str, data_dir: Path | str
) -> None:
    """Assert that `result` has the same columns and rows as its SQL definition."""
    with duckdb_over(data_dir) as connection:
        expected = connection.sql(build_sql(name))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def assert_distribution(values: Iterable, weights: Mapping) -> None:
    """Assert that each value's frequency is within five standard errors of its normalized weight."""
    counts = Counter(values)
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        probability = weight / sum(weights.values())
        standard_error = math.sqrt(probability * (1 - probability) / counts.total())
        assert (
            abs(counts[value] / counts.total() - probability) <= 5 * standard_error
        ), value


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` instead of running, from call number `call` onward."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def call_or_crash(*args):
        if next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args)

    with mock.patch.object(owner, method, call_or_crash):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_key(row: tuple) -> list:
    return [
        (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
