"""Upserts that keep the latest record per key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.sequences import get_latest_records
from storemart.warehouse.logged import Table


def filter_newer_records(
    table: Table, rows: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key in `rows`, unless a stored record is at least as recent."""
    if not table.exists():
        return get_latest_records(rows, key, by)
    stored_df = table.fetch(rows.select(*key).distinct()).withColumn(
        "_stored", F.lit(True)
    )
    combined_df = rows.withColumn("_stored", F.lit(False)).unionByName(stored_df)
    return (
        get_latest_records(combined_df, key, [*by, "_stored"])
        .filter(~F.col("_stored"))
        .drop("_stored")
    )


def upsert_newest(
    table: Table, rows: DataFrame, key: Sequence[str], by: Sequence[str]
) -> None:
    """Upsert the latest record per key. Stale and duplicate records do not trigger a rewrite."""
    table.upsert(filter_newer_records(table, rows, key, by), key)


def union_with_stored(table: Table, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Union `rows` with the stored rows that match `keys_df`, if the table exists."""
    return rows.unionByName(table.fetch(keys_df)) if table.exists() else rows
