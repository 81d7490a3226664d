"""Data catalog of published models: columns, types, descriptions, row counts, checks, lineage."""

from collections import Counter

from pyspark.sql import DataFrame

from storemart.models.build import summarise_build
from storemart.models.graph import MODELS, Models
from storemart.quality import suite
from storemart.schemas import BIGINT, TEXT, record
from storemart.session import create_small_df
from storemart.warehouse.catalog import PERIOD, catalog_lock
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import LOADED_AT, TableSpec

MODEL_CATALOG = TableSpec("docs", "model_catalog")

_CATALOG_ENTRY_SCHEMA = record(
    model=TEXT,
    column_name=TEXT,
    data_type=TEXT,
    checks=BIGINT,
    upstream=TEXT,
    model_description=TEXT,
    column_description=TEXT,
)


def write_catalog(warehouse: Warehouse, models: Models) -> DataFrame:
    """Overwrite the catalog table with one row per model and column, and return it.

    Columns, types and descriptions are read from the warehouse, so they match what users see.
    `checks` counts the checks declared on the column, excluding business rules.
    """
    spark, entries = warehouse.spark, []
    check_counts = Counter(
        (check.table, check.column) for check in suite.column_checks(models.as_of)
    )
    for name, model in MODELS.items():
        relation = warehouse.relation(model.table.layer, name)
        with catalog_lock(relation):
            schema = spark.table(relation).schema
            description = spark.catalog.getTable(relation).description
        entries += [
            (
                name,
                column.name,
                column.dataType.simpleString(),
                check_counts[name, column.name],
                ",".join(sorted(model.inputs)),
                description,
                column.metadata.get("comment"),
            )
            for column in schema
            if column.name not in (LOADED_AT, PERIOD)
        ]
    with_stats = create_small_df(spark, entries, _CATALOG_ENTRY_SCHEMA).join(
        summarise_build(warehouse, models), "model"
    )
    id_cols = _CATALOG_ENTRY_SCHEMA.names[:3]
    detail_cols = _CATALOG_ENTRY_SCHEMA.names[3:]
    catalog = with_stats.select(
        *id_cols, "schema_name", "materialized", "row_count", *detail_cols
    )
    return warehouse.publish(MODEL_CATALOG, catalog)
