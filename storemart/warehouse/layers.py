"""Warehouse layout: a root directory with one catalog schema per layer."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from storemart.session import new_scratch_dir
from storemart.warehouse.catalog import (
    catalog_lock,
    create_view,
    sql_name,
    sql_string_literal,
)
from storemart.warehouse.files import Folder
from storemart.warehouse.logged import CHANGE_NO, MergeOnReadTable, Table
from storemart.warehouse.table import GRAINS, StoredTable, TableSpec, read_table_spec

DEFAULT_SCHEMA = "dev_analytics"

# These targets share a catalog with production, so their schemas are prefixed to avoid collisions.
_PREFIXED_TARGETS = ("dev", "staging")

# Number of models built or tables checked concurrently, in prefixed targets and in all others.
_SHARED_THREADS, _PRODUCTION_THREADS = 4, 8


def resolve_schema_name(target: str, default_schema: str, layer: str | None) -> str:
    """Return a layer's catalog schema name, which is prefixed only in dev and staging."""
    if layer is None:
        return default_schema
    prefix = f"{default_schema}_" if target in _PREFIXED_TARGETS else ""
    return prefix + layer.strip()


class Warehouse:
    """The tables and views of one target environment.

    `grain` is the partition granularity of new date-partitioned tables, and therefore the unit
    that a merge rewrites. Use `day` once a day's data spans several files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = "dev",
        default_schema: str = DEFAULT_SCHEMA,
        grain: str = "month",
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
        self.spark = spark
        self.root = Folder(spark, root).path
        self.threads = (
            _SHARED_THREADS if target in _PREFIXED_TARGETS else _PRODUCTION_THREADS
        )
        self._target = target
        self._default_schema = default_schema
        self._grain = grain
        self._tables: dict[str, Table] = {}
        self._schemas: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, grain: str = "month") -> "Warehouse":
        """Create an empty warehouse with unique schema names in the shared scratch directory."""
        return cls(
            spark,
            new_scratch_dir(spark),
            "dev",
            f"scratch_{uuid.uuid4().hex[:12]}",
            grain,
        )

    def schema_name(self, layer: str) -> str:
        """Return the catalog schema name for a layer."""
        return resolve_schema_name(self._target, self._default_schema, layer)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been written."""
        relation = self.relation(spec.layer, spec.name)
        if relation not in self._tables:
            self._tables[relation] = self._open(spec, relation)
        return self._tables[relation]

    def stored_tables(self) -> list[Table]:
        """List the tables that earlier runs have written for this target."""
        root = Folder(self.spark, self.root)
        specs = [
            spec
            for schema in root.names()
            for name in root.names(schema)
            if (spec := read_table_spec(root, f"{schema}/{name}"))
            and self.schema_name(spec.layer) == schema
        ]
        return [self.table(spec) for spec in specs]

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    def publish_view(self, spec: TableSpec, query: str) -> None:
        """Create or replace a view."""
        relation = self.relation(spec.layer, spec.name)
        schema = self.spark.sql(query).schema
        create_view(
            self.spark, relation, query, spec.described(schema), spec.description
        )

    def read_view(self, spec: TableSpec) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.relation(spec.layer, spec.name))

    def folder(self, layer: str, name: str) -> str:
        """Return the directory path for a table or other files in a layer."""
        return f"{self.root}/{self.schema_name(layer)}/{name}"

    def relation(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view, creating its schema if needed."""
        schema = self.schema_name(layer)
        with catalog_lock(schema):
            if schema not in self._schemas:
                location = sql_string_literal(f"{self.root}/{schema}")
                ddl = f"CREATE SCHEMA IF NOT EXISTS {sql_name(schema)} LOCATION {location}"
                self.spark.sql(ddl)
                self._schemas.add(schema)
        return sql_name(schema, name)

    def _open(self, spec: TableSpec, relation: str) -> Table:
        table_dir = self.folder(spec.layer, spec.name)

        def open_stored_table(
            table_spec: TableSpec, path: str, name: str
        ) -> StoredTable:
            return StoredTable(
                self.spark,
                table_spec,
                path,
                self.relation(spec.layer, name),
                self._grain,
            )

        if not spec.logged_by:
            return open_stored_table(spec, table_dir, spec.name)
        log_spec = TableSpec(spec.layer, f"{spec.name}_changes", numbered_by=CHANGE_NO)
        log = open_stored_table(log_spec, f"{table_dir}/changes", log_spec.name)
        return MergeOnReadTable(
            self.spark,
            open_stored_table(spec, table_dir, f"{spec.name}_settled"),
            log,
            relation,
        )
