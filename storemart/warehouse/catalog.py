"""External catalog tables kept in sync with the current locations of stored tables."""

import hashlib
import json
import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

PERIOD = "period"

_LAYOUT_PROPERTY = "storemart.layout"
_LOCKS: dict[str, threading.Lock] = {}


def catalog_lock(relation: str) -> threading.Lock:
    """Return the lock to hold while updating a catalog entry, as Spark's updates are not atomic."""
    return _LOCKS.setdefault(relation, threading.Lock())


def sql_string_literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str) -> str:
    """Build a quoted, optionally qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_view(
    spark: SparkSession, relation: str, query: str, schema: StructType, description: str
) -> None:
    """Create or replace a view, with a description and the column comments of `schema`."""
    columns = ", ".join(
        sql_name(column.name) + _comment_clause(column) for column in schema
    )
    view = f"{relation} ({columns}) COMMENT {sql_string_literal(description)}"
    with catalog_lock(relation):
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


class CatalogEntry:
    """The catalog entry for one table.

    A table property stores a digest of the last published layout. If it matches, only changed
    locations are altered and the table stays available to readers. Otherwise the entry is dropped
    and recreated, which leaves the data intact because the table is external.
    """

    def __init__(
        self,
        spark: SparkSession,
        relation: str,
        file_format: str,
        options: Mapping[str, str],
        description: str,
    ):
        self._spark = spark
        self._relation = relation
        options_sql = ", ".join(
            f"{key} {sql_string_literal(value)}" for key, value in options.items()
        )
        self._using = f"USING {file_format} COMMENT {sql_string_literal(description)}"
        self._using += f" OPTIONS ({options_sql})" if options_sql else ""

    def point_at(self, schema: StructType, location: str) -> None:
        """Set the location of an unpartitioned table."""
        digest = self._digest(schema, None)
        if self._published_layout() == digest:
            self._alter(f"SET LOCATION {sql_string_literal(location)}")
        else:
            self._create(
                schema,
                f"LOCATION {sql_string_literal(location)} TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{digest}')",
            )

    def point_partitions_at(
        self,
        schema: StructType,
        root: str,
        new_locations: Mapping[str, str],
        old_locations: Mapping[str, str],
    ) -> None:
        """Update the partitions from `old_locations` to `new_locations`, both keyed by period."""
        published_digest = self._published_layout()
        if published_digest == self._digest(schema, new_locations):
            return
        if published_digest != self._digest(schema, old_locations):
            old_locations = {}
            self._create(
                schema,
                f"PARTITIONED BY ({PERIOD} string) LOCATION {sql_string_literal(root)} "
                f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '')",
            )
        add_clauses = []
        for period, location in new_locations.items():
            if period not in old_locations:
                add_clauses.append(
                    f"{_partition_clause(period)} LOCATION {sql_string_literal(location)}"
                )
            elif location != old_locations[period]:
                self._alter(
                    f"{_partition_clause(period)} SET LOCATION {sql_string_literal(location)}"
                )
        if add_clauses:
            self._alter("ADD IF NOT EXISTS " + " ".join(add_clauses))
        if removed_periods := old_locations.keys() - new_locations.keys():
            self._alter(
                "DROP IF EXISTS " + ", ".join(map(_partition_clause, removed_periods))
            )
        self._alter(
            f"SET TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{self._digest(schema, new_locations)}')"
        )

    def _published_layout(self) -> str | None:
        if not self._spark.catalog.tableExists(self._relation):
            return None
        properties = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self._relation}").collect()
        )
        if _LAYOUT_PROPERTY not in properties:
            raise ValueError(
                f"{self._relation} exists already and does not belong to storemart"
            )
        return properties[_LAYOUT_PROPERTY]

    def _create(self, schema: StructType, clauses: str) -> None:
        columns = ", ".join(
            f"{sql_name(column.name)} {column.dataType.simpleString()}{_comment_clause(column)}"
            for column in schema
        )
        self._spark.sql(f"DROP TABLE IF EXISTS {self._relation}")
        self._spark.sql(
            f"CREATE TABLE {self._relation} ({columns}) {self._using} {clauses}"
        )

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._relation} {clause}")

    def _digest(self, schema: StructType, locations: Mapping[str, str] | None) -> str:
        layout = json.dumps(
            [self._using, schema.jsonValue(), locations], sort_keys=True
        )
        return hashlib.sha256(layout.encode("utf-8")).hexdigest()


def _partition_clause(period: str) -> str:
    return f"PARTITION ({PERIOD} = {sql_string_literal(period)})"


def _comment_clause(column: StructField) -> str:
    comment = column.metadata.get("comment")
    return f" COMMENT {sql_string_literal(comment)}" if comment else ""
