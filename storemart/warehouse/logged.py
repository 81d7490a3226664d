"""Merge-on-read tables that avoid write amplification for small, frequent changes.

Merging a five-minute batch into a stored table would rewrite every affected partition. Instead,
changes are appended to a change log, and a view merges the log with the base table. Once the log
holds a day of changes, a single merge compacts it into the base table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.operators.joins import union_all, semi_join, anti_join
from storemart.session import cached
from storemart.warehouse.catalog import create_view, sql_name
from storemart.warehouse.table import StoredTable, TableSpec

CHANGE_NO = "_change_no"
# Compaction threshold: one day of five-minute batches.
FOLD_AFTER = 288


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table (`settled`) and its change `log`, published together as the view `relation`.

    A change replaces all rows for its keys; entries marked `_deleted` are tombstones. Writes are
    idempotent and safe to interrupt at any point. Only one writer at a time is supported.
    """

    spark: SparkSession
    settled: StoredTable
    log: StoredTable
    relation: str

    @property
    def spec(self) -> TableSpec:
        """The table's spec; `logged_by` is its merge key."""
        return self.settled.spec

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.settled.exists()

    def locations(self) -> list[str]:
        """Return the current data directories of the base table and the log."""
        return self.settled.locations() + self.log.locations()

    def superseded(self) -> list[str]:
        """Return the directories of superseded or uncommitted writes and of compacted changes."""
        return self.settled.superseded() + self.log.superseded()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        changes = self._latest_changes()
        return self._overlaid(self.settled.read(), changes)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys` on all its columns, which need not be the merge key."""
        changes = self._latest_changes()
        return self._overlaid(self.settled.fetch(keys), changes, keys)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        self._check_key(key)
        self._change(df)

    def merge(self, df: DataFrame, replacing: DataFrame) -> None:
        """Upsert `df` and delete the keys in `replacing` that are absent from `df`."""
        self._check_key(replacing.columns)
        self._change(df, replacing.distinct())

    def fold(self) -> None:
        """Compact the log into the base table, then truncate the log."""
        if (changes := self._latest_changes()) is None:
            return
        with cached(changes):
            upserts = changes.filter("NOT _deleted").select(self.settled.schema().names)
            self.settled.merge(upserts, replacing=changes.select(*self.spec.logged_by))
        self.log.overwrite(changes.filter("false"))

    def register(self) -> None:
        """Register the view and its underlying tables in a catalog that does not have them yet."""
        self.settled.register()
        if self.log.exists():
            self.log.register()
        self._publish_view()

    def _publish_view(self) -> None:
        schema = self.settled.schema()
        select_clause = f"SELECT {', '.join(map(sql_name, schema.names))} FROM"
        query = f"{select_clause} {self.settled.relation} AS settled"
        if self.log.exists():
            join_condition = " AND ".join(
                f"settled.{c} <=> log.{c}" for c in self.spec.logged_by
            )
            query += f" ANTI JOIN {self.log.relation} AS log ON {join_condition}"
            latest_changes_sql = self._latest_of(self.log.relation)
            query += (
                f" UNION ALL {select_clause} ({latest_changes_sql}) WHERE NOT _deleted"
            )
        create_view(self.spark, self.relation, query, schema, self.spec.description)

    def _change(self, df: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        if not self.exists():
            self.settled.overwrite(df)
        else:
            entries = df.withColumn("_deleted", F.lit(False))
            if deleted_keys is not None:
                entries = union_all(
                    [entries, deleted_keys.withColumn("_deleted", F.lit(True))]
                )
            change_no = max(map(int, self.log.periods()), default=0) + 1
            self.log.overwrite_periods(
                [], entries.withColumn(CHANGE_NO, F.lit(change_no))
            )
            self.settled.register()
        self._publish_view()
        if len(self.log.periods()) >= FOLD_AFTER:
            self.fold()

    def _latest_changes(self) -> DataFrame | None:
        """Return the log entries of each key's latest change, or `None` if the log is empty.

        Call this before reading the base table, so that a compaction between the two reads only
        applies the changes twice instead of losing them.
        """
        if not self.log.periods():
            return None
        return self.spark.sql(self._latest_of("{log}"), log=self.log.read()).drop(
            "_age"
        )

    def _latest_of(self, log: str) -> str:
        window_spec = (
            f"PARTITION BY {', '.join(self.spec.logged_by)} ORDER BY {CHANGE_NO} DESC"
        )
        return f"SELECT * FROM (SELECT *, rank() OVER ({window_spec}) AS _age FROM {log}) WHERE _age = 1"

    def _overlaid(
        self,
        base_df: DataFrame,
        changes: DataFrame | None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        if changes is None:
            return base_df
        upserts = changes.filter("NOT _deleted").select(base_df.columns)
        unchanged = anti_join(base_df, changes.select(*self.spec.logged_by))
        return unchanged.union(upserts if keys is None else semi_join(upserts, keys))

    def _check_key(self, key: Sequence[str]) -> None:
        if set(key) != set(self.spec.logged_by):
            raise ValueError(
                f"{self.relation} changes by {', '.join(self.spec.logged_by)} only"
            )


type Table = StoredTable | MergeOnReadTable
