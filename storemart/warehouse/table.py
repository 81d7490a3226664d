"""File-based tables with atomic overwrite and merge.

Spark cannot merge into plain Parquet, and overwriting a folder deletes the old rows before the
new ones exist. Each write therefore goes to a new folder and is committed by a small versioned
manifest that maps partitions to folders. A job that fails before the commit leaves the table
unchanged. Files are never deleted, and a table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from storemart.operators.joins import (
    IdRanges,
    symmetric_difference,
    semi_join,
    anti_join,
)
from storemart.session import cached
from storemart.warehouse.catalog import PERIOD, CatalogEntry, catalog_lock
from storemart.warehouse.files import Folder

UNDATED = "undated"
LOADED_AT = "_loaded_at"

# Number of leading yyyy-MM-dd components that form the period (partition value) at each grain.
GRAINS = {"year": 1, "month": 2, "day": 3}

# Parquet v2 pages delta-encode ascending ids and dictionary-encode wide decimals.
_ENCODINGS = {"parquet": {"compression": "zstd", "parquet.writer.version": "v2"}}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's layer, name and storage layout.

    `dated_by` partitions the table by the period of a date or timestamp column, and a merge
    rewrites only the partitions it changes. `numbered_by` partitions by a counter column instead.
    Lookups on the `sorted_by` id column skip partitions and row groups that cannot contain the
    ids. A table with a key in `logged_by` is a `MergeOnReadTable`.

    `description` and `column_descriptions` are stored and published with every write.
    """

    layer: str
    name: str
    dated_by: str | None = None
    sorted_by: str | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    numbered_by: str | None = None
    logged_by: Sequence[str] = ()
    description: str = ""
    column_descriptions: dict[str, str] = field(default_factory=dict)

    @property
    def is_partitioned(self) -> bool:
        """Whether the table is partitioned by period."""
        return bool(self.dated_by or self.numbered_by)

    def described(self, schema: StructType) -> StructType:
        """Return `schema` with `column_descriptions` attached as column comments."""
        comments = {
            name: {"comment": text} for name, text in self.column_descriptions.items()
        }
        fields = (
            StructField(c.name, c.dataType, True, comments.get(c.name)) for c in schema
        )
        return StructType([*fields])


@dataclass(frozen=True)
class _VersionManifest:
    spec: dict
    grain: str
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    id_bounds: dict[str, list] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


def with_load_timestamp(df: DataFrame) -> DataFrame:
    """Add a load timestamp column set to the current time."""
    return df.withColumn(LOADED_AT, F.current_timestamp())


def read_table_spec(root: Folder, subfolder: str) -> TableSpec | None:
    """Return the spec of the table created in `subfolder`, or None if there is no table."""
    path = f"{subfolder}/{_manifest_path(1)}"
    return (
        TableSpec(**json.loads(root.read_text(path))["spec"])
        if root.has(path)
        else None
    )


class StoredTable:
    """A warehouse table, published in the Spark catalog as `relation`."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, relation: str, grain: str
    ):
        self.spec = spec
        self.relation = relation
        self._spark = spark
        self._folder = Folder(spark, path)
        self._catalog = CatalogEntry(
            spark, relation, spec.file_format, spec.options, spec.description
        )
        self._pointer = _VersionManifest(asdict(spec), grain)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def schema(self) -> StructType:
        """Return the schema of the latest commit, including column comments."""
        return StructType.fromJson(self._current().schema)

    def notes(self) -> Mapping[str, str]:
        """Return the metadata of the latest commit, such as its input watermark."""
        return self._current().notes

    def periods(self) -> list[str]:
        """Return the periods that contain rows, oldest first and `UNDATED` last."""
        return sorted(self._current().folders)

    def period_of(self, day: date) -> str:
        """Return the period that contains `day`."""
        return "-".join(day.isoformat().split("-")[: GRAINS[self._current().grain]])

    def locations(self) -> list[str]:
        """Return the data folders of the current version."""
        return sorted(self._locations(self._current()).values())

    def superseded(self) -> list[str]:
        """List superseded or uncommitted data folders. Delete them only while the table is idle."""
        used, unused = set(self._current().folders.values()), []
        for write_id in self._folder.names("data"):
            partitions = self._folder.names(f"data/{write_id}", f"{PERIOD}=")
            folders = [f"data/{write_id}/{name}" for name in partitions] or [
                f"data/{write_id}"
            ]
            unused += (
                [f"data/{write_id}"]
                if used.isdisjoint(folders)
                else set(folders) - used
            )
        return [f"{self._folder.path}/{folder}" for folder in sorted(unused)]

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of `periods` (all by default) that is unaffected by later writes."""
        manifest = self._current()
        if not manifest.number:
            raise FileNotFoundError(f"{self.relation} has not been written yet")
        return self._read(manifest, periods)

    def fetch(self, keys_df: DataFrame, ids: IdRanges | None = None) -> DataFrame:
        """Return the stored rows that match `keys_df` on all its columns, pruning the scan.

        `keys_df` must contain the `dated_by` column or have an id as its first column. Pass `ids`
        to reuse precomputed id ranges.
        """
        if self.spec.dated_by in keys_df.columns:
            return semi_join(self._read_around(keys_df), keys_df)
        ids, manifest = ids or IdRanges.of(keys_df), self._current()
        bounds = manifest.id_bounds if ids.column == manifest.spec["sorted_by"] else {}
        periods = [
            p for p in manifest.folders if p not in bounds or ids.overlap(*bounds[p])
        ]
        return semi_join(self.read(periods).filter(ids.condition()), keys_df)

    def overwrite(self, df: DataFrame, **notes: str) -> None:
        """Overwrite the entire table."""
        base = self._current()
        self._commit(base, base.folders, df, notes)

    def overwrite_periods(
        self, periods: Iterable[str], df: DataFrame, **notes: str
    ) -> None:
        """Overwrite the partitions in `periods`. Every row of `df` must belong to one of them."""
        self._commit(self._current(), periods, df, notes)

    def restate(self, df: DataFrame, days_df: DataFrame, **notes: str) -> None:
        """Replace the rows for the days listed in the `dated_by` column of `days_df`.

        When each day is its own partition, all its existing rows are replaced without being read.
        """
        self.overwrite_periods(*self._restated(df, days_df), **notes)

    @contextmanager
    def restating(
        self, df: DataFrame, days_df: DataFrame | None = None, **notes: str
    ) -> Iterator[DataFrame]:
        """Stage a `restate` of `days_df` (all days by default) and commit when the block exits.

        Yields the new rows from the staged files, so the caller does not need its own copy. If
        the block raises, the table is left unchanged.
        """
        base = self._current()
        periods, output_df = (
            (base.folders, df) if days_df is None else self._restated(df, days_df)
        )
        manifest = self._prepare(base, periods, output_df, notes)
        staged_df = self._read(
            manifest, dict(manifest.folders.items() - base.folders.items())
        )
        yield staged_df if days_df is None else semi_join(staged_df, days_df)
        self._switch(manifest, base)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert `df`, replacing the stored rows that have the same `key`."""
        self.merge(df, df.select(*key))

    def merge(
        self,
        df: DataFrame,
        replacing: DataFrame,
        ids: IdRanges | None = None,
        **notes: str,
    ) -> None:
        """Delete the stored rows that match the keys in `replacing`, and insert `df`.

        Partitions where the inserted rows equal the deleted rows are not rewritten.
        """
        base = self._current()
        if not base.folders:
            self._commit(base, [], df, notes)
            return
        with cached(df), cached(replacing.distinct()) as keys_df:
            changed_periods = self._periods_of(
                symmetric_difference(df, self.fetch(keys_df, ids))
            )
            if not changed_periods and not notes:
                self.register()
                return
            retained_df = anti_join(self.read(changed_periods), keys_df)
            inserted_df = df.filter(self._period().isin(changed_periods))
            self._commit(
                base, changed_periods, retained_df.unionByName(inserted_df), notes
            )

    def register(self) -> None:
        """Publish the current version to a catalog whose entry is missing or stale."""
        self._publish(self._current(), self._current())

    def _current(self) -> _VersionManifest:
        """Find the latest manifest by exponential search, as version numbers are contiguous."""
        version, step = self._pointer.number, 1
        while step:
            if self._folder.has(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._pointer.number:
            self._pointer = _VersionManifest(
                **json.loads(self._folder.read_text(_manifest_path(version)))
            )
        return self._pointer

    def _period(self) -> Column:
        if self.spec.numbered_by:
            return F.format_string("%010d", self.spec.numbered_by)
        date_sql = f"string(date({self.spec.dated_by or 'NULL'}))"
        num_parts = GRAINS[self._current().grain]
        return F.expr(
            f"coalesce(substring_index({date_sql}, '-', {num_parts}), '{UNDATED}')"
        )

    def _periods_of(self, df: DataFrame) -> set[str]:
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def _read(
        self, manifest: _VersionManifest, periods: Iterable[str] | None
    ) -> DataFrame:
        locations = self._locations(manifest)
        selected_periods = (
            locations if periods is None else sorted(locations.keys() & set(periods))
        )
        reader = self._spark.read.format(self.spec.file_format).options(
            **self.spec.options
        )
        reader = reader.schema(StructType.fromJson(manifest.schema))
        return reader.load([locations[period] for period in selected_periods])

    def _restated(
        self, df: DataFrame, days_df: DataFrame
    ) -> tuple[set[str], DataFrame]:
        """Return the affected periods and all their rows, with the given days replaced by `df`."""
        periods = self._periods_of(days_df)
        is_date_type = days_df.schema[self.spec.dated_by].dataType == DateType()
        if is_date_type and self._current().grain == "day":
            retained_df = self.read([])
        else:
            retained_df = anti_join(self.read(periods), days_df)
        return periods, retained_df.unionByName(df)

    def _read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions for `keys_df`, filtered to its `dated_by` range plus nulls."""
        time_col = F.col(self.spec.dated_by)
        dtype = keys_df.schema[self.spec.dated_by].dataType
        min_day = F.min(F.unix_date(time_col.cast("date")))
        bound_exprs = (agg_func(time_col).cast("string") for agg_func in (F.min, F.max))
        period_stats = (
            keys_df.groupBy(self._period()).agg(min_day, *bound_exprs).collect()
        )
        df = self.read(period for period, *_ in period_stats)
        if ranges := sorted(
            stats for period, *stats in period_stats if period != UNDATED
        ):
            start, end = (
                F.lit(bound).cast(dtype) for bound in (ranges[0][1], ranges[-1][2])
            )
            return df.filter(time_col.between(start, end) | time_col.isNull())
        return df

    def _locations(self, manifest: _VersionManifest) -> dict[str, str]:
        return {
            period: f"{self._folder.path}/{name}"
            for period, name in manifest.folders.items()
        }

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        """Write `df` to a new folder and return the relative path of each written period."""
        path = f"{self._folder.path}/{folder}"
        options = _ENCODINGS.get(self.spec.file_format, {}) | self.spec.options
        if not self.spec.is_partitioned:
            df.write.save(path, self.spec.file_format, **options)
            return {UNDATED: folder}
        sort_column = self.spec.sorted_by or self.spec.dated_by
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        sorted_df = (
            df.withColumn(PERIOD, self._period())
            .hint("rebalance", PERIOD)
            .sortWithinPartitions(*filter(None, [PERIOD, sort_column]))
        )
        sorted_df.write.save(path, self.spec.file_format, partitionBy=PERIOD, **options)
        partition_dirs = self._folder.names(folder, f"{PERIOD}=")
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs}

    def _id_bounds(self, schema: StructType, folders: Iterable[str]) -> dict[str, list]:
        """Compute the min id, max id and has-null flag for each period in `folders`."""
        id_column = self._current().spec["sorted_by"]
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        if id_column is None or not paths:
            return {}
        df = self._spark.read.load(
            paths, self.spec.file_format, schema, **self.spec.options
        )
        # Pre-aggregate by day to avoid formatting a period string for every row.
        dated_by = self.spec.dated_by
        day = (
            F.col(dated_by).cast("date").alias(dated_by) if dated_by else F.lit(UNDATED)
        )
        daily_stats_df = df.groupBy(self.spec.numbered_by or day).agg(
            F.min(id_column).alias("_low"),
            F.max(id_column).alias("_high"),
            F.bool_or(F.isnull(id_column)).alias("_has_null"),
        )
        bound_exprs = F.min("_low"), F.max("_high"), F.bool_or("_has_null")
        period_stats = (
            daily_stats_df.groupBy(self._period()).agg(*bound_exprs).collect()
        )
        return {period: bounds for period, *bounds in period_stats}

    def _commit(
        self,
        base: _VersionManifest,
        replaced: Iterable[str],
        df: DataFrame,
        notes: dict[str, str],
    ) -> None:
        """Commit the version after `base`. Fails if a concurrent writer already committed it."""
        self._switch(self._prepare(base, replaced, df, notes), base)

    def _prepare(
        self,
        base: _VersionManifest,
        replaced: Iterable[str],
        df: DataFrame,
        notes: dict[str, str],
    ) -> _VersionManifest:
        retained = {
            period: base.folders[period]
            for period in base.folders.keys() - set(replaced)
        }
        written = self._write(df, f"data/{uuid.uuid4().hex}")
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"rows lie in periods that were to be kept: {sorted(conflicts)}"
            )
        retained_bounds = {
            p: bounds for p, bounds in base.id_bounds.items() if p in retained
        }
        return replace(
            base,
            number=base.number + 1,
            schema=self.spec.described(df.schema).jsonValue(),
            folders=retained | written,
            id_bounds=retained_bounds | self._id_bounds(df.schema, written.values()),
            notes=notes,
        )

    def _switch(self, manifest: _VersionManifest, base: _VersionManifest) -> None:
        self._folder.create_text(
            _manifest_path(manifest.number), json.dumps(asdict(manifest))
        )
        self._pointer = manifest
        self._publish(manifest, base)

    def _publish(self, manifest: _VersionManifest, base: _VersionManifest) -> None:
        schema = StructType.fromJson(manifest.schema)
        locations = self._locations(manifest)
        with catalog_lock(self.relation):
            if not self.spec.is_partitioned:
                self._catalog.point_at(schema, locations[UNDATED])
            else:
                root = self._folder.path
                self._catalog.point_partitions_at(
                    schema, root, locations, self._locations(base)
                )


def _manifest_path(version: int) -> str:
    return f"_versions/{version:010}.json"
