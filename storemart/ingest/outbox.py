"""The output directory for ingested JSON batches.

Each poll is written as one line of UTF-8 JSON under `batches/made_at=<time>`, where the time is
its timestamp truncated to the day, hour or second. By default many batches share a file, to avoid
the small files problem at scale. The batch loaders and streams read either layout. Writes are
idempotent without a separate state store: a poll is written only if the partitions for its time
do not already contain it, so reruns and restarts only append missing polls.
"""

from functools import partial
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storemart.functions.dates import format_timestamp
from storemart.ingest.polls import (
    record_counts,
    records_without_id,
    polls_to_batches,
    total_cents,
)
from storemart.schemas import BIGINT, record
from storemart.session import run_concurrently
from storemart.sources.batch_files import (
    BATCH_SCHEMA,
    MADE_AT,
    SET_ASIDE,
    read_batch_folder,
)
from storemart.warehouse.files import Folder

# Timestamp prefix length (with colons removed) for each partition granularity.
DAY, HOUR, SECOND = 10, 13, 17

_BATCHES_DIR = "batches"
_POLL_ID_SCHEMA = record(fetch_id=BIGINT)
# Readers load one whole file at a time, so this limits their memory usage.
_BATCHES_PER_FILE = 128


class Outbox:
    """File sink for batches and for the users and cart entries rejected for a missing id.

    With `file_per_batch`, each batch is written to its own file, partitioned by its timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str, file_per_batch: bool = False):
        self._spark = spark
        self._file_per_batch = file_per_batch
        self._folder = Folder(spark, folder)

    def ingest(self, polls: DataFrame, granularity: int = DAY) -> None:
        """Write a batch for each poll not yet ingested, partitioned at the given `granularity`.

        Streaming jobs partition by hour to limit the data scanned per trigger.
        """
        granularity = SECOND if self._file_per_batch else granularity
        polls_with_partition = polls.withColumn(
            MADE_AT,
            _partition_value(format_timestamp(F.col("fetched_at")), granularity),
        )
        writers = self._write_batches, self._write_rejected
        run_concurrently(
            [partial(write, polls_with_partition, granularity) for write in writers]
        )

    def batches(self, around: DataFrame | None = None) -> DataFrame:
        """Read all batches, or only the partitions overlapping the hours of the `around` polls."""
        return self._read(
            _BATCHES_DIR, StructType([*_POLL_ID_SCHEMA, *BATCH_SCHEMA]), around
        )

    def summary(self) -> DataFrame:
        """Return the record counts, rejected count and total value of each written batch."""
        rejected = self._read(SET_ASIDE, record(fetch_id=BIGINT, rejected=BIGINT))
        counts = self.batches().select(
            "fetch_id",
            "batch_timestamp",
            *record_counts(),
            total_cents().alias("total_cents"),
        )
        return counts.join(rejected, "fetch_id", "left").select(
            *counts.drop("total_cents").columns,
            F.zeroifnull("rejected").alias("rejected"),
            "total_cents",
        )

    def as_files(self) -> DataFrame:
        """Read the written batches in the batch loaders' input format, one row per batch."""
        return read_batch_folder(self._spark, f"{self._folder.path}/{_BATCHES_DIR}")

    def _write_batches(self, polls: DataFrame, granularity: int) -> None:
        # Rebalance on the partition column before the transform, while the rows are still compact.
        batches = polls_to_batches(
            self._missing(_BATCHES_DIR, polls).hint("rebalance", MADE_AT)
        )
        customers = F.transform(
            "customers", lambda customer: customer.dropFields("user_pos")
        )
        self._append(
            _BATCHES_DIR, batches.withColumn("customers", customers), granularity
        )

    def _write_rejected(self, polls: DataFrame, granularity: int) -> None:
        rejected = _with_partition_column(
            records_without_id(self._missing(SET_ASIDE, polls)), granularity
        )
        self._append(SET_ASIDE, rejected.hint("rebalance", MADE_AT), granularity)

    def _missing(self, subdir: str, polls: DataFrame) -> DataFrame:
        if not self._folder.has(subdir):
            return polls
        return polls.join(
            self._read(subdir, _POLL_ID_SCHEMA, polls), "fetch_id", "left_anti"
        )

    def _append(self, subdir: str, df: DataFrame, granularity: int) -> None:
        writer = (
            _with_partition_column(df, granularity)
            .write.mode("append")
            .partitionBy(MADE_AT)
        )
        max_records_per_file = 1 if self._file_per_batch else _BATCHES_PER_FILE
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.json(
            f"{self._folder.path}/{subdir}", encoding="UTF-8", ignoreNullFields=False
        )

    def _read(
        self, subdir: str, schema: StructType, around: DataFrame | None = None
    ) -> DataFrame:
        paths = [
            f"{self._folder.path}/{subdir}/{name}"
            for name in self._subfolders(subdir, around)
        ]
        return self._spark.read.schema(schema).json(paths)

    def _subfolders(self, subdir: str, polls: DataFrame | None) -> list[str]:
        """List all partition directories, or only those overlapping the fetch hours of `polls`."""
        if polls is None:
            return self._folder.names(subdir, f"{MADE_AT}=")
        poll_hours = polls.select(
            _partition_value(format_timestamp(F.col("fetched_at")), HOUR)
        ).distinct()
        prefixes = {
            hour[:granularity]
            for (hour,) in poll_hours.collect()
            for granularity in (DAY, HOUR)
        }
        partition_dirs = self._folder.names(
            subdir, f"{MADE_AT}={commonprefix([*prefixes])}"
        )
        return [
            name for name in partition_dirs if name.partition("=")[2][:HOUR] in prefixes
        ]


def _with_partition_column(batches: DataFrame, granularity: int) -> DataFrame:
    return batches.withColumn(
        MADE_AT, _partition_value(F.col("batch_timestamp"), granularity)
    )


def _partition_value(timestamp: Column, granularity: int) -> Column:
    return F.substring(F.replace(timestamp, F.lit(":")), 1, granularity)
