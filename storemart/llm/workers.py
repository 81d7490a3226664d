"""Helpers for running Python text functions on executors, in size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storemart.llm.corpus import sanitized_text
from storemart.session import new_scratch_dir
from storemart.warehouse.files import Folder

_ARCHIVE = "storemart.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_DISTRIBUTION_LOCK = threading.Lock()


def configure_executors(spark: SparkSession) -> None:
    """Distribute this library to the executors once, and set the Arrow batch size for text rows.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _DISTRIBUTION_LOCK:
        if not any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            _distribute_library(spark)


def apply_text_udf(
    spark: SparkSession, func: Callable[[str], object], return_type: str
) -> Column:
    """Apply `func` to each full text in an Arrow UDF. It is broadcast, so it may hold a model."""
    configure_executors(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(broadcast_func.value, texts.to_pylist())), arrow_type)

    return apply(sanitized_text())


def count_hash_buckets(
    docs: DataFrame, hash_to_buckets: Callable[[str], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the occurrences of each hash bucket across all texts.

    Counts are pre-aggregated per partition, so each task shuffles at most `num_buckets` rows.
    """
    configure_executors(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(counts, hash_to_buckets(text), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "total": counts[nonempty_buckets]}
        )

    subtotals = docs.select(sanitized_text()).mapInArrow(
        count_partition, "bucket long, total long"
    )
    bucket_counts = (
        subtotals.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["total"].to_numpy()
    return totals


def _distribute_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    scratch_dir = Folder(spark, new_scratch_dir(spark))
    scratch_dir.create(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir.path}/{_ARCHIVE}")
