"""Read and parse JSON batches: objects with a timestamp, an order count and four record arrays.

Batch input has one row per batch: `file_id`, `file_name`, `landed_at` and `body`.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from storemart.functions.dates import parse_date, parse_timestamp
from storemart.schemas import BIGINT, BOOLEAN, DATE, RAW_SCHEMAS, TEXT, record

# Maps each array in a batch to its target raw table.
DATASETS = {table.removeprefix("raw_"): table for table in RAW_SCHEMAS}

# Read dates as strings so that an invalid date nulls one field instead of rejecting the file.
_RECORDS = {
    dataset: {
        c.name: TEXT if c.dataType == DATE else c.dataType for c in RAW_SCHEMAS[table]
    }
    for dataset, table in DATASETS.items()
}
BATCH_SCHEMA = record(
    batch_timestamp=TEXT,
    order_count=BIGINT,
    **{dataset: ArrayType(record(**fields)) for dataset, fields in _RECORDS.items()},
)

# An outbox stores batches as JSON Lines partitioned by `MADE_AT`, with rejected records in the
# `SET_ASIDE` subdirectory. Each outbox batch starts with its poll ID.
MADE_AT, SET_ASIDE = "made_at", "rejected"
_POLL_ID_PATTERN = r'\A\{"fetch_id":(-?\d+),'

# Keys of the envelope that wraps a body, randomized so that the body cannot spoof them.
_FRAME, _END = (f"k{uuid.uuid4().hex}" for _ in range(2))
_ENVELOPE_ITEM_SCHEMA = record(
    **{column.name: column.dataType for column in BATCH_SCHEMA}, **{_END: BOOLEAN}
)
_ENVELOPE_SCHEMA = record(**{_FRAME: ArrayType(_ENVELOPE_ITEM_SCHEMA)}, _malformed=TEXT)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": "true",
    # Batch file names contain timestamps, whose colons Hadoop's local file checksums reject.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_batch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read batches from the `.json` files in a landing directory or an outbox.

    A landed file holds one batch, identified by a hash of its path. An outbox batch is identified
    by its poll ID. Spark skips zero-byte files.
    """
    return _decode_batch_files(spark.read.load(folder, "binaryFile", **_FILE_OPTIONS))


def stream_batch_folder(
    spark: SparkSession, folder: str, max_files: int = 100_000
) -> DataFrame:
    """Stream the same rows as `read_batch_folder`, reading up to `max_files` per micro-batch."""
    reader = spark.readStream.schema(_FILE_COLUMNS).option(
        "maxFilesPerTrigger", max_files
    )
    return _decode_batch_files(reader.load(folder, "binaryFile", **_FILE_OPTIONS))


def parse_batches(files: DataFrame) -> DataFrame:
    """Parse each file into one row, with the rejection reason in `problem` if it is invalid.

    Missing arrays default to empty. A rejected file has a null timestamp and only empty arrays.
    """
    # Spark stops reading after the first JSON value, so wrap the body in an array followed by a
    # sentinel element. Any trailing content then fails the parse or displaces the sentinel.
    envelope = F.concat(
        F.lit(f'{{"{_FRAME}":['), "body", F.lit(f',{{"{_END}":true}}]}}')
    )
    # Use a generator so the body is parsed only once, however many expressions use its fields.
    parsed = files.select(
        "*", F.inline(F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)))
    )
    batch = F.get(_FRAME, 0)
    is_object = (
        F.col("_malformed").isNull() & F.get(_FRAME, 1)[_END] & batch.isNotNull()
    )
    is_well_formed = F.when(is_object, ~_has_nested_json(batch)).otherwise(False)
    parsed = parsed.withColumn("_is_whole", F.explode(F.array(is_well_formed)))
    is_well_formed = F.col("_is_whole")
    timestamp = F.when(is_well_formed, parse_timestamp(batch["batch_timestamp"]))
    reject_reason = F.when(~is_well_formed, "unreadable_json").when(
        timestamp.isNull(), "no_batch_timestamp"
    )
    validated = parsed.withColumns(
        {"batch_timestamp": timestamp, "problem": reject_reason}
    )

    valid_batch = F.when(F.col("problem").isNull(), batch)
    return validated.select(
        "file_id",
        "file_name",
        "landed_at",
        "problem",
        "batch_timestamp",
        valid_batch["order_count"].alias("order_count"),
        *(
            F.coalesce(valid_batch[dataset], F.array()).alias(dataset)
            for dataset in DATASETS
        ),
    )


def extract_batch_records(batches: DataFrame, dataset: str) -> DataFrame:
    """Explode one dataset into typed records with `file_id`, `batch_timestamp` and `record_pos`."""
    elements = batches.select(
        "file_id",
        "batch_timestamp",
        F.posexplode(dataset).alias("record_pos", "element"),
    )
    values = []
    for column in RAW_SCHEMAS[DATASETS[dataset]]:
        value = F.col("element")[column.name]
        values.append(
            (parse_date(value) if column.dataType == DATE else value).alias(column.name)
        )
    return elements.select(*values, "file_id", "batch_timestamp", "record_pos")


def _has_nested_json(batch: Column) -> Column:
    """Check whether any string field holds an object or array, which Spark returns as JSON text.

    A valid string can look the same, so the rare batch with such a value is reparsed as a variant
    to check the actual types.
    """
    string_arrays, nested_checks = [], []
    for dataset, fields in _RECORDS.items():
        names = [name for name, dtype in fields.items() if dtype == TEXT]
        string_arrays += [batch[dataset][name] for name in names]
        for name in names:
            schema = f"array<struct<{name}: variant>>"
            values = F.try_variant_get(
                F.try_parse_json("body"), f"$.{dataset}", schema
            )[name]
            dtypes = F.transform(values, lambda value: F.schema_of_variant(value))
            nested_checks.append(
                F.exists(dtypes, lambda dtype: dtype.rlike("^(OBJECT|ARRAY)"))
            )
    all_text = F.concat_ws("\n", F.lit(""), *string_arrays)
    looks_nested = all_text.contains("\n{") | all_text.contains("\n[")
    return F.when(looks_nested, F.greatest(*nested_checks, F.lit(False))).otherwise(
        False
    )


def _decode_batch_files(binary_files: DataFrame) -> DataFrame:
    path = F.col("path")
    text = F.try_validate_utf8(F.col("content").cast("string"))
    is_outbox = path.rlike(f"/{MADE_AT}=[^/]+/[^/]+$")
    lines = F.when(is_outbox, F.split(F.rtrim(text, F.lit("\n")), "\n"))
    poll_id = F.when(
        is_outbox, F.regexp_extract("body", _POLL_ID_PATTERN, 1).try_cast("bigint")
    )
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return (
        binary_files.filter(~path.contains(f"/{SET_ASIDE}/{MADE_AT}="))
        .select(
            "*", F.posexplode(F.coalesce(lines, F.array(text))).alias("line", "body")
        )
        .select(
            F.coalesce(poll_id, F.xxhash64(path, F.nullifzero("line"))).alias(
                "file_id"
            ),
            path.alias("file_name"),
            F.convert_timezone(None, F.lit("UTC"), modified_at).alias("landed_at"),
            "body",
        )
    )
