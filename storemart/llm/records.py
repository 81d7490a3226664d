"""Length-delimited binary records of token ids, with an offset index for random access.

Dataset directory layout:

    shards/*.rec    record files; file names and records are in ascending `doc_id` order
    index/          Parquet, per record: shard, byte offset and size, id and token counts
    manifest/       Parquet, per shard: record count, token count and global token offset

Record format (all numbers little-endian):

    u64 payload length | u32 checksum of the length | payload | u32 checksum of the payload
    payload: i64 doc_id | u8 id-present flag | u8 bytes per token id, 2 or 4 | token ids

Checksums are CRC-32, masked by a rotation and an addition. Without the mask, a checksum computed
over data with embedded checksums would detect few errors.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storemart.llm.corpus import doc_id, sanitized_text
from storemart.llm.tokens import ID_TYPE, Vocabulary
from storemart.llm.workers import configure_executors
from storemart.operators.joins import lookup_join
from storemart.warehouse.files import Folder

SHARD_BYTES = 256 * 2**20

_MASK_DELTA = 0xA282EAD8
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
_MAX_OPEN_SHARDS = 64
_BATCH_BYTES = 4 * 2**20
_INDEX_SCHEMA = pa.schema(
    {"shard": pa.string()}
    | dict.fromkeys(
        ("offset", "size", "doc_id", "n_tokens", "tokens_before"), pa.int64()
    )
)
_RECORD_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails length or checksum validation."""


def write_records(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> None:
    """Tokenize every document and write a new dataset in ascending `doc_id` order.

    `folder` must be on storage shared by all executors and supported by pyarrow. Every row becomes
    a record, including duplicates. Ties on id are broken by text hash, and null ids sort last. Null
    or empty text yields only the end-of-text token. Records are never split, regardless of size.
    Empty input yields an empty dataset. Other columns are ignored.

    A shard is moved to its final path only when complete, and a retried task writes identical
    bytes. A failed task leaves at most a hidden `.draft` file, which readers ignore. The manifest
    is written last, so any dataset that can be opened is complete.
    """
    spark = docs.sparkSession
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    texts = docs.select(
        doc_id(), sanitized_text(), F.xxhash64(sanitized_text()).alias("text_hash")
    )
    encode = vocabulary.encoder(spark)
    write = partial(_write_shards, _shards_uri(spark, folder), encode, shard_bytes)
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )

    by_shard = spark.read.parquet(f"{folder}/index").groupBy("shard")
    totals = by_shard.agg(
        F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = totals.withColumn(
        "first_token", F.zeroifnull(F.sum("tokens").over(preceding_shards))
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `doc_id`, `shard`, `offset`, `size`, `n_tokens` and `start`.

    `start` is the record's global token offset.
    """
    index, manifest = (
        spark.read.parquet(f"{folder}/{subdir}") for subdir in ("index", "manifest")
    )
    start = F.col("first_token") + F.col("tokens_before")
    return lookup_join(index, manifest, "shard", "inner").select(
        "doc_id", "shard", "offset", "size", "n_tokens", start.alias("start")
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `start` and `ids`, in write order or shuffled by `shuffle_seed`.

    Only the index is shuffled. Tasks then seek to their records and validate them, raising
    `CorruptRecordError` on a corrupt record.
    """
    configure_executors(spark)
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    # Set the partition count explicitly: Spark would size tasks by the index, not the record data.
    n_shards = spark.read.parquet(f"{folder}/manifest").count()
    index = read_index(spark, folder).repartitionByRange(max(n_shards, 1), sort_key)
    fetch = partial(_fetch_records, _shards_uri(spark, folder))
    return index.sortWithinPartitions(sort_key).mapInArrow(
        fetch, from_arrow_schema(_RECORD_SCHEMA)
    )


def frame_record(document: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document id and its token ids into a framed record."""
    token_bytes = 2 if ids.max(initial=0) < 2**16 else 4
    header = _HEAD.pack(document or 0, document is not None, token_bytes)
    return _frame_record(header + ids.astype(f"<u{token_bytes}").tobytes())


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record and return its document id and token ids."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if _frame_record(payload) != record:
        raise CorruptRecordError("length or checksum does not match")
    document_id, has_id, token_bytes = _HEAD.unpack_from(payload)
    return document_id if has_id else None, np.frombuffer(
        payload, f"<u{token_bytes}", offset=_HEAD.size
    )


def _frame_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard directory as a pyarrow-compatible URI."""
    return quote(Folder(spark, f"{folder}/shards").path, safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _write_shards(
    uri: str,
    encode: Callable[[pa.Array], pa.Array],
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as shards of about `shard_bytes`, and yield their index rows."""
    fs, folder = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    for shard_number, records in groupby(
        _iter_sharded_records(batches, encode, shard_bytes), itemgetter(0)
    ):
        shard = f"{partition_id:07d}-{shard_number:07d}.rec"
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        entries, byte_offset, token_offset = [], 0, 0
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
            for _, document_id, n_tokens, record in records:
                stream.write(record)
                entries.append(
                    (
                        shard,
                        byte_offset,
                        len(record),
                        document_id,
                        n_tokens,
                        token_offset,
                    )
                )
                byte_offset, token_offset = (
                    byte_offset + len(record),
                    token_offset + n_tokens,
                )
                if len(entries) == 2**14:
                    yield _to_record_batch(entries, _INDEX_SCHEMA)
                    entries = []
        fs.move(temp_path, f"{folder}/{shard}")
        yield _to_record_batch(entries, _INDEX_SCHEMA)


def _iter_sharded_records(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.Array],
    shard_bytes: int,
) -> Iterator[tuple[int, int | None, int, bytes]]:
    """Yield (shard number, document id, token count, serialized record) for each document."""
    total_bytes = 0
    for batch in batches:
        encoded = encode(batch["text"]).to_pylist()
        for document_id, id_buffer in zip(
            batch["doc_id"].to_pylist(), encoded, strict=True
        ):
            ids = np.frombuffer(id_buffer, ID_TYPE)
            record = frame_record(document_id, ids)
            yield total_bytes // shard_bytes, document_id, len(ids), record
            total_bytes += len(record)


def _fetch_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records referenced by the index rows, preserving row order."""
    fs, folder = FileSystem.from_uri(uri)
    open_shard = lru_cache(_MAX_OPEN_SHARDS)(
        lambda shard: fs.open_input_file(f"{folder}/{shard}")
    )
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        record = open_shard(entry["shard"]).read_at(entry["size"], entry["offset"])
        try:
            document_id, ids = parse_record(record)
        except CorruptRecordError as error:
            raise CorruptRecordError(
                f"{entry['shard']} at byte {entry['offset']}"
            ) from error
        rows.append((document_id, entry["start"], ids.astype(ID_TYPE).tobytes()))
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield _to_record_batch(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield _to_record_batch(rows, _RECORD_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )
