"""Sequence packing: concatenate documents into one token stream and split it into fixed windows.

Each document's global offset is computed with a two-pass prefix sum. The first pass tokenizes each
partition locally and assigns zero-based offsets. The partition totals are then accumulated, and the
second pass adds those base offsets and splits the documents. Neither pass shuffles token data.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.llm.corpus import bind, doc_id, sanitized_text
from storemart.llm.tokens import ID_TYPE, Vocabulary
from storemart.session import materialized

_ENCODED_SCHEMA = "doc_id long, ids binary, doc_tokens long, segment string, segment_no long, before long"


def file_order() -> Column:
    """Return an `order` key for `pack` that preserves the write order of a table's files.

    Spark assigns files to partitions by size, so partition order alone would not preserve it.
    """
    file_name = F.input_file_name()
    return F.format_string(
        "%05d%s%020d", F.length(file_name), file_name, F.input_file_block_start()
    )


def pack(
    docs: DataFrame, vocabulary: Vocabulary, window: int, order: Column | None = None
) -> DataFrame:
    """Pack documents into sequences of `window` tokens, returning one row per document chunk.

    Columns: `doc_id`, `start` (token offset within the document), `length`, `ids`, `doc_tokens`,
    `sequence_id` (zero-based) and `offset` (within the sequence). Only the last sequence can be
    shorter than `window`.

    Documents are ordered by partition, then by read order. `order`, a string column with low
    cardinality per partition, takes precedence. Rows are packed independently, so duplicates and
    null ids are preserved. Null or empty text yields only the end-of-text token, long text spans as
    many sequences as needed, and empty input yields no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    order = F.lit("") if order is None else order
    segment = F.format_string("%s%010d", order, F.spark_partition_id())
    encode = partial(_encode_partition, vocabulary.encoder(docs.sparkSession))
    # Materialize so that the totals and the second pass see the same partitions after any retry.
    encoded = materialized(
        docs.select(doc_id(), sanitized_text(), segment.alias("segment")).mapInArrow(
            encode, _ENCODED_SCHEMA
        )
    )
    preceding_segments = Window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = encoded.groupBy("segment", "segment_no").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    offsets = totals.select(
        "segment_no",
        F.zeroifnull(F.sum("tokens").over(preceding_segments)).alias("base"),
    )
    # `offsets` is safe to broadcast: it holds two longs per partition or file split.
    with_offsets = encoded.join(F.broadcast(offsets), "segment_no")
    chunks = bind(
        F.col("ids"),
        partial(_split_at_sequence_boundaries, F.col("base") + F.col("before"), window),
    )
    return with_offsets.select("doc_id", F.inline(chunks))


def sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Assemble `pack` chunks into sorted rows of `sequence_id`, `ids`, `length` and `boundaries`.

    `ids` is padded to `window` tokens unless its unpadded `length` is a power of two. `boundaries`
    lists the chunks in order, for building masks that prevent cross-document attention.
    """
    chunk_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = (
        chunks.repartitionByRange("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
            F.sum("length").alias("length"),
        )
        .sortWithinPartitions("sequence_id")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded = F.rpad(
        ids, window * ID_TYPE.itemsize, F.lit(ID_TYPE.type(pad_id).tobytes())
    )
    return grouped.select(
        "sequence_id",
        F.when(F.bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        "length",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    encode: Callable[[pa.Array], pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition and compute each document's token offset within its segment."""
    base_segment_number = TaskContext.get().partitionId() << 32
    number_by_segment: dict[str, int] = {}
    token_counts: Counter[str] = Counter()
    for batch in batches:
        ids = encode(batch["text"])
        lengths = pc.binary_length(ids).to_numpy().astype("int64") // ID_TYPE.itemsize
        segment_numbers, offsets = [], []
        for segment, length in zip(
            batch["segment"].to_pylist(), lengths.tolist(), strict=True
        ):
            segment_numbers.append(
                number_by_segment.setdefault(
                    segment, base_segment_number + len(number_by_segment)
                )
            )
            offsets.append(token_counts[segment])
            token_counts[segment] += length
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "doc_tokens": lengths,
                "segment": batch["segment"],
                "segment_no": pa.array(segment_numbers, pa.int64()),
                "before": pa.array(offsets, pa.int64()),
            }
        )


def _split_at_sequence_boundaries(begin: Column, window: int, ids: Column) -> Column:
    """Split the document at global token offset `begin` into one chunk per sequence it spans."""
    end = begin + F.col("doc_tokens")

    def build_chunk(sequence_id: Column) -> Column:
        global_start = F.greatest(begin, sequence_id * window)
        start = global_start - begin
        length = F.least(end, (sequence_id + 1) * window) - global_start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring(
                ids, start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            ).alias("ids"),
            F.col("doc_tokens").alias("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (global_start - sequence_id * window).alias("offset"),
        )

    first_seq_id, last_seq_id = (
        F.call_function("div", pos, F.lit(window)) for pos in (begin, end - 1)
    )
    return F.transform(F.sequence(first_seq_id, last_seq_id), build_chunk)
