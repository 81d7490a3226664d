"""Tests for binary records: byte layout, round trips and detection of deliberate corruption."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException

from storemart.llm import queries, records
from storemart.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.support import (
    MANY_PARTITIONS,
    documents,
    make_document_rows,
    reference_token_ids,
    prose,
)
from tests.support import collect_sorted_rows, settings

VOCABULARY = Vocabulary.named("word_bpe_49k.json", 2)


def test_documents_round_trip_with_token_ids_and_offsets(
    spark, corpus_dir, corpus_rows
):
    rows = sorted(corpus_rows)
    encoded = reference_token_ids(VOCABULARY, [row[1] for row in rows])
    starts = accumulate(map(len, encoded), initial=0)
    with settings(spark, MANY_PARTITIONS):
        actual = collect_sorted_rows(queries.token_records(spark, corpus_dir))
    assert actual == [
        (row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for row, start, ids in zip(rows, starts, encoded, strict=False)
    ]


def test_record_byte_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -5, 1, 2, 1, 65535)
    expected = length + masked_crc(length) + payload + masked_crc(payload)
    assert records.frame_record(-5, np.array([1, 65535])) == expected


@pytest.mark.parametrize(
    ("document", "ids"), [(None, [2]), (0, [65536, 2**32 - 1]), (2**62, [])]
)
def test_record_round_trips_and_corruption_is_detected(document, ids):
    record = records.frame_record(document, np.array(ids, ID_TYPE))
    parsed_document, parsed_ids = records.parse_record(record)
    assert (parsed_document, parsed_ids.tolist()) == (document, ids)
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecordError):
                records.parse_record(corrupted)


def test_shards_index_and_shuffled_reads(spark, tmp_path):
    rows = make_document_rows(prose(n, 40) for n in range(60))
    rows = [*rows[:6], *rows[5:], (None, None, None, None)]
    output_dir = tmp_path / "token ids"
    with settings(spark, MANY_PARTITIONS):
        records.write_records(
            documents(spark, rows), str(output_dir), VOCABULARY, shard_bytes=1000
        )
    encoded = [
        np.array(ids, ID_TYPE)
        for ids in reference_token_ids(VOCABULARY, [row[1] for row in rows])
    ]

    shards = sorted((output_dir / "shards").iterdir())
    expected = b"".join(map(records.frame_record, [row[0] for row in rows], encoded))
    assert (
        len(shards) > 7 and b"".join(shard.read_bytes() for shard in shards) == expected
    )

    unshuffled, shuffled, same_seed, other_seed = (
        records.read_records(spark, str(output_dir), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert [bytes(row.ids) for row in unshuffled] == [ids.tobytes() for ids in encoded]
    assert unshuffled != shuffled == same_seed != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled

    with pytest.raises(PySparkException, match="already exists"):
        records.write_records(documents(spark, rows[:1]), str(output_dir), VOCABULARY)
    shards[2].write_bytes(shards[2].read_bytes()[:-1])
    with pytest.raises(PySparkException, match=f"CorruptRecordError: {shards[2].name}"):
        records.read_records(spark, str(output_dir)).collect()
