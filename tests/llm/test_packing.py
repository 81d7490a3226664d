"""Tests that packed chunks cover documents and sequences without gaps or overlaps."""

import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pytest

from storemart.llm import packing, queries
from storemart.llm.tokens import ID_TYPE
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_document_rows,
    reference_token_ids,
    prose,
)
from tests.support import create_df, collect_sorted_rows

VOCABULARY = queries.packing_vocabulary()


def validate_and_sort_chunks(chunks, window):
    """Return chunks sorted by position, asserting they are contiguous and cross no sequence boundary."""
    chunks = sorted(chunks.collect(), key=lambda row: (row.sequence_id, row.offset))
    next_position = 0
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(next_position, window)
        assert 0 < chunk.length <= window - chunk.offset
        next_position += chunk.length
    return chunks


def test_each_token_is_in_exactly_one_chunk(spark, corpus_dir, corpus_rows):
    texts = {row[0]: row[1] for row in corpus_rows}
    encoded = dict(
        zip(texts, reference_token_ids(VOCABULARY, texts.values()), strict=True)
    )
    doc_offsets = defaultdict(int)
    for chunk in validate_and_sort_chunks(
        queries.packed_pieces(spark, corpus_dir), 1024
    ):
        ids = np.array(encoded[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (doc_offsets[chunk.doc_id], len(ids))
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start :][: chunk.length].tobytes()
        )
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in encoded.items()}


@pytest.mark.parametrize("window", [1, 16])
def test_packs_duplicate_rows_and_null_ids_across_partitions(spark, window):
    rows = [
        *make_document_rows(prose(n, n) for n in range(20)) * 2,
        (None, "no id", None, None),
    ]
    chunks = validate_and_sort_chunks(
        packing.pack(documents(spark, rows), VOCABULARY, window), window
    )
    rebuilt = []
    for chunk in chunks:
        rebuilt += [(chunk.doc_id, [])] * (chunk.start == 0)
        rebuilt[-1][1].extend(np.frombuffer(chunk.ids, ID_TYPE).tolist())
    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(VOCABULARY, [row[1] for row in rows]),
    )
    assert collect_sorted_rows(rebuilt) == collect_sorted_rows(expected)


@pytest.mark.parametrize("partitions", [1, 5])
def test_preserves_input_file_order(spark, tmp_path, partitions):
    rows = make_document_rows(prose(n, 5 * n) for n in range(40))
    partitioned_df = create_df(spark, DOCUMENTS_SCHEMA, rows).repartitionByRange(
        5, "doc_id"
    )
    partitioned_df.sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs")).coalesce(partitions)
    chunks = validate_and_sort_chunks(
        packing.pack(docs, VOCABULARY, 64, packing.file_order()), 64
    )
    assert [chunk.doc_id for chunk in chunks if chunk.start == 0] == list(range(40))


@pytest.mark.parametrize(("last_text", "padding"), [("a b", 3), ("a b c", 0)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, last_text, padding
):
    texts = ["a b c", "a b c d e f g", last_text]
    docs = create_df(spark, DOCUMENTS_SCHEMA, make_document_rows(texts)).coalesce(1)
    sequences = sorted(
        packing.sequences(packing.pack(docs, VOCABULARY, 6), 6, 9).collect()
    )
    expected_ids = [*chain(*reference_token_ids(VOCABULARY, texts)), *[9] * padding]
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE).tolist()
        == expected_ids
    )
    assert list(map(tuple, sequences[0].boundaries)) == [(0, 4, 0, 0), (4, 2, 1, 0)]
    assert list(map(tuple, sequences[1].boundaries)) == [(0, 6, 1, 2)]
