"""Tests for the end-to-end corpus pipeline and for all queries on empty tables."""

import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storemart.llm import queries
from storemart.llm.corpus import read_corpus_table
from storemart.session import materialized
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_unchanged_columns,
    documents,
    make_document_rows,
    reference_token_ids,
    prose,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows

QUERIES = [
    queries.quality_verdicts,
    queries.curriculum_mix,
    queries.token_records,
    queries.language_predictions,
    queries.secret_spans,
    queries.nearest_vectors,
    queries.importance_sample,
    queries.simhash_components,
    queries.deduplicated_lines,
    queries.packed_pieces,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    footer = "\nall rights are with the author"
    long_text = prose(99, 5000)
    rows = [(n, prose(n) + footer, "en", f"source {n % 3}") for n in range(30)]
    rows += make_document_rows(
        [long_text, long_text.replace("\n", " "), "12345 67890", None], 30
    )
    data_dir = write_corpus(tmp_path, rows)
    stage_dfs = [read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialized(stage(spark, stage_dfs[-1], data_dir)))
    _, language_df, line_deduped_df, doc_deduped_df, mixed_df, packed_df = stage_dfs

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert collect_sorted_rows(language_df, "doc_id") == [(n,) for n in range(32)]
    texts = [rows[0][1], *map(prose, range(1, 30)), long_text, rows[31][1]]
    assert collect_sorted_rows(line_deduped_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(doc_deduped_df, "doc_id") == [(n,) for n in range(31)]

    sampled_ids = [doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")]
    word_counts = [len(split_words(text)) for text in texts[:31]]
    assert max(Counter(sampled_ids).values()) == 2
    assert (
        abs(sum(word_counts[n] for n in sampled_ids) - 1.5 * sum(word_counts))
        <= 5000 / 2 + 3 * 126 / 2
    )

    token_counts = list(
        map(len, reference_token_ids(queries.packing_vocabulary(), texts))
    )
    first_chunks = collect_sorted_rows(
        packed_df.filter("start = 0"), "doc_id", "doc_tokens"
    )
    assert first_chunks == [(n, token_counts[n]) for n in sampled_ids]

    monkeypatch.setattr(
        sys, "argv", ["corpus_pipeline.py", data_dir, str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    sequences = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "sequences")), "sequence_id", "ids"
    )
    stream = b"".join(
        ids
        for *_, ids in collect_sorted_rows(packed_df, "sequence_id", "offset", "ids")
    )
    assert b"".join(ids for _, ids in sequences) == stream.ljust(
        len(sequences) * 4096, b"\0"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(spark, name, stage):
    rows = [
        *make_document_rows([*EDGE_CASE_TEXTS, prose(1)]) * 2,
        (None,) * 4,
        (None, prose(2), None, None),
    ]
    docs = documents(spark, rows).selectExpr("*", "CAST(NULL AS long) AS n_chars")
    # One text is deliberately corrupted with invalid UTF-8 bytes.
    docs = docs.withColumn(
        "text", F.expr("if(doc_id IS NULL, text || string(X'C328FF'), text)")
    )
    result = materialized(stage(spark, docs, ""))
    assert not result.isEmpty()
    if name != "packing":
        assert_unchanged_columns(result, docs)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
