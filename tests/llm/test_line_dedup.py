"""Tests for line deduplication and keep bitmaps."""

import random

from storemart.llm import line_dedup, queries
from tests.llm.support import (
    MANY_PARTITIONS,
    assert_matches_sql,
    assert_unchanged_columns,
    documents,
    make_document_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows, settings


def test_deduplicated_lines_match_sql_definition(spark, corpus_dir):
    result_df = queries.deduplicated_lines(spark, corpus_dir)
    assert_matches_sql(result_df, "deduplicated_lines", corpus_dir)


def test_keeps_high_frequency_lines_in_first_document(spark, tmp_path):
    rng = random.Random(1)

    def make_skewed_text():
        return "\n".join(f"shared line {int(rng.paretovariate(0.5))}" for _ in range(4))

    rows = [
        (doc_id, make_skewed_text(), None, None)
        for doc_id in rng.sample(range(-5000, 5000), 3000)
    ]
    data_dir = write_corpus(tmp_path, rows)
    with settings(spark, MANY_PARTITIONS):
        result_df = queries.deduplicated_lines(spark, data_dir)
        assert_matches_sql(result_df, "deduplicated_lines", data_dir)


def test_normalizes_line_keys_and_builds_expected_bitmaps(spark):
    first = [
        "Ten points",
        "nine long",
        "Ten points",
        "Éléphants!",
        "🙂" * 9,
        "inner  space",
    ]
    second = [
        "\t TEN POINTS\r",
        "nine long",
        "éléphants!",
        "🙂" * 9,
        "ÉLéPHANTS!",
        "inner space",
    ]
    texts = [
        "\n".join(first),
        "\n".join(second),
        "ten points",
        "\u00a0ten points\n",
        None,
    ]
    docs_df = documents(spark, make_document_rows(texts))
    assert collect_sorted_rows(
        line_dedup.build_keep_bitmaps(docs_df), "doc_id", "n_lines", "keep"
    ) == [
        (0, 6, [(0, 6)]),
        (1, 6, [(1, 3), (5, 1)]),
        (2, 1, []),
        (3, 2, [(0, 2)]),
        (4, 1, [(0, 1)]),
    ]
    deduplicated_df = line_dedup.drop_repeated_lines(docs_df)
    expected = [texts[0], "\n".join(second[1:4] + second[5:]), "", texts[3], None]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(expected)
    )
    assert_unchanged_columns(deduplicated_df, docs_df)


def test_handles_duplicate_rows_and_null_ids(spark):
    line = "a line that repeats"
    null_id_line = "only without an id"
    rows = [(5, line), (5, line), (5, f"x\n{line}"), (6, line), (6, line)]
    rows += [(None, f"{line}\n{null_id_line}"), (None, null_id_line)]
    docs_df = documents(spark, [(*row, None, None) for row in rows])
    result_df = line_dedup.apply_bitmaps(
        docs_df, line_dedup.build_keep_bitmaps(docs_df)
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_dropped", "kept_text") == [
        (None, 0, null_id_line),
        (None, 1, null_id_line),
        (5, 0, line),
        (5, 0, line),
        (5, 0, f"x\n{line}"),
        (6, 1, ""),
        (6, 1, ""),
    ]
    assert_unchanged_columns(result_df, docs_df, "kept_text", "n_lines", "n_dropped")


def test_heavily_duplicated_row_produces_one_compact_bitmap(spark):
    first_text = "a line that repeats"
    duplicated_text = "a line of its own\na line that repeats\nend"
    docs_df = documents(
        spark,
        make_document_rows([first_text])
        + make_document_rows([duplicated_text], 1) * 2000,
    )
    with settings(spark, MANY_PARTITIONS):
        bitmaps = collect_sorted_rows(
            line_dedup.build_keep_bitmaps(docs_df), "doc_id", "n_lines", "keep"
        )
    assert bitmaps == [(0, 1, [(0, 1)]), (1, 3, [(0, 1), (2, 1)])]
