"""Tests for text metrics, quantile sketches, and quality thresholds per language and source."""

import numpy as np
import pytest

from storemart.llm import quality_rules, queries
from tests.llm.support import (
    assert_matches_sql,
    assert_unchanged_columns,
    documents,
    make_document_rows,
    prose,
    sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_verdicts_match_sql_definition(spark, corpus_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, corpus_dir), "quality_verdicts", corpus_dir
    )


def test_counts_match_hand_computed_values(spark):
    texts = [
        None,
        "a b c x a b c",
        "a a a a",
        "é🙂 <#>\n\n \né🙂 <#>\né🙂 <#> \n ",
        "A b c a b c",
    ]
    metrics_df = quality_rules.measure(documents(spark, make_document_rows(texts)))
    assert collect_sorted_rows(metrics_df, "doc_id", *quality_rules.COUNT_COLUMNS) == [
        (0, 0, 0, 0, 0, 0, 0),
        (1, 7, 7, 0, 0, 6, 1),
        (2, 4, 4, 0, 0, 4, 1),
        (3, 6, 15, 9, 1, 6, 3),
        (4, 6, 6, 0, 0, 0, 1),
    ]


def test_base_rules_at_boundary_values(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([f"w{n:03}" for n in range(n_distinct)] + ["same"] * n_repeated)

    rows = make_document_rows(
        [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(29, 31)]
    )
    assessed_df = quality_rules.assess_quality(
        documents(spark, [*rows, rows[1], (None, None, None, None)])
    )
    assert collect_sorted_rows(assessed_df, "doc_id", "base_failed", "kept") == [
        (None, True, False),
        (0, True, False),
        (1, False, True),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_outlier_thresholds_depend_on_source(spark):
    def make_html_text(seed):
        return prose(seed).replace("\n", " <p>\n</p> ")

    rows = [(n, prose(n), "en", "books") for n in range(40)]
    rows += [(100 + n, make_html_text(n), "en", None) for n in range(10)]
    rows += [(200 + n, make_html_text(n), "de", None) for n in range(40)]
    rows += [
        (300, make_html_text(0), "en", "books"),
        (301, "ab" * 9 + prose(1, 60), "xx", "alone"),
    ]
    docs = documents(spark, rows)

    rejected_df = quality_rules.assess_quality(docs).filter("NOT kept")
    small_source_outliers = [(100 + n, "symbols") for n in range(10)]
    assert collect_sorted_rows(rejected_df, "doc_id", "outliers") == [
        *small_source_outliers,
        (300, "symbols"),
    ]

    sketches = quality_rules.build_sketches(quality_rules.measure(docs))
    filtered_df = quality_rules.filter_by_quality(
        docs, quality_rules.compute_thresholds(sketches, min_documents=10)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        row[:1] for row in rows if row[0] != 300
    ]
    assert_unchanged_columns(filtered_df, docs)


def test_merged_sketches_match_full_sketch_and_meet_error_bound(spark):
    texts = [prose(n, 60 + n, ("en", "de", "es")[n % 3]) for n in range(101)]
    metrics_df = quality_rules.measure(documents(spark, make_document_rows(texts)))
    partials = [
        quality_rules.build_sketches(metrics_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged_df = quality_rules.merge_sketches(*partials)
    assert_same_rows(merged_df, quality_rules.build_sketches(metrics_df))

    mean_word_lengths = [
        chars / words
        for chars, words in collect_sorted_rows(metrics_df, "word_chars", "n_words")
    ]
    exact = np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf")
    (estimated,) = collect_sorted_rows(
        quality_rules.estimate_quartiles(merged_df).filter("signal = 'word_length'"),
        "q1",
        "q3",
    )
    assert estimated == pytest.approx(exact, rel=quality_rules.RELATIVE_ERROR)


def test_keeps_high_quality_and_drops_low_quality_documents(spark, samples):
    verdicts_df = queries.quality_verdicts(spark, str(samples / "sf0.01")).filter(
        "n_words >= 50"
    )
    kept_by_id = dict(collect_sorted_rows(verdicts_df, "doc_id", "kept"))
    labels = [
        row for row in sample_rows(samples / "sf0.01", "labels") if row[0] in kept_by_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_id[row[0]] for row in labels if row[1] == quality]
        for quality in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.97 and np.mean(low_quality_kept) < 0.1
