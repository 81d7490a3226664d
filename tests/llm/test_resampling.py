"""Tests for importance weights and Gumbel top-k sampling."""

import math

import numpy as np
import pytest

from storemart.llm import queries, resampling
from storemart.llm.corpus import read_corpus_table
from tests.llm.support import (
    MANY_PARTITIONS,
    EDGE_CASE_TEXTS,
    assert_unchanged_columns,
    documents,
    make_document_rows,
    prose,
    sample_rows,
)
from tests.support import create_df, collect_sorted_rows, settings


def retention_rates(ranked_df, labels):
    """Return the fractions of low-quality and high-quality documents that are kept."""
    kept_by_id = dict(collect_sorted_rows(ranked_df, "doc_id", "kept"))
    return [
        np.mean([kept_by_id[row[0]] for row in labels if row[1] == quality])
        for quality in (0, 1)
    ]


def test_sampling_favors_high_quality_documents(spark, samples):
    ranked_df = queries.importance_sample(spark, str(samples / "sf0.01"))
    low_quality_rate, high_quality_rate = retention_rates(
        ranked_df, sample_rows(samples / "sf0.01", "labels")
    )
    assert low_quality_rate < 0.15 and high_quality_rate > 0.95


def test_sampling_favors_high_quality_documents_in_holdout_set(spark, samples):
    labels = sample_rows(samples / "sf0.1", "labels")
    docs = read_corpus_table(spark, str(samples / "sf0.1"))
    target_ids = create_df(
        spark, "doc_id long", [row[:1] for row in labels[::2] if row[1] == 1]
    )
    model = resampling.fit_importance_model(
        resampling.select_documents_by_id(docs, target_ids), docs
    )
    low_quality_rate, high_quality_rate = retention_rates(
        resampling.gumbel_top_k(docs, model, 8500), labels[1::2]
    )
    assert low_quality_rate < 0.15 and high_quality_rate > 0.95


def test_log_weights_match_hand_computed_values(spark):
    target_df, raw_df = (
        documents(spark, make_document_rows(texts))
        for texts in (["A b"], ["a b", "b!", None])
    )
    n_buckets = 1000
    model = resampling.fit_importance_model(target_df, raw_df, n_buckets)

    def log_ratio(target_count, raw_count):
        raw_prob = (raw_count + 1) / (6 + n_buckets)
        return math.log(
            (target_count + n_buckets * raw_prob) / (3 + n_buckets) / raw_prob
        )

    assert model.log_weight("a  B") == pytest.approx(
        2 * log_ratio(1, 1) + log_ratio(1, 2)
    )
    assert model.log_weight("! b") == pytest.approx(
        sum(map(log_ratio, (0, 1, 0), (1, 2, 0)))
    )
    assert model.log_weight(" ") is None
    assert not resampling.fit_importance_model(
        target_df.limit(0), raw_df, n_buckets
    ).log_ratios.any()


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_ratios = np.zeros(1000)
    log_ratios[resampling.ngram_buckets("heavy", 1000)] = math.log(3)
    docs = spark.range(40_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 'heavy', 'light') text"
    )
    model = resampling.ImportanceModel(log_ratios)
    sample_a, sample_b = (
        collect_sorted_rows(
            resampling.gumbel_top_k(docs, model, 1000, seed).filter("kept"), "doc_id"
        )
        for seed in (0, 1)
    )
    assert len(sample_a) == len(sample_b) == 1000 and sample_a != sample_b
    assert np.mean([doc_id % 2 == 0 for (doc_id,) in sample_a]) == pytest.approx(
        0.75, abs=0.045
    )


def test_edge_case_ranking_is_independent_of_partitioning(spark):
    rows = make_document_rows([*EDGE_CASE_TEXTS, prose(1), prose(2)])
    rows += [rows[-1], (None, prose(3), None, None)]
    docs = documents(spark, rows)
    model = resampling.fit_importance_model(docs.filter("doc_id > 12"), docs)
    with settings(spark, MANY_PARTITIONS):
        ranked = collect_sorted_rows(
            resampling.gumbel_top_k(docs, model, 99), "rank", "doc_id", "kept"
        )
    assert ranked == collect_sorted_rows(
        resampling.gumbel_top_k(docs, model, 99), "rank", "doc_id", "kept"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, len(rows) + 1))
    assert [doc_id for _, doc_id, kept in ranked if not kept] == [0, 1, 2, 3]

    sampled_df = resampling.resample(docs, model, 4)
    assert collect_sorted_rows(sampled_df, "doc_id") == [(None,), (13,), (14,), (14,)]
    assert_unchanged_columns(sampled_df, docs)


def test_target_set_is_capped_at_max_ids(spark):
    docs = documents(spark, make_document_rows(["text"] * 20))
    assert (
        resampling.select_documents_by_id(docs, docs.union(docs), max_ids=7).count()
        == 7
    )
