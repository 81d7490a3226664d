"""Tests for language identification: training, calibration and held-out accuracy."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from storemart.llm import language, queries
from storemart.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from tests.llm.support import assert_unchanged_columns, documents, prose, write_corpus
from tests.support import collect_sorted_rows

LANGUAGES = ("de", "en", "es")
ROWS = [
    (n, prose(n, 30, LANGUAGES[n % 3]), LANGUAGES[n % 3], "web") for n in range(150)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus_rows):
    predictions = {
        row.doc_id: row
        for row in queries.language_predictions(spark, corpus_dir).collect()
    }
    is_correct = []
    for doc_id, text, lang, _ in corpus_rows:
        row = predictions.pop(doc_id)
        assert row.held_out == is_held_out(doc_id) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        is_correct += [row.lang_pred == lang] * (row.held_out and lang is not None)
    assert not predictions and len(is_correct) > 150 and np.mean(is_correct) > 0.97


def test_predictions_ignore_sources_and_held_out_labels(spark, tmp_path_factory):
    def predict(rows):
        data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows)
        return collect_sorted_rows(queries.language_predictions(spark, data_dir))

    relabeled = [
        (n, text, "xx" if is_held_out(n) else lang, str(n)) for n, text, lang, _ in ROWS
    ]
    assert predict(ROWS) == predict(relabeled[::-1])


def test_learns_rare_language_from_small_sample(spark):
    rows = [(n, prose(n, 30), "en", None) for n in range(1000, 2000)] + ROWS[:30]
    model = language.fit_language_model(documents(spark, rows), max_sample_rows=45)
    assert [model.predict(prose(-1, 40, lang))[0] for lang in LANGUAGES] == list(
        LANGUAGES
    )

    bucket_lists = [language.ngram_counts(row[1])[0] for row in rows]
    doc_frequencies = np.bincount(
        np.concatenate(bucket_lists), minlength=len(model.idf)
    )
    np.testing.assert_allclose(
        model.idf, 1 + np.log(1031 / (1 + doc_frequencies)), rtol=1e-6
    )


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark):
    edge_cases = [
        (n, text, "en", None) for n, text in enumerate([None, "", "12 ² !"], 500)
    ]
    edge_cases += [
        (503, "日本語のテキストです", None, None),
        (None, prose(9), None, None),
        ROWS[0],
    ]
    docs_df = documents(spark, ROWS + edge_cases)
    model = language.fit_language_model(docs_df)
    identified_df = language.keep_identified(docs_df, model)
    assert collect_sorted_rows(identified_df, "doc_id", "text") == collect_sorted_rows(
        row[:2] for row in ROWS + edge_cases[-2:]
    )
    assert_unchanged_columns(identified_df, docs_df)
    assert_unchanged_columns(
        language.identify_languages(docs_df, model), docs_df, "lang_pred", "score"
    )


def test_ngram_counts_ignore_digits_and_symbols():
    left, right = map(language.ngram_counts, ["Café 555-0100 {x}", "café|+1 (0) 2~ X!"])
    np.testing.assert_array_equal(left, right)


def test_fits_single_language_and_unlabeled_corpora(spark):
    def fit(lang):
        return language.fit_language_model(
            documents(spark, [(1, "some text", lang, None)])
        )

    assert fit("en").predict("anything") == ("en", 1.0)
    assert fit(None).predict("anything") == ("und", 0.0)


def test_single_ftrl_step_matches_manual_calculation():
    learner = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    weights = learner.fit([Example(np.array([0, 2]), np.array([1.0, 0.1]), 1)], 3, 2)
    step = (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25)
    np.testing.assert_allclose(weights, [[-step, step], [0, 0], [0, 0]], rtol=1e-6)


def test_l1_penalty_zeroes_noise_features():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([n % 2, 2 + rng.integers(200)]), np.ones(2), n % 2)
        for n in range(400)
    ]
    dense, sparse = (replace(Ftrl(), l1=l1).fit(examples, 202, 2) for l1 in (0, 1))
    assert dense.any(axis=1).sum() > 150
    assert np.flatnonzero(sparse.any(axis=1)).tolist() == [0, 1]
    assert sparse[:2].argmax(axis=1).tolist() == [0, 1]


@pytest.mark.parametrize("temperature", [0.5, 3.0])
def test_calibration_recovers_known_temperature(temperature):
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (4000, 3))
    labels = [rng.choice(3, p=softmax(row)) for row in logits]
    assert fit_temperature(logits * temperature, labels) == pytest.approx(
        temperature, rel=0.1
    )
