"""Corpus fixtures that combine sample documents with edge cases."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, sample_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_rows(samples) -> list[tuple]:
    """Return document rows with unique ids, some with a null language or source."""
    edge_cases = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        prose(2),
        prose(2),
        prose(2).upper(),
    ]
    labels = [(None, None), ("en", None), (None, "Z"), ("en", "é")]
    edge_case_rows = [
        (10**12 + n, text, *labels[n % 4]) for n, text in enumerate(edge_cases)
    ]
    return [
        *edge_case_rows,
        (-7, prose(3), "en", "src1"),
        *sample_rows(samples / "sf0.01"),
    ]


@pytest.fixture(scope="session")
def corpus_dir(corpus_rows, samples, tmp_path_factory) -> str:
    """Return a data folder containing `corpus_rows` plus sample and edge-case embeddings."""
    vectors = sample_rows(samples / "sf0.001", "embeddings")
    nan, inf = float("nan"), float("inf")
    edge_cases = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [-inf],
        [0.0] * 64,
        [-0.001] * 70,
        vectors[0][1],
    ]
    vectors += [
        (10_000 + 25 * n, vector)
        for n, vector in enumerate(edge_cases + edge_cases[1:])
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus_rows, vectors)
