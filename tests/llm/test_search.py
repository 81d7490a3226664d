"""Tests that compare threshold-algorithm top-k search with brute-force scoring."""

import random

import numpy as np
import pytest

from storemart.llm import queries
from storemart.llm.search import SortedLists, quantize_vectors, top_k
from tests.llm.support import assert_matches_sql
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "id long, vector array<long>"


def brute_force_knn(rows, query_rows, k):
    neighbors = []
    for query_id, query in query_rows:
        candidates = [row for row in rows if row[0] != query_id]
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), id_) for id_, vector in candidates
        )
        neighbors += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def test_nearest_vectors_match_sql_definition(spark, corpus_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus_dir), "nearest_vectors", corpus_dir
    )


@pytest.mark.parametrize(("largest", "k"), [(2, 5), (10**9, 3), (1, 400)])
def test_top_k_handles_ties_duplicates_and_ragged_vectors_across_shards_and_blocks(
    spark, largest, k
):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(n % 5)])
        for n in range(-20, 280)
    ]
    rows[::3] = [(n, [largest] * 3) for n, _ in rows[::3]]
    query_rows, rows = rows[::7], rows + rows[:4]
    neighbors_df = top_k(
        create_df(spark, VECTORS_SCHEMA, rows),
        create_df(spark, VECTORS_SCHEMA, query_rows * 2),
        k,
        block_rows=20,
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_knn(rows, query_rows, k)


def test_search_terminates_early_without_losing_ties():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-30, 30, (5000, 3))
    query_vectors = rng.integers(-3, 4, (40, 3)) | 1
    index = SortedLists(np.arange(5000), vectors)
    query_ids, ids, scores = index.search(np.arange(40), query_vectors, 5)
    expected = brute_force_knn(
        list(enumerate(vectors.tolist())), enumerate(query_vectors.tolist()), 5
    )
    assert (
        list(zip(query_ids, [1, 2, 3, 4, 5] * 40, ids, scores, strict=True)) == expected
    )
    assert index.scored < 0.6 * 40 * 5000


def test_invalid_rows_are_excluded(spark):
    rows = [
        (1, [0.5, -0.001], 0),
        (None, [1.0], 0),
        (2, [1e30], 0),
        (3, None, 0),
        (4, [], 0),
    ]
    embeddings_df = create_df(
        spark, "vec_id int, embedding array<double>, vector int", rows
    )
    vectors_df = quantize_vectors(embeddings_df, 256, "vec_id", "embedding")
    assert collect_sorted_rows(vectors_df) == [(1, [128, -1]), (4, [])]
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 4, 0),
        (4, 1, 1, 0),
    ]
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
