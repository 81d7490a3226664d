"""Tests for curriculum mixing: per-source targets, positions and output order."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storemart.llm import queries
from storemart.llm.mixing import Curriculum, assign_positions, mix
from tests.llm.support import (
    MANY_PARTITIONS,
    assert_unchanged_columns,
    documents,
    split_words,
)
from tests.support import create_df, collect_sorted_rows, settings

DOC_SIZE_SCHEMA = "doc_id long, source string, n long"


def reference_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping sources at `max_epochs` and redistributing the excess."""
    targets = {}
    while remaining := sizes.keys() - targets.keys():
        share = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            source
            for source in remaining
            if share * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {source: max_epochs * sizes[source] for source in capped}
        targets |= (
            {} if capped else {source: share * weights[source] for source in remaining}
        )
    return targets


def test_each_source_is_within_half_a_document_of_target(
    spark, corpus_dir, corpus_rows
):
    result = {
        row.doc_id: row for row in queries.curriculum_mix(spark, corpus_dir).collect()
    }
    by_source = defaultdict(list)
    for doc_id, text, _, source in corpus_rows:
        assert result[doc_id].size == len(split_words(text))
        by_source[source].append(result[doc_id])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)

    assert len(result) == len(corpus_rows)
    for source, rows in by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        deviation = abs(sum(row.taken for row in rows) - targets[source])
        assert deviation <= max(row.size for row in rows) / 2


def test_positions_match_inverse_of_cumulative_schedules(spark):
    schedules = {"early": (4, 1, 0), "late": (0, 0, 6), None: (1, 1, 1)}
    rows = [(n, source, 1) for source in [*schedules, "unlisted"] for n in range(500)]
    positions_df = assign_positions(
        create_df(spark, DOC_SIZE_SCHEMA, rows), Curriculum(schedules, 0.4), F.col("n")
    )
    positions_by_source = defaultdict(list)
    for row in positions_df.collect():
        positions_by_source[row.source] += row.positions

    time_grid = np.linspace(0, 2, 200_001)
    rates = {
        name: np.interp(time_grid, range(3), weights)
        for name, weights in schedules.items()
    }
    scale = 800 / sum(rate.sum() for rate in rates.values())
    cumulative = {name: rate.cumsum() * scale for name, rate in rates.items()}
    assert positions_by_source["unlisted"] == []
    for source, count in {"early": 300, "late": 300, None: 200}.items():
        expected = np.interp(
            np.arange(count) + 0.5, cumulative[source], sum(cumulative.values())
        )
        assert sorted(positions_by_source[source]) == pytest.approx(expected, abs=0.05)


def test_mix_is_sorted_by_position_and_follows_scheduled_weights(spark):
    rows = [(n, "one two", None, "ab"[n % 2]) for n in range(800)]
    docs = documents(
        spark, [*rows, rows[0], (None, "x y", None, "b"), (900, None, None, "a")]
    )
    with settings(spark, MANY_PARTITIONS):
        mixed_df = mix(docs, Curriculum([(1, 0), (0, 1)], volume=2, max_epochs=2))
        stream = mixed_df.select("doc_id", "source", "position").collect()

    assert_unchanged_columns(mixed_df, docs, "epoch", "position")
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    assert all(abs(row.position - (2 * i + 1)) <= 2 for i, row in enumerate(stream))
    doc_counts = Counter(row.doc_id for row in stream)
    assert doc_counts == dict.fromkeys([*range(800), None], 2) | {0: 4}
    quarters = np.array_split([row.source == "a" for row in stream], 4)
    shares = [quarter.mean() for quarter in quarters]
    assert shares == pytest.approx([7 / 8, 5 / 8, 3 / 8, 1 / 8], abs=0.01)


def test_positions_are_independent_of_partitioning_with_skewed_source(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["hot", "hot", str(n % 7)]), rng.randrange(50))
        for n in range(3000)
    ]
    docs = create_df(
        spark, DOC_SIZE_SCHEMA, [*rows, (1, "empty", 0), (2, "empty", None)]
    )

    def collect_positions(df):
        return collect_sorted_rows(assign_positions(df, queries.CURRICULUM, F.col("n")))

    with settings(spark, MANY_PARTITIONS):
        repartitioned_rows = collect_positions(docs.repartition(5))
    assert repartitioned_rows == collect_positions(docs.coalesce(1))


def test_targets_are_capped_for_zero_size_or_undersized_corpus(spark):
    def collect_targets(*sizes):
        docs = create_df(
            spark, DOC_SIZE_SCHEMA, [(n, str(n), size) for n, size in enumerate(sizes)]
        )
        positions_df = assign_positions(
            docs, Curriculum([(1, 1), (5, 5)], 9, 2), F.col("n")
        )
        return collect_sorted_rows(
            positions_df.select("doc_id", "target", F.size("positions"))
        )

    assert collect_targets(0, 0) == [(0, 0, 0), (1, 0, 0)]
    assert collect_targets(3, 7) == [(0, 6, 2), (1, 14, 2)]


@pytest.mark.parametrize("schedules", [[], [(1,)], [(1, 1), (1, 1, 1)], [(1, -1)]])
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError):
        Curriculum(schedules)
