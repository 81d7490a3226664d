"""Test the generic operators against brute-force implementations on random, skewed data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storemart.operators import itemsets
from storemart.operators.components import connected_components
from storemart.operators.itemsets import frequent_itemsets, top_frequent_pairs
from storemart.operators.joins import (
    IdRanges,
    fetch_by_keys,
    find_orphan_keys,
    anti_join,
)
from storemart.operators.ranking import with_running_totals
from storemart.operators.sequences import get_latest_records, with_adjacent_value
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings


def test_key_filters_are_null_safe(spark):
    df = create_df(
        spark, "k bigint, v string", [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    )
    keys = create_df(spark, "k bigint", [(1,), (3,), (3,), (None,)])
    assert collect_sorted_rows(fetch_by_keys(df, keys), "v") == [("a",), ("c",), ("d",)]
    assert collect_sorted_rows(anti_join(df, keys), "v") == [("b",)]
    assert collect_sorted_rows(fetch_by_keys(df, keys.limit(0))) == []


def test_id_ranges_cover_all_ids_with_bounded_range_count(spark):
    def compute_ranges(ids):
        return IdRanges.of(create_df(spark, "k bigint", [(n,) for n in ids])).ranges

    assert compute_ranges([7, 90_000, 90_003, 90_050, None]) == [
        (7, 7),
        (90_000, 90_050),
    ]
    sparse_ids = [-(2**63), 2**63 - 1, *(n**9 for n in range(-100, 100))]
    ranges = compute_ranges(sparse_ids)
    assert len(ranges) <= 32 and all(
        any(a <= n <= b for a, b in ranges) for n in sparse_ids
    )


def test_orphan_keys_count_child_rows_only(spark):
    child = create_df(spark, "k int", [(1,), (2,), (2,), (None,)])
    assert collect_sorted_rows(
        find_orphan_keys(child, create_df(spark, "k int", [(1,), (1,), (9,)]), "k")
    ) == [
        (None, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(
        find_orphan_keys(child, create_df(spark, "k int", [(1,), (None,)]), "k")
    ) == [(2, 2)]


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "v string, k int, t int",
        [("old", 1, 1), (None, 1, 2), ("only", None, 0)],
    )
    assert collect_sorted_rows(get_latest_records(df, ["k"], ["t"])) == [
        (None, 1, 2),
        ("only", None, 0),
    ]


@pytest.mark.parametrize("later", [False, True])
def test_adjacent_values_match_window_lag_and_lead(spark, later):
    rng = random.Random(1)
    start = datetime(2026, 1, 1)
    events = [
        (rng.choice([0, 0, rng.randrange(40)]), start + timedelta(hours=hour), value)
        for hour in rng.sample(range(900), 400)
        for value in [rng.choice([None, hour])]
    ]
    df = create_df(spark, "k int, t timestamp_ntz, v int", events)
    expected_col = (F.lead if later else F.lag)("v").over(
        Window.partitionBy("k").orderBy("t")
    )
    assert_same_rows(
        with_adjacent_value(df, ["k"], "t", F.col("v"), "n", later),
        df.withColumn("n", expected_col),
    )


def test_running_totals_span_partition_boundaries(spark):
    values = sorted(
        ((n * n % 7, n) for n in range(500)), key=lambda row: (-row[0], row[1])
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_df(spark, "v int, id int", values).repartition(5)
        order_by = [F.desc("v"), F.col("id")]
        ranked = with_running_totals(df, order_by, rank=F.lit(1), sum=F.col("v"))
    sums = list(accumulate(value for value, _ in values))
    expected = [
        (index + 1, row[1], sums[index], sums[-1]) for index, row in enumerate(values)
    ]
    assert collect_sorted_rows(ranked, "rank", "id", "sum", "sum_overall") == expected


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1500, 1600)),
        (3000, 3000),
    ]
    edges += [(4001, 4000), (4000, 4001)]
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 1500) for node in (*range(1501, 1600), 2000)] + [(4001, 4000)]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


@pytest.fixture
def baskets():
    rng = random.Random(3)
    small_baskets = [{0, *rng.sample(range(14), rng.randint(0, 4))} for _ in range(90)]
    return small_baskets + [
        set(rng.sample(range(22), 15)) | set(range(30, 36)) for _ in range(5)
    ]


@pytest.fixture
def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket bigint, item bigint", rows)


@pytest.mark.parametrize("block_items", [1, 6, 100])
def test_itemset_counts_are_exact_for_any_block_size(baskets, members, block_items):
    counts = Counter(
        items
        for basket in baskets
        for n in (2, 3, 4)
        for items in combinations(sorted(basket), n)
    )
    actual = frequent_itemsets(members, 3, 4, block_items).sets.collect()
    assert len(actual) == sum(count >= 3 for count in counts.values())
    assert {tuple(row.items): row.baskets for row in actual} == {
        items: count for items, count in counts.items() if count >= 3
    }


def test_candidate_pair_plan_excludes_basket_arrays(spark, capsys):
    members = create_df(
        spark, "basket bigint, item bigint", [(1, 5), (1, 7), (2, 5), (2, 7)]
    )
    profiles = create_df(
        spark,
        "item bigint, baskets bigint, passive array<bigint>",
        [(5, 2, [1]), (7, 2, [1])],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = itemsets._generate_candidate_pairs(
            members, profiles, itemsets.BLOCK_ITEMS
        )
        assert [(row.basket, row.items) for row in pairs.collect()] == [(2, [5, 7])]
    pairs.explain()
    plan = capsys.readouterr().out
    assert "signature#" in plan and "passive#" not in plan


def assert_best_two_partners_are_found(baskets, members, **options):
    def get_top_two_partners(pair_counts):
        partners = defaultdict(list)
        for (item_a, item_b), count in pair_counts:
            partners[item_a].append((-count, item_b))
            partners[item_b].append((-count, item_a))
        return {item: sorted(candidates)[:2] for item, candidates in partners.items()}

    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    frequent = [(pair, count) for pair, count in counts.items() if count >= 2]
    actual = top_frequent_pairs(members, 2, count=2, **options).sets.collect()
    assert all(counts[tuple(pair)] == count for pair, count in actual)
    assert get_top_two_partners(actual) == get_top_two_partners(frequent) and len(
        actual
    ) < len(frequent)


def test_top_frequent_pairs_include_top_partners_of_every_item(baskets, members):
    assert_best_two_partners_are_found(baskets, members, block_items=6)


def test_pair_counts_are_exact_for_many_large_baskets(spark):
    rng = random.Random(7)
    large_baskets = [rng.sample(range(30_000), 270) for _ in range(98)] + [
        range(-300, 0)
    ] * 2
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(large_baskets)
        for item in basket
    ]
    assert_best_two_partners_are_found(
        large_baskets, create_df(spark, "basket bigint, item bigint", rows)
    )


def test_oversized_baskets_are_counted_without_enumerating_all_pairs(spark):
    oversized_df = spark.range(200_000).selectExpr("-1 - id % 2", "id div 2")
    members = create_df(
        spark, "basket bigint, item bigint", [(1, 5), (1, 7), (2, 5)]
    ).union(oversized_df)
    assert collect_sorted_rows(frequent_itemsets(members, 3, 3).sets) == [([5, 7], 3)]
    assert top_frequent_pairs(members, 2, count=1).sets.count() == 99_999 + 99_998 + 1
