"""Tests that check SimHash fingerprints, the covering code and connected components by brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from storemart.llm import anchors, queries, simhash
from tests.llm.support import (
    MANY_PARTITIONS,
    assert_unchanged_columns,
    documents,
    make_document_rows,
    prose,
    split_words,
)
from tests.support import create_df, collect_sorted_rows, settings


def reference_fingerprint(text):
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        2 * bits.count("1") > len(bits) for bits in zip(*hashes, strict=True)
    )
    return int("0" + "".join(str(int(bit)) for bit in majority_bits), 2)


def signed(value):
    return value - (value >> 63 << 64)


def test_components_match_all_pairs_comparison(spark, corpus_dir, corpus_rows):
    fingerprints = {row[0]: reference_fingerprint(row[1]) for row in corpus_rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, corpus_dir)) == sorted(
        expected
    )


def test_covering_code_is_a_perfect_code():
    assert [len(masks) for masks in anchors.corrections_by_syndrome(1)] == [1] * 64
    assert {len(masks) for masks in anchors.corrections_by_syndrome(3)} == {652}


@pytest.mark.parametrize("threshold", [0, 1, 2, 3])
def test_anchors_find_each_pair_within_hamming_distance_once(spark, threshold):
    rng, values = random.Random(threshold), set()
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        flippable_bits = [0, 62, 63, *rng.sample(range(64), 5)]
        for _ in range(40):
            value ^= 1 << rng.choice(flippable_bits)
            values.add(value)
    fingerprints_df = create_df(
        spark, "fingerprint long", [(signed(value),) for value in values]
    )
    with settings(spark, MANY_PARTITIONS):
        actual = anchors.find_pairs_within_distance(
            fingerprints_df, threshold
        ).collect()
    expected = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= threshold
    ]
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in expected
    )


def test_finds_all_one_and_two_bit_differences(spark):
    rng = random.Random(5)
    masks = [1 << i | 1 << j for i in range(64) for j in range(i + 1)]
    pairs = [(value, value ^ mask) for mask in masks for value in [rng.getrandbits(64)]]
    fingerprints_df = create_df(
        spark, "fingerprint long", [(signed(v),) for pair in pairs for v in pair]
    )
    actual = anchors.find_pairs_within_distance(fingerprints_df, 2).collect()
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in pairs
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(1, 20_000)
    rows = make_document_rows(
        [long_text, long_text.upper() + " more", prose(2), None, " "], 10
    )
    rows += make_document_rows([prose(3)] * 300, 100)
    rows += [rows[0], (12, prose(4), None, None), (None, prose(2), None, None)]
    rows += [(None, prose(5), None, None)] * 2
    docs = documents(spark, rows)

    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups[:3] == [(None, None), (None, None), (None, 12)]
    assert groups[3:10] == [
        (10, 10),
        (10, 10),
        (11, 10),
        (12, 12),
        (12, 12),
        (13, 13),
        (14, 13),
    ]
    assert groups[10:] == [(doc_id, 100) for doc_id in range(100, 400)]

    deduped_df = simhash.drop_near_duplicates(docs)
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (10,),
        (12,),
        (12,),
        (13,),
        (100,),
    ]
    assert_unchanged_columns(deduped_df, docs)
