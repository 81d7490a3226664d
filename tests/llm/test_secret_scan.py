"""Tests for secret signatures, sliding-window entropy and the allow-list. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from storemart.llm import queries
from storemart.llm.secret_scan import Scanner, scan_secrets, window_entropies
from tests.llm.support import (
    assert_unchanged_columns,
    documents,
    make_document_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

HEX = "3f9a1c7e5b2d8046af13c9e7"
KEY = "q7ZxK2mV9pLr4TnB8wYc3HdJ6sFg"
TEXTS = [
    f'🙂 ToKeN"  =  "{HEX}" and api_key:abcde, APIKEY=abcdef',
    "token:token:abcdefg \u212aey to\u212aen=abcdefgh paſſword=abcdefgh secret\t=abcdefgh",
    f"AKIA{'B' * 15} AKIAAKIA{'7' * 12} {HEX[1:]} x{HEX}{HEX}G",
    f"AKIA{'1' * 24} {KEY} password = {KEY}",
]


def reference_spans(text):
    """Return the expected signature spans using a naive regex search."""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    matches = [
        (m.span(), 0, "assign")
        for m in re.finditer(assign_pattern, lowered)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.span(), 1, "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    matches += [
        (m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    matches.sort(key=lambda span: (span[0][0], span[1]))
    return [f"{kind}:{start}:{end}" for (start, end), _, kind in matches]


def test_signature_spans_match_reference(spark, corpus_rows, tmp_path):
    rows = corpus_rows + make_document_rows(TEXTS, 5000)
    result = collect_sorted_rows(
        queries.secret_spans(spark, write_corpus(tmp_path, rows))
    )
    for (doc_id, text, *_), (*summary, spans) in zip(sorted(rows), result, strict=True):
        expected_spans = reference_spans(text or "")
        kind_counts = Counter(span.partition(":")[0] for span in expected_spans)
        digest = hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert summary == [
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        ]
        assert [
            span for span in spans.split(",") if span and "entropy" not in span
        ] == expected_spans


def test_incremental_entropy_matches_per_window_recomputation():
    text = "".join(random.Random(1).choices("aaaabbcdefg", k=3000))
    windows = (
        Counter(text[start : start + 20]).values() for start in range(len(text) - 19)
    )
    expected = [-sum(n / 20 * math.log2(n / 20) for n in counts) for counts in windows]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)
    assert list(window_entropies("short", 20)) == []


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.printable[:62] + "+/",
    ],
)
def test_detects_full_span_of_random_keys_without_a_signature(alphabet):
    rng = random.Random(2)
    detections = [
        Scanner().spans(f"é {''.join(rng.choices(alphabet, k=32))}.")
        for _ in range(300)
    ]
    assert (
        sum((2, 34) in [span[1:] for span in spans] for spans in detections)
        >= 0.95 * 300
    )


def test_locates_key_inside_long_candidate():
    ((kind, start, end),) = Scanner().spans("z" * 5000 + KEY + "z" * 5000)
    assert kind == "entropy_base64" and 4990 < start <= 5000 and 5028 <= end < 5038


@pytest.mark.parametrize(
    "harmless",
    [
        "getQuickBrownFoxJumpsOverLazyDog",
        "usr/local/share/quickfox-2024/jumping_wizard",
        "MAX_QUICK_BROWN_FOX_JUMPED",
        "u4Hk9TzQ/w2RbN7yVcJ0dEXAMPLEKEY",
        "abcdefghijklmnopqrstuvwxyz0123456789ABC",
        "69109448945250738261",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert Scanner(allow_list=()).spans(harmless) and not Scanner().spans(harmless)


@pytest.mark.parametrize("name", ["EXAMPLE_AUTH", "changeme=x", "user01234567"])
def test_allow_listed_name_does_not_suppress_its_value(name):
    text = f"{name}={KEY}"
    ((_, start, end),) = Scanner().spans(text)
    assert start <= text.index(KEY) and end == len(text)


def test_padded_placeholder_value_in_assignment_is_not_flagged():
    assert not Scanner().spans(f"AUTH={KEY}EXAMPLE==")


def test_allow_list_never_suppresses_signature_matches():
    assert Scanner(allow_list=(".*",)).spans(f"{KEY} {HEX}") == [("hex", 29, 53)]


def test_scan_preserves_input_columns(spark):
    docs = documents(spark, [(None, KEY, None, None)] * 2 + [(1, None, None, None)])
    scanned_df = scan_secrets(docs)
    assert_unchanged_columns(scanned_df, docs, "secrets")
    flagged_row = (None, [("entropy_base64", 0, 28)])
    assert collect_sorted_rows(scanned_df, "doc_id", "secrets") == [
        flagged_row,
        flagged_row,
        (1, []),
    ]
