"""Tests that chunked encoding produces the same token IDs as encoding whole texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models

from storemart.llm import tokens
from storemart.llm.tokens import ID_TYPE, ChunkEncoder, Vocabulary
from tests.llm.support import prose

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SPACES = " " * 6 + "\n\t\r\x1c\x85\u00a0\u2003\u3000"
PARTS = [*SPACES, *"aB1.,-!é\u0301Σ日🙂«“", "'s", "'", "<|endoftext|>"]
TEXTS = strategies.lists(strategies.sampled_from(PARTS), max_size=25).map("".join)


@cache
def loaded(name):
    tokenizer_json = Path(Vocabulary.named(name, 0).path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return ChunkEncoder(tokenizer_json), tokenizer


def assert_same_ids(encoder, tokenizer, texts):
    encoded = encoder.encode(pa.array(["cut off", *texts]).slice(1), 7).to_pylist()
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == expected


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=strategies.lists(TEXTS | strategies.text(max_size=10), max_size=5))
def test_encoding_matches_reference_tokenizer_on_arbitrary_texts(name, texts):
    assert_same_ids(*loaded(name), texts)


def test_encoding_is_correct_after_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 5000)
    for seed in range(6):
        assert_same_ids(*loaded(FILES[0]), [prose(seed), prose(0)])


def test_falls_back_to_whole_texts_when_tokenizer_merges_across_spaces():
    subwords = ["f", " ", "t", "f ", "f t"]
    model = models.BPE(
        {subword: n for n, subword in enumerate(subwords)}, [("f", " "), ("f ", "t")]
    )
    tokenizer = Tokenizer(model)
    assert_same_ids(ChunkEncoder(tokenizer.to_str()), tokenizer, ["f t f", "", "t f t"])
