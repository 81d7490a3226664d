"""Tokenization of full texts, using a tokenizer file from the `tokenizers` library.

In a DataFrame, each token id sequence is one binary value of little-endian unsigned 32-bit
integers. Training code memory-maps this format, and Spark can slice it without decoding it.
"""

import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from storemart.llm.workers import configure_executors

ID_TYPE = np.dtype("<u4")

_MEMO_BYTES = 24 * 2**20
_CHUNKS_PER_CALL = 4096
_PROBE_TEXT = "It's  a test:\n\n \t1 2024, é \u0301x   (of the) 'll\u00a0 y . e.g.\nA-b,c!\n\nend.com "

# Indexed by leading UTF-8 byte: true if the character cannot be whitespace. All non-ASCII Unicode
# whitespace starts with one of the four bytes listed.
_NEVER_SPACE = np.arange(256) > ord(" ")
_NEVER_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_VISIBLE = np.isin(np.arange(256), range(ord("!"), ord("~") + 1))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-.'))

# Whether to split before a byte, given it and its neighbours. No rule matches a byte above ".".
type CutRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
_SPLIT_RULES: tuple[CutRule, ...] = (
    lambda prev_byte, byte, next_byte: (byte == ord(" ")) & _NEVER_SPACE[next_byte],
    lambda prev_byte, byte, next_byte: (byte == ord("\n")) & _IS_VISIBLE[prev_byte],
    lambda prev_byte, byte, next_byte: _IS_PUNCTUATION[byte] & _IS_LETTER[prev_byte],
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    No other tokens are added, and special token strings in the input are encoded as plain text.
    """

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Return an executor-side function that encodes non-null texts as binary id sequences.

        The file is read on the driver and broadcast, so executors do not need a local copy.
        """
        configure_executors(spark)
        definition = spark.sparkContext.broadcast(
            Path(self.path).read_text(encoding="utf-8")
        )
        return lambda texts: _get_worker_encoder(definition.value).encode(
            texts, self.end_id
        )


class ChunkEncoder:
    """A caching encoder that matches the tokenizer's output but tokenizes each distinct word once.

    Most tokenizers never merge across a leading space, a line ending or trailing punctuation. Texts
    are split into chunks at these boundaries, and each chunk's ids are kept in a bounded cache.
    A split rule is enabled only if it leaves the pre-tokens and ids of a probe text unchanged.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._rules = [
            rule for rule in _SPLIT_RULES if self._probe([rule]) == self._probe([])
        ]
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text as token ids and append `end_id`."""
        chunks, text_bounds = _split_into_chunks(texts, self._rules)
        dict_encoded = chunks.dictionary_encode()
        chunk_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        bounds = chunk_ids.offsets.to_numpy()[text_bounds]
        ids = np.insert(chunk_ids.values.to_numpy(), bounds[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        offsets = (bounds + np.arange(len(bounds))) * ID_TYPE.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    def _probe(self, rules: Sequence[CutRule]) -> tuple[list[str], list[int]]:
        chunks = _split_into_chunks(pa.array([_PROBE_TEXT]), rules)[0].to_pylist()
        splitter = self._tokenizer.pre_tokenizer
        pieces = chunks
        if splitter is not None:
            pieces = [
                piece
                for chunk in chunks
                for piece, _ in splitter.pre_tokenize_str(chunk)
            ]
        return pieces, self._tokenize(chunks)[0].tolist()

    def _ids_of(self, unique_chunks: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            # Common words are cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        cache_indices = (
            pc.index_in(unique_chunks, self._known).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        uncached_chunks = unique_chunks.take(cache_misses)
        id_arrays = [self._known_ids]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch = uncached_chunks.slice(start, _CHUNKS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            ids, bounds = self._tokenize(batch.tolist())
            id_arrays.append(pa.LargeListArray.from_arrays(bounds, ids))
        self._known = pa.concat_arrays([self._known, uncached_chunks])
        self._known_ids = pa.concat_arrays(id_arrays)
        return self._known_ids.take(cache_indices)

    def _tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each chunk's offsets into it."""
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return np.array(encoding.ids, np.uint32), bounds


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> ChunkEncoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    return ChunkEncoder(definition)


def _split_into_chunks(
    texts: pa.Array, rules: Sequence[CutRule]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever a rule matches; return the chunks and each text's offsets into them."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    context_bytes = data[candidates - 1], data[candidates], data[candidates + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.any([rule(*context_bytes) for rule in rules], axis=0)
    is_boundary[offsets - 1] = (
        False  # The lookahead from a text's last byte reads the next text.
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), data_buffer]
    chunks = pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, offsets)
