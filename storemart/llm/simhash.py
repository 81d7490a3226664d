"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts that share most of their word shingles get fingerprints with a small Hamming distance.
Fingerprints are deduplicated first, so a group of exact duplicates costs as much as one document.
Distinct fingerprints are paired using covering-code anchors and grouped into connected components.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storemart.llm.anchors import find_pairs_within_distance
from storemart.llm.corpus import row_key, unwrap_rows, wrap_rows
from storemart.llm.workers import apply_text_udf
from storemart.operators.components import connected_components
from storemart.operators.joins import lookup_join
from storemart.session import materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Fingerprints are linked if they differ in at most `max_distance` bits. They cover the full text;
    null and empty texts hash to zero and are linked like any other. Links depend on text, not ids:
    every row is returned, including duplicates, and rows sharing an id can be in different
    components. `component_id` is null only if all ids in the component are null. Empty input
    returns no rows. Other columns are ignored.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to exactly one unchanged row per component, keeping the smallest id."""
    groups = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = groups.filter("key = leader").select("key")
    canonical_docs = wrap_rows(docs, key=row_key()).join(
        canonical_keys, "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return unwrap_rows(canonical_docs.withColumn("turn", row_number).filter("turn = 1"))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a SimHash as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    is counted; a text shorter than `shingle_words` forms a single shingle.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (its component's smallest key)."""
    simhash = apply_text_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashed_docs = materialized(
        docs.select(row_key().alias("key"), simhash.alias("fingerprint"))
    )
    nodes = materialized(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = connected_components(find_pairs_within_distance(nodes, max_distance))
    components = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_keys = components.groupBy("root").agg(F.min("key").alias("leader"))
    canonical_lookup = lookup_join(
        components.select("fingerprint", "root"), canonical_keys, "root"
    )
    return lookup_join(hashed_docs, canonical_lookup, "fingerprint")
