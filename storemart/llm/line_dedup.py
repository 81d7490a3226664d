"""Line deduplication across documents, using only built-in Spark functions.

A line's key is the line with whitespace trimmed and A-Z lowercased. Lines whose key meets the
minimum length are kept only in the lowest-id document containing that key, including any repeats
within it. Keys are shuffled as 128-bit hashes, which are range-partitioned, sorted by document and
position, and scanned for first occurrences. Only the duplicates are shuffled back to their
documents, where they clear bits in a run-length encoded bitmap of the lines to keep.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.llm.corpus import (
    WHITE_SPACE,
    bind,
    doc_id,
    row_key,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from storemart.operators.joins import lookup_join
from storemart.session import materialized

MIN_KEY_LENGTH = 10

_HASH_COLUMNS = ("high", "low")
_LINE_ID_COLUMNS = ("doc_id", "text_hash", "line")
_SAMPLE_MODULUS = 64
_MAX_FREQUENT_KEYS = 2**16


def build_keep_bitmaps(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Build bitmaps of the lines to keep, returning `doc_id`, `text_hash`, `n_lines` and `keep`.

    `keep` lists the runs of set bits as a 0-based first line and a length. Null or empty text counts
    as one empty line, and long texts are not truncated. Rows with the same id are one document and
    are not deduplicated against each other; null ids sort last. There is one bitmap per distinct id
    and text, and none for empty input. Other columns are ignored.
    """
    lowercase_lines = _split_lines(_lower_ascii(sanitized_text()))
    keys = F.transform(lowercase_lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    hashes = F.transform(
        keys, lambda key: F.when(F.length(key) >= min_key_length, _hash_key(key))
    )
    hashed = materialized(
        docs.select(
            doc_id(),
            F.xxhash64(sanitized_text()).alias("text_hash"),
            hashes.alias("hashes"),
        )
    )
    line_counts = hashed.select(
        "doc_id", "text_hash", F.size("hashes").alias("n_lines")
    )
    counts_and_duplicates = line_counts.unionByName(
        _find_duplicate_lines(hashed), allowMissingColumns=True
    )
    # The collected set is bounded by the document's line count, even with many duplicate rows.
    n_lines = F.max("n_lines")
    dropped_indices = F.sort_array(F.collect_set("line"))
    return counts_and_duplicates.groupBy("doc_id", "text_hash").agg(
        n_lines.cast("long").alias("n_lines"),
        _runs_between(dropped_indices, n_lines).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add `kept_text` (the retained lines), `n_lines` and `n_dropped` to every row of `docs`.

    Existing columns with these names are replaced. A text with all its lines dropped becomes empty,
    and null text stays null.
    """
    wrapped = wrap_rows(docs, key=row_key())
    keyed_bitmaps = bitmaps.select(
        row_key(F.col("text_hash")).alias("key"), "n_lines", "keep"
    )
    text = F.col("row.text").cast("string")

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep", lambda run: F.slice(lines, run["first"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    n_dropped = F.aggregate(
        "keep", F.col("n_lines"), lambda acc, run: acc - run["length"]
    )
    kept_text = F.when(n_dropped == 0, text).otherwise(
        bind(_split_lines(text), join_kept_lines)
    )
    joined = lookup_join(wrapped, keyed_bitmaps, "key", "inner")
    joined = joined.withColumns({"kept_text": kept_text, "n_dropped": n_dropped})
    return unwrap_rows(joined, "kept_text", "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, preserving all rows and columns."""
    wrapped = wrap_rows(docs, doc_id=doc_id(), text=F.col("text"))
    wrapped = wrapped.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduped = apply_bitmaps(wrapped, build_keep_bitmaps(docs, min_key_length))
    return unwrap_rows(
        deduped.withColumn("row", F.col("row").withField("text", F.col("kept_text")))
    )


def _find_duplicate_lines(hashed: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and `line` for lines whose key occurs in an earlier document.

    A line in a document after its key's known `holder` is always a duplicate. Such lines bypass the
    shuffle, so that hot keys do not skew the range partitions.
    """
    lines = _explode_line_hashes(hashed).join(
        F.broadcast(_find_frequent_keys(hashed)), list(_HASH_COLUMNS), "left"
    )
    may_be_first = F.expr("holder IS NULL OR (doc_id <= holder) IS TRUE")
    doc_order = F.col("doc_id").asc_nulls_last()
    sorted_lines = (
        lines.filter(may_be_first)
        .drop("holder")
        .repartitionByRange(*_HASH_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, doc_order, "line")
    )
    doc_rank = F.rank().over(Window.partitionBy(*_HASH_COLUMNS).orderBy(doc_order))
    duplicates = sorted_lines.withColumn("turn", doc_rank).filter("turn > 1")
    return duplicates.select(*_LINE_ID_COLUMNS).union(
        lines.filter(~may_be_first).select(*_LINE_ID_COLUMNS)
    )


def _find_frequent_keys(hashed: DataFrame) -> DataFrame:
    """Find frequent keys in a document sample, each with its lowest sampled `doc_id` as `holder`.

    About `_SAMPLE_MODULUS` documents before `holder` contain such a key. At most
    `_MAX_FREQUENT_KEYS` keys can exceed the frequency threshold, which bounds the broadcast size.
    The choice of sample never affects the deduplication result.
    """
    sampled_docs = hashed.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_MODULUS)) == 0
    )
    key_stats = _explode_line_hashes(sampled_docs).groupBy(*_HASH_COLUMNS)
    key_stats = key_stats.agg(
        F.count("*").alias("times"), F.min("doc_id").alias("holder")
    )
    threshold = sampled_docs.agg(F.sum(F.size("hashes")) / _MAX_FREQUENT_KEYS).scalar()
    return key_stats.filter(F.col("times") > F.greatest(threshold, F.lit(1))).drop(
        "times"
    )


def _explode_line_hashes(hashed: DataFrame) -> DataFrame:
    lines = hashed.select(
        "doc_id", "text_hash", F.posexplode("hashes").alias("line", "key")
    )
    return lines.filter(F.col("key").isNotNull()).select(
        "key.*", "doc_id", "text_hash", "line"
    )


def _runs_between(dropped_indices: Column, n_lines: Column) -> Column:
    """Return the runs of lines before, between and after the sorted `dropped_indices`."""
    runs = F.zip_with(
        F.array_prepend(F.transform(dropped_indices, lambda index: index + 1), 0),
        F.array_append(dropped_indices, n_lines),
        lambda start, end: F.struct(
            start.alias("first"), (end - start).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_key(key: Column) -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(name), key).alias(name) for name in _HASH_COLUMNS)
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but would also change non-ASCII letters."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
