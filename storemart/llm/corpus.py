"""Corpus table reader and column expressions shared by the text operators.

A documents table has `doc_id` and `text`; some operators also read `lang` or `source`. Any value
may be null, rows and ids may be duplicated, and extra columns of any name may be present.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def word_count() -> Column:
    """Count the words in the document's text."""
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")


def row_key(text_hash: Column | None = None) -> Column:
    """Build a join key that distinguishes rows even if their ids are duplicated or null.

    The key is never null and sorts by id, nulls last. Rows with the same id and text share a key.
    If the text column has been dropped, pass its `xxhash64` as `text_hash`.
    """
    text_hash = F.xxhash64(sanitized_text()) if text_hash is None else text_hash
    return F.struct(
        doc_id().isNull().alias("no_id"), doc_id(), text_hash.alias("text_hash")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise inline the expression into a lambda and re-evaluate it per array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a `row` struct to avoid name collisions, and add working `columns`."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unwrap_rows(wrapped: DataFrame, *added_columns: str) -> DataFrame:
    """Unnest the `wrap_rows` struct and append `added_columns`, replacing any of the same name."""
    original_columns = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return wrapped.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *added_columns
    )
