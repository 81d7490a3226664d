"""From raw documents to packed training sequences.

Each stage consumes the output of the previous one. Its result is materialized as Parquet in the
shared directory, so losing an executor never requires recomputing more than one stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm import language, line_dedup, mixing, packing, simhash
from storemart.llm.corpus import (
    doc_id,
    read_corpus_table,
    unwrap_rows,
    word_count,
    wrap_rows,
)
from storemart.llm.queries import CURRICULUM, SEQUENCE_TOKENS, packing_vocabulary
from storemart.session import build_session, materialized

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those it cannot identify.

    Documents whose text is null, empty or contains no letters are also dropped.
    """
    return language.keep_identified(docs, language.fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in a document with a smaller id. Keep all rows and recompute `n_chars`."""
    deduplicated = line_dedup.drop_repeated_lines(docs)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents according to the curriculum and arrange them in training order."""
    wrapped_docs = wrap_rows(
        docs, doc_id=doc_id(), source=F.col("source"), size=word_count()
    )
    return unwrap_rows(mixing.mix(wrapped_docs, CURRICULUM, F.col("size")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents, in file order, into segments packed into fixed-length sequences."""
    segments = packing.pack(
        docs, packing_vocabulary(), SEQUENCE_TOKENS, packing.file_order()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Empty input yields no segments."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the assembled training sequences."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    segments = run(SparkSession.getActiveSession() or build_session(), args.data_dir)
    sequences = packing.sequences(
        segments, SEQUENCE_TOKENS, pad_id=packing_vocabulary().end_id
    )
    sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
