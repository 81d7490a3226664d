"""Predefined queries that run each corpus operator over a full table and summarize the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm import (
    language,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    records,
    resampling,
    search,
    secret_scan,
    simhash,
)
from storemart.llm.corpus import doc_id, read_corpus_table, word_count
from storemart.llm.tokens import ID_TYPE, Vocabulary
from storemart.session import materialized, new_scratch_dir

# Source weights average 3, 1 and 2 over training. The highest weight increases towards the end.
CURRICULUM = mixing.Curriculum(
    schedules=((2.0, 3.0, 4.0), (1.5, 1.0, 0.5), (2.5, 2.0, 1.5)),
    volume=1.5,
    max_epochs=2,
)
SEQUENCE_TOKENS = 1024


def packing_vocabulary() -> Vocabulary:
    """Return the tokenizer and end-of-text token id used for packed training sequences."""
    return Vocabulary.named("byte_bpe_50k.json", end_id=0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality results for its language and source."""
    assessed = quality_rules.assess_quality(read_corpus_table(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "outliers")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, ordered by first use in training."""
    docs = read_corpus_table(spark, data_dir)
    source = F.col("source").cast("string")
    sizes = materialized(docs.select(doc_id(), source, word_count().alias("size")))
    with_positions = mixing.assign_positions(sizes, CURRICULUM, F.col("size"))
    return with_positions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read them back and summarize each one."""
    folder = new_scratch_dir(spark)
    vocabulary = Vocabulary.named("word_bpe_49k.json", end_id=2)
    records.write_records(read_corpus_table(spark, data_dir), folder, vocabulary)
    return records.read_records(spark, folder).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir).select(doc_id(), "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = docs.withColumn("held_out", fold.eqNullSafe(0))
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by signature, a hash of those matches, and all spans."""
    scanned = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir).select(doc_id(), "text")
    )
    kinds = [signature.kind for signature in secret_scan.SIGNATURES]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = search.quantize_vectors(embeddings, 256, "vec_id", "embedding")
    matches = search.top_k(vectors, vectors.filter("id % 50 = 0"), k=5)
    return matches.withColumnRenamed("id", "vec_id")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether resampling selects it.

    Documents labelled high quality form the target. The sampling fraction is the fraction of
    high-quality labels, or 1 if there are no labels.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_high_quality = F.col("quality") == 1
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    target = resampling.select_documents_by_id(docs, labels.filter(is_high_quality))
    model = resampling.fit_importance_model(target, docs)
    ranked = resampling.gumbel_top_k(docs, model, k=round(fraction * docs.count()))
    return ranked.select("doc_id", "kept", "log_weight", "rank")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    docs = read_corpus_table(spark, data_dir).select(doc_id(), "text")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    chunks = packing.pack(
        read_corpus_table(spark, data_dir), packing_vocabulary(), SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
