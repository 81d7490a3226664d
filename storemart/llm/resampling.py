"""Select high-quality documents by importance resampling.

The method is from Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). Two generative models, bags of hashed word unigrams and bigrams, are fitted: one on target
text and one on the raw corpus. A document's weight is its likelihood ratio. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.corpus import doc_id, row_key, unwrap_rows, wrap_rows
from storemart.llm.workers import count_hash_buckets, apply_text_udf
from storemart.operators.joins import lookup_join
from storemart.operators.ranking import with_running_totals
from storemart.session import materialized

BUCKETS = 10_000
MAX_TARGET_IDS = 200_000

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability, one per hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: str) -> float | None:
        """Return the log-likelihood ratio of the full text, or None if it has no tokens."""
        buckets = ngram_buckets(text, len(self.log_ratios))
        return float(self.log_ratios[buckets].sum()) if len(buckets) else None


def select_documents_by_id(
    docs: DataFrame, ids: DataFrame, max_ids: int = MAX_TARGET_IDS
) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, to build a target corpus from labels.

    At most `max_ids` distinct ids are sampled by hash. This limit lets them be broadcast, so the
    corpus is not shuffled. Null ids never match.
    """
    distinct_ids = ids.select(doc_id()).distinct()
    uniform = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first; otherwise every task would emit its own `max_ids` candidates.
    candidate_ids = distinct_ids.filter(uniform * distinct_ids.count() <= 2 * max_ids)
    sampled_ids = candidate_ids.orderBy(uniform).limit(max_ids)
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def fit_importance_model(
    target: DataFrame, raw: DataFrame, n_buckets: int = BUCKETS
) -> ImportanceModel:
    """Fit the target and raw n-gram models on the `text` column of each DataFrame.

    The target model is smoothed towards the raw model with a prior worth one n-gram per bucket, so
    a small target corpus gives ratios near 1 and an empty one gives equal weights.
    """
    target_counts, raw_counts = (
        count_hash_buckets(docs, lambda text: ngram_buckets(text, n_buckets), n_buckets)
        for docs in (target, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    ratios = (target_counts / raw_probs + n_buckets) / (target_counts.sum() + n_buckets)
    return ImportanceModel(np.log(ratios))


def gumbel_top_k(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Rank documents by Gumbel-perturbed log weight and flag the top `k` as `kept`.

    Columns: `doc_id`, `text_hash`, `log_weight`, `rank` and `kept`.

    Texts without tokens, including nulls, have a null weight, rank last and are never kept. The
    noise is a hash of seed, id and text, so results are deterministic and duplicate rows get
    consecutive ranks; other ties go to the smaller id. Empty input yields no rows. Other columns
    are ignored. Ranking is range-partitioned, so `k` may cover most of the corpus.
    """
    log_weight = apply_text_udf(docs.sparkSession, model.log_weight, "double")
    weighted = materialized(
        docs.select(row_key().alias("key"), log_weight.alias("log_weight"))
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2.0**52
    perturbed = weighted.withColumn(
        "noisy", F.col("log_weight") - F.log(-F.log(uniform))
    )
    ranked = with_running_totals(
        perturbed, [F.desc_nulls_last("noisy"), F.asc("key")], rank=F.lit(1)
    )
    is_sampled = (F.col("rank") <= k) & F.col("log_weight").isNotNull()
    return ranked.select(
        "key.doc_id", "key.text_hash", "log_weight", "rank", is_sampled.alias("kept")
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Return the rows selected by `gumbel_top_k`, unchanged, including all exact duplicates."""
    sampled = gumbel_top_k(docs, model, k, seed).filter("kept")
    keys = sampled.select(row_key(F.col("text_hash")).alias("key"))
    return unwrap_rows(
        lookup_join(wrap_rows(docs, key=row_key()), keys, "key", "left_semi")
    )


def ngram_buckets(text: str, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram of lowercased words and punctuation."""
    tokens = map(str.encode, _TOKEN_PATTERN.findall(text.lower()))
    unigrams = np.fromiter(map(zlib.crc32, tokens), np.uint64)
    bigrams = (unigrams[:-1] << 32) | unigrams[1:]
    return (
        ((np.concatenate([unigrams, bigrams]) * _HASH_MULTIPLIER) >> 32) % n_buckets
    ).astype(np.intp)
